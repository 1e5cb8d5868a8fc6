"""Word tokenization and hashing for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from skyledger.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, split on ASCII whitespace with A-Z lowercased.

    The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``, as indices into ``distinct``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten()
        # Leading or trailing whitespace produces an empty string.
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        dict_encoded = (
            words if is_non_empty.all() else words.filter(is_non_empty)
        ).dictionary_encode()
        return cls(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            sizes_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across batches."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
