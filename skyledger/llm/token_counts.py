"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Truncating a text changes its last tokens, so prefix counts can't be derived from the token offsets of the full
text. The counts are stored in a column, and token budget checks and truncation are expressions over it.
"""

import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate, chain
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import map_texts, pack_lists
from skyledger.llm.tokenizer import (
    PieceCache,
    load_tokenizer,
    one_by_one,
    read_definition,
    to_byte_level_word,
    supports_piecewise_encoding,
)

_PAIR_CACHE_SIZE = 200_000


def with_prefix_counts(
    docs: DataFrame, tokenizer_path: str | os.PathLike | None = None
) -> DataFrame:
    """Add ``prefix_counts``, whose n-th element is the token count of the first n code points encoded on their own.

    The array is empty for a null or empty text. No special tokens are added; one that appears in the text counts
    as a single token once complete. ``tokenizer_path`` points to a JSON file in the ``tokenizers`` format.
    """
    definition = read_definition(tokenizer_path)
    if not supports_piecewise_encoding(definition):
        raise ValueError(
            "prefix counts need a byte-level BPE tokenizer without normalizer or prefix space"
        )
    counts = map_texts(
        docs.sparkSession,
        lambda texts: _get_prefix_counter(definition).of_texts(texts),
        "array<int>",
    )
    return docs.withColumn("prefix_counts", counts)


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.coalesce(F.try_element_at("prefix_counts", F.lit(-1)), F.lit(0))


def prefix_token_count(n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` code points."""
    return F.coalesce(
        F.get("prefix_counts", F.least(F.lit(n_chars), F.size("prefix_counts")) - 1),
        F.lit(0),
    )


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix within ``max_tokens``. Shorter prefixes may still exceed the limit."""
    valid_lengths = F.transform(
        "prefix_counts", lambda count, i: F.when(count <= max_tokens, i + 1)
    )
    max_length = F.when(
        total_tokens() <= max_tokens, F.size("prefix_counts")
    ).otherwise(F.array_max(valid_lengths))
    return F.coalesce(max_length, F.lit(0))


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Return the longest prefix of ``text`` with at most ``max_tokens`` tokens."""
    return F.substring("text", F.lit(1), max_prefix_length(max_tokens))


class PrefixCounter:
    """Counts the tokens of every prefix by dynamic programming (van Antwerpen and Neubeck, 2024).

    A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent pair.
    Of the tokens that could end a prefix, exactly one is therefore compatible with the last token of the
    preceding prefix, and the count is that shorter prefix's count plus one.
    """

    def __init__(self, definition: str) -> None:
        tokenizer = load_tokenizer(definition)
        self._merge = tokenizer.model.tokenize
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocabulary = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added = re.compile(
            f"({'|'.join(map(re.escape, reversed(added_tokens))) or '(?!)'})"
        )
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._steps = PieceCache(one_by_one(self._steps_of_piece))

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Return the list of prefix token counts for each text."""
        deltas, offsets = self._steps(texts)
        offsets = offsets // 2
        totals = np.cumulative_sum(
            deltas.view(np.int16), dtype=np.int32, include_initial=True
        )
        return pack_lists(
            totals[1:] - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets
        )

    def _steps_of_piece(self, piece: bytes) -> bytes:
        """Return the token count delta for each character, packed as int16."""
        text = piece.decode()
        word = to_byte_level_word(piece)
        counts = [0, *(self._of_word(word, text, 0) if word else self._of_any(text))]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _of_any(self, text: str) -> list[int]:
        """Return prefix counts for any text, treating an incomplete special token as plain text."""
        *parts, tail = self._added.split(text)
        counts = [0]
        for plain_text, added_token in zip(parts[::2], parts[1::2]):
            count_with_token = [counts[-1], *self._of_plain(plain_text, counts[-1])][
                -1
            ] + 1
            counts += [
                *self._of_plain(plain_text + added_token[:-1], counts[-1]),
                count_with_token,
            ]
        return counts[1:] + self._of_plain(tail, counts[-1])

    def _of_plain(self, text: str, base_count: int) -> list[int]:
        """Return prefix counts for a text without special tokens, offset by ``base_count`` preceding tokens.

        The pre-tokenizer splits text into words. A prefix splits the same way as the full text, with two exceptions.
        """
        counts = [base_count]
        overrides = {}
        prev_start = 0
        for word, (start, stop) in self._split(text):
            counts += self._of_word(word, text[start:stop], counts[-1])
            # The last character of a whitespace run is split off only if more text follows.
            if 0 < start < len(text) - 1 and text[start - 1 : start + 1].isspace():
                overrides[start + 1] = self._of_plain(
                    text[prev_start : start + 1], counts[prev_start]
                )[-1]
            # The apostrophe is grouped with the following letters only once the contraction is complete.
            if word in ("'re", "'ve", "'ll"):
                overrides[start + 2] = counts[start] + 2
            prev_start = start
        for length, count in overrides.items():
            counts[length] = count
        return counts[1:]

    def _of_word(self, word: str, text: str, base_count: int) -> list[int]:
        """Return prefix counts for one pre-token. ``word`` is ``text`` in byte-level form, one character per byte."""
        last_tokens, counts = [""], [base_count]
        lookup_token = self._vocabulary.get
        is_compatible = self._fits
        start = 0
        for stop in range(1, len(word) + 1):
            # Try extending the last token first, as this is the most common case.
            for start in chain((start,), range(stop - 1, -1, -1)):
                token = lookup_token(word[start:stop])
                if token and is_compatible(last_tokens[start], token):
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return (
            counts[1:]
            if text.isascii()
            else [counts[end] for end in accumulate(map(len, map(str.encode, text)))]
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        return [token.value for token in self._merge(left + right)] == (
            [left, right] if left else [right]
        )


@lru_cache(1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    """Return a counter cached for the lifetime of the Python worker, so that later tasks reuse its caches."""
    return PrefixCounter(definition)
