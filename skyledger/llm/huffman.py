"""Length-limited canonical Huffman coding with independently decodable blocks."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from skyledger.llm.batches import sizes_to_offsets

BLOCK_TOKENS = 256
MAX_CODE_LENGTH = 20


def compute_code_lengths(
    counts: np.ndarray, longest: int = MAX_CODE_LENGTH
) -> np.ndarray:
    """Compute optimal code lengths of at most ``longest`` bits from positive symbol counts.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). A single-symbol alphabet gets a one-bit code.
    """
    if len(counts) > 1 << longest:
        raise ValueError(
            f"{len(counts)} symbols need codes of more than {longest} bits"
        )
    order = np.argsort(counts, kind="stable")
    packages, levels = counts[:0], []
    for _ in range(longest):
        weights = np.concatenate([counts[order], packages])
        merge_order = np.argsort(weights, kind="stable")
        levels.append(merge_order < len(counts))
        packages = weights[merge_order[:-1:2]] + weights[merge_order[1::2]]

    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_symbol in reversed(levels):
        num_symbols = is_symbol[:num_selected].sum()
        lengths[order[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return np.maximum(lengths, 1)


class CanonicalCode:
    """A Huffman code defined by its code lengths. Codewords are assigned in order of length, then ID."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort((ids, lengths))
        self._ids = ids[order].astype(np.uint32)
        self._lengths = lengths[order].astype(np.int64)
        self._longest = int(lengths.max(initial=1))
        # Number of maximum-length bit strings that have each codeword as a prefix.
        self._spans = 1 << (self._longest - self._lengths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode one or more IDs and return the MSB-first bitstream and the bit offset of each block."""
        codes, lengths = self._by_id
        ids = ids.astype(np.intp)
        offsets = sizes_to_offsets(lengths.take(ids))
        # Each codeword fits in a 64-bit window aligned to the 32-bit word containing its first bit.
        aligned_codes = codes.take(ids)
        shifts = offsets[:-1].astype(np.uint8) & 31
        aligned_codes >>= shifts
        word_end_indices = np.flatnonzero(np.append(shifts[1:] <= shifts[:-1], True))
        windows = np.diff(
            np.cumsum(aligned_codes, out=aligned_codes).take(word_end_indices),
            prepend=np.uint64(0),
        )
        words = np.append(windows >> 32, np.uint64(0))
        words[1:] |= windows & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            offsets[:-1:BLOCK_TOKENS],
        )

    def decode(self, stream: bytes, checkpoints: np.ndarray) -> np.ndarray:
        """Decode ``BLOCK_TOKENS`` IDs from each checkpoint. IDs past the end of ``stream`` are undefined.

        Decoding is vectorized across blocks, with one table lookup per ID.
        """
        table_ids, table_lengths = self._by_bits
        words = np.frombuffer(stream + bytes(4 + -len(stream) % 4), ">u4").astype(
            np.uint64
        )
        windows = words[:-1] << 32 | words[1:]
        bit_offsets = checkpoints.astype(np.int64)
        table_indices = np.empty((BLOCK_TOKENS, len(checkpoints)), np.int64)
        for step_indices in table_indices:
            lookahead = windows.take(bit_offsets >> 5, mode="clip") << (
                bit_offsets & 31
            ).view(np.uint64)
            step_indices[:] = (lookahead >> (64 - self._longest)).view(np.int64)
            bit_offsets += table_lengths.take(step_indices)
        return table_ids.take(table_indices).T.ravel()

    def decode_each(
        self, streams: Sequence[bytes], checkpoints: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Decode multiple bitstreams in a single vectorized ``decode`` call and return the IDs for each."""
        starts = sizes_to_offsets([8 * len(stream) for stream in streams])
        ids = self.decode(
            b"".join(streams),
            np.concatenate(
                [offsets + start for offsets, start in zip(checkpoints, starts)]
            ),
        )
        return np.split(
            ids,
            sizes_to_offsets([BLOCK_TOKENS * len(offsets) for offsets in checkpoints])[
                1:-1
            ],
        )

    @cached_property
    def _by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """Encoding table mapping each ID to its codeword (left-aligned in 64 bits) and code length."""
        codes = np.zeros(self._ids.max() + 1, np.uint64)
        lengths = np.zeros(self._ids.max() + 1, np.int64)
        codes[self._ids] = sizes_to_offsets(self._spans)[:-1].astype(np.uint64) << (
            64 - self._longest
        )
        lengths[self._ids] = self._lengths
        return codes, lengths

    @cached_property
    def _by_bits(self) -> tuple[np.ndarray, np.ndarray]:
        """Decoding table mapping each maximum-length bit string to the ID and length of its leading codeword."""
        return np.repeat(self._ids, self._spans), np.repeat(
            self._lengths.astype(np.uint8), self._spans
        )
