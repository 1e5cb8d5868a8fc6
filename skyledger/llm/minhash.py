"""Compute shingle sets and one-permutation MinHash sketches for batches of texts."""

from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from skyledger.llm.batches import sizes_to_offsets, pack_lists, pack_struct
from skyledger.llm.words import TokenizedTexts, mix64

SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: binary, buckets: array<long>>"


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that short texts still produce a full-width shingle.
    hashes = np.insert(
        words.hashes()[words.codes], np.repeat(words.offsets[1:], width), 0
    )
    shingles = hashes[:-width]
    for shift in range(1, width):
        shingles = mix64(shingles) + hashes[shift : shift - width]
    shingles = mix64(shingles)
    starts = words.offsets[:-1] + width * np.arange(len(texts))
    counts = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    return [
        _deduplicate_sorted(shingles[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]


def compute_signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """Return the minimum hash in each of ``bins`` equal-width ranges. ``shingles`` must be sorted and non-empty.

    Uses optimal densification (Shrivastava, 2017): an empty bin takes the value of the first non-empty bin in its
    own random probe sequence, which is the same for all sets.
    """
    lower_bounds, probe_ranks = _build_bin_layout(bins)
    min_indices = np.searchsorted(shingles, lower_bounds)
    is_occupied = np.diff(min_indices, append=len(shingles)) > 0
    occupied_bins = np.flatnonzero(is_occupied)
    empty_bins = np.flatnonzero(~is_occupied)
    min_indices[empty_bins] = min_indices[
        occupied_bins[probe_ranks[empty_bins][:, occupied_bins].argmin(axis=1)]
    ]
    return shingles[min_indices]


def sketches(texts: pa.Array, width: int, bands: int, rows: int) -> pa.Array:
    """Return each text's shingle count, 128-bit set fingerprint, and one LSH bucket per band of ``rows`` bins."""
    shingle_sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    signatures = [
        compute_signature(shingles, bands * rows)
        for shingles in shingle_sets
        if len(shingles)
    ]
    buckets = np.arange(bands, dtype=np.uint64)
    for row in np.array(signatures, np.uint64).reshape(-1, rows, bands).swapaxes(0, 1):
        buckets = mix64(buckets + row)
    return pack_struct(
        n_shingles=sizes,
        fingerprint=pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
        buckets=pack_lists(
            buckets.ravel().view(np.int64), sizes_to_offsets((sizes > 0) * bands)
        ),
    )


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Return each text's shingle set as a list of signed 64-bit integers."""
    sets = compute_shingle_sets(texts, width)
    return pack_lists(
        np.concatenate(sets).view(np.int64),
        sizes_to_offsets(np.array([len(s) for s in sets])),
    )


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return (
        np.delete(values, np.flatnonzero(is_duplicate))
        if is_duplicate.any()
        else values
    )


@cache
def _build_bin_layout(bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's lower bound and the rank of every bin in its probe sequence."""
    lower_bounds = np.array([(i << 64) // bins for i in range(bins)], np.uint64)
    random_keys = mix64(np.arange(1, bins * bins + 1, dtype=np.uint64)).reshape(
        bins, bins
    )
    return lower_bounds, random_keys.argsort(axis=1).astype(np.uint16)
