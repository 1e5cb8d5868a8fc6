"""Helpers for processing Arrow batches within Spark tasks, in slices of a few megabytes."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skyledger.session import add_package_to_worker_path

SLICE_BYTES = 4 << 20


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives non-null strings and must return one value for each."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_slices(texts))

    add_package_to_worker_path(spark)
    return F.arrow_udf(apply, return_type)("text")


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` without splitting any text. Nulls become empty strings."""
    texts = texts.fill_null("")
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES):
        yield texts[row_slice]


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive items into slices of about ``target_size`` each, without splitting any item."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
        if stop > start
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in a contiguous buffer, followed by the end offset of the last item."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per slice of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per slice of ``values`` between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from field arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
