"""Read and write a corpus as a single Huffman-coded stream of token ids, sorted by ascending ``doc_id``.

A token directory holds three Parquet tables, so Spark's commit protocol protects them against task failures:

``codebook``
    ``token_id`` and ``length`` of a canonical Huffman code, built from corpus-wide token frequencies.
``frames``
    Runs of whole documents, with one file per ``shard``. ``offset`` is the frame's token offset within
    its shard. ``bits`` holds the codes, and ``checkpoints`` the bit offset of every 256th code, so each
    block can be decoded independently. ``doc_ids`` and ``doc_lengths`` give the document boundaries.
``shards``
    ``shard`` and ``shard_start``, its global token offset. Written last, so a directory without it is incomplete.
"""

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    add_package_to_worker_path,
    sizes_to_offsets,
    pack_bytes,
    pack_lists,
    slice_by_size,
    iter_text_slices,
    unpack_bytes,
)
from skyledger.llm.huffman import BLOCK_TOKENS, CanonicalCode, compute_code_lengths
from skyledger.llm.tokenizer import load_tokenizer, read_definition, encode_texts
from skyledger.operators.joins import look_up
from skyledger.scratch import scratch_path, short_lived_scratch
from skyledger.session import shuffle_partitions, with_settings

EOS_TOKEN_ID = 2
FRAME_TOKENS = 1 << 18
SHARD_TOKENS = 1 << 26

_DECODE_BATCH_TOKENS = 4 * FRAME_TOKENS
_FRAMES_SCHEMA = "shard int, offset long, doc_ids array<long>, doc_lengths array<long>, checkpoints array<long>, bits binary"
# Each row is either a tokenized document or one task's partial count for a token id.
_TOKENIZED_SCHEMA = "doc_id long, ids binary, token_id long, count long"
# Staging files are temporary, so use the fastest compression that still saves significant space.
_TOKENIZED_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}
# The tokenizer and its caches leave little worker memory for in-flight Arrow batches.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20)}
# Frames are few, large and incompressible. Small row groups limit reader memory usage.
_FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | os.PathLike | None = None,
    end_id: int = EOS_TOKEN_ID,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to the new directory ``path``.

    A null or empty text produces only ``end_id``. All rows are written, including duplicates. Rows with the same
    ``doc_id`` are ordered by a hash of their token ids, and a null ``doc_id`` sorts last. Empty input produces
    files with no frames. ``tokenizer_path`` points to a JSON file in the ``tokenizers`` format.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_path)
    n_ids = max(end_id, *load_tokenizer(definition).get_vocab().values()) + 1
    id_type = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")
    add_package_to_worker_path(spark)
    indexed = (
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
        )
        .mapInArrow(
            partial(_tokenize, definition, id_type, n_ids, end_id), _TOKENIZED_SCHEMA
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    with short_lived_scratch(spark):
        # Stage the token ids so that texts are tokenized only once for both counting and encoding.
        staging_path = scratch_path(spark, "ids")
        with_settings(indexed, _SMALL_ARROW_BATCH_CONF).write.options(
            **_TOKENIZED_WRITE_OPTIONS
        ).parquet(staging_path)
        tokenized = spark.read.schema(indexed.schema).parquet(staging_path)
        is_count = F.col("token_id").isNotNull()
        code, n_tokens = _write_codebook(tokenized.where(is_count), path)
        n_shards = max(shuffle_partitions(spark), n_tokens // SHARD_TOKENS)
        _write_frames(tokenized.where(~is_count), id_type, code, n_shards, path)
    _write_shard_index(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    decode = partial(_decode_documents, _read_codebook(spark, path))
    return _read_frames_with_positions(spark, path).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at positions ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping frame.

    Only the blocks that overlap the range are decoded.
    """
    local_start = F.greatest(F.lit(start) - F.col("start"), F.lit(0))
    local_end = F.least(F.lit(stop) - F.col("start"), F.col("n_tokens"))
    frames_in_range = (
        _read_frames_with_positions(spark, path)
        .withColumns({"first": local_start, "end": local_end})
        .where(F.col("first") < F.col("end"))
    )
    return frames_in_range.mapInArrow(
        partial(_decode_ranges, _read_codebook(spark, path)), "start long, ids binary"
    )


def _write_codebook(partial_counts: DataFrame, path: str) -> tuple[CanonicalCode, int]:
    """Aggregate the per-task token counts, write the codebook, and return the code and total token count."""
    totals = (
        partial_counts.groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("token_id")
    )
    token_ids = totals["token_id"].to_numpy()
    counts = totals["count"].to_numpy()
    lengths = compute_code_lengths(counts)
    codebook = partial_counts.sparkSession.createDataFrame(
        pa.table({"token_id": token_ids, "length": lengths})
    )
    codebook.coalesce(1).write.parquet(f"{path}/codebook")
    return CanonicalCode(token_ids, lengths), int(counts.sum())


def _write_frames(
    tokenized: DataFrame,
    id_type: np.dtype,
    code: CanonicalCode,
    n_shards: int,
    path: str,
) -> None:
    # The row id breaks ties, so that even duplicate rows can be spread across shards.
    sort_keys = [F.asc_nulls_last("doc_id"), F.col("content"), F.col("row")]
    (
        tokenized.withColumn("content", F.xxhash64("ids"))
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "ids")
        .mapInArrow(partial(_encode_shard, code, id_type), _FRAMES_SCHEMA)
        .write.options(**_FRAME_WRITE_OPTIONS)
        .parquet(f"{path}/frames")
    )


def _write_shard_index(spark: SparkSession, path: str) -> None:
    """Write each shard's global token offset. The single-partition window only processes one row per file."""
    shard_window = Window.partitionBy(F.lit(0)).orderBy("shard")
    shards = (
        _read_frames(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start = F.sum("n_tokens").over(shard_window) - F.col("n_tokens")
    shards.select("shard", start.alias("shard_start")).write.parquet(f"{path}/shards")


def _read_codebook(spark: SparkSession, path: str) -> CanonicalCode:
    add_package_to_worker_path(spark)
    codebook = spark.read.parquet(f"{path}/codebook").toArrow()
    return CanonicalCode(codebook["token_id"].to_numpy(), codebook["length"].to_numpy())


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    n_tokens = F.aggregate(
        "doc_lengths", F.lit(0).cast("long"), lambda total, length: total + length
    )
    return (
        spark.read.schema(_FRAMES_SCHEMA)
        .parquet(f"{path}/frames")
        .withColumn("n_tokens", n_tokens)
    )


def _read_frames_with_positions(spark: SparkSession, path: str) -> DataFrame:
    frames = look_up(
        _read_frames(spark, path), spark.read.parquet(f"{path}/shards"), "shard"
    )
    return frames.withColumn("start", F.col("shard_start") + F.col("offset"))


def _tokenize(
    definition: str,
    id_type: np.dtype,
    n_ids: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the tokenized documents followed by their token id counts, which avoids a second scan."""
    counts = np.zeros(n_ids, np.int64)
    eos_bytes = np.array(end_id, id_type).tobytes()
    for batch in batches:
        parts = [
            encode_texts(texts, definition, id_type)
            for texts in iter_text_slices(batch["text"])
        ]
        packed = pc.binary_join_element_wise(pa.concat_arrays(parts), eos_bytes, b"")
        nulls = pa.nulls(len(batch), pa.int64())
        ids = unpack_bytes(packed)[0].view(id_type)
        for start in range(0, len(ids), FRAME_TOKENS):
            counts += np.bincount(ids[start : start + FRAME_TOKENS], minlength=n_ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": packed,
                "token_id": nulls,
                "count": nulls,
            }
        )
    used_ids = np.flatnonzero(counts)
    null_doc_columns = {
        "doc_id": pa.nulls(len(used_ids), pa.int64()),
        "ids": pa.nulls(len(used_ids), pa.binary()),
    }
    yield pa.record_batch(
        {**null_doc_columns, "token_id": used_ids, "count": counts[used_ids]}
    )


def _encode_shard(
    code: CanonicalCode, id_type: np.dtype, rows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frame_offset = 0
    for batch in rows:
        data, offsets = unpack_bytes(batch["ids"])
        lengths = np.diff(offsets) // id_type.itemsize
        for doc_slice in slice_by_size(lengths, FRAME_TOKENS):
            ids = data[offsets[doc_slice.start] : offsets[doc_slice.stop]].view(id_type)
            bits, checkpoints = code.encode(ids)
            list_values = {
                "doc_ids": batch["doc_id"][doc_slice],
                "doc_lengths": lengths[doc_slice],
                "checkpoints": checkpoints,
            }
            columns = {
                name: pack_lists(values, np.array([0, len(values)]))
                for name, values in list_values.items()
            }
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [frame_offset],
                    **columns,
                    "bits": [bits],
                }
            )
            frame_offset += len(ids)


def _iter_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _decode_frames(
    code: CanonicalCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.StructScalar, np.ndarray]]:
    for batch in batches:
        for frame_slice in slice_by_size(
            batch["n_tokens"].to_numpy(), _DECODE_BATCH_TOKENS
        ):
            checkpoints = [
                bit_offsets.values.to_numpy()
                for bit_offsets in batch["checkpoints"][frame_slice]
            ]
            yield from zip(
                batch[frame_slice].to_struct_array(),
                code.decode_each(batch["bits"][frame_slice].to_pylist(), checkpoints),
            )


def _decode_documents(
    code: CanonicalCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame, ids in _decode_frames(code, batches):
        lengths = frame["doc_lengths"].values.to_numpy()
        offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": frame["doc_ids"].values,
                "start": frame["start"].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": pack_bytes(ids.astype("<u4", copy=False), offsets),
            }
        )


def _decode_ranges(
    code: CanonicalCode, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for frame in _iter_frames(batches):
        local_start = frame["first"].as_py()
        local_end = frame["end"].as_py()
        checkpoints = frame["checkpoints"].values.to_numpy()[
            local_start // BLOCK_TOKENS : -(-local_end // BLOCK_TOKENS)
        ]
        ids = code.decode(frame["bits"].as_py(), checkpoints)[
            local_start % BLOCK_TOKENS :
        ][: local_end - local_start]
        yield pa.record_batch(
            {
                "start": [frame["start"].as_py() + local_start],
                "ids": [ids.astype("<u4").tobytes()],
            }
        )
