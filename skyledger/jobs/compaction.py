"""Compact the small files that frequent batch loads and streaming writes leave in a partitioned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import div
from skyledger.operators.joins import join_back
from skyledger.scratch import materialize
from skyledger.sources.warehouse import Warehouse, partition_filter, partition_values

ROWS_PER_FILE = 5_000_000


def compact(
    target: Warehouse, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite each partition into the fewest files of at most ``rows_per_file`` rows, skipping those already compact.

    Returns ``files_before``, ``files_after`` and ``row_count`` per partition, as measured in storage.
    If interrupted, a rerun completes the compaction without losing or duplicating rows.
    """
    target.finish_pending(table)
    column = target.partition_column(table)
    if column is None:
        raise ValueError(f"{target.qualified(table)} has no partitions")
    before = materialize(_get_partition_file_stats(target[table], column))
    min_files = div(F.col("row_count") + rows_per_file - 1, rows_per_file)
    is_compact = (F.col("files") == min_files) & (F.col("fullest") <= rows_per_file)
    if partitions_to_compact := partition_values(before.where(~is_compact), column):
        rows = target[table].where(partition_filter(column, partitions_to_compact))
        target.replace_partitions(table, rows, column, rows_per_file=rows_per_file)
    after = _get_partition_file_stats(target[table], column).select(
        column, F.col("files").alias("files_after"), "row_count"
    )
    return join_back(
        before.select(column, F.col("files").alias("files_before")), after, column
    )


def _get_partition_file_stats(rows: DataFrame, column: str) -> DataFrame:
    """Return each partition's file count (``files``), ``row_count`` and maximum rows per file (``fullest``)."""
    return (
        rows.select(column, F.input_file_name().alias("_file"))
        .groupBy(column, "_file")
        .agg(F.count("*").alias("_rows"))
        .groupBy(column)
        .agg(
            F.count("*").alias("files"),
            F.sum("_rows").alias("row_count"),
            F.max("_rows").alias("fullest"),
        )
    )
