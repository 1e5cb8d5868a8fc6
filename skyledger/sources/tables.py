"""Table lookup by name, independent of the storage backend.

Every query takes a ``source``: the path to a folder of Parquet exports, or any object that maps table names
to DataFrames, such as a ``Warehouse``, a ``JdbcSource`` or a plain dict.
"""

import os
from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession

from skyledger.concurrency import run_concurrently
from skyledger.operators.sizing import with_sized_partitions


class Tables(Protocol):
    def __getitem__(self, name: str, /) -> DataFrame: ...


Source = str | os.PathLike | Tables


class ParquetFolder:
    """A folder that stores each table as ``<name>.parquet``, either a single file or a folder of files.

    A table's files are listed on first access, and later lookups reuse that listing.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self._spark = spark
        self._path = os.fspath(path).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._spark.read.parquet(
                f"{self._path}/{name}.parquet"
            )
        return self._opened[name]

    def in_session(self, spark: SparkSession) -> Self:
        """Return a source for the same folder, bound to the given session."""
        return type(self)(spark, self._path)


def resolve_tables(spark: SparkSession, source: Source) -> Tables:
    """Wrap a path in a ``ParquetFolder``; return any other source unchanged."""
    return (
        ParquetFolder(spark, source)
        if isinstance(source, str | os.PathLike)
        else source
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one table from a source."""
    return resolve_tables(spark, source)[name]


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Return the named tables in order. File listing and schema discovery run concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, source, name) for name in names]
    )


def read_with_sized_partitions(
    spark: SparkSession, source: Source, *names: str
) -> list[DataFrame]:
    """Like ``read_tables``, but size scan and shuffle partitions by the largest table's row count.

    A scan task that deduplicates or feeds a shuffle holds all its rows at once, so large tables in a folder or
    warehouse are reopened with smaller splits. Other sources keep their own partitioning.
    """
    tables = resolve_tables(spark, source)
    dfs = read_tables(spark, tables, *names)
    if not hasattr(tables, "in_session"):
        return dfs
    tuned_session = with_sized_partitions(*dfs, later_scans=True).sparkSession
    return (
        dfs
        if tuned_session is dfs[0].sparkSession
        else read_tables(spark, tables.in_session(tuned_session), *names)
    )
