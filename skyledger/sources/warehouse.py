"""Spark catalog tables with crash-safe writes: rerunning a job recovers from a failure at any point.

A table is overwritten in four steps: write the new rows to a staging table, rename the old table to a backup,
rename the staging table to the target, and only then drop the backup. Until that last step the backup is
authoritative: an exception restores it, and after a crash reads use it until the next write restores it.
Assumes a single writer per table at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import dataclass, field, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.batches import repartition_for_full_files
from skyledger.operators.skew import hot_key_condition
from skyledger.scratch import scratch_database, scratch_path
from skyledger.session import with_settings

_PENDING = "__pending"
_STAGED = "__staged_"
_PREVIOUS = "__previous"

_PARTITIONED_WRITE_SETTINGS = {
    # Hive tables need both settings for dynamic partitioning.
    "hive.exec.dynamic.partition": "true",
    "hive.exec.dynamic.partition.mode": "nonstrict",
    # Coalescing small shuffle partitions would reduce write parallelism without reducing the file count.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
_DYNAMIC_OVERWRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    **_PARTITIONED_WRITE_SETTINGS,
}

# Hive's default text format splits values at newlines, and Spark can't read its null date partition.
_FORMAT_OPTIONS = {"hive": {"fileFormat": "parquet"}}


class TargetIsSourceError(ValueError):
    """Raised when overwriting a table with a DataFrame that reads from it."""


class Buckets(NamedTuple):
    count: int
    column: str


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables of one catalog database.

    ``names`` maps logical table names to catalog names where they differ; a qualified name overrides the
    database. ``format`` is the storage format for new tables, for example 'parquet', 'orc' or 'hive'.
    Tables listed in ``buckets`` are bucketed, so joins and aggregations on the bucket column avoid a shuffle;
    Spark doesn't support this for the 'hive' format. Each bucket is read by a single task, so bucketing is
    skipped when the bucket column has a hot key.
    """

    spark: SparkSession
    database: str
    names: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    buckets: Mapping[str, Buckets] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty database in the shared scratch directory, for runs without an explicit target."""
        return cls(spark, scratch_database(spark)).create(
            scratch_path(spark, "warehouse")
        )

    def create(self, location: str | None = None) -> Self:
        """Create the database if it doesn't exist."""
        statement = f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)}"
        self.spark.sql(
            f"{statement} LOCATION {_quote_literal(location)}"
            if location
            else statement
        )
        return self

    def in_session(self, spark: SparkSession) -> Self:
        """Return a copy bound to another session, such as that of a streaming micro-batch."""
        return replace(self, spark=spark)

    def qualified(self, name: str, suffix: str = "") -> str:
        """Return the quoted, fully qualified table name."""
        return _quote_identifier(self._full_name(name) + suffix)

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self._valid(name)}").collect())

    def partition_column(self, name: str) -> str | None:
        """Return the table's partition column, or ``None`` if it is unpartitioned."""
        return self._partition_column(self._valid(name))

    def __contains__(self, name: str) -> bool:
        return any(
            self.spark.catalog.tableExists(self.qualified(name, suffix))
            for suffix in ("", _PREVIOUS)
        )

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table, refreshing it first to pick up writes from other sessions."""
        table = self._valid(name)
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def overwrite(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table, including its schema, partitions and properties, and return the new table."""
        if name in self and not set(self[name].inputFiles()).isdisjoint(
            rows.inputFiles()
        ):
            raise TargetIsSourceError(
                f"{self.qualified(name)} is both source and target"
            )
        self.finish_pending(name)
        self._publish(
            name,
            self._stage(name, rows, partition_by, self.buckets.get(name), properties),
        )
        return self[name]

    def rewrite(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Rewrite a table by applying ``transform`` to it. The old files are purged, bypassing the trash."""
        self.finish_pending(name)
        staging_table = self._stage(
            name,
            transform(self[name]),
            self.partition_column(name),
            self.buckets.get(name),
        )
        self._publish(name, staging_table, purge=True)
        return self[name]

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table and register their partitions."""
        rows = rows.select(self[name].columns)
        if self.partition_column(name):
            rows = with_settings(rows, _PARTITIONED_WRITE_SETTINGS)
        rows.write.insertInto(self._valid(name))

    def replace_partitions(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str,
        drop_if_empty: Collection = (),
        rows_per_file: int = 0,
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving the files of all other partitions untouched.

        Partitions in ``drop_if_empty`` are dropped if absent from ``rows``. The table is created if missing.
        ``rows`` may read from the target table. Spark's overwrite isn't atomic across partitions, so the new
        data is fully staged first, letting ``finish_pending`` resume after a failure. If ``rows_per_file``
        is set, each partition is written to as few files as that limit allows.
        """
        if name not in self:
            self.overwrite(name, rows, partition_by)
            return
        pending_table = self.qualified(name, _PENDING)
        staging_table = self._stage(
            name, rows.select(self[name].columns).hint("rebalance", partition_by)
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {pending_table}")
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {pending_table}")
        empty_partitions = set(drop_if_empty)
        if empty_partitions:
            empty_partitions -= set(
                partition_values(self.spark.table(pending_table), partition_by)
            )
        self.finish_pending(name, rows_per_file)
        self._drop_partitions(name, partition_by, empty_partitions)

    def finish_pending(self, name: str, rows_per_file: int = 0) -> None:
        """Recover from an interrupted write. Call this before reading a table in order to update it."""
        self._roll_back(name)
        pending_table = self.qualified(name, _PENDING)
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(pending_table):
            return
        self.spark.catalog.refreshTable(pending_table)
        rows = self.spark.table(pending_table)
        if rows_per_file:
            rows = repartition_for_full_files(
                rows, self._partition_column(table), rows_per_file
            )
        # In the default static overwrite mode, this insert would truncate all other partitions.
        settings = {
            **_DYNAMIC_OVERWRITE_SETTINGS,
            "spark.sql.files.maxRecordsPerFile": str(rows_per_file),
        }
        with_settings(rows, settings).write.insertInto(table, overwrite=True)
        self.spark.sql(f"DROP TABLE {pending_table}")

    def _drop_partitions(self, name: str, column: str, values: Collection) -> None:
        literals = [
            "NULL" if value is None else _quote_literal(str(value)) for value in values
        ]
        if literals:
            specs = ", ".join(
                f"PARTITION ({_quote_identifier(column)} = {literal})"
                for literal in literals
            )
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS {specs}")

    def _stage(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        buckets: Buckets | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> str:
        """Write rows to a staging table, named uniquely so files left by a crashed attempt can't block it."""
        staging_table = self.qualified(name, f"{_STAGED}{uuid.uuid4().hex[:12]}")
        if buckets and hot_key_condition(rows, [buckets.column]) is not None:
            logging.getLogger(__name__).warning(
                "%s has a hot %s and is stored without buckets", name, buckets.column
            )
            buckets = None
        writer = _build_writer(
            with_settings(rows, _PARTITIONED_WRITE_SETTINGS) if partition_by else rows,
            partition_by,
            buckets,
        )
        writer.saveAsTable(
            staging_table, format=self.format, **_FORMAT_OPTIONS.get(self.format, {})
        )
        if properties:
            pairs = ", ".join(
                f"{_quote_literal(key)} = {_quote_literal(value)}"
                for key, value in properties.items()
            )
            self.spark.sql(f"ALTER TABLE {staging_table} SET TBLPROPERTIES ({pairs})")
        return staging_table

    def _publish(self, name: str, staging_table: str, purge: bool = False) -> None:
        table = self.qualified(name)
        backup_table = self.qualified(name, _PREVIOUS)
        if not self.spark.catalog.tableExists(table):
            self._rename(staging_table, table)
            return
        try:
            self._rename(table, backup_table)
            self._rename(staging_table, table)
        except BaseException:
            # If the catalog is still unreachable, the next write performs the rollback.
            with suppress(Exception):
                self._roll_back(name)
            raise
        self.spark.sql(
            f"DROP TABLE {backup_table} PURGE"
            if purge
            else f"DROP TABLE {backup_table}"
        )

    def _roll_back(self, name: str) -> None:
        """Restore the backup table, if any, and drop unpublished staging tables."""
        table = self.qualified(name)
        backup_table = self.qualified(name, _PREVIOUS)
        database, _, base_name = self._full_name(name).rpartition(".")
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(database)} LIKE {_quote_literal(base_name + '__*')}"
        )
        for suffix in (row.tableName[len(base_name) :] for row in tables.collect()):
            if suffix == _PREVIOUS:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self._rename(backup_table, table)
            elif suffix.startswith(_STAGED):
                self.spark.sql(f"DROP TABLE {self.qualified(name, suffix)}")

    def _valid(self, name: str) -> str:
        backup_table = self.qualified(name, _PREVIOUS)
        if not self.spark.catalog.tableExists(backup_table):
            return self.qualified(name)
        self._find_moved_partitions(backup_table)
        return backup_table

    def _rename(self, table: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {table} RENAME TO {new_name}")
        self._find_moved_partitions(new_name)

    def _find_moved_partitions(self, table: str) -> None:
        """Repair partition locations, which the in-memory catalog leaves stale when a rename moves the files."""
        if self.spark.conf.get(
            "spark.sql.catalogImplementation"
        ) == "in-memory" and self._partition_column(table):
            self.spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")

    def _partition_column(self, table: str) -> str | None:
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
        )
        return metadata.get("partition_columns", [None])[0]

    def _full_name(self, name: str) -> str:
        table = self.names.get(name, name)
        return table if "." in table else f"{self.database}.{table}"


def partition_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column in ``rows``."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def partition_filter(column: str, values: Collection) -> Column:
    """Build a partition-pruning predicate for the given values; ``None`` selects the null partition."""
    predicate = F.col(column).isin([value for value in values if value is not None])
    return predicate | F.col(column).isNull() if None in values else predicate


def _build_writer(
    rows: DataFrame, partition_by: str | None, buckets: Buckets | None
) -> DataFrameWriter:
    """Build a writer, rebalancing so small partitions or buckets get one file and large ones span several tasks."""
    if buckets:
        writer = (
            rows.hint("rebalance", *buckets)
            .write.bucketBy(*buckets)
            .sortBy(buckets.column)
        )
    else:
        writer = (
            rows.hint("rebalance", partition_by).write if partition_by else rows.write
        )
    return writer.partitionBy(partition_by) if partition_by else writer


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
