"""Warehouse tables with idempotent, order-independent batch writes."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import div
from skyledger.operators.extremes import latest_per_key
from skyledger.scratch import materialize
from skyledger.sources.warehouse import Warehouse, partition_filter, partition_values

SHARD = "shard"

_PROPERTY_TEMPLATE = "skyledger.{}"


@dataclass(frozen=True)
class Sharding:
    """Assigns ranges of ``keys_per_run`` consecutive integer keys to at most ``shards`` partitions.

    Updates mostly affect recent, adjacent ids, so a batch touches few shards. The sharding is saved in the
    table properties at creation and stays fixed.
    """

    keys_per_run: int = 2_000
    shards: int = 4096

    def of_table(self, warehouse: Warehouse, name: str) -> Self:
        """Return the table's saved sharding, or this sharding if the table does not exist yet."""
        table_props = warehouse.properties(name) if name in warehouse else {}
        return type(self)(
            *[
                int(table_props.get(key, default))
                for key, default in self.properties().items()
            ]
        )

    def properties(self) -> dict[str, str]:
        return {
            _PROPERTY_TEMPLATE.format(name): str(value)
            for name, value in asdict(self).items()
        }

    def shard(self, key: str) -> Column:
        return F.pmod(div(F.col(key), self.keys_per_run), F.lit(self.shards)).cast(
            "int"
        )


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row for each integer ``key``, as ordered by the ``version`` columns."""

    name: str
    key: str
    version: Sequence[str]
    sharding: Sharding = Sharding()

    def replace(self, warehouse: Warehouse, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which must have unique keys."""
        sharded = rows.withColumn(SHARD, self.sharding.shard(self.key))
        warehouse.overwrite(self.name, sharded, SHARD, self.sharding.properties())

    def merge(self, warehouse: Warehouse, updates: DataFrame) -> list[int]:
        """Upsert a batch, creating the table if needed, and return the rewritten shards."""
        warehouse.finish_pending(self.name)
        sharding = self.sharding.of_table(warehouse, self.name)
        latest = latest_per_key(updates, self.key, self.version)
        updates = materialize(latest.withColumn(SHARD, sharding.shard(self.key)))
        affected_shards = partition_values(updates, SHARD)
        if self.name not in warehouse:
            self.replace(warehouse, updates)
        elif affected_shards:
            existing = warehouse[self.name].where(
                partition_filter(SHARD, affected_shards)
            )
            candidates = existing.join(updates, self.key, "left_semi").unionByName(
                updates
            )
            unchanged = existing.join(updates, self.key, "left_anti")
            merged = unchanged.unionByName(
                latest_per_key(candidates, self.key, self.version)
            )
            warehouse.replace_partitions(self.name, merged, SHARD)
        return affected_shards


@dataclass(frozen=True)
class DeduplicatedTable:
    """An append-only table that drops duplicates however late they arrive. Rows sharing a ``key`` must be identical.

    The table itself serves as the deduplication state, and its files are never rewritten.
    """

    name: str
    key: Sequence[str]
    partition_by: str

    def add(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        properties: dict[str, str] | None = None,
    ) -> DataFrame:
        """Append rows that are not already in the table, and return the full deduplicated batch.

        Duplicates are dropped within each task before any shuffle. Only the batch's partitions are scanned,
        and a small batch is broadcast. If the table does not exist, it is created with ``properties``.
        """
        rows = materialize(rows.distinct())
        join_keys = list(self.key)
        if self.name not in warehouse:
            warehouse.overwrite(self.name, rows, self.partition_by, properties)
        elif partitions := partition_values(rows, self.partition_by):
            existing = (
                warehouse[self.name]
                .where(partition_filter(self.partition_by, partitions))
                .join(rows, join_keys, "left_semi")
            )
            new_rows = rows.join(existing, join_keys, "left_anti")
            warehouse.append(self.name, new_rows.hint("rebalance", self.partition_by))
        return rows
