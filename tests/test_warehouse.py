"""Tests for warehouse table writes and recovery from failed writes."""

from contextlib import suppress
from dataclasses import replace
from datetime import date
from itertools import count, permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.sources.keyed import UpsertTable, Sharding
from skyledger.sources.warehouse import TargetIsSourceError, Warehouse, partition_filter
from tests.compare import files_by_value, rows_of

MONDAY, TUESDAY, WEDNESDAY = (date(2016, 9, day) for day in (12, 13, 14))


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "id int, day date")


@pytest.mark.parametrize("storage", ["parquet", "orc"])
def test_overwrite_replaces_schema_rows_and_partitions(
    spark, warehouse, dated, storage
):
    warehouse = replace(warehouse, format=storage)
    warehouse.overwrite("days", spark.range(5).toDF("other"))
    warehouse.overwrite("days", dated((1, MONDAY), (2, TUESDAY)), "day")
    table_df = warehouse.overwrite("days", dated((3, TUESDAY), (4, None)), "day")
    assert rows_of(table_df) == [(3, TUESDAY), (4, None)]
    assert all(path.endswith(storage) for path in table_df.inputFiles())
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "days"
    ]


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(2))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        warehouse.overwrite(
            "numbers", spark.range(9).select((1 / (F.col("id") - 8)).alias("id"))
        )
    assert rows_of(warehouse["numbers"]) == [(0,), (1,)]


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_crash_before_any_ddl_statement_leaves_table_intact(
    spark, warehouse, dated, monkeypatch, partition_by
):
    old_rows = [(1, MONDAY), (2, None)]
    new_rows = [(3, TUESDAY)]
    run_sql = spark.sql

    def fail_after_ddl_limit(statement: str):
        if (
            not statement.startswith(("SHOW", "DESCRIBE"))
            and next(ddl_counter) >= ddl_limit
        ):
            raise InterruptedError
        return run_sql(statement)

    for ddl_limit in count():
        warehouse.overwrite("days", dated(*old_rows), partition_by)
        assert [
            table.name for table in spark.catalog.listTables(warehouse.database)
        ] == ["days"]
        ddl_counter = count()
        with monkeypatch.context() as patch, suppress(InterruptedError):
            patch.setattr(spark, "sql", fail_after_ddl_limit)
            warehouse.overwrite("days", dated(*new_rows), partition_by)
            break
        assert "days" in warehouse and rows_of(warehouse["days"]) == old_rows
    assert ddl_limit >= 3 and rows_of(warehouse["days"]) == new_rows


def test_failure_between_renames_restores_original_table(spark, warehouse, monkeypatch):
    def fail_on_staging_rename(statement: str, run_sql=spark.sql):
        if "__staged_" in statement and "RENAME" in statement:
            raise InterruptedError
        return run_sql(statement)

    warehouse.overwrite("numbers", spark.range(2))
    monkeypatch.setattr(spark, "sql", fail_on_staging_rename)
    with pytest.raises(InterruptedError):
        warehouse.overwrite("numbers", spark.range(9))
    assert rows_of(spark.table(warehouse.qualified("numbers"))) == [(0,), (1,)]
    assert [table.name for table in spark.catalog.listTables(warehouse.database)] == [
        "numbers"
    ]


def test_overwrite_raises_when_target_is_source(spark, warehouse):
    table_df = warehouse.overwrite("numbers", spark.range(2))
    with pytest.raises(TargetIsSourceError):
        warehouse.overwrite("numbers", table_df.where("id > 0"))


def test_name_mapping_supports_database_qualified_names(spark, warehouse):
    other_warehouse = Warehouse.scratch(spark)
    replace(
        warehouse, names={"numbers": f"{other_warehouse.database}.figures"}
    ).overwrite("numbers", spark.range(1))
    assert "figures" in other_warehouse and "numbers" not in warehouse


def test_replace_partitions_preserves_files_in_other_partitions(warehouse, dated):
    before = files_by_value(
        warehouse.overwrite("days", dated((1, MONDAY), (2, TUESDAY), (3, None)), "day"),
        "day",
    )
    warehouse.replace_partitions(
        "days",
        dated((4, TUESDAY), (5, WEDNESDAY)),
        "day",
        drop_if_empty=[TUESDAY, None],
    )
    assert rows_of(warehouse["days"]) == [(1, MONDAY), (4, TUESDAY), (5, WEDNESDAY)]
    assert files_by_value(warehouse["days"], "day")[MONDAY] == before[MONDAY]


def test_finish_pending_completes_interrupted_partition_swap(
    warehouse, dated, monkeypatch
):
    def raise_interrupted(*_) -> None:
        raise InterruptedError

    warehouse.overwrite("days", dated((1, MONDAY), (2, TUESDAY)), "day")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "finish_pending", raise_interrupted)
        warehouse.replace_partitions("days", dated((3, TUESDAY)), "day")
    warehouse.finish_pending("days")
    assert rows_of(warehouse["days"]) == [(1, MONDAY), (3, TUESDAY)]


def test_partition_filter_handles_null_partition(dated):
    df = dated((1, MONDAY), (2, TUESDAY), (3, None))
    assert rows_of(df.where(partition_filter("day", [MONDAY, None]))) == [
        (1, MONDAY),
        (3, None),
    ]
    assert rows_of(df.where(partition_filter("day", []))) == []


def test_upsert_is_idempotent_and_order_independent(spark, warehouse):
    batches = [
        [(1, 1, "old"), (1, 3, None), (-20, 1, "only")],
        [(1, 2, "late"), (35, 1, "new")],
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        table = UpsertTable(
            f"latest_{i}", "key", ["version"], Sharding(keys_per_run=10, shards=4)
        )
        for batch in [*ordered_batches, ordered_batches[0]]:
            table.merge(
                warehouse,
                spark.createDataFrame(batch, "key bigint, version int, value string"),
            )
        assert rows_of(warehouse[table.name].drop("shard")) == [
            (-20, 1, "only"),
            (1, 3, None),
            (35, 1, "new"),
        ]


def test_merge_rewrites_only_affected_shards(spark, warehouse):
    table = UpsertTable(
        "latest", "id", ["version"], Sharding(keys_per_run=10, shards=4)
    )
    table.replace(warehouse, spark.range(40).withColumn("version", F.lit(1)))
    before = files_by_value(warehouse["latest"], "shard")
    # The merge must use the sharding stored with the table, not the caller's configuration.
    table = replace(table, sharding=Sharding())
    assert table.merge(
        warehouse, spark.range(22, 25).withColumn("version", F.lit(2))
    ) == [2]
    after = files_by_value(warehouse["latest"], "shard")
    assert [shard for shard in before if after[shard] != before[shard]] == [2]
    assert rows_of(warehouse["latest"].groupBy("version").count()) == [(1, 37), (2, 3)]
