"""Test star schema loads, PII erasure, compaction and schema drift. All personal data is synthetic."""

from collections import defaultdict
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.jobs import mart
from skyledger.jobs.compaction import compact
from skyledger.jobs.deliveries import load_batches
from skyledger.jobs.erasure import erase_inactive_passengers, passenger_data_erasure
from skyledger.jobs.views import flights_view_rebuild
from skyledger.plans.quality.reconciliation import flights_view_reconciliation
from skyledger.sources.schemas import SchemaError, widen_to_schema
from skyledger.sources.tables import read_table
from skyledger.sources.warehouse import Warehouse
from skyledger.sqltext import sql_for
from tests.compare import assert_matches_sql, files_by_value, rows_of
from tests.exports import parse_utc, read_export, make_records

DIMENSION_KEYS = [
    "passenger_key",
    "departure_airport_key",
    "arrival_airport_key",
    "aircraft_key",
]


def test_surrogate_keys_are_stable_across_loads(either_plan, awkward, sample, empty):
    warehouse = Warehouse.scratch(either_plan)
    previous_members = defaultdict(set)
    for folder in (awkward, sample, empty):
        facts_df = mart.sales_mart_load(either_plan, folder, warehouse)
        assert_matches_sql(
            facts_df.drop(*DIMENSION_KEYS), folder, sql_for(mart.sales_mart_load)
        )
        for dimension in (mart.PASSENGERS, mart.AIRPORTS, mart.AIRCRAFT):
            members = rows_of(
                warehouse[dimension.name].select("member_key", dimension.source_id)
            )
            assert members[0] == (mart.UNKNOWN_KEY, None) and previous_members[
                dimension
            ] <= set(members)
            assert all(len(set(values)) == len(members) for values in zip(*members))
            previous_members[dimension] = set(members)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_erasure_pseudonymizes_passenger_ids_one_to_one(spark, request, data):
    folder = request.getfixturevalue(data)
    result_df = passenger_data_erasure(spark, folder)
    masked_id = F.when(
        F.col("erased") & F.col("passenger_id").isNotNull(), "token"
    ).otherwise(F.col("passenger_id"))
    assert_matches_sql(
        result_df.withColumn("passenger_id", masked_id),
        folder,
        sql_for(passenger_data_erasure),
    )

    original_ids = {
        ticket["ticket_no"]: ticket["passenger_id"]
        for ticket in read_export(folder, "tickets")
    }
    id_pairs = {
        (original_ids[row.ticket_no], row.passenger_id) for row in result_df.collect()
    }
    assert (
        len(id_pairs)
        == len(set(original_ids.values()))
        == len({new_id for _, new_id in id_pairs})
    )


def test_erasure_deletes_old_files_and_is_idempotent(either_plan, exports):
    folder = exports(
        bookings=make_records(
            "book_ref book_date",
            ("OLD", parse_utc("2016-08-31T20:59")),
            ("NEW", parse_utc("2016-08-31T21:00")),
        ),
        tickets=make_records(
            "ticket_no book_ref passenger_id passenger_name",
            *[(f"{i}", "OLD", "gone", "Ann") for i in range(5)],
            *[
                ("5", "OLD", "back", "Bob"),
                ("6", "NEW", "back", "Bob"),
                ("7", "???", "timeless", "Cy"),
            ],
            *[("8", "OLD", None, "Di"), ("9", "NEW", None, "Ed")],
        ),
    )
    warehouse = Warehouse.scratch(either_plan)
    old_files = warehouse.overwrite(
        "tickets", read_table(either_plan, folder, "tickets")
    ).inputFiles()
    first_result = rows_of(
        erase_inactive_passengers(either_plan, folder, warehouse, date(2016, 9, 1))
    )
    assert [row[3] for row in first_result] == [None] * 5 + [
        "Bob",
        "Bob",
        "Cy",
        None,
        "Ed",
    ]
    assert not any(Path(urlparse(uri).path).exists() for uri in old_files)
    assert [
        table.name for table in either_plan.catalog.listTables(warehouse.database)
    ] == ["tickets"]
    assert (
        rows_of(
            erase_inactive_passengers(either_plan, folder, warehouse, date(2016, 9, 1))
        )
        == first_result
    )


def test_compaction_minimizes_file_count_and_recovers_from_interruption(
    either_plan, monkeypatch
):
    warehouse = Warehouse.scratch(either_plan)
    day = (
        F.when(F.col("id") < 95, 1)
        .when(F.col("id") < 105, None)
        .when(F.col("id") < 115, 2)
        .otherwise(3)
    )
    df = either_plan.range(120, numPartitions=24).withColumn("day", day)
    df.write.saveAsTable(warehouse.qualified("days"), partitionBy="day")
    files_before = files_by_value(warehouse["days"], "day")
    original_finish = Warehouse.finish_pending

    def interrupt_before_swap(self, name: str, rows_per_file: int = 0) -> None:
        if rows_per_file:
            raise InterruptedError
        original_finish(self, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "finish_pending", interrupt_before_swap)
        compact(warehouse, "days", 10)
    counts_df = compact(warehouse, "days", 10).drop("files_before")
    assert rows_of(counts_df) == [(None, 1, 10), (1, 10, 95), (2, 1, 10), (3, 1, 5)]
    assert rows_of(warehouse["days"]) == rows_of(df)

    files_after = files_by_value(warehouse["days"], "day")
    assert files_after[3] == files_before[3]
    assert all(
        row.files_before == row.files_after
        for row in compact(warehouse, "days", 10).collect()
    )
    assert files_by_value(warehouse["days"], "day") == files_after


@pytest.mark.parametrize(
    "wanted, accepted, refused",
    [
        (
            "bigint",
            ["tinyint", "int", "decimal(18,0)"],
            ["string", "double", "decimal(19,0)", "decimal(5,1)"],
        ),
        (
            "decimal(10,2)",
            ["decimal(6,2)", "decimal(8,0)", "smallint"],
            ["decimal(10,1)", "decimal(6,3)", "int"],
        ),
        ("double", ["float", "int"], ["bigint", "decimal(6,2)"]),
        ("array<int>", ["array<smallint>"], ["array<bigint>", "int"]),
        ("timestamp", [], ["date", "timestamp_ntz"]),
        ("string", [], ["int"]),
    ],
)
def test_type_widening_allows_only_lossless_casts(spark, wanted, accepted, refused):
    schema = StructType.fromDDL(f"value {wanted}")
    for dtype in accepted:
        assert widen_to_schema(
            spark.sql(f"SELECT NULL::{dtype} AS value"), "table", schema
        ).dtypes == [("value", wanted)]
    for dtype in refused:
        with pytest.raises(SchemaError, match="value is"):
            widen_to_schema(
                spark.sql(f"SELECT NULL::{dtype} AS value"), "table", schema
            )


def test_rejected_batch_leaves_table_unchanged(spark, warehouse):
    warehouse.overwrite(
        "segments", spark.createDataFrame([], "flight_id bigint, amount decimal(10,2)")
    )
    batches = [
        "1.5 AS amount, 7 AS flight_id",
        "'8' AS flight_id",
        "7L AS flight_id, 2::DECIMAL(10,2) AS amount",
    ]
    assert rows_of(
        load_batches(
            warehouse, "segments", [spark.sql(f"SELECT {row}") for row in batches]
        )
    ) == [
        (1, True, "amount,flight_id", 1, 1, 1.5),
        (2, False, "amount,flight_id", 1, 1, 1.5),
        (3, True, "", 2, 1, 3.5),
    ]


def test_rebuilt_view_reconciles_with_flights_table(spark, awkward):
    tables = {
        "flights": read_table(spark, awkward, "flights"),
        "flights_v": flights_view_rebuild(spark, awkward),
    }
    assert flights_view_reconciliation(spark, tables).isEmpty()
