"""Test that work stays balanced across tasks when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.warehouse_load import colocated_ticket_load
from skyledger.operators import joins, pairs
from skyledger.operators.skew import HOT_GROUP_ROWS_SETTING
from skyledger.plans.passengers.parties import frequent_companions
from skyledger.plans.report import passengers
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import flights
from tests.exports import parse_utc, make_records
from tests.sessions import LARGE_DATA_SETTINGS, new_session, physical_plan

NUM_TASKS = 8


@pytest.fixture(scope="module")
def large(spark):
    """Create a session with AQE disabled so only the library's own skew handling applies."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
    }
    return new_session(
        spark, LARGE_DATA_SETTINGS | settings | {HOT_GROUP_ROWS_SETTING: "200"}
    )


@pytest.fixture
def spreads_of(monkeypatch):
    """Return a helper that spies on a module's join function, recording the largest task's row share per call."""

    def spy_on_join(module, name: str) -> list[float]:
        def join_spy(*args, **kwargs) -> DataFrame:
            joined_df = getattr(joins, name)(*args, **kwargs)
            task_shares.append(max_task_share(joined_df))
            return joined_df

        task_shares = []
        monkeypatch.setattr(module, name, join_spy)
        return task_shares

    return spy_on_join


def max_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    counts = [
        count for _, count in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts) if counts else 0


@pytest.mark.parametrize(
    "question, rows",
    [
        (passengers.lowest_spending_passengers, 1000),
        (passengers.longest_flying_passengers, 1),
    ],
)
def test_join_back_is_balanced_when_top_passenger_is_hot_key(
    large, spreads_of, question, rows
):
    task_shares = spreads_of(passengers, "join_back")
    ids_df = large.range(3000)
    key_expr = "if(id % 3 = 0, 0, id)"
    arrived_df = ids_df.selectExpr(
        "id AS flight_id", "'Arrived' AS status", "'01:00:00' AS actual_duration"
    )
    ticket_cols = [
        f"string({key_expr}) AS {name}"
        for name in ("book_ref", "passenger_id", "passenger_name", "contact_data")
    ]
    tables = {
        "tickets": ids_df.selectExpr("string(id) AS ticket_no", *ticket_cols),
        "ticket_flights": ids_df.selectExpr(
            "string(id) AS ticket_no",
            f"{key_expr} AS flight_id",
            f"{key_expr} AS amount",
        ),
        "flights": arrived_df,
        "flights_v": arrived_df,
    }
    assert question(large, tables).count() == rows
    assert 0 < max(task_shares) < 3 / NUM_TASKS


def test_companion_self_join_is_balanced_with_two_hot_bookings(large, spreads_of):
    task_shares = spreads_of(pairs, "pair_up")
    tickets_df = large.range(900).selectExpr(
        "string(if(id < 600, id % 2, id)) AS book_ref",
        "string(if(id < 600, id DIV 2, id)) AS passenger_id",
    )
    assert frequent_companions(large, {"tickets": tickets_df}).count() == 300 * 299 // 2
    assert 0 < max(task_shares) < 4 / NUM_TASKS


def test_departure_arrival_join_is_balanced_with_hot_flight(large, spreads_of, exports):
    task_shares = spreads_of(flights, "pair_up")
    noon = parse_utc("2016-09-12T12:00")
    events = [
        (i, "update", noon, noon, max(i // 2, 99), ["Departed", "Arrived"][i % 2])
        for i in range(600)
    ]
    folder = exports(
        flight_changes=make_records(
            "change_id change_type changed_at received_at flight_id status", *events
        )
    )
    assert (
        flights.stream_departure_arrival_match(large, folder).count() == 100 * 100 + 200
    )
    assert 0 < max(task_shares) < 4 / NUM_TASKS


def test_colocated_load_avoids_bucket_skew_with_hot_ticket(large):
    ids_df = large.range(3000, numPartitions=NUM_TASKS)
    warehouse = Warehouse.scratch(large)
    tables = {
        "tickets": ids_df.selectExpr("string(id) AS ticket_no"),
        "ticket_flights": ids_df.selectExpr(
            "string(if(id % 3 = 0, 0, id)) AS ticket_no", "id AS flight_id"
        ),
    }
    assert dict(colocated_ticket_load(large, tables, warehouse).collect()) == {
        0: 999,
        1: 2000,
        1000: 1,
    }
    assert max_task_share(warehouse["ticket_flights"].distinct()) < 1.5 / NUM_TASKS
    assert "Exchange" not in physical_plan(warehouse["tickets"].distinct())
