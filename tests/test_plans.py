"""Use small datasets to check physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.warehouse_load import colocated_ticket_load
from skyledger.operators import pagerank, paths
from skyledger.plans.facts import join_flight_segments
from skyledger.plans.report import bookings, cities, flights
from skyledger.plans.sales.revenue import top_flights_per_city
from skyledger.scratch import materialize
from skyledger.sources.tables import read_tables
from skyledger.sources.warehouse import Warehouse
from tests.sessions import LARGE_DATA_SETTINGS, new_session, physical_plan


@pytest.fixture(scope="module")
def large(spark):
    return new_session(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    )


def shuffle_keys(rows) -> list[str]:
    """Return the first key of each hash-partitioned shuffle, sorted by name."""
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)", physical_plan(rows)))


def test_query_prunes_columns_and_shuffles_each_table_once(large, sample):
    result_df = bookings.most_segments_per_booking(large, sample)
    read_schemas = set(
        re.findall(r"ReadSchema: struct<(.*)>", physical_plan(result_df))
    )
    assert read_schemas == {"ticket_no:string,book_ref:string", "ticket_no:string"}
    assert shuffle_keys(result_df) == ["book_ref", "ticket_no", "ticket_no"]


def test_bucketed_ticket_segment_join_avoids_shuffle(large, sample):
    warehouse = Warehouse.scratch(large)
    colocated_ticket_load(large, sample, warehouse)
    assert shuffle_keys(bookings.most_segments_per_booking(large, warehouse)) == [
        "book_ref"
    ]


@pytest.mark.parametrize(
    "question", [flights.destinations_on_day, flights.mean_daily_departures]
)
def test_city_and_date_filters_are_pushed_down(large, sample, question):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*", physical_plan(question(large, sample))
    )
    for expected in (
        "EqualTo(departure_city",
        "GreaterThanOrEqual(actual_departure",
        "LessThan(actual_departure",
    ):
        assert expected in pushed_filters


@pytest.mark.parametrize(
    "question",
    [flights.top_revenue_flight, flights.quietest_day, flights.long_haul_cities],
)
def test_top_n_queries_avoid_global_sort(large, sample, question):
    plan = physical_plan(question(large, sample))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_flights_applies_window_group_limit_before_shuffle(large, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        physical_plan(top_flights_per_city(large, sample)),
    )


def test_missing_routes_query_avoids_cross_join(large, sample):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin",
        physical_plan(cities.city_pairs_without_route(large, sample)),
    )


def test_non_skewed_segments_use_one_shuffle_for_dedup_and_join(large, sample):
    segments_df = join_flight_segments(
        *read_tables(large, sample, "flights", "ticket_flights"), "amount"
    )
    # One shuffle each for non-skewed segments, flights, and deduplicating segments with hot flight keys.
    assert shuffle_keys(segments_df) == ["flight_id", "flight_id", "ticket_no"]


@pytest.mark.parametrize("module", [paths, pagerank])
def test_graph_iterations_preserve_edge_partitioning(spark, monkeypatch, module):
    plans = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda rows: plans.append(physical_plan(rows)) or materialize(rows),
    )
    edges_df = spark.range(100, numPartitions=4).selectExpr(
        "id % 3 AS src", "id % 5 AS dst", "1 AS weight"
    )
    if module is paths:
        paths.shortest_path_costs(
            spark.sql("SELECT 0 AS search, 0L AS node, 0 AS cost"),
            edges_df,
            F.col("cost") + 1,
        )
    else:
        pagerank.pagerank(edges_df)
    assert "BuildRight" in plans[-1] and "partial_" in plans[-1]
    assert not re.search(
        "Coalesce|SinglePartition|REPARTITION|SortMergeJoin|BuildLeft", plans[-1]
    )
