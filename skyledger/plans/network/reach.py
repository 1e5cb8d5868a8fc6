"""Reachability and shortest paths, with no limit on the number of connections."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    MINUTE,
    elapsed,
    to_micros,
    micros_between,
    start_of_day,
)
from skyledger.functions.numbers import div
from skyledger.functions.status import not_cancelled
from skyledger.operators.paths import shortest_path_costs
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    HUB,
    MIN_CONNECTION,
    city_links,
    network_cities,
)
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_table, read_tables

TRAVEL_DAY = date(2016, 9, 13)


def hops_from_hub(spark: SparkSession, source: Source, hub: str = HUB) -> DataFrame:
    """Return each city's minimum hop count from the hub and its predecessor; both are null if unreachable."""
    routes, airports = read_tables(spark, source, "routes", "airports")
    edges = city_links(routes).distinct()
    cities = network_cities(airports, routes)
    initial_state = _initial_search_state(cities.where(F.col("city") == hub))
    hop_counts = shortest_path_costs(initial_state, edges, F.col("cost") + 1).select(
        "node", F.col("cost").cast("int")
    )
    predecessors = (
        edges.join(
            hop_counts.select("node", F.col("cost") + 1).toDF("src", "hops"), "src"
        )
        .groupBy(F.col("dst").alias("city"), "hops")
        .agg(F.min("src").alias("previous_city"))
    )
    return cities.join(hop_counts.toDF("city", "hops"), "city", "left").join(
        predecessors, ["city", "hops"], "left"
    )


def shortest_city_flying_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the minimum scheduled flying minutes per connected city pair, and the fewest legs that achieve it.

    Flights are first aggregated to the fastest per city pair; the search runs on those edges only.
    """
    flights = read_table(spark, source, "flights_v").where(not_cancelled())
    flight_durations = flights.withColumn(
        "minutes", elapsed("scheduled_departure", "scheduled_arrival", MINUTE)
    )
    edges = materialize(
        city_links(flight_durations.where(F.col("minutes") >= 1), "minutes")
        .groupBy("src", "dst")
        .agg(F.min("minutes").alias("minutes"))
    )
    # A leg costs 1 and a minute costs more than all legs combined, so one value orders by minutes, then legs.
    cost = F.col("cost")
    cost_per_minute = edges.count() + 1
    path_costs = shortest_path_costs(
        _initial_search_state(edges.select("src").distinct()),
        edges,
        cost + F.col("minutes") * cost_per_minute + 1,
    )
    return path_costs.where(F.col("search") != F.col("node")).select(
        F.col("search").alias("origin_city"),
        F.col("node").alias("destination_city"),
        div(cost, cost_per_minute).alias("minutes"),
        (cost % cost_per_minute).cast("int").alias("legs"),
    )


def earliest_arrival_from_hub(
    spark: SparkSession,
    source: Source,
    hub: str = HUB,
    travel_day: date = TRAVEL_DAY,
    min_connection: timedelta = MIN_CONNECTION,
) -> DataFrame:
    """Return the earliest scheduled arrival at each airport, starting from the hub on ``travel_day``.

    There is no maximum layover, so the search only needs to expand the earliest arrival at each airport.
    """
    departure = F.col("scheduled_departure")
    arrival = F.col("scheduled_arrival")
    flights = read_table(spark, source, "flights_v").where(
        not_cancelled()
        & (departure >= start_of_day(travel_day))
        & (arrival > departure)
    )
    timetable = flights.select(*AIRPORT_PAIR, departure, arrival).toDF(
        "src", "dst", "leaves", "lands"
    )
    initial_state = (
        flights.where(F.col("departure_city") == hub)
        .groupBy(
            F.col("departure_city").alias("search"),
            F.col("arrival_airport").alias("node"),
        )
        .agg(F.min(arrival).alias("cost"))
    )
    can_connect = micros_between("cost", "leaves") >= to_micros(min_connection)
    earliest_arrivals = shortest_path_costs(
        initial_state, timetable, F.when(can_connect, F.col("lands"))
    )
    return earliest_arrivals.select(
        F.col("node").alias("airport_code"), F.col("cost").alias("earliest_arrival")
    )


def _initial_search_state(cities: DataFrame) -> DataFrame:
    """Initialize one search per city, keyed by that city and starting at zero cost."""
    return cities.toDF("node").withColumns(
        {"search": F.col("node"), "cost": F.lit(0).cast("bigint")}
    )
