"""Booked journeys and connections, derived from ticket segments.

A ticket's segments are ordered by scheduled departure. A segment continues the previous segment's journey
if it departs from that segment's arrival airport within 24 hours, based on scheduled times.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_date, to_micros, micros_between
from skyledger.functions.numbers import money_sum
from skyledger.functions.status import CANCELLED
from skyledger.operators.ordered import OrderedGroups, previous_non_null, running_sum
from skyledger.plans.facts import AIRPORT_PAIR, CITY_PAIR, join_flight_segments
from skyledger.sources.tables import Source, read_with_sized_partitions

MAX_STOPOVER = timedelta(hours=24)
# A connection is missed if the gap between actual arrival and actual departure is shorter than this.
MIN_ACTUAL_CONNECTION = timedelta(minutes=30)


def ticket_journeys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's numbered journeys with endpoint airports, start and end times, segment count and fare."""
    ticket_flights, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "flights"
    )
    return _journeys(ticket_flights, flights, *AIRPORT_PAIR)


def unserved_pair_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate connecting journeys between cities with no direct route, to measure demand for new routes."""
    ticket_flights, flights, routes = read_with_sized_partitions(
        spark, source, "ticket_flights", "flights_v", "routes"
    )
    join_keys = ["origin_city", "destination_city"]
    return (
        _journeys(ticket_flights, flights, *CITY_PAIR)
        .where(
            (F.col("segment_count") >= 2) & (F.col("origin") != F.col("destination"))
        )
        .groupBy(
            F.col("origin").alias("origin_city"),
            F.col("destination").alias("destination_city"),
        )
        .agg(
            F.count("*").alias("journeys"),
            money_sum("fare").alias("revenue"),
            F.min("segment_count").alias("fewest_segments"),
        )
        .join(routes.select(*CITY_PAIR).toDF(*join_keys), join_keys, "left_anti")
    )


def missed_connections(spark: SparkSession, source: Source) -> DataFrame:
    """Count booked connections, and those broken by a cancellation or delay, per airport and day.

    ``unmeasured`` counts connections whose outcome is unknown because an actual time is missing.
    """
    ticket_flights, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "flights"
    )
    flights = flights.withColumn("cancelled", F.col("status").eqNullSafe(CANCELLED))
    inbound = F.struct(
        "arrival_airport", "scheduled_arrival", "actual_arrival", "cancelled"
    )
    connections = (
        ticket_legs(
            ticket_flights, flights, "actual_departure", "actual_arrival", "cancelled"
        )
        .scan(previous=previous_non_null(inbound))
        .where(_continues_previous())
        .result()
    )
    either_cancelled = F.col("cancelled") | F.col("previous.cancelled")
    connection_micros = micros_between("previous.actual_arrival", "actual_departure")
    return connections.groupBy(
        F.col("departure_airport").alias("airport_code"),
        business_date("previous.scheduled_arrival").alias("connection_date"),
    ).agg(
        F.count("*").alias("connections"),
        F.count_if(either_cancelled).alias("cancelled"),
        F.count_if(~either_cancelled & connection_micros.isNull()).alias("unmeasured"),
        F.count_if(
            ~either_cancelled & (connection_micros < to_micros(MIN_ACTUAL_CONNECTION))
        ).alias("missed"),
    )


def ticket_legs(
    ticket_flights: DataFrame, flights: DataFrame, *columns: str
) -> OrderedGroups:
    """Return each ticket's segments on known flights in departure order, with the schedule and ``columns``."""
    schedule_columns = [
        "ticket_no",
        "flight_id",
        *AIRPORT_PAIR,
        "scheduled_departure",
        "scheduled_arrival",
    ]
    segments = join_flight_segments(
        flights,
        ticket_flights,
        *[name for name in columns if name in ticket_flights.columns]
    )
    legs = segments.select(*dict.fromkeys([*schedule_columns, *columns]))
    return OrderedGroups.of(
        legs,
        ["ticket_no"],
        ["scheduled_departure", "flight_id"],
        sized_by=ticket_flights,
    )


def _continues_previous() -> Column:
    stopover = micros_between("previous.scheduled_arrival", "scheduled_departure")
    same_airport = F.col("previous.arrival_airport") == F.col("departure_airport")
    return same_airport & stopover.between(0, to_micros(MAX_STOPOVER))


def _journeys(
    ticket_flights: DataFrame,
    flights: DataFrame,
    origin_column: str,
    destination_column: str,
) -> DataFrame:
    """Aggregate segments into journeys, taking the origin and destination from the given flight columns."""
    return (
        ticket_legs(
            ticket_flights, flights, "amount", origin_column, destination_column
        )
        .scan(
            previous=previous_non_null(F.struct("arrival_airport", "scheduled_arrival"))
        )
        .scan(
            journey_no=running_sum(F.when(_continues_previous(), 0).otherwise(1)),
            leg=running_sum(F.lit(1)),
        )
        .result()
        .groupBy("ticket_no", F.col("journey_no").cast("int").alias("journey_no"))
        .agg(
            F.min_by(origin_column, "leg").alias("origin"),
            F.max_by(destination_column, "leg").alias("destination"),
            F.min("scheduled_departure").alias("starts_at"),
            F.max_by("scheduled_arrival", "leg").alias("ends_at"),
            F.count("*").alias("segment_count"),
            F.sum("amount").alias("fare"),
        )
    )
