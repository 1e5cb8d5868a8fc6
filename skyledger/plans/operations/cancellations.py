"""Passenger impact of cancelled flights and their next alternatives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import MINUTE, elapsed
from skyledger.functions.numbers import zero_if_null
from skyledger.functions.status import is_cancelled, not_cancelled
from skyledger.operators.joins import look_up
from skyledger.operators.ordered import OrderedGroups, next_non_null
from skyledger.plans.facts import CITY_PAIR, flight_segment_counts
from skyledger.sources.tables import Source, read_tables


def cancelled_flight_alternatives(spark: SparkSession, source: Source) -> DataFrame:
    """Return each cancelled flight's segment count, the next flight on its city pair, and the wait time.

    The next flight may depart at the same time or any time later, and seat availability is ignored. Cancelled
    and operating flights are scanned on one timeline to avoid a range join against all later flights.
    """
    flights, ticket_flights = read_tables(spark, source, "flights_v", "ticket_flights")
    timeline = flights.where(F.col("status").isNotNull()).select(
        *CITY_PAIR,
        "scheduled_departure",
        not_cancelled().alias("operates"),
        "flight_id"
    )
    is_candidate = (
        F.col("operates")
        & F.col("departure_city").isNotNull()
        & F.col("arrival_city").isNotNull()
    )
    cancelled_flights = (
        OrderedGroups.of(
            timeline, CITY_PAIR, ["scheduled_departure", "operates", "flight_id"]
        )
        .scan(
            next=next_non_null(
                F.when(is_candidate, F.struct("flight_id", "scheduled_departure"))
            )
        )
        .where(~F.col("operates"))
        .result()
    )
    cancelled_ids = flights.where(is_cancelled()).select("flight_id")
    segment_counts = flight_segment_counts(
        look_up(ticket_flights, cancelled_ids, "flight_id")
    )
    return cancelled_flights.join(segment_counts, "flight_id", "left").select(
        "flight_id",
        zero_if_null("segment_count").alias("segment_count"),
        F.col("next.flight_id").alias("next_flight_id"),
        elapsed("scheduled_departure", "next.scheduled_departure", MINUTE).alias(
            "wait_minutes"
        ),
    )
