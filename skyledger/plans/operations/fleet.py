"""Flight durations and utilization per aircraft model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import MINUTE, business_month, elapsed
from skyledger.functions.durations import duration_minutes, format_minutes
from skyledger.functions.numbers import zero_if_null
from skyledger.functions.status import has_arrived
from skyledger.plans.facts import flight_segment_counts
from skyledger.sources.tables import Source, read_table, read_tables


def flight_duration_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each flight's durations and overrun in minutes, and its actual duration formatted for the report."""
    scheduled = F.col("scheduled_minutes")
    actual = F.col("actual_minutes")
    return (
        read_table(spark, source, "flights_v")
        .select(
            "flight_id",
            duration_minutes("scheduled_duration").alias("scheduled_minutes"),
            duration_minutes("actual_duration").alias("actual_minutes"),
        )
        .withColumns(
            {
                "overrun_minutes": F.try_subtract(actual, scheduled),
                "actual_text": F.when(actual >= 0, format_minutes(actual)),
            }
        )
    )


def aircraft_monthly_use(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate arrived flights, segments carried and flying minutes per aircraft model and month.

    A flight with a missing timestamp or a negative duration contributes zero minutes.
    """
    flights, ticket_flights, aircrafts = read_tables(
        spark, source, "flights", "ticket_flights", "aircrafts"
    )
    air_minutes = F.greatest(
        elapsed("actual_departure", "actual_arrival", MINUTE), F.lit(0)
    )
    return (
        flights.where(has_arrived())
        .join(flight_segment_counts(ticket_flights), "flight_id", "left")
        .groupBy(
            "aircraft_code", business_month("scheduled_departure").alias("flight_month")
        )
        .agg(
            F.count("*").alias("flight_count"),
            zero_if_null(F.sum("segment_count")).alias("segment_count"),
            F.sum(air_minutes).alias("air_minutes"),
        )
        .join(aircrafts, "aircraft_code", "left")
        .select(
            "aircraft_code",
            "flight_month",
            "model",
            "flight_count",
            "segment_count",
            "air_minutes",
        )
    )
