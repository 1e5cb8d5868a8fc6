"""Departure volume and delay metrics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import SECOND, business_date, elapsed
from skyledger.functions.status import has_departed, is_cancelled
from skyledger.operators.ordered import OrderedGroups, group_sum, running_sum
from skyledger.plans.facts import AIRPORT_PAIR
from skyledger.sources.tables import Source, read_table

# A flight is late if its departure delay exceeds this threshold.
LATE_THRESHOLD = timedelta(minutes=15)


def city_daily_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures and destinations per city and day, with a seven-day moving average of departures.

    Gaps between a city's first and last departure dates are filled with zeros, which lowers the average.
    """
    flights = read_table(spark, source, "flights_v").dropna(
        subset=["departure_city", "actual_departure"]
    )
    daily_counts = (
        flights.where(has_departed())
        .groupBy("departure_city", business_date("actual_departure").alias("busy_day"))
        .agg(
            F.count("*").alias("departures"),
            F.count_distinct("arrival_city").alias("destinations"),
        )
    )
    # The windows process one row per day, not per flight. Each row is exploded to fill the date gap after it.
    city_window = Window.partitionBy("departure_city")
    gap_end_date = F.coalesce(
        F.date_sub(F.lead("busy_day").over(city_window.orderBy("busy_day")), 1),
        "busy_day",
    )
    has_departures = F.col("departure_date") == F.col("busy_day")
    return (
        daily_counts.withColumn("until", gap_end_date)
        .withColumn("departure_date", F.explode(F.sequence("busy_day", "until")))
        .select(
            "departure_city",
            "departure_date",
            *[
                F.when(has_departures, F.col(name)).otherwise(0).alias(name)
                for name in ("departures", "destinations")
            ],
        )
        .withColumn(
            "mean_7_days",
            F.avg("departures").over(
                city_window.orderBy("departure_date").rowsBetween(-6, 0)
            ),
        )
    )


def route_punctuality(spark: SparkSession, source: Source) -> DataFrame:
    """Return total, cancelled and late flight counts, and median and p90 delay in seconds, per airport pair.

    The percentiles are exact. They come from cumulative counts over a delay histogram, so no task has
    to hold all of a route's delays in memory.
    """
    flights = read_table(spark, source, "flights")
    delay = F.when(
        has_departed(), elapsed("scheduled_departure", "actual_departure", SECOND)
    )
    histogram = (
        flights.withColumn("delay", delay)
        .groupBy(*AIRPORT_PAIR, "delay")
        .agg(
            F.count("*").alias("flight_count"),
            F.count_if(is_cancelled()).alias("cancelled"),
            F.count("delay").alias("measured"),
            F.count_if(F.col("delay") > LATE_THRESHOLD // SECOND).alias("late"),
        )
    )

    def delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("position") * 100 >= F.col("last_position") * percent,
                F.col("delay"),
            )
        )

    return (
        OrderedGroups.of(histogram, AIRPORT_PAIR, ["delay"], sized_by=flights)
        .scan(
            position=running_sum(F.col("measured")),
            last_position=group_sum(F.col("measured")),
        )
        .result()
        .groupBy(*AIRPORT_PAIR)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("flight_count", "cancelled", "measured", "late")
            ],
            delay_percentile(50).alias("median_delay"),
            delay_percentile(90).alias("p90_delay"),
        )
    )
