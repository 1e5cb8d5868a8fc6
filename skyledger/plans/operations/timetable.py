"""Timetable adherence and peak airport traffic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import MINUTE, business_date, to_micros
from skyledger.functions.numbers import floor_div
from skyledger.functions.status import has_departed, not_cancelled
from skyledger.plans.facts import AIRPORT_PAIR
from skyledger.sources.tables import Source, read_table, read_tables

_SERVICE_KEYS = ["flight_no", *AIRPORT_PAIR]
_PEAK_MINUTES = 60


def timetable_adherence(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures per flight number and airport pair, and those on a weekday or aircraft not in ``routes``.

    Flights with a null aircraft code count as ``unknown_aircraft``, not ``other_aircraft``. ``in_timetable`` is
    false for a service missing from ``routes``, which therefore has no planned weekday or aircraft.
    """
    flights, routes = read_tables(spark, source, "flights", "routes")
    timetable = routes.groupBy(_SERVICE_KEYS).agg(
        F.flatten(F.collect_set("days_of_week")).alias("weekdays"),
        F.collect_set("aircraft_code").alias("fleet"),
    )
    weekday = F.weekday(business_date("scheduled_departure")) + 1
    checks = {
        "other_weekday": F.array_contains("weekdays", F.col("weekday")),
        "other_aircraft": F.array_contains("fleet", F.col("aircraft_code"))
        | F.col("aircraft_code").isNull(),
        "unknown_aircraft": F.col("aircraft_code").isNotNull(),
    }
    return (
        flights.where(has_departed())
        .groupBy(*_SERVICE_KEYS, "aircraft_code", weekday.alias("weekday"))
        .count()
        .join(timetable, _SERVICE_KEYS, "left")
        .groupBy(*_SERVICE_KEYS, F.col("fleet").isNotNull().alias("in_timetable"))
        .agg(
            F.sum("count").alias("flight_count"),
            *[
                F.sum(F.when(passed, 0).otherwise(F.col("count"))).alias(name)
                for name, passed in checks.items()
            ],
        )
    )


def airport_peak_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Count scheduled take-offs and landings per airport and day, and find the busiest 60-minute window.

    The window starts at the minute of one of the day's movements and may extend past midnight. Ties go to
    the earliest start. Cancelled flights are excluded.
    """
    flights = read_table(spark, source, "flights").where(not_cancelled())
    movements = [
        F.struct(
            F.col(f"{endpoint}_airport").alias("airport_code"),
            floor_div(F.unix_micros(f"scheduled_{endpoint}"), to_micros(MINUTE)).alias(
                "minute"
            ),
        )
        for endpoint in ("departure", "arrival")
    ]
    minute = F.col("minute")
    event_date, earliest_window_date = [
        business_date(F.timestamp_micros(start * to_micros(MINUTE)))
        for start in (minute, minute - _PEAK_MINUTES + 1)
    ]
    is_event_date = F.col("movement_date") == event_date
    # Partition size is bounded regardless of traffic: at most one row per minute of a day and the following hour.
    hour_window = (
        Window.partitionBy("airport_code", "movement_date")
        .orderBy(minute)
        .rangeBetween(0, _PEAK_MINUTES - 1)
    )
    peak_minute = F.max_by(minute, F.struct("in_hour", -minute))
    return (
        flights.select(F.inline(F.array(movements)))
        .groupBy("airport_code", minute)
        .count()
        .withColumn(
            "movement_date",
            F.explode(F.array_distinct(F.array(event_date, earliest_window_date))),
        )
        .withColumn("in_hour", F.sum("count").over(hour_window))
        .where(is_event_date)
        .groupBy("airport_code", "movement_date")
        .agg(
            F.sum("count").alias("movements"),
            F.max("in_hour").alias("peak_movements"),
            F.timestamp_micros(peak_minute * to_micros(MINUTE)).alias("peak_start"),
        )
    )
