"""Questions 14 to 21: aircraft, revenue, flight durations and departures."""

import calendar
from datetime import date, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import BUSINESS_ZONE, business_date, within_days
from skyledger.functions.durations import duration_minutes
from skyledger.functions.numbers import div
from skyledger.functions.status import has_arrived, has_departed, not_cancelled
from skyledger.operators.extremes import top_n
from skyledger.plans.facts import HUB
from skyledger.plans.report.answers import build_answer
from skyledger.plans.report.inputs import ReportInputs
from skyledger.sources.tables import Source, read_table, read_tables

# Default report parameters: the departure city and day, the month for hub departures, and the long-haul criteria.
REPORT_CITY = "Санкт-Петербург"
REPORT_DAY = date(2016, 9, 13)
REPORT_MONTH = date(2016, 9, 1)
LONG_HAUL_MINUTES = 180
LONG_HAUL_CITY_COUNT = 5


def most_flown_model(spark: SparkSession, source: Source) -> DataFrame:
    """14. Return the aircraft model with the most arrived flights, or no row if its code is unknown."""
    flights, aircrafts = read_tables(spark, source, "flights", "aircrafts")
    return _top_aircraft_model(
        14, flights.where(has_arrived()), F.count("*"), aircrafts
    )


def most_carrying_model(spark: SparkSession, source: Source) -> DataFrame:
    """15. Return the aircraft model with the most segments on arrived flights, or no row if its code is unknown."""
    inputs = ReportInputs.of(spark, source)
    flight_totals = (
        inputs["flights"].where(has_arrived()).join(inputs.flight_totals(), "flight_id")
    )
    return _top_aircraft_model(
        15, flight_totals, F.sum("segments"), inputs["aircrafts"]
    )


def minutes_over_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """16. Return total actual minus total scheduled minutes of arrived flights. Each sum skips unparseable values."""
    arrived = read_table(spark, source, "flights_v").where(has_arrived())
    overrun = F.sum(duration_minutes("actual_duration")) - F.sum(
        duration_minutes("scheduled_duration")
    )
    return build_answer(16, arrived, overrun)


def destinations_on_day(
    spark: SparkSession,
    source: Source,
    city: str = REPORT_CITY,
    day: date = REPORT_DAY,
    zone: timezone = BUSINESS_ZONE,
) -> DataFrame:
    """17. Return the distinct destination cities of flights that actually departed from ``city`` on ``day``."""
    departures = _departures(read_table(spark, source, "flights_v"), city, day, 1, zone)
    return build_answer(17, departures, "arrival_city").distinct()


def top_revenue_flight(spark: SparkSession, source: Source) -> DataFrame:
    """18. Return the non-cancelled flight with the highest revenue."""
    inputs = ReportInputs.of(spark, source)
    flight_totals = (
        inputs["flights"]
        .where(not_cancelled())
        .join(inputs.flight_totals(), "flight_id")
    )
    return build_answer(
        18, top_n(flight_totals, F.desc_nulls_last("revenue"), "flight_id"), "flight_id"
    )


def quietest_day(
    spark: SparkSession, source: Source, zone: timezone = BUSINESS_ZONE
) -> DataFrame:
    """19. Return the day with the fewest departures of non-cancelled flights, among days with at least one."""
    flights = read_table(spark, source, "flights").where(
        not_cancelled() & F.col("actual_departure").isNotNull()
    )
    daily_counts = flights.groupBy(
        business_date("actual_departure", zone).alias("day")
    ).count()
    return build_answer(19, top_n(daily_counts, F.asc("count"), "day"), "day")


def mean_daily_departures(
    spark: SparkSession,
    source: Source,
    hub: str = HUB,
    month: date = REPORT_MONTH,
    zone: timezone = BUSINESS_ZONE,
) -> DataFrame:
    """20. Return the hub's mean departures per calendar day in ``month``, rounded down."""
    _, num_days = calendar.monthrange(month.year, month.month)
    departures = _departures(
        read_table(spark, source, "flights_v"),
        hub,
        month.replace(day=1),
        num_days,
        zone,
    )
    return build_answer(20, departures, div(F.count("*"), num_days))


def long_haul_cities(
    spark: SparkSession,
    source: Source,
    minutes: int = LONG_HAUL_MINUTES,
    count: int = LONG_HAUL_CITY_COUNT,
) -> DataFrame:
    """21. Return the top ``count`` departure cities by mean flight duration, where the mean exceeds ``minutes``."""
    flights = read_table(spark, source, "flights_v")
    cities = flights.groupBy("departure_city").agg(
        F.avg(duration_minutes("actual_duration")).alias("mean")
    )
    top_cities = top_n(
        cities.where(F.col("mean") > minutes), F.desc("mean"), "departure_city", count
    )
    return build_answer(21, top_cities, "departure_city")


def _top_aircraft_model(
    question_id: int, flights: DataFrame, measure: Column, aircrafts: DataFrame
) -> DataFrame:
    totals = flights.groupBy("aircraft_code").agg(measure.alias("measure"))
    return build_answer(
        question_id,
        top_n(totals, F.desc("measure"), "aircraft_code").join(
            aircrafts, "aircraft_code"
        ),
        "model",
    )


def _departures(
    flights: DataFrame, city: str, start_date: date, num_days: int, zone: timezone
) -> DataFrame:
    in_period = within_days("actual_departure", start_date, num_days, zone)
    return flights.where((F.col("departure_city") == city) & has_departed() & in_period)
