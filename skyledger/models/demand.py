"""Passenger demand forecasting by departure city."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import DAY, business_date, start_of_day
from skyledger.functions.numbers import div, zero_if_null
from skyledger.functions.status import not_cancelled
from skyledger.plans.facts import flight_segment_counts
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_tables

FIRST_FORECAST_DAY = date(2016, 10, 10)
FORECAST_DAYS = 14

# Exponential decay: the weight of each week relative to the following week.
_WEEKLY_DECAY = 0.85
# Weight of a city's own weekly seasonality when blended with the network-wide seasonality.
_OWN_PATTERN_WEIGHT = 0.5


def city_demand_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_FORECAST_DAY,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Return forecast and booked departing passengers per city and day, starting at ``first_day``.

    Only earlier days are used for training. A city's demand on a weekday is its exponentially weighted mean
    over past weeks. Because small cities are noisy, this is blended with a pooled estimate: the city's weekly
    total multiplied by that weekday's share of network-wide demand.
    """
    ticket_flights, flights = read_tables(spark, source, "ticket_flights", "flights_v")
    before_horizon_end = F.col("scheduled_departure") < start_of_day(
        first_day + days * DAY
    )
    daily_demand = materialize(
        flights.where(
            not_cancelled() & F.col("departure_city").isNotNull() & before_horizon_end
        )
        .join(flight_segment_counts(ticket_flights), "flight_id")
        .groupBy(
            "departure_city",
            F.datediff(business_date("scheduled_departure"), F.lit(first_day)).alias(
                "day"
            ),
        )
        .agg(F.sum("segment_count").alias("demand"))
    )
    day = F.col("day")
    weekday = F.pmod("day", F.lit(7))
    history = daily_demand.where(day < 0)
    earliest_day = history.select(zero_if_null(F.min(day))).first()[0]

    # Each weekday's weights sum to 1 over all its past dates, including dates with no demand.
    weeks_ago = div(-day - 1, 7)
    n_weeks = div(weekday - earliest_day, 7)
    weight = (
        _WEEKLY_DECAY**weeks_ago * (1 - _WEEKLY_DECAY) / (1 - _WEEKLY_DECAY**n_weeks)
    )
    weekday_means = [
        zero_if_null(F.sum(F.when(weekday == n, weight * F.col("demand"))))
        for n in range(7)
    ]
    city_profiles = history.groupBy("departure_city").agg(
        F.array(weekday_means).alias("week"), sum(weekday_means).alias("weekly")
    )
    network_shares = city_profiles.select(
        [zero_if_null(F.sum(F.col("week")[n]) / F.sum("weekly")) for n in range(7)]
    ).first()

    city_estimate = F.get("week", weekday)
    pooled_estimate = F.col("weekly") * F.get(F.lit(list(network_shares)), weekday)
    return (
        city_profiles.withColumn("day", F.explode(F.lit(list(range(days)))))
        .join(daily_demand, ["departure_city", "day"], "left")
        .select(
            "departure_city",
            F.date_add(F.lit(first_day), day).alias("forecast_date"),
            zero_if_null("demand").alias("actual"),
            (
                _OWN_PATTERN_WEIGHT * city_estimate
                + (1 - _OWN_PATTERN_WEIGHT) * pooled_estimate
            ).alias("forecast"),
        )
    )
