"""Fare prediction for flight segments."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import DAY, elapsed, start_of_day
from skyledger.functions.numbers import zero_if_null
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    CABINS,
    join_flight_segments,
    ticket_book_dates,
    with_distance,
)
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_with_sized_partitions

FIRST_PREDICTED_DAY = date(2016, 10, 1)
# Predicted for every segment when there are no training fares to establish a price scale.
FALLBACK_FARE = 1.0

# The late-booking surcharge is a weighted sum of exponential decays with these time constants, in days.
_SURCHARGE_DECAY_SCALES = (3, 10, 30)
# Prior strength: a route's mean residual is shrunk by half when it is based on this many fares.
_PRIOR_FARES = 3


def fare_model(
    spark: SparkSession, source: Source, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return the actual and predicted amount of each segment booked on or after ``first_day``.

    A regression on earlier bookings predicts the log fare from distance, cabin and lead time, so it also
    covers unseen routes. A residual adjustment is then added for each route and cabin.
    The log scale limits the influence of outliers, such as a fare mistyped by a factor of ten.
    """
    ticket_flights, tickets, bookings, flights, airports = read_with_sized_partitions(
        spark, source, "ticket_flights", "tickets", "bookings", "flights", "airports"
    )
    lead_days = F.greatest(elapsed("book_date", "scheduled_departure", DAY), F.lit(0))
    market_keys = [*AIRPORT_PAIR, "fare_conditions"]
    is_past = F.col("book_date") < start_of_day(first_day)
    segments = materialize(
        join_flight_segments(flights, ticket_flights, "fare_conditions", "amount")
        .join(ticket_book_dates(tickets, bookings), "ticket_no")
        .select(
            "ticket_no",
            "flight_id",
            "amount",
            *market_keys,
            lead_days.alias("lead"),
            is_past.alias("past")
        )
    )
    scoring_df = segments.where(~F.col("past"))
    training_df = materialize(
        with_distance(
            segments.where(F.col("past") & (F.col("amount") > 0))
            .groupBy(*market_keys, "lead")
            .agg(F.avg(F.ln("amount")).alias("label"), F.count("*").alias("fares")),
            airports,
        )
    )
    min_label, max_label = training_df.select(F.min("label"), F.max("label")).first()
    if min_label is None:
        return scoring_df.select(
            "ticket_no",
            "flight_id",
            "amount",
            F.lit(FALLBACK_FARE).alias("predicted_amount"),
        )

    trend = _fit_trend(training_df) if min_label < max_label else F.lit(min_label)
    residuals = training_df.groupBy(market_keys).agg(
        (
            F.sum((F.col("label") - trend) * F.col("fares"))
            / (F.sum("fares") + _PRIOR_FARES)
        ).alias("deviation")
    )
    clipped_log_fare = F.least(
        F.greatest(trend + zero_if_null("deviation"), F.lit(min_label)),
        F.lit(max_label),
    )
    return (
        with_distance(scoring_df, airports)
        .join(residuals, market_keys, "left")
        .select(
            "ticket_no",
            "flight_id",
            "amount",
            F.exp(clipped_log_fare).alias("predicted_amount"),
        )
    )


def _fit_trend(training_df: DataFrame) -> Column:
    """Fit the log fare regression and return it as an expression over ``km``, ``fare_conditions`` and ``lead``."""
    log_km = zero_if_null(F.log1p("km"))
    features = [
        log_km,
        log_km**2,
        F.col("km").isNull().cast("double"),
        *[
            F.col("fare_conditions").eqNullSafe(cabin).cast("double")
            for cabin in CABINS[1:]
        ],
        *[F.exp(-F.col("lead") / days) for days in _SURCHARGE_DECAY_SCALES],
    ]
    regression = LinearRegression(weightCol="fares", solver="normal", regParam=1e-6)
    model = regression.fit(
        training_df.withColumn("features", array_to_vector(F.array(features)))
    )
    return sum(
        (feature * float(coef) for feature, coef in zip(features, model.coefficients)),
        F.lit(model.intercept),
    )
