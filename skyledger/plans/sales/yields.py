"""Yield metrics for comparing routes of different lengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_month
from skyledger.functions.numbers import money_sum, zero_if_null
from skyledger.functions.status import has_departed
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    aircraft_seats,
    flight_sales,
    with_distance,
)
from skyledger.sources.tables import Source, read_tables


def route_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Return traffic, capacity and revenue per passenger-kilometre of departed flights by airport pair and month.

    ``load_factor`` covers only flights with a known seat count. Distance-based metrics are null if either
    airport's coordinates are unknown.
    """
    flights, ticket_flights, seats, airports = read_tables(
        spark, source, "flights", "ticket_flights", "seats", "airports"
    )
    sold_with_known_capacity = F.sum(
        F.when(F.col("seat_count").isNotNull(), zero_if_null("segment_count"))
    )
    monthly_totals = (
        flights.where(has_departed())
        .join(flight_sales(ticket_flights), "flight_id", "left")
        .join(aircraft_seats(seats), "aircraft_code", "left")
        .groupBy(
            *AIRPORT_PAIR, business_month("scheduled_departure").alias("flight_month")
        )
        .agg(
            F.count("*").alias("flight_count"),
            zero_if_null(F.sum("segment_count")).alias("segment_count"),
            zero_if_null(F.sum("seat_count")).alias("seats_offered"),
            money_sum("revenue").alias("revenue"),
            (sold_with_known_capacity / F.sum("seat_count")).alias("load_factor"),
        )
    )
    passenger_km = F.col("segment_count") * F.col("km")
    return with_distance(monthly_totals, airports).select(
        *monthly_totals.columns,
        passenger_km.alias("passenger_km"),
        F.try_divide(F.col("revenue"), passenger_km).alias("revenue_per_passenger_km"),
    )
