"""Reconciliation checks that report mismatches between source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    CITY_PAIR,
    tickets_with_row_counts,
    distinct_segments,
)
from skyledger.sources.schemas import FLIGHT_COLUMNS
from skyledger.sources.tables import Source, read_tables


def flights_view_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return flights that are missing from the table or the view, or that differ, with the mismatched columns."""
    flights, view = read_tables(spark, source, "flights", "flights_v")
    compare_columns = sorted(set(FLIGHT_COLUMNS) - {"flight_id"})
    joined = flights.select(
        "flight_id", F.struct(compare_columns).alias("stored")
    ).join(
        view.select("flight_id", F.struct(compare_columns).alias("viewed")),
        "flight_id",
        "full",
    )
    table_row = F.col("stored")
    view_row = F.col("viewed")
    mismatches = F.concat_ws(
        ",",
        *[
            F.when(~table_row[name].eqNullSafe(view_row[name]), name)
            for name in compare_columns
        ]
    )
    mismatch_type = (
        F.when(view_row.isNull(), "only_in_flights")
        .when(table_row.isNull(), "only_in_view")
        .when(mismatches != "", "different")
    )
    return (
        joined.withColumn("kind", mismatch_type)
        .where(F.col("kind").isNotNull())
        .select(
            "flight_id",
            "kind",
            F.when(F.col("kind") == "different", mismatches).alias("differing_columns"),
        )
    )


def booking_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return bookings whose total differs from the sum of their fares, or with no booking row, tickets or total."""
    bookings, tickets, ticket_flights = read_tables(
        spark, source, "bookings", "tickets", "ticket_flights"
    )
    fares = (
        tickets_with_row_counts(tickets, "book_ref")
        .join(
            distinct_segments(ticket_flights, "amount")
            .groupBy("ticket_no")
            .agg(F.sum("amount").alias("fare")),
            "ticket_no",
            "left",
        )
        .groupBy("book_ref")
        .agg(money_sum("fare").alias("fares"))
    )
    fare_total = zero_if_null("fares").cast(MONEY_TOTAL_TYPE)
    difference = F.col("total_amount") - fare_total
    mismatch_type = (
        F.when(F.col("booked").isNull(), "no_booking")
        .when(F.col("fares").isNull(), "no_tickets")
        .when(F.col("total_amount").isNull(), "no_total")
        .when(difference != 0, "mismatch")
    )
    return (
        bookings.withColumn("booked", F.lit(True))
        .join(fares, "book_ref", "full")
        .select(
            "book_ref",
            mismatch_type.alias("kind"),
            "total_amount",
            fare_total.alias("fare_total"),
            difference.alias("difference"),
        )
        .where(F.col("kind").isNotNull())
    )


def city_name_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the city names in ``flights_v`` and ``routes`` that differ from the airport's city in ``airports``.

    The report matches city names exactly, so each variant spelling or null city drops flights from an answer.
    """
    view, routes, airports = read_tables(
        spark, source, "flights_v", "routes", "airports"
    )
    endpoints = [
        F.struct(F.col(airport).alias("airport_code"), F.col(city).alias("named_city"))
        for airport, city in zip(AIRPORT_PAIR, CITY_PAIR)
    ]

    def explode_endpoints(table_name: str, df: DataFrame) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"), F.inline(F.array(endpoints))
        )

    group_keys = ["table_name", "airport_code", "named_city"]
    return (
        explode_endpoints("flights_v", view)
        .union(explode_endpoints("routes", routes))
        .groupBy(group_keys)
        .agg(F.count("*").alias("mentions"))
        .join(airports, "airport_code")
        .where(~F.col("named_city").eqNullSafe(F.col("city")))
        .select(*group_keys, F.col("city").alias("listed_city"), "mentions")
    )
