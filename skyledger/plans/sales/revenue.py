"""Revenue and fares by flight, city, month and cabin. Duplicate rows in the exports are counted once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_month
from skyledger.functions.numbers import money_sum, zero_if_null
from skyledger.functions.status import not_cancelled
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    aircraft_seats,
    cabin_seats,
    distinct_segments,
    flight_sales,
    join_flight_segments,
    ticket_holders,
)
from skyledger.sources.tables import Source, read_with_sized_partitions, read_tables

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def flight_revenue_and_load(spark: SparkSession, source: Source) -> DataFrame:
    """Return the segment count, revenue, seat count, load factor and oversold seats for each flight.

    Overselling is computed per cabin, so empty business seats don't offset an oversold economy cabin.
    ``oversold`` and ``load_factor`` are null if the aircraft's seat count is unknown.
    """
    flights, ticket_flights, seats = read_tables(
        spark, source, "flights", "ticket_flights", "seats"
    )
    cabin_sales = (
        distinct_segments(ticket_flights, "fare_conditions", "amount")
        .groupBy("flight_id", "fare_conditions")
        .agg(F.count("*").alias("sold"), F.sum("amount").alias("amount"))
    )
    excess_sold = F.when(
        F.col("fare_conditions").isNotNull(), F.col("sold") - zero_if_null("seats")
    )
    seat_count = F.col("seat_count")
    return (
        flights.join(cabin_sales, "flight_id", "left")
        .join(cabin_seats(seats), ["aircraft_code", "fare_conditions"], "left")
        .groupBy("flight_id", "aircraft_code")
        .agg(
            zero_if_null(F.sum("sold")).alias("segment_count"),
            money_sum("amount").alias("revenue"),
            F.sum(F.greatest(excess_sold, F.lit(0))).alias("oversold"),
        )
        .join(aircraft_seats(seats), "aircraft_code", "left")
        .select(
            "flight_id",
            "segment_count",
            "revenue",
            zero_if_null(seat_count).alias("seat_count"),
            (F.col("segment_count") / seat_count).alias("load_factor"),
            F.when(seat_count.isNotNull(), F.col("oversold")).alias("oversold"),
        )
    )


def top_flights_per_city(
    spark: SparkSession, source: Source, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` flights by revenue per departure city and month, excluding cancelled flights."""
    flights, ticket_flights = read_tables(spark, source, "flights_v", "ticket_flights")
    rank_window = Window.partitionBy("departure_city", "flight_month").orderBy(
        F.desc("revenue"), "flight_id"
    )
    # Spark applies the row number limit in each task before the shuffle, so hub cities don't cause skew.
    return (
        flights.where(not_cancelled() & F.col("departure_city").isNotNull())
        .join(
            flight_sales(ticket_flights.where(F.col("amount").isNotNull())), "flight_id"
        )
        .withColumn("flight_month", business_month("scheduled_departure"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("departure_city", "flight_month", "place", "flight_id", "revenue")
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up segments, revenue and distinct passengers by month, departure city and cabin.

    ``depth`` is the number of columns a row is grouped by, which distinguishes a subtotal from a null in
    the data. Cancelled flights are excluded.
    """
    ticket_flights, flights, tickets = read_with_sized_partitions(
        spark, source, "ticket_flights", "flights_v", "tickets"
    )
    non_cancelled = flights.where(not_cancelled()).withColumn(
        "flight_month", business_month("scheduled_departure")
    )
    dimensions = ["flight_month", "departure_city", "fare_conditions"]
    return (
        join_flight_segments(non_cancelled, ticket_flights, "fare_conditions", "amount")
        .join(ticket_holders(tickets), "ticket_no", "left")
        .rollup(dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("segment_count"),
            money_sum("amount").alias("revenue"),
            F.count_distinct("passenger_id").alias("passengers"),
        )
        .select("depth", *dimensions, "segment_count", "revenue", "passengers")
    )


def approx_fare_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Return approximate median and upper fare quantiles for each airport pair and cabin.

    Each quantile is an observed fare, with a relative rank error of at most 1 / ``accuracy``. Tasks shuffle
    bounded-size sketches instead of individual fares.
    """
    ticket_flights, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "flights"
    )
    return (
        join_flight_segments(
            flights,
            ticket_flights.where(F.col("amount").isNotNull()),
            "fare_conditions",
            "amount",
        )
        .groupBy(*AIRPORT_PAIR, "fare_conditions")
        .agg(
            F.count("*").alias("fare_count"),
            F.percentile_approx(
                "amount", list(FARE_QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
        .withColumns(
            {
                name: F.col("quantiles")[index]
                for index, name in enumerate(FARE_QUANTILES)
            }
        )
        .drop("quantiles")
    )
