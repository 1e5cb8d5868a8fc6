"""Booking size and lead time distributions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_date, business_month
from skyledger.functions.numbers import div, money_sum
from skyledger.functions.status import has_departed
from skyledger.plans.facts import join_flight_segments, ticket_book_dates
from skyledger.sources.tables import Source, read_with_sized_partitions, read_tables


def booking_size_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return booking counts and monthly shares by booking month and party size, flagging sizes above the month's mean.

    Party size is the number of distinct passenger ids. Unknown bookings are grouped under a null month.
    """
    tickets, bookings = read_tables(spark, source, "tickets", "bookings")
    histogram = (
        tickets.groupBy("book_ref")
        .agg(F.count_distinct("passenger_id").alias("party_size"))
        .join(bookings, "book_ref", "left")
        .groupBy(business_month("book_date").alias("book_month"), "party_size")
        .agg(F.count("*").alias("booking_count"))
    )
    # The window runs on aggregated data: one row per party size, not per booking.
    month_window = Window.partitionBy("book_month")
    month_bookings = F.sum("booking_count").over(month_window)
    month_passengers = F.sum(F.col("party_size") * F.col("booking_count")).over(
        month_window
    )
    return histogram.withColumns(
        {
            "share": F.col("booking_count") / month_bookings,
            "above_mean": F.col("party_size") > div(month_passengers, month_bookings),
        }
    )


def booking_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Return segments sold, revenue and cumulative share sold by departure city and days before departure.

    Only departed flights are included, because only their sales are complete.
    """
    ticket_flights, tickets, bookings, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "tickets", "bookings", "flights_v"
    )
    departed = flights.where(has_departed() & F.col("departure_city").isNotNull())
    days_ahead = F.datediff(
        business_date("scheduled_departure"), business_date("book_date")
    )
    curve = (
        join_flight_segments(departed, ticket_flights, "amount")
        .join(ticket_book_dates(tickets, bookings), "ticket_no")
        .groupBy("departure_city", days_ahead.alias("days_ahead"))
        .agg(F.count("*").alias("segment_count"), money_sum("amount").alias("revenue"))
    )
    # The windows run on aggregated data: one row per day, not per segment.
    city_window = Window.partitionBy("departure_city")
    cumulative_sold = F.sum("segment_count").over(
        city_window.orderBy(F.desc("days_ahead"))
    )
    return curve.withColumn(
        "booked_share", cumulative_sold / F.sum("segment_count").over(city_window)
    )
