"""Passenger cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_month
from skyledger.operators.joins import look_up
from skyledger.plans.facts import filter_tickets_with_passenger
from skyledger.sources.tables import Source, read_tables


def passenger_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of each cohort that booked in each month. Cohorts are by first booking month."""
    tickets, bookings = read_tables(spark, source, "tickets", "bookings")
    active_months = (
        look_up(filter_tickets_with_passenger(tickets), bookings, "book_ref")
        .select("passenger_id", business_month("book_date").alias("month"))
        .distinct()
    )
    # In both windows, a partition has at most one row per month, regardless of how often a passenger books.
    cohort_window = Window.partitionBy("cohort_month")
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("passenger_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        )
        .agg(F.count("*").alias("passengers"))
        .withColumn(
            "retention", F.col("passengers") / F.max("passengers").over(cohort_window)
        )
    )
