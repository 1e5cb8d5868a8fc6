"""Questions 1 to 7: passenger and segment counts per booking.

A booking's size is its number of ticket rows with a non-null passenger id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import div, zero_if_null
from skyledger.operators.extremes import filter_by_extreme
from skyledger.operators.joins import look_up
from skyledger.operators.sets import distinct_sets
from skyledger.plans.report.answers import build_answer, concat_fields
from skyledger.plans.report.inputs import ReportInputs
from skyledger.scratch import materialize
from skyledger.sources.tables import Source

LISTED_BOOKING_SIZE = 3


def largest_booking(spark: SparkSession, source: Source) -> DataFrame:
    """1. Return the maximum number of passengers in one booking, or null if there are no tickets."""
    return build_answer(
        1, ReportInputs.of(spark, source).booking_sizes(), F.max("size")
    )


def bookings_above_mean_size(spark: SparkSession, source: Source) -> DataFrame:
    """2. Count the bookings larger than the mean, defined as total ticket rows divided by total bookings."""
    histogram = (
        ReportInputs.of(spark, source)
        .booking_sizes()
        .groupBy("size", "ticket_rows")
        .count()
    )
    # An integer exceeds the mean if and only if it exceeds the mean's floor, so integer division is enough.
    floored_mean = histogram.select(
        div(F.sum(F.col("ticket_rows") * F.col("count")), F.sum("count"))
    )
    return build_answer(
        2,
        histogram.where(F.col("size") > floored_mean.scalar()),
        zero_if_null(F.sum("count")),
    )


def repeated_largest_parties(spark: SparkSession, source: Source) -> DataFrame:
    """3. Count the passenger lists that occur more than once among the largest bookings.

    Lists are compared as multisets: they must contain the same ids with the same counts.
    """
    inputs = ReportInputs.of(spark, source)
    largest_bookings = materialize(
        filter_by_extreme(
            inputs.booking_sizes().select("book_ref", "size"), F.max, "size"
        )
    )
    entries = (
        look_up(inputs["tickets"], largest_bookings, "book_ref")
        # If every passenger id is null, all bookings share the same list: a single entry with a count of zero.
        .where(F.col("passenger_id").isNotNull() | (F.col("size") == 0))
        .groupBy("book_ref", "size", "passenger_id")
        .agg(F.count("passenger_id").alias("times"))
        .select("book_ref", "size", F.struct("passenger_id", "times").alias("entry"))
    )
    return build_answer(
        3, distinct_sets(entries, "book_ref", "entry"), F.count_if(F.col("groups") > 1)
    )


def three_passenger_bookings(
    spark: SparkSession, source: Source, size: int = LISTED_BOOKING_SIZE
) -> DataFrame:
    """4. Return every ticket row in bookings of the given size, with passenger and contact details."""
    inputs = ReportInputs.of(spark, source)
    matching_bookings = materialize(
        inputs.booking_sizes().where(F.col("size") == size).select("book_ref")
    )
    tickets = look_up(inputs["tickets"], matching_bookings, "book_ref")
    return build_answer(
        4,
        tickets,
        concat_fields("book_ref", "passenger_id", "passenger_name", "contact_data"),
    )


def most_segments_per_booking(spark: SparkSession, source: Source) -> DataFrame:
    """5. Return the maximum number of segments in one booking."""
    return _most_segments(5, spark, source, "book_ref")


def most_segments_per_booking_passenger(
    spark: SparkSession, source: Source
) -> DataFrame:
    """6. Return the maximum number of segments for one passenger within one booking."""
    return _most_segments(6, spark, source, "book_ref", "passenger_id")


def most_segments_per_passenger(spark: SparkSession, source: Source) -> DataFrame:
    """7. Return the maximum number of segments for one passenger. Null ids are grouped as a single passenger."""
    return build_answer(
        7,
        ReportInputs.of(spark, source).passenger_totals("segments"),
        F.max("segments"),
    )


def _most_segments(
    question_id: int, spark: SparkSession, source: Source, *keys: str
) -> DataFrame:
    tickets = ReportInputs.of(spark, source).ticket_totals("segments")
    return build_answer(
        question_id,
        tickets.groupBy(*keys).agg(F.sum("segments").alias("total")),
        F.max("total"),
    )
