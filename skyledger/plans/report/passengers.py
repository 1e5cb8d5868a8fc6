"""Questions 8 and 9: passengers with the lowest or highest total. Null passenger ids count as one passenger.

Totals are aggregated per ticket and then per passenger, on narrow rows. Names and contact details are
joined only for the selected passengers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.durations import format_minutes
from skyledger.operators.extremes import filter_by_extreme
from skyledger.operators.joins import fits_broadcast, join_back
from skyledger.operators.sets import repeat_rows
from skyledger.operators.skew import hot_key_condition
from skyledger.plans.report.answers import build_answer, concat_fields
from skyledger.plans.report.inputs import SharedInputs
from skyledger.scratch import materialize
from skyledger.sources.tables import Source

_PASSENGER_COLUMNS = ("passenger_id", "passenger_name", "contact_data")


def lowest_spending_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Question 8: Return the lowest spenders on non-cancelled flights and their total, one row per segment."""
    tickets = _tickets_with_extreme_total(
        spark, source, "spend", F.min, "charged_segments"
    )
    return build_answer(
        8,
        repeat_rows(tickets.distinct(), "charged_segments"),
        concat_fields(*_PASSENGER_COLUMNS, "total"),
    )


def longest_flying_passengers(spark: SparkSession, source: Source) -> DataFrame:
    """Question 9: Return the passengers with the most time on arrived flights, and that time.

    Each passenger has one row per distinct name and contact.
    """
    tickets = _tickets_with_extreme_total(
        spark, source, "minutes", F.max, "flown_segments"
    )
    return build_answer(
        9, tickets, concat_fields(*_PASSENGER_COLUMNS, format_minutes(F.col("total")))
    ).distinct()


def _tickets_with_extreme_total(
    spark: SparkSession,
    source: Source,
    measure: str,
    extreme: Callable[[str], Column],
    segments: str,
) -> DataFrame:
    """Return ticket rows and their ``segments`` count for passengers with the minimum or maximum ``total``.

    Tickets with a zero count are excluded. Segments are scanned once. If the selected passengers fit in a
    broadcast, their tickets are found without shuffling the tickets table.
    """
    inputs = SharedInputs.of(spark, source, measures=[segments, measure])
    totals = inputs.passenger_totals().select(
        "passenger_id", F.col(measure).alias("total")
    )
    selected = materialize(filter_by_extreme(totals, extreme, "total"))
    if fits_broadcast(selected):
        selected, is_hot = F.broadcast(selected), None
    else:
        is_hot = hot_key_condition(inputs["tickets"], ["passenger_id"])
    segment_counts = join_back(
        inputs.ticket_totals().where(F.col(segments) > 0),
        selected,
        "passenger_id",
        hot=is_hot,
    )
    details = join_back(
        inputs["tickets"].select("ticket_no", *_PASSENGER_COLUMNS),
        selected,
        "passenger_id",
        hot=is_hot,
    )
    return details.join(segment_counts.select("ticket_no", segments), "ticket_no")
