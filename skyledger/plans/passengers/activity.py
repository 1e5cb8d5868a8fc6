"""Booking, spend and flight metrics per passenger. Duplicate source rows are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.durations import duration_minutes
from skyledger.functions.numbers import MONEY_TOTAL_TYPE, money_sum, zero_if_null
from skyledger.functions.status import has_arrived, not_cancelled
from skyledger.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    running_sum,
)
from skyledger.operators.sizing import with_sized_partitions
from skyledger.plans.facts import (
    tickets_with_row_counts,
    join_flight_segments,
    ticket_holders,
    filter_tickets_with_passenger,
)
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_with_sized_partitions

# Change in the active segment count per event. Ends sort first on ties, so back-to-back segments don't overlap.
_STARTS, _ENDS = 1, -1


def passenger_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate bookings, tickets, segments, spend on non-cancelled flights and minutes flown per passenger."""
    tickets, ticket_flights, flights = read_with_sized_partitions(
        spark, source, "tickets", "ticket_flights", "flights_v"
    )
    operated_flights = flights.where(not_cancelled()).select(
        "flight_id",
        F.lit(True).alias("operated"),
        F.when(has_arrived(), duration_minutes("actual_duration")).alias("minutes"),
    )
    ticket_totals = (
        join_flight_segments(operated_flights, ticket_flights, "amount", how="left")
        .groupBy("ticket_no")
        .agg(
            F.count("*").alias("segments"),
            F.sum(F.when(F.col("operated"), F.col("amount"))).alias("spend"),
            F.sum("minutes").alias("minutes"),
        )
    )
    return (
        tickets_with_row_counts(
            filter_tickets_with_passenger(
                with_sized_partitions(tickets, ticket_flights)
            ),
            "passenger_id",
            "book_ref",
        )
        .join(ticket_totals, "ticket_no", "left")
        .groupBy("passenger_id")
        .agg(
            F.count_distinct("book_ref").alias("booking_count"),
            F.count("*").alias("ticket_count"),
            zero_if_null(F.sum("segments")).alias("segment_count"),
            money_sum("spend").alias("spend"),
            zero_if_null(F.sum("minutes")).alias("flown_minutes"),
        )
    )


def segment_share_of_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each paid segment of a non-cancelled flight with its passenger's total and running spend."""
    ticket_flights, tickets, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "tickets", "flights"
    )
    segments = materialize(
        join_flight_segments(
            flights.where(not_cancelled()),
            ticket_flights.where(F.col("amount").isNotNull()),
            "amount",
        )
        .join(ticket_holders(tickets), "ticket_no")
        .select(
            "ticket_no", "flight_id", "passenger_id", "amount", "scheduled_departure"
        )
    )
    amount = F.col("amount")
    return (
        OrderedGroups.of(
            segments,
            ["passenger_id"],
            ["scheduled_departure", "flight_id", "ticket_no"],
        )
        .scan(total=group_sum(amount), so_far=running_sum(amount))
        .result()
        .select(
            "ticket_no",
            "flight_id",
            "passenger_id",
            "amount",
            F.col("total").cast(MONEY_TOTAL_TYPE).alias("passenger_total"),
            F.col("so_far").cast(MONEY_TOTAL_TYPE).alias("running_total"),
            F.try_divide(amount.cast("double"), F.col("total").cast("double")).alias(
                "share"
            ),
        )
    )


def overlapping_passenger_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Find passenger ids booked on overlapping flights, which indicates double bookings or shared documents.

    A sweep line over each passenger's events counts overlapping pairs without materializing them: a segment
    overlaps every segment that is still active when it starts.
    """
    tickets, ticket_flights, flights = read_with_sized_partitions(
        spark, source, "tickets", "ticket_flights", "flights"
    )
    valid_flights = flights.where(
        not_cancelled() & (F.col("scheduled_arrival") > F.col("scheduled_departure"))
    )
    segments = materialize(
        join_flight_segments(valid_flights, ticket_flights)
        .join(ticket_holders(tickets), "ticket_no")
        .select("passenger_id", "ticket_no", "scheduled_departure", "scheduled_arrival")
    )
    event_structs = [
        F.struct(F.col(time_col).alias("time"), F.lit(delta).alias("step"))
        for time_col, delta in (
            ("scheduled_departure", _STARTS),
            ("scheduled_arrival", _ENDS),
        )
    ]
    events = segments.select(
        "passenger_id", "ticket_no", F.inline(F.array(event_structs))
    )
    is_start = F.col("step") == _STARTS
    overlap_count = F.col("under_way") - 1
    return (
        OrderedGroups.of(events, ["passenger_id"], ["time", "step", "ticket_no"])
        .scan(
            under_way=running_sum(F.col("step")), next_step=next_non_null(F.col("step"))
        )
        .where(is_start)
        .result()
        .groupBy("passenger_id")
        .agg(
            F.count("*").alias("segment_count"),
            F.count_if((overlap_count > 0) | (F.col("next_step") == _STARTS)).alias(
                "overlapping_segments"
            ),
            F.sum(overlap_count).alias("overlapping_pairs"),
        )
        .where(F.col("overlapping_pairs") > 0)
    )
