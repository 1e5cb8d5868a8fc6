"""Rebooking of passengers from cancelled flights onto later ones.

A ticket's segments from its first cancelled flight onward are rebooked as one unit. Each cancelled leg moves
to a later flight between the same airports, as does each operating leg that would then be missed.
Rebooking is all-or-nothing, so no passenger is stranded partway through an itinerary.

Passengers on one booking who share those flights form a party and are rebooked together, each in the cabin
they paid for. Rebooking never exceeds a cabin's capacity. Seats released by a party aren't offered again.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import MINUTE, elapsed
from skyledger.functions.numbers import zero_if_null
from skyledger.functions.status import is_cancelled, not_cancelled
from skyledger.operators.joins import join_back, look_up
from skyledger.operators.ordered import group_sum, running_sum
from skyledger.operators.skew import hot_key_condition
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    CABINS,
    MIN_CONNECTION,
    distinct_tickets,
    join_flight_segments,
)
from skyledger.plans.journeys.itineraries import ticket_legs
from skyledger.plans.operations.queues import FREE_SEAT_COLUMNS, NEEDED_SEAT_COLUMNS
from skyledger.plans.operations.seating import assign_seats
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_tables

REBOOKED = "rebooked"
NO_SEATS = "no_seats"
MISSES_CONNECTION = "misses_connection"


def disruption_rebooking(
    spark: SparkSession, source: Source, min_connection: timedelta = MIN_CONNECTION
) -> DataFrame:
    """Return one row per ``cancelled`` or rebooked segment, with its new flight and delay or the failure reason.

    ``outcome`` is 'rebooked' if the party has seats for its whole itinerary, 'no_seats' if no later flight has
    capacity for its first leg, and 'misses_connection' if the first leg can be rebooked but a later leg can't.
    """
    flights, ticket_flights, tickets, seats = read_tables(
        spark, source, "flights", "ticket_flights", "tickets", "seats"
    )
    segments = materialize(_remaining_segments(flights, ticket_flights, tickets))
    assignments = assign_seats(
        _build_party_legs(segments),
        _free_seats(flights, ticket_flights, seats),
        min_connection,
    )

    rebooked_legs = F.when(F.col("seated"), F.col("moves"))
    rebooked_leg = F.get(
        F.filter(rebooked_legs, lambda leg: leg["flight_id"] == F.col("flight_id")), 0
    )
    outcome = (
        F.when(F.col("seated"), REBOOKED)
        .when(F.size("moves") > 0, MISSES_CONNECTION)
        .otherwise(NO_SEATS)
    )
    new_departure = F.timestamp_micros("move.leaves")
    return (
        join_back(
            segments, assignments, "party", hot=hot_key_condition(segments, ["party"])
        )
        .withColumn("move", rebooked_leg)
        .where(F.col("cancelled") | F.col("move").isNotNull())
        .select(
            "ticket_no",
            "flight_id",
            "book_ref",
            "fare_conditions",
            "cancelled",
            outcome.alias("outcome"),
            "move.new_flight_id",
            new_departure.alias("new_departure"),
            elapsed("scheduled_departure", new_departure, MINUTE).alias(
                "delay_minutes"
            ),
        )
    )


def _remaining_segments(
    flights: DataFrame, ticket_flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Return each ticket's segments from its first cancellation onward, with their ``party`` key."""
    cancelled_segments = look_up(
        ticket_flights, flights.where(is_cancelled()).select("flight_id"), "flight_id"
    )
    affected_tickets = materialize(cancelled_segments.select("ticket_no").distinct())
    affected_segments = materialize(
        look_up(ticket_flights.drop("amount"), affected_tickets, "ticket_no")
    )
    cancelled = F.coalesce(is_cancelled(), F.lit(False))
    segments = (
        ticket_legs(affected_segments, flights, "fare_conditions", "status")
        .scan(cancellations=running_sum(cancelled.cast("int")))
        .where(F.col("cancellations") > 0)
        .scan(way=group_sum(F.xxhash64("flight_id").cast("decimal(20, 0)")))
        .result()
    )
    bookings = distinct_tickets(
        look_up(tickets, affected_tickets, "ticket_no"), "book_ref"
    )
    # A ticket with no matching booking forms its own party.
    booking_key = F.coalesce(
        F.concat(F.lit("booking "), "book_ref"), F.concat(F.lit("ticket "), "ticket_no")
    )
    party_key = F.concat_ws(" ", "way", booking_key)
    return segments.join(bookings, "ticket_no", "left").withColumns(
        {"cancelled": cancelled, "party": party_key}
    )


def _build_party_legs(segments: DataFrame) -> DataFrame:
    """Collect each party's legs in departure order. Parties with an earlier operating leg are more urgent."""
    departure = F.unix_micros("scheduled_departure").alias("leaves")
    legs = segments.groupBy(
        "party", departure, "flight_id", *AIRPORT_PAIR, "cancelled"
    ).agg(*_cabin_counts(NEEDED_SEAT_COLUMNS))
    first_operating_departure = F.min(F.when(~F.col("cancelled"), F.col("leaves")))
    urgency = F.struct(
        first_operating_departure.isNull().alias("can_wait"),
        F.coalesce(first_operating_departure, F.min("leaves")).alias("due"),
    )
    sorted_legs = F.sort_array(F.collect_list(F.struct(legs.columns[1:])))
    return legs.groupBy("party").agg(
        sorted_legs.alias("legs"), urgency.alias("urgency")
    )


def _free_seats(
    flights: DataFrame, ticket_flights: DataFrame, seats: DataFrame
) -> DataFrame:
    """Return the operating flights with their free seat counts per cabin."""
    operating_flights = flights.where(
        not_cancelled() & (F.col("scheduled_arrival") > F.col("scheduled_departure"))
    )
    segments = join_flight_segments(
        operating_flights.select("flight_id"), ticket_flights, "fare_conditions"
    )
    sold_seats = materialize(
        segments.groupBy("flight_id").agg(*_cabin_counts(NEEDED_SEAT_COLUMNS))
    )
    balances = [
        F.col(free_column) - zero_if_null(sold_column)
        for free_column, sold_column in zip(FREE_SEAT_COLUMNS, NEEDED_SEAT_COLUMNS)
    ]
    # Excess passengers in an oversold cabin will need seats in the other cabins.
    overflow = sum(F.greatest(-balance, F.lit(0)) for balance in balances)
    return (
        operating_flights.join(
            seats.groupBy("aircraft_code").agg(*_cabin_counts(FREE_SEAT_COLUMNS)),
            "aircraft_code",
        )
        .join(sold_seats, "flight_id", "left")
        .select(
            F.col("flight_id").alias("new_flight_id"),
            *AIRPORT_PAIR,
            F.unix_micros("scheduled_departure").alias("leaves"),
            F.unix_micros("scheduled_arrival").alias("lands"),
            *[
                F.greatest(balance - overflow, F.lit(0)).alias(free_column)
                for balance, free_column in zip(balances, FREE_SEAT_COLUMNS)
            ],
        )
    )


def _cabin_counts(aliases: list[str]) -> list[Column]:
    """Return one row count aggregate per cabin. A null or unknown cabin defaults to the first in ``CABINS``."""
    cabin = F.when(
        F.col("fare_conditions").isin(*CABINS), F.col("fare_conditions")
    ).otherwise(CABINS[0])
    return [
        F.count_if(cabin == value).alias(name) for value, name in zip(CABINS, aliases)
    ]
