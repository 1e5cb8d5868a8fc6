"""Rebook pending parties onto new itineraries and allocate the available seats.

Seats are allocated in passes. In each pass, a party plans all its legs in order and requests the whole plan.
Allocation is all-or-nothing, so no seat is ever reserved for an itinerary that later fails. A party is
rejected only if it has no feasible plan even with top priority on the remaining seats.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import to_micros
from skyledger.functions.numbers import zero_if_null
from skyledger.operators.joins import join_back
from skyledger.operators.ordered import OrderedGroups, running_sum
from skyledger.operators.skew import hot_key_condition
from skyledger.plans.facts import AIRPORT_PAIR
from skyledger.plans.operations.queues import (
    MIN_TIMESTAMP,
    FREE_SEAT_COLUMNS,
    NEEDED_SEAT_COLUMNS,
    OFFER_COLUMNS,
    QUEUE_KEYS,
    make_offers,
)
from skyledger.scratch import materialize

_MOVES_TYPE = f"array<struct<{', '.join(f'{name}: bigint' for name in ['flight_id', *NEEDED_SEAT_COLUMNS, *OFFER_COLUMNS])}>>"


def assign_seats(
    parties: DataFrame, offers: DataFrame, min_connection: timedelta
) -> DataFrame:
    """Return each ``party`` with its ``seated`` flag and ``moves`` (a partial plan if it was rejected).

    Times are in microseconds. ``parties`` has an ``urgency`` (lowest first) and ordered ``legs``, each with
    ``leaves``, ``flight_id``, the airport pair, the ``NEEDED_SEAT_COLUMNS`` and a ``cancelled`` flag.
    ``offers`` has ``new_flight_id``, the airport pair, ``leaves``, ``lands`` and the ``FREE_SEAT_COLUMNS``.
    A move combines the columns of a leg and of the offer that replaces it.
    """
    open_leg = _first_open_leg(min_connection)
    pending = materialize(parties).withColumn("queues", F.lit(False))
    decisions, is_skewed = [], True
    while True:
        legs = pending.select(F.inline("legs"))
        # Each queue and flight belongs to one route, and routes only shrink between passes, so skew cannot reappear.
        is_skewed = is_skewed and hot_key_condition(legs, AIRPORT_PAIR) is not None
        offers = materialize(_filter_usable_offers(offers, legs))
        results = materialize(
            _mark_seated_parties(
                _build_rebooking_plans(pending, offers, open_leg, is_skewed), is_skewed
            )
        )
        is_decided = F.col("seated") | ~(F.col("complete") | F.col("waited"))
        decisions.append(results.where(is_decided).select("party", "seated", "moves"))
        # Parties whose plan did not fit queue in the next pass. Those that found no plan by queueing retry the best flights.
        pending = (
            results.where(~is_decided)
            .withColumn("queues", F.col("complete"))
            .select(pending.columns)
        )
        if pending.isEmpty():
            return reduce(DataFrame.union, decisions)
        offers = _subtract_assigned_seats(offers, results.where("seated"))


def _filter_usable_offers(offers: DataFrame, legs: DataFrame) -> DataFrame:
    """Keep the offers that have a free seat and depart after the earliest leg on their route."""
    routes = legs.groupBy(*AIRPORT_PAIR).agg(
        F.min(F.coalesce("leaves", F.lit(MIN_TIMESTAMP))).alias("first_leg")
    )
    available_offers = join_back(
        offers.where(F.greatest(*FREE_SEAT_COLUMNS) > 0), routes, *AIRPORT_PAIR
    )
    return available_offers.where(F.col("leaves") > F.col("first_leg")).drop(
        "first_leg"
    )


def _build_rebooking_plans(
    pending: DataFrame, offers: DataFrame, open_leg: Column, is_skewed: bool
) -> DataFrame:
    """Repeatedly rebook each party's first open ``leg`` until its plan is ``complete`` or no offer is available."""
    move = F.struct(
        "leg.flight_id",
        *NEEDED_SEAT_COLUMNS,
        *[f"offer.{name}" for name in OFFER_COLUMNS],
    )
    state_updates = {
        "moves": F.when(F.isnull("offer"), F.col("moves")).otherwise(
            F.concat("moves", F.array(move))
        ),
        "waited": F.col("waited") | F.col("waits"),
        "stuck": F.isnull("offer"),
    }
    in_progress = pending.withColumns(
        {"moves": F.array().cast(_MOVES_TYPE), "waited": F.lit(False)}
    )
    in_progress = in_progress.withColumn("leg", open_leg)
    should_continue = F.col("leg").isNotNull() & ~F.col("stuck")
    plans = []
    while True:
        requests = in_progress.select(
            "*", *[f"leg.{name}" for name in (*QUEUE_KEYS, "leaves")]
        )
        offered = make_offers(
            requests,
            offers,
            hot_key_condition(requests, QUEUE_KEYS) if is_skewed else None,
        )
        updated = materialize(
            offered.withColumns(state_updates)
            .select(*in_progress.columns, "stuck")
            .withColumn("leg", open_leg)
        )
        plans.append(
            updated.where(~should_continue)
            .withColumn("complete", ~F.col("stuck"))
            .drop("leg", "stuck")
        )
        in_progress = updated.where(should_continue).drop("stuck")
        if in_progress.isEmpty():
            return reduce(DataFrame.union, plans)


def _first_open_leg(min_connection: timedelta) -> Column:
    """Return the first leg that is cancelled or a missed connection after ``moves``, with its earliest departure."""
    ready_time = F.try_element_at("moves", F.lit(-1))["lands"] + to_micros(
        min_connection
    )

    def open_leg_or_null(leg: Column) -> Column:
        is_rebooked = F.array_contains(F.col("moves.flight_id"), leg["flight_id"])
        delayed_leg = leg.withField("leaves", F.greatest(ready_time, leg["leaves"] + 1))
        return F.when(
            ~is_rebooked & (leg["cancelled"] | (ready_time > leg["leaves"])),
            delayed_leg,
        )

    return F.get(F.array_compact(F.transform("legs", open_leg_or_null)), 0)


def _mark_seated_parties(plans: DataFrame, is_skewed: bool) -> DataFrame:
    """Add the ``seated`` flag. All flights use the same priority order, so the top-ranked party is always seated."""
    claims = {
        f"claimed_{free}": running_sum(F.col(need))
        for need, free in zip(NEEDED_SEAT_COLUMNS, FREE_SEAT_COLUMNS)
    }
    capacity_checks = [
        (F.col(need) == 0) | (F.col(claimed) <= F.col(free))
        for need, claimed, free in zip(NEEDED_SEAT_COLUMNS, claims, FREE_SEAT_COLUMNS)
    ]
    requests = plans.where("complete").select("party", "urgency", F.inline("moves"))
    seated_flags = (
        _ordered_groups(requests, ["new_flight_id"], ["urgency", "party"], is_skewed)
        .scan(**claims)
        .result()
        .groupBy("party")
        .agg(F.every(reduce(and_, capacity_checks)).alias("seated"))
    )
    return plans.join(seated_flags, "party", "left").withColumn(
        "seated", F.coalesce("seated", F.lit(False))
    )


def _subtract_assigned_seats(offers: DataFrame, seated: DataFrame) -> DataFrame:
    """Subtract the newly assigned seats from each offer's free seats."""
    assigned_seats = (
        seated.select(F.inline("moves"))
        .groupBy("new_flight_id")
        .sum(*NEEDED_SEAT_COLUMNS)
    )
    return (
        offers.join(assigned_seats, "new_flight_id", "left")
        .withColumns(
            {
                free: F.col(free) - zero_if_null(f"sum({need})")
                for need, free in zip(NEEDED_SEAT_COLUMNS, FREE_SEAT_COLUMNS)
            }
        )
        .select(offers.columns)
    )


def _ordered_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_skewed: bool
) -> OrderedGroups:
    """Build ``OrderedGroups``, running hot key detection only if some route is skewed."""
    return (
        OrderedGroups.of(rows, keys, order_by)
        if is_skewed
        else OrderedGroups(rows, keys, order_by)
    )
