"""Scheduled onward connections for each flight.

A range join of arrivals to later departures is quadratic in a hub's traffic, so this module uses a sweep line.
Each departure emits two events on its airport's timeline: the earliest and latest arrival times that can
connect to it. Each arrival then reads running counts of the connection windows open at that time.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import to_micros
from skyledger.functions.status import not_cancelled
from skyledger.operators.ordered import OrderedGroups, next_non_null, running_sum
from skyledger.plans.facts import MIN_CONNECTION
from skyledger.sources.tables import Source, read_table

MAX_CONNECTION = timedelta(hours=6)

# Event kinds, in tie-break order for equal timestamps, so both window bounds are inclusive.
_OPENS, _ARRIVES, _CLOSES = -1, 0, 1
_EVENT_ORDER = ("time", "kind", "flight_id")


def onward_connection_counts(
    spark: SparkSession,
    source: Source,
    min_connection: timedelta = MIN_CONNECTION,
    max_connection: timedelta = MAX_CONNECTION,
) -> DataFrame:
    """Return onward flight and airport counts, and the first onward departure, for each non-cancelled flight.

    An onward flight is scheduled to depart between ``min_connection`` and ``max_connection`` after the
    scheduled arrival and doesn't return to the inbound flight's origin.
    """
    events = _events(
        read_table(spark, source, "flights").where(not_cancelled()),
        min_connection,
        max_connection,
    )
    kind = F.col("kind")
    open_on_route = F.col("on_route")

    # Count open windows per airport pair first. For an arrival, this is the number of return flights.
    route_counts = (
        OrderedGroups.of(events, ["airport", "far_end"], _EVENT_ORDER)
        .scan(on_route=running_sum(-kind))
        .result()
    )
    route_opens_or_closes = ((kind == _OPENS) & (open_on_route == 1)) | (
        (kind == _CLOSES) & (open_on_route == 0)
    )

    # The next window to close belongs to the earliest departure an arrival can connect to. If that is a return
    # flight, use the first later departure to another airport: the one after the next change of destination.
    next_airport_differs = F.col("next.far_end") != F.col("far_end")
    arrivals = (
        OrderedGroups.of(route_counts, ["airport"], _EVENT_ORDER, sized_by=events)
        .scan(
            flights=running_sum(-kind),
            routes=running_sum(F.when(route_opens_or_closes, -kind).otherwise(0)),
            next=next_non_null(F.when(kind == _CLOSES, F.struct("time", "far_end"))),
        )
        .scan(
            after_change=next_non_null(
                F.when((kind == _CLOSES) & next_airport_differs, F.col("next.time"))
            )
        )
        .where(kind == _ARRIVES)
        .result()
    )
    onward_count = F.col("flights") - open_on_route
    first_close_time = F.when(next_airport_differs, F.col("next.time")).otherwise(
        F.col("after_change")
    )
    return arrivals.select(
        "flight_id",
        onward_count.alias("onward_flights"),
        (F.col("routes") - (open_on_route > 0).cast("int")).alias("onward_airports"),
        F.when(
            onward_count > 0,
            F.timestamp_micros(first_close_time + to_micros(min_connection)),
        ).alias("first_onward"),
    )


def _events(
    flights: DataFrame, min_connection: timedelta, max_connection: timedelta
) -> DataFrame:
    def build_event(
        kind: int, airport_column: str, other_airport_column: str, time: Column
    ) -> Column:
        return F.struct(
            F.col(airport_column).alias("airport"),
            F.col(other_airport_column).alias("far_end"),
            time.alias("time"),
            F.lit(kind).alias("kind"),
        )

    departure = F.unix_micros("scheduled_departure")
    events = F.array(
        build_event(
            _OPENS,
            "departure_airport",
            "arrival_airport",
            departure - to_micros(max_connection),
        ),
        build_event(
            _CLOSES,
            "departure_airport",
            "arrival_airport",
            departure - to_micros(min_connection),
        ),
        build_event(
            _ARRIVES,
            "arrival_airport",
            "departure_airport",
            F.unix_micros("scheduled_arrival"),
        ),
    )
    return flights.select("flight_id", F.inline(events))
