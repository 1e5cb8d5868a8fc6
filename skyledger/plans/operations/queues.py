"""Flight offers for each waiting party's unassigned leg.

Parties with the same route and seat requirements form a queue, and flight capacity is measured in whole parties.
A queue's openings are the flights with capacity for which no later such flight arrives earlier. The first opening
to depart is therefore also the first to arrive, and the best for any onward leg. A party is offered its earliest
opening or, if ``queues`` is true, the opening for its queue position. Processing a queue in order distributes its
parties over as many flights as needed in a single pass.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.numbers import div, zero_if_null
from skyledger.operators.joins import join_back
from skyledger.operators.ordered import (
    OrderedGroups,
    next_non_null,
    running_min,
    running_sum,
)
from skyledger.plans.facts import AIRPORT_PAIR, CABINS
from skyledger.scratch import materialize
from skyledger.session import add_package_to_worker_path

# Columns holding the required and free seat counts per cabin.
NEEDED_SEAT_COLUMNS = [f"needs_{cabin}" for cabin in CABINS]
FREE_SEAT_COLUMNS = [f"free_{cabin}" for cabin in CABINS]

QUEUE_KEYS = [*AIRPORT_PAIR, *NEEDED_SEAT_COLUMNS]
OFFER_COLUMNS = ["new_flight_id", "leaves", "lands", *FREE_SEAT_COLUMNS]

# Sentinel for null timestamps, so that they sort first.
MIN_TIMESTAMP = -(1 << 63)


def make_offers(
    requests: DataFrame, flights: DataFrame, is_hot_key: Column | None = None
) -> DataFrame:
    """Add each request's ``offer`` (null if none is left) and ``waits`` (true if it misses its earliest opening).

    ``requests`` has the ``QUEUE_KEYS``, ``leaves`` (earliest departure time), ``urgency``, ``party`` and the
    ``queues`` flag. ``flights`` has the airport pair and the ``OFFER_COLUMNS``. A route's queues share one copy of
    its flights. Only queues matching ``is_hot_key`` get their own copy and are distributed across all tasks.
    """
    if is_hot_key is None:
        return _make_offers_by_route(requests, flights)
    return _make_offers_by_route(requests.where(~is_hot_key), flights).unionByName(
        _make_hot_queue_offers(requests.where(is_hot_key), flights)
    )


def _make_offers_by_route(requests: DataFrame, flights: DataFrame) -> DataFrame:
    add_package_to_worker_path(requests.sparkSession)
    candidate_flights = join_back(
        flights,
        requests.select(*AIRPORT_PAIR).distinct(),
        *AIRPORT_PAIR,
        how="left_semi",
    )
    schema = (
        StructType(list(requests.schema))
        .add("offer", flights.select(OFFER_COLUMNS).schema)
        .add("waits", "boolean")
    )
    route_groups = requests.groupBy(*AIRPORT_PAIR).cogroup(
        candidate_flights.groupBy(*AIRPORT_PAIR)
    )
    return route_groups.applyInArrow(_make_route_offers, schema)


def _make_route_offers(requests: pa.Table, flights: pa.Table) -> pa.Table:
    sort_table = requests.select(
        [*NEEDED_SEAT_COLUMNS, "leaves", "urgency", "party"]
    ).flatten()
    sort_keys = [(name, "ascending") for name in sort_table.column_names]
    requests = requests.take(
        pc.sort_indices(sort_table, sort_keys, null_placement="at_start")
    )
    flights = flights.sort_by(
        [
            ("leaves", "ascending"),
            ("lands", "descending"),
            ("new_flight_id", "ascending"),
        ]
    )
    needed_seats = np.array([requests[name].to_numpy() for name in NEEDED_SEAT_COLUMNS])
    free_seats = np.array([flights[name].to_numpy() for name in FREE_SEAT_COLUMNS])
    ready_times = requests["leaves"].fill_null(MIN_TIMESTAMP).to_numpy()
    queue_flags = requests["queues"].to_numpy()
    departures = flights["leaves"].to_numpy()
    arrivals = flights["lands"].to_numpy()

    offer_indices = np.full(len(requests), -1)
    waits = np.zeros(len(requests), bool)
    queue_starts = np.flatnonzero(np.diff(needed_seats, prepend=-1).any(axis=0))
    for start, stop in pairwise([*queue_starts, len(requests)]):
        capacity = np.min(
            [
                free // needed
                for free, needed in zip(free_seats, needed_seats[:, start])
                if needed
            ],
            axis=0,
        )
        available = np.flatnonzero(capacity > 0)
        openings = available[
            arrivals[available]
            == np.minimum.accumulate(arrivals[available[::-1]])[::-1]
        ]
        earliest_openings = departures[openings].searchsorted(ready_times[start:stop])
        assigned_openings = earliest_openings.copy()
        is_queued = queue_flags[start:stop]
        assigned_openings[is_queued] = _assign_openings(
            earliest_openings[is_queued], capacity[openings]
        )
        offer_indices[start:stop], waits[start:stop] = (
            np.append(openings, -1)[assigned_openings],
            assigned_openings != earliest_openings,
        )

    columns = (
        flights.select(OFFER_COLUMNS)
        .take(pa.array(offer_indices, mask=offer_indices < 0))
        .columns
    )
    offers = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in columns],
        OFFER_COLUMNS,
        mask=pa.array(offer_indices < 0),
    )
    return requests.append_column("offer", offers).append_column(
        "waits", pa.array(waits)
    )


def _assign_openings(earliest_openings: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each queued party's opening index. In order, each takes the first free slot at or after its earliest opening."""
    slot_offsets = np.cumulative_sum(capacity, include_initial=True)
    queue_positions = np.arange(len(earliest_openings))
    slots = (
        np.maximum.accumulate(slot_offsets[earliest_openings] - queue_positions)
        + queue_positions
    )
    return slot_offsets[1:].searchsorted(slots, side="right")


def _make_hot_queue_offers(requests: DataFrame, flights: DataFrame) -> DataFrame:
    request_events = requests.withColumn("room", F.lit(0))
    events = materialize(
        request_events.unionByName(
            _openings(requests, flights), allowMissingColumns=True
        )
    )
    # Request rows have a null opening, so they sort first at equal timestamps.
    event_order = ["leaves", "opening", "urgency", "party"]
    is_request = F.col("opening").isNull()
    # Parties served so far: cumulative capacity minus the capacity that went unused while the queue was empty.
    served_count = F.col("offered") + F.least(F.col("shortfall"), F.lit(0))
    numbered_events = (
        OrderedGroups.of(events, QUEUE_KEYS, event_order)
        .scan(
            soonest=next_non_null(F.col("opening")),
            offered=running_sum(F.col("room")),
            queued=running_sum(zero_if_null(F.col("queues").cast("int"))),
        )
        .scan(shortfall=running_min(F.col("queued") - F.col("offered")))
        .result()
        .withColumn(
            "number", F.when(is_request, F.col("queued")).otherwise(served_count)
        )
    )
    offer = F.when(F.col("queues"), F.col("in_turn")).otherwise(F.col("soonest"))
    return (
        OrderedGroups.of(
            materialize(numbered_events), QUEUE_KEYS, ["number", *event_order]
        )
        .scan(in_turn=next_non_null(F.col("opening")))
        .where(is_request)
        .result()
        .select(
            *requests.columns,
            offer.alias("offer"),
            (~offer.eqNullSafe(F.col("soonest"))).alias("waits"),
        )
    )


def _openings(requests: DataFrame, flights: DataFrame) -> DataFrame:
    """Return each ``opening`` and its capacity (``room``) for the hot queues, which are few enough to broadcast."""
    capacity = F.least(
        *[
            F.when(F.col(needed) > 0, div(F.col(free), F.col(needed)))
            for needed, free in zip(NEEDED_SEAT_COLUMNS, FREE_SEAT_COLUMNS)
        ]
    )
    candidate_flights = join_back(
        flights, F.broadcast(requests.select(QUEUE_KEYS).distinct()), *AIRPORT_PAIR
    )
    available_flights = candidate_flights.withColumns(
        {"room": capacity, "last_first": -F.col("leaves")}
    ).where(F.col("room") > 0)
    return (
        OrderedGroups.of(available_flights, QUEUE_KEYS, ["last_first", "lands"])
        .scan(soonest_landing=running_min(F.col("lands")))
        .where(F.col("soonest_landing") == F.col("lands"))
        .result()
        .select(*QUEUE_KEYS, "leaves", "room", F.struct(OFFER_COLUMNS).alias("opening"))
    )
