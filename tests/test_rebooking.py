"""Rebooking has many valid solutions, so these tests check the invariants that every solution must satisfy."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.plans.facts import AIRPORT_PAIR, CABINS, MIN_CONNECTION
from skyledger.plans.operations import seating
from skyledger.plans.operations.queues import OFFER_COLUMNS, QUEUE_KEYS, make_offers
from skyledger.plans.operations.rebooking import (
    MISSES_CONNECTION,
    NO_SEATS,
    REBOOKED,
    disruption_rebooking,
)
from skyledger.scratch import materialize
from tests.exports import parse_utc, read_export, make_records
from tests.sessions import SETTINGS_BY_SCALE, new_session

NOON = parse_utc("2016-09-13T12:00")
SEATS = make_records(
    "aircraft_code seat_no fare_conditions",
    *[("SML", f"{row}A", "Economy") for row in range(3)],
)


def make_flight(
    flight_id: int,
    hour: int,
    status: str = "Scheduled",
    route: str = "AAA BBB",
    hours: int = 1,
) -> dict:
    departure = NOON + timedelta(hours=hour)
    (row,) = make_records(
        "flight_id status departure_airport arrival_airport aircraft_code scheduled_departure scheduled_arrival",
        (
            flight_id,
            status,
            *route.split(),
            "SML",
            departure,
            departure + timedelta(hours=hours),
        ),
    )
    return row


@pytest.fixture
def rebook(spark, exports):
    """Run rebooking and map each ticket to its new flights or failure reason. A ticket's first letter is its book_ref."""

    def run_rebooking(
        flights: list[dict], manifests: dict[int, str], plan: str = "small"
    ) -> dict:
        legs = [
            (ticket, flight_id, "Economy")
            for flight_id, tickets in manifests.items()
            for ticket in tickets.split()
        ]
        export_dir = exports(
            flights=flights,
            seats=SEATS,
            ticket_flights=make_records("ticket_no flight_id fare_conditions", *legs),
            tickets=make_records(
                "ticket_no book_ref", *[(leg[0], leg[0][0]) for leg in legs]
            ),
        )
        by_ticket = defaultdict(list)
        for row in (
            disruption_rebooking(
                new_session(spark, SETTINGS_BY_SCALE[plan]), export_dir
            )
            .orderBy("flight_id")
            .collect()
        ):
            by_ticket[row.ticket_no].append(row.new_flight_id or row.outcome)
        return {
            ticket: outcomes[0] if len(outcomes) == 1 else outcomes
            for ticket, outcomes in by_ticket.items()
        }

    return run_rebooking


def test_party_is_rebooked_only_on_flight_with_enough_seats(rebook):
    flights = [
        make_flight(1, -1),
        make_flight(2, 0, "Cancelled"),
        make_flight(3, 1),
        make_flight(4, 2),
    ]
    outcomes = rebook(flights, {2: "A1 A2 B1 C1 C2 C3 C4", 3: "X1 X2"})
    assert outcomes == {"A1": 4, "A2": 4, "B1": 3} | dict.fromkeys(
        ["C1", "C2", "C3", "C4"], NO_SEATS
    )


def test_last_seat_is_assigned_to_passenger_with_feasible_connection(rebook):
    onward = [make_flight(8, 2, route="BBB DDD"), make_flight(9, 3, route="BBB CCC")]
    manifests = {1: "A1 B1 C1", 2: "X1 X2", 8: "B1", 9: "C1"}
    outcomes = rebook(
        [make_flight(1, 0, "Cancelled"), make_flight(2, 1), make_flight(3, 5), *onward],
        manifests,
    )
    assert outcomes == {"A1": 3, "B1": MISSES_CONNECTION, "C1": 2}


def test_consecutive_cancelled_legs_are_rebooked_in_order(rebook):
    cancelled = [
        make_flight(1, 0, "Cancelled"),
        make_flight(2, 2, "Cancelled", "BBB CCC"),
    ]
    candidates = [
        make_flight(3, 24),
        make_flight(4, 25, route="BBB CCC"),
        make_flight(5, 26, route="BBB CCC"),
    ]
    assert rebook(cancelled + candidates, {1: "A1", 2: "A1"}) == {"A1": [3, 5]}


def test_selects_later_faster_flight_to_preserve_connection(rebook):
    flights = [
        make_flight(1, 0, "Cancelled"),
        make_flight(2, 1, hours=6),
        make_flight(3, 2),
        make_flight(4, 5, route="BBB CCC"),
    ]
    assert rebook(flights, {1: "A1", 4: "A1"}) == {"A1": 3}


def test_operating_leg_is_rebooked_only_if_connection_is_missed(rebook):
    onward = [
        make_flight(2, 2, route="BBB CCC"),
        make_flight(3, 48, route="CCC AAA"),
        make_flight(5, 9, route="BBB CCC"),
    ]
    assert rebook(
        [make_flight(1, 0, "Cancelled"), make_flight(4, 6), *onward],
        {1: "A1", 2: "A1", 3: "A1"},
    ) == {"A1": [4, 5]}


def test_infeasible_itinerary_reserves_no_seats(rebook):
    flights = [
        make_flight(1, 0, "Cancelled"),
        make_flight(2, 2, "Cancelled", "BBB CCC"),
        make_flight(3, 24),
    ]
    outcomes = rebook(flights, {1: "A1 B1", 2: "A1", 3: "X1 X2"})
    assert outcomes == {"A1": [MISSES_CONNECTION] * 2, "B1": 3}


@pytest.mark.parametrize("plan", SETTINGS_BY_SCALE)
def test_passengers_fill_later_flights_in_departure_order(rebook, plan):
    tickets = " ".join(f"{booking}1" for booking in "ABCDEFGHIJKLMNOPQRST")
    outcomes = rebook(
        [
            make_flight(99, 0, "Cancelled"),
            *[make_flight(hour, hour) for hour in range(1, 10)],
        ],
        {99: tickets},
        plan,
    )
    assert Counter(outcomes.values()) == dict.fromkeys(range(1, 7), 3) | {7: 2}


def test_flights_are_not_materialized_per_party_size(rebook, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        seating,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    cancelled = [make_flight(100 + hour, hour, "Cancelled") for hour in range(3)]
    candidates = [make_flight(hour, hour) for hour in range(1, 41)]
    outcomes = rebook(
        cancelled + candidates, {100: "A1", 101: "B1 B2", 102: "C1 C2 C3"}
    )
    assert outcomes == {"A1": 1, "B1": 2, "B2": 2, "C1": 3, "C2": 3, "C3": 3}
    assert max(df.count() for df in materialized) == len(candidates)


def test_offers_match_with_and_without_hot_key_handling(spark):
    rand = Random(0).randrange
    times = [rand(30) for _ in range(60)]
    flights_df = spark.createDataFrame(
        [
            ("A", "BCD"[i % 3], i, time, time + 1 + rand(4), rand(6), rand(3), 0)
            for i, time in enumerate(times)
        ],
        [*AIRPORT_PAIR, *OFFER_COLUMNS],
    )
    requests_df = spark.createDataFrame(
        [
            (
                "A",
                "BCE"[i % 3],
                1 + rand(3),
                rand(2),
                0,
                rand(32) or None,
                rand(3),
                i,
                rand(4) > 0,
            )
            for i in range(200)
        ],
        [*QUEUE_KEYS, "leaves", "urgency", "party", "queues"],
    )
    baseline, hot = (
        make_offers(requests_df, flights_df, is_hot).orderBy("party").collect()
        for is_hot in (None, F.lit(True))
    )
    assert baseline == hot
    assert len({(row.offer is None, row.waits) for row in baseline}) == 4


def test_rebooks_when_only_replacement_is_a_year_later(rebook):
    assert rebook(
        [make_flight(1, 0, "Cancelled"), make_flight(2, 24 * 365)], {1: "A1"}
    ) == {"A1": 2}


def test_no_rebookings_without_cancellations(rebook):
    assert rebook([make_flight(1, 0)], {1: "A1"}) == {}


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_final_itineraries_satisfy_invariants(spark, request, data):
    export_dir = request.getfixturevalue(data)
    flights = {row["flight_id"]: row for row in read_export(export_dir, "flights")}
    cabins = {
        (row["ticket_no"], row["flight_id"]): row["fare_conditions"] or CABINS[0]
        for row in read_export(export_dir, "ticket_flights")
    }
    capacity = Counter(
        (row["aircraft_code"], row["fare_conditions"])
        for row in read_export(export_dir, "seats")
    )
    itineraries = defaultdict(list)
    matched_legs = [
        (flights[leg]["scheduled_departure"], leg, ticket)
        for ticket, leg in cabins
        if leg in flights
    ]
    for _, flight_id, ticket in sorted(matched_legs):
        if ticket in itineraries or flights[flight_id]["status"] == "Cancelled":
            itineraries[ticket].append(flight_id)

    rows = disruption_rebooking(spark, export_dir).toArrow().to_pylist()

    rebookings = {(row["ticket_no"], row["flight_id"]): row for row in rows}
    cancelled = [
        (ticket, leg)
        for ticket, itinerary in itineraries.items()
        for leg in itinerary
        if flights[leg]["status"] == "Cancelled"
    ]
    assert len(rebookings) == len(rows) and {
        leg for leg in rebookings if rebookings[leg]["cancelled"]
    } == set(cancelled)
    assert any(row["outcome"] == REBOOKED for row in rows)
    assert all(
        (row["outcome"] == REBOOKED) == (row["new_flight_id"] is not None)
        for row in rows
    )
    occupied = Counter((flight_id, cabin) for (_, flight_id), cabin in cabins.items())
    occupied.update(
        (row["new_flight_id"], cabins[leg]) for leg, row in rebookings.items()
    )
    parties = defaultdict(list)
    for ticket, itinerary in itineraries.items():
        parties[
            rebookings[ticket, itinerary[0]]["book_ref"] or ticket, *itinerary
        ].append(ticket)

    def find_replacements(old: dict, earliest_departure, demand: dict) -> list[dict]:
        return [
            new
            for new in flights.values()
            if all(
                new[column] == old[column]
                for column in ("departure_airport", "arrival_airport")
            )
            and new["status"] not in (None, "Cancelled")
            and old["scheduled_departure"]
            < new["scheduled_departure"]
            < new["scheduled_arrival"]
            and earliest_departure <= new["scheduled_departure"]
            and all(
                capacity[new["aircraft_code"], c] - occupied[new["flight_id"], c]
                >= demand[c]
                for c in demand
            )
        ]

    for (_, *itinerary), tickets in parties.items():
        (outcome,) = {
            rebookings[leg]["outcome"]
            for ticket in tickets
            for leg in rebookings
            if leg[0] == ticket
        }
        earliest_departure, is_feasible = (
            flights[itinerary[0]]["scheduled_departure"],
            True,
        )
        for old in map(flights.get, itinerary):
            legs = [(ticket, old["flight_id"]) for ticket in tickets]
            (new_id,) = {
                rebookings[leg]["new_flight_id"] if leg in rebookings else None
                for leg in legs
            }
            demand = Counter(map(cabins.get, legs))
            if (
                old["status"] != "Cancelled"
                and earliest_departure <= old["scheduled_departure"]
            ):
                assert new_id is None
            elif outcome == REBOOKED:
                assert flights[new_id] in find_replacements(
                    old, earliest_departure, dict.fromkeys(demand, 0)
                )
                earliest_departure = (
                    flights[new_id]["scheduled_arrival"] + MIN_CONNECTION
                )
            elif available := find_replacements(
                old, earliest_departure, {cabin: demand[cabin] for cabin in CABINS}
            ):
                earliest_departure = (
                    min(new["scheduled_arrival"] for new in available) + MIN_CONNECTION
                )
            else:
                is_feasible = False
        assert is_feasible == (outcome == REBOOKED)
