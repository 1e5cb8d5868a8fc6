"""Test city and passenger graph queries that have no SQL equivalent against brute-force implementations."""

import json
import re
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from skyledger.plans.network.reach import shortest_city_flying_times
from skyledger.plans.network.structure import city_traffic_rank
from skyledger.plans.passengers.identity import (
    passenger_identity_clusters,
    travel_communities,
)
from tests import brute_force
from tests.compare import assert_rows_equal, rows_of, sql_rows
from tests.exports import read_export


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def expected_passenger_components(folder: str, key_func) -> list[tuple]:
    groups = defaultdict(set)
    for ticket in read_export(folder, "tickets"):
        if ticket["passenger_id"] is not None:
            groups[key_func(ticket)].add(ticket["passenger_id"])
    passenger_ids = set().union(*groups.values())
    return brute_force.components(
        passenger_ids, [ids for key, ids in groups.items() if key is not None]
    )


def name_and_phone(ticket: dict) -> tuple[str, str] | None:
    try:
        phone = re.sub("[^0-9]", "", json.loads(ticket["contact_data"])["phone"])
    except (ValueError, TypeError, KeyError):
        return None
    name = " ".join(
        word for word in (ticket["passenger_name"] or "").upper().split(" ") if word
    )
    return (name, phone) if name and phone else None


def test_shortest_flying_times(spark, folder):
    edge_weights = {}
    for flight in read_export(folder, "flights_v"):
        edge = flight["departure_city"], flight["arrival_city"]
        minutes = (
            flight["scheduled_arrival"] - flight["scheduled_departure"]
        ) // timedelta(minutes=1)
        if (
            flight["status"] not in (None, "Cancelled")
            and None not in edge
            and minutes >= 1
        ):
            edge_weights[edge] = min(minutes, edge_weights.get(edge, minutes))
    expected = [
        (*pair, *path)
        for pair, path in brute_force.shortest_paths(edge_weights).items()
    ]
    assert_rows_equal(rows_of(shortest_city_flying_times(spark, folder)), expected)


def test_city_traffic_rank(spark, folder):
    segments_sql = """
        SELECT departure_city, arrival_city FROM (SELECT DISTINCT * FROM ticket_flights)
        JOIN flights_v USING (flight_id) WHERE status = 'Arrived' AND departure_city <> arrival_city
    """
    expected = brute_force.pagerank(Counter(sql_rows(folder, segments_sql)))
    assert dict(rows_of(city_traffic_rank(spark, folder))) == pytest.approx(
        expected, abs=1e-9
    )


def test_travel_communities(spark, folder):
    expected = expected_passenger_components(folder, lambda ticket: ticket["book_ref"])
    assert_rows_equal(rows_of(travel_communities(spark, folder)), expected)


def test_passenger_identity_clusters(spark, folder):
    expected = expected_passenger_components(folder, name_and_phone)
    assert any(cluster_size > 1 for *_, cluster_size in expected)
    assert_rows_equal(rows_of(passenger_identity_clusters(spark, folder)), expected)


@pytest.mark.parametrize(
    "query",
    [
        shortest_city_flying_times,
        city_traffic_rank,
        travel_communities,
        passenger_identity_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert rows_of(query(spark, empty)) == []
