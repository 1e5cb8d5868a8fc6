"""Test that approximate aggregations are within tolerance of the exact results."""

import math

import pytest

from skyledger.plans.passengers.sketches import SKETCH_TABLE, approx_city_passengers
from skyledger.plans.sales.revenue import FARE_QUANTILES, approx_fare_quantiles
from tests.compare import data_folder, rows_of, sql_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request) -> str:
    return (
        str(data_folder("sf0.1"))
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_passenger_sketches_meet_size_and_error_bounds(spark, folder, warehouse):
    sql = """
        SELECT departure_city, date_trunc('month', scheduled_departure + INTERVAL 3 HOUR)::DATE AS month,
               count(DISTINCT passenger_id)
        FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights_v USING (flight_id)
        WHERE status IN ('Arrived', 'Departed') AND departure_city IS NOT NULL AND passenger_id IS NOT NULL
        GROUP BY departure_city, ROLLUP (month)
    """
    exact = {row[:2]: row[2] for row in sql_rows(folder, sql)}
    estimated = {
        row[:2]: row[2]
        for row in rows_of(approx_city_passengers(spark, folder, warehouse))
    }
    assert estimated == pytest.approx(exact, rel=0.03, abs=1)
    assert warehouse[SKETCH_TABLE].where("length(sketch) > 17000").isEmpty()


def test_fare_quantiles_are_observed_fares_within_rank_error(spark, folder):
    sql = """
        SELECT departure_airport, arrival_airport, fare_conditions, list(amount ORDER BY amount)
        FROM (SELECT DISTINCT * FROM ticket_flights WHERE amount IS NOT NULL) JOIN flights USING (flight_id)
        GROUP BY ALL
    """
    fares = {row[:3]: row[3] for row in sql_rows(folder, sql)}
    estimated = {
        row[:3]: row[3:] for row in rows_of(approx_fare_quantiles(spark, folder))
    }
    assert estimated.keys() == fares.keys()
    for market, (count, *quantiles) in estimated.items():
        assert count == len(fares[market])
        for probability, fare in zip(FARE_QUANTILES.values(), quantiles, strict=True):
            min_rank = math.floor((probability - 0.001) * count)
            max_rank = math.ceil((probability + 0.001) * count)
            assert fare in fares[market][max(min_rank - 1, 0) : max_rank]
