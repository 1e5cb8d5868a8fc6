"""Test that the models outperform simple baselines on held-out data and handle low-quality input."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models.clusters import FEATURE_COLUMNS, passenger_clusters
from skyledger.models.delays import departure_delay_model
from skyledger.models.demand import FIRST_FORECAST_DAY, city_demand_forecast
from skyledger.models.destinations import destination_recommendations
from skyledger.models.fares import fare_model
from skyledger.sources.tables import read_table
from tests.compare import assert_rows_equal, data_folder, rows_of, sql_rows
from tests.exports import parse_utc, make_records

OCTOBER = "TIMESTAMPTZ '2016-10-01 00:00:00+03'"
BEFORE_ALL_DATA = date(2000, 1, 1)


@pytest.fixture(scope="module")
def large() -> str:
    return str(data_folder("sf0.1"))


def visits(folder: str, condition: str) -> dict[str, set]:
    sql = f"""
        SELECT passenger_id, list(arrival_city)
        FROM ticket_flights JOIN tickets USING (ticket_no) JOIN flights_v USING (flight_id)
        WHERE status = 'Arrived' AND passenger_id IS NOT NULL AND arrival_city IS NOT NULL
          AND scheduled_departure {condition}
        GROUP BY ALL
    """
    return {passenger: set(cities) for passenger, cities in sql_rows(folder, sql)}


def suggestions(spark, folder: str) -> dict[str, list]:
    recommendations = defaultdict(list)
    for passenger, rank, city in rows_of(destination_recommendations(spark, folder)):
        recommendations[passenger].append(city)
        assert rank == len(recommendations[passenger])
    return recommendations


def test_delay_model_meets_auc_threshold(spark, large):
    predictions = departure_delay_model(spark, large).dropna().toPandas()
    late_count = predictions["late"].sum()
    on_time_count = (~predictions["late"]).sum()
    late_rank_sum = predictions["late_probability"].rank()[predictions["late"]].sum()
    auc = (late_rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * on_time_count
    )
    assert auc >= 0.68


def test_delay_model_has_no_target_leakage(spark, awkward):
    flights_df = read_table(spark, awkward, "flights")
    is_training = F.col("scheduled_departure") < parse_utc("2016-09-30T21:00")
    outcome_cols = ("status", "actual_departure", "actual_arrival")
    masked_df = flights_df.withColumns(
        {name: F.when(is_training, F.col(name)) for name in outcome_cols}
    )
    predictions, masked_predictions = [
        dict(rows_of(departure_delay_model(spark, {"flights": df}).drop("late")))
        for df in (flights_df, masked_df)
    ]
    assert len(predictions) == flights_df.where(~is_training).count()
    assert all(0 < probability < 1 for probability in predictions.values())
    assert masked_predictions == pytest.approx(predictions)


def test_fare_model_halves_mae_of_median_baseline(spark, large):
    sql = f"""
        SELECT median(amount::DOUBLE) FROM ticket_flights JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
        WHERE amount > 0 AND book_date < {OCTOBER}
    """
    [(median,)] = sql_rows(large, sql)
    mae_cols = [
        F.avg(F.abs(F.col("amount") - prediction))
        for prediction in (F.col("predicted_amount"), median)
    ]
    model_mae, baseline_mae = (
        fare_model(spark, large).where("amount > 0").select(mae_cols).first()
    )
    assert model_mae <= baseline_mae / 2


@pytest.mark.parametrize(
    "first_day", [date(2016, 10, 1), BEFORE_ALL_DATA], ids=["trained", "untrained"]
)
def test_predicts_positive_fare_for_every_holdout_segment(spark, awkward, first_day):
    sql = f"""
        SELECT DISTINCT ticket_no, flight_id, amount
        FROM ticket_flights JOIN flights USING (flight_id) JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref)
        WHERE book_date >= TIMESTAMPTZ '{first_day} 00:00:00+03'
    """
    predictions = rows_of(fare_model(spark, awkward, first_day))
    assert_rows_equal([row[:3] for row in predictions], sql_rows(awkward, sql))
    assert all(0 < row[3] < math.inf for row in predictions)


def test_delay_probability_defaults_to_half_without_training_data(spark, awkward):
    assert {
        row[2]
        for row in rows_of(departure_delay_model(spark, awkward, BEFORE_ALL_DATA))
    } == {0.5}


def daily_demand(folder: str) -> Counter:
    sql = """
        SELECT departure_city, (scheduled_departure + INTERVAL 3 HOUR)::DATE, count(*)
        FROM (SELECT DISTINCT * FROM ticket_flights) JOIN flights_v USING (flight_id)
        WHERE status <> 'Cancelled' AND departure_city IS NOT NULL GROUP BY ALL
    """
    return Counter({row[:2]: row[2] for row in sql_rows(folder, sql)})


def test_demand_forecast_beats_seasonal_naive_baseline(spark, large):
    demand = daily_demand(large)
    model_sse = 0
    baseline_sse = 0
    for city, day, actual, forecast in rows_of(city_demand_forecast(spark, large)):
        baseline_day = FIRST_FORECAST_DAY + timedelta(
            days=(day - FIRST_FORECAST_DAY).days % 7 - 7
        )
        model_sse += (forecast - actual) ** 2
        baseline_sse += (demand[city, baseline_day] - actual) ** 2
    assert model_sse <= 0.9 * baseline_sse


def test_forecasts_daily_demand_for_every_city_with_history(spark, awkward):
    demand = daily_demand(awkward)
    cities = {city for city, day in demand if day < FIRST_FORECAST_DAY}
    days = [FIRST_FORECAST_DAY + timedelta(days=offset) for offset in range(14)]
    forecasts = rows_of(city_demand_forecast(spark, awkward))
    assert_rows_equal(
        [row[:3] for row in forecasts],
        [(city, day, demand[city, day]) for city in cities for day in days],
    )
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_clusters_explain_two_thirds_of_the_variance(spark, large):
    passengers = passenger_clusters(spark, large).toArrow().to_pandas()
    log_features = np.log1p(passengers[list(FEATURE_COLUMNS)].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled_features - scaled_features.groupby(
        passengers["cluster_id"]
    ).transform("mean")
    assert set(passengers["cluster_id"]) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.33 * (
        scaled_features**2
    ).to_numpy().sum()


def test_cluster_features_match_sql(spark, awkward):
    sql = """
        SELECT passenger_id, count(DISTINCT book_ref), count(*), coalesce(sum(amount) FILTER (amount > 0), 0)
        FROM (SELECT DISTINCT * FROM tickets) JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no)
        WHERE passenger_id IS NOT NULL GROUP BY ALL
    """
    passengers = rows_of(passenger_clusters(spark, awkward))
    assert_rows_equal([row[:4] for row in passengers], sql_rows(awkward, sql))
    assert len({row[1:] for row in passengers}) == len({row[1:4] for row in passengers})


@pytest.mark.parametrize("count", [1, 3])
def test_fewer_passengers_than_clusters_yields_singleton_clusters(
    spark, exports, count
):
    folder = exports(
        tickets=make_records(
            "ticket_no book_ref passenger_id",
            *[(f"t{n}", f"B{n}", f"p{n}") for n in range(count)],
        ),
        ticket_flights=make_records(
            "ticket_no flight_id amount", *[(f"t{n}", 1, 10**n) for n in range(count)]
        ),
    )
    assert [row[-1] for row in rows_of(passenger_clusters(spark, folder))] == list(
        range(count)
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large):
    train_visits = visits(large, f"< {OCTOBER}")
    holdout_visits = visits(large, f">= {OCTOBER}")
    visitor_counts = Counter(
        city for cities in train_visits.values() for city in cities
    )
    popular_cities = sorted(
        visitor_counts, key=lambda city: (-visitor_counts[city], city)
    )
    recommended = suggestions(spark, large)
    model_hits = 0
    baseline_hits = 0
    for passenger in train_visits.keys() & holdout_visits.keys():
        unvisited = [
            city for city in popular_cities if city not in train_visits[passenger]
        ]
        model_hits += not holdout_visits[passenger].isdisjoint(recommended[passenger])
        baseline_hits += not holdout_visits[passenger].isdisjoint(unvisited[:3])
    assert model_hits > baseline_hits


def test_recommends_up_to_three_distinct_unvisited_cities(spark, awkward):
    train_visits = visits(awkward, f"< {OCTOBER}")
    recommended = suggestions(spark, awkward)
    known_cities = set().union(*train_visits.values())
    assert recommended.keys() <= train_visits.keys()
    for passenger, visited in train_visits.items():
        assert set(recommended[passenger]) <= known_cities - visited
        assert (
            len(recommended[passenger])
            == len(set(recommended[passenger]))
            == min(3, len(known_cities - visited))
        )


@pytest.mark.parametrize(
    "model",
    [
        departure_delay_model,
        fare_model,
        city_demand_forecast,
        passenger_clusters,
        destination_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert rows_of(model(spark, empty)) == []
