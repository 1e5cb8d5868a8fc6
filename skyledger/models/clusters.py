"""Passenger clustering by booking count, segment count and spend."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.numbers import money_sum
from skyledger.plans.facts import (
    tickets_with_row_counts,
    distinct_segments,
    filter_tickets_with_passenger,
)
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_tables

FEATURE_COLUMNS = ("booking_count", "segment_count", "spend")

# Grid cell width in standard deviations. Passengers in the same cell are aggregated into one training point.
_CELL_WIDTH = 0.05
_NUM_INITIALIZATIONS = 3


def passenger_clusters(
    spark: SparkSession, source: Source, clusters: int = 5
) -> DataFrame:
    """Return the booking count, segment count, positive spend and cluster of each passenger with a segment.

    k-means runs on log-transformed, standardised features. It is fitted to the non-empty cells of a fine
    grid, weighted by passenger count, keeping the best of several initialisations. Each passenger is then
    assigned to the nearest centroid. Clusters are numbered in ascending order of spend.
    """
    tickets, ticket_flights = read_tables(spark, source, "tickets", "ticket_flights")
    ticket_totals = (
        distinct_segments(ticket_flights, "amount")
        .groupBy("ticket_no")
        .agg(
            F.count("*").alias("segments"),
            F.sum(F.when(F.col("amount") > 0, F.col("amount"))).alias("spend"),
        )
    )
    passengers = materialize(
        tickets_with_row_counts(
            filter_tickets_with_passenger(tickets), "passenger_id", "book_ref"
        )
        .join(ticket_totals, "ticket_no")
        .groupBy("passenger_id")
        .agg(
            F.count_distinct("book_ref").alias("booking_count"),
            F.sum("segments").alias("segment_count"),
            money_sum("spend").alias("spend"),
        )
    )
    features = _standardise_log_features(passengers)
    distances = F.array(
        [
            sum(
                (feature - coordinate) ** 2
                for feature, coordinate in zip(features, centroid)
            )
            for centroid in _compute_centroids(passengers, features, clusters)
        ]
    )
    return passengers.withColumn(
        "cluster_id",
        (F.array_position(distances, F.array_min(distances)) - 1).cast("int"),
    )


def _standardise_log_features(passengers: DataFrame) -> list[Column]:
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = passengers.select(
        [
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_features
        ]
    )
    return [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_features, stats.first())
    ]


def _compute_centroids(
    passengers: DataFrame, features: list[Column], clusters: int
) -> list[list[float]]:
    """Return the centroids by ascending spend. With at most ``clusters`` cells, each cell is its own cluster."""
    cells = materialize(
        passengers.groupBy(
            F.array([F.floor(feature / _CELL_WIDTH) for feature in features]).alias(
                "cell"
            )
        ).agg(
            F.array([F.avg(feature) for feature in features]).alias("mean"),
            F.count("*").alias("passengers"),
        )
    )
    centroids = [cell["mean"] for cell in cells.take(clusters + 1)] or [
        [0.0] * len(features)
    ]
    if len(centroids) > clusters:
        centroids = _fit_k_means(cells, clusters)
    return sorted(centroids, key=lambda centroid: centroid[::-1])


def _fit_k_means(cells: DataFrame, clusters: int) -> list[list[float]]:
    training_df = cells.select(
        array_to_vector(F.col("mean")).alias("features"), "passengers"
    )
    estimators = [
        KMeans(k=clusters, weightCol="passengers", tol=0.01, seed=seed)
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        cells.sparkSession,
        [partial(estimator.fit, training_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]
