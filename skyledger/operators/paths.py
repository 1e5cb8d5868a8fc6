"""Shortest paths through a graph, by relaxing edges until no label changes (Bellman-Ford)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import make_iterative_join
from skyledger.scratch import materialize

_STEPS_PER_PASS = 6


def shortest_path_costs(
    start: DataFrame, links: DataFrame, cost_at_dst: Column
) -> DataFrame:
    """Compute the minimum ``cost`` at which each ``search`` reaches each ``node``, over any number of hops.

    ``start`` has these three columns, and ``links`` has ``src``, ``dst`` and any edge attributes.
    ``cost_at_dst`` computes the cost after traversing an edge from its columns and the ``cost`` at ``src``,
    or null if it can't be traversed. No cycle may lower a cost.

    There is at most one label per search and node. Each step joins the labels to the edges, and each task
    emits only its best label per node. The labels are materialized every few steps.
    """
    start = materialize(start)
    # A self-loop carries each node's label into the next step, so each step reads the labels only once.
    nodes = start.select("node").union(links.select("dst")).distinct()
    self_loops = nodes.select(
        F.col("node").alias("src"),
        F.col("node").alias("dst"),
        F.lit(True).alias("stays"),
    )
    edges = materialize(
        links.withColumn("stays", F.lit(False)).unionByName(
            self_loops, allowMissingColumns=True
        )
    )
    join_edges = make_iterative_join(
        edges,
        "src",
        edges.where("stays"),
        rows_per_key=start.select("search").distinct().count(),
    )

    previous_cost = F.min(F.when(F.col("stays"), F.col("cost")))
    new_cost = F.min(
        F.when(F.col("stays"), F.col("cost")).when(F.col("improved"), cost_at_dst)
    )
    label_aggs = [
        new_cost.alias("cost"),
        (~new_cost.eqNullSafe(previous_cost)).alias("improved"),
    ]

    labels = start.select(
        "search", F.col("node").alias("src"), "cost", F.lit(True).alias("improved")
    )
    while True:
        for _ in range(_STEPS_PER_PASS):
            labels = (
                join_edges(labels)
                .groupBy("search", F.col("dst").alias("src"))
                .agg(*label_aggs)
            )
        labels = materialize(labels)
        if labels.where("improved").isEmpty():
            return labels.where(F.col("cost").isNotNull()).select(
                "search", F.col("src").alias("node"), "cost"
            )
