"""Connected and strongly connected components.

``nodes`` has distinct ``node`` values, which ``edges`` references as ``src`` and ``dst``. The result has one
row per ``node`` with its ``component``, identified by the smallest node in it, and the ``component_size``.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_back
from skyledger.operators.paths import shortest_path_costs
from skyledger.operators.skew import hot_key_condition
from skyledger.scratch import materialize


def build_group_edges(
    memberships: DataFrame, node_col: str, *group_cols: str
) -> DataFrame:
    """Build a star of edges from each group's smallest node to its other nodes, rather than all pairs."""
    centers = (
        memberships.groupBy(*group_cols)
        .agg(F.min(node_col).alias("src"), F.max(node_col).alias("greatest"))
        .where(F.col("src") != F.col("greatest"))
    )
    joined = join_back(
        memberships.select(node_col, *group_cols).distinct(),
        centers,
        *group_cols,
        hot=hot_key_condition(memberships, group_cols),
    )
    return joined.select("src", F.col(node_col).alias("dst"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the components of an undirected graph by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

    Each iteration merges every node into the node with the smallest hash within two hops. The graph shrinks
    geometrically, so even a long chain needs only a logarithmic number of iterations, each cheaper than the
    last. Neighbours are aggregated, never collected into a list, so there is no limit on node degree.
    """
    edges = materialize(_normalize_edges(edges))
    contractions = []
    for seed in count():
        if edges.isEmpty():
            break
        is_hot = hot_key_condition(
            edges.select(F.explode(F.array("src", "dst")).alias("node")), ["node"]
        )
        contraction = materialize(_find_representatives(edges, seed, is_hot))
        contractions.append(contraction)
        mapped = _with_representative(
            _with_representative(edges, "src", contraction, is_hot),
            "dst",
            contraction,
            is_hot,
        )
        edges = materialize(
            _normalize_edges(
                mapped.select("src_leader", "dst_leader").toDF("src", "dst")
            )
        )

    # Resolve the contractions from the last (smallest) to the first, so that each is joined only once.
    roots = contractions.pop() if contractions else edges.toDF("node", "leader")
    for contraction in reversed(contractions):
        is_hot = hot_key_condition(
            contraction.select(F.col("leader").alias("node")), ["node"]
        )
        mapped = _with_representative(
            contraction.toDF("src", "dst"), "dst", roots, is_hot
        )
        roots = mapped.select("src", "dst_leader").toDF("node", "leader")
    return _label_components(nodes, roots)


def strongly_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the components of a directed graph in which every node can reach every other.

    Each node is labelled with the smallest node, in hash order, that reaches it and the smallest that it
    reaches. If the labels match, they identify its component. Otherwise, only edges whose endpoints agree
    on both labels can lie within a component, and the search repeats on those edges.
    """
    edges = materialize(edges.where(F.col("src") != F.col("dst")).distinct())
    roots = [nodes.select("node", F.col("node").alias("leader")).limit(0)]
    for seed in count():
        if edges.isEmpty():
            break
        labels = materialize(_propagate_min_labels(edges, seed))
        is_resolved = F.col("upstream") == F.col("downstream")
        roots.append(
            labels.where(is_resolved).select("node", F.col("upstream").alias("leader"))
        )
        unresolved = labels.where(~is_resolved)
        edges = materialize(
            edges.join(unresolved.withColumnRenamed("node", "src"), "src")
            .join(
                unresolved.withColumnRenamed("node", "dst"),
                ["dst", "upstream", "downstream"],
            )
            .select("src", "dst")
        )
    return _label_components(nodes, reduce(DataFrame.union, roots))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Orient undirected edges as ``src`` < ``dst``, dropping self-loops and duplicates."""
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return edges.where(F.col("src") != F.col("dst")).select(endpoints).distinct()


def _find_representatives(
    edges: DataFrame, seed: int, is_hot: Column | None
) -> DataFrame:
    """Map each ``node`` in ``edges`` to the ``leader`` with the smallest hash within two hops, itself included."""

    def min_by_hash(column: str) -> Column:
        return F.min(F.struct(F.xxhash64(F.lit(seed), column), column))[column].alias(
            "leader"
        )

    bidirectional = edges.union(edges.select("dst", "src")).toDF("node", "neighbour")
    return (
        join_back(
            bidirectional,
            bidirectional.groupBy("node").agg(min_by_hash("neighbour")),
            "node",
            hot=is_hot,
        )
        .withColumn("candidate", F.explode(F.array("node", "leader")))
        .groupBy(F.col("neighbour").alias("node"))
        .agg(min_by_hash("candidate"))
    )


def _with_representative(
    edges: DataFrame, endpoint: str, representatives: DataFrame, is_hot: Column | None
) -> DataFrame:
    """Add ``<endpoint>_leader``: the endpoint's representative, or the endpoint itself if it has none."""
    joined = join_back(
        edges.withColumn("node", F.col(endpoint)),
        representatives,
        "node",
        how="left",
        hot=is_hot,
    )
    return joined.select(
        *edges.columns, F.coalesce("leader", "node").alias(f"{endpoint}_leader")
    )


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each ``node`` in ``edges`` with its lowest-hash ``upstream`` and ``downstream`` node, itself included."""
    bidirectional = edges.withColumn("forward", F.lit(True)).union(
        edges.select("dst", "src", F.lit(False))
    )
    initial_labels = (
        bidirectional.select(F.col("src").alias("node"))
        .distinct()
        .withColumn("search", F.explode(F.lit([True, False])))
        .withColumn(
            "cost", F.struct(F.xxhash64(F.lit(seed), "node").alias("position"), "node")
        )
    )
    is_forward = F.col("search")
    label = F.col("cost.node")
    return (
        shortest_path_costs(
            initial_labels,
            bidirectional,
            F.when(F.col("forward") == is_forward, F.col("cost")),
        )
        .groupBy("node")
        .agg(
            F.min(F.when(is_forward, label)).alias("upstream"),
            F.min(F.when(~is_forward, label)).alias("downstream"),
        )
    )


def _label_components(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each node with its component's smallest node and size. Nodes missing from ``roots`` are singletons."""
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    labelled = join_back(
        roots, components, "leader", hot=hot_key_condition(roots, ["leader"])
    )
    return nodes.join(labelled, "node", "left").select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )
