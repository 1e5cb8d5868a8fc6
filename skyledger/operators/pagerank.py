"""Weighted PageRank."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null
from skyledger.operators.joins import look_up, make_iterative_join
from skyledger.scratch import materialize

_STEPS_PER_PASS = 8


def pagerank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the ``score`` of each ``node`` from edges with ``src``, ``dst`` and a positive ``weight``.

    A dangling node (one without outgoing edges) distributes its score evenly to all nodes. That only scales
    the solution, so the iteration drops those scores, avoids a global sum per step, and normalises once at
    the end. The scores sum to 1, with a total error of at most ``tolerance``.

    Each step joins the scores to the edges and partially aggregates each node's inflow before the shuffle.
    Every few steps, the iteration restarts from extrapolated scores, which greatly speeds up convergence.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    links = materialize(links)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    outflow = materialize(links.groupBy("src").agg(F.sum("weight").alias("outflow")))
    transitions = materialize(
        look_up(links, outflow, "src").select(
            "src", "dst", (damping * F.col("weight") / F.col("outflow")).alias("share")
        )
        # A self-loop with a null share preserves each node and its previous scores across steps.
        .union(nodes.select("node", "node", F.lit(None)))
    )
    is_self_loop = F.col("share").isNull()
    join_transitions = make_iterative_join(
        transitions, "src", transitions.where(is_self_loop)
    )
    score_cols = [f"score_{step}" for step in range(_STEPS_PER_PASS + 1)]

    scores = transitions.where(is_self_loop).select(
        "src", F.lit(1 / (1 - damping)).alias(score_cols[0])
    )
    error = np.inf
    use_extrapolation = True
    while True:
        for i in range(1, len(score_cols)):
            previous_scores = [
                F.max(F.when(is_self_loop, F.col(name))).alias(name)
                for name in score_cols[:i]
            ]
            inflow = 1 + zero_if_null(F.sum(F.col(score_cols[i - 1]) * F.col("share")))
            scores = (
                join_transitions(scores)
                .groupBy(F.col("dst").alias("src"))
                .agg(*previous_scores, inflow.alias(score_cols[i]))
            )
        scores = materialize(scores)
        total, l1_delta, gram_matrix = _compute_convergence_stats(scores, score_cols)
        previous_error = error
        error = l1_delta * damping / (1 - damping)
        if 2 * error <= tolerance * total:
            return scores.select(
                F.col("src").alias("node"),
                (F.col(score_cols[-1]) / total).alias("score"),
            )
        # Fall back to plain iteration for good if extrapolation ever misses its guaranteed convergence rate.
        use_extrapolation &= error <= previous_error * damping**_STEPS_PER_PASS
        weights = (
            _compute_extrapolation_weights(gram_matrix)
            if use_extrapolation
            else np.eye(_STEPS_PER_PASS)[-1]
        )
        restart_score = sum(
            F.col(name) * weight
            for name, weight in zip(score_cols[1:], weights.tolist())
        )
        scores = scores.select("src", restart_score.alias(score_cols[0]))


def _compute_convergence_stats(
    scores: DataFrame, score_cols: list[str]
) -> tuple[float, float, np.ndarray]:
    """Return the sum of the latest scores, the L1 norm of the latest delta, and the Gram matrix of all deltas."""
    deltas = [
        F.col(after) - F.col(before)
        for before, after in zip(score_cols, score_cols[1:])
    ]
    terms = [
        F.col(score_cols[-1]),
        F.abs(deltas[-1]),
        *[a * b for a, b in combinations_with_replacement(deltas, 2)],
    ]
    total, l1_delta, *inner_products = scores.agg(
        *[zero_if_null(F.sum(term)) for term in terms]
    ).first()
    upper_triangle = np.zeros((len(deltas), len(deltas)))
    upper_triangle[np.triu_indices(len(deltas))] = inner_products
    return total, l1_delta, upper_triangle + np.triu(upper_triangle, 1).T


def _compute_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Compute reduced rank extrapolation weights, which sum to 1 and minimise the norm of the combined deltas."""
    weights = np.linalg.solve(
        gram_matrix + 1e-13 * np.diag(gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    return weights / weights.sum()
