import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.queries import nearest_vectors
from skyledger.llm.top_k import SortedLists, quantize, top_inner_products
from skyledger.sqltext import sql_for
from tests.compare import assert_matches_sql, rows_of
from tests.llm.corpus import with_conflicting_columns


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        results += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


def make_vectors(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize(
    "width, spread, most_scored", [(1, 3, 0.5), (2, 1000, 0.3), (3, 2, 1), (30, 50, 1)]
)
def test_early_termination_returns_exact_top_k(width, spread, most_scored):
    matrix = np.random.default_rng(0).integers(-spread, spread + 1, (2_000, width))
    index = SortedLists(np.arange(2_000), matrix)
    rows = list(enumerate(matrix.tolist()))
    for query_id in range(10):
        (scores,), (neighbor_ids,) = index.search(
            np.array([query_id]), matrix[[query_id]], 5
        )
        assert list(zip(neighbor_ids, scores)) == [
            match[2:] for match in brute_force_top_k([rows[query_id]], rows, 5)
        ]
    assert index.scored <= most_scored * 10 * 2_000


@pytest.mark.parametrize("k", [4, 500])
def test_merged_block_results_match_brute_force(spark, k):
    rows = list(enumerate(np.random.default_rng(1).integers(-2, 3, (60, 3)).tolist()))
    rows += [(i, [2, 2, 2]) for i in range(100, 140)] + [
        (0, rows[0][1]),
        (-8, [0, 0, 0]),
        (200, []),
        (204, [5]),
    ]
    rows += [(301, [2**55, 1, 0]), (302, [2**55, 0, 0])]
    vectors_df = make_vectors(
        spark, [*rows, (None, [9, 9, 9]), (400, None), (404, [9, None, 9])]
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 4 = 0"), vectors_df, k, block_values=12 * k
    )
    assert rows_of(result_df) == brute_force_top_k(
        [row for row in rows if row[0] % 4 == 0], rows, k
    )


def test_returns_empty_without_queries_or_other_candidates(spark):
    single_df = make_vectors(spark, [(0, [1])])
    empty_df = make_vectors(spark, [])
    assert all(
        top_inner_products(*inputs, 3).isEmpty()
        for inputs in [(single_df, single_df), (empty_df, empty_df)]
    )


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.001], [float("nan")], [float("-inf")], [None], None]
    df = spark.createDataFrame([(row,) for row in rows], "embedding array<float>")
    assert [
        row[0] for row in df.select(quantize(F.col("embedding"), 64)).collect()
    ] == [[32, -1]] + [None] * 4


def test_nearest_vectors_matches_sql(spark, sample):
    result_df = nearest_vectors(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result_df, sample, sql_for(nearest_vectors))
