from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm.minhash import compute_shingle_sets, compute_signature, sketches
from skyledger.llm.near_duplicates import (
    SimilarityConfig,
    verify_candidate_pairs,
    drop_near_duplicates,
    find_duplicate_groups,
)
from skyledger.llm.queries import near_duplicate_groups
from skyledger.sqltext import sql_for
from tests.compare import assert_matches_sql, sort_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, split_words
from tests.sessions import LARGE_DATA_SETTINGS, new_session


def shingles_of(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for position in Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force_near_duplicates(
    texts: list[str | None], is_candidate_pair=lambda a, b: True
) -> list[tuple]:
    shingles, component_ids = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and is_candidate_pair(a, b)
            and 100 * len(shingles[a] & shingles[b])
            >= 75 * len(shingles[a] | shingles[b])
        ):
            min_label, max_label = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                min_label if label == max_label else label for label in component_ids
            ]
    return [
        (i, len(shingles[i]), label, i == label)
        for i, label in enumerate(component_ids)
    ]


def test_hashed_shingle_sets_preserve_sizes_and_intersections():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "X",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
        "b a c d e",
        "a b c d e f",
        "la " * 99,
    ]
    shingle_sets = compute_shingle_sets(pa.array(texts), 5)
    for (text, hashes), (other_text, other_hashes) in combinations(
        zip(texts * 2, shingle_sets * 2), 2
    ):
        assert len(np.intersect1d(hashes, other_hashes)) == len(
            shingles_of(text) & shingles_of(other_text)
        )


@pytest.mark.parametrize("size", [8, 200, 4_000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(100):
        union = rng.integers(2**64, size=size, dtype=np.uint64)
        first = np.sort(union[size // 8 :])
        second = np.sort(union[: -size // 8])
        estimates.append(
            np.mean(compute_signature(first, 240) == compute_signature(second, 240))
        )
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.015)


def test_groups_match_brute_force(spark):
    chain_words = random_text(2, 300).split()
    long_text = random_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        long_text,
        apply_random_edits(long_text, 1, 300),
        random_text(4, 4 + 30),
        random_text(4, 4 + 40),
    ]
    texts += [
        random_text(5, 4 + 29),
        random_text(5, 4 + 40),
        *[" ".join(chain_words[i : i + 100]) for i in range(0, 200, 10)],
    ]
    texts += [
        apply_random_edits(random_text(6, 120), seed, seed % 6) for seed in range(1, 50)
    ]
    texts += [
        f"{random_text(seed, 30)} {random_text(7, 80)}" for seed in range(100, 130)
    ]
    assert rows_of(
        find_duplicate_groups(make_documents(spark, enumerate(texts)))
    ) == brute_force_near_duplicates(texts)


@pytest.mark.parametrize("either_plan", ["large"], indirect=True)
def test_star_pairing_does_not_miss_duplicates_within_a_bucket(either_plan):
    """With a single MinHash bin, most texts share one LSH bucket whose center is similar to only one of them."""
    texts = [f"{random_text(i // 2, 40)} {random_text(99, 100)} {i}" for i in range(40)]
    buckets = sketches(pa.array(texts), 5, 1, 1).field("buckets").to_pylist()
    assert max(map(buckets.count, buckets)) > 10
    groups = find_duplicate_groups(
        make_documents(either_plan, enumerate(texts)), SimilarityConfig(bands=1, rows=1)
    )
    assert rows_of(groups) == brute_force_near_duplicates(
        texts, lambda a, b: buckets[a] == buckets[b]
    )


def test_skewed_candidate_pairs_are_verified_across_multiple_tasks(spark):
    session = new_session(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    shingle_sets = session.range(401).select(
        F.col("id").alias("node"), F.lit([1, 2, 3]), F.lit(3)
    )
    star_edges = session.range(1, 401).select(
        F.lit(0).cast("long").alias("src"), F.col("id").alias("dst")
    )
    counts_by_task = (
        verify_candidate_pairs(star_edges, shingle_sets, SimilarityConfig())
        .groupBy(F.input_file_name())
        .count()
    )
    pair_counts = [count for _, count in counts_by_task.collect()]
    assert sum(pair_counts) == 400 and max(pair_counts) < 300


def test_empty_table_has_no_groups(spark):
    docs = make_documents(spark, [])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.isEmpty()


def test_keeps_one_row_per_duplicate_group(spark):
    text = random_text(1, 60)
    expected = [(1, text), (2, "other"), (3, None), (4, None), (None, text)]
    docs = make_documents(
        spark, [*expected, (1, text), (2, text), (5, f"{text} more"), (6, "OTHER")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated.select("doc_id", "text")) == sort_rows(expected)


def test_query_matches_sql(spark, sample):
    result = near_duplicate_groups(spark, sample)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_matches_sql(result, sample, sql_for(near_duplicate_groups))
