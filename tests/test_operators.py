"""Compare the generic operators with brute-force results, using both small-data and large-data plans."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.operators.batches import split_into_batches
from skyledger.operators.components import (
    connected_components,
    strongly_connected_components,
)
from skyledger.operators.extremes import latest_per_key, filter_by_extreme, top_n
from skyledger.operators.joins import join_back, look_up
from skyledger.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    previous_non_null,
    running_min,
    running_sum,
)
from skyledger.operators.pagerank import pagerank
from skyledger.operators.pairs import (
    find_missing_pairs,
    frequent_member_pairs,
    similar_sets,
)
from skyledger.operators.paths import shortest_path_costs
from skyledger.operators.sets import distinct_sets
from skyledger.operators.skew import hot_key_condition
from tests import brute_force
from tests.compare import assert_rows_equal, rows_of
from tests.exports import parse_utc
from tests.sessions import LARGE_DATA_SETTINGS, new_session, physical_plan


def random_groups(seed: int) -> dict[int, set[int]]:
    """Generate overlapping sets with exact and near duplicates, one large set, and a hot member in a third of them."""
    rng = random.Random(seed)
    sets = [set(range(10, 90))]
    for _ in range(80):
        sampled = set(rng.sample(range(1, 100), rng.randint(1, 7)))
        members = rng.choice(
            [sampled, sampled, sets[-1], sets[-1] | {rng.randrange(100)}]
        )
        sets.append(members | {0} if rng.random() < 1 / 3 else members)
    return dict(enumerate(sets))


def make_memberships(spark, groups: dict[int, set[int]]):
    rows = [
        (group, member, len(members))
        for group, members in groups.items()
        for member in members
    ]
    return spark.createDataFrame(rows, "group int, member int, size bigint")


def random_links(seed: int, nodes: int, links: int) -> dict[tuple[int, int], int]:
    rng = random.Random(seed)
    return {
        (rng.randrange(nodes), rng.randrange(nodes)): rng.randint(1, 9)
        for _ in range(links)
    }


def test_ordered_scans_match_brute_force(either_plan):
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"rare {rng.randrange(40)}"]),
            position,
            rng.randint(-5, 9),
            sparse,
        )
        for position in range(300)
        for sparse in [rng.randrange(100) if rng.random() < 0.05 else None]
    ]
    value, sparse = F.col("value"), F.col("sparse")
    df = either_plan.createDataFrame(
        rows, "key string, position int, value int, sparse int"
    )
    result = OrderedGroups.of(df, ["key"], ["position"]).scan(
        so_far=running_sum(value),
        total=group_sum(value),
        least=running_min(sparse),
        before=previous_non_null(sparse),
        after=next_non_null(sparse),
    )

    def compute_expected_row(row: tuple) -> tuple:
        group = [other for other in rows if other[0] == row[0]]
        index = group.index(row)
        values = [other[2] for other in group]
        sparse_values = [other[3] for other in group]
        prefix, preceding, following = [
            [x for x in window if x is not None] or [None]
            for window in (
                sparse_values[: index + 1],
                sparse_values[:index],
                sparse_values[index + 1 :],
            )
        ]
        return (
            *row,
            sum(values[: index + 1]),
            sum(values),
            min(prefix),
            preceding[-1],
            following[0],
        )

    assert_rows_equal(rows_of(result.result()), list(map(compute_expected_row, rows)))


def test_ordered_scan_distributes_hot_key_across_partitions(spark):
    session = new_session(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    df = session.range(3000).withColumn("key", F.lit("hot"))
    scanned_df = (
        OrderedGroups.of(df, ["key"], ["id"])
        .scan(number=running_sum(F.lit(1)))
        .result()
    )
    counts = (
        scanned_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("number") == F.col("id") + 1))
        .collect()
    )
    assert sum(row[1] for row in counts) == 3000
    assert max(row[1] for row in counts) <= 1500


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_regular_join(either_plan, how):
    df = either_plan.createDataFrame(
        enumerate([*range(30), *[None, 1, 99] * 40]), "serial int, id bigint"
    )
    lookup_df = either_plan.range(20).withColumn("square", F.col("id") * F.col("id"))
    assert rows_of(look_up(df, lookup_df, "id", how)) == rows_of(
        df.join(lookup_df, "id", how)
    )


def test_lookup_matches_hot_key_across_integer_types(spark):
    session = new_session(spark, LARGE_DATA_SETTINGS)
    df = session.range(100).select(F.lit(7).cast("int").alias("id"))
    assert look_up(df, session.range(10), "id").count() == 100


def test_lookup_keeps_hot_key_distributed_across_partitions(spark):
    session = new_session(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    df = session.range(8000, numPartitions=8).select(
        F.least("id", F.lit(100)).alias("id")
    )
    partition_counts_df = (
        look_up(df, session.range(200), "id").groupBy(F.spark_partition_id()).count()
    )
    assert partition_counts_df.select(F.sum("count"), F.max("count")).first() == (
        8000,
        1000,
    )


def test_join_back_distributes_hot_key_across_partitions(spark):
    session = new_session(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    )
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(8000).withColumn("key", F.when(F.col("id") < 100, F.col("id")))
    joined_df = join_back(
        df, df.groupBy("key").count(), "key", hot=hot_key_condition(df, ["key"])
    )
    rows = joined_df.select("count", F.spark_partition_id()).collect()
    assert Counter(count for count, _ in rows) == {1: 100, 7900: 7900}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 8000 / 5


def test_join_back_allows_aqe_skew_join(spark):
    skew_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = new_session(spark, LARGE_DATA_SETTINGS | skew_settings).range(
        20_000, numPartitions=8
    )
    df = df.withColumn("key", F.when(F.col("id") < 100, F.col("id")))
    joined_df = join_back(df, df.groupBy("key").count(), "key")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 100,
        19_900: 19_900,
    }
    assert "skew=true" in physical_plan(joined_df)


def test_extremes_keep_ties_and_put_nulls_last(spark):
    df = spark.createDataFrame(
        [(None, 1), ("b", 1), ("a", 1), ("c", 2), ("d", None)],
        "key string, measure int",
    )
    assert rows_of(filter_by_extreme(df, F.min, "measure")) == [
        (None, 1),
        ("a", 1),
        ("b", 1),
    ]
    assert rows_of(top_n(df, F.asc_nulls_last("measure"), "key", 2)) == [
        ("a", 1),
        ("b", 1),
    ]


def test_latest_per_key_treats_null_as_oldest(spark):
    rows = [
        (1, None, None, "export"),
        (1, 5, 1, "old"),
        (1, 5, 2, None),
        (1, 5, 2, None),
        (2, None, None, "export"),
    ]
    df = spark.createDataFrame(rows, "key int, time int, serial int, value string")
    assert rows_of(latest_per_key(df, "key", ["time", "serial"])) == [
        (1, 5, 2, None),
        (2, None, None, "export"),
    ]


@pytest.mark.parametrize("arrival", ["arrived", None])
def test_batches_contain_each_row_exactly_once(spark, arrival):
    rows = [(i % 50, parse_utc(f"2016-09-{1 + i % 25:02}T00:00")) for i in range(100)]
    batches = list(
        map(
            rows_of,
            split_into_batches(
                spark.createDataFrame(rows, "id int, arrived timestamp"), 3, arrival
            ),
        )
    )
    assert len(batches) == 3 and all(batches)
    assert_rows_equal(sum(batches, []), rows)
    if arrival:
        assert all(
            max(row[1] for row in prev) < min(row[1] for row in curr)
            for prev, curr in pairwise(batches)
        )


@pytest.mark.parametrize("members_per_piece", [2, 1000])
def test_distinct_sets(spark, members_per_piece):
    groups = random_groups(1)
    groups_by_set = defaultdict(list)
    for group, members in groups.items():
        groups_by_set[frozenset(members)].append(group)
    result_df = distinct_sets(
        make_memberships(spark, groups), "group", "member", members_per_piece
    )
    assert_rows_equal(
        rows_of(result_df),
        [(min(ids), len(members), len(ids)) for members, ids in groups_by_set.items()],
    )


def test_find_missing_pairs(either_plan):
    edges = [
        *random_links(2, nodes=30, links=200),
        (3, None),
        *[(0, node) for node in range(30)],
    ]
    nodes_df = either_plan.range(25).select(F.col("id").cast("int").alias("node"))
    result_df = find_missing_pairs(
        nodes_df, either_plan.createDataFrame(edges, "src int, dst int")
    )
    assert rows_of(result_df) == [
        pair for pair in combinations(range(25), 2) if pair not in edges
    ]


@pytest.mark.parametrize("few", [0, 4, 7, 1000])
def test_frequent_member_pairs(spark, few):
    groups = random_groups(3)
    freq = Counter(member for members in groups.values() for member in members)
    pair_freq = Counter(
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    )
    result_df = frequent_member_pairs(make_memberships(spark, groups).drop("size"), few)
    assert_rows_equal(
        rows_of(result_df),
        [(a, b, n, freq[a] + freq[b] - n) for (a, b), n in pair_freq.items() if n >= 2],
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 4), Fraction(3, 5), Fraction(1)], ids=str
)
def test_similar_sets(either_plan, threshold):
    groups = random_groups(4)
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(groups.items(), 2)
        if Fraction(len(set_a & set_b), len(set_a | set_b)) >= threshold
    ]
    assert expected
    assert_rows_equal(
        rows_of(similar_sets(make_memberships(either_plan, groups), threshold)),
        expected,
    )


def test_connected_components_with_chain_star_and_isolated_nodes(either_plan):
    edges = [
        *pairwise(range(200, 400)),
        *[(450, node) for node in range(400, 500)],
        *random_links(5, 200, 90),
    ]
    nodes_df = either_plan.range(510).toDF("node")
    result_df = connected_components(
        nodes_df, either_plan.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert_rows_equal(rows_of(result_df), brute_force.components(range(510), edges))


def test_strongly_connected_components(either_plan):
    edges = random_links(6, nodes=25, links=35) | dict.fromkeys(
        [*pairwise(range(25, 37)), (36, 25), (0, 25)], 1
    )
    paths = brute_force.shortest_paths(edges)
    nodes_df = either_plan.range(40).toDF("node")
    result_df = strongly_connected_components(
        nodes_df, either_plan.createDataFrame(list(edges), "src bigint, dst bigint")
    )
    assert_rows_equal(
        rows_of(result_df),
        brute_force.components(
            range(40), [pair for pair in paths if pair[::-1] in paths]
        ),
    )


def test_shortest_path_costs_on_long_paths(either_plan):
    costs = random_links(7, nodes=15, links=40) | dict.fromkeys(
        pairwise(range(14, 34)), 2
    )
    edges_df = either_plan.createDataFrame(
        [(*edge, cost) for edge, cost in costs.items()], "src int, dst int, toll int"
    )
    sources_df = either_plan.createDataFrame(
        [(node, node, 0) for node in range(34)], "search int, node int, cost int"
    )
    result_df = shortest_path_costs(
        sources_df, edges_df, F.col("cost") + F.col("toll")
    ).where("search != node")
    assert_rows_equal(
        rows_of(result_df),
        [
            (*pair, cost)
            for pair, (cost, _) in brute_force.shortest_paths(costs).items()
        ],
    )


def test_pagerank_with_dangling_nodes(either_plan):
    weights = random_links(8, nodes=20, links=35)
    edges_df = either_plan.createDataFrame(
        [(*edge, n) for edge, n in weights.items()], "src int, dst int, weight int"
    )
    scores = dict(rows_of(pagerank(edges_df, damping=0.5, tolerance=1e-7)))
    assert scores == pytest.approx(brute_force.pagerank(weights, damping=0.5), abs=1e-7)
