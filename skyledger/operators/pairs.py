"""Find pairs of keys without a full cross join."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_back, look_up, pair_up
from skyledger.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    running_sum,
)
from skyledger.operators.skew import hot_key_condition
from skyledger.scratch import materialize


def find_missing_pairs(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Find pairs ``src`` < ``dst`` of the distinct ``node`` values with no edge in that direction in ``links``.

    Nodes are numbered in sort order. Each node's missing edges are the gaps in its targets' numbers above
    its own. Only those gaps are exploded, so no pair outside the result is ever generated.
    """
    numbered = materialize(
        OrderedGroups.of(
            nodes.withColumn("all", F.col("node").isNotNull()), ["all"], ["node"]
        )
        .scan(number=running_sum(F.lit(1)), last=group_sum(F.lit(1)))
        .result()
        .drop("all")
    )
    sources = numbered.select(
        F.col("node").alias("src"), F.col("number").alias("own"), "last"
    )
    targets = numbered.select(F.col("node").alias("dst"), "number")
    forward_edges = (
        links.join(sources, "src")
        .join(targets, "dst")
        .where(F.col("number") > F.col("own"))
    )
    gap_boundaries = (
        forward_edges.select("src", "number", "last").union(sources).distinct()
    )

    gaps = (
        OrderedGroups.of(gap_boundaries, ["src"], ["number"], sized_by=links)
        .scan(next_taken=next_non_null(F.col("number")))
        .result()
        .select(
            "src",
            (F.col("number") + 1).alias("low"),
            F.coalesce(F.col("next_taken") - 1, "last").alias("high"),
        )
        .where(F.col("low") <= F.col("high"))
    )
    missing = gaps.select("src", F.explode(F.sequence("low", "high")).alias("number"))
    return missing.join(targets, "number").select("src", "dst")


def frequent_member_pairs(
    memberships: DataFrame, self_join_limit: int = 50
) -> DataFrame:
    """Find all pairs of members that co-occur in at least two groups. The result is exact.

    ``memberships`` has distinct rows of ``group`` and ``member``. The result has ``member_a`` <
    ``member_b``, the number of ``shared`` groups, and the number of groups containing ``either`` member.

    Only groups with at most ``self_join_limit`` members are self-joined directly. Larger groups generate
    candidates separately and are then looked up for each pair, starting from the member in fewer of them.
    """
    eligible = materialize(
        _multi_group_memberships(materialize(memberships), self_join_limit)
    )
    small = eligible.where(~F.col("is_large"))
    large = eligible.where("is_large").drop("is_large")
    candidates = materialize(
        small.withColumnRenamed("who", "a")
        .join(small.withColumnRenamed("who", "b"), "group")
        .where(F.col("a") < F.col("b"))
        .select("a", "b", F.lit(1).alias("shared"))
        .union(
            _candidates_in_large_groups(large, self_join_limit).withColumn(
                "shared", F.lit(0)
            )
        )
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") + F.col("a.large_groups") >= 2)
    )
    large_group_matches = (
        candidates.join(large.withColumnRenamed("who", "a"), "a")
        .join(large.withColumnRenamed("who", "b"), ["group", "b"])
        .select("a", "b", F.lit(1))
    )
    return (
        candidates.union(large_group_matches)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= 2)
        .select(
            F.least("a.member", "b.member").alias("member_a"),
            F.greatest("a.member", "b.member").alias("member_b"),
            "shared",
            (F.col("a.groups") + F.col("b.groups") - F.col("shared")).alias("either"),
        )
    )


def similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``. The result is exact.

    ``members`` has distinct rows of ``group`` and ``member`` with the group's ``size``. The result has
    ``group_a`` < ``group_b``, the number of ``shared`` members, and the ``similarity``.

    Uses positional prefix filtering (Xiao, Wang, Lin and Yu, 2008). Each set's members are ranked by
    descending frequency. If two sets share n members, the rarest of them has a rank of at least n in both,
    so sets are joined only on members with such ranks, and very frequent members generate no candidates.
    """
    members = materialize(members)
    rarities = (
        members.groupBy("member")
        .agg((-F.count("*")).alias("rarity"))
        .where(F.col("rarity") <= -2)
    )
    shared_members = join_back(
        members, rarities, "member", hot=hot_key_condition(members, ["member"])
    )
    ranked = materialize(
        OrderedGroups.of(
            shared_members, ["group"], ["rarity", "member"], sized_by=members
        )
        .scan(rank=running_sum(F.lit(1)))
        .result()
        .drop("rarity")
    )

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    rank, size, size_a, size_b = map(F.col, ("rank", "size", "size_a", "size_b"))
    smaller = _with_column_suffix(
        ranked.where(meets_threshold(rank, size, size)), "a", "member"
    )
    larger = _with_column_suffix(
        ranked.where(meets_threshold(rank, rank, size)), "b", "member"
    )
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("group_a") < F.col("group_b"))
    )
    pair_cols = ["group_a", "size_a", "group_b", "size_b"]
    candidates = (
        smaller.join(larger, "member")
        .where(
            is_ordered & meets_threshold(F.least("rank_a", "rank_b"), size_a, size_b)
        )
        .select(pair_cols)
        .distinct()
    )
    overlap = F.col("count")
    return (
        candidates.join(
            ranked.select(F.col("group").alias("group_a"), "member"), "group_a"
        )
        .join(
            ranked.select(F.col("group").alias("group_b"), "member"),
            ["group_b", "member"],
            "left_semi",
        )
        .groupBy(pair_cols)
        .count()
        .where(meets_threshold(overlap, size_a, size_b))
        .select(
            F.least("group_a", "group_b").alias("group_a"),
            F.greatest("group_a", "group_b").alias("group_b"),
            overlap.alias("shared"),
            (overlap / (size_a + size_b - overlap)).alias("similarity"),
        )
    )


def _multi_group_memberships(memberships: DataFrame, self_join_limit: int) -> DataFrame:
    """Return ``group``, its ``is_large`` flag and the member struct ``who`` for members of multiple groups."""
    large_groups = materialize(
        memberships.groupBy("group").count().where(F.col("count") > self_join_limit)
    )
    flagged = look_up(memberships, large_groups, "group", "left").withColumn(
        "is_large", F.isnotnull("count")
    )
    group_counts = flagged.groupBy("member").agg(
        F.count("*").alias("groups"), F.count_if("is_large").alias("large_groups")
    )
    eligible = join_back(
        flagged,
        group_counts.where(F.col("groups") >= 2),
        "member",
        hot=hot_key_condition(memberships, ["member"]),
    )
    return eligible.select(
        "group", "is_large", F.struct("large_groups", "member", "groups").alias("who")
    )


def _candidates_in_large_groups(large: DataFrame, self_join_limit: int) -> DataFrame:
    """Generate candidate pairs, including every pair that shares two large groups.

    Members are joined on pairs of groups, so every match belongs in the result. Members of more than
    ``self_join_limit`` large groups would have too many group pairs and are joined on single groups instead.
    """
    multi_group = large.where(F.col("who.large_groups") >= 2)
    is_frequent = F.col("who.large_groups") > self_join_limit
    infrequent = multi_group.where(~is_frequent)
    group_pairs = infrequent.join(
        infrequent.withColumnRenamed("group", "other"), "who"
    ).where(F.col("group") < F.col("other"))
    return _co_occurring_pairs(group_pairs, group_pairs, "group", "other").union(
        _co_occurring_pairs(multi_group, multi_group.where(is_frequent), "group")
    )


def _co_occurring_pairs(left: DataFrame, right: DataFrame, *place: str) -> DataFrame:
    """Join on the ``place`` columns and return the matching ``who`` values as pairs ``a`` < ``b``."""
    joined = pair_up(
        left.select(*place, F.col("who").alias("a")),
        right.select(*place, F.col("who").alias("b")),
        *place,
    )
    return joined.where(F.col("a") < F.col("b")).select("a", "b")


def _with_column_suffix(rows: DataFrame, suffix: str, join_key: str) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"{name}_{suffix}" for name in rows.columns if name != join_key}
    )
