"""Find groups with identical members, and rows that differ between two DataFrames.

A set is represented as distinct (group, member) rows, so no group has to fit in a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_back
from skyledger.session import shuffle_partitions

MEMBERS_PER_CHUNK = 100_000

_COPIES_PER_CHUNK = 1_000


def fingerprints(members: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Compute each group's ``size`` and a 128-bit ``fingerprint`` that is the same for equal sets.

    Both are partially aggregated before the shuffle, so very large groups don't cause skew.
    """
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(seed), member_col)).alias(f"half_{seed}")
        for seed in (1, 2)
    ]
    return members.groupBy(group_col).agg(
        F.count("*").alias("size"), F.struct(*hash_halves).alias("fingerprint")
    )


def distinct_sets(
    members: DataFrame,
    group_col: str,
    member_col: str,
    members_per_chunk: int = MEMBERS_PER_CHUNK,
) -> DataFrame:
    """Return one row per distinct set, with its smallest ``group_col``, its ``size`` and its number of ``groups``.

    ``members`` must have a ``size`` column that is the same for equal sets and at least their member count.
    The comparison is exact and never collects a large set into one row: sets are split into chunks by member
    hash, identical chunks get the same ID, and two sets are equal if their chunk IDs match.
    """
    num_chunks = F.floor(F.col("size") / members_per_chunk) + 1
    chunks = members.groupBy(
        group_col, "size", F.pmod(F.xxhash64(member_col), num_chunks).alias("piece")
    ).agg(F.sort_array(F.collect_list(member_col)).alias("content"))
    chunk_ids = chunks.groupBy("size", "content").agg(F.min(group_col).alias("name"))
    return (
        join_back(chunks, chunk_ids, "size", "content")
        .groupBy(group_col, "size")
        .agg(F.sort_array(F.collect_list(F.struct("piece", "name"))).alias("names"))
        .groupBy("size", "names")
        .agg(F.min(group_col).alias(group_col), F.count("*").alias("groups"))
        .select(group_col, "size", "groups")
    )


def row_differences(rows: DataFrame, expected: DataFrame) -> DataFrame:
    """Return rows whose counts differ between the two DataFrames, with ``surplus`` and ``missing`` counts.

    One shuffle covers both directions, whereas ``exceptAll`` would need one for each.
    """
    signed = rows.withColumn("_sign", F.lit(1)).unionByName(
        expected.withColumn("_sign", F.lit(-1))
    )
    count_diff = F.col("_balance")
    return (
        signed.groupBy(rows.columns)
        .agg(F.sum("_sign").alias("_balance"))
        .where(count_diff != 0)
        .withColumns(
            {
                "surplus": F.greatest(count_diff, F.lit(0)),
                "missing": F.greatest(-count_diff, F.lit(0)),
            }
        )
        .drop("_balance")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by the positive count in ``count_col``, spreading large counts across tasks."""
    chunks = rows.withColumn(
        "_left", F.explode(F.sequence(count_col, F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(rows.sparkSession), *chunks.columns
    )
    return repartitioned.withColumn("_copy", copy_index).drop("_left", "_copy")
