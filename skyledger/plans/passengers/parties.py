"""Analyses of passengers who book together. A party is the set of passenger ids in a booking."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import join_back
from skyledger.operators.pairs import frequent_member_pairs, similar_sets
from skyledger.operators.sets import fingerprints
from skyledger.operators.skew import hot_key_condition
from skyledger.plans.facts import party_members
from skyledger.sources.tables import Source, read_table

SIMILAR_PARTY_THRESHOLD = Fraction(3, 5)


def repeated_travel_parties(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parties of two or more passengers that recur exactly across bookings, with their members.

    Bookings with a unique fingerprint are filtered out first, so member lists are built only for parties that
    will be returned. Equality is then checked on the lists themselves.
    """
    tickets = read_table(spark, source, "tickets")
    members = party_members(tickets)
    party_fingerprints = fingerprints(members, "book_ref", "passenger_id").where(
        F.col("size") >= 2
    )
    duplicates = (
        party_fingerprints.groupBy("fingerprint").count().where(F.col("count") >= 2)
    )
    candidate_bookings = join_back(
        party_fingerprints, duplicates, "fingerprint", how="left_semi"
    ).select("book_ref")
    return (
        join_back(
            members,
            candidate_bookings,
            "book_ref",
            hot=hot_key_condition(tickets, ["book_ref"]),
        )
        .groupBy("book_ref")
        .agg(F.sort_array(F.collect_list("passenger_id")).alias("members"))
        .groupBy("members")
        .agg(
            F.min("book_ref").alias("first_book_ref"),
            F.count("*").alias("booking_count"),
        )
        .where(F.col("booking_count") >= 2)
        .select(
            "first_book_ref",
            "members",
            F.size("members").alias("party_size"),
            "booking_count",
        )
    )


def similar_travel_parties(
    spark: SparkSession,
    source: Source,
    threshold: Fraction = SIMILAR_PARTY_THRESHOLD,
    min_size: int = 3,
) -> DataFrame:
    """Return all pairs of distinct parties with a Jaccard similarity of at least ``threshold``.

    Identical parties are deduplicated by 128-bit fingerprint and identified by their lowest ``book_ref``.
    """
    tickets = read_table(spark, source, "tickets")
    members = party_members(tickets)
    parties = (
        fingerprints(members, "book_ref", "passenger_id")
        .where(F.col("size") >= min_size)
        .groupBy("size", "fingerprint")
        .agg(F.min("book_ref").alias("book_ref"))
    )
    memberships = join_back(
        members, parties, "book_ref", hot=hot_key_condition(tickets, ["book_ref"])
    ).select(
        F.col("book_ref").alias("group"), F.col("passenger_id").alias("member"), "size"
    )
    return similar_sets(memberships, threshold).select(
        F.col("group_a").alias("party_a"),
        F.col("group_b").alias("party_b"),
        F.col("shared").cast("int").alias("shared_members"),
        "similarity",
    )


def frequent_companions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of passengers who share at least two bookings.

    ``affinity`` is the Jaccard similarity of their sets of bookings.
    """
    pairs = frequent_member_pairs(
        party_members(read_table(spark, source, "tickets")).toDF("group", "member")
    )
    return pairs.select(
        F.col("member_a").alias("passenger_a"),
        F.col("member_b").alias("passenger_b"),
        F.col("shared").alias("shared_bookings"),
        (F.col("shared") / F.col("either")).alias("affinity"),
    )
