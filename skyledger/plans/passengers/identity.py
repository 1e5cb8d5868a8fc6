"""Cluster transitively linked passenger ids using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.contacts import normalize_name, with_parsed_contact
from skyledger.operators.components import connected_components, build_group_edges
from skyledger.plans.facts import filter_tickets_with_passenger
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_table


def travel_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Group passengers connected by shared bookings into communities, each labelled with its lowest id."""
    tickets = read_table(spark, source, "tickets")
    edges = build_group_edges(
        filter_tickets_with_passenger(tickets), "passenger_id", "book_ref"
    )
    return connected_components(_passengers(tickets), edges).toDF(
        "passenger_id", "community", "community_size"
    )


def passenger_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each document number to a person, identified by their lowest document number.

    Two numbers are linked if they have tickets that match on both name and phone, ignoring case, whitespace and
    punctuation. Matching on phone alone would merge households, and on name alone people who share a name.
    """
    tickets = read_table(spark, source, "tickets")
    contacts = with_parsed_contact(
        filter_tickets_with_passenger(tickets), "contact_data"
    )
    match_keys = materialize(
        contacts.select(
            "passenger_id", normalize_name("passenger_name").alias("name"), "phone"
        )
    )
    edges = build_group_edges(match_keys.dropna(), "passenger_id", "name", "phone")
    return connected_components(_passengers(match_keys), edges).toDF(
        "passenger_id", "person_id", "document_count"
    )


def _passengers(tickets: DataFrame) -> DataFrame:
    return (
        filter_tickets_with_passenger(tickets)
        .select(F.col("passenger_id").alias("node"))
        .distinct()
    )
