"""Validated loads that route invalid rows to a quarantine table instead of dropping or accepting them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.contacts import MALFORMED, with_parsed_contact
from skyledger.functions.durations import duration_minutes
from skyledger.functions.status import STATUSES, has_arrived, has_departed
from skyledger.operators.joins import join_back, look_up
from skyledger.plans.facts import distinct_tickets
from skyledger.scratch import cached
from skyledger.sources.schemas import check_schema
from skyledger.sources.tables import Source, read_table, read_tables
from skyledger.sources.warehouse import Warehouse

ACCEPTED = "accepted"


def flights_validated_load(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Split ``flights_v`` into accepted and quarantined rows and return each flight's outcome and failed rules."""
    flights = check_schema(read_table(spark, source, "flights_v"), "flights_v")
    target = target or Warehouse.scratch(spark)
    reasons = F.concat_ws(
        ",",
        *[
            F.when(violated, rule)
            for rule, violated in _flight_validation_rules().items()
        ]
    )
    accepted = target.overwrite("flights_v_accepted", flights.where(reasons == ""))
    rejected = target.overwrite(
        "flights_v_quarantine",
        flights.where(reasons != "").withColumn("reasons", reasons),
    )
    return accepted.select(
        "flight_id", F.lit(True).alias("accepted"), F.lit("").alias("reasons")
    ).union(rejected.select("flight_id", F.lit(False), "reasons"))


def segments_validated_load(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Deduplicate segments, write them as accepted or quarantined, and return their occurrence counts and outcomes.

    A segment is quarantined if its ticket or flight is unknown, or its amount is null or negative.
    """
    ticket_flights, tickets, flights = read_tables(
        spark, source, "ticket_flights", "tickets", "flights"
    )
    target = target or Warehouse.scratch(spark)
    outcome = (
        F.when(F.col("known_ticket").isNull(), "unknown_ticket")
        .when(F.col("known_flight").isNull(), "unknown_flight")
        .when(F.col("amount") >= 0, ACCEPTED)
        .otherwise("bad_amount")
    )
    segments = ticket_flights.groupBy(ticket_flights.columns).agg(
        F.count("*").alias("copies")
    )
    known_flights = flights.select("flight_id", F.lit(True).alias("known_flight"))
    known_tickets = distinct_tickets(tickets).withColumn("known_ticket", F.lit(True))
    joined = look_up(
        segments, known_flights, "flight_id", "left", sized_by=ticket_flights
    )
    joined = join_back(joined, known_tickets, "ticket_no", how="left")
    validated = joined.select(*segments.columns, outcome.alias("outcome"))
    with cached(validated):
        accepted = target.overwrite(
            "segments_accepted", validated.where(F.col("outcome") == ACCEPTED)
        )
        rejected = target.overwrite(
            "segments_quarantine", validated.where(F.col("outcome") != ACCEPTED)
        )
    return accepted.union(rejected).select(
        "ticket_no", "flight_id", "copies", "outcome"
    )


def contact_extract(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Write each ticket's phone and email, parsed from its contact JSON, and quarantine malformed records."""
    tickets = read_table(spark, source, "tickets")
    target = target or Warehouse.scratch(spark)
    is_malformed = F.col("state") == MALFORMED
    # Parse before deduplicating so that the raw text is shuffled only for malformed records.
    contacts = (
        with_parsed_contact(tickets.select("ticket_no", "contact_data"), "contact_data")
        .withColumn("contact_data", F.when(is_malformed, F.col("contact_data")))
        .distinct()
    )
    with cached(contacts):
        target.overwrite(
            "contacts_quarantine",
            contacts.where(is_malformed).select("ticket_no", "contact_data"),
        )
        return target.overwrite("contacts", contacts.drop("contact_data"))


def _flight_validation_rules() -> dict[str, Column]:
    """Return predicates that flag rows that would distort the report, keyed by rejection reason."""
    departure = F.col("actual_departure")
    arrival = F.col("actual_arrival")

    def is_unparseable(column: str) -> Column:
        return F.col(column).isNotNull() & duration_minutes(column).isNull()

    return {
        "bad_status": F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
        "missing_city": F.col("departure_city").isNull()
        | F.col("arrival_city").isNull(),
        "missing_time": (has_departed() & departure.isNull())
        | (has_arrived() & arrival.isNull()),
        "time_order": arrival < departure,
        "bad_duration": is_unparseable("scheduled_duration")
        | is_unparseable("actual_duration"),
    }
