"""Erase the personal data of passengers inactive beyond the retention period, preserving all counts."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import start_of_day
from skyledger.operators.joins import join_back, look_up
from skyledger.operators.skew import hot_key_condition
from skyledger.plans.facts import distinct_tickets
from skyledger.sources.tables import Source, read_table, read_tables
from skyledger.sources.warehouse import Warehouse

RETENTION_CUTOFF = date(2016, 9, 1)


def passenger_data_erasure(
    spark: SparkSession,
    source: Source,
    target: Warehouse | None = None,
    cutoff: date = RETENTION_CUTOFF,
) -> DataFrame:
    """Erase inactive passengers' data from the warehouse's ``tickets``, first loading the table if it is missing."""
    target = target or Warehouse.scratch(spark)
    if "tickets" not in target:
        target.overwrite("tickets", read_table(spark, source, "tickets"))
    return erase_inactive_passengers(spark, source, target, cutoff)


def erase_inactive_passengers(
    spark: SparkSession, source: Source, target: Warehouse, cutoff: date
) -> DataFrame:
    """Pseudonymize the stored tickets of passengers whose bookings and arrivals all precede ``cutoff``.

    Affected rows are flagged ``erased`` and their name and contact data are set to null. The document
    number (``passenger_id``) is replaced with a token, so a passenger's tickets remain linked. The token
    combines a random part with the passenger's first ticket number and is never stored alongside the
    original id. A ticket with a null ``passenger_id`` is treated as a separate passenger. Passengers with
    no activity timestamp and previously erased rows are unchanged. ``source`` supplies the bookings,
    segments and flights.
    """
    activity_tables = read_tables(
        spark, source, "bookings", "ticket_flights", "flights"
    )
    token = F.concat(F.lit(f"erased-{uuid.uuid4().hex[:16]}-"), "first_ticket")

    def erase_pii(tickets: DataFrame) -> DataFrame:
        tickets = (
            tickets
            if "erased" in tickets.columns
            else tickets.withColumn("erased", F.lit(False))
        )
        fallback_key = F.when(F.col("passenger_id").isNull(), F.col("ticket_no"))
        keyed = tickets.withColumn(
            "holder", F.struct("passenger_id", fallback_key.alias("ticket_no"))
        )
        inactive = _get_last_activity(keyed, *activity_tables).where(
            F.col("last_active") < start_of_day(cutoff)
        )
        should_erase = F.col("first_ticket").isNotNull() & ~F.col("erased")
        updates = {
            "passenger_id": F.when(
                should_erase & fallback_key.isNull(), token
            ).otherwise(F.col("passenger_id")),
            **{
                name: F.when(~should_erase, F.col(name))
                for name in ("passenger_name", "contact_data")
            },
            "erased": F.col("erased") | should_erase,
        }
        joined = join_back(
            keyed,
            inactive,
            "holder",
            how="left",
            hot=hot_key_condition(keyed, ["holder"]),
        )
        return joined.withColumns(updates).select(tickets.columns)

    return target.rewrite("tickets", erase_pii)


def _get_last_activity(
    tickets: DataFrame,
    bookings: DataFrame,
    ticket_flights: DataFrame,
    flights: DataFrame,
) -> DataFrame:
    """Return the first ticket number and the latest booking or scheduled arrival time for each ``holder``."""
    arrivals = (
        look_up(
            ticket_flights,
            flights.select("flight_id", "scheduled_arrival"),
            "flight_id",
        )
        .groupBy("ticket_no")
        .agg(F.max("scheduled_arrival").alias("last_arrival"))
    )
    booking_dates = bookings.select("book_ref", "book_date")
    return (
        look_up(
            distinct_tickets(tickets, "book_ref", "holder"),
            booking_dates,
            "book_ref",
            "left",
            sized_by=tickets,
        )
        .join(arrivals, "ticket_no", "left")
        .groupBy("holder")
        .agg(
            F.min("ticket_no").alias("first_ticket"),
            F.max(F.greatest("book_date", "last_arrival")).alias("last_active"),
        )
    )
