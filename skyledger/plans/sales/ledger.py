"""Revenue recognition and deferred revenue for fares."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_date
from skyledger.functions.numbers import MONEY_TOTAL_TYPE, money_sum
from skyledger.functions.status import has_departed, is_cancelled
from skyledger.operators.ordered import OrderedGroups, running_sum
from skyledger.plans.facts import join_flight_segments, ticket_book_dates
from skyledger.sources.tables import Source, read_with_sized_partitions

_ENTRY_TYPES = ("sold", "earned", "refundable")


def deferred_revenue_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return sold, earned and refundable fares and the deferred balance by departure airport and day.

    A fare is sold on its booking date. It is earned on the departure date, or becomes refundable on the
    scheduled departure date if the flight is cancelled, but never before it is sold. Until then it is
    ``deferred``. Days with no entries have no row, and segments with no matching flight or booking are excluded.
    """
    ticket_flights, tickets, bookings, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "tickets", "bookings", "flights"
    )

    def make_entry(entry_type: Column, timestamp: Column) -> Column:
        return F.struct(
            entry_type.alias("kind"), business_date(timestamp).alias("ledger_date")
        )

    departure_ts = F.coalesce(
        F.when(has_departed(), F.col("actual_departure")), "scheduled_departure"
    )
    settled_as = F.when(has_departed(), "earned").when(is_cancelled(), "refundable")
    entries = F.array(
        make_entry(F.lit("sold"), F.col("book_date")),
        make_entry(settled_as, F.greatest(departure_ts, "book_date")),
    )
    daily_totals = (
        join_flight_segments(
            flights, ticket_flights.where(F.col("amount").isNotNull()), "amount"
        )
        .join(ticket_book_dates(tickets, bookings), "ticket_no")
        .select("departure_airport", "amount", F.inline(entries))
        .where(F.col("kind").isNotNull())
        .groupBy("departure_airport", "ledger_date")
        .agg(
            *[
                money_sum(F.when(F.col("kind") == kind, F.col("amount"))).alias(kind)
                for kind in _ENTRY_TYPES
            ]
        )
    )
    sold, earned, refundable = map(F.col, _ENTRY_TYPES)
    # Each airport has one row per day, so there are no hot keys.
    ledgers = OrderedGroups(daily_totals, ["departure_airport"], ["ledger_date"])
    balances = ledgers.scan(deferred=running_sum(sold - earned - refundable)).result()
    return balances.withColumn("deferred", F.col("deferred").cast(MONEY_TOTAL_TYPE))
