"""Star schema for sales reporting: one fact row per segment, with surrogate keys that are stable across loads."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.calendar import business_date
from skyledger.operators.joins import look_up
from skyledger.operators.sizing import with_sized_partitions
from skyledger.plans.facts import (
    AIRPORT_PAIR,
    join_flight_segments,
    ticket_holders,
    filter_tickets_with_passenger,
)
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_with_sized_partitions
from skyledger.sources.warehouse import Warehouse

SALES = "fact_sales"
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a surrogate key (``member_key``), a natural key (``source_id``) and attributes.

    Null or unmatched natural keys map to the unknown member, which has ``UNKNOWN_KEY`` and is otherwise null.
    """

    name: str
    source_id: str

    def load(self, target: Warehouse, members: DataFrame) -> None:
        """Upsert members (SCD Type 1), assigning new ones surrogate keys above the current maximum.

        Members deleted from the source are retained. Keys are generated per task, so they have gaps.
        """
        if self.name not in target:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in members.schema
            ]
            unknown = (
                members.sparkSession.range(UNKNOWN_KEY, UNKNOWN_KEY + 1)
                .toDF("member_key")
                .select("*", *nulls)
            )
            target.overwrite(self.name, self._merged(unknown, members))
        else:
            target.rewrite(self.name, lambda stored: self._merged(stored, members))

    def with_key(
        self, target: Warehouse, rows: DataFrame, natural_key: str, surrogate_key: str
    ) -> DataFrame:
        """Replace the ``natural_key`` column with a ``surrogate_key`` column, which is null for unmatched rows."""
        key_lookup = (
            target[self.name]
            .select(self.source_id, "member_key")
            .toDF(natural_key, surrogate_key)
        )
        return look_up(rows, key_lookup, natural_key, "left").drop(natural_key)

    def _merged(self, stored: DataFrame, members: DataFrame) -> DataFrame:
        (max_key,) = stored.agg(F.max("member_key")).first()
        # Materialize before assigning keys so that a retried task generates the same ones.
        current = materialize(
            members.join(
                stored.select("member_key", self.source_id), self.source_id, "left"
            )
        )
        key = F.coalesce("member_key", max_key + 1 + F.monotonically_increasing_id())
        return stored.join(current, self.source_id, "left_anti").unionByName(
            current.withColumn("member_key", key)
        )


PASSENGERS = Dimension("dim_passenger", "passenger_id")
AIRPORTS = Dimension("dim_airport", "airport_code")
AIRCRAFT = Dimension("dim_aircraft", "aircraft_code")

_KEYS = (
    "passenger_key",
    "departure_airport_key",
    "arrival_airport_key",
    "aircraft_key",
)
_FACTS = ("ticket_no", "flight_id", "fare_conditions", "amount", "flight_date", *_KEYS)


def sales_mart_load(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Upsert the dimensions, overwrite the fact table, and return the denormalized sales.

    A passenger's name comes from their last ticket with a non-null name. Dimensions are written first and
    members are never deleted, so referential integrity holds even if a load is interrupted.
    """
    target = target or Warehouse.scratch(spark)
    ticket_flights, tickets, flights, airports, aircrafts = read_with_sized_partitions(
        spark, source, "ticket_flights", "tickets", "flights", "airports", "aircrafts"
    )
    tickets = with_sized_partitions(tickets)
    latest_name = F.max_by(
        "passenger_name",
        F.when(F.col("passenger_name").isNotNull(), F.col("ticket_no")),
    )
    passengers = (
        filter_tickets_with_passenger(tickets)
        .groupBy("passenger_id")
        .agg(latest_name.alias("passenger_name"))
    )
    members = {PASSENGERS: passengers, AIRPORTS: airports, AIRCRAFT: aircrafts}
    run_concurrently(
        spark,
        [partial(dimension.load, target, rows) for dimension, rows in members.items()],
    )

    flight_date = business_date("scheduled_departure").alias("flight_date")
    flights = flights.select("flight_id", flight_date, *AIRPORT_PAIR, "aircraft_code")
    for airport_col in AIRPORT_PAIR:
        flights = AIRPORTS.with_key(target, flights, airport_col, f"{airport_col}_key")
    flights = materialize(
        AIRCRAFT.with_key(target, flights, "aircraft_code", "aircraft_key")
    )
    passenger_keys = PASSENGERS.with_key(
        target, ticket_holders(tickets), "passenger_id", "passenger_key"
    )
    facts = join_flight_segments(
        flights, ticket_flights, "fare_conditions", "amount", how="left"
    )
    facts = look_up(
        facts, materialize(passenger_keys), "ticket_no", "left", sized_by=ticket_flights
    )
    target.overwrite(SALES, facts.fillna(UNKNOWN_KEY, list(_KEYS)).select(*_FACTS))
    return read_denormalized_sales(target)


def read_denormalized_sales(target: Warehouse) -> DataFrame:
    """Return the sales facts joined with the passenger, departure and arrival cities, and aircraft model."""
    facts = joined = with_sized_partitions(target[SALES])
    attributes = {
        "passenger_key": (PASSENGERS, ["passenger_id", "passenger_name"]),
        "departure_airport_key": (AIRPORTS, [F.col("city").alias("departure_city")]),
        "arrival_airport_key": (AIRPORTS, [F.col("city").alias("arrival_city")]),
        "aircraft_key": (AIRCRAFT, ["model"]),
    }
    for key, (dimension, columns) in attributes.items():
        members = target[dimension.name].select(
            F.col("member_key").alias(key), *columns
        )
        joined = look_up(joined, members, key, sized_by=facts)
    return joined.select(
        *_FACTS, *[name for name in joined.columns if name not in _FACTS]
    )
