"""Shared views of the booking tables used by many analyses.

The ``tickets`` and ``ticket_flights`` exports contain duplicates, and rows with the same key are identical.
Deduplication runs before any join and starts with a partial aggregation, so each task emits a row only once
even if it has millions of duplicates, and duplicates on both sides of a join never cause fan-out.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geography import great_circle_km
from skyledger.operators.joins import look_up
from skyledger.operators.sizing import with_sized_partitions

# The hub city of the route network.
HUB = "Москва"

# Minimum time a passenger needs to connect between flights.
MIN_CONNECTION = timedelta(minutes=40)

# The values of ``fare_conditions``, in ascending order of price.
CABINS = ("Economy", "Comfort", "Business")

AIRPORT_PAIR = ("departure_airport", "arrival_airport")
CITY_PAIR = ("departure_city", "arrival_city")


def distinct_segments(ticket_flights: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated segments (ticket-flight pairs) with the additional ``columns``."""
    return ticket_flights.select("ticket_no", "flight_id", *columns).distinct()


def join_flight_segments(
    flights: DataFrame, ticket_flights: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join deduplicated segments to ``flights``, keeping the additional ``columns`` and all flight columns.

    The join key can be heavily skewed, for example by the placeholder flight for open-dated tickets.
    The number of tasks in downstream plans scales with the number of segments.
    """
    ticket_flights = with_sized_partitions(ticket_flights)
    segments = ticket_flights.select("ticket_no", "flight_id", *columns)
    return look_up(
        segments, flights, "flight_id", how, sized_by=ticket_flights, distinct=True
    )


def distinct_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated tickets with the additional ``columns``."""
    return tickets.select("ticket_no", *columns).distinct()


def tickets_with_row_counts(tickets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ticket with its source row count (``copies``) and the additional ``columns``.

    The result is partitioned and sorted by ticket, so it joins to per-ticket aggregates without another shuffle.
    Such a join can't split skewed partitions, though, so use ``distinct_tickets`` to join to individual segments.
    """
    value_aggs = [F.any_value(name).alias(name) for name in columns]
    return tickets.groupBy("ticket_no").agg(F.count("*").alias("copies"), *value_aggs)


def filter_tickets_with_passenger(tickets: DataFrame) -> DataFrame:
    """Return the ticket rows with a non-null ``passenger_id``."""
    return tickets.where(F.col("passenger_id").isNotNull())


def ticket_holders(tickets: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``ticket_no`` and non-null ``passenger_id``."""
    return distinct_tickets(filter_tickets_with_passenger(tickets), "passenger_id")


def ticket_book_dates(tickets: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the ``book_date`` of each distinct ticket that has a matching booking."""
    ticket_bookings = look_up(
        distinct_tickets(tickets, "book_ref"), bookings, "book_ref", sized_by=tickets
    )
    return ticket_bookings.select("ticket_no", "book_date")


def party_members(tickets: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``book_ref`` and non-null ``passenger_id``."""
    return (
        filter_tickets_with_passenger(tickets)
        .select("book_ref", "passenger_id")
        .distinct()
    )


def flight_sales(ticket_flights: DataFrame) -> DataFrame:
    """Return ``segment_count`` and ``revenue`` per flight with sales. Revenue is null if all amounts are null."""
    return (
        distinct_segments(ticket_flights, "amount")
        .groupBy("flight_id")
        .agg(F.count("*").alias("segment_count"), F.sum("amount").alias("revenue"))
    )


def flight_segment_counts(ticket_flights: DataFrame) -> DataFrame:
    """Return the ``segment_count`` of each flight with sales."""
    return (
        distinct_segments(ticket_flights)
        .groupBy("flight_id")
        .agg(F.count("*").alias("segment_count"))
    )


def aircraft_seats(seats: DataFrame) -> DataFrame:
    """Return the ``seat_count`` of each aircraft model that has seats."""
    return seats.groupBy("aircraft_code").agg(F.count("*").alias("seat_count"))


def cabin_seats(seats: DataFrame) -> DataFrame:
    """Return the number of ``seats`` per aircraft model and cabin."""
    return seats.groupBy("aircraft_code", "fare_conditions").agg(
        F.count("*").alias("seats")
    )


def with_distance(rows: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``km``, the great-circle distance between the two airports; null if coordinates are missing."""
    for endpoint in ("departure", "arrival"):
        coordinates = airports.select(
            "airport_code", F.struct("latitude", "longitude")
        ).toDF(f"{endpoint}_airport", endpoint)
        rows = rows.join(coordinates, f"{endpoint}_airport", "left")
    return rows.withColumn(
        "km", great_circle_km(F.col("departure"), F.col("arrival"))
    ).drop("departure", "arrival")


def airport_cities(airports: DataFrame) -> DataFrame:
    """Return each distinct non-null ``city`` that has an airport."""
    return airports.select("city").where(F.col("city").isNotNull()).distinct()


def network_cities(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each distinct ``city`` that has an airport or is a route's origin or destination."""
    return airport_cities(
        airports.select("city").union(routes.select(F.explode(F.array(*CITY_PAIR))))
    )


def city_links(rows: DataFrame, *columns: str) -> DataFrame:
    """Convert routes or flights to edges from ``src`` to ``dst`` city, dropping self-loops and null cities."""
    edges = rows.select(
        F.col("departure_city").alias("src"),
        F.col("arrival_city").alias("dst"),
        *columns,
    )
    return edges.where(F.col("src") != F.col("dst"))
