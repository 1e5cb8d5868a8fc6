"""Input tables for the report, and the large aggregates shared by several questions."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.durations import duration_minutes
from skyledger.functions.status import has_arrived, not_cancelled
from skyledger.operators.joins import look_up
from skyledger.plans.facts import tickets_with_row_counts
from skyledger.scratch import materialize
from skyledger.sources.schemas import require_columns
from skyledger.sources.tables import Source, read_tables, resolve_tables

# The report's input tables and the columns required from each.
REQUIRED_COLUMNS = {
    "ticket_flights": ("ticket_no", "flight_id", "amount"),
    "flights_v": (
        "flight_id",
        "status",
        "departure_city",
        "arrival_city",
        "actual_departure",
        "scheduled_duration",
        "actual_duration",
    ),
    "tickets": (
        "ticket_no",
        "book_ref",
        "passenger_id",
        "passenger_name",
        "contact_data",
    ),
    "airports": ("airport_name", "city"),
    "aircrafts": ("aircraft_code", "model"),
    "routes": ("departure_city", "arrival_city"),
    "flights": ("flight_id", "status", "aircraft_code", "actual_departure"),
}

# Additive measures over a ticket's segments: total segment count, segment count and spend on non-cancelled
# flights, and segment count and minutes on arrived flights. A sum with no non-null inputs is null.
MEASURES = ("segments", "charged_segments", "spend", "flown_segments", "minutes")


def report_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read the report's input tables. Raises ``SchemaError`` if a required column is missing."""
    tables = zip(REQUIRED_COLUMNS, read_tables(spark, source, *REQUIRED_COLUMNS))
    return {
        name: require_columns(df, name, REQUIRED_COLUMNS[name]) for name, df in tables
    }


class ReportInputs:
    """Lazy inputs for a standalone question. Only the tables and aggregates it uses are read or computed."""

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._tables = resolve_tables(spark, source)

    @classmethod
    def of(cls, spark: SparkSession, source: Source, **options) -> Self:
        """Build inputs from ``source``, or reuse it if it is already an instance, such as a report's shared inputs."""
        return source if isinstance(source, cls) else cls(spark, source, **options)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def booking_sizes(self) -> DataFrame:
        """Return each booking's row count (``ticket_rows``) and count of non-null passenger ids (``size``)."""
        by_booking = self["tickets"].groupBy("book_ref")
        return by_booking.agg(
            F.count("passenger_id").alias("size"), F.count("*").alias("ticket_rows")
        )

    def flight_totals(self) -> DataFrame:
        """Return ``segments`` and ``revenue`` for each flight with sales."""
        by_flight = self["ticket_flights"].groupBy("flight_id")
        return by_flight.agg(
            F.count("*").alias("segments"), F.sum("amount").alias("revenue")
        )

    def ticket_totals(self, *measures: str) -> DataFrame:
        """Return the booking, passenger and ``measures`` for each ticket with a qualifying segment.

        Multiplying by a ticket's row count matches the result of joining its duplicates, without the fan-out.
        """
        agg_exprs = {
            "segments": F.count("*"),
            "charged_segments": F.count("charged"),
            "spend": F.sum(F.when(F.col("charged"), F.col("amount"))),
            "flown_segments": F.count("flown"),
            "minutes": F.sum("minutes"),
        }
        totals = (
            self._segments(measures)
            .groupBy("ticket_no")
            .agg(*[agg_exprs[name].alias(name) for name in measures])
        )
        return (
            tickets_with_row_counts(self["tickets"], "book_ref", "passenger_id")
            .join(totals, "ticket_no")
            .withColumns({name: F.col(name) * F.col("copies") for name in measures})
            .drop("copies")
        )

    def passenger_totals(self, *measures: str) -> DataFrame:
        """Sum ``measures`` per passenger. Tickets with a null passenger id are grouped as one passenger."""
        by_passenger = self.ticket_totals(*measures).groupBy("passenger_id")
        return by_passenger.agg(*[F.sum(name).alias(name) for name in measures])

    def _segments(self, measures: Sequence[str]) -> DataFrame:
        """Enrich segments with the flight columns that ``measures`` need, joining the segments at most once."""
        lookups = []
        if "spend" in measures or "charged_segments" in measures:
            lookups.append(
                self["flights"]
                .where(not_cancelled())
                .select("flight_id", F.lit(True).alias("charged"))
            )
        if "minutes" in measures or "flown_segments" in measures:
            flown_columns = [
                F.lit(True).alias("flown"),
                duration_minutes("actual_duration").alias("minutes"),
            ]
            lookups.append(
                self["flights_v"]
                .where(has_arrived())
                .select("flight_id", *flown_columns)
            )
        if not lookups:
            return self["ticket_flights"]
        flights = (
            materialize(lookups[0].join(lookups[1], "flight_id", "full"))
            if len(lookups) == 2
            else lookups[0]
        )
        return look_up(
            self["ticket_flights"],
            flights,
            "flight_id",
            "left" if "segments" in measures else "inner",
        )


class SharedInputs(ReportInputs):
    """Inputs that are read more than once, for example by all the questions in a report.

    Each aggregate is materialized with all ``measures`` on first access. Segments are therefore joined to
    tickets once per report, and a resumed report computes only what its remaining questions need.
    """

    def __init__(
        self, spark: SparkSession, source: Source, measures: Sequence[str] = MEASURES
    ) -> None:
        super().__init__(spark, source)
        self._measures = measures
        self._aggregates: dict[Callable, DataFrame] = {}
        self._locks = defaultdict(Lock)

    def booking_sizes(self) -> DataFrame:
        return self._stored(super().booking_sizes)

    def flight_totals(self) -> DataFrame:
        return self._stored(super().flight_totals)

    def ticket_totals(self, *measures: str) -> DataFrame:
        return self._stored(super().ticket_totals, *self._measures)

    def passenger_totals(self, *measures: str) -> DataFrame:
        return self._stored(super().passenger_totals, *self._measures)

    def _stored(
        self, aggregate_fn: Callable[..., DataFrame], *measures: str
    ) -> DataFrame:
        """Materialize an aggregate once and reuse it. Concurrent callers block until it is ready."""
        with self._locks[aggregate_fn]:
            if aggregate_fn not in self._aggregates:
                self._aggregates[aggregate_fn] = materialize(aggregate_fn(*measures))
            return self._aggregates[aggregate_fn]
