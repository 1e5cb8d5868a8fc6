"""Apply the change feed to the warehouse's flight tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.changes import CHANGE_ORDER, is_delete
from skyledger.jobs.extract_load import DEPARTURE_DATE, with_departure_date
from skyledger.operators.batches import split_into_batches
from skyledger.operators.extremes import latest_per_key
from skyledger.operators.ordered import (
    OrderedGroups,
    next_non_null,
    previous_non_null,
    running_sum,
)
from skyledger.scratch import materialize
from skyledger.sources.keyed import UpsertTable
from skyledger.sources.schemas import FLIGHT_COLUMNS
from skyledger.sources.tables import Source, read_table, read_tables
from skyledger.sources.warehouse import Warehouse, partition_filter, partition_values

# Deleted flights are kept as tombstones so that a late-arriving older change can't reinsert them.
MERGED_FLIGHTS = UpsertTable("flights_merged", "flight_id", CHANGE_ORDER)
FLIGHTS_BY_DATE = "flights_by_date"
STATUS_HISTORY = "flight_status_history"


def to_flight_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to flight versions: the flight columns, the ordering columns and a ``deleted`` flag."""
    return changes.select(*FLIGHT_COLUMNS, *CHANGE_ORDER, is_delete().alias("deleted"))


def flights_upsert(
    spark: SparkSession,
    source: Source,
    target: Warehouse | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load ``flights``, upsert the change feed in ``num_batches`` batches by arrival time, and return the result."""
    flights, changes = read_tables(spark, source, "flights", "flight_changes")
    target = target or Warehouse.scratch(spark)
    initialize_merged_flights(target, flights)
    for batch in split_into_batches(changes, num_batches, arrival="received_at"):
        merge_changes(target, batch)
    return read_merged_flights(target)


def initialize_merged_flights(target: Warehouse, flights: DataFrame) -> None:
    """Initialize the merged table from a snapshot, which is treated as older than every change."""
    cdc_defaults = {
        "changed_at": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
    }
    MERGED_FLIGHTS.replace(
        target, flights.select(*FLIGHT_COLUMNS).withColumns(cdc_defaults)
    )


def merge_changes(target: Warehouse, changes: DataFrame) -> None:
    """Upsert one batch of changes into the merged table. The operation is idempotent."""
    MERGED_FLIGHTS.merge(target, to_flight_versions(changes))


def read_merged_flights(target: Warehouse) -> DataFrame:
    """Return the non-deleted flights, each with the id of its latest change, if any."""
    active = target[MERGED_FLIGHTS.name].where(~F.col("deleted"))
    return active.select(*FLIGHT_COLUMNS, F.col("change_id").alias("last_change_id"))


def flights_partition_refresh(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Write ``flights`` partitioned by departure date, apply the feed, and return before/after row counts per date."""
    flights, changes = read_tables(spark, source, "flights", "flight_changes")
    target = target or Warehouse.scratch(spark)
    stored = target.overwrite(
        FLIGHTS_BY_DATE,
        with_departure_date(flights.select(*FLIGHT_COLUMNS)),
        DEPARTURE_DATE,
    )
    before = materialize(
        stored.groupBy(DEPARTURE_DATE).agg(F.count("*").alias("rows_before"))
    )
    changed_dates = refresh_date_partitions(target, FLIGHTS_BY_DATE, changes)
    after = (
        target[FLIGHTS_BY_DATE]
        .groupBy(DEPARTURE_DATE)
        .agg(F.count("*").alias("rows_after"))
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .fillna(0)
        .groupBy(DEPARTURE_DATE)
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
        .withColumn(
            "changed",
            F.coalesce(partition_filter(DEPARTURE_DATE, changed_dates), F.lit(False)),
        )
    )


def refresh_date_partitions(
    target: Warehouse, table: str, changes: DataFrame
) -> list[date | None]:
    """Apply changes to a date-partitioned table and return the dates of the replaced partitions.

    All changes must be newer than the table. A partition is overwritten only if its rows differ. Moving a
    flight to another date affects both partitions, and a partition left empty is dropped.
    """
    target.finish_pending(table)
    stored = target[table]
    latest = materialize(
        latest_per_key(to_flight_versions(changes), "flight_id", CHANGE_ORDER)
    )
    new_rows = with_departure_date(
        latest.where(~F.col("deleted")).select(*FLIGHT_COLUMNS)
    )
    old_rows = stored.join(latest, "flight_id", "left_semi")
    # flight_id is unique on each side, so an unchanged row appears exactly twice in the union.
    changed_rows = (
        old_rows.unionByName(new_rows)
        .groupBy(stored.columns)
        .count()
        .where(F.col("count") == 1)
    )
    dates = partition_values(changed_rows, DEPARTURE_DATE)
    if dates:
        merged = stored.join(latest, "flight_id", "left_anti").unionByName(new_rows)
        target.replace_partitions(
            table,
            merged.where(partition_filter(DEPARTURE_DATE, dates)),
            DEPARTURE_DATE,
            drop_if_empty=dates,
        )
    return dates


def flight_status_history(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Write each flight's status history as versioned SCD Type 2 rows, with a null ``valid_to`` on the current one.

    A change with the same status extends the current version. A delete closes it without opening a new one.
    """
    feed = read_table(spark, source, "flight_changes")
    changes = feed.select(
        "flight_id", *CHANGE_ORDER, "status", (~is_delete()).alias("exists")
    ).distinct()
    state = F.struct("exists", "status")
    history = (
        OrderedGroups.of(changes, ["flight_id"], CHANGE_ORDER, sized_by=feed)
        .scan(previous=previous_non_null(state))
        .where(~state.eqNullSafe(F.col("previous")))
        .scan(
            version=running_sum(F.col("exists").cast("int")),
            valid_to=next_non_null(F.col("changed_at")),
        )
        .where(F.col("exists"))
        .result()
        .select(
            "flight_id",
            F.col("version").cast("int"),
            "status",
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
    return (target or Warehouse.scratch(spark)).overwrite(STATUS_HISTORY, history)
