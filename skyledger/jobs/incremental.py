"""Incremental extraction from an append-only source table."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_date, start_of_day
from skyledger.jobs.changes import (
    MERGED_FLIGHTS,
    merge_changes,
    read_merged_flights,
    initialize_merged_flights,
)
from skyledger.operators.batches import split_into_batches
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_table
from skyledger.sources.warehouse import Warehouse

RECEIVED_DATE = "received_date"
MERGED_CHANGES = "flight_changes_merged"


def extract_new_changes(changes: DataFrame, target: Warehouse) -> DataFrame:
    """Incrementally load the warehouse's ``flight_changes``, partitioned by received date, and return it.

    The source is read from the latest stored date onward, since that date may be incomplete. Those
    partitions are overwritten, so reruns are idempotent, and the watermark comes from the table itself.
    """
    target.replace_partitions(
        "flight_changes",
        _filter_from_watermark(changes, target, "flight_changes"),
        RECEIVED_DATE,
    )
    return target["flight_changes"]


def merge_new_changes(
    spark: SparkSession, source: Source, target: Warehouse
) -> DataFrame:
    """Upsert the changes received since the last run into the stored flights and return the merged flights.

    The first run initializes the table from the source's ``flights``. The changes are written last, so an
    interrupted run doesn't advance the watermark. Reprocessing them is safe because the merge is idempotent.
    """
    if MERGED_FLIGHTS.name not in target:
        initialize_merged_flights(target, read_table(spark, source, "flights"))
    changes = materialize(
        _filter_from_watermark(
            read_table(spark, source, "flight_changes"), target, MERGED_CHANGES
        )
    )
    merge_changes(target, changes)
    target.replace_partitions(MERGED_CHANGES, changes, RECEIVED_DATE)
    return read_merged_flights(target)


def changes_incremental_extract(
    spark: SparkSession,
    source: Source,
    target: Warehouse | None = None,
    num_runs: int = 2,
) -> DataFrame:
    """Replay the change feed in arrival order as ``num_runs`` incremental extracts and return per-date statistics."""
    target = target or Warehouse.scratch(spark)
    batches = split_into_batches(
        read_table(spark, source, "flight_changes"), num_runs, arrival="received_at"
    )
    for cumulative_changes in accumulate(batches, DataFrame.union):
        extract_new_changes(cumulative_changes, target)
    return (
        target["flight_changes"]
        .groupBy(RECEIVED_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def _filter_from_watermark(
    changes: DataFrame, target: Warehouse, table: str
) -> DataFrame:
    """Return the changes received on or after the latest date in ``table``, with ``received_date`` added."""
    target.finish_pending(table)
    if table in target:
        (watermark,) = target[table].select(F.max(RECEIVED_DATE)).first()
        if watermark is not None:
            changes = changes.where(F.col("received_at") >= start_of_day(watermark))
    return changes.withColumn(RECEIVED_DATE, business_date("received_at"))
