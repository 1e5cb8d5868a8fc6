"""Resumable loading of the business report's input tables, with a storage layout optimized for its joins."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.numbers import zero_if_null
from skyledger.jobs.progress import Observer, ProgressTracker, log_progress
from skyledger.operators.sets import row_differences
from skyledger.plans.facts import distinct_segments, distinct_tickets
from skyledger.plans.report.inputs import REQUIRED_COLUMNS
from skyledger.session import shuffle_partitions
from skyledger.sources.schemas import check_schema
from skyledger.sources.tables import Source, read_tables
from skyledger.sources.warehouse import Buckets, Warehouse

LOADED_TABLES = tuple(REQUIRED_COLUMNS)
TICKET_TABLES = ("tickets", "ticket_flights")
PROGRESS_TABLE = "warehouse_load_progress"


def load_warehouse(
    spark: SparkSession,
    source: Source,
    target: Warehouse,
    batch_id: str,
    observer: Observer = log_progress,
) -> None:
    """Validate the schemas of all seven tables, then copy them to the warehouse unchanged.

    ``batch_id`` identifies the batch, for example by date. Rerunning with the same ID as the previous run
    skips the completed tables and overwrites the rest.
    """
    tables = zip(LOADED_TABLES, read_tables(spark, source, *LOADED_TABLES))
    copy_steps = {
        name: partial(target.overwrite, name, check_schema(df, name))
        for name, df in tables
    }
    ProgressTracker(target, PROGRESS_TABLE).run(batch_id, [copy_steps], observer)


def summarize_load(target: Warehouse) -> DataFrame:
    """Return each loaded table's row count, distinct row count, and the run that completed it."""

    def count_rows(name: str) -> DataFrame:
        df = target[name]
        return (
            df.groupBy(df.columns)
            .agg(F.count("*").alias("_copies"))
            .select(
                F.lit(name).alias("table_name"),
                zero_if_null(F.sum("_copies")).alias("row_count"),
                F.count("*").alias("distinct_rows"),
            )
        )

    progress_df = (
        ProgressTracker(target, PROGRESS_TABLE)
        .finished()
        .withColumnRenamed("step", "table_name")
    )
    return reduce(DataFrame.union, map(count_rows, LOADED_TABLES)).join(
        progress_df, "table_name", "left"
    )


def reconcile_tables(
    spark: SparkSession,
    source: Source,
    target: Warehouse,
    table_names: Sequence[str] = LOADED_TABLES,
) -> DataFrame:
    """Count each warehouse table's surplus and missing rows against the source. Both are 0 for an exact copy.

    All source columns are compared. This can detect, for example, a database that changed while being read.
    """

    def count_differences(name: str, source_df: DataFrame) -> DataFrame:
        totals = [
            zero_if_null(F.sum(diff_type)).alias(f"{diff_type}_rows")
            for diff_type in ("surplus", "missing")
        ]
        diff_df = row_differences(target[name].select(source_df.columns), source_df)
        return diff_df.select(F.lit(name).alias("table_name"), *totals)

    return reduce(
        DataFrame.union,
        map(count_differences, table_names, read_tables(spark, source, *table_names)),
    )


def with_ticket_buckets(target: Warehouse, num_buckets: int) -> Warehouse:
    """Return a copy of ``target`` configured to bucket tickets and segments by ``ticket_no``.

    Deduplicating these tables, aggregating per ticket and joining them are the largest shuffles in the report
    and in most analyses. Bucketing avoids all three. An export that is heavily skewed towards one ticket is
    written without bucketing, since a single task would have to read that ticket's bucket.
    """
    return replace(
        target,
        buckets={
            **target.buckets,
            **dict.fromkeys(TICKET_TABLES, Buckets(num_buckets, "ticket_no")),
        },
    )


def colocated_ticket_load(
    spark: SparkSession,
    source: Source,
    target: Warehouse | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Load tickets and segments into co-bucketed tables and return the number of tickets per segment count.

    ``num_buckets`` defaults to the number of shuffle partitions.
    """
    target = with_ticket_buckets(
        target or Warehouse.scratch(spark), num_buckets or shuffle_partitions(spark)
    )
    tables = zip(TICKET_TABLES, read_tables(spark, source, *TICKET_TABLES))
    tickets, segments = run_concurrently(
        spark, [partial(target.overwrite, name, df) for name, df in tables]
    )
    return (
        distinct_tickets(tickets)
        .join(
            distinct_segments(segments).groupBy("ticket_no").count(),
            "ticket_no",
            "left",
        )
        .groupBy(zero_if_null("count").alias("segment_count"))
        .agg(F.count("*").alias("ticket_count"))
    )
