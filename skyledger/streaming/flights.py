"""Streaming jobs over the flight change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import (
    SECOND,
    business_date,
    elapsed,
    to_micros,
    micros_between,
)
from skyledger.functions.changes import CHANGE_ORDER, is_delete, is_late_arriving
from skyledger.functions.numbers import floor_div
from skyledger.functions.status import ARRIVED, DEPARTED, has_departed
from skyledger.jobs.changes import to_flight_versions
from skyledger.operators.joins import pair_up
from skyledger.sources.keyed import SHARD, DeduplicatedTable, UpsertTable
from skyledger.sources.tables import Source, read_table
from skyledger.sources.warehouse import Warehouse, partition_filter, partition_values
from skyledger.streaming.feeds import foreach_batch_writer, replay

LANDED_CHANGES = DeduplicatedTable(
    "flight_changes_landed", ["change_id"], "change_date"
)
FLIGHT_BOARD = UpsertTable("flight_board", "flight_id", CHANGE_ORDER)
FLIGHT_DEPARTURES = UpsertTable("flight_departures", "flight_id", CHANGE_ORDER)
SHARD_DEPARTURES = "daily_departures_by_shard"
DAILY_DEPARTURES = "daily_departures"
REPORTS = DeduplicatedTable("flight_reports", ["change_id"], "report_date")
REPORT_MATCHES = DeduplicatedTable(
    "departure_arrival_matches",
    ["departure_change_id", "arrival_change_id"],
    "report_date",
)

MAX_FLIGHT_DURATION = timedelta(hours=24)


def land_changes(changes: DataFrame, target: Warehouse) -> DataStreamWriter:
    """Write deduplicated changes, with all their columns, to a landing table partitioned by change date."""
    return foreach_batch_writer(
        changes.withColumn("change_date", business_date("changed_at")),
        target,
        LANDED_CHANGES.add,
    )


def stream_changes_landing(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed through ``land_changes`` and return the landed changes, flagging late-arriving ones."""
    target = Warehouse.scratch(spark)
    replay(
        spark, source, "flight_changes", lambda changes: land_changes(changes, target)
    )
    return target[LANDED_CHANGES.name].select(
        "change_id",
        "flight_id",
        "change_type",
        "changed_at",
        "status",
        "change_date",
        is_late_arriving().alias("late"),
    )


def maintain_flight_board(changes: DataFrame, target: Warehouse) -> DataStreamWriter:
    """Upsert the latest change for each flight. Deleted flights are retained as tombstones."""
    return foreach_batch_writer(to_flight_versions(changes), target, FLIGHT_BOARD.merge)


def flight_board(target: Warehouse) -> DataFrame:
    """Return the status of each non-deleted flight, as last written by ``maintain_flight_board``."""
    columns = [
        "flight_id",
        "status",
        "aircraft_code",
        "actual_departure",
        "actual_arrival",
        "changed_at",
    ]
    active_flights = target[FLIGHT_BOARD.name].where(~F.col("deleted"))
    return active_flights.select(*columns, F.col("change_id").alias("last_change_id"))


def stream_flight_board(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed through ``maintain_flight_board`` and return the final board."""
    target = Warehouse.scratch(spark)
    replay(
        spark,
        source,
        "flight_changes",
        lambda changes: maintain_flight_board(changes, target),
    )
    return flight_board(target)


def maintain_daily_departures(
    changes: DataFrame, airports: DataFrame, target: Warehouse
) -> DataStreamWriter:
    """Maintain departure counts per city and day, based on each flight's latest change.

    Each micro-batch recomputes the counts for the shards it rewrote, then sums across all shards. This
    retracts the old counts of corrected flights and, unlike applying deltas, is idempotent.
    """
    departure_date = F.when(
        has_departed() & ~is_delete(), business_date("actual_departure")
    )
    versions = changes.select(
        "flight_id",
        *CHANGE_ORDER,
        "departure_airport",
        departure_date.alias("departure_date")
    )
    cities = airports.select(F.col("airport_code").alias("departure_airport"), "city")

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        affected_shards = FLIGHT_DEPARTURES.merge(warehouse, batch)
        shard_counts = (
            warehouse[FLIGHT_DEPARTURES.name]
            .where(
                partition_filter(SHARD, affected_shards)
                & F.col("departure_date").isNotNull()
            )
            .groupBy(SHARD, "departure_airport", "departure_date")
            .count()
        )
        warehouse.replace_partitions(
            SHARD_DEPARTURES, shard_counts, SHARD, drop_if_empty=affected_shards
        )
        warehouse.overwrite(
            DAILY_DEPARTURES,
            warehouse[SHARD_DEPARTURES]
            .join(cities, "departure_airport", "left")
            .groupBy("city", "departure_date")
            .agg(F.sum("count").alias("departures")),
        )

    return foreach_batch_writer(versions, target, write_batch)


def stream_daily_departures(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed through ``maintain_daily_departures`` and return the final counts."""
    target = Warehouse.scratch(spark)
    airports = read_table(spark, source, "airports")
    replay(
        spark,
        source,
        "flight_changes",
        lambda changes: maintain_daily_departures(changes, airports, target),
    )
    return target[DAILY_DEPARTURES]


def match_reports(changes: DataFrame, target: Warehouse) -> DataStreamWriter:
    """Store all departure and arrival reports, and every departure-arrival pair of a flight within 24 hours.

    Each micro-batch is joined to stored reports from the same and adjacent days, so either report may come first.
    """
    reports = changes.where(
        ~is_delete() & F.col("status").isin(DEPARTED, ARRIVED)
    ).select(
        "change_id",
        "flight_id",
        "status",
        "changed_at",
        business_date("changed_at").alias("report_date"),
    )

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        batch = REPORTS.add(warehouse, batch)
        days = {
            day + sign * MAX_FLIGHT_DURATION
            for day in partition_values(batch, "report_date")
            for sign in (-1, 0, 1)
        }
        candidates = warehouse[REPORTS.name].where(
            partition_filter("report_date", days)
        )
        REPORT_MATCHES.add(warehouse, _match_batch_reports(candidates, batch))

    return foreach_batch_writer(reports, target, write_batch)


def read_report_matches(target: Warehouse) -> DataFrame:
    """Return the pairs found so far by ``match_reports``, plus unmatched departures with a null arrival."""
    pairs = target[REPORT_MATCHES.name].drop("report_date")
    departures = target[REPORTS.name].where(F.col("status") == DEPARTED)
    unmatched = departures.select(
        F.col("change_id").alias("departure_change_id"), "flight_id"
    ).join(
        pairs.select("departure_change_id").distinct(),
        "departure_change_id",
        "left_anti",
    )
    return pairs.unionByName(unmatched, allowMissingColumns=True)


def _match_batch_reports(stored_reports: DataFrame, batch: DataFrame) -> DataFrame:
    """Match a batch against the stored reports. A pair appears twice if both reports are in the batch.

    The join key includes a time bin, so a report is compared only with those of its flight that are close in time.
    """
    time_bin = floor_div(F.unix_micros("changed_at"), to_micros(MAX_FLIGHT_DURATION))
    report = F.struct("change_id", "changed_at")
    is_departure = F.col("status") == DEPARTED
    stored_side = stored_reports.select(
        "flight_id", "status", time_bin.alias("period"), report.alias("own")
    )
    batch_side = batch.select(
        "flight_id",
        F.when(is_departure, ARRIVED).otherwise(DEPARTED).alias("status"),
        F.explode(
            F.array(time_bin, time_bin + F.when(is_departure, 1).otherwise(-1))
        ).alias("period"),
        report.alias("other"),
    )
    roles = {"departure": is_departure, "arrival": ~is_departure}
    return (
        pair_up(stored_side, batch_side, "flight_id", "status", "period")
        .withColumns(
            {
                role: F.when(use_stored, F.col("own")).otherwise(F.col("other"))
                for role, use_stored in roles.items()
            }
        )
        .where(
            micros_between("departure.changed_at", "arrival.changed_at").between(
                0, to_micros(MAX_FLIGHT_DURATION)
            )
        )
        .select(
            F.col("departure.change_id").alias("departure_change_id"),
            F.col("arrival.change_id").alias("arrival_change_id"),
            "flight_id",
            elapsed("departure.changed_at", "arrival.changed_at", SECOND).alias(
                "gap_seconds"
            ),
            business_date("departure.changed_at").alias("report_date"),
        )
    )


def stream_departure_arrival_match(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the feed through ``match_reports`` and return the pairs and the unmatched departures."""
    target = Warehouse.scratch(spark)
    replay(
        spark, source, "flight_changes", lambda changes: match_reports(changes, target)
    )
    return read_report_matches(target)
