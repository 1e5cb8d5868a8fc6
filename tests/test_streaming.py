"""Tests for streaming jobs with out-of-order delivery, duplicate records and replayed micro-batches."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from skyledger.operators.batches import split_into_batches
from skyledger.sources.tables import read_table, read_tables
from skyledger.sqltext import sql_for
from skyledger.streaming import feeds, flights, sales
from tests.compare import assert_matches_sql, files_by_value, rows_of
from tests.exports import parse_utc, make_records


@pytest.fixture
def deliver(spark, tmp_path) -> Callable[..., None]:
    """Append rows to a feed and resume the job. ``crash`` deletes the last commit so the next run replays that batch."""
    feed_dir = tmp_path / "feed"
    checkpoint_dir = tmp_path / "progress"

    def run(job: Callable, table: str, df: DataFrame, crash: bool = False) -> None:
        df.write.mode("append").parquet(str(feed_dir))
        feeds.start(
            job(feeds.read_feed(spark, str(feed_dir), table)), str(checkpoint_dir)
        ).awaitTermination()
        if crash:
            last_batch_id = max(
                int(commit.name) for commit in checkpoint_dir.glob("commits/[0-9]*")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (checkpoint_dir / "commits" / name).unlink(missing_ok=True)

    return run


@pytest.fixture
def deliver_changes_backwards(spark, awkward, deliver) -> Callable[[Callable], None]:
    def run(job: Callable) -> None:
        changes_df = read_table(spark, awkward, "flight_changes")
        deliver(
            job,
            "flight_changes",
            split_into_batches(changes_df, 2, "changed_at")[1],
            crash=True,
        )
        deliver(job, "flight_changes", changes_df)

    return run


def test_changes_are_written_exactly_once_to_date_partitions(
    spark, awkward, warehouse, deliver_changes_backwards
):
    warehouse = replace(warehouse, format="orc")
    deliver_changes_backwards(
        lambda changes_df: flights.land_changes(changes_df, warehouse)
    )
    landed_df = warehouse[flights.LANDED_CHANGES.name]
    assert rows_of(landed_df.drop("change_date")) == rows_of(
        read_table(spark, awkward, "flight_changes").distinct()
    )
    files = files_by_value(landed_df, "change_date")
    assert all(
        f"change_date={day}" in path and path.endswith(".orc")
        for day in files
        for path in files[day]
    )
    partitions_df = spark.sql(
        f"SHOW PARTITIONS {warehouse.qualified(flights.LANDED_CHANGES.name)}"
    )
    assert rows_of(partitions_df) == [(f"change_date={day}",) for day in sorted(files)]


def test_small_batches_clean_up_scratch_and_rewrite_few_files(
    spark, exports, warehouse, deliver
):
    updates = [(i, "update", parse_utc("2016-09-12T12:00"), i) for i in range(15_010)]
    export_dir = exports(
        flight_changes=make_records(
            "change_id change_type changed_at flight_id", *updates
        )
    )
    changes_df = read_table(spark, export_dir, "flight_changes")
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def deliver_and_list_files(condition: str) -> set[str]:
        deliver(
            lambda feed: flights.maintain_flight_board(feed, warehouse),
            "flight_changes",
            changes_df.where(condition),
        )
        return set(warehouse[flights.FLIGHT_BOARD.name].inputFiles())

    initial_files = deliver_and_list_files("change_id < 15000")
    initial_scratch = set(shared_dir.glob("*/*"))
    for change_id in range(15_000, 15_010):
        assert len(
            initial_files & deliver_and_list_files(f"change_id = {change_id}")
        ) >= 0.8 * len(initial_files)
    assert set(shared_dir.glob("*/*")) == initial_scratch
    assert flights.flight_board(warehouse).count() == len(updates)


def test_stale_changes_do_not_overwrite_updates_or_undo_deletes(
    awkward, warehouse, deliver_changes_backwards
):
    deliver_changes_backwards(
        lambda changes_df: flights.maintain_flight_board(changes_df, warehouse)
    )
    assert_matches_sql(
        flights.flight_board(warehouse), awkward, sql_for(flights.stream_flight_board)
    )


def test_matches_arrival_reported_before_departure(
    awkward, warehouse, deliver_changes_backwards
):
    deliver_changes_backwards(
        lambda changes_df: flights.match_reports(changes_df, warehouse)
    )
    assert_matches_sql(
        flights.read_report_matches(warehouse),
        awkward,
        sql_for(flights.stream_departure_arrival_match),
    )


def test_correction_retracts_counted_departure(spark, exports, warehouse, deliver):
    monday = parse_utc("2016-09-12T12:00")
    tuesday = parse_utc("2016-09-13T12:00")
    export_dir = exports(
        airports=make_records("airport_code city", ("AAA", "Яма")),
        flight_changes=make_records(
            "change_id change_type changed_at flight_id status departure_airport actual_departure",
            (1, "update", tuesday, 7, "Departed", "AAA", monday),
            (2, "update", tuesday, 7, "Arrived", "AAA", tuesday),
            (3, "delete", tuesday, 7, "Arrived", "AAA", tuesday),
        ),
    )
    changes_df, airports_df = read_tables(
        spark, export_dir, "flight_changes", "airports"
    )

    def deliver_and_get_counts(change_id: int) -> list[tuple]:
        df = changes_df.where(changes_df.change_id == change_id)
        deliver(
            lambda feed: flights.maintain_daily_departures(
                feed, airports_df, warehouse
            ),
            "flight_changes",
            df,
            True,
        )
        return rows_of(warehouse[flights.DAILY_DEPARTURES])

    assert deliver_and_get_counts(1) == [("Яма", date(2016, 9, 12), 1)]
    assert deliver_and_get_counts(2) == [("Яма", date(2016, 9, 13), 1)]
    assert deliver_and_get_counts(3) == []


def test_late_bookings_update_event_time_windows(spark, awkward, warehouse, deliver):
    for df in reversed(
        split_into_batches(read_table(spark, awkward, "bookings"), 2, "book_date")
    ):
        deliver(
            lambda feed: sales.maintain_booking_windows(feed, warehouse),
            "bookings",
            df,
            crash=True,
        )
    assert_matches_sql(
        warehouse[sales.BOOKING_WINDOWS], awkward, sql_for(sales.stream_booking_windows)
    )


def test_redelivered_segments_do_not_double_count_revenue(
    spark, awkward, warehouse, deliver
):
    segments_df, flights_df = read_tables(spark, awkward, "ticket_flights", "flights")
    for df in (segments_df.where("ticket_no < '00100'"), segments_df):
        deliver(
            lambda feed: sales.maintain_flight_revenue(feed, flights_df, warehouse),
            "ticket_flights",
            df,
            True,
        )
    totals_df = warehouse[sales.FLIGHT_REVENUE.name].select(
        "flight_id", "flight_no", "segment_count", "revenue"
    )
    assert_matches_sql(totals_df, awkward, sql_for(sales.stream_flight_revenue))
