"""Streaming jobs over bookings and sold segments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.calendar import BUSINESS_ZONE, SECOND
from skyledger.functions.status import not_cancelled
from skyledger.sources.keyed import SHARD, DeduplicatedTable, UpsertTable
from skyledger.sources.tables import Source, read_table
from skyledger.sources.warehouse import Warehouse, partition_filter, partition_values
from skyledger.streaming.feeds import foreach_batch_writer, replay

BOOKING_WINDOWS = "booking_windows"
SOLD_SEGMENTS = DeduplicatedTable("segments_sold", ["ticket_no", "flight_id"], SHARD)
# A flight's segment count only increases, so it serves as the version column.
FLIGHT_REVENUE = UpsertTable("flight_revenue", "flight_id", ["segment_count"])

WINDOW_LENGTH = timedelta(hours=24)
WINDOW_SLIDE = timedelta(hours=6)


def maintain_booking_windows(
    bookings: DataFrame, target: Warehouse
) -> DataStreamWriter:
    """Maintain booking count, revenue and largest total over 24-hour sliding windows aligned to local midnight.

    State grows by only four rows per day regardless of volume, so all windows stay open for late bookings.
    """
    offset = -BUSINESS_ZONE.utcoffset(None) % WINDOW_SLIDE
    window_args = [
        f"{duration // SECOND} seconds"
        for duration in (WINDOW_LENGTH, WINDOW_SLIDE, offset)
    ]
    totals = bookings.groupBy(F.window("book_date", *window_args)).agg(
        F.count("*").alias("booking_count"),
        F.sum("total_amount").alias("revenue"),
        F.max("total_amount").alias("largest_total"),
    )
    window_bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    windows = totals.select(*window_bounds, "booking_count", "revenue", "largest_total")
    writer = foreach_batch_writer(
        windows,
        target,
        lambda warehouse, batch: warehouse.overwrite(BOOKING_WINDOWS, batch),
    )
    return writer.outputMode("complete")


def stream_booking_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the bookings through ``maintain_booking_windows`` and return the final windows."""
    target = Warehouse.scratch(spark)
    replay(
        spark,
        source,
        "bookings",
        lambda bookings: maintain_booking_windows(bookings, target),
    )
    return target[BOOKING_WINDOWS]


def maintain_flight_revenue(
    segments: DataFrame, flights: DataFrame, target: Warehouse
) -> DataStreamWriter:
    """Maintain the segment count and revenue of each non-cancelled flight, deduplicating segments.

    Each micro-batch appends its new segments and recomputes the totals for the affected shards. Unlike
    incrementing the existing totals, this is idempotent.
    """
    non_cancelled_flights = flights.where(not_cancelled()).select(
        "flight_id", "flight_no"
    )

    def write_batch(warehouse: Warehouse, batch: DataFrame) -> None:
        sharding = FLIGHT_REVENUE.sharding.of_table(warehouse, SOLD_SEGMENTS.name)
        sharded_batch = batch.withColumn(SHARD, sharding.shard("flight_id"))
        affected_shards = partition_values(
            SOLD_SEGMENTS.add(warehouse, sharded_batch, sharding.properties()), SHARD
        )
        totals = (
            warehouse[SOLD_SEGMENTS.name]
            .where(partition_filter(SHARD, affected_shards))
            .groupBy("flight_id")
            .agg(F.count("*").alias("segment_count"), F.sum("amount").alias("revenue"))
        )
        FLIGHT_REVENUE.merge(warehouse, totals.join(non_cancelled_flights, "flight_id"))

    return foreach_batch_writer(
        segments.select("ticket_no", "flight_id", "amount"), target, write_batch
    )


def stream_flight_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the segments through ``maintain_flight_revenue`` and return the final totals."""
    target = Warehouse.scratch(spark)
    flights = read_table(spark, source, "flights")
    replay(
        spark,
        source,
        "ticket_flights",
        lambda segments: maintain_flight_revenue(segments, flights, target),
    )
    return target[FLIGHT_REVENUE.name].select(
        "flight_id", "flight_no", "segment_count", "revenue"
    )
