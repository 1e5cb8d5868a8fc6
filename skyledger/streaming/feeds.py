"""Helpers for reading feeds and running streaming jobs over them, live or as a replay."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.operators.batches import split_into_batches
from skyledger.scratch import scratch_path, short_lived_scratch
from skyledger.sources.schemas import check_schema, declared_schema
from skyledger.sources.tables import Source, read_table
from skyledger.sources.warehouse import Warehouse

# Arrival-order column for each table that has one.
ARRIVAL_ORDER = {"flight_changes": "received_at"}


def read_feed(
    spark: SparkSession, path: str, table: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    return (
        spark.readStream.schema(declared_schema(table))
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query from ``checkpoint_path``, which must be in shared storage.

    ``interval`` is the processing-time trigger interval, such as '1 minute'. If omitted, the query processes
    all available data and stops.
    """
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def replay(
    spark: SparkSession,
    source: Source,
    table: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay a stored table through a streaming job, as a test run or to validate its output.

    The table is split into batches. The job stops after each batch and resumes from its checkpoint
    for the next, as it would when run on a schedule.
    """
    rows = check_schema(read_table(spark, source, table), table)
    feed_path = scratch_path(spark, "feed")
    checkpoint_path = scratch_path(spark, "progress")
    for batch in split_into_batches(rows, num_batches, ARRIVAL_ORDER.get(table)):
        batch.write.mode("append").parquet(feed_path)
        start(
            job(read_feed(spark, feed_path, table)), checkpoint_path
        ).awaitTermination()


def foreach_batch_writer(
    stream: DataFrame,
    target: Warehouse,
    write_batch: Callable[[Warehouse, DataFrame], object],
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` on each micro-batch; a restart may redeliver the last one.

    Scratch data is cleaned up at the end of each micro-batch.
    """

    def process_batch(batch: DataFrame, _: int) -> None:
        with short_lived_scratch(batch.sparkSession):
            write_batch(target.in_session(batch.sparkSession), batch)

    return stream.writeStream.foreachBatch(process_batch)
