"""Point-in-time snapshots and delivery metrics from the flight change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import BUSINESS_ZONE, SECOND, business_date, elapsed
from skyledger.functions.changes import CHANGE_ORDER, is_delete, is_late_arriving
from skyledger.operators.extremes import latest_per_key
from skyledger.sources.schemas import FLIGHT_COLUMNS
from skyledger.sources.tables import Source, read_table, read_tables

MONTH_END = datetime(2016, 11, 1, tzinfo=BUSINESS_ZONE)


def flights_as_of(
    spark: SparkSession, source: Source, as_of: datetime = MONTH_END
) -> DataFrame:
    """Return a snapshot of the flights just before ``as_of``, a time after the export such as month-end close.

    Changes are applied by event time, even if they were delivered later.
    """
    flights, changes = read_tables(spark, source, "flights", "flight_changes")
    prior_changes = changes.where(F.col("changed_at") < as_of)
    upserts = latest_per_key(prior_changes, "flight_id", CHANGE_ORDER).where(
        ~is_delete()
    )
    unchanged = flights.join(
        prior_changes.select("flight_id").distinct(), "flight_id", "left_anti"
    )
    return unchanged.select(*FLIGHT_COLUMNS).union(upserts.select(*FLIGHT_COLUMNS))


def change_feed_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct, duplicate and late-arriving change counts, and mean and maximum lag, per delivery date."""
    lag = elapsed("changed_at", "received_at", SECOND)
    return (
        read_table(spark, source, "flight_changes")
        .groupBy("change_id", "changed_at", "received_at")
        .count()
        .groupBy(business_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("changes"),
            F.sum(F.col("count") - 1).alias("repeats"),
            F.count_if(is_late_arriving()).alias("late"),
            F.avg(lag).alias("mean_lag_seconds"),
            F.max(lag).alias("longest_lag_seconds"),
        )
    )
