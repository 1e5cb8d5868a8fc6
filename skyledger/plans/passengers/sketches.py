"""Passenger counts from bounded-size sketches, which avoid shuffling all passenger ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_month
from skyledger.functions.status import has_departed
from skyledger.plans.facts import (
    join_flight_segments,
    ticket_holders,
    filter_tickets_with_passenger,
)
from skyledger.session import shuffle_partitions
from skyledger.sources.tables import Source, read_with_sized_partitions, read_table
from skyledger.sources.warehouse import Warehouse

SKETCH_TABLE = "city_passenger_sketches"
# 2 ** 14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14


def approx_city_passengers(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct passengers per departure city and month. Rows with a null month cover all months.

    One HyperLogLog sketch is stored per city and month. Longer periods are computed by merging the sketches,
    without rescanning the tickets.
    """
    ticket_flights, tickets, flights = read_with_sized_partitions(
        spark, source, "ticket_flights", "tickets", "flights_v"
    )
    departed = flights.where(has_departed() & F.col("departure_city").isNotNull())
    # Hash the ids first, because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("passenger_id"), _SKETCH_PRECISION)
    monthly_sketches = (target or Warehouse.scratch(spark)).overwrite(
        SKETCH_TABLE,
        join_flight_segments(
            departed.withColumn("flight_month", business_month("scheduled_departure")),
            ticket_flights,
        )
        .join(ticket_holders(tickets), "ticket_no")
        .groupBy("departure_city", "flight_month")
        .agg(sketch.alias("sketch")),
    )
    merged_sketches = monthly_sketches.groupBy("departure_city").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return monthly_sketches.unionByName(
        merged_sketches, allowMissingColumns=True
    ).select(
        "departure_city",
        "flight_month",
        F.hll_sketch_estimate("sketch").alias("passengers"),
    )


def approx_heavy_passengers(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: passenger ids on at least ``1 / one_in`` of the ticket rows with a non-null id.

    A frequent-items sketch yields at most a few thousand candidates, with no false negatives. A second
    scan counts only those candidates, so the returned counts are exact.
    """
    ids = filter_tickets_with_passenger(read_table(spark, source, "tickets")).select(
        "passenger_id"
    )
    # One sketch per task is merged at the end, so coalesce to keep their number from growing with the file count.
    frequent_items = ids.coalesce(shuffle_partitions(spark)).freqItems(
        ["passenger_id"], support=1 / (2 * one_in)
    )
    candidates = frequent_items.select(
        F.explode("passenger_id_freqItems").alias("candidate")
    )
    counts = (
        ids.join(
            F.broadcast(candidates), F.col("passenger_id") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .count()
        .agg(
            F.collect_list(F.struct("candidate", "count")).alias("counts"),
            F.sum("count").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
    )
    is_heavy_hitter = F.col("candidate").isNotNull() & (
        F.col("count") * one_in >= F.col("total_rows")
    )
    return counts.where(is_heavy_hitter).toDF(
        "passenger_id", "estimated_rows", "total_rows"
    )
