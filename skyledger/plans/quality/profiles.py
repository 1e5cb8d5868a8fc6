"""Column profiles and referential integrity checks on the raw source tables. Rows are not deduplicated."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import zero_if_null
from skyledger.sources.tables import Source, read_table

PROFILED_TABLES = ("tickets", "ticket_flights", "flights", "flights_v")


class ForeignKey(NamedTuple):
    table: str
    column: str
    target_table: str
    target_column: str


FOREIGN_KEYS = (
    ForeignKey("tickets", "book_ref", "bookings", "book_ref"),
    ForeignKey("ticket_flights", "ticket_no", "tickets", "ticket_no"),
    ForeignKey("ticket_flights", "flight_id", "flights", "flight_id"),
    ForeignKey("flights", "aircraft_code", "aircrafts", "aircraft_code"),
    ForeignKey("flights", "departure_airport", "airports", "airport_code"),
    ForeignKey("flights", "arrival_airport", "airports", "airport_code"),
)


def reference_audit(
    spark: SparkSession, source: Source, keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count the rows an inner join would drop because of null or orphaned values."""
    table_names = {name for key in keys for name in (key.table, key.target_table)}
    tables = {name: read_table(spark, source, name) for name in table_names}
    audits = [
        _audit_foreign_key(key, tables[key.table], tables[key.target_table])
        for key in keys
    ]
    return reduce(DataFrame.union, audits)


def column_profile(
    spark: SparkSession, source: Source, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile each column: row, null and distinct counts, top value frequency and maximum string length.

    All metrics are exact, and each table is scanned once for all its columns.
    """
    return reduce(
        DataFrame.union,
        [_profile_table(name, read_table(spark, source, name)) for name in tables],
    )


def _audit_foreign_key(
    key: ForeignKey, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    value_counts = child_df.groupBy(F.col(key.column).alias("value")).count()
    parent_keys = parent_df.select(F.col(key.target_column).alias("known")).distinct()
    is_orphan = F.col("value").isNotNull() & F.col("known").isNull()
    return value_counts.join(
        parent_keys, F.col("value") == F.col("known"), "left"
    ).select(
        F.lit(f"{key.table}.{key.column}").alias("link"),
        zero_if_null(F.sum("count")).alias("row_count"),
        _count_rows_where(F.col("value").isNull()).alias("null_rows"),
        _count_rows_where(is_orphan).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_values"),
    )


def _profile_table(table_name: str, rows: DataFrame) -> DataFrame:
    def to_string(name: str, dtype: str) -> Column:
        # In a time zone with DST, two distinct timestamps could format to the same string.
        return (F.unix_micros(name) if dtype == "timestamp" else F.col(name)).cast(
            "string"
        )

    cells = rows.select(
        F.posexplode(F.array([to_string(*column) for column in rows.dtypes])).alias(
            "index", "value"
        )
    )
    # A zero-count row per column keeps the column in the result even if the table is empty.
    zero_counts = rows.sparkSession.range(len(rows.columns), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None), F.lit(0)
    )
    index = F.col("index")
    has_value = F.col("value").isNotNull()
    is_string = index.isin(
        [
            position
            for position, (_, dtype) in enumerate(rows.dtypes)
            if dtype == "string"
        ]
    )
    return (
        cells.groupBy("index", "value")
        .count()
        .union(zero_counts)
        .groupBy(
            F.lit(table_name).alias("table_name"),
            F.get(F.lit(rows.columns), index).alias("column_name"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            _count_rows_where(~has_value).alias("null_count"),
            F.count("value").alias("distinct_count"),
            zero_if_null(F.max(F.when(has_value, F.col("count")))).alias(
                "top_value_rows"
            ),
            F.max(F.when(is_string, F.length("value"))).alias("max_length"),
        )
    )


def _count_rows_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("count"))))
