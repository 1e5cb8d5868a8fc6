"""Rebuild the flights view in the warehouse to keep it consistent with the flights table."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.calendar import micros_between
from skyledger.functions.durations import format_micros
from skyledger.operators.joins import look_up
from skyledger.sources.schemas import TABLE_SCHEMAS
from skyledger.sources.tables import Source, read_tables
from skyledger.sources.warehouse import Warehouse


def flights_view_rebuild(
    spark: SparkSession, source: Source, target: Warehouse | None = None
) -> DataFrame:
    """Rebuild ``flights_v`` by joining flights to airports and return the written table.

    The name and city of an unmatched airport are null, as is the actual duration of a flight that hasn't landed.
    """
    flights, airports = read_tables(spark, source, "flights", "airports")
    lookup = airports.select("airport_code", "airport_name", "city")
    for side in ("departure", "arrival"):
        join_key = f"{side}_airport"
        flights = look_up(
            flights,
            lookup.toDF(join_key, f"{join_key}_name", f"{side}_city"),
            join_key,
            "left",
        )
    for kind in ("scheduled", "actual"):
        duration_micros = micros_between(f"{kind}_departure", f"{kind}_arrival")
        flights = flights.withColumn(f"{kind}_duration", format_micros(duration_micros))
    return (target or Warehouse.scratch(spark)).overwrite(
        "flights_v", flights.select(*TABLE_SCHEMAS["flights_v"])
    )
