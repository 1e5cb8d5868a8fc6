"""Questions 10 to 13: cities and the direct routes between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.extremes import filter_by_extreme
from skyledger.operators.pairs import find_missing_pairs
from skyledger.plans.facts import HUB, airport_cities, city_links
from skyledger.plans.report.answers import build_answer, concat_fields
from skyledger.sources.tables import Source, read_table, read_tables


def multi_airport_cities(spark: SparkSession, source: Source) -> DataFrame:
    """10. Return the cities with more than one named airport."""
    cities = (
        read_table(spark, source, "airports")
        .groupBy("city")
        .agg(F.count("airport_name").alias("airports"))
    )
    return build_answer(10, cities.where(F.col("airports") > 1), "city")


def fewest_destination_cities(spark: SparkSession, source: Source) -> DataFrame:
    """11. Return all cities with the fewest distinct destinations, among those with an outbound route."""
    routes = read_table(spark, source, "routes")
    cities = routes.groupBy("departure_city").agg(
        F.count_distinct("arrival_city").alias("destinations")
    )
    return build_answer(
        11, filter_by_extreme(cities, F.min, "destinations"), "departure_city"
    )


def city_pairs_without_route(spark: SparkSession, source: Source) -> DataFrame:
    """12. Return the city pairs, each in code point order, with no direct route from the first to the second.

    Routes in the opposite direction are ignored.
    """
    airports, routes = read_tables(spark, source, "airports", "routes")
    pairs = find_missing_pairs(
        airport_cities(airports).toDF("node"), city_links(routes)
    )
    return build_answer(12, pairs, concat_fields("src", "dst"))


def cities_unserved_from_hub(
    spark: SparkSession, source: Source, hub: str = HUB
) -> DataFrame:
    """13. Return the cities with no direct route from the hub, excluding the hub itself."""
    airports, routes = read_tables(spark, source, "airports", "routes")
    served_cities = routes.where(F.col("departure_city") == hub).select(
        F.col("arrival_city").alias("city")
    )
    other_cities = airport_cities(airports).where(F.col("city") != hub)
    return build_answer(
        13, other_cities.join(served_cities, "city", "left_anti"), "city"
    )
