"""Connectivity and centrality of the city network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import business_month
from skyledger.functions.status import has_arrived, not_cancelled
from skyledger.operators.components import strongly_connected_components
from skyledger.operators.pagerank import pagerank
from skyledger.plans.facts import city_links, flight_segment_counts, network_cities
from skyledger.sources.tables import Source, read_table, read_tables


def city_connectivity(spark: SparkSession, source: Source) -> DataFrame:
    """Count destinations, origins, and one-way, gained and lost edges per city and month.

    An edge is a city pair with any non-cancelled flight. Each edge emits a record for both endpoints and one
    for the following month, so a single aggregation collects everything needed for the comparisons.
    """
    flights = read_table(spark, source, "flights_v").where(not_cancelled())
    edges = city_links(
        flights.withColumn("month", business_month("scheduled_departure")), "month"
    ).distinct()

    def build_record(
        role: str, city_column: str, other_city_column: str, month_offset: int = 0
    ) -> Column:
        return F.struct(
            F.col(city_column).alias("city"),
            F.col(other_city_column).alias("other"),
            F.add_months("month", month_offset).alias("flight_month"),
            F.lit(role).alias("role"),
        )

    roles = ("outgoing", "incoming", "earlier")
    outgoing, incoming, previous_outgoing = map(F.col, roles)
    records = F.array(
        build_record("outgoing", "src", "dst"),
        build_record("incoming", "dst", "src"),
        build_record("earlier", "src", "dst", 1),
    )
    return (
        edges.select(F.inline(records))
        .groupBy("city", "other", "flight_month")
        .agg(*[F.bool_or(F.col("role") == role).alias(role) for role in roles])
        .groupBy("city", "flight_month")
        .agg(
            F.count_if(outgoing).alias("destinations"),
            F.count_if(incoming).alias("origins"),
            F.count_if(outgoing & ~incoming).alias("one_way"),
            F.count_if(outgoing & ~previous_outgoing).alias("gained"),
            F.count_if(previous_outgoing & ~outgoing).alias("lost"),
        )
        .where(F.col("destinations") + F.col("origins") > 0)
    )


def route_network_components(spark: SparkSession, source: Source) -> DataFrame:
    """Return the route network's strongly connected components. Dead-end cities form singleton components."""
    routes, airports = read_tables(spark, source, "routes", "airports")
    cities = network_cities(airports, routes).toDF("node")
    return strongly_connected_components(cities, city_links(routes)).withColumnRenamed(
        "node", "city"
    )


def city_traffic_rank(
    spark: SparkSession, source: Source, damping: float = 0.85
) -> DataFrame:
    """Compute each city's PageRank, weighted by passenger traffic on arrived flights. The scores sum to 1."""
    ticket_flights, flights = read_tables(spark, source, "ticket_flights", "flights_v")
    traffic = (
        city_links(flights.where(has_arrived()), "flight_id")
        .join(flight_segment_counts(ticket_flights), "flight_id")
        .groupBy("src", "dst")
        .agg(F.sum("segment_count").alias("weight"))
    )
    return pagerank(traffic, damping).withColumnRenamed("node", "city")
