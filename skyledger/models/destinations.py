"""Next-destination recommendations for passengers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import start_of_day
from skyledger.functions.status import has_arrived
from skyledger.operators.joins import join_back
from skyledger.plans.facts import join_flight_segments, ticket_holders
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_with_sized_partitions

FIRST_PREDICTED_DAY = date(2016, 10, 1)

# Prior strength: with this many passengers, a home city's preferences weigh as much as global popularity.
_PRIOR_PASSENGERS = 50


def destination_recommendations(
    spark: SparkSession,
    source: Source,
    first_day: date = FIRST_PREDICTED_DAY,
    places: int = 3,
) -> DataFrame:
    """Recommend the top cities not yet flown to for each passenger who flew before ``first_day``.

    Cities the passenger departed from but never flew to rank first. Next come destinations popular among
    passengers with the same home (the city of first departure), then all other cities by visitor count.
    Arrays hold distinct cities, so their size doesn't grow with the number of passengers or flights.
    """
    tickets, ticket_flights, flights = read_with_sized_partitions(
        spark, source, "tickets", "ticket_flights", "flights_v"
    )
    is_past = F.col("scheduled_departure") < start_of_day(first_day)
    profiles = materialize(
        join_flight_segments(
            flights.where(has_arrived() & is_past & F.col("arrival_city").isNotNull()),
            ticket_flights,
        )
        .join(ticket_holders(tickets), "ticket_no")
        .groupBy("passenger_id")
        .agg(
            F.collect_set("arrival_city").alias("visited"),
            F.collect_set("departure_city").alias("left"),
            F.min(F.struct("scheduled_departure", "departure_city"))[
                "departure_city"
            ].alias("home"),
        )
    )
    ranking = F.col("ranking")
    # This prefix leaves enough candidates even if all visited cities rank at the top.
    top_cities = F.slice(ranking, 1, F.size("visited") + places)
    departure_only = F.array_except("left", "visited")
    return_cities = F.when(
        F.size(departure_only) > 0, F.array_intersect(ranking, departure_only)
    ).otherwise(departure_only)
    recommendations = F.slice(
        F.array_except(F.concat(return_cities, top_cities), "visited"), 1, places
    )
    return (
        join_back(profiles, materialize(_rank_destinations(profiles)), "home")
        .select("passenger_id", F.posexplode(recommendations).alias("place", "city"))
        .withColumn("place", F.col("place") + 1)
    )


def _rank_destinations(profiles: DataFrame) -> DataFrame:
    """Return, for each ``home``, a ``ranking`` of all cities visited by any passenger."""

    def rank_cities_by(score: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct((-score).alias("rank"), "city")))[
            "city"
        ]

    visits = materialize(
        profiles.select("home", F.explode("visited").alias("city"))
        .groupBy("home", "city")
        .count()
    )
    popularity = visits.groupBy("city").agg(
        (F.sum("count") / profiles.count()).alias("share")
    )
    global_ranking = popularity.select(rank_cities_by(F.col("share"))).scalar()
    return (
        visits.join(popularity, "city")
        .groupBy("home")
        .agg(
            rank_cities_by(F.col("count") + _PRIOR_PASSENGERS * F.col("share")).alias(
                "favourites"
            )
        )
        .select("home", F.array_union("favourites", global_ranking).alias("ranking"))
    )
