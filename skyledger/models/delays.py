"""Late departure prediction for scheduled flights."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    business_date,
    business_hour,
    to_micros,
    micros_between,
    start_of_day,
)
from skyledger.plans.operations.departures import LATE_THRESHOLD
from skyledger.scratch import materialize
from skyledger.sources.tables import Source, read_table

FIRST_PREDICTED_DAY = date(2016, 10, 1)

# Prior standard deviation of each coefficient, in log odds. Determines the L2 penalty.
_PRIOR_STDDEV = 0.25
_HASH_BUCKETS = 2**14


def departure_delay_model(
    spark: SparkSession, source: Source, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return the late departure probability and actual outcome of each flight scheduled on or after ``first_day``.

    A logistic regression is trained on earlier flights, using only features known at scheduling time:
    hour, weekday, airports and aircraft. Rare or unseen categories are shrunk towards the average.
    """
    hour = business_hour("scheduled_departure")
    features = {
        # Delays accumulate over the day, so the hour is both a numeric and a categorical feature.
        "day_progress": (hour - 12) / 3,
        "hour": hour.cast("string"),
        "weekday": F.weekday(business_date("scheduled_departure")).cast("string"),
        **{
            name: F.col(name)
            for name in ("departure_airport", "arrival_airport", "aircraft_code")
        },
    }
    is_late = micros_between("scheduled_departure", "actual_departure") > to_micros(
        LATE_THRESHOLD
    )
    flights = read_table(spark, source, "flights").withColumns(
        {**features, "late": is_late}
    )
    is_past = F.col("scheduled_departure") < start_of_day(first_day)
    scoring_df = flights.where(~is_past)

    training_df = materialize(
        flights.where(is_past & is_late.isNotNull()).groupBy(*features, "late").count()
    )
    class_counts = dict(training_df.groupBy("late").agg(F.sum("count")).collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        smoothed_rate = (class_counts.get(True, 0) + 1) / (total + 2)
        return scoring_df.select(
            "flight_id", "late", F.lit(smoothed_rate).alias("late_probability")
        )

    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASH_BUCKETS
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (total * _PRIOR_STDDEV**2),
        standardization=False,
        tol=1e-4,
    )
    model = regression.fit(
        hasher.transform(training_df).withColumn("label", F.col("late").cast("double"))
    )
    return model.transform(hasher.transform(scoring_df)).select(
        "flight_id",
        "late",
        vector_to_array(F.col("probability"))[1].alias("late_probability"),
    )
