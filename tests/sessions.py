"""SparkSession helpers for exercising large-table query plans on small test data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.joins import BROADCAST_ROWS_SETTING
from skyledger.operators.skew import HOT_GROUP_ROWS_SETTING

# Disable broadcast joins and lower the hot-key threshold so a few rows trigger skew handling.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_ROWS_SETTING: "0",
    HOT_GROUP_ROWS_SETTING: "3",
}
SETTINGS_BY_SCALE = {"small": {}, "large": LARGE_DATA_SETTINGS}


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with isolated configuration that shares the JVM and catalog."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After ``collect``, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()
