"""Spark session setup.

Query results do not depend on these settings: date logic uses an explicit time zone, and every plan also
runs on a caller-provided session.
"""

import os
import uuid
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC+3",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a hot join key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, tasks report only their average block size, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One report generates several times the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "skyledger",
    master: str | None = None,
    enable_hive: bool = False,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    if enable_hive:
        builder = builder.enableHiveSupport()
    return builder.getOrCreate()


def with_settings(rows: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return ``rows`` in a cloned session with ``settings`` applied, isolated from other threads."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    rows.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' ``PYTHONPATH``, e.g. when running from a checkout."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
