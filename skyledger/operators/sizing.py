"""Size partitions by row count, so that large tables get more tasks instead of larger ones.

Spark sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. A narrow row
that takes ten bytes on disk takes about a hundred in every hash table and sort that it passes through.
Scan splits are determined by the session that opened the table, and never divide a Parquet row group.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from skyledger.session import shuffle_partitions, with_settings

TASK_ROWS_SETTING = "spark.skyledger.taskRows"
DEFAULT_TASK_ROWS = 400_000

_SHUFFLED_ROW_BYTES = 20
_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_COALESCE_SIZE_SETTINGS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)


def with_sized_partitions(
    rows: DataFrame, *join_inputs: DataFrame, later_scans: bool = False
) -> DataFrame:
    """Count stored rows and return them in a session with shuffle partitions sized to that count.

    The settings apply to every plan built from the result, including DataFrames joined to it; pass those as
    ``join_inputs`` if they may have more rows. Adaptive execution still splits hot keys and coalesces small
    partitions. The caller's session is not modified, and its settings take precedence if they give smaller tasks.
    With ``later_scans``, files read in the result's session, such as materialized rows, get as many tasks.
    """
    spark = rows.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    num_tasks = ceil(
        max(table.count() for table in (rows, *join_inputs)) / rows_per_task
    )
    if num_tasks <= 1:
        return rows
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(
            rows_per_task * _SHUFFLED_ROW_BYTES, parse_bytes(spark.conf.get(name))
        )
        for name in _COALESCE_SIZE_SETTINGS
    }
    settings["spark.sql.shuffle.partitions"] = max(num_tasks, shuffle_partitions(spark))
    if later_scans:
        settings[_MIN_SCAN_PARTITIONS_SETTING] = max(
            num_tasks, _min_scan_partitions(spark)
        )
    # Pass a projection, since passing the DataFrame itself would take it out of the cache.
    return with_settings(
        rows.select("*"), {name: str(value) for name, value in settings.items()}
    )


def _min_scan_partitions(spark: SparkSession) -> int:
    configured = spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None) or spark.conf.get(
        "spark.sql.leafNodeDefaultParallelism", None
    )
    return int(configured or spark.sparkContext.defaultParallelism)
