"""Scratch storage for intermediate results that must survive executor loss.

Each Spark application writes to its own folder under ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"skyledger-{uuid.uuid4().hex}"

# Scratch resources created by this process, keyed by Spark application id.
_folders: dict[str, set[str]] = defaultdict(set)
_databases: dict[str, list[str]] = defaultdict(list)
_materialized: WeakSet[DataFrame] = WeakSet()
_init_lock = Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("short_lived", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    app_id = spark.conf.get("spark.app.id")
    folder = f"{_shared_folder(spark)}/{_RUN_FOLDER}-{app_id}"
    _folders[app_id].add(folder)
    return f"{_scratch_scope.get() or folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's intermediate results to a new scratch folder, and delete it on exit."""
    folder = scratch_path(spark, "block")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        _remove_own_folder(spark, folder)


def scratch_database(spark: SparkSession) -> str:
    """Return a unique catalog database name, registered for cleanup by ``clear_scratch``."""
    name = f"skyledger_{uuid.uuid4().hex}"
    _databases[spark.conf.get("spark.app.id")].append(name)
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage, unless already materialized, and return a scan of the result.

    Besides truncating the lineage, this gives Spark accurate size statistics: a later join broadcasts the
    result if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    if rows in _materialized:
        return rows
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames for reuse across actions, and unpersist on exit. Lost blocks are recomputed from lineage."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch folder and databases. DataFrames that read them become unusable."""
    app_id = spark.conf.get("spark.app.id")
    for database in _databases.pop(app_id, []):
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    for folder in _folders.pop(app_id, []):
        _remove_own_folder(spark, folder)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.conf.get("spark.master").startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    with _init_lock:
        return f"file://{Path(_local_temp_folder().name).as_posix()}"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the local-mode fallback for the shared folder. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="skyledger-", ignore_cleanup_errors=True)
