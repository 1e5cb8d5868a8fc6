"""Tests for scratch storage, temporary session settings and concurrent jobs."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.concurrency import run_concurrently
from skyledger.scratch import (
    SHARED_FOLDER_SETTING,
    clear_scratch,
    materialize,
    scratch_path,
)
from skyledger.session import shuffle_partitions, with_settings


def test_materialize_writes_once_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path
        for path in materialized_df.inputFiles()
    )
    assert materialize(materialized_df) is materialized_df


def test_clear_scratch_removes_only_application_data(spark, warehouse):
    unrelated_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING)) / "foreign"
    unrelated_dir.mkdir(parents=True)
    warehouse.overwrite("numbers", materialize(spark.range(3)))
    clear_scratch(spark)
    assert unrelated_dir.exists() and not list(unrelated_dir.parent.glob("skyledger-*"))
    assert not spark.catalog.databaseExists(warehouse.database)


def test_scratch_path_raises_on_cluster_without_shared_folder():
    cluster_session = SimpleNamespace(
        conf={"spark.app.id": "elsewhere", "spark.master": "yarn"},
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_path(cluster_session, "rows")


def test_with_settings_does_not_modify_original_session(spark):
    original_conf = spark.conf.getAll
    df = with_settings(spark.range(3), {"spark.sql.shuffle.partitions": "3"})
    assert (df.count(), shuffle_partitions(df.sparkSession)) == (3, 3)
    assert spark.conf.getAll == original_conf


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
