"""Tests for scratch paths, size limits and concurrent actions."""

from types import SimpleNamespace

import pytest

from paceline.runtime.concurrency import run_concurrently
from paceline.runtime.scratch import new_scratch_path
from paceline.runtime.sizing import collect_small, in_tasks_of


def fake_cluster_session(**conf: str) -> SimpleNamespace:
    """Return a minimal stub of a SparkSession running on YARN."""
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_local_session_disables_web_ui_and_progress_bar(spark):
    conf = spark.sparkContext.getConf()
    assert spark.sparkContext.uiWebUrl is None
    assert conf.get("spark.ui.showConsoleProgress") == "false"


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/paceline-app/")
    assert new_scratch_path(session) != new_scratch_path(session)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session())


def test_collect_small_raises_instead_of_truncating(spark):
    assert collect_small(spark.range(5), 5, "The list").num_rows == 5
    with pytest.raises(ValueError, match="The list has more than 5 rows"):
        collect_small(spark.range(6), 5, "The list")


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    partition_counts = [
        in_tasks_of(spark.range(n), 10, "id").rdd.getNumPartitions()
        for n in (1, 30 * cores)
    ]
    assert partition_counts == [cores, 3 * cores]


def test_concurrent_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
