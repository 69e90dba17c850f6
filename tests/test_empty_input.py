"""Empty-input tests for jobs that inspect their data before building a query plan."""

import pyarrow.parquet as pq
import pytest

from paceline.cli import jobs
from tests.builders import make_training_days, write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(
            ("activity_files", "activities_raw", "samples", "ride_blocks"), ()
        ),
        training_days=pq.read_schema(
            f"{small_dir}/training_days.parquet"
        ).empty_table(),
        forest_nodes=pq.read_table(f"{small_dir}/forest_nodes.parquet"),
    )


@pytest.mark.parametrize(
    "name",
    [
        "approx_shap_summary",
        "athlete_status",
        "cluster_intervals",
        "fit_forest",
        "ingest_samples",
        "recompute_late_calendar",
        "refine_interval_labels",
        "regression_metrics",
        "staged_file_ledger",
        "stream_rolling_power",
        "structure_vs_load",
        "unseen_athlete_validation",
        "what_if_curves",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert jobs()[name](spark, empty_dir).collect() == []


def test_fit_forest_returns_no_predictions_when_all_targets_are_missing(
    spark, data_folder
):
    training_days = make_training_days(6, target_race_ef=[float("nan")] * 6)
    assert (
        jobs()["fit_forest"](spark, data_folder(training_days=training_days)).collect()
        == []
    )
