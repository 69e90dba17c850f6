"""End-to-end tests from synthetic FIT files to models, run as one job and stage by stage."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from paceline import cli
from paceline.plans import stages
from paceline.plans.end_to_end import models_from_files, staged_file_ledger, trace_files
from paceline.plans.forests import fit_forest
from paceline.plans.stored_forest import forest_predictions
from paceline.sources.tables import InputTables
from tests.builders import collect_values
from tests.comparing import assert_same_rows
from tests.fit_files import build_ride_file


def write_rides(output_dir: Path, n_rides: int) -> str:
    """Write FIT files for rides two days apart: 41 minutes of steady endurance, then 5 at threshold."""
    output_dir.mkdir()
    for ride in range(n_rides):
        power = [170] * 1230 + [160 - ride] * 1230 + [240 + 2 * ride] * 300
        (output_dir / f"ride_{ride}.fit").write_bytes(
            build_ride_file(power, 10**9 + 2 * ride * 86_400)
        )
    return str(output_dir)


def test_models_from_files_fits_and_explains_both_models(
    spark, small_dir, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "models_from_files",
            write_rides(tmp_path / "files", 8),
            "--out",
            warehouse.root,
        ]
    )

    assert (
        collect_values(warehouse.table("activities").read(), "etrimp")
        == [2760 * 3 / 60] * 8
    )
    labels = collect_values(
        warehouse.table("intervals").read().where("status = 1"), "interval_label"
    )
    assert labels == ["Threshold"] * 8
    features_df = warehouse.table("features").read()
    assert features_df.dtypes == InputTables(spark, small_dir).training_days.dtypes
    has_target = [
        target is not None
        for target in collect_values(features_df, "target_race_ef", by="date")
    ]
    assert has_target == [True, False] * 7 + [True]
    report_df = warehouse.within("results").table("models_from_files").read()
    assert collect_values(report_df, "model", "status", "n_rows", by="model") == (
        [("decoupling", "fitted", 8)] * 78 + [("efficiency", "fitted", 8)] * 79
    )

    # The output directory also serves as the input directory for the model jobs.
    predictions_df = fit_forest(spark, warehouse.root, warehouse.root)
    assert_same_rows(
        forest_predictions(spark, warehouse.root).select(*predictions_df.columns),
        predictions_df,
    )


def test_ledger_tracks_file_lineage_and_stages_rerun_without_source_files(
    spark, tmp_path, warehouse
):
    input_dir = Path(write_rides(tmp_path / "files", 2))
    (input_dir / "broken.fit").write_bytes(build_ride_file([100])[:-3])
    (input_dir / "run.fit").write_bytes(build_ride_file([], sport=b"Run"))
    ledger_df = staged_file_ledger(spark, str(input_dir), warehouse.root)

    truncated, first_ride, second_ride, run = sorted(
        row[2:] for row in ledger_df.collect()
    )
    day_metrics = pytest.approx((148, 148, 5.882, 1.6))
    assert truncated == ("broken", "truncated", *[None] * 14)
    assert first_ride[:7] == (
        "ride_0",
        "ok",
        date(2021, 9, 8),
        "cycling",
        "power",
        250,
        170,
    )
    assert (first_ride[7:12], first_ride[12:]) == (
        (138, "samples", 2760, 2, 300),
        day_metrics,
    )
    assert (run[3:12], run[12:]) == (
        ("other", "heart_rate", 250, 170, 10, "default", 0, 0, 0),
        day_metrics,
    )
    decay = 2 ** (-1 / 42)
    assert second_ride[12:14] == pytest.approx(
        (138, 148 * decay**2 + 138 * (1 - decay))
    )

    sample_dirs = warehouse.table("samples").folders()
    for stage in stages.STAGES[2:]:
        stage(spark, str(tmp_path / "no files here"), warehouse.root)
    assert warehouse.table("samples").folders() == sample_dirs
    assert_same_rows(trace_files(warehouse), ledger_df)
    for table in ("calendar", "features"):
        (table_dir,) = warehouse.table(table).folders()
        assert pd.read_parquet(table_dir).date.is_monotonic_increasing


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.jobs())
    assert "Cut power rides into work and rest blocks" in help_text


def test_stage_requires_output_directory(capsys):
    with pytest.raises(SystemExit):
        cli.main(["stage_clean", "data"])
    assert "needs --out" in capsys.readouterr().err
