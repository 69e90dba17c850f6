"""Test interval segmentation, metrics and classification against hand-computed cases."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from paceline.plans import intervals, recordings
from paceline.plans.inputs import Inputs
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY
from paceline.transforms.segmentation import find_blocks
from tests.builders import block, collect_values, make_recording, make_upload


def test_work_flags_use_centred_moving_average(spark, data_folder):
    samples = make_recording("ride_01", [0] * 3 + [500] * 3 + [0] * 3)
    flags = intervals.flag_work(
        spark, data_folder(activities_raw=[make_upload(1)], samples=samples)
    )
    means = [0, 125, 200, 300, 300, 300, 200, 125, 0]
    assert collect_values(flags, "smooth_power", "is_work", by="seq") == [
        (m, m >= 200) for m in means
    ]


def test_bridges_coasts_up_to_15_seconds_including_at_ride_boundaries(
    spark, data_folder
):
    # At 390 W and 10 W, smoothing does not change any work flags.
    runs = [(10, 10), (390, 20), (10, 15), (390, 20), (10, 16), (390, 5)]
    samples = [
        *make_recording(
            "ride_01", [watts for watts, seconds in runs for _ in range(seconds)]
        ),
        *make_recording("ride_02", [10] * 15),
        *make_recording("ride_03", [10] * 16),
    ]
    folder = data_folder(
        activities_raw=[make_upload(1), make_upload(2), make_upload(3)], samples=samples
    )
    blocks = intervals.segment_blocks(spark, folder)
    assert collect_values(
        blocks, "status", "duration", "rest", "bridged", by=BLOCK_KEY
    ) == [
        (1, 65, 16, 25),
        (0, 16, 5, 0),
        (1, 5, 0, 0),
        (1, 15, 0, 15),
        (0, 16, 0, 0),
    ]


def test_normalized_power_includes_partial_windows_given_at_least_30_samples(
    spark, data_folder
):
    rides = [[300] + [0] * 28, [300] + [0] * 29, [100] * 30 + [300] * 30, [None] * 40]
    samples = [
        sample
        for n, power in enumerate(rides)
        for sample in make_recording(str(n), power)
    ]
    result = recordings.normalized_power(spark, data_folder(samples=samples))
    assert collect_values(result, "np_power") == approx(
        [10.345, 130.746, 190.884, None], abs=5e-4
    )


def test_decoupling_is_zero_when_not_measurable(spark, data_folder):
    drifting_hr = [140] * 30 + [154] * 30
    samples = [
        *make_recording("a_drifts", [200] * 60, heart_rate=drifting_hr),
        *make_recording("b_too_short", [200] * 59, heart_rate=drifting_hr),
        *make_recording(
            "c_no_pulse_later", [200] * 60, heart_rate=[140] * 30 + [0] * 30
        ),
        *make_recording("d_idle_at_first", [0] * 30 + [200] * 30),
        *make_recording("e_meter_dies", [200] * 30 + [None] * 30),
    ]
    result = recordings.aerobic_decoupling(spark, data_folder(samples=samples))
    assert collect_values(result, "decoupling") == approx([100 / 11, 0, 0, 0, None])


def test_classification_uses_first_matching_rule_or_fallback_label(spark, data_folder):
    cases = [
        (120, 30, 20, 90, "Tabata_Micro"),
        (130, 30, 60, 90, "Anaerobic_Capacity"),
        (130, 30, 42, 90, "Anaerobic_Surge"),
        (100, 300, 60, 65, "Strength_Low_Cadence"),
        (100, 300, 0, 65, "Threshold"),
        (65, 2400, 0, 85, "Z2_Decoupling_Block"),
        (65, 2399, 0, 85, "Z2_Endurance"),
        (100, 300, 60, None, "Threshold/SS (Unclassified)"),
        (120, 30, 20, None, "VO2 Max (Unclassified)"),
        (120.001, 30, 20, None, "Anaerobic (Unclassified)"),
        (105.5, 4000, 0, 90, "Z1/Coast (Unclassified)"),
        (None, 30, 20, 90, "Z1/Coast (Unclassified)"),
    ]
    blocks = [
        block(interval_id, watts, seconds, rest=rest, cadence=cadence)
        for interval_id, (watts, seconds, rest, cadence, _) in enumerate(cases)
    ]
    labelled = intervals.classify_intervals(spark, data_folder(ride_blocks=blocks))
    assert collect_values(labelled, "interval_label", by="interval_id") == [
        case[-1] for case in cases
    ]


def test_unsegmentable_rides_are_quarantined(spark, data_folder, warehouse):
    uploads = [make_upload(1), make_upload(2), make_upload(3, unknown_110="Run")]
    folder = data_folder(
        activities_raw=uploads, samples=make_recording("ride_01", [None] * 5)
    )
    intervals_df = intervals.detect_intervals(spark, folder, warehouse.root)
    assert (
        intervals_df.isEmpty()
        and "interval_label" in warehouse.table("intervals").read().columns
    )
    unsegmented_df = warehouse.table("unsegmented_rides").read()
    assert collect_values(unsegmented_df, "reason") == ["no_power", "no_samples"]


def test_reprocessing_ride_replaces_all_its_stored_blocks(spark, data_folder):
    folder = data_folder(
        ride_blocks=[block(1, 100, 60), block(2, 50, 60), block(1, 100, 60, day=1)],
        activities_raw=[make_upload(1, "ride_0"), make_upload(2, "ride_1")],
        samples=make_recording("ride_0", [250] * 200)
        + make_recording("ride_1", [None] * 9),
    )
    history = intervals.replace_ride_blocks(spark, folder)
    assert collect_values(history, "duration", "origin") == [
        (200, "detected"),
        (60, "stored"),
    ]


def test_compaction_writes_each_activity_to_one_sorted_file(
    spark, medium_dir, warehouse
):
    manifest = recordings.compact_samples(spark, medium_dir, warehouse.root)
    (folder,) = warehouse.table("compact_samples").folders()
    activities_per_file = []
    for path in Path(folder).glob("*.parquet"):
        keys = pq.read_table(path, columns=["athlete_id", "activity_id", "seq"])
        assert keys.equals(
            keys.sort_by([(name, "ascending") for name in keys.column_names])
        )
        activities_per_file.append(keys.group_by(ACTIVITY_KEY).aggregate([]).num_rows)
    assert min(activities_per_file) > 1
    assert sum(activities_per_file) == manifest.count()


@pytest.mark.parametrize("max_coast", [0, 40])
def test_blocks_alternate_and_cover_each_ride_regardless_of_max_coast(
    spark, small_dir, max_coast
):
    inputs = Inputs(spark, small_dir)
    blocks_df = find_blocks(
        inputs.samples, inputs.routed, work_share=0.9, max_coast=max_coast
    )
    blocks = blocks_df.toPandas().sort_values(BLOCK_KEY)
    samples = inputs.samples.select(*ACTIVITY_KEY, "seq").toPandas()
    sample_counts = samples.groupby(ACTIVITY_KEY).seq.nunique()
    assert (blocks.duration[blocks.status == 0] > max_coast).all()
    for key, ride in blocks.groupby(ACTIVITY_KEY):
        assert list(ride.interval_id) == list(range(1, len(ride) + 1))
        assert ride.status.diff().ne(0).all()
        assert ride.duration.sum() == sample_counts[key]
        assert list(ride.rest) == [*ride.duration[1:], 0]
