"""Six-stage pipeline from device files to features, using one shared output directory.

Only the first stage reads the device files. Later stages read settings from `data_dir` and upstream
tables from `out_dir`, so after a change (to the rules, for example) the pipeline can be rerun from
the first affected stage.
"""

from pyspark.sql import DataFrame, SparkSession

from paceline.plans.activities import store_scores
from paceline.plans.inputs import Inputs
from paceline.plans.intervals import build_labelled_intervals
from paceline.sources.store import Warehouse
from paceline.sources.tables import summaries_as_uploads
from paceline.transforms import activities, calendar, features, files


def stage_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage 1: decode every file once and write `summaries`, `samples` and `rejected_files`."""
    decoded = files.decode_files(Inputs(spark, data_dir).activity_files)
    accepted = files.accepted_files(decoded)
    outputs = Warehouse(spark, out_dir).replace_all(
        summaries=files.file_summaries(accepted),
        samples=files.file_samples(accepted),
        rejected_files=files.rejected_files(decoded),
    )
    return outputs["summaries"]


def stage_clean(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage 2: clean the stored summaries and write `clean_activities`."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    uploads = summaries_as_uploads(warehouse.table("summaries").read())
    cleaned = activities.fill_thresholds(inputs.loads_of(uploads))
    columns = (*activities.CLEAN_COLUMNS, "stored_load")
    return warehouse.replace("clean_activities", cleaned.select(*columns))


def stage_score(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage 3: route and score the cleaned activities, then write `activities`."""
    warehouse = Warehouse(spark, out_dir)
    cleaned = warehouse.table("clean_activities").read()
    routed_activities = activities.with_default_thresholds(
        activities.assign_routes(cleaned)
    )
    return store_scores(warehouse, warehouse.table("samples").read(), routed_activities)


def stage_detect(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage 4: segment the scored power rides into labelled `intervals`."""
    warehouse = Warehouse(spark, out_dir)
    samples, scored = (
        warehouse.table(name).read() for name in ("samples", "activities")
    )
    blocks = build_labelled_intervals(samples, scored, Inputs(spark, data_dir).rules)
    return warehouse.replace("intervals", blocks)


def stage_calendar(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage 5: build the `calendar` from the scored activities."""
    warehouse = Warehouse(spark, out_dir)
    days = calendar.build_calendar(warehouse.table("activities").read())
    return warehouse.replace("calendar", calendar.sort_by_athlete_and_date(days))


def stage_features(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Stage 6: build the daily `features` from the calendar and the intervals."""
    warehouse = Warehouse(spark, out_dir)
    daily_load, blocks = (
        warehouse.table(name).read() for name in ("calendar", "intervals")
    )
    days = features.assemble_features(
        daily_load, blocks, Inputs(spark, data_dir).labels
    )
    return warehouse.replace("features", calendar.sort_by_athlete_and_date(days))


STAGES = (
    stage_ingest,
    stage_clean,
    stage_score,
    stage_detect,
    stage_calendar,
    stage_features,
)
