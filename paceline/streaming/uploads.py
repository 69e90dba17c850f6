"""Streaming aggregations of uploaded summaries, where an edit retracts the earlier upload."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paceline.operators.joins import salted_semi_join
from paceline.operators.versions import filter_newer_versions
from paceline.plans.inputs import Inputs
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, ATHLETE_KEY, DAY_KEY
from paceline.sources.store import StoredTable, Warehouse
from paceline.streaming.runner import as_stream, run_available_now, foreach_batch_writer
from paceline.transforms import calendar

_LOAD_COLUMNS = (
    "upload_id",
    "start_time",
    "date",
    "activity_cat",
    "avg_temperature",
    "etrimp",
)


def _maintain_summary(
    loads: DataFrame,
    warehouse: Warehouse,
    summary: StoredTable,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that upserts activity loads and recomputes `summary` for affected keys.

    An edit affects both the activity's old summary key and its new one.
    """
    loads = loads.select(*ACTIVITY_KEY, *_LOAD_COLUMNS)
    loads_table = warehouse.table(
        "activity_loads", ACTIVITY_KEY, loads.schema.toNullable()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        previous = loads_table.read(before_batch=batch_id)
        upserted = loads_table.merge(
            filter_newer_versions(batch, previous, ACTIVITY_KEY, "upload_id"), batch_id
        )
        retracted = previous.join(upserted, ACTIVITY_KEY, "left_semi")
        changes = upserted.unionByName(retracted)
        affected_keys = materialize(changes.select(*summary.keys).dropna().distinct())
        affected_loads = salted_semi_join(
            loads_table.read(), affected_keys, summary.keys, salt_by="upload_id"
        )
        summary.merge(summarize(affected_loads), batch_id, affected_keys)

    return foreach_batch_writer(loads, warehouse, process_batch)


def _load_stream(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.loads_of(
        as_stream(inputs.uploads, inputs.path("activities_raw"), warehouse)
    )


def maintain_daily_load(loads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that upserts `daily_load` and deletes days with no remaining activities."""
    table = warehouse.table("daily_load", DAY_KEY)
    return _maintain_summary(loads, warehouse, table, calendar.loaded_days)


def stream_daily_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily and cross-training load, handling late and edited uploads.

    Returns one row per athlete and day with load, matching `daily_load` for the same uploads.
    """
    warehouse = Warehouse(spark, out_dir).within("live_load")
    run_available_now(
        maintain_daily_load(_load_stream(spark, data_dir, warehouse), warehouse)
    )
    return warehouse.table("daily_load", DAY_KEY).read()


def maintain_fitness_state(loads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that upserts `fitness_state` for only the athletes each batch affects."""
    table = warehouse.table("fitness_state", ATHLETE_KEY)
    return _maintain_summary(loads, warehouse, table, calendar.fitness_state)


def stream_fitness_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each athlete's fitness, fatigue and form as uploads arrive.

    Returns one row per athlete, as of their last day with load.
    """
    warehouse = Warehouse(spark, out_dir).within("live_fitness")
    run_available_now(
        maintain_fitness_state(_load_stream(spark, data_dir, warehouse), warehouse)
    )
    return warehouse.table("fitness_state", ATHLETE_KEY).read().drop("peak_fitness")
