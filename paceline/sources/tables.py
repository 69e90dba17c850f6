"""Input tables in a data directory, each stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paceline import schemas, settings
from paceline.runtime import filesystem
from paceline.runtime.sizing import collect_small
from paceline.settings import IntervalRule, Sports
from paceline.sources.file_tree import read_file_tree
from paceline.sources.folders import conform_to_schema
from paceline.sources.store import Warehouse

_MAX_SETTING_ROWS = 1_000

# Inputs that can fall back to an upstream job's output, as (table name, subdirectory).
_WAREHOUSE_LOCATIONS = {
    "samples": ("samples", ""),
    "training_days": ("features", ""),
    "forest_nodes": ("efficiency_forest", "/nodes"),
}


def summaries_as_uploads(summaries_df: DataFrame) -> DataFrame:
    """Convert file summaries to uploads, with `file_id` as `upload_id` and a null `stored_load`."""
    return conform_to_schema(
        summaries_df.withColumnRenamed("file_id", "upload_id"), schemas.UPLOADS
    )


class InputTables:
    """Reads the tables in a data directory using their declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    def path(self, name: str) -> str:
        """Return the table's path, falling back to an upstream job's output if it is missing."""
        path = f"{self.folder}/{name}.parquet"
        if name in _WAREHOUSE_LOCATIONS and not filesystem.exists(self.spark, path):
            table_name, subdir = _WAREHOUSE_LOCATIONS[name]
            commit_dirs = Warehouse(self.spark, self.folder).table(table_name).folders()
            if len(commit_dirs) == 1:
                return commit_dirs[0] + subdir
        return path

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the data directory."""
        return filesystem.exists(self.spark, self.path(name))

    def stored_instead(self, name: str, fallback_name: str) -> DataFrame | None:
        """Read upstream table `fallback_name` if it exists and `name` doesn't, else return None."""
        table = Warehouse(self.spark, self.folder).table(fallback_name)
        return table.read() if not self.has(name) and table.folders() else None

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def _settings(self, name: str, schema: str) -> list[dict] | None:
        if not self.has(name):
            return None
        return collect_small(
            self._read(name, schema), _MAX_SETTING_ROWS, name
        ).to_pylist()

    @cached_property
    def activity_files(self) -> DataFrame:
        """Device files with binary content, read from the directory if the table is missing."""
        if not self.has("activity_files"):
            return read_file_tree(self.spark, self.folder)
        return self._read("activity_files", schemas.ACTIVITY_FILES)

    @cached_property
    def file_messages(self) -> DataFrame:
        """Messages from pre-decoded files. May contain duplicates."""
        return self._read("file_messages", schemas.FILE_MESSAGES)

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded activity summaries. The highest `upload_id` is an activity's current version."""
        if (
            summaries_df := self.stored_instead("activities_raw", "summaries")
        ) is not None:
            return summaries_as_uploads(summaries_df)
        return self._read("activities_raw", schemas.UPLOADS)

    @cached_property
    def samples(self) -> DataFrame:
        """Sensor readings, about one per second. May contain duplicates."""
        return self._read("samples", schemas.SAMPLES)

    @cached_property
    def ride_blocks(self) -> DataFrame:
        """Unlabelled blocks and their metrics from earlier seasons. May contain duplicates."""
        return self._read("ride_blocks", schemas.RIDE_BLOCKS)

    @cached_property
    def training_days(self) -> DataFrame:
        """Daily features and targets. The schema depends on the rules used to build the table."""
        return self.spark.read.parquet(self.path("training_days"))

    @cached_property
    def forest_nodes(self) -> DataFrame:
        """The nodes of a saved regression forest."""
        return self._read("forest_nodes", schemas.FOREST_NODES)

    @cached_property
    def rules(self) -> tuple[IntervalRule, ...]:
        """The configured interval rules sorted by priority, or the defaults."""
        rows = self._settings("interval_rules", schemas.INTERVAL_RULES)
        if rows is None:
            return settings.DEFAULT_RULES
        return tuple(
            IntervalRule(
                row["priority"],
                row["interval_label"],
                *(
                    (row[f"{name}_min"], row[f"{name}_max"])
                    for name in settings.RULE_MEASURES
                ),
            )
            for row in sorted(rows, key=lambda row: row["priority"])
        )

    @cached_property
    def sports(self) -> Sports:
        """The configured activity types, or the defaults."""
        types = self._settings("activity_types", schemas.ACTIVITY_TYPES)
        if types is None:
            return settings.DEFAULT_SPORTS
        return Sports(
            cycling=tuple(
                t["activity_type"] for t in types if t["activity_cat"] == "cycling"
            ),
            outdoor=tuple(t["activity_type"] for t in types if t["outdoor"]),
            indoor=tuple(t["activity_type"] for t in types if t["indoor"]),
        )

    @cached_property
    def month_temperatures(self) -> tuple[int | None, ...]:
        """The configured outdoor temperatures from January to December, or the defaults."""
        rows = self._settings("month_temperatures", schemas.MONTH_TEMPERATURES)
        if rows is None:
            return settings.DEFAULT_MONTH_TEMPERATURES
        temperature_by_month = {row["month_no"]: row["temperature"] for row in rows}
        return tuple(temperature_by_month.get(month) for month in range(1, 13))
