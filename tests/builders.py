"""Builders for small test tables. All athletes, rides and readings are synthetic."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline import schemas, settings

START = datetime(2024, 7, 1, 8, tzinfo=UTC)

SCHEMAS = {
    "activity_files": schemas.ACTIVITY_FILES,
    "file_messages": schemas.FILE_MESSAGES,
    "activities_raw": schemas.UPLOADS,
    "samples": schemas.SAMPLES,
    "ride_blocks": schemas.RIDE_BLOCKS,
    "forest_nodes": schemas.FOREST_NODES,
    "interval_rules": schemas.INTERVAL_RULES,
    "activity_types": schemas.ACTIVITY_TYPES,
    "month_temperatures": schemas.MONTH_TEMPERATURES,
}


def build_arrow_table(name: str, rows: Sequence[dict] | pa.Table) -> pa.Table:
    """Convert rows to an Arrow table with the named table's schema; missing values are null."""
    if isinstance(rows, pa.Table):
        return rows
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def default_setting_tables() -> dict[str, list[dict]]:
    sports = settings.DEFAULT_SPORTS
    return {
        "interval_rules": [
            {"priority": rule.priority, "interval_label": rule.label}
            | {f"{name}_min": low for name, (low, _) in rule.ranges.items()}
            | {f"{name}_max": high for name, (_, high) in rule.ranges.items()}
            for rule in settings.DEFAULT_RULES
        ],
        "activity_types": [
            {
                "activity_type": name,
                "activity_cat": "cycling" if name in sports.cycling else "other",
                "outdoor": name in sports.outdoor,
                "indoor": name in sports.indoor,
            }
            for name in sorted(set().union(*sports))
        ],
        "month_temperatures": [
            {"month_no": month, "temperature": temperature}
            for month, temperature in enumerate(
                settings.DEFAULT_MONTH_TEMPERATURES, start=1
            )
        ],
    }


def write_tables(data_dir: Path, **tables: Sequence[dict] | pa.Table) -> str:
    for name, rows in (default_setting_tables() | tables).items():
        pq.write_table(build_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_arrival_files(data_dir: str, table: str, *batches: list[dict]) -> None:
    """Append one Parquet file per batch to the table's directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            build_arrow_table(table, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


def make_upload(
    upload_id: int, activity_id: str | None = None, day: float | None = 0, **overrides
) -> dict:
    """Build an upload row, by default a ride with power by athlete 1, `day` days after `START`."""
    activity_id = activity_id or f"ride_{upload_id:02d}"
    return {
        "upload_id": upload_id,
        "athlete_id": 1,
        "activity_id": activity_id,
        "source_file": f"{activity_id}.fit",
        "uploaded_at": START,
        "start_time": None if day is None else START + timedelta(days=day),
        "unknown_110": "Road Bike",
        "avg_power": 200,
    } | overrides


def make_recording(activity_id: str, power: Sequence, **columns) -> list[dict]:
    """Build one sample per power value at 1 Hz. Other columns take a scalar or per-sample list."""
    columns = {
        "athlete_id": 1,
        "activity_id": activity_id,
        "source_file": f"{activity_id}.fit",
        "seq": list(range(len(power))),
        "ts": [START + timedelta(seconds=second) for second in range(len(power))],
        "power": list(power),
        "heart_rate": 140,
        "cadence": 90,
        "has_hr": True,
    } | columns
    return [
        {name: v[index] if isinstance(v, list) else v for name, v in columns.items()}
        for index in range(len(power))
    ]


def block(
    interval_id: int, avg_power: float | None, duration: int, day: int = 0, **overrides
) -> dict:
    """Build a work block row for athlete 1. FTP is 100, so watts equal percent of FTP."""
    return {
        "athlete_id": 1,
        "activity_id": f"ride_{day}",
        "interval_id": interval_id,
        "status": 1,
        "start_time": START + timedelta(days=day),
        "duration": duration,
        "rest": 0,
        "cadence": 90,
        "avg_hr": 100,
        "avg_power": avg_power,
        "np_power": avg_power,
        "ftp": 100,
    } | overrides


def make_training_days(count: int, athletes: int = 4, **columns: Sequence) -> pa.Table:
    """Build daily rows with targets based on `ctl` and `tempo_7d_ewma`, and some NaN/-inf features."""
    rng = np.random.default_rng(7)
    fitness = rng.uniform(20, 90, count)
    tempo = rng.uniform(0, 600, count)
    temperature = rng.integers(-5, 30, count).astype(float)
    temperature[3::17], temperature[5::41] = np.nan, -np.inf
    signal = fitness / 100 + (tempo > 300) / 5 + rng.normal(0, 0.02, count)
    return pa.table(
        {
            "athlete_id": 10 * (np.arange(count) % athletes),
            "date": pa.array(
                [date(2024, 1, 1) + timedelta(n) for n in range(count)], pa.date32()
            ),
            "ctl": fitness,
            "atl": rng.uniform(10, 120, count),
            "form": rng.normal(size=count),
            "avg_temperature": temperature,
            "start_hour": pa.array(rng.integers(5, 20, count), pa.int32()),
            "tempo_7d_ewma": tempo,
            "sprint_7d_ewma": np.zeros(count),
            "target_decoupling": 9 - 6 * signal,
            "target_race_ef": 1 + signal,
        }
        | columns
    )


def collect_values(
    df: DataFrame, *columns: str, by: str | Sequence[str] = "activity_id"
) -> list:
    """Collect one column as a list, or several as a list of tuples, sorted on `by`."""
    sort_keys = [by] if isinstance(by, str) else by
    table = df.toArrow().sort_by([(key, "ascending") for key in sort_keys])
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values, strict=True))
