"""Helpers for collecting, creating and broadcasting small DataFrames, and tuning parallelism."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.runtime.scratch import materialize

BROADCAST_KEYS_SETTING = "spark.paceline.broadcastKeys"

_DEFAULT_BROADCAST_KEYS = 500_000

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def collect_small(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a settings or model parameter table to the driver, raising if over `max_rows`."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"{description} has more than {max_rows:,} rows")
    return table


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(str(estimated_bytes)) <= threshold


def is_broadcastable_by_count(keys_df: DataFrame) -> bool:
    """Return whether a narrow DataFrame of keys is within the broadcast row limit."""
    limit = int(
        keys_df.sparkSession.conf.get(
            BROADCAST_KEYS_SETTING, str(_DEFAULT_BROADCAST_KEYS)
        )
    )
    return keys_df.count() <= limit


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame of keys and add a broadcast hint if it has few enough rows.

    A broadcast join filters the other side without shuffling it. With more rows than
    `spark.paceline.broadcastKeys`, the same join shuffles both sides.
    """
    keys_df = materialize(keys_df)
    return broadcast(keys_df) if is_broadcastable_by_count(keys_df) else keys_df


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit."""
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partitions and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` across all cores before a compute-intensive step.

    Adaptive query execution sizes partitions by bytes and would coalesce the step to a few tasks.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def in_tasks_of(df: DataFrame, rows_per_task: int, *keys: Column | str) -> DataFrame:
    """Like `repartition_across_cores`, but size partitions by row count to bound task duration."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_waves = max(math.ceil(df.count() / (rows_per_task * cores)), 1)
    return df.repartition(num_waves * cores, *keys)
