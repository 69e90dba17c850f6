"""Effort-level reports: repeated sets, top efforts and efficiency percentiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    max_by,
    min_by,
    try_divide,
    when,
)

from paceline.functions.physiology import percent_drop
from paceline.operators.ranks import (
    NUM_QUANTILE_BINS,
    quantile_bin_edges,
    quantile_bin_index,
)
from paceline.operators.sequences import Sequences, previous_non_null
from paceline.operators.versions import top_n_per_key
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY


def work_blocks(blocks: DataFrame) -> DataFrame:
    """Return work blocks, excluding rest blocks."""
    return blocks.where(col("status") == 1)


def find_repeated_efforts(blocks: DataFrame) -> DataFrame:
    """Return one row per run of two or more consecutive work blocks with the same label."""
    interval_id = col("interval_id")
    label = col("interval_label")
    efforts = work_blocks(blocks).select(
        *BLOCK_KEY, label, "duration", "rest", "avg_power"
    )
    rides = Sequences.of(efforts, ACTIVITY_KEY, "interval_id", reach_back=1)

    run_start = when(~label.eqNullSafe(lag(label).over(rides.window)), interval_id)
    rides = rides.with_columns({"opening": run_start}).scan(
        {"opened": previous_non_null(col("opening"))}
    )
    rest_seconds = F.sum("rest") - max_by("rest", interval_id)
    fade = percent_drop(
        min_by("avg_power", interval_id), max_by("avg_power", interval_id)
    )
    return (
        rides.result()
        .groupBy(
            *ACTIVITY_KEY,
            coalesce("opening", "opened").alias("first_interval_id"),
            label
        )
        .agg(
            count("*").alias("repeats"),
            F.sum("duration").alias("work_seconds"),
            try_divide(rest_seconds, count("*") - 1).alias("mean_rest"),
            avg("avg_power").alias("mean_power"),
            fade.alias("fade_percent"),
        )
        .where(col("repeats") >= 2)
    )


def top_efforts_by_power(blocks: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` work blocks by mean power for each athlete and label."""
    group_keys = ["athlete_id", "interval_label"]
    order_by = [desc("avg_power"), desc("duration"), "activity_id", "interval_id"]
    efforts = work_blocks(blocks).where(col("avg_power").isNotNull())
    return top_n_per_key(efforts, group_keys, order_by, n).select(
        *group_keys,
        "place",
        "activity_id",
        "interval_id",
        "start_time",
        "duration",
        "avg_power"
    )


def compute_effort_percentiles(blocks: DataFrame) -> DataFrame:
    """Compute each work block's approximate efficiency percentile (0 to 1) within its label.

    A binary search over the label's quantiles avoids sorting all of its efforts and is accurate
    to within half a percentage point.
    """
    efforts = materialize(
        work_blocks(blocks).select(*BLOCK_KEY, "interval_label", "ef").dropna()
    )
    quantiles = efforts.groupBy("interval_label").agg(
        quantile_bin_edges("ef").alias("edges")
    )
    percentile = (quantile_bin_index(col("ef"), col("edges")) + 0.5) / NUM_QUANTILE_BINS
    # Safe to broadcast: there is one row per label, and the rules bound the number of labels.
    return efforts.join(broadcast(quantiles), "interval_label", "left").select(
        *BLOCK_KEY, "interval_label", "ef", percentile.alias("standing")
    )
