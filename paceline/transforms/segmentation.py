"""Segment power rides into alternating work and rest blocks, and compute per-block metrics.

A rest block is a run of more than `max_coast` seconds below the work threshold; everything between
rest blocks is work. Each sample is classified from the nearest work samples on either side. This
avoids numbering, grouping and rejoining runs, so each ride is shuffled and sorted only once.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from paceline.functions import physiology
from paceline.functions.numbers import round_half_even
from paceline.functions.statistics import varies
from paceline.operators.rolling import with_next_value
from paceline.operators.sequences import (
    Sequences,
    count_before,
    next_non_null,
    previous_non_null,
)
from paceline.schemas import ACTIVITY_KEY, BLOCK_KEY
from paceline.settings import (
    MAX_COAST,
    POWER_WINDOW,
    SMOOTHING_RADIUS,
    WORK_FTP_FRACTION,
)
from paceline.transforms.samples import (
    ROLLING_POWER,
    decoupling_aggregates,
    split_halves,
)
from paceline.transforms.scoring import (
    filled_heart_rate,
    power_rides,
    smoothing_frame,
    with_work_flags,
)

_MEASURE_DIGITS = 3


def _required_overlap(max_coast: int) -> int:
    """Return the number of rows needed on each side to determine a sample's block."""
    return max_coast + 1 + SMOOTHING_RADIUS


def _with_nearest_work(rides: Sequences, flags: Sequence[str]) -> Sequences:
    """Add `<flag>_behind` and `<flag>_ahead`, the bounds of the coast before or around a sample.

    `_behind` is the last flagged position before the sample; `_ahead` is the first at or after it.
    They default to -1 and the ride length, respectively.
    """
    preceding_rows = rides.window.rowsBetween(Window.unboundedPreceding, -1)
    bounds = {}
    for flag in flags:
        pos_sql = f"if(`{flag}` = 1, position, NULL)"
        next_pos = expr(f"lead({pos_sql}) IGNORE NULLS").over(rides.window)
        bounds[f"{flag}_behind"] = coalesce(
            F.max(expr(pos_sql)).over(preceding_rows), lit(-1)
        )
        bounds[f"{flag}_ahead"] = coalesce(expr(pos_sql), next_pos, "length")
    return rides.with_columns(bounds)


def _status_and_start(flag: str, max_coast: int) -> tuple[Column, Column]:
    """Return a sample's status, treating short coasts as work, and whether it starts a block."""
    position = col("position")
    previous_work = col(f"{flag}_behind")
    is_work = col(flag) == 1
    is_long_coast = col(f"{flag}_ahead") - previous_work - 1 > max_coast
    is_start = (position == 0) | (
        is_long_coast & (is_work | (previous_work == position - 1))
    )
    return (is_work | ~is_long_coast).cast("int"), is_start


def _with_blocks(rides: Sequences, work_share: float, max_coast: int) -> Sequences:
    """Add each sample's `status` and `interval_id`, and its block's start and end positions."""
    status, is_start = _status_and_start("is_work", max_coast)
    flagged = _with_nearest_work(
        with_work_flags(rides.with_length(), work_share), ["is_work"]
    )
    classified = flagged.with_columns({"status": status, "starts_block": is_start})

    is_start = col("starts_block")
    boundary = when(is_start, col("position"))
    lookups = {
        "earlier_starts": count_before(is_start),
        "last_start": previous_non_null(boundary),
        "next_start": next_non_null(boundary),
    }
    return classified.scan(lookups).with_columns(
        {
            "interval_id": col("earlier_starts") + is_start.cast("int"),
            "block_start": coalesce(boundary, "last_start"),
            "block_end": coalesce("next_start", "length"),
        }
    )


def _with_rest(blocks: DataFrame) -> DataFrame:
    return with_next_value(
        blocks, ACTIVITY_KEY, "interval_id", "duration", "rest", default=0
    )


def find_blocks(
    samples: DataFrame,
    routed: DataFrame,
    work_share: float = WORK_FTP_FRACTION,
    max_coast: int = MAX_COAST,
) -> DataFrame:
    """Return each block's boundaries and the number of coasting seconds counted as work."""
    rides = power_rides(
        samples, routed, (), _required_overlap(max_coast), _required_overlap(max_coast)
    )
    df = _with_blocks(rides, work_share, max_coast).result()
    return _with_rest(
        df.groupBy(*BLOCK_KEY, "status").agg(
            count("*").alias("duration"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_if(col("status") != col("is_work")).alias("bridged"),
        )
    )


def measure_blocks(
    samples: DataFrame,
    routed: DataFrame,
    work_share: float = WORK_FTP_FRACTION,
    max_coast: int = MAX_COAST,
) -> DataFrame:
    """Return one row per block with its means, normalized power, decoupling and the ride's `ftp`.

    The result has the same columns as the `ride_blocks` table and is labelled the same way.
    """
    overlap = _required_overlap(max_coast)
    channels = ("ts", "heart_rate", "cadence", "has_hr")
    rides = power_rides(samples, routed, channels, overlap + POWER_WINDOW - 1, overlap)
    rides = rides.with_columns({"heart_rate": filled_heart_rate()})
    rides = _with_blocks(ROLLING_POWER.prepare(rides), work_share, max_coast)

    start = col("block_start")
    rolling = ROLLING_POWER.restarted(rides.window, col("starts_block"), start)
    df = split_halves(rides, start, col("block_end"), rolling).result()

    # Averaging a constant imputed value accumulates floating-point error that can affect rounding.
    heart_rate = when(varies(col("heart_rate")), avg("heart_rate"))
    measures = {
        "cadence": avg("cadence"),
        "avg_hr": heart_rate.otherwise(F.min("heart_rate")),
        "avg_power": avg("power"),
        "np_power": physiology.normalized_power(col("power"), col("rolling_power")),
        "decoupling": decoupling_aggregates()["decoupling"],
    }
    blocks = df.groupBy(*BLOCK_KEY, "status", "ftp").agg(
        min_by("ts", when(col("ts").isNotNull(), col("position"))).alias("start_time"),
        count("*").alias("duration"),
        *(
            round_half_even(value, _MEASURE_DIGITS).alias(name)
            for name, value in measures.items()
        ),
    )
    return _with_rest(blocks).select(
        *BLOCK_KEY, "status", "start_time", "duration", "rest", *measures, "ftp"
    )


def sweep_settings(
    samples: DataFrame,
    routed: DataFrame,
    work_percents: Sequence[int] = (70, 80, 90),
    max_gaps: Sequence[int] = (5, 15, 30),
) -> DataFrame:
    """Summarize each athlete's blocks for every combination of work threshold and maximum gap.

    All combinations share a single pass over the samples. Only samples that start a block under
    at least one combination are exploded and aggregated.
    """
    overlap = _required_overlap(max(max_gaps))
    rides = power_rides(samples, routed, (), overlap, overlap).with_length()
    frame = smoothing_frame(rides)
    rides = rides.with_columns(
        {"watts": F.sum("power").over(frame), "readings": count("power").over(frame)}
    )
    # Compare integer products instead of a mean to avoid rounding errors at the threshold.
    flags = {
        f"work_{percent}": expr(
            f"if(watts * 100 >= readings * ftp * {percent:d}, 1, 0)"
        )
        for percent in work_percents
    }
    rides = _with_nearest_work(rides.with_columns(flags), list(flags))

    position = col("position")
    start_flags = []
    end_lookups = {}
    block_structs = []
    for percent, gap in product(work_percents, max_gaps):
        status, is_start = _status_and_start(f"work_{percent}", gap)
        end_column = f"end_{percent}_{gap}"
        block = struct(
            lit(percent).alias("work_percent"),
            lit(gap).alias("max_gap"),
            status.alias("status"),
            when(is_start, coalesce(end_column, "length") - position).alias("duration"),
        )
        start_flags.append(is_start)
        end_lookups[end_column] = next_non_null(when(is_start, position))
        block_structs.append(block)

    block_starts = (
        rides.where(array_contains(array(*start_flags), True))
        .scan(end_lookups)
        .result()
    )
    work_seconds = col("duration") * col("status")
    return (
        block_starts.select("athlete_id", inline(array(*block_structs)))
        .where(col("duration").isNotNull())
        .groupBy("athlete_id", "work_percent", "max_gap")
        .agg(
            count_if(col("status") == 1).alias("work_blocks"),
            count_if(col("status") == 0).alias("rest_blocks"),
            F.sum(work_seconds).alias("work_seconds"),
            F.max(work_seconds).alias("longest_work"),
        )
    )
