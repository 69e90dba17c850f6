"""Compute mean maximal power and estimate functional threshold power (FTP)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lag, lit, struct, unix_date, when

from paceline.operators.rolling import trailing_total
from paceline.operators.sequences import Sequences
from paceline.operators.versions import top_n_per_key
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, DAY_KEY
from paceline.transforms.scoring import power_rides

CURVE_SECONDS = (5, 30, 60, 300, 1200, 3600)

# FTP is estimated as 95% of the best 20-minute mean power in the last six weeks.
_FTP_TEST_SECONDS = 1200
_FTP_TEST_FRACTION = 0.95
_FTP_TEST_VALID_DAYS = 42


def _effort_joules(rides: Sequences, seconds: int) -> Column:
    """Return the work done over the trailing `seconds` samples, or null for a partial window."""
    is_complete = col("position") >= seconds - 1
    return when(is_complete, trailing_total(F.sum("power"), rides.window, seconds))


def best_efforts(
    samples: DataFrame, routed: DataFrame, durations: Sequence[int] = CURVE_SECONDS
) -> DataFrame:
    """Return each athlete's highest mean power per duration, and where that effort starts."""
    rides = power_rides(samples, routed, reach_back=max(durations) - 1)
    effort_columns = {}
    for seconds in durations:
        effort_columns[f"joules_{seconds}"] = _effort_joules(rides, seconds)
        effort_columns[f"from_{seconds}"] = lag("seq", seconds - 1).over(rides.window)

    def get_best_effort(seconds: int) -> Column:
        joules = col(f"joules_{seconds}")
        effort = struct(
            (-joules).alias("shortfall"),
            col(f"from_{seconds}").alias("first_seq"),
            lit(seconds).alias("seconds"),
        )
        return F.min(when(joules.isNotNull(), effort))

    per_ride = (
        rides.with_columns(effort_columns)
        .result()
        .groupBy(*rides.partition)
        .agg(array(*map(get_best_effort, durations)).alias("efforts"))
        .select(*ACTIVITY_KEY, inline("efforts"))
        .where(col("seconds").isNotNull())
    )
    sort_columns = ["shortfall", "activity_id", "first_seq"]
    return top_n_per_key(per_ride, ["athlete_id", "seconds"], sort_columns, 1).select(
        "athlete_id",
        "seconds",
        ((0 - col("shortfall")) / col("seconds")).alias("best_power"),
        "activity_id",
        "first_seq",
    )


def threshold_estimates(samples: DataFrame, routed: DataFrame) -> DataFrame:
    """Return estimated and recorded FTP for each dated ride of at least 20 minutes."""
    dated = routed.where(col("date").isNotNull())
    rides = power_rides(samples, dated, reach_back=_FTP_TEST_SECONDS - 1)
    per_ride = materialize(
        rides.with_columns({"joules": _effort_joules(rides, _FTP_TEST_SECONDS)})
        .result()
        .where(col("joules").isNotNull())
        .groupBy(*ACTIVITY_KEY, "date", "ftp")
        .agg((F.max("joules") / _FTP_TEST_SECONDS).alias("best_20min"))
    )
    lookback = (
        Window.partitionBy("athlete_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - _FTP_TEST_VALID_DAYS, Window.currentRow)
    )
    estimates = (
        per_ride.groupBy(*DAY_KEY)
        .agg(F.max("best_20min").alias("best_of_day"))
        .select(
            *DAY_KEY,
            (F.max("best_of_day").over(lookback) * _FTP_TEST_FRACTION).alias(
                "estimated_ftp"
            ),
        )
    )
    return per_ride.join(estimates, DAY_KEY, "left").select(
        *ACTIVITY_KEY,
        "date",
        "best_20min",
        "estimated_ftp",
        col("ftp").alias("recorded_ftp"),
    )
