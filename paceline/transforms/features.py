"""Daily model features and targets, built from labelled blocks and the training calendar.

Blocks are assigned to their UTC start date. All smoothed features are lagged by one day to
prevent target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from paceline.functions.dates import utc_date
from paceline.functions.names import label_column
from paceline.functions.statistics import pearson
from paceline.operators.daily import Ewma, densify_days, with_ewmas, trim_to_active_span
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import ATHLETE_KEY, DAY_KEY
from paceline.settings import BASE_LABELS, FEATURE_HALFLIVES, RACE_LABELS

SWEPT_HALFLIVES = (3, 7, 14, 28, 42, 84)

_TARGETS = ("target_decoupling", "target_race_ef")
_LABEL_SERIES_KEY = ["athlete_id", "interval_label"]
_CALENDAR_FEATURES = (
    "cross_load_yesterday",
    "avg_temperature",
    "start_hour",
    "ctl",
    "atl",
    "form",
)


def dated_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks without a start time and add the UTC `date`."""
    return blocks.where(col("start_time").isNotNull()).withColumn(
        "date", utc_date("start_time")
    )


def target_aggregates() -> list[Column]:
    """Return aggregate expressions for both daily targets and their qualifying block counts."""
    label = col("interval_label")
    is_base = label.isin(*BASE_LABELS)
    is_race = label.isin(*RACE_LABELS)
    return [
        count_if(is_base).alias("base_blocks"),
        count_if(is_race).alias("race_blocks"),
        avg(when(is_base, col("decoupling"))).alias("target_decoupling"),
        avg(when(is_race, col("ef"))).alias("target_race_ef"),
    ]


def targets_by_day(blocks: DataFrame) -> DataFrame:
    """Compute daily mean decoupling of long steady blocks and mean efficiency at race pace.

    Days without a qualifying block are omitted.
    """
    target_blocks = blocks.where(col("interval_label").isin(*BASE_LABELS, *RACE_LABELS))
    return dated_blocks(target_blocks).groupBy(*DAY_KEY).agg(*target_aggregates())


def _label_seconds(labels: Sequence[str]) -> list[Column]:
    """Return one total-seconds aggregate per label, which is null if the label is absent."""
    label = col("interval_label")
    duration = col("duration")
    return [
        F.sum(when(label == name, duration)).alias(label_column(name))
        for name in labels
    ]


def pivot_label_seconds(blocks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Pivot seconds into one column per label for each day with blocks; absent labels are 0."""
    return dated_blocks(blocks).groupBy(*DAY_KEY).agg(*_label_seconds(labels)).fillna(0)


def _aggregate_blocks_by_day(blocks: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Aggregate daily label seconds and targets in one pass, adding each athlete's date range."""
    days = (
        dated_blocks(blocks)
        .groupBy(*DAY_KEY)
        .agg(*_label_seconds(labels), *target_aggregates())
    )
    return trim_to_active_span(
        repartition_across_cores(days, *ATHLETE_KEY), ATHLETE_KEY
    )


def smoothed_label_seconds(
    blocks: DataFrame, halflives: Sequence[int] = FEATURE_HALFLIVES
) -> DataFrame:
    """Compute lagged EWMAs of daily seconds per label.

    Returns one row per athlete, label they have used and day in their active date range.
    """
    ewmas = [Ewma(f"ewma_{halflife}d", "seconds", halflife) for halflife in halflives]
    days = (
        dated_blocks(blocks)
        .groupBy(*DAY_KEY, "interval_label")
        .agg(F.sum("duration").alias("seconds"))
    )
    days = with_ewmas(
        trim_to_active_span(repartition_across_cores(days, *ATHLETE_KEY), ATHLETE_KEY),
        _LABEL_SERIES_KEY,
        ewmas,
    )
    return densify_days(days, _LABEL_SERIES_KEY, ["seconds"], ewmas).select(
        *DAY_KEY, "interval_label", "seconds", *(ewma.name for ewma in ewmas)
    )


def calendar_features(calendar: DataFrame) -> DataFrame:
    """Select calendar features and add lagged EWMAs of the previous day's cross-training load."""
    ewmas = [
        Ewma(f"cross_{h}d_ewma", "cross_load_yesterday", h) for h in FEATURE_HALFLIVES
    ]
    return with_ewmas(
        trim_to_active_span(calendar, ATHLETE_KEY), ATHLETE_KEY, ewmas
    ).select(*DAY_KEY, *_CALENDAR_FEATURES, *(ewma.name for ewma in ewmas))


def assemble_features(
    calendar: DataFrame, blocks: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Build the feature table: one row per calendar day with load, label and target columns.

    Label columns are 0 before the athlete's first day with a block and after their last. Targets
    are null on days without a qualifying block.
    """
    label_cols = [label_column(label) for label in labels]
    ewmas, label_features = [], []
    for label_col in label_cols:
        label_ewmas = [
            Ewma(f"{label_col}_{h}d_ewma", label_col, h) for h in FEATURE_HALFLIVES
        ]
        ewmas += label_ewmas
        label_features += [label_col, *(ewma.name for ewma in label_ewmas)]

    days = with_ewmas(_aggregate_blocks_by_day(blocks, labels), ATHLETE_KEY, ewmas)
    days = densify_days(
        days.withColumn("block_date", col("date")), ATHLETE_KEY, label_cols, ewmas
    )
    # Compute targets before the join so filters on them can be pushed below the wide shuffle.
    has_blocks = col("date") == col("block_date")
    days = days.withColumns(
        {target: when(has_blocks, col(target)) for target in _TARGETS}
    )
    load_features = calendar_features(calendar)
    return load_features.join(days, DAY_KEY, "left").selectExpr(
        *load_features.columns,
        *(f"coalesce(double(`{name}`), 0) AS `{name}`" for name in label_features),
        *_TARGETS,
    )


def correlate_halflives(
    blocks: DataFrame, labels: Sequence[str], halflives: Sequence[int] = SWEPT_HALFLIVES
) -> DataFrame:
    """Correlate the lagged EWMA with race efficiency for each observed label and half-life.

    EWMAs are computed only on days that have a target or the label; the series is not densified.
    """
    target = col("target_race_ef")
    seconds = col("seconds")
    seconds_by_label = map_from_arrays(
        lit(list(labels)), array(*map(label_column, labels))
    )
    unpivoted = explode(seconds_by_label).alias("interval_label", "seconds")
    series = (
        _aggregate_blocks_by_day(blocks, labels)
        .select(*DAY_KEY, "first_day", "last_day", target, unpivoted)
        .where(seconds.isNotNull() | target.isNotNull())
    )
    ewmas = [Ewma(f"ewma_{halflife}d", "seconds", halflife) for halflife in halflives]
    correlations = [
        struct(
            lit(ewma.halflife).alias("halflife"),
            count(target).alias("n_days"),
            pearson(col(ewma.name), target).alias("pearson_r"),
        )
        for ewma in ewmas
    ]
    return (
        with_ewmas(series, _LABEL_SERIES_KEY, ewmas)
        .groupBy("interval_label")
        .agg(count(seconds).alias("uses"), array(*correlations).alias("correlations"))
        .where(col("uses") > 0)
        .select("interval_label", inline("correlations"))
    )
