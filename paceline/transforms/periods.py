"""Compute weekly and monthly training aggregates and rolling active athlete counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    month,
    try_divide,
    unix_date,
    when,
    year,
)

from paceline.functions.dates import month_start, week_start
from paceline.functions.physiology import zone_points
from paceline.schemas import ACTIVITY_KEY, DAY_KEY
from paceline.settings import FALLBACK_LABELS, ZONE_EDGES
from paceline.transforms.features import dated_blocks, target_aggregates
from paceline.transforms.samples import count_samples
from paceline.transforms.scoring import filled_heart_rate

ACTIVE_WINDOW_DAYS = (7, 28, 42)

# HyperLogLog sketches with 2 ** 14 registers estimate distinct athletes with a standard error < 1%.
_SKETCH_BITS = 14


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def volume_by_week(activities: DataFrame) -> DataFrame:
    """Compute weekly distance, ascent, load and week-over-week load change per athlete/category."""
    weekday_mask = bit_or(expr("shiftleft(1, weekday(date))"))
    weekly = (
        activities.where(col("date").isNotNull())
        .groupBy("athlete_id", week_start("date").alias("week_start"), "activity_cat")
        .agg(
            count("*").alias("activity_count"),
            bit_count(weekday_mask).cast("bigint").alias("active_days"),
            _sum_or_zero("distance_km").alias("distance_km"),
            _sum_or_zero("total_ascent").alias("total_ascent"),
            _sum_or_zero("etrimp").alias("total_load"),
        )
    )
    previous_week_window = (
        Window.partitionBy("athlete_id", "activity_cat")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    previous_load = coalesce(F.sum("total_load").over(previous_week_window), lit(0))
    return weekly.withColumn("load_change", col("total_load") - previous_load)


def zone_minutes_by_week(samples: DataFrame, routed: DataFrame) -> DataFrame:
    """Compute minutes in each heart-rate zone and the share imputed, per athlete and week.

    Time in zone is order-independent, so samples are counted per heart rate before any shuffle.
    """
    zones = {f"z{zone}_minutes": zone for zone in range(1, len(ZONE_EDGES) + 2)}
    zones["no_zone_minutes"] = 0

    def sum_seconds(condition: Column) -> Column:
        return _sum_or_zero(when(condition, col("sample_count")))

    per_activity = (
        count_samples(samples, "has_hr", "heart_rate")
        .join(routed.where(col("date").isNotNull()), ACTIVITY_KEY)
        .withColumn("points", zone_points(filled_heart_rate(), col("thhr")))
        .groupBy(*ACTIVITY_KEY, "date", "route")
        .agg(
            bool_or("has_power").alias("has_power"),
            F.sum("sample_count").alias("seconds"),
            sum_seconds(~col("has_hr") | isnull("heart_rate")).alias("imputed"),
            *(
                sum_seconds(col("points") == points).alias(name)
                for name, points in zones.items()
            ),
        )
        .where((col("route") != "power") | col("has_power"))
    )
    return per_activity.groupBy(
        "athlete_id", week_start("date").alias("week_start")
    ).agg(
        count("*").alias("activity_count"),
        *((F.sum(name) / 60).alias(name) for name in zones),
        (F.sum("imputed") / F.sum("seconds")).alias("imputed_share"),
    )


def label_seconds_by_week(labelled: DataFrame) -> DataFrame:
    """Compute block count, seconds and mean EF per athlete, week and label. Supports streaming."""
    return (
        dated_blocks(labelled)
        .groupBy("athlete_id", week_start("date").alias("week_start"), "interval_label")
        .agg(
            count("*").alias("block_count"),
            F.sum("duration").alias("seconds"),
            avg("ef").alias("mean_ef"),
        )
    )


def structure_by_month(labelled: DataFrame) -> DataFrame:
    """Compute each athlete's monthly training mix, with current and next-month efficiency."""
    label = col("interval_label")
    kinds = ("structured", "surge", "endurance", "unclassified")
    kind = (
        when(label.isin(*FALLBACK_LABELS), "unclassified")
        .when(label.endswith("_Surge"), "surge")
        .when(label.startswith("Z2_"), "endurance")
        .otherwise("structured")
    )
    blocks = dated_blocks(labelled).withColumn("kind", kind)
    seconds = [
        _sum_or_zero(when(col("kind") == k, col("duration"))).alias(k) for k in kinds
    ]
    daily = blocks.groupBy(*DAY_KEY).agg(*seconds, *target_aggregates())
    monthly = daily.groupBy("athlete_id", month_start("date").alias("month_start")).agg(
        *(F.sum(name).alias(f"{name}_seconds") for name in kinds),
        try_divide(F.sum("surge"), F.sum("surge") + F.sum("structured")).alias(
            "surge_share"
        ),
        avg("target_race_ef").alias("race_ef"),
    )
    month_index = year("month_start") * 12 + month("month_start")
    next_month_window = (
        Window.partitionBy("athlete_id").orderBy(month_index).rangeBetween(1, 1)
    )
    return monthly.withColumn("next_race_ef", F.max("race_ef").over(next_month_window))


def active_athletes(
    activities: DataFrame, window_days: Sequence[int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct active athletes per category and day over each trailing window.

    Each day is aggregated into a small HyperLogLog sketch, and sketches are merged per window.
    """
    daily = (
        activities.where(col("date").isNotNull())
        .groupBy("activity_cat", "date")
        .agg(
            count("*").alias("activity_count"),
            hll_sketch_agg("athlete_id", _SKETCH_BITS).alias("athletes"),
        )
    )
    by_date = Window.partitionBy("activity_cat").orderBy(unix_date("date"))

    def estimate_count(days: int) -> Column:
        merged = hll_union_agg("athletes").over(
            by_date.rangeBetween(1 - days, Window.currentRow)
        )
        return hll_sketch_estimate(merged).alias(f"athletes_{days}d")

    return daily.select(
        "activity_cat", "date", "activity_count", *map(estimate_count, window_days)
    )
