"""Exercise physiology metrics: zones, load, intensity, efficiency and decoupling."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    coalesce,
    count_if,
    get,
    lit,
    sqrt,
    try_divide,
    when,
)

from paceline import settings
from paceline.functions.numbers import coalesce_nonzero, round_half_even


def impute_heart_rate(heart_rate: Column, has_hr: Column, thhr: Column) -> Column:
    """Impute an easy-effort heart rate if no monitor was worn, and a moderate one for dropouts."""
    filled_hr = coalesce(heart_rate, lit(settings.DROPOUT_HEART_RATE))
    return when(has_hr, filled_hr).otherwise(thhr * settings.NO_MONITOR_THHR_FRACTION)


def zone_points(heart_rate: Column, thhr: Column) -> Column:
    """Return the zone from 1 to 5, or 0 for an invalid reading. Upper bounds are inclusive."""
    points = when((heart_rate <= 0) | (heart_rate > settings.MAX_HEART_RATE), 0)
    for zone, upper_bound in enumerate(settings.ZONE_EDGES, start=1):
        points = points.when(heart_rate <= thhr * upper_bound, zone)
    return points.otherwise(len(settings.ZONE_EDGES) + 1)


def zone_name(points: Column) -> Column:
    """Map a zone number to `z1` through `z5`, or null if it is out of range."""
    zones = range(1, len(settings.ZONE_EDGES) + 2)
    return get(lit([f"z{zone}" for zone in zones]), points - 1)


def etrimp(total_points: Column) -> Column:
    """Compute training load in zone-weighted minutes from zone points sampled at 1 Hz."""
    return round_half_even(total_points / 60, 2)


def intensity(power: Column, ftp: Column) -> Column:
    """Return power as a fraction of functional threshold power (FTP)."""
    return power / coalesce_nonzero(ftp, settings.DEFAULT_FTP)


def normalized_power(
    power: Column, rolling_power: Column, mask: Column | None = None
) -> Column:
    """Aggregate rolling power into its fourth-power mean over the rows selected by `mask`.

    This weights surges by their physiological cost. Segments shorter than one rolling window
    fall back to average power.
    """
    mask = lit(True) if mask is None else mask
    squared_power = rolling_power * rolling_power
    is_short = count_if(mask) < settings.POWER_WINDOW
    weighted_power = sqrt(sqrt(avg(when(mask, squared_power * squared_power))))
    return when(is_short, avg(when(mask, power))).otherwise(weighted_power)


def efficiency_factor(power: Column, heart_rate: Column) -> Column:
    """Return normalized power divided by heart rate, or null if heart rate is null or 0."""
    return try_divide(power, heart_rate)


def percent_drop(first: Column, last: Column) -> Column:
    """Return the percentage decrease from `first` to `last`, or null if `first` is 0."""
    return try_divide(first - last, first) * 100
