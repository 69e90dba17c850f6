"""Daily time series: active date ranges, exponential smoothing and gap filling.

The input has at most one row per key and `date`, so window partitions are bounded by the number of
days regardless of a key's data volume. Missing days count as 0. Smoothing runs on the sparse rows,
and `densify_days` derives the days between them by decay, so no date spine is joined.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    last,
    lead,
    row_number,
    sequence,
    when,
)

from paceline.functions.numbers import to_sql_double_literal

# Epoch length bounds, in half-lives: short enough for 2 ** (days / halflife) to fit in a double,
# and long enough for values older than one epoch to decay below double precision.
_MIN_EPOCH_HALFLIVES = 64
_MAX_EPOCH_HALFLIVES = 512


class Ewma(NamedTuple):
    """An exponentially weighted moving average of column `source`.

    On the first day it equals the source. Later it is `retention` times yesterday's average plus
    `1 - retention` times today's source. Column `name` holds yesterday's average (0 on the first
    day), which a model can use without leakage; column `today` includes the current day.
    """

    name: str
    source: str
    halflife: int

    @property
    def today(self) -> str:
        return f"{self.name}_today"

    @property
    def retention(self) -> float:
        return 2 ** (-1 / self.halflife)


def trim_to_active_span(
    df: DataFrame, keys: Sequence[str], is_active: Column | None = None
) -> DataFrame:
    """Add each key's active range as `first_day` and `last_day`, and drop the rows outside it."""
    active_date = col("date") if is_active is None else when(is_active, col("date"))
    key_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            "first_day": F.min(active_date).over(key_window),
            "last_day": F.max(active_date).over(key_window),
        }
    ).where(col("date").between(col("first_day"), col("last_day")))


def filter_keys_by_min_days(
    df: DataFrame, keys: Sequence[str], min_days: int
) -> DataFrame:
    """Keep only the keys that have at least `min_days` rows."""
    counted_df = df.withColumn("_days", count("*").over(Window.partitionBy(*keys)))
    return counted_df.where(col("_days") >= min_days).drop("_days")


def forward_fill(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with the key's last non-null value. Leading nulls are left as they are."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {c: last(c, ignorenulls=True).over(running_window) for c in columns}
    )


def previous_day(column: str, keys: Sequence[str]) -> Column:
    """Return the previous day's value in a series without gaps, or 0 on the first day."""
    return lag(column, 1, 0).over(Window.partitionBy(*keys).orderBy("date"))


def with_ewmas(df: DataFrame, keys: Sequence[str], ewmas: Sequence[Ewma]) -> DataFrame:
    """Add the `name` and `today` columns of each EWMA. Requires `first_day` and `last_day`.

    The recurrence unrolls into a running sum of values scaled up by 2 ** (age / halflife) and
    scaled back afterwards. That factor would overflow within twenty years, so ages reset with
    every epoch. Similar half-lives share an epoch length, and therefore a window.
    """
    ewmas_by_epoch_days, epoch_days = {}, 0
    for ewma in sorted(ewmas, key=lambda ewma: ewma.halflife):
        if epoch_days < _MIN_EPOCH_HALFLIVES * ewma.halflife:
            epoch_days = _MAX_EPOCH_HALFLIVES * ewma.halflife
        ewmas_by_epoch_days.setdefault(epoch_days, []).append(ewma)
    for epoch_days, group in ewmas_by_epoch_days.items():
        df = _compute_ewmas_by_epoch(df, keys, group, epoch_days)
    return df


def _compute_ewmas_by_epoch(
    df: DataFrame, keys: Sequence[str], ewmas: Sequence[Ewma], epoch_days: int
) -> DataFrame:
    """Compute EWMAs per epoch, warming up on the previous epoch's rows, copied at negative ages."""
    age = "datediff(date, first_day)"
    row_epoch = f"{age} div {epoch_days}"
    last_epoch = f"datediff(last_day, first_day) div {epoch_days}"
    epoch_exprs = {
        "_epoch": f"explode(sequence({row_epoch}, least({row_epoch} + 1, {last_epoch})))"
    }
    preceding_window = f"""PARTITION BY {", ".join(f"`{key}`" for key in keys)}, _epoch
        ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"""

    factor_exprs = {}
    yesterday_exprs = {}
    today_exprs = {}
    for ewma in ewmas:
        growth = f"_growth_{ewma.halflife}"
        weight = f"_weight_{ewma.halflife}"
        retention = to_sql_double_literal(ewma.retention)
        weighted = f"coalesce(`{ewma.source}` * {weight}, 0D)"
        factor_exprs[growth] = (
            f"pow(2, ({age} - _epoch * {epoch_days}) / {ewma.halflife})"
        )
        factor_exprs[weight] = f"if({age} = 0, 1, 1 - {retention})"
        scaled_sum = (
            f"coalesce(sum({weighted} * {growth}) OVER ({preceding_window}), 0D)"
        )
        yesterday_exprs[ewma.name] = f"{scaled_sum} / ({growth} * {retention})"
        today_exprs[ewma.today] = f"`{ewma.name}` * {retention} + {weighted}"

    for exprs in (epoch_exprs, factor_exprs, yesterday_exprs, today_exprs):
        df = _with_sql_columns(df, exprs)
    return df.where(f"_epoch = {row_epoch}").drop("_epoch", *factor_exprs)


def _with_sql_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns from SQL expressions, each of which takes one JVM call regardless of length."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def densify_days(
    df: DataFrame,
    keys: Sequence[str],
    zero_fill_columns: Sequence[str],
    ewmas: Sequence[Ewma] = (),
) -> DataFrame:
    """Add a row for every missing day from a key's `first_day` to its `last_day`.

    On added days, `zero_fill_columns` are 0, `ewmas` decay, and other columns are copied from the
    source row.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    start = when(row_number().over(date_window) == 1, col("first_day")).otherwise(
        col("date")
    )
    end = coalesce(date_sub(lead("date").over(date_window), 1), col("last_day"))
    dense_df = df.withColumns(
        {"_from": datediff(start, "date"), "_to": datediff(end, "date")}
    )
    dense_df = dense_df.withColumn("_idle", explode(sequence("_from", "_to")))

    decay_exprs = {}
    fill_exprs = {"date": "date_add(date, _idle)"}
    fill_exprs |= {
        column: f"coalesce(if(_idle = 0, `{column}`, 0), 0)"
        for column in zero_fill_columns
    }
    for ewma in ewmas:
        decay = f"_decay_{ewma.halflife}"
        growth = to_sql_double_literal(1 / ewma.retention)
        decay_exprs[decay] = f"if(_idle < 0, 0, pow(2, -_idle / {ewma.halflife}))"
        fill_exprs[ewma.today] = f"`{ewma.today}` * {decay}"
        fill_exprs[ewma.name] = (
            f"if(_idle = 0, `{ewma.name}`, `{ewma.today}` * {decay} * {growth})"
        )
    return _with_sql_columns(_with_sql_columns(dense_df, decay_exprs), fill_exprs).drop(
        "_from", "_to", "_idle", *decay_exprs
    )
