"""Design matrix construction and feature selection for model training."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode, xxhash64

from paceline.functions.numbers import finite
from paceline.schemas import DAY_KEY
from paceline.settings import FEATURE_HALFLIVES

DECOUPLING = "target_decoupling"
RACE_EFFICIENCY = "target_race_ef"

# Non-EWMA features for each target. Form is excluded because it is derived from fitness and
# fatigue. Same-day training is excluded to avoid leakage, since it is what the target measures.
_BASE_FEATURES = {
    DECOUPLING: ("ctl", "atl", "avg_temperature"),
    RACE_EFFICIENCY: ("ctl", "atl", "avg_temperature", "start_hour"),
}
TARGETS = tuple(_BASE_FEATURES)

_CROSS_LOAD_FEATURES = tuple(
    f"cross_{halflife}d_ewma" for halflife in FEATURE_HALFLIVES
)


def select_feature_names(columns: Sequence[str], target: str) -> tuple[str, ...]:
    """Return the feature columns used to predict `target`, sorted by name."""
    return tuple(
        sorted(c for c in columns if "_ewma" in c or c in _BASE_FEATURES[target])
    )


def select_load_features(features: Sequence[str]) -> tuple[str, ...]:
    """Return the training load and conditions features, excluding those for training type."""
    return tuple(
        name for name in features if "_ewma" not in name or name in _CROSS_LOAD_FEATURES
    )


@dataclass(frozen=True)
class DesignMatrix:
    """Athlete-day rows with a `features` array and a `label`, which is null if not finite.

    Non-finite feature values are treated as missing. They are masked on read, by `by_value` or
    `to_feature_matrix`, which is much cheaper than masking them inside the array.
    """

    rows: DataFrame
    features: tuple[str, ...]

    @classmethod
    def of(
        cls,
        days: DataFrame,
        target: str,
        features: Sequence[str] | None = None,
        carried: Sequence[str] = (),
    ) -> Self:
        """Build from all rows of a feature table, passing through `carried` columns like `fold`."""
        features = (
            select_feature_names(days.columns, target)
            if features is None
            else tuple(features)
        )
        feature_array = expr(f"array({', '.join(f'`{name}`' for name in features)})")
        df = days.select(
            *DAY_KEY,
            *carried,
            finite(col(target)).alias("label"),
            feature_array.cast("array<double>").alias("features"),
        )
        return cls(df, features)

    def labelled(self) -> Self:
        """Filter to rows with a non-null label."""
        return self.with_rows(self.rows.where(col("label").isNotNull()))

    def by_value(self, *columns: str) -> DataFrame:
        """Explode `features` into `index` and `value` (null if not finite), keeping `columns`."""
        exploded_df = self.rows.select(
            *columns, posexplode("features").alias("index", "value")
        )
        return exploded_df.withColumn("value", finite(col("value")))

    def narrowed(self, features: Sequence[str]) -> Self:
        """Return a copy with the same rows and only the given features."""
        elements_sql = ", ".join(
            f"features[{self.features.index(name)}]" for name in features
        )
        df = self.rows.withColumn("features", expr(f"array({elements_sql})"))
        return replace(self, rows=df, features=tuple(features))

    def with_rows(self, rows: DataFrame) -> Self:
        """Return a copy with the same features and the given rows."""
        return replace(self, rows=rows)


def row_hash(*salts: int | str) -> Column:
    """Return a salted hash of the athlete-day key, independent of row order and partitioning."""
    return xxhash64(*map(lit, salts), *DAY_KEY)


def to_feature_matrix(batch: pa.RecordBatch | pa.Table, n_features: int) -> np.ndarray:
    """Convert `features` to an array of shape (n_rows, n_features), with NaN for missing values."""
    values = pc.list_flatten(batch["features"]).to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, np.nan).reshape(
        batch.num_rows, n_features
    )
