"""Small per-athlete forests. With at most one row per day, an athlete's data fits in one task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from paceline.functions.statistics import mean_absolute_error, r_squared
from paceline.models.binning import exact_edges, to_bins
from paceline.models.design import DesignMatrix, to_feature_matrix
from paceline.models.forest import Forest
from paceline.models.prediction import average_tree_predictions
from paceline.models.spec import ForestSpec
from paceline.models.splits import Shard
from paceline.models.validation import NUM_FOLDS
from paceline.operators.daily import filter_keys_by_min_days
from paceline.runtime.sizing import repartition_across_cores
from paceline.schemas import ATHLETE_KEY

# With only a few hundred rows per athlete, a larger forest gives negligible improvement.
ATHLETE_SPEC = ForestSpec(trees=32, depth=4, bins=8)

_MIN_DAYS = 10
_VALIDATION_SCHEMA = """
    athlete_id bigint, top_feature string, actual double, baseline double, predicted double
"""


def cross_validate_per_athlete(
    design: DesignMatrix, spec: ForestSpec = ATHLETE_SPEC
) -> DataFrame:
    """Return cross-validation metrics and the top feature for each athlete with enough days."""
    features = design.features

    def cross_validate_athlete(table: pa.Table) -> pa.Table:
        return _cross_validate(table.sort_by("row_hash"), features, spec)

    eligible_df = filter_keys_by_min_days(
        repartition_across_cores(design.labelled().rows, *ATHLETE_KEY),
        ATHLETE_KEY,
        _MIN_DAYS,
    )
    athlete_groups = eligible_df.select("*", spec.bootstrap_hash()).groupBy(
        *ATHLETE_KEY
    )
    predictions = athlete_groups.applyInArrow(
        cross_validate_athlete, _VALIDATION_SCHEMA
    )

    actual = col("actual")
    predicted = col("predicted")
    return predictions.groupBy(*ATHLETE_KEY).agg(
        count("*").alias("n_rows"),
        mean_absolute_error(actual, col("baseline")).alias("baseline_mae"),
        mean_absolute_error(actual, predicted).alias("mae"),
        r_squared(actual, predicted).alias("r2"),
        F.max("top_feature").alias("top_feature"),
    )


def _fit_forest(table: pa.Table, features: Sequence[str], spec: ForestSpec) -> Forest:
    feature_matrix = to_feature_matrix(table, len(features))
    bin_edges = exact_edges(feature_matrix, spec.edge_shares)
    labels = table["label"].to_numpy()
    hashes = table["row_hash"].to_numpy()
    shard = Shard(to_bins(feature_matrix, bin_edges), spec.bins, labels, hashes)
    return Forest.from_splits(
        features, shard.grow(np.arange(spec.trees), spec.depth), bin_edges
    )


def _cross_validate(
    shuffled_table: pa.Table, features: Sequence[str], spec: ForestSpec
) -> pa.Table:
    """Return one athlete's out-of-fold predictions, mean-label baseline and top feature."""
    feature_matrix = to_feature_matrix(shuffled_table, len(features))
    actual = shuffled_table["label"].to_numpy()
    predicted = np.empty_like(actual)
    for fold in range(NUM_FOLDS):
        is_held_out = np.arange(len(actual)) % NUM_FOLDS == fold
        forest = _fit_forest(shuffled_table.filter(~is_held_out), features, spec)
        predicted[is_held_out] = average_tree_predictions(
            forest.tree_predictions(feature_matrix[is_held_out])
        )

    importances = _fit_forest(shuffled_table, features, spec).importances()
    top_feature = features[importances.argmax()] if importances.any() else None
    return pa.table(
        {
            "athlete_id": shuffled_table["athlete_id"],
            "top_feature": pa.array([top_feature] * len(actual), pa.string()),
            "actual": actual,
            "baseline": np.full_like(actual, actual.mean()),
            "predicted": predicted,
        }
    )
