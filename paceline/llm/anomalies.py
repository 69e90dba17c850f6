"""Quality filtering with an isolation forest (Liu, Ting and Zhou, 2008), not manual thresholds.

Random splits on the text statistics isolate anomalous documents in few steps. Labelled
documents are used only to calibrate the anomaly score threshold.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, percentile_approx, try_divide

from paceline.llm.sampling import bounded_sample, calibrate_threshold, resolve_labels
from paceline.llm.text_statistics import fails_base_rules, compute_text_statistics
from paceline.runtime.scratch import materialize

# Each feature is (numerator, denominator, prior weight). Ratios are smoothed toward the corpus
# median so that noise in short texts is not mistaken for an anomaly.
_RATIO_FEATURES = (
    ("word_chars", "n_words", 30),
    ("n_symbols", "word_chars", 150),
    ("n_symbols", "n_words", 30),
    ("n_upper", "word_chars", 150),
    ("n_punctuation", "word_chars", 150),
    ("n_stutters", "n_words", 30),
)


@dataclass(frozen=True)
class IsolationForestSpec:
    """Isolation forest hyperparameters.

    Each of the `trees` is fitted on `tree_rows` documents sampled from the whole corpus.
    `loss_ratio` is the cost of dropping a good document relative to keeping a bad one.
    """

    trees: int = 100
    tree_rows: int = 256
    loss_ratio: float = 5.0
    seed: int = 42


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of additional splits to isolate one of `num_rows` rows."""
    return 2 * sum(1 / n for n in range(2, num_rows + 1))


class IsolationForest(NamedTuple):
    """Array-backed forest with one row per tree.

    Node 1 is the root, and node `n` has children `2n` and `2n + 1`. A leaf above the maximum depth
    routes every point left, to the bottom-level node that stores its `path_lengths` entry. Path
    lengths are normalized by the expected path length.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 or less for inliers, higher for outliers."""
        rows = np.arange(len(points))
        total_lengths = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(*self, strict=True):
            nodes = np.ones(len(points), np.intp)
            for _ in range(len(thresholds).bit_length() - 1):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_lengths += path_lengths[nodes - len(thresholds)]
        return 2 ** (-total_lengths / len(self.cuts))


def fit_isolation_forest(
    sample: np.ndarray, spec: IsolationForestSpec
) -> IsolationForest:
    """Fit each tree on a random subsample. With fewer than two points, every score is 0.5."""
    rng = np.random.default_rng(spec.seed)
    subsample_size = min(spec.tree_rows, len(sample))
    max_depth = math.ceil(math.log2(max(subsample_size, 1)))
    shape = (spec.trees, 1 << max_depth)
    forest = IsolationForest(
        np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape)
    )

    def split_node(tree: int, node: int, points: np.ndarray) -> None:
        depth = node.bit_length() - 1
        low = points.min(axis=0)
        high = points.max(axis=0)
        if depth == max_depth or (low == high).all():
            length = (depth + _average_path_length(len(points))) / _average_path_length(
                subsample_size
            )
            forest.path_lengths[tree, (node << max_depth - depth) - shape[1]] = length
            return
        feature = rng.choice(np.flatnonzero(low < high))
        threshold = rng.uniform(low[feature], np.nextafter(high[feature], -np.inf))
        forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
        split_node(tree, 2 * node, points[points[:, feature] <= threshold])
        split_node(tree, 2 * node + 1, points[points[:, feature] > threshold])

    for tree in range(spec.trees if max_depth else 0):
        split_node(
            tree, 1, sample[rng.choice(len(sample), subsample_size, replace=False)]
        )
    return forest


def _build_feature_vector(stats_df: DataFrame) -> Column:
    median_exprs = [
        percentile_approx(try_divide(num, denom), 0.5)
        for num, denom, _ in _RATIO_FEATURES
    ]
    medians = stats_df.agg(*(F.round(expr, 2) for expr in median_exprs)).first()
    smoothed_ratios = (
        (col(num) + prior_weight * (median or 0.0)) / (col(denom) + prior_weight)
        for (num, denom, prior_weight), median in zip(
            _RATIO_FEATURES, medians, strict=True
        )
    )
    return array(*smoothed_ratios)


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(_RATIO_FEATURES))


def judge_documents(
    docs: DataFrame,
    labels: DataFrame,
    spec: IsolationForestSpec = IsolationForestSpec(),
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `anomaly_score` and `kept`.

    The statistics come from `compute_text_statistics`. A document is kept if it passes the base
    rules and scores below a threshold, which is calibrated on all documents that pass those rules
    and have a `good` flag in `labels`. Only the features of `spec.trees * spec.tree_rows`
    documents are collected to the driver, to fit the forest.

    Each input row produces one output row. Identical texts get identical results, and a null
    `doc_id` is treated as unlabelled. Null and empty texts fail the base rules, and long texts are
    not truncated. Without usable labels, only the base rules apply. Other columns are ignored,
    and empty input returns no rows.
    """
    stats_df = materialize(compute_text_statistics(docs.select("doc_id", "text")))
    features = _build_feature_vector(stats_df)
    features_df = stats_df.select("doc_id", features.alias("point"))
    sample = bounded_sample(
        features_df, spec.trees * spec.tree_rows, spec.seed
    ).toArrow()
    forest = fit_isolation_forest(
        _to_feature_matrix(sample["point"].combine_chunks()), spec
    )

    @arrow_udf("double")
    def anomaly_score(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_feature_matrix(vectors)))

    score_columns = {
        "base_failed": fails_base_rules(),
        "anomaly_score": anomaly_score(features),
    }
    scored_df = materialize(stats_df.withColumns(score_columns))
    is_eligible = ~col("base_failed")
    inlier_score = -col("anomaly_score")
    labelled_df = scored_df.where(is_eligible).join(resolve_labels(labels), "doc_id")
    threshold = calibrate_threshold(labelled_df, inlier_score, spec.loss_ratio)
    return scored_df.withColumn("kept", is_eligible & (inlier_score > threshold))
