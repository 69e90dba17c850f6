"""Seeded sampling that is independent of partitioning, and threshold calibration from labels."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, shiftrightunsigned, xxhash64

from paceline.operators.ranks import value_bucket

_FRACTION_BITS = 52


def uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and column values to a deterministic uniform value strictly between 0 and 1."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(1 << _FRACTION_BITS)


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` rows without replacement, in random order."""
    random_key = uniform(seed, *df.columns)
    # Prefilter so that only about twice the sample size is sorted, regardless of partition count.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.where(random_key <= fraction).orderBy(random_key).limit(max_rows)


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return one `good` flag per `doc_id`, ignoring nulls and resolving conflicts as bad."""
    non_null_labels = labels.select("doc_id", "good").dropna()
    return non_null_labels.groupBy("doc_id").agg(F.min("good").alias("good"))


def calibrate_threshold(labelled: DataFrame, score: Column, loss_ratio: float) -> float:
    """Return the score threshold that minimizes misclassification cost on the `good` labels.

    Rows scoring below the threshold are rejected. Rejecting a good row costs as much as accepting
    `loss_ratio` bad rows. The threshold is the midpoint between two labelled scores, and ties go
    to the lowest. Returns negative infinity if rejecting rows never lowers the cost. All rows are
    used, aggregated into a histogram whose size is bounded by the range of doubles.
    """
    good = col("good")
    aggregates = F.min(score), F.max(score), count_if(good), count_if(~good)
    bins = sorted(labelled.groupBy(value_bucket(score)).agg(*aggregates).collect())
    _, min_scores, max_scores, good_counts, bad_counts = (
        np.array(bins, float).reshape(-1, 5).T
    )
    thresholds = np.append(-math.inf, (max_scores[:-1] + min_scores[1:]) / 2)
    costs = np.append(0, np.cumsum(loss_ratio * good_counts - bad_counts)[:-1])
    return float(thresholds[np.argmin(costs)]) if good_counts.any() else -math.inf
