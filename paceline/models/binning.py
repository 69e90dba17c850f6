"""Quantile binning of features, which reduces a training row to one byte per feature."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    percentile,
    percentile_approx,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)

from paceline.models.design import DesignMatrix, to_feature_matrix, row_hash
from paceline.models.spec import ForestSpec
from paceline.runtime.sizing import repartition_across_cores

# Larger than any real value, so missing values go to the right child of each split, as in `Forest`.
MISSING_SENTINEL = 1e300

_EDGE_SAMPLE_ROWS = 10_000


def quantile_edges(design: DesignMatrix, spec: ForestSpec) -> np.ndarray:
    """Compute bin edges from approximate quantiles over all rows.

    The result has shape (features, edges). A feature with no values gets edges of 0.
    """
    quantiles = percentile_approx("value", spec.edge_shares.tolist())
    edges = np.zeros((len(design.features), len(spec.edge_shares)))
    for index, feature_edges in (
        design.by_value().dropna().groupBy("index").agg(quantiles).collect()
    ):
        edges[index] = feature_edges
    return edges


def sampled_edges(design: DesignMatrix, spec: ForestSpec) -> np.ndarray:
    """Compute bin edges as MLlib does, from about 10,000 sampled rows including missing values.

    The result has shape (features, edges). Sampling is hash-based, so it is independent of row
    order. Low-cardinality features get one bin per distinct value.
    """
    sample_hash = xxhash64(row_hash("edges", spec.seed), "features")
    is_sampled = pmod(sample_hash, max(design.rows.count(), 1)) < max(
        _EDGE_SAMPLE_ROWS, spec.bins**2
    )
    value = coalesce("value", lit(MISSING_SENTINEL))
    distinct = sort_array(collect_set(value))
    quantiles = percentile(value, spec.edge_shares.tolist())
    edges_expr = when(size(distinct) <= spec.bins, distinct).otherwise(
        sort_array(quantiles)
    )

    sample_df = design.with_rows(design.rows.where(is_sampled)).by_value()
    edges = np.full((len(design.features), len(spec.edge_shares)), MISSING_SENTINEL)
    for index, feature_edges in (
        repartition_across_cores(sample_df, "index")
        .groupBy("index")
        .agg(edges_expr)
        .collect()
    ):
        edges[index, : len(feature_edges)] = feature_edges[: edges.shape[1]]
    return edges


def exact_edges(values: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Compute bin edges from exact quantiles of an in-memory (rows, features) array.

    The result has shape (features, edges). A feature with no values gets edges of 0.
    """
    ranks = np.outer(probabilities, np.isfinite(values).sum(axis=0)).astype(int)
    return np.nan_to_num(np.take_along_axis(np.sort(values, axis=0), ranks, axis=0).T)


def to_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map (rows, features) values to (features, rows) bin indices. NaN sorts last."""
    pairs = zip(edges, values.T, strict=True)
    return np.array(
        [np.searchsorted(feature_edges, column) for feature_edges, column in pairs],
        np.uint8,
    )


def bin_rows(design: DesignMatrix, edges: np.ndarray, spec: ForestSpec) -> DataFrame:
    """Bin the features and return each row's `row_hash`, `label` and packed `bins`."""
    num_features = len(design.features)

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = to_bins(to_feature_matrix(batch, num_features), edges)
            buffers = [None, pa.py_buffer(bins.T.tobytes())]
            packed = pa.Array.from_buffers(
                pa.binary(num_features), batch.num_rows, buffers
            )
            yield batch.drop_columns("features").append_column(
                "bins", packed.cast(pa.binary())
            )

    df = design.rows.select(spec.bootstrap_hash(), "label", "features")
    return df.mapInArrow(bin_batches, "row_hash bigint, label double, bins binary")


def unpack_bins(table: pa.Table) -> np.ndarray:
    """Unpack the `bins` column produced by `bin_rows` into a (features, rows) array."""
    packed = np.frombuffer(b"".join(table["bins"].to_numpy()), np.uint8)
    return np.ascontiguousarray(packed.reshape(table.num_rows, -1).T)
