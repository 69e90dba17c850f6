"""Distributed connected components for graphs too large for a single task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
)

from paceline.llm.arrays import Batches, coalesce_batches
from paceline.operators.joins import lookup
from paceline.runtime.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest node ID in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def find_spanning_edges(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return spanning forest edge indices using Boruvka's algorithm, preferring earlier edges."""
    edge_ids, spanning_edges = np.arange(len(src)), []
    while len(edge_ids):
        min_edges = np.full(num_nodes, len(edge_ids))
        for endpoints in (src, dst):
            np.minimum.at(min_edges, endpoints, np.arange(len(edge_ids)))
        selected = np.unique(min_edges[min_edges < len(edge_ids)])
        spanning_edges.append(edge_ids[selected])
        roots = find_component_roots(src[selected], dst[selected], num_nodes)
        is_crossing = roots[src] != roots[dst]
        src = roots[src[is_crossing]]
        dst = roots[dst[is_crossing]]
        edge_ids = edge_ids[is_crossing]
    return np.concatenate([edge_ids, *spanning_edges])


def _contract_edges(
    edges_df: DataFrame, partition_keys: list[str], num_edges: int, edges_per_task: int
) -> DataFrame:
    """Repartition edges and contract each local component to a star rooted at its smallest node."""

    def to_stars(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, 2 * edges_per_task):
            endpoints = np.concatenate(
                [batch["node"].to_numpy(), batch["root"].to_numpy()]
            )
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            roots = nodes[find_component_roots(*local_ids.reshape(2, -1), len(nodes))]
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
            )

    partitioned_df = edges_df.repartition(
        num_edges // edges_per_task + 1, *partition_keys
    ).sortWithinPartitions("node")
    return materialize(partitioned_df.mapInArrow(to_stars, "node long, root long"))


def connected_components(
    pairs_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to `root`, the smallest node in its component.

    Root nodes have no output row of their own. Each iteration contracts the graph within tasks of
    bounded size, then applies pointer jumping to halve all path lengths. The first iteration
    distributes edges evenly and leaves each node at most one root per task, so high-degree nodes
    cannot skew later iterations.
    """
    edges_df = pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    partition_keys = ["node", "root"]
    num_edges = edges_df.count()
    while True:
        edges_df = _contract_edges(edges_df, partition_keys, num_edges, edges_per_task)
        # The graph has converged when every non-root node appears in exactly one edge.
        endpoints_df = edges_df.select(
            posexplode(array("node", "root")).alias("end", "node")
        )
        degrees_df = endpoints_df.groupBy("node").agg(
            F.min("end").alias("end"), count("*").alias("mentions")
        )
        unconverged_expr = count_if((col("end") == 0) & (col("mentions") > 1))
        total_degree, num_unconverged = degrees_df.agg(
            F.sum("mentions"), unconverged_expr
        ).first()
        if not num_unconverged:
            return edges_df
        parents_df = edges_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined_df = lookup(edges_df, parents_df, ["root"], salt_by="node")
        edges_df = joined_df.select("node", coalesce("above", "root").alias("root"))
        partition_keys = ["node"]
        num_edges = total_degree // 2
