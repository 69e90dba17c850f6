"""Exact Jaccard self-join on word shingles, using a count-vector R-tree to prune candidates.

1. Deduplicate identical sets into one node.
2. Partition nodes into cells so that every similar pair shares a cell (`neighbourhoods`).
3. Within each cell, bound the overlaps with an R-tree over count vectors (`count_tree`).
4. Verify the candidate pairs against their full sets.

No step introduces false negatives, barring a collision of 64-bit shingle hashes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from paceline.llm.arrays import (
    Batches,
    split_batches,
    flatten_bytes,
    coalesce_batches,
    map_wide_rows,
)
from paceline.llm.components import connected_components, find_spanning_edges
from paceline.llm.count_tree import CountTree
from paceline.llm.neighbourhoods import (
    assign_covering_tiles,
    find_neighbourhoods,
    assign_overlapping_tiles,
    with_large_neighbourhood_sizes,
)
from paceline.llm.recounting import find_exact_prefix_shingles
from paceline.llm.shingles import GROUPS, build_shingle_sets, summarize_sets
from paceline.operators.joins import lookup, prefilter
from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import broadcast_if_small, repartition_across_cores

_SETS_PER_TREE = 1 << 12
_LINK_SCHEMA = "a long, b long, similarity double"


@dataclass(frozen=True)
class JoinSpec:
    """Join configuration: texts are linked if their Jaccard similarity is at least `percent`.

    `shingle_words` is the shingle length. `tile_sets` bounds the work per cell, and neighbourhoods
    larger than `crowd_sets` are rebuilt from exact counts. These two limits affect performance only.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_sets: int = 256
    crowd_sets: int = 16_384

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def _find_candidate_pairs(
    batch: pa.RecordBatch, percent: int, spanning: bool
) -> pa.RecordBatch:
    column_names = ("size", "cell", "side", "label", "node", "pivot")
    sizes, cells, sides, labels, nodes, pivots = (
        batch[name].to_numpy() for name in column_names
    )
    counts = flatten_bytes(batch["point"])[0].reshape(-1, GROUPS)
    a, b, upper_bounds = CountTree(counts, sizes, cells, sides, labels).surviving_pairs(
        percent
    )
    if spanning:
        order = np.argsort(-upper_bounds)
        selected = order[find_spanning_edges(a[order], b[order], len(nodes))]
        a, b = a[selected], b[selected]
    lower = np.minimum(nodes[a], nodes[b])
    higher = np.maximum(nodes[a], nodes[b])
    return pa.record_batch(
        {"a": lower, "b": higher, "cell": cells[a], "pivot": pivots[a]}
    )


def _verify_cells(batches: Batches, spec: JoinSpec) -> Batches:
    """Yield verified links. Rows must be sorted by cell and node so `partners` are seen first."""
    current_cell, sets_by_node = None, {}
    for chunk in split_batches(batches, "text"):
        shingle_sets = build_shingle_sets(chunk["text"], spec.shingle_words).each()
        links = []
        columns = (chunk[name].to_pylist() for name in ("cell", "node", "partners"))
        for cell, node, partners, node_set in zip(*columns, shingle_sets, strict=True):
            if cell != current_cell:
                current_cell, sets_by_node = cell, {}
            sets_by_node[node] = node_set
            for partner in partners:
                partner_set = sets_by_node[partner]
                overlap = np.count_nonzero(
                    node_set.take(node_set.searchsorted(partner_set), mode="clip")
                    == partner_set
                )
                union_size = len(node_set) + len(partner_set) - overlap
                if 100 * overlap >= spec.percent * union_size:
                    links.append(
                        {"a": partner, "b": node, "similarity": overlap / union_size}
                    )
        if links:
            yield pa.RecordBatch.from_pylist(links)


class JaccardJoin:
    """Jaccard similarity self-join of `docs`, which must have `doc_id` and `text` columns.

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle
    length forms one shingle. Null, empty and blank texts have no shingles and match nothing. Long
    texts are not truncated. The similarity threshold is inclusive. Each row is a separate document,
    even if it is a duplicate or has a null `doc_id`. Empty input gives empty results, and other
    columns are ignored.
    """

    def __init__(self, docs: DataFrame, spec: JoinSpec = JoinSpec()):
        self._spec = spec
        # Join key for retrieving a row's text, even if ids are null or duplicated.
        text_key = struct("doc_id", xxhash64("text").alias("checksum")).alias("address")
        self._texts = docs.select(text_key, "text")
        summaries = summarize_sets(self._texts, spec.shingle_words, spec.percent)
        self._sets = materialize(
            summaries.withColumn("node", monotonically_increasing_id())
        )

        rows = self._sets.select("address.doc_id", "node", "size", "digest")
        representative = min_by(
            "node", struct(isnull("doc_id"), "doc_id", "node")
        ).alias("first")
        digest_groups = (
            rows.where(col("size") > 0)
            .groupBy("digest")
            .agg(representative, count("*").alias("n"))
        )
        rows = lookup(
            rows, digest_groups.where(col("n") > 1), ["digest"], salt_by="node"
        )
        representative = coalesce("first", "node").alias("first")
        self._rows = materialize(rows.select("doc_id", "node", "size", representative))

        duplicates = broadcast_if_small(
            self._rows.where(col("node") != col("first")).select("node")
        )
        distinct_sets = self._sets.join(duplicates, "node", "left_anti")
        postings = distinct_sets.select(
            "node", "size", explode("rarest").alias("shingle")
        )
        self._members = self._without_chance_crowds(find_neighbourhoods(postings))

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

        The first pass verifies only a spanning forest of each cell's candidate pairs, which connects
        near-duplicate clusters in linear time. Where that may have missed links, a second pass
        verifies every candidate pair that is not yet connected.
        """
        singletons = self._members.withColumn("label", col("node"))
        cells = materialize(assign_overlapping_tiles(singletons, self._spec.tile_sets))
        spanning_pairs = self._survivors(cells, spanning=True)
        links = self._verified(spanning_pairs)
        roots = connected_components(links)

        failed_pivots = spanning_pairs.join(links, ["a", "b"], "left_anti").select(
            "pivot"
        )
        unresolved_pivots = failed_pivots.union(
            cells.where(~col("is_whole")).select("pivot")
        ).distinct()
        members = self._members.join(
            broadcast_if_small(unresolved_pivots), "pivot", "left_semi"
        )
        label = coalesce("root", "node").alias("label")
        members = materialize(
            members.join(roots, "node", "left").select("pivot", "node", label)
        )
        remaining_pairs = self._survivors(
            assign_covering_tiles(members, self._spec.tile_sets)
        )
        remaining_pairs = materialize(
            remaining_pairs.join(spanning_pairs, ["a", "b"], "left_anti")
        )
        if not remaining_pairs.isEmpty():
            roots = connected_components(
                self._verified(remaining_pairs).select("a", "b").union(roots)
            )

        rows = lookup(
            self._rows, roots.toDF("first", "root"), ["first"], salt_by="node"
        )
        rows = materialize(rows.withColumn("root", coalesce("root", "first")))
        component_ids = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        joined = lookup(rows, component_ids, ["root"], salt_by="node")
        return joined.select("doc_id", col("size").alias("n_shingles"), "component_id")

    def representatives(self) -> DataFrame:
        """Return each row's `doc_id` and `representative_id`, the minimum id with the same set."""
        ids = self._rows.select("node", "doc_id").toDF("first", "representative_id")
        return lookup(self._rows, ids, ["first"], "node").select(
            "doc_id", "representative_id"
        )

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `similarity` once per link between `representatives`."""
        ids = self._rows.select("node", "doc_id")
        joined = lookup(self._all_links, ids.toDF("a", "left_id"), ["a"], salt_by="b")
        joined = lookup(joined, ids.toDF("b", "right_id"), ["b"], salt_by="a")
        return joined.select("left_id", "right_id", "similarity")

    def link_counts(self) -> DataFrame:
        """Return each row's `doc_id` and `n_links`, the number of other rows it matches.

        Rows with identical sets are counted without being paired, so the cost is close to `links`.
        """
        group_sizes = materialize(
            self._rows.groupBy("first").agg(count("*").alias("copies"))
        )
        edges = self._all_links.select("a", "b").union(self._all_links.select("b", "a"))
        partners = lookup(edges, group_sizes.toDF("b", "copies"), ["b"], salt_by="a")
        match_counts = group_sizes.union(partners.select("a", "copies"))
        totals = materialize(
            match_counts.groupBy("first").agg((F.sum("copies") - 1).alias("n_links"))
        )
        return lookup(self._rows, totals, ["first"], salt_by="node").select(
            "doc_id", "n_links"
        )

    @cached_property
    def _all_links(self) -> DataFrame:
        """All links between nodes with distinct sets, verified once and materialized."""
        singletons = self._members.withColumn("label", col("node"))
        return self._verified(
            self._survivors(assign_covering_tiles(singletons, self._spec.tile_sets))
        )

    def _without_chance_crowds(self, members: DataFrame) -> DataFrame:
        """Rebuild oversized neighbourhoods from their members' rarest shingles by exact count.

        In a large corpus, sketch noise can make a shared passage look rare and group many unrelated
        texts, which takes quadratic time to compare. Exact counts remove these spurious groups.
        """
        spec = self._spec
        if (
            members.groupBy("pivot")
            .count()
            .where(col("count") > spec.crowd_sets)
            .isEmpty()
        ):
            return members
        with_sizes = materialize(
            with_large_neighbourhood_sizes(members, spec.crowd_sets)
        )
        texts = self._with_texts(
            with_sizes.where(isnotnull("members")).select("node").distinct()
        )
        postings = materialize(
            find_exact_prefix_shingles(texts, spec.shingle_words, spec.percent)
        )
        unchanged_members = with_sizes.where(isnull("members")).select("pivot", "node")
        return materialize(
            find_neighbourhoods(postings).union(unchanged_members).distinct()
        )

    def _with_texts(self, nodes: DataFrame) -> DataFrame:
        """Join each `node` to its `text`, prefiltering to avoid shuffling most unneeded texts."""
        keyed_nodes = materialize(
            nodes.join(self._sets.select("node", "address"), "node")
        )
        texts = prefilter(self._texts, keyed_nodes, ["address"]).dropDuplicates(
            ["address"]
        )
        return keyed_nodes.join(texts, "address").drop("address")

    def _survivors(self, cells: DataFrame, spanning: bool = False) -> DataFrame:
        """Return candidate pairs `a` < `b` left after R-tree pruning, or their spanning forest."""
        percent = self._spec.percent

        def generate_candidates(batches: Batches) -> Batches:
            for batch in coalesce_batches(batches, _SETS_PER_TREE, key="cell"):
                yield _find_candidate_pairs(batch, percent, spanning)

        points = cells.join(self._sets.select("node", "size", "point"), "node")
        partitioned = repartition_across_cores(points, "cell").sortWithinPartitions(
            "cell"
        )
        return materialize(
            partitioned.mapInArrow(
                generate_candidates, "a long, b long, cell long, pivot long"
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return pairs that meet the threshold. Each text is shuffled once per cell, not per pair."""
        spec = self._spec
        unique_pairs = pairs.groupBy("a", "b").agg(F.min("cell").alias("cell"))
        endpoints = unique_pairs.select(
            "cell", "a", explode(array("a", "b")).alias("node")
        )
        partners = collect_list(when(col("a") < col("node"), col("a"))).alias(
            "partners"
        )
        partitioned = repartition_across_cores(
            self._with_texts(endpoints.groupBy("cell", "node").agg(partners)), "cell"
        )
        sorted_rows = partitioned.sortWithinPartitions("cell", "node")
        return materialize(
            map_wide_rows(
                sorted_rows, lambda batches: _verify_cells(batches, spec), _LINK_SCHEMA
            )
        )
