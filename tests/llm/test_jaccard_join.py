"""Test the Jaccard join, its R-tree and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from paceline.llm import jobs
from paceline.llm.components import connected_components, find_spanning_edges
from paceline.llm.count_tree import BOTH_SIDES, CountTree
from paceline.llm.jaccard_join import JaccardJoin, JoinSpec
from paceline.llm.neighbourhoods import assign_covering_tiles
from paceline.llm.recounting import find_exact_prefix_shingles
from paceline.runtime.sizing import BROADCAST_KEYS_SETTING, create_small_df
from tests.llm.texts import (
    to_multiset,
    documents,
    lower,
    edge_case_rows,
    generate_text,
    read_table_rows,
    make_shingles,
    split_words,
)


def shingles(text: str | None, spec: JoinSpec) -> frozenset:
    return frozenset(make_shingles(split_words(lower(text)), spec.shingle_words))


def meets_jaccard_threshold(a: frozenset, b: frozenset, spec: JoinSpec) -> bool:
    if not a or 100 * min(len(a), len(b)) < spec.percent * max(len(a), len(b)):
        return False
    overlap = len(a & b)
    return 100 * overlap >= spec.percent * (len(a) + len(b) - overlap)


def groups_of(num_nodes: int, edges) -> list[set[int]]:
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def expected_components(rows: list[tuple], spec: JoinSpec) -> list[tuple]:
    sets = [shingles(text, spec) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    components = groups_of(
        len(rows),
        ((a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], spec)),
    )
    min_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids, strict=True)
    ]


def make_near_duplicates(
    seed: int, num_texts: int, num_words: int, max_edits: int
) -> list[str]:
    """Generate texts by editing a few words of earlier ones, so similarities span a threshold."""
    rng = random.Random(seed)
    variants = [generate_text(seed, num_words).split()]
    while len(variants) < num_texts:
        variant = list(rng.choice(variants))
        for _ in range(rng.randint(0, max_edits)):
            variant[rng.randrange(num_words)] = f"w{rng.randrange(5)}"
        variants.append(variant)
    return [" ".join(words) for words in variants]


def assign_random_ids(texts: list[str]) -> list[tuple]:
    return list(
        zip(random.Random(0).sample(range(-500, 500), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize(
    "spec", [JoinSpec(3, 90, tile_sets=8), JoinSpec(5, 80, crowd_sets=20)]
)
def test_components_match_brute_force(spark, spec):
    texts = make_near_duplicates(1, 120, 90, 3) + make_near_duplicates(2, 30, 300, 9)
    rows = [
        *assign_random_ids([*texts, "ONE", "one two", "one\ntwo ", "école", "École"]),
        *edge_case_rows(),
    ]
    actual_df = JaccardJoin(documents(spark, rows), spec).components()
    assert to_multiset(actual_df) == to_multiset(expected_components(rows, spec))


def test_links_connect_representatives_and_threshold_is_inclusive(
    spark, plain_shuffles
):
    letters = "a b c d e f g h i j"
    spec = JoinSpec(1, 90, tile_sets=4)
    rows = assign_random_ids(
        [letters, letters[:-2], letters[:-4], *make_near_duplicates(3, 40, 60, 3)]
    )
    sets = {doc_id: shingles(text, spec) for doc_id, text in rows}
    representatives = {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
    pairs = combinations(sorted(set(representatives.values())), 2)

    spark.conf.set(BROADCAST_KEYS_SETTING, "0")
    try:
        join = JaccardJoin(documents(spark, rows), spec)
        links = join.links().collect()
    finally:
        spark.conf.unset(BROADCAST_KEYS_SETTING)
    assert dict(join.representatives().collect()) == representatives
    assert sorted(tuple(sorted(link[:2])) for link in links) == [
        (a, b) for a, b in pairs if meets_jaccard_threshold(sets[a], sets[b], spec)
    ]
    assert min(link.similarity for link in links) == 0.9


def test_link_counts_match_brute_force(spark, plain_shuffles):
    spec = JoinSpec(3, 90, tile_sets=8)
    texts = make_near_duplicates(4, 40, 120, 2)
    rows = [*assign_random_ids([*texts, *texts[:3] * 4, " "]), *edge_case_rows()]
    sets = [shingles(text, spec) for _, text in rows]
    expected = [
        (
            doc_id,
            sum(
                meets_jaccard_threshold(sets[i], other, spec)
                for other in sets[:i] + sets[i + 1 :]
            ),
        )
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert len({count for _, count in expected}) > 5
    assert to_multiset(
        JaccardJoin(documents(spark, rows), spec).link_counts()
    ) == to_multiset(expected)


def test_empty_table_has_no_links(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.links().isEmpty() and join.link_counts().isEmpty()


def test_near_duplicates_job_matches_brute_force(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = expected_components(rows, JoinSpec(shingle_words=3, percent=90))
    assert to_multiset(jobs.near_duplicates(spark, medium_dir)) == to_multiset(expected)


def test_exact_prefixes_prefer_unique_shingles_over_shared(spark):
    texts = ((n, f"{generate_text(500, 60)} {generate_text(n, 40)}") for n in range(30))
    entries = find_exact_prefix_shingles(
        create_small_df(spark, texts, "node long, text string"), 5, 80
    ).collect()
    assert (
        len({entry.shingle for entry in entries}) == len(entries) == 30 * (96 // 5 + 1)
    )


def test_tiling_skips_pairs_within_connected_component(spark):
    members_df = spark.range(2000).selectExpr(
        "0L AS pivot", "id AS node", "least(id, 3) AS label"
    )
    cells_df = assign_covering_tiles(members_df, tile_sets=50)
    assert cells_df.count() == 1997 + 3 * 41
    assert cells_df.groupBy("cell").count().agg({"count": "max"}).first()[0] < 100


def test_count_tree_returns_exactly_the_pairs_passing_overlap_bound():
    rng = np.random.default_rng(0)
    centres = rng.poisson(3, (5, 16))
    counts = centres[rng.integers(5, size=300)] + rng.poisson(0.3, (300, 16))
    sizes = counts.sum(axis=1)
    cells = rng.integers(3, size=300)
    labels = np.arange(300) // 2
    sides = np.where(cells == 0, BOTH_SIDES, rng.choice([-1, 1], 300))

    def is_candidate(a: int, b: int) -> bool:
        max_overlap = np.minimum(counts[a], counts[b]).sum()
        is_comparable = cells[a] == cells[b] and (
            sides[a] != sides[b] or sides[a] == BOTH_SIDES
        )
        min_union = sizes[a] + sizes[b] - max_overlap
        return (
            is_comparable
            and labels[a] != labels[b]
            and 100 * max_overlap >= 85 * min_union
        )

    a, b, _ = CountTree(
        counts.astype(np.uint8), sizes, cells, sides, labels
    ).surviving_pairs(85)
    expected = [pair for pair in combinations(range(300), 2) if is_candidate(*pair)]
    assert (
        expected
        and sorted(zip(np.minimum(a, b), np.maximum(a, b), strict=True)) == expected
    )


def test_overlap_bound_holds_for_saturated_counts():
    counts = np.full((2, 4), 255, np.uint8)
    zeros = np.zeros(2, int)
    tree = CountTree(counts, np.array([90_000, 91_000]), zeros, zeros, np.arange(2))
    assert len(tree.surviving_pairs(90)[0]) == 1


def test_spanning_forest_prefers_earlier_edges():
    a, b = np.array([[0, 1], [2, 3], [1, 2], [0, 3], [0, 2], [4, 5]]).T
    assert sorted(find_spanning_edges(a, b, 7)) == [0, 1, 2, 5]


def test_connected_components_merges_chains_and_stars_across_tasks(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(70, 99)), (65, 65)]
    roots_df = connected_components(
        create_small_df(spark, edges, "a long, b long"), edges_per_task=30
    )
    expected_roots = {
        node: min(component) for node, component in enumerate(groups_of(100, edges))
    }
    assert to_multiset(roots_df) == to_multiset(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )
