"""Test phrase and proximity search on the positional index against a full scan."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from paceline.llm import jobs, phrase_index
from paceline.runtime.sizing import create_small_df
from tests.llm.texts import (
    to_multiset,
    documents,
    lower,
    edge_case_rows,
    generate_text,
    read_table_rows,
    make_shingles,
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def scan(rows: list[tuple], items: list[tuple], window_size: int = 13) -> list[tuple]:
    """Return (doc_id, word count, matched word count, matched item IDs, contaminated) per row."""
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in make_shingles(tokenize(text), window_size):
            ids_by_window[window].add("" if item_id is None else str(item_id))
    report, lengths = [], set(map(len, ids_by_window))
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ids_by_window.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                tuple(sorted(matched_ids)),
                is_contaminated,
            )
        )
    return report


def find_slop_match_end(
    words: list[str], start: int, window: tuple, slop: int
) -> int | None:
    candidate = words[start : start + len(window) + slop]
    offset = 0
    for term in window:
        if candidate[0] != window[0] or term not in candidate[offset:]:
            return None
        offset = candidate.index(term, offset) + 1
    return start + offset


@pytest.fixture
def index_of(spark, tmp_path):
    def build(rows: list[tuple]):
        phrase_index.build_index(
            documents(spark, rows), str(tmp_path / "index"), segment_bytes=900
        )
        return phrase_index.read_index(spark, str(tmp_path / "index"))

    return build


def test_contamination_matches_full_scan(spark, index_of):
    long_item = generate_text(1, 40).split()
    items = [
        (10, " ".join(long_item)),
        (9, " ".join(long_item[5:25])),
        (2, "Short, ITEM!"),
        (2, "Short, ITEM!"),
        (None, "École"),
        (3, None),
        (4, "?!"),
    ]
    texts = [
        f"{generate_text(2, 50)} {' '.join(long_item[3:30]).upper()}",
        "-".join(long_item[:12]),
        " ".join(long_item[12:24]),
        f"{generate_text(3, 38)} short_item",
        f"{generate_text(3, 39)} short item",
        "short",
        "item short item short item",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    index = index_of(rows)
    benchmark_df = create_small_df(spark, items, "item_id long, text string")
    passages_df = phrase_index.find_passages(index, benchmark_df, block_bytes=150)
    report = phrase_index.summarize_contamination(index, passages_df).collect()
    actual = ((*row[:3], tuple(row.item_ids), row.contaminated) for row in report)
    assert to_multiset(actual) == to_multiset(scan(rows, items))
    assert {r.doc_id: r.contaminated for r in report if r.doc_id in (3, 4)} == {
        3: True,
        4: False,
    }


@pytest.mark.parametrize("slop", [0, 2])
def test_passages_exactly_cover_proximity_matches(spark, index_of, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randrange(40)) for _ in range(60)
    ]
    items = [rng.choices("abcde", k=length) for length in (1, 3, 4, 4, 7, 9)] + [
        ["a"] * 6
    ]
    expected = {
        (doc_id, str(item_id), position)
        for doc_id, words in enumerate(texts)
        for item_id, item in enumerate(items)
        for window in make_shingles(item, 4)
        for start in range(len(words))
        for position in range(
            start, find_slop_match_end(words, start, window, slop) or 0
        )
    }
    index = index_of(list(enumerate(map(" ".join, texts))))
    benchmark_df = create_small_df(
        spark, enumerate(map(" ".join, items)), "item_id long, text string"
    )
    passages = phrase_index.find_passages(
        index, benchmark_df, window_words=4, slop=slop
    ).collect()
    actual = (
        (p.doc_id, p.item_id, position)
        for p in passages
        for position in range(p.start, p.end)
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_empty_benchmark_reports_no_contamination(spark, warehouse):
    benchmark_df = create_small_df(spark, [], "item_id long, text string")
    report_df = phrase_index.index_and_check_contamination(
        documents(spark, [(1, "a b")]), benchmark_df, warehouse
    )
    assert [tuple(row) for row in report_df.collect()] == [(1, 2, 0, [], False)]


def test_benchmark_overlap_job_matches_full_scan(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    report = scan(rows, read_table_rows(medium_dir, "benchmark", "item_id", "text"))
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *counts, ids, is_contaminated in report
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(jobs.benchmark_overlap(spark, medium_dir)) == to_multiset(
        expected
    )
