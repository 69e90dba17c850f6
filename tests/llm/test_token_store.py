"""Round-trip tests for token files and their Elias-Fano offsets, with the tokenizer as reference."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from paceline.llm import jobs
from paceline.llm.elias_fano import EliasFano
from paceline.llm.token_store import read_tokens, write_tokens
from paceline.llm.tokenizing import Encoder
from tests.llm.texts import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    "a",
    "It",
    "'s",
    "'",
    "1",
    ".",
    ",",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
    "\u2003",
    "\u3000",
    "é",
    "à",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5)).map(sorted))
def test_elias_fano_serialization_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_elias_fano_meets_space_bound_and_validates_input():
    lengths = np.random.default_rng(0).lognormal(6, 1.5, 50_000).astype(np.int64) + 1
    offsets = np.cumsum(lengths)
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.2 + np.log2(lengths.mean())
    assert np.array_equal(encoded.select(np.arange(len(offsets))), offsets)
    with pytest.raises(IndexError):
        encoded.select([len(offsets)])
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode([2, 1])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(tokenizer_file, name):
    tokenizer_json = tokenizer_file.with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, end_id=70_000)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 70_000]
            for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_invalid_utf8_is_encoded_as_replacement_character(tokenizer_file, ids_of):
    # The invalid UTF-8 byte is deliberate, synthetic test input.
    invalid_utf8 = pa.array([b"a b\xffc d"]).view(pa.string())
    ids, _ = Encoder(tokenizer_file.read_text(encoding="utf-8"), end_id=2).encode(
        invalid_utf8
    )
    assert tuple(ids) == ids_of("a b\ufffdc d")


def test_documents_round_trip_in_id_order_across_shards(
    spark, tmp_path, tokenizer_file, ids_of
):
    id_edge_cases = [
        (-(2**63), "first"),
        (2**63 - 1, "last"),
        (7, "a second text of id 7"),
    ]
    rows = [
        *((i * 7 % 101, generate_text(i, i)) for i in range(101)),
        *id_edge_cases,
        *edge_case_rows(),
    ]
    path = str(tmp_path / "tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(documents(spark, rows), path, str(tokenizer_file), end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{path}/shards").count() > 1

    stored_rows = read_tokens(spark, path).orderBy("start").collect()
    decoded = (
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in stored_rows
    )
    assert to_multiset(decoded) == to_multiset(
        (doc_id, ids_of(text)) for doc_id, text in rows
    )
    sorted_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*sorted_doc_ids, None, None]
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows[:-1]]),
    ]
    filtered_rows = (
        read_tokens(spark, path, doc_ids=[7, 9003, 555]).orderBy("start").collect()
    )
    assert filtered_rows == [row for row in stored_rows if row.doc_id in (7, 9003)]


def test_token_export_job_reports_offsets_counts_and_checksums(
    spark, small_dir, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert to_multiset(jobs.token_export(spark, small_dir)) == to_multiset(expected)
