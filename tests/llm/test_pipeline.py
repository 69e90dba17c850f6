"""Test each corpus pipeline stage, and check that every job handles empty tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from paceline.cli import discover_jobs
from paceline.llm import jobs, stages
from paceline.runtime.sizing import create_small_df
from paceline.sources.store import Warehouse
from tests.llm.texts import documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "benchmark"):
        schema = pq.read_schema(f"{small_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean = {i: generate_text(i, 200) for i in range(100)}
    # Add synthetic low-quality documents, duplicates and a leaked benchmark item.
    low_quality = {
        i: generate_text(i, 200).upper().replace(" ", "!! ") for i in range(100, 120)
    }
    duplicates = {120: clean[1], 121: f"{clean[1]} da", 122: f"ko {clean[2]}"}
    benchmark_text = generate_text(500, 30)
    contaminated = {130: f"{generate_text(130, 150)} {benchmark_text}"}
    texts = [
        *(clean | low_quality | duplicates | contaminated).items(),
        *edge_case_rows(),
    ]
    rows = [(i, text, "rare" if i in range(80, 100) else None) for i, text in texts]
    quality_labels = [(i, int(i in clean)) for i in range(0, 120, 2)]
    tables = {
        "documents": documents(spark, rows, "source string"),
        "labels": create_small_df(spark, quality_labels, "doc_id long, quality int"),
        "benchmark": create_small_df(
            spark, [(0, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    exported_df = stages.run_stages(
        spark, corpus_pipeline.STAGES, str(tmp_path), warehouse.root
    )
    stage_dfs = [
        warehouse.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(docs_df.columns == tables["documents"].columns for docs_df in stage_dfs)
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row.doc_id for row in docs_df.collect()) for docs_df in stage_dfs
    )

    assert {row[0] for row in rows} - set(filtered) == {*low_quality, None}
    assert filtered - deduplicated == Counter([*duplicates, 8999]) and set(
        deduplicated.values()
    ) == {1}
    assert deduplicated - decontaminated == Counter(list(contaminated))
    assert {mixed[i] for i in range(80, 100)} == {2} and {
        mixed[i] for i in range(80)
    } == {0, 1}
    assert Counter(row.doc_id for row in exported_df.collect()) == mixed


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    exported_df = corpus_pipeline.run(spark, empty_dir)
    assert exported_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert exported_df.collect() == []


@pytest.mark.parametrize("name", sorted(discover_jobs(jobs)))
def test_job_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert discover_jobs(jobs)[name](spark, empty_dir).collect() == []
