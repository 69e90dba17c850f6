"""Positional inverted index of a corpus, used for benchmark decontamination.

The index is partitioned by document and stored as Parquet. Each row is a segment covering a few
megabytes of whole texts: their `documents`, their `terms`, the posting `counts` per term, and the
delta-encoded postings in `gaps`. Posting lists are therefore always intersected within one row:
neither indexing nor searching shuffles postings, and frequent terms are spread over all segments.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from paceline.llm.arrays import (
    Batches,
    split_batches,
    to_list_array,
    map_wide_rows,
    write_large_rows,
)
from paceline.llm.postings import Segment, Windows, build_postings
from paceline.llm.words import ALPHANUMERIC, split_words
from paceline.sources.store import Warehouse

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
SEGMENT_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 8 << 20

_SEGMENT_SCHEMA = (
    "documents array<struct<doc_id: long, n_words: long>>, terms array<binary>, "
    "counts array<int>, gaps binary"
)
_MATCH_SCHEMA = (
    "segment long, slot long, doc_id long, item_id string, start long, end long"
)


def build_index(docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Index every word in the `text` column and write the segments to a new path.

    Each row is a separate document, including duplicates and rows with a null `doc_id`. Null or
    empty text has no words, long text is never split or truncated, and empty input produces no
    segments. Other columns are ignored.
    """

    def build_segments(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", segment_bytes):
            words = split_words(chunk["text"], ALPHANUMERIC)
            counts, gaps = build_postings(words)
            documents = pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.lengths}
            )
            list_fields = {
                "documents": documents.to_struct_array(),
                "terms": words.vocabulary,
                "counts": counts.astype(np.int32),
            }
            columns = {
                name: to_list_array(values, [0, len(values)])
                for name, values in list_fields.items()
            }
            yield pa.record_batch(columns | {"gaps": [gaps.tobytes()]})

    segments = map_wide_rows(
        docs.select(col("doc_id").cast("long"), "text"), build_segments, _SEGMENT_SCHEMA
    )
    write_large_rows(
        segments.withColumn("segment", monotonically_increasing_id()), path
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments written by `build_index`."""
    return spark.read.schema(f"{_SEGMENT_SCHEMA}, segment long").parquet(path)


def _search_segment(
    row: pa.StructScalar, windows: Windows, item_ids: pa.Array, slop: int
) -> dict:
    doc_ids, lengths = row["documents"].values.flatten()
    counts = row["counts"].values.to_numpy()
    gaps = np.frombuffer(row["gaps"].as_buffer(), "<u4")
    segment = Segment(row["terms"].values, counts, gaps, lengths.to_numpy())
    item_indices, starts, ends = segment.search(windows, slop).T
    doc_indices = segment.text_at(starts)
    return {
        "segment": np.full(len(doc_indices), row["segment"].as_py()),
        "slot": doc_indices,
        "doc_id": doc_ids.take(doc_indices),
        "item_id": item_ids.take(item_indices),
        "start": starts - segment.text_bounds[doc_indices],
        "end": ends - segment.text_bounds[doc_indices],
    }


def _search_block(
    index: DataFrame, items: DataFrame, window_words: int, slop: int
) -> DataFrame:
    broadcast_items = index.sparkSession.sparkContext.broadcast(items.toArrow())

    def search_partition(batches: Batches) -> Batches:
        item_ids, texts = (
            column.combine_chunks() for column in broadcast_items.value.columns
        )
        windows = Windows.of(split_words(texts, ALPHANUMERIC), window_words)
        for batch in batches:
            for row in batch.to_struct_array():
                yield pa.record_batch(_search_segment(row, windows, item_ids, slop))

    return map_wide_rows(index, search_partition, _MATCH_SCHEMA)


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Find indexed passages that match `window_words` consecutive words of an item's `text`.

    Shorter items must match in full, and items without words match nothing. `slop` is the number
    of extra words allowed within a window; 0 requires an exact phrase match. Overlapping matches
    are merged into one row with `doc_id`, `item_id` (cast to string; null becomes empty), and the
    word offsets `start` and `end` (exclusive). `segment` and `slot` disambiguate duplicate doc IDs.

    Items are broadcast in blocks of about `block_bytes`, with one index scan per block.
    """
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items = items.select(item_id, "text").distinct()
    (total_bytes,) = items.agg(
        F.sum(octet_length(concat_ws(" ", *items.columns)))
    ).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    block_id = pmod(xxhash64(*items.columns), num_blocks)
    block_results = (
        _search_block(index, items.where(block_id == n), window_words, slop)
        for n in range(num_blocks)
    )
    return reduce(DataFrame.unionByName, block_results)


def _count_covered_words(spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        word_count = acc["words"] + max_end - greatest(acc["reach"], span["start"])
        return struct(word_count.alias("words"), max_end.alias("reach"))

    initial = struct(*(lit(0).cast("long").alias(name) for name in ("words", "reach")))
    return aggregate(sort_array(spans), initial, add_span)["words"]


def summarize_contamination(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Aggregate the output of `find_passages` for every indexed document.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any passage), the sorted distinct
    `item_ids` and `contaminated`, which is true when `n_hit` is nonzero and at least
    `CONTAMINATED_PERCENT` percent of `n_words`.
    """
    hits = passages.groupBy("segment", "slot").agg(
        _count_covered_words(collect_set(struct("start", "end"))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    documents = index.select(
        "segment", posexplode("documents").alias("slot", "document")
    )
    n_hit = coalesce("n_hit", lit(0))
    n_words = col("document.n_words")
    return documents.join(hits, ["segment", "slot"], "left").select(
        "document.*",
        n_hit.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= CONTAMINATED_PERCENT * n_words)).alias(
            "contaminated"
        ),
    )


def index_and_check_contamination(
    docs: DataFrame, items: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Publish the `phrase_index` table and summarize contamination using exact n-gram matches."""
    path = warehouse.table("phrase_index").publish(
        lambda output_dir: build_index(docs, output_dir)
    )
    index = read_index(docs.sparkSession, path)
    return summarize_contamination(index, find_passages(index, items))
