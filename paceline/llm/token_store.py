"""Storage for a corpus as one array of token ids, with Elias-Fano encoded document boundaries.

The array is split at document boundaries into blocks of a few megabytes. Each block stores its
`ids` as little-endian unsigned integers of `id_bytes` bytes, plus two `EliasFano` sequences: the
document `boundaries`, and the `doc_ids` as deltas from `first_doc_id`. There is no offset table.

Blocks are written as Parquet rows under `blocks`, so Spark can commit them on any file system and
task retries leave no orphaned files. A block's `offset` is its position within its shard, in
tokens. The `shards` directory is written last and records each shard's `shard_start`.
"""

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id, xxhash64

from paceline.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    split_batches,
    map_wide_rows,
    write_large_rows,
)
from paceline.llm.elias_fano import EliasFano
from paceline.llm.tokenizing import Encoder

_BLOCK_SCHEMA = (
    "offset long, n_ids long, first_doc_id long, last_doc_id long, id_bytes long, "
    "doc_ids binary, boundaries binary, ids binary"
)
_SHARD_SCHEMA = "shard int, shard_start long"


def _pack_block(
    doc_ids: pa.Array, token_ids: np.ndarray, boundaries: np.ndarray, offset: int
) -> dict:
    valid_doc_ids = doc_ids.drop_null().to_numpy()
    return {
        "offset": [offset],
        "n_ids": [len(token_ids)],
        "first_doc_id": doc_ids[:1],
        "last_doc_id": doc_ids.slice(max(len(valid_doc_ids) - 1, 0), 1),
        "id_bytes": [token_ids.itemsize],
        "doc_ids": [
            EliasFano.encode(
                (valid_doc_ids - valid_doc_ids[:1]).view(np.uint64)
            ).to_bytes()
        ],
        "boundaries": [EliasFano.encode(boundaries).to_bytes()],
        "ids": [token_ids.tobytes()],
    }


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    `path` must be new. `tokenizer_file` is a `tokenizers` definition file on the driver.

    Every row is written, including duplicates. Ties on `doc_id` are broken by a hash of the text,
    and null ids sort last. A null or empty text produces only `end_id`, long texts are never
    truncated, and an empty DataFrame produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def encode_batches(batches: Batches) -> Batches:
        worker_state, offset = broadcast_state.value, 0
        for chunk in split_batches(batches, "text"):
            if "encoder" not in worker_state:
                worker_state["encoder"] = Encoder(worker_state["definition"], end_id)
            token_ids, boundaries = worker_state["encoder"].encode(chunk["text"])
            yield pa.record_batch(
                _pack_block(chunk["doc_id"], token_ids, boundaries, offset)
            )
            offset += len(token_ids)

    keyed_docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tiebreak")
    )
    sort_keys = (col("doc_id").asc_nulls_last(), col("tiebreak"))
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks = map_wide_rows(sorted_docs, encode_batches, _BLOCK_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    write_large_rows(blocks, f"{path}/blocks")

    # The unpartitioned window is safe: it has only one row per partition written above.
    shard_sizes = (
        _read_blocks(spark, path).groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCK_SCHEMA}, shard int").parquet(f"{path}/blocks")


def _unpack_block(block: dict, requested_doc_ids: Sequence[int] | None) -> dict:
    boundaries, deltas = (
        EliasFano.from_bytes(block[name]) for name in ("boundaries", "doc_ids")
    )
    doc_ids = np.full(boundaries.size - 1, block["first_doc_id"] or 0)
    doc_ids[: deltas.size] += deltas.select(np.arange(deltas.size)).view(np.int64)
    doc_indices = np.arange(len(doc_ids))
    if requested_doc_ids is not None:
        doc_indices = np.flatnonzero(np.isin(doc_ids[: deltas.size], requested_doc_ids))

    starts, ends = (
        boundaries.select(doc_indices + step).astype(np.int64) for step in (0, 1)
    )
    token_ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}")
    selected_tokens = np.concatenate(
        [token_ids[:0], *(token_ids[a:b] for a, b in zip(starts, ends))], dtype="<u4"
    )
    return {
        "shard": np.full(len(doc_indices), block["shard"], np.int32),
        "doc_id": pa.array(doc_ids[doc_indices], mask=doc_indices >= deltas.size),
        "offset": block["offset"] + starts,
        "n_tokens": ends - starts,
        "ids": to_binary_array(selected_tokens, lengths_to_offsets(ends - starts)),
    }


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all stored documents, or only `doc_ids`, skipping blocks that cannot contain them.

    The result has `doc_id`, `start` (the global token offset), `n_tokens` (including the end
    token) and `ids`, packed as little-endian unsigned 32-bit integers.
    """
    blocks = _read_blocks(spark, path)
    if doc_ids is not None:
        doc_ids, first_id, last_id = (
            list(doc_ids),
            col("first_doc_id"),
            col("last_doc_id"),
        )
        in_range = (first_id <= max(doc_ids, default=0)) & (
            last_id >= min(doc_ids, default=0)
        )
        blocks = blocks.where(
            in_range & exists(lit(doc_ids), lambda i: i.between(first_id, last_id))
        )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for index in range(batch.num_rows):
                yield pa.record_batch(
                    _unpack_block(batch.slice(index, 1).to_pylist()[0], doc_ids)
                )

    schema = "shard int, doc_id long, offset long, n_tokens long, ids binary"
    shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    start = (col("shard_start") + col("offset")).alias("start")
    decoded_docs = map_wide_rows(blocks, decode_batches, schema).join(shards, "shard")
    return decoded_docs.select("doc_id", start, "n_tokens", "ids")
