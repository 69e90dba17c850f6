"""Utilities for processing Arrow batches with NumPy and summing arrays across partitions."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CELLS_PER_STRIPE = 1 << 12


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment `values[offsets[i]:offsets[i + 1]]`. Segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with total weight at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches by row into chunks of about `target_bytes` of `column` to limit memory use."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        total_bytes = ends.max(initial=0)
        # Split evenly so that a batch just over the target does not leave a tiny trailing chunk.
        split_points = np.linspace(
            0, total_bytes, max(round(total_bytes / target_bytes), 1) + 1
        )[1:]
        for start, stop in pairwise(
            np.unique([0, *np.searchsorted(ends, split_points, "right")])
        ):
            yield batch[start:stop]


def map_wide_rows(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow` to rows of kilobytes or more while keeping memory use low and stable.

    Each batch has several off-heap copies, so this sets a session-wide limit on bytes per batch
    unless one is already configured. Workers release unused Arrow memory after each task.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, str(_BATCH_BYTES)))

    @wraps(func)
    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(wrapper, schema)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.Array], dict], schema: str
) -> DataFrame:
    """Replace `text` with the columns that `kernel` computes from each chunk of complete texts."""
    passthrough_df = df.drop("text")
    columns = passthrough_df.columns

    def apply_kernel(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            yield pa.record_batch(
                {name: chunk[name] for name in columns} | kernel(chunk["text"])
            )

    fields = (
        passthrough_df.schema.toNullable().fields + StructType.fromDDL(schema).fields
    )
    return map_wide_rows(df, apply_kernel, StructType(fields))


def write_large_rows(df: DataFrame, path: str) -> None:
    """Write megabyte-sized rows as Parquet, in row groups small enough to read into memory."""
    options = {
        "compression": "zstd",
        "parquet.block.size": 16 << 20,
        "parquet.enable.dictionary": False,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    df.write.options(**options).parquet(path)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int, key: str | None = None
) -> Batches:
    """Coalesce batches to about `target_rows` rows without splitting runs of the same `key`."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            combined = pa.concat_batches(buffered)
            split_index = (
                pc.index(combined[key], combined[key][-1]).as_py() if key else num_rows
            )
            if split_index:
                yield combined[:split_index]
            buffered = [combined[split_index:]]
            num_rows = num_rows - split_index
    if num_rows:
        yield pa.concat_batches(buffered)


def sum_partition_arrays(
    df: DataFrame,
    aggregate_partition: Callable[[Batches], np.ndarray],
    size: int,
    dtype: type,
) -> np.ndarray:
    """Sum the arrays of `size` elements that `aggregate_partition` returns for each partition.

    The arrays are split into stripes, which are shuffled by offset and summed on the executors,
    so the driver collects only one array regardless of the number of partitions.
    """
    offsets = np.append(np.arange(0, size, _CELLS_PER_STRIPE), size)
    schema = "first_cell long, cells binary"

    def emit_stripes(batches: Batches) -> Batches:
        values = aggregate_partition(batches).astype(dtype, copy=False).ravel()
        if values.any():
            yield pa.record_batch(
                {"first_cell": offsets[:-1], "cells": to_binary_array(values, offsets)}
            )

    def sum_stripes(batches: Batches) -> Batches:
        sums = {}
        for batch in batches:
            for offset, stripe in zip(batch["first_cell"].to_pylist(), batch["cells"]):
                sums[offset] = sums.get(offset, 0) + np.frombuffer(
                    stripe.as_buffer(), dtype
                )
        for offset, stripe in sums.items():
            yield pa.record_batch({"first_cell": [offset], "cells": [stripe.tobytes()]})

    stripes_df = map_wide_rows(
        map_wide_rows(df, emit_stripes, schema).repartition("first_cell"),
        sum_stripes,
        schema,
    )
    total = np.zeros(size, dtype)
    for offset, stripe in stripes_df.collect():
        total[offset : offset + _CELLS_PER_STRIPE] = np.frombuffer(stripe, dtype)
    return total
