"""Joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from paceline.runtime.scratch import materialize
from paceline.runtime.sizing import (
    is_broadcastable_by_count,
    fits_broadcast,
    get_shuffle_partitions,
)

_RANGE_SALT_BITS = 16
_FILTER_WORDS = 1 << 20


def range_salt(seq_column: str) -> Column:
    """Return a salt based on sequence number ranges, so that only long sequences are split."""
    return shiftright(seq_column, _RANGE_SALT_BITS)


def _bitmap(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a broadcast bitmap of the hashed keys in `keys_df` and a join condition to probe it."""
    schema = rows.schema.toNullable()
    key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in keys))
    word_index = pmod(shiftright(key_hash, 6), _FILTER_WORDS)
    bit_index = pmod(key_hash, 64).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    return broadcast(bitmap_df), (word_index == col("_word")) & (
        getbit("_bits", bit_index) == 1
    )


def prefilter(rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df`, without shuffling `rows`.

    There are no false negatives. Only a bitmap of at most a million words is broadcast. Beyond
    tens of millions of keys it saturates, and the false positive rate rises.
    """
    return rows.join(*_bitmap(rows, keys_df, keys), "left_semi")


def split_by_prefilter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that `prefilter` keeps and the rows that it drops."""
    bitmap = _bitmap(rows, keys_df, keys)
    return rows.join(*bitmap, "left_semi"), rows.join(*bitmap, "left_anti")


def salted_semi_join(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Return the rows whose keys are in `keys_df`, salting the join key with `salt_by`.

    A plain semi join would send a hot key to one task. Adaptive execution does not split that
    task when the next step groups by a superset of the key, and so reuses the partitioning.
    A small key set is broadcast, which avoids shuffling the rows. Otherwise each key is replicated
    only for the salts that occur with it, so the replicated keys never outnumber the rows.
    """
    keys_df = materialize(keys_df.select(*keys))
    if is_broadcastable_by_count(keys_df):
        return rows.join(broadcast(keys_df), list(keys), "left_semi").select(
            *rows.columns
        )
    salt = pmod(F.hash(salt_by), get_shuffle_partitions(rows.sparkSession))
    salted_df = prefilter(rows, keys_df, keys).withColumn("_salt", salt)
    salted_keys_df = (
        salted_df.select(*keys, "_salt")
        .distinct()
        .join(keys_df, list(keys), "left_semi")
    )
    return salted_df.join(salted_keys_df, [*keys, "_salt"], "left_semi").select(
        *rows.columns
    )


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key with `salt_by`.

    A lookup row is replicated only for the salts that occur with its key, so rare keys cost nothing
    extra. `rows` is read twice, the first time only for its keys and salts. Salting is skipped if
    the table is small enough for Spark to broadcast.
    """
    if fits_broadcast(table):
        return rows.join(table, list(keys), "left")
    salted_df = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), get_shuffle_partitions(rows.sparkSession))
    )
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def sparse_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Column | str
) -> DataFrame:
    """Like `lookup`, for a table that few rows match. Most unmatched rows skip the shuffle."""
    if fits_broadcast(table):
        return rows.join(table, list(keys), "left")
    bitmap = _bitmap(rows, table, keys)
    joined_df = lookup(rows.join(*bitmap, "left_semi"), table, keys, salt_by)
    return joined_df.unionByName(
        rows.join(*bitmap, "left_anti"), allowMissingColumns=True
    )


def deduplicate_for_keys(
    rows: DataFrame, duplicate_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate rows, assuming only the keys in `duplicate_keys_df` have duplicates.

    Most other rows skip the shuffle.
    """
    bitmap = _bitmap(rows, duplicate_keys_df, keys)
    return (
        rows.join(*bitmap, "left_semi")
        .distinct()
        .unionByName(rows.join(*bitmap, "left_anti"))
    )
