"""Partition sets into cells of bounded size so that every similar pair shares at least one cell.

Sets that share one of their rarest shingles belong to the neighbourhood of the smallest such set,
its `pivot`. Large neighbourhoods are split into tiles, and each cell contains one or two tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from paceline.llm.count_tree import BOTH_SIDES
from paceline.operators.joins import lookup
from paceline.runtime.scratch import materialize

_MAX_HOT_SHINGLES = 50_000


def find_neighbourhoods(postings: DataFrame) -> DataFrame:
    """Return distinct (`pivot`, `node`) memberships from rows of `node`, `size` and `shingle`."""
    sort_key = shiftleft("size", 32) + F.hash("node")
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(min_by("node", sort_key).alias("pivot"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    # Broadcast-join the hot shingles to avoid skew. At most _MAX_HOT_SHINGLES can exceed the
    # threshold, and the remaining shingles are too infrequent to overload a task.
    (num_postings,) = shared_shingles.agg(F.sum("holders")).first()
    hot_shingles = broadcast(
        shared_shingles.where(col("holders") > (num_postings or 0) / _MAX_HOT_SHINGLES)
    )
    cold_members = postings.join(hot_shingles, "shingle", "left_anti").join(
        shared_shingles, "shingle"
    )
    members = postings.join(hot_shingles, "shingle").unionByName(cold_members)
    return materialize(members.select("pivot", "node").distinct())


def with_large_neighbourhood_sizes(members: DataFrame, threshold: int) -> DataFrame:
    """Add a `members` column: the neighbourhood size if it exceeds `threshold`, otherwise null."""
    sizes = members.groupBy("pivot").agg(count("*").alias("members"))
    return lookup(
        members, sizes.where(col("members") > threshold), ["pivot"], salt_by="node"
    )


def _tile_id(num_tiles: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("node", "pivot", lit(seed)), num_tiles)


def _cell_id(*tile_ids: Column) -> Column:
    return xxhash64("pivot", *tile_ids).alias("cell")


def assign_overlapping_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign cells that cover a subset of pairs, enough to connect near-duplicates cheaply.

    Each member is hashed to up to two tiles of its neighbourhood, and each tile is a cell.
    `is_whole` flags the neighbourhoods that fit in a single tile.
    """
    num_tiles = coalesce(ceil(2 * col("members") / tile_sets), lit(1))
    tile_ids = explode(
        array_distinct(array(_tile_id(num_tiles, 0), _tile_id(num_tiles, 1)))
    )
    assignments = with_large_neighbourhood_sizes(members, tile_sets).withColumn(
        "tile", tile_ids
    )
    return assignments.select(
        *members.columns,
        _cell_id(col("tile")),
        lit(BOTH_SIDES).alias("side"),
        col("members").isNull().alias("is_whole"),
    )


def assign_covering_tiles(members: DataFrame, tile_sets: int) -> DataFrame:
    """Assign cells that cover every pair of neighbourhood members with different `label` values.

    Members with the most frequent label get dedicated tiles, which are never paired with each
    other. The cost of a large, already connected group is therefore linear rather than quadratic.
    """
    label_stats = (
        members.groupBy("pivot", "label")
        .count()
        .groupBy("pivot")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "label")).alias("commonest"),
        )
        .where(col("members") > col("commonest.count"))
    )
    dominant_count = when(col("members") > tile_sets, col("commonest.count")).otherwise(
        0
    )
    num_dominant_tiles = ceil(dominant_count / tile_sets)
    num_mixed_tiles = ceil((col("members") - dominant_count) / tile_sets)
    is_dominant = (dominant_count > 0) & (col("label") == col("commonest.label"))
    tile = when(is_dominant, num_mixed_tiles + _tile_id(num_dominant_tiles)).otherwise(
        _tile_id(num_mixed_tiles)
    )
    num_paired_tiles = when(is_dominant, num_mixed_tiles).otherwise(
        num_mixed_tiles + num_dominant_tiles
    )
    assignments = (
        lookup(members, label_stats, ["pivot"], salt_by="node")
        .where(col("members").isNotNull())
        .select(
            "*",
            tile.alias("own"),
            explode(sequence(lit(0), num_paired_tiles - 1)).alias("other"),
        )
    )
    tile, paired_tile = col("own"), col("other")
    side = (
        when(tile < paired_tile, -1)
        .when(tile > paired_tile, 1)
        .otherwise(BOTH_SIDES)
        .alias("side")
    )
    return assignments.select(
        *members.columns,
        _cell_id(least(tile, paired_tile), greatest(tile, paired_tile)),
        side,
    )
