"""Exact shingle counts for the few texts where the sketch selected poor prefix shingles."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col, explode, row_number

from paceline.llm.arrays import to_list_array, map_texts
from paceline.llm.shingles import build_shingle_sets
from paceline.operators.joins import lookup
from paceline.runtime.scratch import materialize


def find_exact_prefix_shingles(
    texts: DataFrame, shingle_words: int, similarity_pct: int
) -> DataFrame:
    """Return `node`, set `size` and `shingle` for each text's rarest shingles within `texts`.

    Any two texts with at least `similarity_pct` percent similarity share a prefix shingle.
    Unlike the sketch, this shuffles all shingles.
    """

    def shingle_batch(batch: pa.Array) -> dict:
        hashes, offsets = build_shingle_sets(batch, shingle_words)
        return {
            "size": np.diff(offsets),
            "shingles": to_list_array(hashes.view(np.int64), offsets),
        }

    shingle_sets = map_texts(
        texts.select("node", "text"), shingle_batch, "size long, shingles array<long>"
    )
    shingles = materialize(shingle_sets).select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shared_counts = shingles.groupBy("shingle").count().where(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        asc_nulls_first("count"), "shingle"
    )
    return (
        lookup(shingles, shared_counts, ["shingle"], salt_by="node")
        .withColumn("rarer", row_number().over(frequency_window).cast("long") - 1)
        .where(100 * col("rarer") <= (100 - similarity_pct) * col("size"))
        .select(*shingles.columns)
    )
