"""Top-N and latest-version selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based rank as `place`.

    Spark also applies the limit before the shuffle, so a hot key sends only `n` rows from
    each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(col("place") <= n)


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest version for each key."""
    return top_n_per_key(df, keys, [desc(version_column)], 1).drop("place")


def filter_newer_versions(
    incoming_df: DataFrame,
    stored_df: DataFrame,
    keys: Sequence[str],
    version_column: str,
) -> DataFrame:
    """Return each key's latest incoming row, if the key is new or its stored version is older.

    The stored table is first filtered to the incoming keys, so a small batch never shuffles it.
    """
    matched_df = stored_df.join(
        incoming_df.select(*keys).distinct(), list(keys), "left_semi"
    )
    stored_versions_df = matched_df.select(
        *keys, col(version_column).alias("_stored_version")
    )
    is_newer = coalesce(col(version_column) > col("_stored_version"), lit(True))
    latest_df = get_latest_versions(incoming_df, keys, version_column)
    return (
        latest_df.join(stored_versions_df, list(keys), "left")
        .where(is_newer)
        .select(*incoming_df.columns)
    )
