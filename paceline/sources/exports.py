"""File exports for tools outside Spark."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_date

from paceline.sources.store import StoredTable

# Maps column names to the headers of the dashboard's attribution file.
_ATTRIBUTION_HEADER = {
    "feature": "Feature",
    "impact": "Impact",
    "feature_value": "Feature_Value",
}


def export_attributions(attributions: DataFrame, table: StoredTable) -> str:
    """Write attributions as semicolon-delimited CSV with a header, and return the directory."""
    df = attributions.select(
        *(col(c).alias(name) for c, name in _ATTRIBUTION_HEADER.items())
    )
    return table.publish(df.write.options(sep=";", header=True).csv)


def export_features(features_df: DataFrame, table: StoredTable) -> DataFrame:
    """Write features with `date` as a midnight UTC timestamp, for tools without a date type."""
    midnight_utc = timestamp_seconds(unix_date("date").cast("bigint") * 86_400)
    return table.replace(features_df.withColumn("date", midnight_utc))
