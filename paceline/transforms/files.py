"""Transforms that decode uploaded device files into typed summaries and samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    nullif,
    sha2,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from paceline.functions.names import file_name, file_stem, has_fit_extension
from paceline.functions.numbers import coalesce_nonzero
from paceline.runtime.scratch import materialize
from paceline.schemas import ACTIVITY_KEY, FILE_SAMPLES, FILE_SUMMARIES
from paceline.sources.fit import (
    decode_content,
    fit_instant,
    manufacturer_name,
    unpack_records,
)


def list_files(files: DataFrame) -> DataFrame:
    """List file names and sizes, linking duplicates to the athlete's earliest identical file.

    File content is read once and never shuffled; duplicates are matched by SHA-256 digest.
    """
    path = col("path")
    listing = materialize(
        files.select(
            "file_id",
            "athlete_id",
            file_name(path).alias("source_file"),
            file_stem(path).alias("activity_id"),
            has_fit_extension(path).alias("is_fit"),
            (~path.contains("/")).alias("top_level"),
            length("content").cast("bigint").alias("size_bytes"),
            unhex(sha2("content", 256)).alias("digest"),
        )
    )
    content_key = ["athlete_id", "digest"]
    duplicate_groups = (
        listing.groupBy(*content_key)
        .agg(F.min("file_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    return listing.join(duplicate_groups, content_key, "left").select(
        *listing.drop("digest").columns, nullif("original", "file_id").alias("copy_of")
    )


def decode_files(
    files: DataFrame, keep_records: bool = True, stored: DataFrame | None = None
) -> DataFrame:
    """Decode each file once and add its ingestion status as `verdict`.

    The status is the decode error, if any. Otherwise it is `superseded` if `files` or the `stored`
    summaries hold a readable file with the same athlete and stem and a higher `file_id`, else `ok`.
    """
    contents = files.select("file_id", "athlete_id", "path", "content")
    decoded = materialize(
        decode_content(contents, keep_records).withColumn(
            "activity_id", file_stem("path")
        )
    )
    readable = decoded.where(col("fault").isNull()).select(*ACTIVITY_KEY, "file_id")
    if stored is not None:
        stored_versions = stored.join(readable, ACTIVITY_KEY, "left_semi")
        readable = readable.unionByName(stored_versions.select(*readable.columns))
    version_conflicts = (
        readable.groupBy(*ACTIVITY_KEY)
        .agg(F.max("file_id").alias("winner"), count("*").alias("rivals"))
        .where(col("rivals") > 1)
    )
    version_status = when(col("file_id") < col("winner"), "superseded").otherwise("ok")
    return decoded.join(version_conflicts, ACTIVITY_KEY, "left").select(
        *decoded.columns,
        file_name("path").alias("source_file"),
        coalesce("fault", version_status).alias("verdict"),
    )


def accepted_files(decoded: DataFrame) -> DataFrame:
    """Return the latest readable file for each activity."""
    return decoded.where(col("verdict") == "ok")


def rejected_files(decoded: DataFrame) -> DataFrame:
    """Return unreadable and superseded files with their rejection reason."""
    return decoded.where(col("verdict") != "ok").select(
        "file_id", *ACTIVITY_KEY, "path", col("verdict").alias("reason")
    )


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema))
    )


def file_summaries(accepted: DataFrame) -> DataFrame:
    """Return one typed summary per file, with distance in metres and speed in metres per second."""
    scaled = accepted.select(
        *ACTIVITY_KEY, "file_id", "source_file", "summary.*"
    ).withColumns(
        {
            "start_time": fit_instant(col("start_time")),
            "total_distance": col("total_distance") / 100,
            "avg_speed": coalesce_nonzero(col("avg_speed"), col("enhanced_avg_speed"))
            / 1000,
            "manufacturer": manufacturer_name(col("manufacturer")),
        }
    )
    return _cast_to_schema(scaled, FILE_SUMMARIES)


def file_samples(accepted: DataFrame) -> DataFrame:
    """Return one sample per record. Each file's rows stay contiguous and ordered without a sort."""
    records = unpack_records(
        accepted.select(*ACTIVITY_KEY, "has_hr", "source_file", "records")
    )
    return _cast_to_schema(
        records.withColumn("ts", fit_instant(col("timestamp"))), FILE_SAMPLES
    )


def ingest_report(decoded: DataFrame) -> DataFrame:
    """Count files, files that contributed samples, and ingested samples per `verdict`."""
    sample_count = when(col("verdict") == "ok", col("record_count")).otherwise(0)
    return decoded.groupBy("verdict").agg(
        count("*").alias("file_count"),
        count_if(sample_count > 0).alias("files_with_samples"),
        F.sum(sample_count).alias("sample_count"),
    )
