"""Jobs that ingest device files and decoded messages into tables."""

from pyspark.sql import DataFrame, SparkSession

from paceline.schemas import ACTIVITY_KEY
from paceline.sources.store import Warehouse
from paceline.sources.tables import InputTables
from paceline.transforms import files, messages


def scan_activity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List uploaded files with their stems, sizes and exact duplicates, without decoding them.

    Returns one row per file. `copy_of` references the athlete's first upload with identical
    content, which shows how much of a batch is new.
    """
    return files.list_files(InputTables(spark, data_dir).activity_files)


def validate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every file and write the unreadable and superseded ones to `rejected_files`.

    Returns one row per file. `verdict` is `bad_header`, `truncated`, `bad_checksum` or
    `bad_record`, checked in that order, and otherwise `superseded` or `ok`. Errors are recorded so
    that one corrupt upload never fails the load.
    """
    decoded = files.decode_files(
        InputTables(spark, data_dir).activity_files, keep_records=False
    )
    Warehouse(spark, out_dir).replace("rejected_files", files.rejected_files(decoded))
    return decoded.select("file_id", *ACTIVITY_KEY, "verdict", "record_count")


def ingest_activities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load one typed summary per activity from its latest readable file.

    Activities are identified by file stem. Values keep the device's units and field names.
    Writes `summaries` and `rejected_files`.
    """
    decoded = files.decode_files(
        InputTables(spark, data_dir).activity_files, keep_records=False
    )
    outputs = Warehouse(spark, out_dir).replace_all(
        summaries=files.file_summaries(files.accepted_files(decoded)),
        rejected_files=files.rejected_files(decoded),
    )
    return outputs["summaries"]


def ingest_samples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the per-second records from each activity's latest readable file.

    `seq` preserves the record order within the file, since timestamps can jump or repeat. Corrupt
    files are skipped entirely to avoid partial rides. Writes `samples`, `rejected_files` and an
    `ingest_report` counting the files that produced samples.
    """
    decoded = files.decode_files(InputTables(spark, data_dir).activity_files)
    outputs = Warehouse(spark, out_dir).replace_all(
        samples=files.file_samples(files.accepted_files(decoded)),
        rejected_files=files.rejected_files(decoded),
        ingest_report=files.ingest_report(decoded),
    )
    return outputs["samples"]


def merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each file's decoded messages into one summary, keeping the last value of each field.

    Returns one row per file, even if it has no session. Strings that do not parse as plain numbers
    or timestamps become null.
    """
    return messages.merge_summaries(InputTables(spark, data_dir).file_messages)


def records_to_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert decoded record messages to typed samples, keeping unknown fields as strings.

    Returns one row per distinct record. `has_hr` distinguishes a heart-rate monitor that dropped
    out from one that was never worn, since scoring treats the two differently.
    """
    return messages.record_samples(InputTables(spark, data_dir).file_messages)


def field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields that devices write, including their fill rates and value ranges.

    Returns one row per message type and field name. Check this before adding a field to the schema.
    """
    return messages.count_fields(InputTables(spark, data_dir).file_messages)
