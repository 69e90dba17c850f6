"""Extract summaries, samples and field statistics from pre-decoded files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    max_by,
    struct,
    when,
)

from paceline.functions.fields import (
    field_value,
    has_field,
    other_fields,
    parse_timestamp,
    parse_number,
)
from paceline.functions.numbers import coalesce_nonzero
from paceline.operators.sequences import Sequences
from paceline.schemas import DECODED_FILE_KEY

# Activity-level message types. Later types overwrite earlier ones.
_SUMMARY_MESSAGES = ["session", "file_id", "unknown_79"]

# Fields included in an activity summary.
_SUMMARY_FIELDS = (
    "start_time",
    "avg_temperature",
    "unknown_110",
    "total_distance",
    "total_ascent",
    "avg_speed",
    "avg_power",
    "normalized_power",
    "max_power",
    "threshold_power",
    "avg_cadence",
    "avg_heart_rate",
    "max_heart_rate",
    "manufacturer",
    "unknown_0",
    "unknown_1",
    "unknown_11",
)
_TEXT_FIELDS = ("unknown_110", "manufacturer")

# Fields read only from the last session, mapped to their (preferred, fallback) source fields.
_LAST_SESSION_FIELDS = {
    "total_ascent": ("enhanced_total_ascent", "total_ascent"),
    "avg_speed": ("avg_speed", "enhanced_avg_speed"),
}

_CHANNELS = ("power", "heart_rate", "cadence")


def merge_summaries(messages: DataFrame) -> DataFrame:
    """Build one summary per file from the latest value of each field, even if it is null."""
    entries = col("entries")
    msg_type = col("message_name")
    write_order = struct(
        array_position(lit(_SUMMARY_MESSAGES), msg_type), "message_seq"
    )

    def get_latest_value(name: str) -> Column:
        if name in _LAST_SESSION_FIELDS:
            values = (
                parse_number(field_value(entries, n))
                for n in _LAST_SESSION_FIELDS[name]
            )
            return max_by(
                coalesce_nonzero(*values), when(msg_type == "session", write_order)
            )
        text = max_by(
            field_value(entries, name), when(has_field(entries, name), write_order)
        )
        if name in _TEXT_FIELDS:
            return text
        return parse_timestamp(text) if name == "start_time" else parse_number(text)

    summaries = (
        messages.where(msg_type.isin(_SUMMARY_MESSAGES))
        .groupBy(*DECODED_FILE_KEY)
        .agg(*(get_latest_value(name).alias(name) for name in _SUMMARY_FIELDS))
    )
    return (
        messages.select(*DECODED_FILE_KEY)
        .distinct()
        .join(summaries, DECODED_FILE_KEY, "left")
    )


def record_samples(messages: DataFrame) -> DataFrame:
    """Parse each record message into a typed sample, keeping unmapped fields in `extras`."""
    entries = col("entries")
    raw_records = messages.where(col("message_name") == "record").select(
        *DECODED_FILE_KEY,
        "message_seq",
        field_value(entries, "timestamp").alias("ts"),
        *(field_value(entries, name).alias(name) for name in _CHANNELS),
        has_field(entries, "heart_rate").alias("names_hr"),
        other_fields(entries, ["timestamp", *_CHANNELS]).alias("extras"),
    )
    parsed_channels = {name: parse_number(col(name)) for name in _CHANNELS}
    records = raw_records.withColumns(
        {"ts": parse_timestamp(col("ts")), **parsed_channels}
    )
    file_flags = {"has_hr": col("names_hr")}
    sequences = Sequences.of(
        records, DECODED_FILE_KEY, "message_seq", anywhere=file_flags
    )
    return sequences.result().select(
        *DECODED_FILE_KEY,
        col("position").alias("seq"),
        "ts",
        *_CHANNELS,
        "has_hr",
        "extras",
    )


def count_fields(messages: DataFrame) -> DataFrame:
    """Compute entry, file and athlete counts and value statistics per message type and field.

    Totals roll up from file to athlete to field. This counts distinct files and athletes without
    the row expansion caused by multiple distinct counts in a single aggregation.
    """
    field_key = ["message_name", "field_name"]
    entries = (
        messages.distinct()
        .select(
            *DECODED_FILE_KEY,
            "message_name",
            inline("entries").alias("field_name", "value"),
        )
        .where(col("field_name").isNotNull())
        .withColumn("number", parse_number(col("value")))
    )
    per_file = entries.groupBy(*field_key, *DECODED_FILE_KEY).agg(
        count("*").alias("entry_count"),
        count_if(col("value").isNull()).alias("null_count"),
        count("number").alias("number_count"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max(length("value")).alias("max_length"),
    )
    entry_count = F.sum("entry_count").alias("entry_count")
    value_stats = [
        F.sum("null_count").alias("null_count"),
        F.sum("number_count").alias("number_count"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        F.max("max_length").alias("max_length"),
    ]
    per_athlete = per_file.groupBy(*field_key, "athlete_id").agg(
        entry_count, count("*").alias("file_count"), *value_stats
    )
    return per_athlete.groupBy(*field_key).agg(
        entry_count,
        F.sum("file_count").alias("file_count"),
        count("*").alias("athlete_count"),
        *value_stats,
    )
