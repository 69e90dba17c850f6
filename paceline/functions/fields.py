"""Extract and parse the name-value entries of a decoded device message."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    get,
    lit,
    reverse,
    size,
    sort_array,
    when,
)

from paceline.schemas import ENTRIES_TYPE

_NUMBER_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_TIMESTAMP_PATTERN = (
    r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z *\z"
)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal as a double. Input like `None`, `nan`, `inf` or `1,5` returns null."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp formatted like `2024-11-05T07:30:00Z`; otherwise return null."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def has_field(entries: Column, name: str) -> Column:
    """Check whether the message has an entry with this name, even if its value is null."""
    return coalesce(array_contains(entries["name"], name), lit(False))


def field_value(entries: Column, name: str) -> Column:
    """Return the value of the last entry with this name, or null if there is none."""
    position_from_end = array_position(reverse(entries["name"]), name).cast("int")
    return get(entries["value"], size(entries) - position_from_end)


def other_fields(entries: Column, known_names: Sequence[str]) -> Column:
    """Return the last entry for each name not in `known_names`, sorted by name.

    The result is an empty array rather than null when there are no such entries.
    """
    reversed_names = reverse(entries["name"])

    def should_include(entry: Column, index: Column) -> Column:
        is_last = array_position(reversed_names, entry["name"]) == size(entries) - index
        return ~entry["name"].isin(*known_names) & is_last

    return coalesce(
        sort_array(F.filter(entries, should_include)), array().cast(ENTRIES_TYPE)
    )
