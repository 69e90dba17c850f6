"""Helpers for file, activity and label column names."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, substring_index


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension. A leading dot does not start one."""
    return regexp_replace(file_name(path), r"(?!\A)\.[^.]*\z", "")


def has_fit_extension(path: Column) -> Column:
    """Check whether the path ends in `.fit` (case-insensitive)."""
    return path.rlike(r"\.[Ff][Ii][Tt]\z")


def label_column(label: str) -> str:
    """Convert an interval label to a column name: `Z1/Coast (Easy)` becomes `z1_coast_easy`."""
    return re.sub(r"[\W_]+", "_", label.lower()).rstrip("_")
