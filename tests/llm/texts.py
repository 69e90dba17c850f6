"""Synthetic text and table builders for the corpus tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from paceline.runtime.sizing import create_small_df

# Column names the operators use internally, added to inputs to expose name collisions.
CLASHING_COLUMNS = (
    "row",
    "size",
    "node",
    "score",
    "kept",
    "spans",
    "blob",
    "offset",
    "_salt",
)

_LEXICON = [
    a + b + c
    for a in "bdfgklmnprst"
    for b in "aeiou"
    for c in ("", "n", "re", "lo", "sk")
]
_ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(_LEXICON) + 1)]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    return " ".join(random.Random(seed).choices(_LEXICON, _ZIPF_WEIGHTS, k=n_words))


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, whitespace-only, duplicate, special-character and very long rows."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "one",
        "ÉCOLE École 😀 a\u00a0b \u2003 c\x00d\x1ce",
        "x" * 100_000,
        generate_text(9001, 30_000),
    ]
    duplicate = (first_id - 1, generate_text(9002, 40))
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        (None, generate_text(9003, 40)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text`, `extra_schema` and clashing columns in up to 3 partitions."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    clashing_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return (
        create_small_df(spark, rows, schema).withColumns(clashing_columns).coalesce(3)
    )


def labels(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a labels DataFrame with `doc_id` and `good` columns."""
    return create_small_df(spark, rows, "doc_id long, good boolean")


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of an input Parquet table as row tuples, without Spark."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").select(columns).to_pylist()
    return [tuple(row.values()) for row in rows]


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*(columns or rows.columns)).collect()
    return Counter(map(tuple, rows))


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    """Return all shingles of `size` words. Shorter, non-empty input yields a single shingle."""
    return [
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    ]
