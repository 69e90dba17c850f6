"""Content-based quality labels for web pages, used to estimate host reputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, when

from paceline.llm.text_statistics import MIN_WORDS, compute_text_statistics

MAX_REPEAT_RATIO = 0.6
MAX_SYMBOLS_PER_WORD = 0.1
MAX_UPPERCASE_RATIO = 0.4

_MARKUP_PATTERN = r"(?is)<(script|style|title)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"


def extract_visible_text(html: Column) -> Column:
    """Replace each HTML script, style, title, comment, tag and entity with a space."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def label_pages(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and a `bad` flag for excessive repetition, uppercase or symbols.

    The flag is null for pages with fewer than `MIN_WORDS` words, including null or empty `html`.
    """
    text = extract_visible_text(col("html")).alias("text")
    statistics = compute_text_statistics(pages.select("page_id", "url", text))
    is_bad = (
        (col("n_repeat_words") > MAX_REPEAT_RATIO * col("n_words"))
        | (col("n_symbols") > MAX_SYMBOLS_PER_WORD * col("n_words"))
        | (col("n_upper") > MAX_UPPERCASE_RATIO * col("word_chars"))
    )
    label = when(col("n_words") >= MIN_WORDS, is_bad)
    return statistics.select("page_id", "url", label.alias("bad"))
