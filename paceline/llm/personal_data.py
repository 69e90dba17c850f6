"""PII detection: find spans by regex, validate them, and score them by context keywords.

Detection is a single column expression of built-in functions, with no shuffle or Python UDFs.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    forall,
    greatest,
    least,
    left,
    lit,
    regexp_count,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from paceline.llm.spans import concat_non_null_arrays, find_matches, let, total

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.35


def _extract_digits(value: Column) -> Column:
    digits = regexp_extract_all(value, lit("[0-9]"), 0)
    return transform(digits, lambda digit: digit.cast("int"))


def _has_digit_count(value: Column, min_digits: int, max_digits: int) -> Column:
    return regexp_count(value, lit("[0-9]")).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in a string pass the Luhn checksum for payment cards."""

    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(index % 2 == 1, doubled).otherwise(digit)

    return total(transform(reverse(_extract_digits(value)), weight_digit)) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check whether an account number passes the IBAN checksum, with A-Z mapped to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), update_remainder
        )
        == 1
    )


def passes_routing_check(value: Column) -> Column:
    """Check whether nine digits pass the 3-7-1 checksum for US bank routing numbers."""
    weighted = zip_with(_extract_digits(value), lit([3, 7, 1] * 3), lambda a, b: a * b)
    return total(weighted) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    octet_pattern = "^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    A match of `pattern` that passes `is_valid` gets the base `score`. A nearby `supporting` keyword
    raises it by `CONTEXT_WEIGHT`, and an `opposing` keyword lowers it. Spans of a `core` kind are
    reported regardless of score. `marker` is a cheap prefilter regex that every match must contain.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    core: bool = False
    marker: str = "[0-9]"


# Context keywords that indicate a card number, a phone number, or a non-sensitive identifier.
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_SERIAL_WORDS = ("order", "invoice", "serial", "tracking", "isbn", "sku")

# Possessive quantifiers and lookbehinds do not change the matches. They keep matching linear and
# avoid stack overflows on runs of thousands of letters or digits.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        supporting=("email", "mail", "contact", "courriel", "correo"),
        core=True,
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        is_valid=_has_valid_octets,
        supporting=("ip", "host", "server", "address", "client"),
        opposing=("version", "release", "section"),
        core=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        is_valid=lambda value: _has_digit_count(value, 16, 19) & passes_luhn(value),
        supporting=_CARD_WORDS,
        opposing=_SERIAL_WORDS,
        core=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.6,
        is_valid=lambda value: _has_digit_count(value, 8, 15),
        supporting=_PHONE_WORDS,
        core=True,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        score=0.8,
        is_valid=passes_mod_97,
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.3,
        is_valid=lambda value: _has_digit_count(value, 13, 15) & passes_luhn(value),
        supporting=_CARD_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+(-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[2-9][0-9]{2}-[0-9]{4}\b",
        score=0.4,
        supporting=_PHONE_WORDS,
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        score=0.4,
        is_valid=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        supporting=("ssn", "social security"),
        opposing=_SERIAL_WORDS,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        score=0.2,
        is_valid=passes_routing_check,
        supporting=("routing", "aba"),
    ),
)

CORE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.core)


def _contains_keyword(context: Column, keywords: Sequence[str]) -> Column:
    if not keywords:
        return lit(0)
    return context.rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords))})\b").cast(
        "int"
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def score_match(match: Column) -> Column:
        context = match["context"]
        signal = _contains_keyword(context, recognizer.supporting) - _contains_keyword(
            context, recognizer.opposing
        )
        score = least(
            greatest(recognizer.score + CONTEXT_WEIGHT * signal, lit(0)), lit(1)
        )
        return struct(
            lit(recognizer.kind).alias("kind"),
            *(match[field].alias(field) for field in ("start", "end", "value")),
            F.round(score, 2).alias("score"),
        )

    matches = find_matches(text, recognizer.pattern, CONTEXT_CHARS)
    spans = transform(
        F.filter(matches, lambda m: recognizer.is_valid(m["value"])), score_match
    )
    return (
        spans
        if recognizer.core
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Return each row's `doc_id` and the PII `spans` found in its full `text`.

    A span has `kind`, `start`, `end` (code point offsets, end exclusive), `value` and `score`.
    Spans are ordered by recognizer and then by start. Spans of different kinds may overlap.

    Returns one row per input row, including duplicates and rows with a null `doc_id`. Null or
    empty text has no spans, `min_score` is inclusive, and there is no limit on text length.
    Other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    markers = sorted({recognizer.marker for recognizer in recognizers})

    def apply_recognizers(has_marker: Column) -> Column:
        return concat_non_null_arrays(
            *(
                when(
                    has_marker[markers.index(recognizer.marker)],
                    _apply_recognizer(text, recognizer, min_score),
                )
                for recognizer in recognizers
            )
        )

    spans = let(array(*(text.rlike(marker) for marker in markers)), apply_recognizers)
    return docs.select("doc_id", spans.alias("spans"))
