"""Test PII detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from paceline.llm import jobs
from paceline.llm.personal_data import find_personal_data
from tests.llm.texts import to_multiset, documents, edge_case_rows, read_table_rows


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value: str) -> bool:
    weighted = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(number // 10 + number % 10 for number in weighted) % 10 == 0


CORE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 16 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= len(extract_digits(v)) <= 15),
}


def expected_core_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in CORE_DETECTORS.items()
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def collect_spans(spark, *texts: str) -> list[list]:
    rows = find_personal_data(documents(spark, enumerate(texts))).collect()
    return [row.spans for row in sorted(rows)]


def test_core_spans_match_reference_regexes(spark):
    fragments = [
        "a.b@example.org",
        "x@y",
        "@",
        "_",
        "%",
        "10.0.0.1",
        "256.1.1.1",
        "0001.02.3.255",
        ".",
        "-",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+12",
        "7",
        " ",
        " ",
        "\n",
        "😀",
        "é",
        "word",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(400)]
    rows = [*enumerate([*texts, "😀 1.2.3.4 a@b.c, " * 300]), *edge_case_rows()]
    actual = find_personal_data(documents(spark, rows)).collect()
    core_spans = [
        (r.doc_id, tuple(s[:3] for s in r.spans if s.kind in CORE_DETECTORS))
        for r in actual
    ]
    assert to_multiset(core_spans) == to_multiset(
        (doc_id, expected_core_spans(text)) for doc_id, text in rows
    )


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "+1" + " " * 300_000,
    ]
    kinds = [[span.kind for span in spans] for spans in collect_spans(spark, *texts)]
    assert kinds == [[], [], ["email"], []]


def test_extended_detectors_validate_checksums_and_formats(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [
            ("iban", "GB82 WEST 1234 5698 7654 32")
        ],
        "pay GB83 WEST 1234 5698 7654 32 now": [],
        "amex 3782 822463 10005": [("short_card", "3782 822463 10005")],
        "amex 3782 822463 10006": [],
        "routing 123456780": [("routing", "123456780")],
        "routing 123456781": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789")],
        "SSN 666-45-6789": [],
        "call (212) 555-0142": [("local_phone", "(212) 555-0142")],
        "call +1 (212) 555-0142": [("phone", "+1 (212) 555-0142")],
    }
    actual = [
        [(span.kind, span.value) for span in spans]
        for spans in collect_spans(spark, *cases)
    ]
    assert actual == list(cases.values())


def test_context_words_adjust_scores_without_dropping_core_spans(spark):
    cases = {
        "at 10.1.2.3": [0.6],
        "Server 10.1.2.3": [0.95],
        "10.1.2.3 is the version": [0.25],
        "server" + " " * 50 + "10.1.2.3": [0.6],
        "observers 10.1.2.3": [0.6],
        "code 123-45-6789": [],
        "ssn 123-45-6789": [0.75],
    }
    assert [[s.score for s in spans] for spans in collect_spans(spark, *cases)] == list(
        cases.values()
    )


def test_job_matches_reference_without_shuffles_or_python_udfs(spark, medium_dir):
    def expected_summary(text: str) -> tuple:
        spans = expected_core_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in CORE_DETECTORS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual_df = jobs.personal_data_spans(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Exchange", actual_df._jdf.queryExecution().simpleString()
    )
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert to_multiset(actual_df.drop("spans")) == to_multiset(
        (doc_id, *expected_summary(text)) for doc_id, text in rows
    )
