"""Tests for incremental secret scanning. All credentials are fake."""

import hashlib
import random
import re
from dataclasses import replace

from paceline.llm import jobs
from paceline.llm.secret_ledger import CORE_RULES, SecretRule, open_ledger, scan_history
from paceline.runtime.sizing import create_small_df
from tests.llm.texts import to_multiset, documents, edge_case_rows, read_table_rows

ASSIGNMENT_PATTERN = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)

# Secret kind -> (regex, capture group index, minimum length of that group).
CORE_DETECTORS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def expected_core_spans(text: str | None) -> tuple[tuple[str, int, int], ...]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in CORE_DETECTORS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def test_findings_match_reference_regexes(spark, warehouse):
    fragments = [
        "password",
        "API_KEY",
        "Token",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "0123abcd",
        "0123abcd",
        "made-up-value",
        "AKIA",
        "MADEUP0",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    rows = [*enumerate(texts + texts[:20]), *edge_case_rows()]
    ledger = open_ledger(warehouse)
    results = scan_history(documents(spark, rows), ["doc_id", "blob"], ledger).collect()
    assert to_multiset(
        (r.path.doc_id, tuple(map(tuple, r.findings))) for r in results
    ) == to_multiset((doc_id, expected_core_spans(text)) for doc_id, text in rows)
    assert {finding.kind for row in results for finding in row.findings} == set(
        CORE_DETECTORS
    )


def test_additional_rules_detect_expected_secret_kinds(spark, warehouse):
    cases = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "web_token": "eyJmadeupmadeup.eyJmadeupmadeup.madeup",
        "bearer": "Authorization: Bearer made-up-made-up-made-up-1",
        "url_password": "db://nobody:madeup@example.org/x and https://example.org:80/a@b",
    }
    versions_df = create_small_df(spark, cases.items(), "file string, text string")
    results = scan_history(versions_df, ["file"], open_ledger(warehouse)).collect()
    assert all(
        [finding.kind for finding in row.findings] == [row.path.file] for row in results
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, warehouse):
    ledger = open_ledger(warehouse)
    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    history = [("a", 1, "pin 1234"), ("a", 2, "clean"), ("copy", 2, "pin 1234")]

    def scan(rows: list[tuple], *rules: SecretRule) -> tuple[dict, int]:
        versions_df = create_small_df(
            spark, rows, "file string, revision int, text string"
        )
        results = scan_history(
            versions_df, ["file", "revision"], ledger, rules
        ).collect()
        findings_by_path = {
            tuple(r.path): [tuple(f) for f in r.findings] for r in results if r.findings
        }
        return findings_by_path, sum(
            len(entry.rule_versions) for entry in ledger.read().collect()
        )

    expected = {("a", 1): [("pin", 0, 8)], ("copy", 2): [("pin", 0, 8)]}
    assert scan(history, pin_rule, CORE_RULES[0]) == (expected, 4)
    assert scan(history, pin_rule, CORE_RULES[0]) == (expected, 4)
    assert len(ledger.folders()) == 1

    history += [("a", 3, "pin 1234"), ("b", 3, "a pin 56")]
    assert scan(history, pin_rule, CORE_RULES[0]) == (
        expected | {("a", 3): [("pin", 0, 8)]},
        6,
    )
    updated_rule = replace(pin_rule, pattern="pin [5-9]+")
    assert scan(history, updated_rule, CORE_RULES[0]) == (
        {("b", 3): [("pin", 2, 8)]},
        9,
    )


def test_secret_spans_job_matches_reference(spark, medium_dir):
    def summarize_spans(text: str) -> tuple:
        spans = expected_core_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in CORE_DETECTORS)
        return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized

    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert to_multiset(jobs.secret_spans(spark, medium_dir)) == to_multiset(
        (i, *summarize_spans(text)) for i, text in rows
    )
