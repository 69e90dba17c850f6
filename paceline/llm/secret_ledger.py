"""Incremental secret scanning over every historical version of every path.

Versions are content-addressed by SHA-256. To avoid rescans, a ledger records which rule versions
each blob has been scanned with and where they matched. It stores offsets, never the secrets.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from paceline.llm.spans import concat_non_null_arrays, find_matches
from paceline.operators.joins import lookup
from paceline.runtime.scratch import materialize
from paceline.sources.store import StoredTable, Warehouse

_LEDGER_SCHEMA = (
    "blob binary, rule_versions array<string>, "
    "matches array<struct<rule_version: string, start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret: matches of `pattern` that contain a `confirm` match.

    Optional `markers` are a prefilter: every match must contain one, and texts without any are
    skipped.
    """

    kind: str
    pattern: str
    confirm: str = ""
    markers: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        """A hash of the rule definition, so that any edit triggers a rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


CORE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{12}""",
        markers=(":", "="),
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", markers=("AKIA",)),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

RULES = (
    *CORE_RULES,
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        markers=("-----BEGIN",),
    ),
    SecretRule(
        "web_token",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]+",
        markers=(".eyJ",),
    ),
    SecretRule(
        "bearer", r"Bearer +[\w.~+/-]{20,}=*", confirm="[0-9]", markers=("Bearer ",)
    ),
    SecretRule(
        "url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", markers=("://",)
    ),
)


def open_ledger(warehouse: Warehouse) -> StoredTable:
    """Open the warehouse's ledger table. Appends are atomic, so an interrupted run adds nothing."""
    return warehouse.table("secret_ledger", schema=_LEDGER_SCHEMA)


def _collect_by_blob(ledger: DataFrame, column: str) -> DataFrame:
    """Concatenate the arrays in `column` for each blob.

    The collected lists are bounded because a blob has at most one ledger row per rule version.
    """
    return ledger.groupBy("blob").agg(flatten(collect_list(column)).alias(column))


def _find_unscanned_pairs(
    blobs: DataFrame, ledger: DataFrame, rule_versions: list[str]
) -> DataFrame:
    scan_state = (
        blobs.select("blob")
        .distinct()
        .join(_collect_by_blob(ledger, "rule_versions"), "blob", "left")
    )
    pending_versions = array_except(
        lit(rule_versions), coalesce("rule_versions", array())
    )
    return scan_state.withColumn("rule_versions", pending_versions).where(
        size("rule_versions") > 0
    )


def _scan_with_rule(rule: SecretRule) -> Column:
    text = col("text")

    def to_ledger_match(match: Column) -> Column:
        offsets = (match[field].alias(field) for field in ("start", "end"))
        return struct(lit(rule.version).alias("rule_version"), *offsets)

    has_marker = reduce(
        or_, (text.contains(marker) for marker in rule.markers or ("",))
    )
    matches = F.filter(
        find_matches(text, rule.pattern), lambda m: m["value"].rlike(rule.confirm)
    )
    is_pending = array_contains("rule_versions", rule.version)
    return when(is_pending & has_marker, transform(matches, to_ledger_match))


def _collect_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])

    def to_sort_key(match: Column) -> Column:
        rule_position = (
            array_position(rule_versions, match["rule_version"])
            .cast("int")
            .alias("rule")
        )
        return struct(
            match["start"].alias("start"), rule_position, match["end"].alias("end")
        )

    def to_finding(match: Column) -> Column:
        offsets = (match[field].alias(field) for field in ("start", "end"))
        return struct(element_at(kinds, match["rule"]).alias("kind"), *offsets)

    active_matches = F.filter(
        transform("matches", to_sort_key), lambda match: match["rule"] > 0
    )
    blob_matches = _collect_by_blob(ledger.where(size("matches") > 0), "matches")
    return blob_matches.select(
        "blob", transform(sort_array(active_matches), to_finding).alias("findings")
    )


def scan_history(
    versions: DataFrame,
    path_columns: Sequence[str],
    ledger: StoredTable,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan the (blob, rule) pairs missing from the ledger and return findings for every version.

    `versions` has a `text` column and `path_columns` identifying its location, such as repository,
    commit and file. The result has these as the struct `path`, the content hash `blob`, and the
    `findings` for the given rules (`kind`, plus `start` and exclusive `end` in code points),
    ordered by start and then by rule.

    Returns one row per input row, including duplicates and rows with a null path. Null text is
    treated as the empty blob, texts of any length are scanned in full, and empty input appends
    nothing. Path columns may have any name, and other columns are ignored.
    """
    text = coalesce("text", lit(""))
    hashed_versions = versions.select(
        struct(*path_columns).alias("path"),
        unhex(sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    paths = materialize(hashed_versions.drop("text"))
    pending = materialize(
        _find_unscanned_pairs(paths, ledger.read(), [rule.version for rule in rules])
    )
    if not pending.isEmpty():
        # Duplicates are dropped map-side before the shuffle. When few blobs are pending, Spark also
        # pushes the semi join below the shuffle, so already scanned texts are never shuffled.
        blobs = (
            hashed_versions.drop("path")
            .dropDuplicates(["blob"])
            .join(pending, "blob", "left_semi")
        )
        matches = concat_non_null_arrays(*map(_scan_with_rule, rules)).alias("matches")
        ledger.append(
            blobs.join(pending, "blob").select("blob", "rule_versions", matches)
        )

    path_findings = lookup(
        paths, _collect_findings(ledger.read(), rules), ["blob"], salt_by="path"
    )
    return path_findings.select(
        "path", "blob", coalesce("findings", array()).alias("findings")
    )
