"""URL parsing and allow/block rule matching."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Pass the full Public Suffix List for exact results.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Such as `example.com/de/`."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`.

    Only ASCII letters are lowercased. Returns an empty string if there is no match.
    """
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or lacks `://`."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, which do not distinguish sites."""
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?$", "")


def count_suffix_labels(host: Column, compound_suffixes: Sequence[str]) -> Column:
    """Count the labels in the host's longest matching public suffix, defaulting to 1."""
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in compound_suffixes}, reverse=True
    )
    matches = (
        when(substring_index(host, ".", -n).isin(*compound_suffixes), n)
        for n in label_counts
    )
    return coalesce(*matches, lit(1))


def last_labels(host: Column, count: Column) -> Column:
    """Return the last `count` labels of a hostname, or the whole hostname if it has fewer."""
    return call_function("substring_index", host, lit("."), -count)


def find_matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches.

    Ties are broken by rule order.
    """

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.name).alias("name")
        verdict = lit(rule.verdict).alias("verdict")
        return when(is_match, struct(name, verdict))

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    no_match = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, longest_first), no_match)
