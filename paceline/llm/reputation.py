"""URL filtering based on empirical Bayes host reputation.

A host's bad-page rate has a beta prior centered on its registered domain's rate, the domain's on
its suffix's rate, and the suffix's on the global rate. Each level's prior strength is estimated
from the data, so hosts with few labelled pages are shrunk towards their parent's rate.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from paceline.functions.statistics import incomplete_beta
from paceline.llm import urls
from paceline.operators.joins import lookup
from paceline.runtime.scratch import materialize

_HIERARCHY_LEVELS = ("site", "domain", "suffix", "web")
_BISECTION_STEPS = 24


@dataclass(frozen=True)
class ReputationSpec:
    """Settings for host reputation scoring.

    A host is blocked if its bad-page rate exceeds `max_bad_rate` at the given `confidence`.
    The estimated prior strength, in pages, is clamped between `min_strength` and `max_strength`.
    Levels with no sibling nodes to compare fall back to `default_strength`.
    """

    max_bad_rate: float = 0.3
    confidence: float = 0.95
    min_strength: float = 1.0
    max_strength: float = 200.0
    default_strength: float = 10.0
    compound_suffixes: tuple[str, ...] = urls.COMPOUND_SUFFIXES


def _estimate_prior_strength(
    nodes: DataFrame, parent_col: str, spec: ReputationSpec
) -> float:
    """Estimate beta-binomial prior strength from sibling overdispersion by method of moments."""
    pages, bad = col("pages"), col("bad")
    rate = F.sum(bad) / F.sum(pages)
    dof = count("*") - 1
    variance = rate * (1 - rate)
    excess = F.sum(bad * bad / pages) - rate * F.sum(bad) - variance * dof
    max_excess = variance * (F.sum(pages) - F.sum(pages * pages) / F.sum(pages) - dof)
    parent_stats = (
        nodes.where(pages > 0)
        .groupBy(parent_col)
        .agg(excess.alias("e"), max_excess.alias("r"))
    )
    excess, max_excess = parent_stats.agg(F.sum("e"), F.sum("r")).first()
    if (max_excess or 0) < 1e-6:
        return spec.default_strength
    strength = max_excess / excess - 1 if excess > 0 else spec.max_strength
    return min(max(strength, spec.min_strength), spec.max_strength)


def _pool_evidence(
    nodes: DataFrame, ancestor_cols: Sequence[str], strength: float
) -> DataFrame:
    """Sum child counts per parent, capping each child's effective sample size at `strength + 1`."""
    discount = least((strength + 1) / (strength + col("pages")), lit(1.0))
    sums = (F.sum(col(name) * discount).alias(name) for name in ("pages", "bad"))
    return nodes.groupBy(*ancestor_cols).agg(*sums)


def beta_quantile(probability: float, alpha: Column, beta: Column) -> Column:
    """Compute the quantile (inverse CDF) of a beta distribution by bisection."""

    def bisect_step(low: Column, step: Column) -> Column:
        return when(
            incomplete_beta(low + step, alpha, beta) <= probability, low + step
        ).otherwise(low)

    return aggregate(
        lit([0.5**n for n in range(1, _BISECTION_STEPS)]), lit(0.0), bisect_step
    )


def _aggregate_by_site(pages: DataFrame, spec: ReputationSpec) -> DataFrame:
    site = col("site")
    site_counts = pages.groupBy(
        urls.normalize_host(urls.extract_host(col("url"))).alias("site")
    ).agg(
        count("bad").cast("double").alias("pages"),
        count_if("bad").cast("double").alias("bad"),
    )
    num_suffix_labels = urls.count_suffix_labels(site, spec.compound_suffixes)
    is_ip = site.rlike(r"^[0-9.]+$|^\[")
    return site_counts.withColumns(
        {
            "domain": when(is_ip, site).otherwise(
                urls.last_labels(site, num_suffix_labels + 1)
            ),
            "suffix": when(is_ip, "").otherwise(
                urls.last_labels(site, num_suffix_labels)
            ),
            "web": lit(""),
        }
    )


def compute_host_reputations(
    pages: DataFrame, spec: ReputationSpec = ReputationSpec()
) -> DataFrame:
    """Compute each host's posterior from pages with a `url` and a `bad` flag (null if unlabelled).

    Returns `site`, `domain`, `labelled_pages`, the posterior mean `bad_rate` and its lower
    credible bound `bad_rate_bound`.
    """
    nodes = materialize(_aggregate_by_site(pages, spec))
    levels = []
    for depth, level in enumerate(_HIERARCHY_LEVELS[:-1]):
        ancestor_cols = _HIERARCHY_LEVELS[depth + 1 :]
        strength = _estimate_prior_strength(nodes, ancestor_cols[0], spec)
        levels.append((nodes, level, ancestor_cols[0], strength))
        nodes = materialize(_pool_evidence(nodes, ancestor_cols, strength))

    bad = col("bad")
    good = col("pages") - col("bad")
    prior = col("prior")
    alpha, beta = col("alpha"), col("beta")
    # Use the Jeffreys prior at the root level.
    posterior = nodes.withColumns({"alpha": bad + 0.5, "beta": good + 0.5})
    for nodes, level, parent_col, strength in reversed(levels):
        priors = posterior.select(parent_col, (alpha / (alpha + beta)).alias("prior"))
        posterior = lookup(nodes, priors, [parent_col], salt_by=level).withColumns(
            {"alpha": bad + strength * prior, "beta": good + strength * (1 - prior)}
        )
    return posterior.select(
        "site",
        "domain",
        col("pages").cast("long").alias("labelled_pages"),
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_quantile(1 - spec.confidence, alpha, beta).alias("bad_rate_bound"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[urls.UrlRule] = (),
    spec: ReputationSpec = ReputationSpec(),
) -> DataFrame:
    """Allow or block pages (`page_id`, `url`, `bad`) by URL rule, falling back to host reputation.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and the `compute_host_reputations` columns,
    with one row per input row. Each duplicate row counts as a separate observation. URLs that are
    null, empty or missing `://` get an empty host, and there is no limit on URL length. Ties
    between rules of equal length go to the first. A host is allowed if its bound equals
    `max_bad_rate` or the input has no labels. Other columns are ignored, and empty input returns
    no rows.
    """
    pages = materialize(pages.select("page_id", "url", "bad"))
    host = urls.extract_host(col("url"))
    path = urls.extract_path(col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("site", urls.normalize_host(col("host")))
    reputations = materialize(compute_host_reputations(pages, spec))

    rule = urls.find_matching_rule(col("host"), col("path"), rules)
    host_verdict = when(
        col("bad_rate_bound") > spec.max_bad_rate, urls.BLOCK
    ).otherwise(urls.ALLOW)
    return lookup(parsed, reputations, ["site"], struct("page_id", "path")).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], host_verdict).alias("verdict"),
        *reputations.columns,
    )
