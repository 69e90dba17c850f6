"""Tests for URL rules and host reputation. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from paceline.llm.jobs import URL_RULES
from paceline.llm.page_outcomes import label_pages
from paceline.llm.reputation import (
    beta_quantile,
    compute_host_reputations,
    classify_urls,
)
from paceline.runtime.sizing import create_small_df
from tests.llm.texts import to_multiset, generate_text

SCHEMA = "page_id long, url string, bad boolean, host string"


def make_pages(spark, counts_by_host: dict[str, tuple[int, int]]):
    """Build one unlabelled page per host, plus the given numbers of bad and good pages."""
    rows = [
        (f"https://{host}/", is_bad, "extra")
        for host, (n_bad, n_good) in counts_by_host.items()
        for is_bad in [None] + [True] * n_bad + [False] * n_good
    ]
    return create_small_df(spark, ((i, *row) for i, row in enumerate(rows)), SCHEMA)


def test_classify_urls_uses_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/X?q=/de/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "x://www.example.com/de/1#/fr/": (
            "www.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "://É.org/fr/a://b": ("É.org", "/fr/a://b", "org/fr/", "allow"),
        "http://planet?/x": ("planet", "", None, "allow"),
        f"http://{'a' * 50_000}.net/": (f"{'a' * 50_000}.net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_small_df(
        spark, [(None, url, None, "extra") for url in cases] * 2, SCHEMA
    )
    classified_df = classify_urls(pages_df, URL_RULES)
    assert to_multiset(classified_df, "host", "path", "rule", "verdict") == to_multiset(
        [*cases.values()] * 2
    )


@pytest.mark.parametrize(
    "tested",
    [
        {
            "new.farm.co.uk": ((0, 0), "block"),
            "new.site0.co.uk": ((0, 0), "allow"),
            "unlucky.site1.co.uk": ((1, 0), "allow"),
            "10.0.0.1": ((0, 0), "allow"),
        },
        {
            "honest.farm.co.uk": ((0, 150), "allow"),
            "hacked.site2.co.uk": ((25, 0), "block"),
            "me@Hacked.site2.co.uk.:8080": ((0, 0), "block"),
        },
    ],
    ids=["little evidence follows the domain", "much evidence overrules it"],
)
def test_host_verdict_combines_page_labels_with_domain_prior(spark, tested):
    counts_by_host = {
        f"h{n}.site{site}.co.uk": (n % 2, 12) for site in range(8) for n in range(4)
    }
    counts_by_host |= {f"h{n}.farm.co.uk": (12, n % 2) for n in range(5)}
    pages_df = make_pages(
        spark, counts_by_host | {host: counts for host, (counts, _) in tested.items()}
    )
    verdicts = dict(
        classify_urls(pages_df).select("host", "verdict").distinct().collect()
    )
    assert [verdicts[host.lower()] for host in tested] == [
        v for _, v in tested.values()
    ]


def test_shrinkage_mse_is_close_to_true_prior_mse(spark):
    rng = np.random.default_rng(0)
    domain_rates = np.repeat(rng.beta(2, 4, 20), 25)
    true_rates = rng.beta(15 * domain_rates, 15 * (1 - domain_rates))
    bad_counts = rng.binomial(6, true_rates)
    hosts = [f"h{i}.d{i // 25}.com" for i in range(len(true_rates))]
    pages_df = make_pages(
        spark,
        {host: (n, 6 - n) for host, n in zip(hosts, bad_counts.tolist(), strict=True)},
    )
    rate_by_host = dict(
        compute_host_reputations(pages_df).select("site", "bad_rate").collect()
    )

    estimates = (
        [rate_by_host[host] for host in hosts],
        (bad_counts + 15 * domain_rates) / 21,
        bad_counts / 6,
    )
    shrinkage_mse, oracle_mse, raw_mse = (
        np.mean((estimate - true_rates) ** 2) for estimate in estimates
    )
    assert shrinkage_mse < 1.25 * oracle_mse < 0.5 * raw_mse


def test_beta_quantile_matches_closed_form(spark):
    shape_params_df = create_small_df(
        spark, [(4.0, 1.0), (1.0, 9.0)], "a double, b double"
    )
    quantile = beta_quantile(0.05, col("a"), col("b"))
    bounds = [row[0] for row in shape_params_df.select(quantile).collect()]
    assert bounds == pytest.approx([0.05 ** (1 / 4), 1 - 0.95 ** (1 / 9)], abs=1e-6)


def test_label_pages_uses_visible_text(spark):
    text = generate_text(1, 60)
    cases = {
        f"<script>a = '</p>' {'&& b ' * 50}</script><!-- {'### ' * 50} --><p>{text} &amp;": False,
        f"<p>{text.upper()}</p>": True,
        text.replace(" ", "$$$ "): True,
        "buy now " * 40: True,
        "<p>too short</p>": None,
        None: None,
    }
    rows = ((i, "", html) for i, html in enumerate(cases))
    labelled_df = label_pages(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )
    assert [row.bad for row in sorted(labelled_df.collect())] == list(cases.values())
