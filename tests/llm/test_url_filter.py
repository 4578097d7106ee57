"""Tests for URL rules and n-gram language model scoring. All URLs are synthetic.

Rules are checked against hand-written cases, and scores against a count-based reference.
"""

import math
from collections import Counter, defaultdict
from hashlib import sha256
from statistics import mean

import pytest

from aqcast.llm.queries import URL_RULES
from aqcast.llm.url_filter import apply_rules, filter_urls, fit_url_model
from tests.llm.texts import collect_column_by_id, make_prose, with_extra_columns

URL_RULE_CASES = {
    "https://org/": ("org", "/", "org/", "allow"),
    "HTTP://WWW.Example.ORG/es/1?x=/y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19#top": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "a://b.com/de/\n://c.org/": ("b.com", "/de/\n://c.org/", "com/de/", "block"),
    "http://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
    "http://example.org": ("example.org", "", None, None),
    "http://example.org?/es/": ("example.org", "", None, None),
    "http://example.org:80/": ("example.org:80", "/", None, None),
    "http://telecom/de/": ("telecom", "/de/", None, None),
    "example.org/es/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def address(seed: int, topic: str, domain: str) -> str:
    return f"https://{make_prose(seed, 1).strip('.,')}.{domain}/{topic}/{seed}"


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        with_extra_columns(make_pages_df(spark, URL_RULE_CASES), "host", "rule"),
        URL_RULES,
    )
    assert {
        r.url: (r.host, r.path, r.rule, r.verdict) for r in result_df.collect()
    } == URL_RULE_CASES


def test_longer_host_breaks_rule_length_ties(spark):
    result_df = apply_rules(
        make_pages_df(spark, ["x://a.b/cd"]), {"b/cd": "allow", "a.b/": "block"}
    )
    assert result_df.first().rule == "a.b/"


def test_classifies_every_row_and_rules_override_model(spark):
    urls = [*URL_RULE_CASES, *URL_RULE_CASES, "http://example.net/" + "long/" * 100_000]
    pages_df = with_extra_columns(
        make_pages_df(spark, urls), "verdict", "block_probability"
    )
    rows = filter_urls(pages_df, URL_RULES).collect()
    assert len(rows) == len(urls)
    for row in rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == (
            URL_RULE_CASES[row.url][3] if row.rule else model_verdict
        )


def test_model_generalizes_to_unseen_hosts(spark):
    urls = [address(i, "science-news", "good.test") for i in range(300)]
    urls += [address(i, "win-casino-bonus", "evil.test") for i in range(300)]
    urls += [
        address(i, ("science-news", "win-casino-bonus")[i % 2], "invalid")
        for i in range(40)
    ]
    result_df = filter_urls(
        make_pages_df(spark, urls), {"good.test/": "allow", "evil.test/": "block"}
    )
    assert (
        collect_column_by_id(result_df.where("rule IS NULL"), "verdict")
        == ["allow", "block"] * 20
    )


def test_probabilities_are_calibrated_for_uninformative_urls(spark):
    labeled_df = spark.range(4000).selectExpr(
        "concat('x://a/', md5(string(id))) AS url",
        "if(id % 5 = 0, 'block', 'allow') AS verdict",
    )
    unseen_df = make_pages_df(
        spark, [f"x://a/{7**40 * number % 16**32:032x}" for number in range(1, 50)]
    )
    result_df = filter_urls(unseen_df, {}, fit_url_model(labeled_df))
    assert mean(collect_column_by_id(result_df, "block_probability")) == pytest.approx(
        0.2, abs=0.05
    )


def reference_url_scores(labeled_df, urls: list[str], order: int) -> dict[str, float]:
    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        padded = "\0" * (order - 1) + f"{url}\0"
        return [
            (padded[pos - order + 1 : pos], padded[pos])
            for pos in range(order - 1, len(padded))
        ]

    ngram_counts = defaultdict(Counter)
    for url, verdict in labeled_df.where("pmod(xxhash64(url), 5) > 0").collect():
        for context, character in extract_ngrams(url):
            for start in range(order):
                ngram_counts[verdict, context[start:]][character] += 1

    def smoothed_prob(verdict: str, context: str, character: str) -> float:
        lower_order_prob = (
            smoothed_prob(verdict, context[1:], character) if context else 1 / 257
        )
        counts = ngram_counts[verdict, context]
        if not counts:
            return lower_order_prob
        return (counts[character] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    def log_ratio(context: str, character: str) -> float:
        return math.log(
            smoothed_prob("block", context, character)
            / smoothed_prob("allow", context, character)
        )

    return {
        url: mean(log_ratio(*ngram) for ngram in extract_ngrams(url)) for url in urls
    }


def test_scores_match_witten_bell_reference(spark):
    rows = [
        (address(i, "ab"[i % 2] * 3, "test"), ("allow", "block")[i % 2])
        for i in range(60)
    ]
    labeled_df = spark.createDataFrame(rows, "url string, verdict string")
    urls = ["", "zq", address(77, "aab", "test")]
    scores_df = fit_url_model(labeled_df, order=3).scores(make_pages_df(spark, urls))
    assert dict(scores_df.collect()) == pytest.approx(
        reference_url_scores(labeled_df, urls, 3)
    )


def test_rare_hosts_are_scored_with_high_context_cardinality(spark):
    hosts = [sha256(str(number).encode()).hexdigest() for number in range(4000)]
    rows = [
        (f"x://{host}.test/", ("allow", "block")[i % 2]) for i, host in enumerate(hosts)
    ]
    labeled_df = spark.createDataFrame(rows, "url string, verdict string")
    urls = [f"x://{host}.invalid/" for host in hosts]
    model = fit_url_model(labeled_df)
    scores = reference_url_scores(labeled_df, urls, 6)
    expected = [
        1 / (1 + math.exp(-model.slope * scores[url] - model.intercept)) for url in urls
    ]
    result_df = filter_urls(
        with_extra_columns(make_pages_df(spark, urls), "score", "block", "key"),
        {},
        model,
    )
    assert collect_column_by_id(result_df, "block_probability") == pytest.approx(
        expected
    )


def test_defaults_to_allow_without_training_data(spark):
    row = filter_urls(make_pages_df(spark, ["http://example.net/"]), URL_RULES).first()
    assert (row.verdict, row.block_probability) == ("allow", 0.5)
    assert filter_urls(make_pages_df(spark, []), URL_RULES).isEmpty()
