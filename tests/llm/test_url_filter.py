"""Test URL rules against hand-written cases, and the character n-gram models against a reference implementation."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketframe.llm import queries, url_filter
from marketframe.llm.tables import read_table
from tests.llm.support import (
    read_fixture_table,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_data_dir, values


def pages(spark, urls):
    return table(
        spark,
        "pages",
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
    )


def make_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def reference_log_likelihood(training_urls, url, order=4):
    def extract_ngrams(text):
        padded = "\x02" * (order - 1) + text + "\x02"
        return [padded[offset : offset + order] for offset in range(len(text) + 1)]

    next_char_counts = defaultdict(Counter)
    for ngram in (ngram for text in training_urls for ngram in extract_ngrams(text)):
        for start in range(order):
            next_char_counts[ngram[start:-1]][ngram[-1]] += 1
    log_likelihood = 0
    for ngram in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None,
            (next_char_counts[ngram[start:-1]] for start in reversed(range(order))),
        ):
            probability = (counts[ngram[-1]] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        log_likelihood += math.log(probability)
    return log_likelihood / (len(url) + 1)


def test_parses_host_and_path_and_matches_rules(spark):
    cases = {
        "https://WWW.Example.COM/en/a?q=/x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
        "://net/es/\nx://y": ("net", "/es/\nx://y", "net/es/", "block"),
        "http://É.internet/fr/": ("É.internet", "/fr/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = url_filter.apply_rules(
        pages(spark, cases), make_rules_df(spark, queries.URL_RULES)
    )
    actual = values(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_unmatched_urls_are_classified_like_similar_matched_urls(
    spark, as_on_a_large_cluster
):
    # Synthetic URLs for articles and gambling pages.
    def make_article_url(seed, domain):
        return (
            f"https://news.{domain}/articles/{generate_text(seed, 3).replace(' ', '-')}"
        )

    def make_gambling_url(seed, domain):
        return f"http://win{seed * 7919}.{domain}/casino.php?bonus={seed**3}"

    matched_urls = [
        url
        for seed in range(60)
        for url in (make_article_url(seed, "good"), make_gambling_url(seed, "bad"))
    ]
    unmatched_cases = {
        make_url(seed, "test"): make_url is make_article_url
        for make_url in (make_article_url, make_gambling_url)
        for seed in range(100, 110)
    }
    rules = make_rules_df(spark, [("allow", "good", "/"), ("block", "bad", "/")])
    classified = url_filter.classify_urls(
        pages(spark, [*matched_urls, *unmatched_cases]), rules
    )
    is_training = F.pmod(F.xxhash64("url"), url_filter.CALIBRATION_FOLDS) != 0
    classified = classified.withColumn(
        "teaches", F.when(is_training, F.col("rule"))
    ).collect()
    allowed, blocked = (
        [row.url for row in classified if row.teaches == rule]
        for rule in ("good/", "bad/")
    )
    assert {
        row.url: row.verdict == "allow" for row in classified if row.rule is None
    } == unmatched_cases
    for row in classified[::7]:
        expected = reference_log_likelihood(
            allowed, row.url
        ) - reference_log_likelihood(blocked, row.url)
        assert row.log_ratio == pytest.approx(expected, abs=1e-9)


def test_calibration_places_decision_boundary_between_classes(spark):
    rows = [("allow", 2.0), ("allow", 4.0), *[("block", 0.0), ("block", 2.0)] * 9]
    scored = spark.createDataFrame(rows, "verdict string, log_ratio double")
    calibration = url_filter.calibrate(scored)
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -4))
    assert (
        url_filter.calibrate(scored.filter("verdict = 'block'"))
        == url_filter.Calibration()
    )


def test_models_agree_with_rules_on_fixture_pages(spark):
    is_held_out = F.pmod(F.xxhash64("url"), url_filter.CALIBRATION_FOLDS) == 0
    folds = read_table(spark, get_data_dir("sf0.1"), "pages").select(
        "page_id", is_held_out.alias("is_unseen")
    )
    classified = (
        queries.url_verdicts(spark, get_data_dir("sf0.1"))
        .join(folds, "page_id", "left")
        .collect()
    )
    page_ids = read_fixture_table("pages", "sf0.1")["page_id"].to_pylist()
    assert sorted(row.page_id for row in classified) == sorted(page_ids)
    for is_held_out in (False, True):
        matched_rows = [
            row for row in classified if row.rule and row.is_unseen == is_held_out
        ]
        agreements = [
            (row.allow_probability >= 0.5) == (row.verdict == "allow")
            for row in matched_rows
        ]
        assert sum(agreements) > 0.9 * len(agreements)


def test_rules_match_brute_force_search_on_fixture_pages(spark):
    expected = []
    for page in read_fixture_table("pages").to_pylist():
        host, slash, rest = re.split("[?#]", page["url"].partition("://")[2])[
            0
        ].partition("/")
        matching_rules = [
            (len(domain + prefix), domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host.lower()}".endswith(f".{domain}")
            and (slash + rest).startswith(prefix)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, None))
        expected.append((page["page_id"], host.lower(), slash + rest, rule, verdict))
    classified = queries.url_verdicts(spark, get_data_dir("sf0.01"))
    result_df = classified.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert values(result_df) == sorted(expected)


def test_equal_length_rules_prefer_block_then_last_in_name_order(spark):
    rules = [("allow", "com", "/ab"), ("block", "a.com", "/"), ("allow", "b.com", "/")]
    pages_df = pages(spark, ["http://a.com/ab", "http://b.com/ab"])
    result_df = url_filter.apply_rules(pages_df, make_rules_df(spark, rules))
    assert values(result_df, "page_id", "rule", "verdict") == [
        (0, "a.com/", "block"),
        (1, "com/ab", "allow"),
    ]


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "http://a.com/\U0001f600",
        "http://" + "a." * 100_000 + "org/",
        "http://b.com/",
    ]
    urls += [f"http://{name}.net/es/" for name in "abc"]
    rows = [
        {"page_id": page_id, "url": url} for page_id in (None, 1, 1) for url in urls
    ]
    pages_df = with_clashing_columns(table(spark, "pages", rows))
    classified = url_filter.classify_urls(
        pages_df, make_rules_df(spark, queries.URL_RULES)
    ).collect()
    assert list(Counter(row[1:] for row in classified).values()) == [3] * len(urls)
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.allow_probability <= 1
        for row in classified
    )


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]])
def test_allows_all_urls_when_none_match_a_rule(spark, urls):
    classified = url_filter.classify_urls(pages(spark, urls), make_rules_df(spark, []))
    assert values(classified, "verdict", "allow_probability") == [("allow", 0.5)] * len(
        urls
    )
