"""Tests for quality rule statistics (against SQL and hand-computed values) and host failure rate shrinkage."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from marketframe.llm import host_rules, queries, queries_sql
from tests.llm.support import (
    documents,
    read_fixture_table,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import get_data_dir, run_sql, values


def assert_equals_sql(result_df, docs_table):
    expected = run_sql("", queries_sql.HOST_QUALITY_VERDICTS, documents=docs_table)
    actual = result_df.select(expected.column_names).toArrow()
    actual, expected = (
        sorted(rows.to_pylist(), key=repr) for rows in (actual, expected)
    )
    actual_rates, expected_rates = (
        np.array([row.pop("host_rate") for row in rows], float)
        for rows in (actual, expected)
    )
    assert actual == expected and actual_rates == pytest.approx(
        expected_rates, rel=1e-9, nan_ok=True
    )


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = (
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    )
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_and_verdicts_match_reference(spark):
    rows = [
        (doc["doc_id"], doc["text"], doc["source"])
        for doc in read_fixture_table("documents").to_pylist()
    ]
    rows += [
        (-1 - n, generate_text(n, 60 if n % 5 == 0 else 9), "mostly short")
        for n in range(40)
    ]
    stats_by_doc = {doc_id: reference_statistics(text) for doc_id, text, _ in rows}
    failures_by_host = defaultdict(list)
    for doc_id, _, host in rows:
        failures_by_host[host].append(stats_by_doc[doc_id][-1])
    rates = [np.mean(flags) for flags in failures_by_host.values()]
    sampling_noise = np.mean([1 / len(flags) for flags in failures_by_host.values()])
    mean = np.mean(rates)
    strength = max(
        (1 - sampling_noise)
        / (np.var(rates, ddof=1) / (mean - mean**2) - sampling_noise)
        - 1,
        2,
    )
    smoothed_rates = {
        host: (sum(flags) + strength * mean) / (len(flags) + strength)
        for host, flags in failures_by_host.items()
    }
    kept_ids = {
        doc_id
        for doc_id, _, host in rows
        if smoothed_rates[host] <= 0.5 and not stats_by_doc[doc_id][-1]
    }
    assert smoothed_rates["mostly short"] > 0.5
    assert values(host_rules.apply_quality_rules(documents(spark, rows))) == [
        (
            doc_id,
            host,
            *stats_by_doc[doc_id],
            pytest.approx(smoothed_rates[host]),
            doc_id in kept_ids,
        )
        for doc_id, _, host in sorted(rows)
    ]


def test_matches_sql_on_fixture_docs(spark):
    assert_equals_sql(
        queries.host_quality_verdicts(spark, get_data_dir("sf0.01")),
        read_fixture_table("documents"),
    )


def test_matches_sql_on_edge_case_rows(spark, as_on_a_large_cluster):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 200_000, n_distinct=60)),
        (2, "again\n" * 100_000),
    ]
    docs_df = documents(
        spark, [(*row, [None, "a", "b"][i % 3]) for i, row in enumerate(rows)]
    )
    assert_equals_sql(
        host_rules.apply_quality_rules(with_clashing_columns(docs_df)),
        docs_df.toArrow(),
    )


def test_statistics_match_hand_computed_values(spark):
    text = "a b c é\n \na b c é\n \nA b c #|\nx x x x"
    stats_df = host_rules.rule_statistics(documents(spark, [(1, text, "h")]))
    assert values(stats_df) == [(1, "h", 16, 17, 2, 1, 12)]


def test_drops_passing_pages_of_spam_host_but_not_of_small_host(spark):
    page_counts = {f"fair{number}": (18, 2) for number in range(20)}
    page_counts |= {"spam": (4, 36), "small": (1, 2), None: (1, 9)}
    rows = []
    for host, (n_good, n_bad) in page_counts.items():
        rows += [(0, generate_text(1, 60), host)] * n_good + [
            (0, "too short", host)
        ] * n_bad
    verdicts = host_rules.apply_quality_rules(documents(spark, rows)).collect()
    assert {row.host for row in verdicts if row.kept} == page_counts.keys() - {"spam"}
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    counts_df = spark.createDataFrame(
        np.column_stack([sizes, failures]), ["n_docs", "n_failed"]
    )
    prior = host_rules.fit_prior(counts_df)
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize("n_docs", [0, 1])
def test_handles_too_few_hosts_to_fit_prior(spark, n_docs):
    verdicts_df = host_rules.apply_quality_rules(
        documents(spark, [(1, generate_text(1, 60), "only")] * n_docs)
    )
    assert values(verdicts_df, "kept") == [(True,)] * n_docs
