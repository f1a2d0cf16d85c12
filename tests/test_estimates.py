"""Test that approximate queries stay within their error bounds."""

import math

from marketframe.operators.market import QUANTILES
from marketframe.queries import feed, feed_sql, market, market_sql, web, web_sql
from tests.support import run_sql


def index_by_key(rows, *key_columns: str) -> dict:
    return {tuple(row[name] for name in key_columns): row for row in rows}


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    key_columns = ("market", "trade_year")
    estimates = index_by_key(
        market.return_quantiles_approx(spark, data_dir).collect(), *key_columns
    )
    exact_results = index_by_key(
        run_sql(data_dir, market_sql.SORTED_YEARLY_RETURNS).to_pylist(), *key_columns
    )
    assert estimates.keys() == exact_results.keys()
    for group, row in estimates.items():
        returns = exact_results[group]["returns"]
        n = len(returns)
        assert row.n_returns == n
        for name, probability in QUANTILES.items():
            lower_bound = returns[max(math.floor((probability - 0.001) * n), 1) - 1]
            upper_bound = returns[min(math.ceil((probability + 0.001) * n) + 1, n) - 1]
            assert lower_bound - 1e-9 <= row[name] <= upper_bound + 1e-9


def test_approx_distinct_bar_counts_are_within_five_percent(spark, data_dir):
    estimates = index_by_key(
        feed.feed_distinct_bars_approx(spark, data_dir).collect(), "market", "as_of"
    )
    exact_results = index_by_key(
        run_sql(data_dir, feed_sql.TRUE_DISTINCT_BARS).to_pylist(), "market", "as_of"
    )
    assert estimates.keys() == exact_results.keys()
    for group, exact in exact_results.items():
        assert estimates[group].n_rows == exact["n_rows"]
        for name in ("distinct_bars", "distinct_bars_so_far"):
            assert abs(estimates[group][name] - exact[name]) <= max(
                2, 0.05 * exact[name]
            )


def test_approx_popular_codes_include_all_frequent_and_no_rare_codes(spark, data_dir):
    rows = web.popular_codes_approx(spark, data_dir).collect()
    exact = run_sql(data_dir, web_sql.TRUE_MENTIONS).to_pydict()
    mentions = dict(zip(exact["code"], exact["n_mentions"], strict=True))
    total = sum(mentions.values())
    assert {row.code for row in rows} >= {
        code for code, n in mentions.items() if n >= 0.002 * total
    }
    for row in rows:
        assert row.total_mentions == total
        assert row.est_mentions == mentions[row.code] >= 0.001 * total
