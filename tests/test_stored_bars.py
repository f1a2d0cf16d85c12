"""Tests for the bars table layout: requests prune year partitions, and loads avoid shuffling stored bars."""

from datetime import date
from pathlib import Path

import pytest

from marketframe import schemas
from marketframe.operators import feed, panel, pruning, requests
from marketframe.queries import backtests, feed_sql, web
from marketframe.queries.feed import bars_insert_new
from marketframe.queries.workspace import open_store_with_prices
from tests.faults import corrupt_files
from tests.support import (
    assert_same_table,
    to_multiset,
    get_data_dir,
    make_df,
    run_sql,
    settings,
)

N_CODES = pruning.MAX_PUSHED_CODES + 10
YEARS = range(2019, 2025)


def make_yearly_bars(spark, close: str = "1"):
    """Build one bar dated June 1 for each year and code in both markets."""
    return spark.range(N_CODES).selectExpr(
        "explode(array('kospi', 'kosdaq')) AS market",
        "string(id) AS code",
        f"explode(transform(sequence({YEARS[0]}, {YEARS[-1]}), y -> make_date(y, 6, 1))) AS trade_date",
        *(f"bigint({close}) AS {name}" for name in schemas.BAR_NUMERIC_COLUMNS),
    )


def get_scan_to_join_operators(df) -> list[str]:
    """Return the physical operators from the bars table scan up to the sort-merge join that consumes it."""
    plan_lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(plan_lines)
        if "FileScan" in line and "bars_files" in line
    )
    operators, depth = [], len(plan_lines[scan_index])
    for line in reversed(plan_lines[: scan_index + 1]):
        operator = line.lstrip(" :+-")
        if len(line) - len(operator) < depth:
            operators = [*operators, operator]
            depth = len(line) - len(operator)
            if operator.startswith("SortMergeJoin"):
                return operators
    raise AssertionError("the stored bars meet no sort-merge join")


@pytest.mark.parametrize("n_codes", [3, N_CODES])
@pytest.mark.parametrize("years", [[2022], [2019, 2024]])
def test_requests_scan_only_requested_year_partitions(spark, store, n_codes, years):
    store.bars.replace(make_yearly_bars(spark))
    for year in set(YEARS).difference(years):
        corrupt_files(Path(store.bars.path).glob(f"*/trade_year={year}/*.parquet"))
    requested = [(str(code), year) for code in range(n_codes) for year in years]
    expected = {(code, date(year, 6, 1)): 1 for code, year in requested}

    valid_requests = [
        {
            "request_id": request_id,
            "code": code,
            "startenddate": f"01/01/{year} - 12/31/{year}",
        }
        for request_id, (code, year) in enumerate(requested)
    ]
    invalid_ranges = ("?", "01/01/2024-01/01/2019")
    invalid_requests = [
        {"request_id": -1, "code": "0", "startenddate": text} for text in invalid_ranges
    ]
    requests_df = requests.normalize_series_requests(
        make_df(spark, "series_requests", valid_requests + invalid_requests)
    )
    points_df = requests.explode_series_points(
        requests.attach_requested_series(requests_df, store.bars.scan())
    )
    assert to_multiset(points_df.select("code", "trade_date")) == expected

    watchlist = {"market": "kosdaq", "codes": [str(code) for code in range(n_codes)]}
    runs = [
        {
            "run_id": year,
            "start_date": date(year, 1, 1),
            "end_date": date(year, 6, 1),
            **watchlist,
        }
        for year in years
    ]
    prices_df = panel.explode_universe_prices(
        panel.build_watch_list_entries(make_df(spark, "runs", runs), store.bars.scan())
    )
    assert to_multiset(prices_df.select("code", "trade_date")) == expected


def test_date_span_filter_keeps_all_years_for_extreme_range(spark):
    years_df = spark.sql("SELECT explode(array(1, 1899, 2024, 9999)) AS trade_year")
    bars_df = years_df.selectExpr(
        "trade_year", "make_date(trade_year, 6, 1) AS trade_date"
    )
    spans_df = spark.sql(
        "SELECT make_date(1, 1, 1) AS start_date, make_date(20000, 1, 1) AS end_date"
    )
    assert pruning.build_date_span_filter(spans_df)(bars_df).count() == 4
    assert pruning.build_date_span_filter(spans_df.limit(0))(bars_df).count() == 0


@pytest.mark.parametrize("query", [web.price_series, backtests.universe_prices])
@pytest.mark.parametrize("max_codes", [0, 250])
def test_date_filters_are_pushed_down_to_scan(spark, monkeypatch, query, max_codes):
    monkeypatch.setattr(pruning, "MAX_PUSHED_CODES", max_codes)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = (
            query(spark, get_data_dir("sf0.001"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert (
        "GreaterThanOrEqual(trade_date" in plan and "LessThanOrEqual(trade_date" in plan
    )


@pytest.mark.parametrize("compare", [feed.unseen_bars, feed.changed_bars])
def test_feed_for_all_symbols_does_not_shuffle_stored_bars(
    spark, store, as_on_a_large_cluster, compare
):
    stored_df = make_yearly_bars(spark).filter(
        "pmod(hash(market, code, trade_date), 3) > 0"
    )
    store.bars.replace(stored_df.filter("year(trade_date) < 2023"))
    store.bars.append(stored_df.filter("year(trade_date) >= 2023"))
    store.bars.upsert(stored_df.filter("code = '7'"))
    incoming_df = make_yearly_bars(spark, close="id % 2")
    result_df = compare(
        incoming_df, store.bars.read(pruning.build_bar_filter(incoming_df))
    )
    scan, *downstream = get_scan_to_join_operators(result_df)
    assert "Bucketed: true" in scan and not any(
        "Exchange" in operator for operator in downstream
    )
    columns = schemas.BAR_KEY if compare is feed.unseen_bars else schemas.BARS.names
    assert to_multiset(result_df.select(columns)) == to_multiset(
        incoming_df.select(columns)
    ) - to_multiset(stored_df.select(columns))


def test_load_preview_uses_bucketed_join(
    spark, awkward_dir, tmp_path, as_on_a_large_cluster
):
    preview_df = bars_insert_new(
        spark,
        awkward_dir,
        open_store_with_prices(spark, awkward_dir, str(tmp_path)).root,
    )
    assert not any(
        "Exchange" in operator for operator in get_scan_to_join_operators(preview_df)
    )
    assert_same_table(
        preview_df.toArrow(), run_sql(awkward_dir, feed_sql.BARS_INSERT_NEW)
    )
