"""Test complex queries against small, hand-calculated examples. All prices are synthetic."""

import math
import statistics
from datetime import UTC, date, datetime, timedelta

import pytest

from marketframe.models.luck import monte_carlo_test
from marketframe.operators import metrics, pages, prices, quality, realism, requests
from marketframe.plans import repair, studies
from marketframe.plans.backtest import Backtest
from marketframe.sources.inputs import stream_input
from marketframe.streaming import valuation
from tests.faults import stopped_after_writing
from tests.support import make_df, values, write_tables


def day(day_offset: int) -> date:
    return date(2024, 1, 1) + timedelta(day_offset)


def make_bars_df(spark, **closes: dict[int, int | None]):
    """Build a bars DataFrame from a {day offset: close} mapping per code. Volume is always 1."""
    rows = [
        {
            "market": "kospi",
            "code": code,
            "trade_date": day(day_offset),
            "close_price": close,
            "volume": 1,
        }
        for code, series in closes.items()
        for day_offset, close in series.items()
    ]
    return make_df(spark, "bars", rows)


def line(day_offset: int, close: int) -> dict:
    return {
        "date_text": f"{day(day_offset):%Y%m%d}",
        "close_text": str(close),
        "volume_text": "1",
    }


def make_run_df(spark, last_day: int, **overrides):
    run = {
        "run_id": 1,
        "market": "kospi",
        "start_date": day(0),
        "end_date": day(last_day),
    }
    return make_df(spark, "runs", [run | overrides])


def test_detects_misfiled_pages(spark):
    bars = make_bars_df(
        spark,
        A={0: 10, 1: 11, 2: 12, 3: 13},
        B={0: 20, 1: 21, 2: 22, 3: 23},
        C={0: 20, 1: 21, 2: 32, 3: 33},
    )
    closes_by_page_id = {
        1: [10, 11, 12, 13],  # Matches A, the code these pages are filed under
        2: [20, 21, 32, 33],  # Matches all of C and half of B
        3: [
            20,
            21,
            99,
            99,
        ],  # Matches half of B and half of C: the tie resolves to the lower code
        4: [
            10,
            11,
            22,
            23,
        ],  # Matches half of A and half of B: the tie resolves to the page's own code
        5: [99, 99, 99, 23],  # Matches less than half of B
        6: [0, 0, 0, 23],  # Only one line can be compared
    }
    fetch = {"market": "kospi", "code": "A", "as_of": day(9), "adjusted": 0}
    page_rows = [
        fetch
        | {
            "page_id": page_id,
            "page_lines": [line(*quote) for quote in enumerate(closes)],
        }
        for page_id, closes in closes_by_page_id.items()
    ]
    page_rows += [page_rows[1], page_rows[1] | {"page_id": 7, "adjusted": 1}]
    misfiled = pages.misfiled_pages(make_df(spark, "bar_pages", page_rows), bars)
    assert values(misfiled, "page_id", "owner_code", "n_compared", "n_matching") == [
        (2, "C", 4, 4),
        (3, "B", 4, 2),
        (6, "B", 1, 1),
    ]


def test_finds_history_gaps(spark):
    # Day 3 is not a trading day because only A has a bar. Day 7 is: one of two active symbols is enough.
    days_by_code = {
        "A": [0, 3, 5, 6, 8],
        "B": [0, 1, 2, 4, 5, 6, 7, 8],
        "C": [1, 2, 4, 6],
    }
    gaps = quality.find_history_gaps(
        make_bars_df(
            spark, **{code: dict.fromkeys(days) for code, days in days_by_code.items()}
        )
    )
    assert values(gaps, "code", "gap_start", "gap_end", "n_missing") == [
        ("A", day(1), day(4), 3),
        ("A", day(7), day(7), 1),
        ("C", day(5), day(5), 1),
    ]


def test_adjusts_closes_for_splits(spark):
    bars = make_bars_df(
        spark, A={0: 1001, 1: 0, 2: 1000, 3: 990, 4: 500, 5: 505}, B={0: 70}
    )
    # (trade day, adjusted close, as-of day, hour received)
    quotes = [
        (2, 400, 5, 9),
        (2, 500, 5, 10),
        (4, 500, 5, 9),
        (1, 5, 5, 9),
        (0, 777, 4, 11),
        (5, 0, 6, 9),
    ]
    rows = [
        line(day_offset, close)
        | {
            "line_id": line_id,
            "market": "kospi",
            "code": "A",
            "as_of": day(as_of),
            "adjusted": 1,
        }
        | {"received_at": datetime(2024, 1, 9, hour, tzinfo=UTC)}
        for line_id, (day_offset, close, as_of, hour) in enumerate(quotes)
    ]
    adjusted = prices.adjust_for_splits(make_df(spark, "feed_rows", rows), bars)
    assert values(adjusted, "code", "trade_date", "anchor_date", "adjusted_close") == [
        ("A", day(0), day(2), 500),
        ("A", day(1), day(2), None),
        ("A", day(2), day(2), 500),
        ("A", day(3), day(4), 990),
        ("A", day(4), day(4), 500),
        ("A", day(5), None, 505),
        ("B", day(0), None, 70),
    ]


def test_fetch_completeness(spark):
    # The (page_no, next_flag) pairs received for each fetch.
    fetches = {
        "broken off": [(1, "2"), (2, "2")],
        "ends early": [(1, None), (3, "0")],
        "holed": [(1, "2"), (3, "0")],
        "no start": [(2, "")],
        "retried": [(1, "2"), (1, "2"), (2, "2"), (2, "0")],
    }
    received_pages = [
        (code, *page) for code, fetch_pages in fetches.items() for page in fetch_pages
    ]
    rows = [
        {
            "page_id": page_id,
            "market": "kospi",
            "code": code,
            "page_no": page_no,
            "next_flag": next_flag,
        }
        for page_id, (code, page_no, next_flag) in enumerate(received_pages)
    ]
    result = pages.check_fetch_completeness(make_df(spark, "bar_pages", rows * 2))
    assert values(
        result,
        "code",
        "n_pages",
        "n_retries",
        "final_page",
        "is_complete",
        "resume_page",
    ) == [
        ("broken off", 2, 0, None, False, 3),
        ("ends early", 2, 0, 1, True, None),
        ("holed", 2, 0, 3, False, 2),
        ("no start", 1, 0, 2, False, 1),
        ("retried", 2, 2, 2, True, None),
    ]


def test_walk_forward(spark):
    # The training window is days 0 to 11. Period 5 buys at 100 and holds through the drop to 50, while
    # period 10 buys at 50 and doubles its capital if fully invested in one position. In the test window,
    # period 10 buys 6 shares at 200 on day 22, which are worth 150 each on day 23.
    closes = [100] * 10 + [50, 100] + [100] * 10 + [200, 150]
    runs = make_run_df(spark, 23, initial_money=1200, codes=["A"])
    result = studies.run_walk_forward(
        runs, make_bars_df(spark, A=dict(enumerate(closes)))
    )
    assert values(result) == [(1, day(11), 1, 10, 100.0, 900, -25.0, -25.0)]


def test_run_risk_stats(spark):
    # One share is held from day 1 onward, so equity equals the close price.
    closes = [100, 100, 110, 99, 99, 110, 121, 115]
    returns = [0, 10, -10, 0, 11.11, 10, -4.96]
    runs = make_run_df(
        spark, 7, initial_money=100, top_k=1, timing_period=1, codes=["A"]
    )
    stats = metrics.compute_risk_stats(
        Backtest.of(runs, make_bars_df(spark, A=dict(enumerate(closes)))).daily
    ).first()
    assert (stats.n_days, stats.best_date, stats.worst_date) == (8, day(5), day(3))
    assert stats.longest_underwater == 2
    assert stats.volatility_pct == pytest.approx(
        statistics.stdev(returns) * math.sqrt(252)
    )
    assert stats.sharpe == pytest.approx(
        statistics.mean(returns) * 252 / stats.volatility_pct
    )


def make_symbols_df(spark, *codes: str, market: str = "kospi"):
    return make_df(
        spark,
        "symbols",
        [{"market": market, "code": code, "symbol_name": "n"} for code in codes],
    )


def make_feed_line(code: str, day_offset: int, close: int) -> dict:
    fetch = {"market": "kospi", "code": code, "as_of": day(9), "adjusted": 0}
    return (
        fetch
        | line(day_offset, close)
        | {"line_id": close, "received_at": datetime(2024, 1, 9, tzinfo=UTC)}
    )


def test_monte_carlo_compares_run_with_random_picks(spark):
    # The run picks A on day 1 and ends with equity of 300. Picking B or C would end with 100 or 50.
    bars = make_bars_df(
        spark, A={0: 5, 1: 10, 2: 30}, B={0: 10, 1: 10, 2: 10}, C={0: 10, 1: 10, 2: 5}
    )
    runs = make_run_df(
        spark, 2, initial_money=100, top_k=1, timing_period=1, codes=list("ABC")
    )
    assert values(monte_carlo_test(runs, bars)) == [
        (1, 2, 300, 100, pytest.approx(1 / 3, abs=0.06))
    ]


def test_monte_carlo_p_value_is_one_when_all_symbols_are_picked(spark):
    bars = make_bars_df(spark, A={0: 5, 1: 10, 2: 30}, B={0: 10, 1: 10, 2: 10})
    runs = make_run_df(
        spark, 2, initial_money=100, top_k=2, timing_period=1, codes=list("AB")
    )
    assert values(monte_carlo_test(runs, bars)) == [(1, 0, 200, 200, 1.0)]


def test_monte_carlo_is_independent_of_row_order(spark):
    bars = make_bars_df(
        spark,
        **{code: {n: 10 + n * ord(code) % 7 for n in range(9)} for code in "ABCDE"},
    )
    runs = make_run_df(
        spark, 8, initial_money=1000, top_k=2, timing_period=1, codes=list("ABCDE")
    )
    reordered_bars = bars.orderBy("trade_date", "code", ascending=False).repartition(5)
    assert values(monte_carlo_test(runs, bars)) == values(
        monte_carlo_test(runs, reordered_bars)
    )


def test_beta_is_one_when_run_holds_entire_market(spark):
    bars = make_bars_df(spark, A={n: 100 + n * n % 7 for n in range(22)})
    runs = make_run_df(
        spark, 21, initial_money=101, top_k=1, timing_period=1, codes=["A"]
    )
    epochs = Backtest.of(runs, bars).epochs
    (exposure,) = values(realism.compute_market_exposure(runs, epochs, bars))
    assert exposure == pytest.approx((1, 20, 1, 0, 1, 0), abs=1e-9)
    assert realism.compute_market_exposure(runs, epochs, bars, min_days=21).isEmpty()


def test_regression_stats_are_null_when_market_returns_are_constant(spark):
    bars = make_bars_df(spark, A={n: 3**n for n in range(22)})
    runs = make_run_df(
        spark, 21, initial_money=3, top_k=1, timing_period=1, codes=["A"]
    )
    exposure = realism.compute_market_exposure(
        runs, Backtest.of(runs, bars).epochs, bars
    )
    assert values(exposure) == [(1, 20, None, None, None, pytest.approx(0, abs=1e-9))]


def test_fill_audit_uses_net_trades_and_whole_shares(spark):
    # Ten shares are bought on day 1, then sold and bought back on day 2.
    bars = make_bars_df(spark, A={0: 10, 1: 10, 2: 10}).replace(1, 100, "volume")
    runs = make_run_df(
        spark, 2, initial_money=100, top_k=2, timing_period=1, codes=["A", "A"]
    )
    epochs = Backtest.of(runs, bars).epochs
    trade = (1, day(1), "A", 10, 10, 100)
    assert values(realism.audit_trade_fills(runs, epochs, bars)) == [(*trade, "ok", 0)]
    assert values(realism.audit_trade_fills(runs, epochs, bars, max_share=0.079)) == [
        (*trade, "too_large", 3)
    ]


def test_code_lookup(spark):
    symbols = make_symbols_df(spark, "007", "0").union(
        make_symbols_df(spark, "07", "8", market="kosdaq")
    )
    series_requests = make_df(
        spark, "series_requests", [{"request_id": 1, "code": "007"}] * 2
    )
    raw_requests = make_df(
        spark, "raw_requests", [{"consider_item__list": "007,007,,8,00"}]
    )
    mentions = requests.count_code_mentions(
        series_requests, raw_requests, make_run_df(spark, 0, codes=[None, "\t7 "])
    )
    assert values(requests.look_up_codes(mentions, symbols).drop("market")) == [
        ("\t7 ", 1, 0, 2, "kospi", "007"),
        ("00", 1, 0, 0, None, None),
        ("007", 2, 1, 0, None, None),
        ("8", 1, 0, 1, "kosdaq", "8"),
    ]


def test_history_repair(spark, store):
    bars = make_bars_df(spark, A={1: 10, 2: 0, 5: 10}, B=dict.fromkeys(range(1, 6), 1))
    store.symbols.replace(make_symbols_df(spark, "A", "B"))
    store.bars.replace(bars)
    feed_rows = make_df(
        spark,
        "feed_rows",
        [make_feed_line("A", *quote) for quote in ((2, 21), (2, 22), (3, 0))],
    )
    page = make_feed_line("A", 0, 0) | {
        "page_id": 1,
        "page_lines": [line(3, 31), line(3, 32), line(2, 23)],
    }
    legacy_prices = make_df(
        spark, "legacy_prices", [page | {"date_ymd": 20240101, "close_price": 9}]
    )
    # This page would fill the last gap, but its prices belong to B.
    misfiled_page = page | {"page_id": 2, "page_lines": [line(4, 1), line(3, 1)]}
    sources = (
        feed_rows,
        make_df(spark, "bar_pages", [page, misfiled_page]),
        legacy_prices,
    )
    with stopped_after_writing("bars"):
        repair.repair_history(store, bars, *sources)
    defects = repair.repair_history(store, bars, *sources)
    assert values(store.published("misfiled_pages"), "page_id", "owner_code") == [
        (2, "B")
    ]
    assert values(store.symbols.read(), "code", "first_date") == [
        ("A", day(0)),
        ("B", day(1)),
    ]
    assert values(defects, "trade_date", "defect", "source", "close_price") == [
        (day(0), "older", "legacy", 9),
        (day(2), "bad_close", "feed", 22),
        (day(3), "gap", "pages", 31),
        (day(4), "gap", "none", None),
    ]
    assert values(store.bars.read().filter("code = 'A'"), "close_price") == [
        (9,),
        (10,),
        (10,),
        (22,),
        (31,),
    ]
    assert values(store.published("refetch_list"), "trade_date") == [(day(4),)]


def test_portfolio_value_stream_recovers_after_restart(spark, store, tmp_path):
    # Five shares each of A and B are held from day 1. A's feed row has the same date as its latest bar;
    # B's feed row predates its latest bar.
    bars = make_bars_df(spark, A={0: 10, 1: 10, 3: 11}, B={0: 10, 1: 10, 3: 12})
    runs = make_run_df(
        spark, 1, initial_money=100, top_k=2, timing_period=1, codes=["A", "B"]
    )
    data_dir = write_tables(
        tmp_path, feed_rows=[make_feed_line("A", 3, 20), make_feed_line("B", 2, 99)]
    )
    inputs = stream_input(spark, data_dir, "feed_rows"), make_symbols_df(
        spark, "A", "B"
    )
    positions = valuation.get_final_positions(runs, bars)
    with stopped_after_writing(valuation.PORTFOLIO_CLOSES.name):
        valuation.stream_portfolio_values(store, *inputs, positions).awaitTermination()
    valuation.stream_portfolio_values(store, *inputs, positions).awaitTermination()
    assert values(store.table(valuation.PORTFOLIO_VALUES).read()) == [
        (1, day(1), 2, 1, 100, 160, 60.0)
    ]
