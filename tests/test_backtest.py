"""Test backtest results against hand-calculated examples and check invariants on edge-case data."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketframe.operators import metrics, portfolio
from marketframe.operators.metrics import METRIC_COLUMNS
from marketframe.operators.signals import Trigger
from marketframe.plans.backtest import (
    Backtest,
    Rules,
    compute_daily_results,
    run_backtests,
    summarize_runs,
)
from marketframe.plans.exports import export_backtests
from marketframe.session import materialize
from marketframe.sources.inputs import read_inputs
from marketframe.streaming import serving
from tests.support import to_multiset, make_df, settings, values

DAYS = [date(2016, 1, 4) + timedelta(offset) for offset in range(7)]
MISSING = "no bar"
CLOSES = {
    "A": [100, 104, 110, 99, 121, 118, 115],
    "B": [200, 198, 210, 220, 189, 195, 231],
    "C": [50, 51, 49, 52, 56, 50, 58],
    "A gap": [100, 104, 110, MISSING, 121, 118, 115],
    "A ends": [100, 104, 110, 99, 121],
    "A twin": [100, 104, 110, 99, 121, 118, 115],
    "B ends": [200, 198, 210, 220],
    "late": [MISSING, MISSING, MISSING, 30, 33, 34, 44],
    "triples": [100, 100, 300],
    "spikes": [100, 100, 100, 300, 100],
    "touches": [100, 100, 90, 100, 80, 101],
}
# Run name -> (codes, initial_money, top_k, timing_period).
RUNS = {
    "plain": (["A", "B", "C"], 10_000, 2, 2),
    "unaffordable": (["A", "B", "C"], 300, 2, 2),
    "spare slots": (["A", "B", "C"], 10_000, 5, 2),
    "long period": (["A", "B", "C"], 10_000, 2, 7),
    "tie": (["A twin", "A"], 10_000, 1, 1),
    "unknown codes": ([None, "?", "A", "B", "C"], 10_000, 2, 2),
    "repeated code": (["A", "A", "B"], 10_000, 2, 2),
    "sold out": (["triples"], 200, 2, 1),
    "touching": (["touches"], 100, 1, 1),
    "gap": (["A gap", "B", "C"], 10_000, 2, 2),
    "late listing": (["A", "B", "C", "late"], 10_000, 2, 2),
    "lead ends": (["A ends", "B", "C"], 10_000, 2, 2),
    "delisted": (["A", "B ends", "C"], 10_000, 2, 2),
    "rich": (["triples"], 3 * 10**18, 1, 1),
    "overflowing": (["triples"], 9 * 10**18, 1, 1),
    "overflowing while held": (["spikes"], 9 * 10**18, 1, 2),
    "no money": (["A"], 0, 1, 1),
    "no slots": (["A"], 100, 0, 1),
    "no period": (["A"], 100, 1, 0),
    "no members": (["?"], 100, 1, 1),
}
RUN_IDS = {name: run_id for run_id, name in enumerate(RUNS)}


def of(run_name: str, df):
    return df.filter(F.col("run_id") == RUN_IDS[run_name])


@pytest.fixture(scope="module")
def bars(spark):
    rows = [
        {"market": "kospi", "code": code, "trade_date": day, "close_price": close}
        for code, closes in CLOSES.items()
        for day, close in zip(DAYS, closes, strict=False)
        if close != MISSING
    ]
    return make_df(spark, "bars", rows)


@pytest.fixture(scope="module")
def runs(spark):
    common_fields = {"market": "kospi", "start_date": DAYS[0], "end_date": DAYS[-1]}
    param_names = ["codes", "initial_money", "top_k", "timing_period"]
    rows = [
        common_fields
        | {"run_id": RUN_IDS[name]}
        | dict(zip(param_names, params, strict=True))
        for name, params in RUNS.items()
    ]
    return make_df(spark, "runs", rows)


@pytest.fixture(scope="module")
def backtest(runs, bars):
    return Backtest.of(runs, bars)


@pytest.fixture(scope="module")
def epochs(backtest):
    return materialize(backtest.epochs)


@pytest.fixture(scope="module")
def daily(epochs):
    return materialize(compute_daily_results(epochs))


@pytest.fixture(scope="module")
def figures(runs, daily):
    summary = values(
        summarize_runs(runs, metrics.compute_summary_metrics(daily)),
        "run_id",
        *METRIC_COLUMNS,
    )
    return {name: row[1:] for name, row in zip(RUNS, summary, strict=True)}


def test_ledger_sells_all_holdings_then_buys_by_rank(epochs):
    ledger = of("plain", portfolio.trade_ledger(epochs))
    assert values(ledger, "seq", "code", "side", "price", "shares") == [
        (1, "A", "buy", 110, 45),
        (2, "B", "buy", 210, 23),
        (3, "A", "sell", 121, 45),
        (4, "B", "sell", 189, 23),
        (5, "C", "buy", 56, 89),
        (6, "A", "buy", 121, 41),
        (7, "C", "sell", 58, 89),
        (8, "A", "sell", 115, 41),
        (9, "B", "buy", 231, 21),
        (10, "C", "buy", 58, 85),
    ]


def test_daily_equity_and_returns(daily):
    rows = values(
        of("plain", daily), "trade_date", "cash", "equity", "daily_return_pct"
    )
    assert [row[1:] for row in rows] == [
        (10_000, 10_000, 0.0),
        (10_000, 10_000, 0.0),
        (220, 10_000, 0.0),
        (220, 9_735, -2.65),
        (67, 10_012, 2.85),
        (67, 9_355, -6.56),
        (163, 9_944, 6.3),
    ]


def test_drawdowns_end_on_recovery_or_last_day(daily):
    episodes = of("plain", metrics.find_drawdown_episodes(daily))
    assert values(episodes, "peak", "trough", "depth_pct", "end_date", "recovered") == [
        (10_000, 9_735, -2.65, DAYS[4], True),
        (10_012, 9_355, -6.56, DAYS[6], False),
    ]
    trace = of("plain", metrics.drawdown_trace(daily))
    assert [
        row[1:] for row in values(trace, "trade_date", "peak", "trough", "mdd_pct")
    ] == [
        *[(None, 10_000, 0.0)] * 3,
        (10_000, 10_000, 0.0),
        *[(10_012, 9_735, -2.65)] * 2,
        (10_012, 9_355, -6.56),
    ]


def test_equity_equal_to_peak_does_not_end_drawdown(daily):
    assert values(
        of("touching", metrics.find_drawdown_episodes(daily)), "depth_pct"
    ) == [(-20.0,)]


@pytest.mark.parametrize(
    ("run", "expected"),
    [
        ("plain", (9_944, -0.56, -6.56, 6.3, -6.56)),
        ("unknown codes", (9_944, -0.56, -6.56, 6.3, -6.56)),
        ("long period", (10_000, 0, 0, 0, 0)),
        ("sold out", (400, 100.0, 0, 0, 0)),
        ("rich", (9 * 10**18, 200.0, 0, 200.0, 0)),
    ],
)
def test_summary_metrics(figures, run, expected):
    assert figures[run] == expected


@pytest.mark.parametrize(
    "run", ["overflowing", "no money", "no slots", "no period", "no members"]
)
def test_invalid_run_returns_null_metrics_without_raising(figures, run):
    assert figures[run] == (None,) * 5


@pytest.mark.parametrize("run", ["overflowing", "overflowing while held"])
def test_overflowing_run_has_null_metrics_and_no_detail_rows(
    epochs, daily, figures, run
):
    assert figures[run] == (None,) * 5
    assert of(run, epochs).isEmpty() and of(run, daily).isEmpty()


def test_request_with_known_codes_has_ok_status_despite_overflow(spark, store, bars):
    form = {
        "startenddate": "01/04/2016 - 01/10/2016",
        "number_keep": "1",
        "timing_period": "1",
    }
    cases = [("9,000,000,000,000,000,000", "triples"), ("100", "triples"), ("100", "?")]
    rows = [
        form
        | {
            "request_id": request_id,
            "initial_money": money,
            "consider_item__list": code,
        }
        for request_id, (money, code) in enumerate(cases)
    ]
    requests = make_df(spark, "raw_requests", rows)
    serving.answer_requests(store, requests, bars)
    for responses in (
        export_backtests(store, requests, bars),
        store.table(serving.BACKTEST_ANSWERS).read(),
    ):
        actual = values(
            responses.selectExpr("request_id", "status", "bigint(final_money)")
        )
        assert actual == [(0, "ok", None), (1, "ok", 300), (2, "no_data", None)]


@pytest.mark.parametrize(
    ("run", "bought", "cash"),
    [
        ("unaffordable", [("A", 1)], 190),
        ("spare slots", [("A", 18), ("B", 9), ("C", 40)], 4_170),
        ("repeated code", [("A", 45), ("A", 45)], 100),
        ("tie", [("A twin", 96)], 16),
    ],
)
def test_initial_buy_orders(epochs, run, bought, cash):
    first_epoch = of(run, epochs).filter("epoch = 1")
    assert values(portfolio.build_buy_orders(first_epoch), "code", "shares") == bought
    assert values(first_epoch, "cash") == [(cash,)]


def test_holding_with_missing_bar_is_valued_at_last_close(daily):
    assert (DAYS[3], 10_230) in values(of("gap", daily), "trade_date", "equity")


def test_delisted_holding_is_sold_at_last_close(epochs):
    assert (2, 10_725) in values(of("delisted", epochs), "epoch", "wealth")


def test_late_listing_momentum_uses_its_first_sample_as_baseline(backtest):
    signals = of("late listing", backtest.signals).filter("code = 'late'")
    assert values(signals, "day_idx", "momentum_pct") == [(6, 33.33)]


@pytest.mark.parametrize(
    ("trigger", "days"), [(Trigger.LEAD, [2, 4]), (Trigger.ANY, [2, 4, 6])]
)
def test_trigger_controls_rebalancing_after_lead_symbol_is_delisted(
    backtest, trigger, days
):
    picks = of("lead ends", Backtest(backtest.panel, Rules(trigger)).picks)
    assert values(picks.filter("pick_rank = 1"), "day_idx") == [(day,) for day in days]


def test_applies_both_fill_delay_and_sale_charge(backtest):
    epochs = Backtest(backtest.panel, Rules(fill_delay=1, sale_charge_bps=100)).epochs
    # 50 shares of A bought at 99 and 22 of B bought at 220 sell for 5,900 and 4,290, less charges of 59 and 42.
    assert values(
        of("plain", portfolio.compute_rebalance_cash(epochs)), "trade_date", "wealth"
    ) == [
        (DAYS[3], 10_000),
        (DAYS[5], 210 + 5_900 + 4_290 - 59 - 42),
    ]


@pytest.mark.parametrize("rule", [{"fill_delay": -1}, {"sale_charge_bps": 10_000}])
def test_rejects_invalid_trading_rules(rule):
    with pytest.raises(ValueError):
        Rules(**rule)


def test_published_tables_reconcile(spark, store, awkward_dir):
    summary = run_backtests(
        store, *read_inputs(spark, awkward_dir, "runs", "bars")
    ).dropna()
    ledger, equity, trace = map(
        store.published, ["trade_ledger", "equity_curve", "drawdown_trace"]
    )

    def get_latest_per_run(df, column):
        return df.groupBy("run_id").agg(F.max_by(column, "trade_date").alias(column))

    assert values(get_latest_per_run(equity, "equity")) == values(
        summary, "run_id", "final_money"
    )
    assert values(get_latest_per_run(trace, "mdd_pct")) == values(
        summary, "run_id", "mdd_pct"
    )
    cash_flows = ledger.selectExpr(
        "run_id", "if(side = 'buy', -amount, amount) AS amount"
    )
    balances = (
        cash_flows.union(summary.select("run_id", "initial_money"))
        .groupBy("run_id")
        .sum("amount")
    )
    assert to_multiset(balances) == to_multiset(get_latest_per_run(equity, "cash"))
    assert equity.filter("cash < 0").isEmpty()


def test_results_are_independent_of_partitioning_other_runs_and_ansi_mode(
    spark, runs, bars, figures
):
    with settings(
        spark, {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    ):
        shuffled_bars = bars.orderBy(F.desc("close_price")).repartition(4)
        single_run_metrics = Backtest.of(of("delisted", runs), shuffled_bars).figures
        assert values(single_run_metrics, *METRIC_COLUMNS) == [figures["delisted"]]
