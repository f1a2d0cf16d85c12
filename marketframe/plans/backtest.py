"""Backtest the relative-momentum rotation strategy for a table of runs in one batch.

Every ``timing_period`` trading days, a run liquidates its positions and allocates its capital across
the ``top_k`` watch list symbols with the highest return since their previous sample.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from marketframe.operators import metrics, portfolio
from marketframe.operators.metrics import METRIC_COLUMNS
from marketframe.operators.panel import filter_valid_runs, build_watch_list_panel
from marketframe.operators.portfolio import PORTFOLIO_KEY
from marketframe.operators.signals import (
    Trigger,
    prefilter_top_signals,
    rank_signals,
    compute_momentum_signals,
    select_top_k,
)
from marketframe.schemas import DOUBLE, LONG, struct_of
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store

METRICS_SCHEMA = struct_of(
    final_money=LONG,
    total_return_pct=DOUBLE,
    mdd_pct=DOUBLE,
    best_day_pct=DOUBLE,
    worst_day_pct=DOUBLE,
)


@dataclass(frozen=True)
class Rules:
    """Trade execution settings for the rotation strategy.

    The defaults are optimistic: trades incur no costs and are filled at the same close that produced the
    signal. ``fill_delay`` delays fills by that many trading days, and ``sale_charge_bps`` is the fee
    on every sale, in basis points.
    """

    trigger: Trigger = Trigger.LEAD
    fill_delay: int = 0
    sale_charge_bps: int = 0

    def __post_init__(self):
        if self.fill_delay < 0:
            raise ValueError("fill_delay must not be negative")
        if not 0 <= self.sale_charge_bps < 10_000:
            raise ValueError("sale_charge_bps must be from 0 to 9999")


@dataclass(frozen=True)
class Backtest:
    """A backtest over a price panel, exposing each stage as a lazy DataFrame.

    Invalid runs and runs without members are excluded from all stages. Runs whose capital overflows a
    bigint are excluded from ``epochs`` onward.
    """

    panel: DataFrame
    rules: Rules = Rules()

    @classmethod
    def of(cls, runs: DataFrame, bars: DataFrame, rules: Rules = Rules()) -> "Backtest":
        """Create a backtest for a table of runs, materializing the panel shared by all stages."""
        return cls(
            materialize(build_watch_list_panel(filter_valid_runs(runs), bars)), rules
        )

    @cached_property
    def portfolios(self) -> DataFrame:
        """One row per portfolio, with its initial capital and trading calendar."""
        return self.panel.filter("is_lead").selectExpr(
            *PORTFOLIO_KEY, "initial_money", "days"
        )

    @cached_property
    def signals(self) -> DataFrame:
        """Momentum signals per member and sampled day."""
        return compute_momentum_signals(self.panel)

    @cached_property
    def picks(self) -> DataFrame:
        """The members selected at each rebalance, whether or not there is enough cash to buy a share."""
        return self.pick(self.signals)

    @cached_property
    def epochs(self) -> DataFrame:
        """Holdings and cash from one rebalance to the next."""
        return self.trade(self.picks)

    @cached_property
    def daily(self) -> DataFrame:
        """Equity, return and drawdown on every trading day."""
        return compute_daily_results(self.epochs)

    @cached_property
    def figures(self) -> DataFrame:
        """Summary metrics for each portfolio."""
        return metrics.compute_summary_metrics(self.daily)

    def pick(self, signals: DataFrame, by: str = "momentum_pct") -> DataFrame:
        """Rank ``signals`` by the expression ``by``, descending, and select the top picks."""
        max_top_k = self.panel.selectExpr("max(top_k)").first()[0] or 0
        ranked = rank_signals(
            prefilter_top_signals(signals, max_top_k, by), self.rules.trigger, by
        )
        return select_top_k(ranked).drop("n_candidates")

    def trade(self, picks: DataFrame) -> DataFrame:
        """Simulate trading ``picks`` under this backtest's rules and return the resulting epochs."""
        priced_picks = portfolio.attach_pick_prices(
            picks, self.panel, self.rules.fill_delay
        )
        return portfolio.simulate_portfolios(
            self.portfolios, priced_picks, self.rules.sale_charge_bps
        )


def compute_daily_results(epochs: DataFrame) -> DataFrame:
    """Compute equity, return and drawdown for every trading day in ``epochs``."""
    return metrics.compute_daily_returns(portfolio.equity_curve(epochs))


def select_equity_columns(daily: DataFrame) -> DataFrame:
    """Select the published equity curve columns from the daily results."""
    return daily.select(
        "run_id", "trade_date", "cash", "n_positions", "equity", "daily_return_pct"
    )


def summarize_runs(runs: DataFrame, summary_metrics: DataFrame) -> DataFrame:
    """Return one summary row per run, with null metrics for runs that could not be backtested."""
    return runs.select("run_id", "initial_money").join(
        summary_metrics.select("run_id", *METRIC_COLUMNS), "run_id", "left"
    )


def run_backtests(
    store: Store, runs: DataFrame, bars: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Backtest all runs and publish their trade ledger, equity curve, drawdown trace and summary.

    Returns the published summary.
    """
    epochs = materialize(Backtest.of(runs, bars, rules).epochs)

    def publish_daily_tables() -> DataFrame:
        # Repartition the epochs before exploding them into days to avoid shuffling daily rows.
        daily = materialize(
            metrics.with_drawdown_trace(
                compute_daily_results(portfolio.repartition_by_portfolio(epochs))
            )
        )
        *_, summary = run_concurrently(
            store.spark,
            lambda: store.publish("equity_curve", select_equity_columns(daily)),
            lambda: store.publish(
                "drawdown_trace", metrics.select_trace_columns(daily)
            ),
            lambda: store.publish(
                "backtest_summary",
                summarize_runs(runs, metrics.compute_summary_metrics(daily)),
            ),
        )
        return summary

    _, summary = run_concurrently(
        store.spark,
        lambda: store.publish("trade_ledger", portfolio.trade_ledger(epochs)),
        publish_daily_tables,
    )
    return summary
