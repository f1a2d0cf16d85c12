"""Queries for each stage of the momentum backtest across all saved runs."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import documents, metrics, panel, portfolio, realism, signals
from marketframe.plans.backtest import Backtest, select_equity_columns, run_backtests
from marketframe.queries.workspace import open_store
from marketframe.sources.inputs import read_input, read_inputs

_SAMPLE = ["run_id", "pos", "trade_date", "code", "close_price"]
_RANKED = [
    "run_id",
    "trade_date",
    "pick_rank",
    "pos",
    "code",
    "momentum_pct",
    "close_price",
    "n_candidates",
]


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.build_watch_list_entries(*read_inputs(spark, data_dir, "runs", "bars"))


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel without materializing it, for queries that read it only once."""
    runs, bars = read_inputs(spark, data_dir, "runs", "bars")
    return panel.build_watch_list_panel(panel.filter_valid_runs(runs), bars)


def _build_backtest(spark: SparkSession, data_dir: str) -> Backtest:
    return Backtest.of(*read_inputs(spark, data_dir, "runs", "bars"))


def backtest_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest every run, write its trades, equity and drawdowns, and return its summary metrics."""
    return run_backtests(
        open_store(spark, target), *read_inputs(spark, data_dir, "runs", "bars")
    )


def universe_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watch-list entries have prices in each run's date range and which are excluded."""
    return panel.summarize_universe_members(_load_entries(spark, data_dir))


def universe_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watch-list entry's stored closes in the run's date range, before calendar alignment."""
    return panel.explode_universe_prices(_load_entries(spark, data_dir))


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's trading days, taken from its longest price series."""
    return panel.build_trading_calendar(_load_panel(spark, data_dir))


def align_to_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each member to its run's trading calendar, showing gaps and forward-filling prices."""
    return panel.align_to_calendar(_load_panel(spark, data_dir))


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each member's close once per period and compute momentum since the previous sample."""
    samples = signals.sample_period_closes(_load_panel(spark, data_dir))
    return signals.compute_period_returns(samples).select(
        *_SAMPLE, "base_price", "momentum_pct"
    )


def rebalance_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's trading days with a rebalance flag and holding period number."""
    backtest = _build_backtest(spark, data_dir)
    return signals.build_rebalance_schedule(
        panel.build_trading_calendar(backtest.panel), backtest.signals
    )


def momentum_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full momentum ranking for each rebalance day, including members outside the top k."""
    return signals.rank_signals(
        signals.compute_momentum_signals(_load_panel(spark, data_dir))
    ).select(*_RANKED)


def momentum_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's target holdings for each rebalance."""
    ranked = signals.rank_signals(
        signals.compute_momentum_signals(_load_panel(spark, data_dir))
    )
    return signals.select_top_k(ranked).select(*_RANKED)


def rebalance_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's equity at every rebalance and the residual cash after buying whole shares."""
    return portfolio.compute_rebalance_cash(_build_backtest(spark, data_dir).epochs)


def buy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's whole-share buy orders at each rebalance."""
    return portfolio.build_buy_orders(_build_backtest(spark, data_dir).epochs)


def sell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's sell orders with their realized profit or loss."""
    return portfolio.build_sell_orders(_build_backtest(spark, data_dir).epochs)


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buys and sells for each run, in order."""
    return portfolio.trade_ledger(_build_backtest(spark, data_dir).epochs)


def daily_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value of each position at each day's close."""
    return portfolio.compute_daily_positions(_build_backtest(spark, data_dir).epochs)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cash, equity and return on every trading day."""
    return select_equity_columns(_build_backtest(spark, data_dir).daily)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's drawdown episodes with their depth and recovery status."""
    return metrics.find_drawdown_episodes(_build_backtest(spark, data_dir).daily)


def drawdown_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's running maximum drawdown by day."""
    return metrics.drawdown_trace(_build_backtest(spark, data_dir).daily)


def monthly_run_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's return by calendar month."""
    return metrics.compute_monthly_returns(
        portfolio.equity_curve(_build_backtest(spark, data_dir).epochs)
    )


def profit_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's profit or loss by symbol."""
    return portfolio.compute_profit_by_symbol(_build_backtest(spark, data_dir).epochs)


def run_risk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's best and worst day, volatility, Sharpe ratio and longest drawdown duration."""
    return metrics.compute_risk_stats(_build_backtest(spark, data_dir).daily)


def run_market_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's beta, alpha and tracking error against its market's equal-weight index."""
    runs, bars = read_inputs(spark, data_dir, "runs", "bars")
    return realism.compute_market_exposure(runs, Backtest.of(runs, bars).epochs, bars)


def trade_fill_audit(
    spark: SparkSession, data_dir: str, max_share: float = 0.1
) -> DataFrame:
    """Check whether each net trade could have been filled using at most ``max_share`` of daily volume."""
    runs, bars = read_inputs(spark, data_dir, "runs", "bars")
    return realism.audit_trade_fills(
        runs, Backtest.of(runs, bars).epochs, bars, max_share
    )


def report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each run's summary metrics as text for display."""
    backtest = _build_backtest(spark, data_dir)
    symbols = read_input(spark, data_dir, "symbols")
    return documents.format_report_table(backtest.figures, backtest.panel, symbols)
