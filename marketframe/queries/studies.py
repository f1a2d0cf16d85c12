"""Backtest variants that test the robustness of the results."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators.prices import adjust_for_splits
from marketframe.plans import studies
from marketframe.plans.refresh import load_and_refresh
from marketframe.queries.workspace import open_store_with_prices
from marketframe.sources.inputs import read_input, read_inputs


def backtest_any_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics if it keeps trading while its first symbol is unlisted or suspended."""
    return studies.run_any_trigger_study(*read_inputs(spark, data_dir, "runs", "bars"))


def backtest_next_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics with fills one day after the signal, to model realistic execution."""
    return studies.run_next_day_fill_study(
        *read_inputs(spark, data_dir, "runs", "bars")
    )


def backtest_trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics and total trading costs with a 0.3% fee on every sale."""
    return studies.run_trading_costs_study(
        *read_inputs(spark, data_dir, "runs", "bars")
    )


def backtest_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics on split-adjusted closes, so splits do not count as gains or losses."""
    runs, feed_rows, bars = read_inputs(spark, data_dir, "runs", "feed_rows", "bars")
    return studies.run_adjusted_prices_study(runs, adjust_for_splits(feed_rows, bars))


def backtest_whole_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily equity and holdings of a rotation strategy over all symbols in each market."""
    return studies.run_whole_market_study(read_input(spark, data_dir, "bars"))


def backtest_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each watch list over a grid of ``top_k`` and ``timing_period``, ranked by final equity."""
    return studies.run_parameter_sweep(*read_inputs(spark, data_dir, "runs", "bars"))


def backtest_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune parameters on each run's first half and evaluate them out of sample on the second."""
    return studies.run_walk_forward(*read_inputs(spark, data_dir, "runs", "bars"))


def backtest_vs_buy_and_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with a buy-and-hold benchmark on the same watch list."""
    return studies.compare_with_buy_and_hold(
        *read_inputs(spark, data_dir, "runs", "bars")
    )


def backtest_learned_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's metrics under a forecast model retrained monthly with the momentum baseline."""
    return studies.run_learned_signal_study(
        *read_inputs(spark, data_dir, "runs", "bars")
    )


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten saved runs for each market and timing period."""
    return studies.build_leaderboard(*read_inputs(spark, data_dir, "runs", "bars"))


def backtest_refresh_after_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed and refresh the stored results of runs affected by the new bars."""
    runs, feed_rows = read_inputs(spark, data_dir, "runs", "feed_rows")
    store = open_store_with_prices(spark, data_dir, target)
    return load_and_refresh(store, runs, feed_rows)
