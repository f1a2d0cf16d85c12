"""Streaming jobs that run until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.queries.workspace import (
    open_store,
    open_store_with_master,
    open_store_with_prices,
)
from marketframe.sources.inputs import read_input, read_inputs, stream_input
from marketframe.streaming import activity, boards, ingest, serving, valuation


def stream_symbols_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream code lists into the symbol master and return each new symbol with its first list ID."""
    store = open_store_with_master(spark, data_dir, target)
    code_lists = stream_input(spark, data_dir, "code_lists")
    code_names = read_input(spark, data_dir, "code_names")
    ingest.stream_symbols(store, code_lists, code_names).awaitTermination()
    return ingest.read_streamed_symbols(store)


def bars_stream_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream pages into the bar table and return each new bar with its source page ID."""
    store = open_store_with_prices(spark, data_dir, target)
    ingest.stream_bars(
        store, stream_input(spark, data_dir, "bar_pages")
    ).awaitTermination()
    return ingest.read_streamed_bars(store)


def stream_latest_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and return the latest close for each symbol."""
    store = open_store(spark, target)
    symbols = read_input(spark, data_dir, "symbols")
    feed_rows = stream_input(spark, data_dir, "feed_rows")
    boards.stream_latest_closes(store, feed_rows, symbols).awaitTermination()
    return store.table(boards.LATEST_CLOSES).read()


def stream_symbol_drawdown(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and return the current and maximum drawdown for each symbol."""
    store = open_store(spark, target)
    feed_rows = stream_input(spark, data_dir, "feed_rows")
    symbols, bars = read_inputs(spark, data_dir, "symbols", "bars")
    boards.stream_drawdowns(store, feed_rows, symbols, bars).awaitTermination()
    return store.table(boards.SYMBOL_DRAWDOWNS).read()


def stream_feed_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and return hourly counts of lines, distinct codes and invalid lines."""
    store = open_store(spark, target)
    feed_rows = stream_input(spark, data_dir, "feed_rows")
    activity.stream_feed_health(store, feed_rows).awaitTermination()
    return store.table(activity.FEED_HEALTH).read()


def stream_fetch_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each symbol's fetches to identify codes that are polled too often."""
    store = open_store(spark, target)
    feed_rows = stream_input(spark, data_dir, "feed_rows")
    activity.stream_fetch_sessions(store, feed_rows).awaitTermination()
    return store.table(activity.FETCH_SESSIONS).read()


def stream_backtest_requests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Process backtest requests as they arrive and return one response per request."""
    store = open_store(spark, target)
    bars = read_input(spark, data_dir, "bars")
    raw_requests = stream_input(spark, data_dir, "raw_requests")
    serving.stream_backtests(store, raw_requests, bars).awaitTermination()
    return store.table(serving.BACKTEST_ANSWERS).read()


def stream_portfolio_value(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the feed and return the value of each run's final portfolio at the latest prices."""
    store = open_store(spark, target)
    feed_rows = stream_input(spark, data_dir, "feed_rows")
    symbols, runs, bars = read_inputs(spark, data_dir, "symbols", "runs", "bars")
    positions = valuation.get_final_positions(runs, bars)
    valuation.stream_portfolio_values(
        store, feed_rows, symbols, positions
    ).awaitTermination()
    return store.table(valuation.PORTFOLIO_VALUES).read()
