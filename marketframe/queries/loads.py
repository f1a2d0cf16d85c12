"""Queries that load data into the store. Each runs a job and returns the resulting table contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.operators.catalog import bar_coverage, filter_by_market, with_coverage
from marketframe.plans import app_tables, loads, repair
from marketframe.queries.workspace import (
    open_store,
    open_store_with_master,
    open_store_with_prices,
)
from marketframe.schemas import BARS, SYMBOL_KEY, SYMBOLS
from marketframe.session import materialize
from marketframe.sources.foreign import TableFolder
from marketframe.sources.inputs import read_input, read_inputs
from marketframe.sources.store import new_load_id
from marketframe.sources.tables import Table

YEARLY_CLOSES = """
WITH years AS (
    SELECT market, code, year(trade_date) AS trade_year, count(*) AS n_bars,
        min(close_price) FILTER (WHERE close_price > 0) AS min_close,
        max(close_price) FILTER (WHERE close_price > 0) AS max_close,
        max_by(close_price, trade_date) AS last_close
    FROM {store}.bars GROUP BY ALL
)
SELECT market, code, trade_year, symbol_name, first_date, last_date, n_bars, min_close, max_close, last_close
FROM years LEFT JOIN {store}.symbols USING (market, code)
"""


def _scan_with_new_flag(table: Table, load_id: str) -> DataFrame:
    is_new = (F.col("load_id") == load_id).alias("is_new")
    return table.scan().select(*table.spec.schema.names, is_new)


def store_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the store from broker data alone and return one row per symbol with its bar count."""
    store = open_store(spark, target)
    loads.rebuild_store(
        store, *read_inputs(spark, data_dir, "code_lists", "code_names", "feed_rows")
    )
    symbol_stats = (
        store.bars.read()
        .groupBy(*SYMBOL_KEY)
        .agg(
            F.expr("count(*) AS n_bars"),
            F.expr("max_by(close_price, trade_date) AS last_close"),
        )
    )
    return (
        store.symbols.read()
        .join(symbol_stats, SYMBOL_KEY, "left")
        .selectExpr(
            *SYMBOL_KEY,
            "symbol_name",
            "coalesce(n_bars, 0) AS n_bars",
            "first_date",
            "last_date",
            "last_close",
        )
    )


def symbols_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert newly listed symbols and return the symbol master with new rows flagged."""
    store = open_store_with_master(spark, data_dir, target)
    load_id = new_load_id()
    loads.load_symbols(
        store, *read_inputs(spark, data_dir, "code_lists", "code_names"), load_id
    )
    return _scan_with_new_flag(store.symbols, load_id)


def bars_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    market: str | None = None,
) -> DataFrame:
    """Insert missing bars from the feed, backfilling gaps, and return all bars with new rows flagged."""
    store = open_store_with_prices(spark, data_dir, target)
    load_id = new_load_id()
    loads.load_bars(store, read_input(spark, data_dir, "feed_rows"), market, load_id)
    return _scan_with_new_flag(store.bars, load_id)


def bars_load_high_water(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append and return the bars in landed pages that are newer than their symbol's high-water mark."""
    store = open_store_with_prices(spark, data_dir, target)
    load_id = new_load_id()
    loads.load_newer_bars(store, read_input(spark, data_dir, "bar_pages"), load_id)
    return store.bars.read_load(load_id)


def bars_apply_corrections(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the feed's latest versions and return all bars labeled as inserted, updated or kept."""
    store = open_store_with_prices(spark, data_dir, target)
    load_id = new_load_id()
    loads.apply_corrections(store, read_input(spark, data_dir, "feed_rows"), load_id)
    outcome = (
        F.when(F.col("load_id") != load_id, "kept")
        .when(F.col("write_mode") == "append", "inserted")
        .otherwise("updated")
    )
    return store.bars.scan().select(*BARS.names, outcome.alias("outcome"))


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    night: str | None = None,
) -> DataFrame:
    """Run or resume a nightly refresh and return the symbol master with each symbol's load results."""
    store = open_store_with_prices(spark, data_dir, target)
    inputs = read_inputs(spark, data_dir, "code_lists", "code_names", "feed_rows")
    return loads.nightly_refresh(store, night, *inputs)


def legacy_prices_import(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the legacy database dump into the store and return each cleaned row with its outcome."""
    store = open_store_with_prices(spark, data_dir, target)
    return loads.import_legacy_prices(
        store, read_input(spark, data_dir, "legacy_prices")
    )


def coverage_update(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each symbol's first and last bar dates and return the symbol master with changes flagged."""
    store = open_store_with_master(spark, data_dir, target)
    date_range = "struct(first_date, last_date)"
    symbols = store.symbols.read()
    coverage = bar_coverage(read_input(spark, data_dir, "bars"))
    previous_coverage = materialize(
        symbols.selectExpr(*SYMBOL_KEY, f"{date_range} AS recorded")
    )
    store.symbols.replace(with_coverage(symbols, coverage))
    updated_symbols = store.symbols.read().join(previous_coverage, SYMBOL_KEY)
    return updated_symbols.selectExpr(
        *SYMBOLS.names, f"{date_range} IS DISTINCT FROM recorded AS changed"
    )


def market_select(
    spark: SparkSession, data_dir: str, target: str | None = None, market: str = "kospi"
) -> DataFrame:
    """Write the bars partitioned by market and read one market back using partition pruning."""
    store = open_store(spark, target)
    store.bars.replace(read_input(spark, data_dir, "bars"))
    return filter_by_market(store.bars.read(), market)


def weekly_monthly_bars(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate daily bars into weekly and monthly tables and return their union."""
    bars = read_input(spark, data_dir, "bars")
    weekly, monthly = loads.publish_period_bars(open_store(spark, target), bars)
    return weekly.unionByName(monthly)


def history_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Repair gaps, invalid closes and missing early history using all available sources.

    Returns each defect with the source used to repair it.
    """
    inputs = read_inputs(
        spark, data_dir, "bars", "feed_rows", "bar_pages", "legacy_prices"
    )
    return repair.repair_history(
        open_store_with_prices(spark, data_dir, target), *inputs
    )


def app_tables_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export symbols and bars to the web application's tables and return each bar with its outcome."""
    symbols, bars = read_inputs(spark, data_dir, "symbols", "bars")
    store = open_store(spark, target)
    return app_tables.export_app_tables(
        store, TableFolder(spark, store.root), symbols, bars
    )


def store_named_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespace: str | None = None,
    statement: str = YEARLY_CLOSES,
) -> DataFrame:
    """Reset the catalog tables, load the feed and run a SQL statement (yearly closes by default)."""
    store = open_store(spark, target, namespace)
    loads.reset_store(store, *read_inputs(spark, data_dir, "symbols", "bars"))
    loads.load_bars(store, read_input(spark, data_dir, "feed_rows"))
    return store.sql(statement)
