"""Diagnostic queries on the broker's price feed. None of them modifies the symbol master or the bars."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import feed, pages
from marketframe.operators.pruning import build_bar_filter, build_symbol_filter
from marketframe.plans.checks import INCOMING_RULES, check_table
from marketframe.plans.loads import check_feed_symbols
from marketframe.queries.workspace import open_store
from marketframe.schemas import BAR_NUMERIC_COLUMNS, BARS, SYMBOL_KEY
from marketframe.session import run_concurrently
from marketframe.sources.inputs import read_input, read_inputs


def bar_pages_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed pages into raw text lines, truncating each page at its first blank line."""
    bar_pages = read_input(spark, data_dir, "bar_pages")
    return pages.page_lines(bar_pages.dropDuplicates(["page_id"])).drop("received_at")


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into typed values and list the fields that failed to parse."""
    parsed_lines = feed.type_lines(read_input(spark, data_dir, "feed_rows"))
    columns = [
        "line_id",
        *SYMBOL_KEY,
        "adjusted",
        "trade_date",
        *BAR_NUMERIC_COLUMNS,
        "bad_fields",
    ]
    return parsed_lines.select(*columns).distinct()


def rows_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the price load and report why each feed line would or would not be stored."""
    return feed.classify_lines(
        *read_inputs(spark, data_dir, "feed_rows", "symbols", "bars")
    )


def table_rules_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the broker's symbol names and price lines into valid and rejected rows.

    Rows are checked against the database's constraints. Returns the failure count for each rule.
    """
    store = open_store(spark, target)
    reference_tables = {"symbols": read_input(spark, data_dir, "symbols")}
    checks = (
        partial(
            check_table,
            store,
            name,
            read_input(spark, data_dir, name),
            rules,
            reference_tables,
        )
        for name, rules in INCOMING_RULES.items()
    )
    return reduce(DataFrame.union, run_concurrently(spark, *checks))


def bars_insert_new(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Preview the bars that the price load would insert, each with its source line.

    If ``target`` is set, compare the feed with that store's bucketed bars and symbol master.
    """
    feed_rows = read_input(spark, data_dir, "feed_rows")
    if target:
        store = open_store(spark, target)
        symbols = store.symbols.read()
        bars = store.bars.scan()
    else:
        symbols, bars = read_inputs(spark, data_dir, "symbols", "bars")
    versions = feed.get_accepted_versions(feed_rows, symbols)
    return feed.unseen_bars(versions, build_bar_filter(versions)(bars)).select(
        *BARS.names, *feed.LINE_ORDER
    )


def bars_after_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the append-only load: each new bar with its source page and its symbol's high-water mark."""
    bar_pages, symbols, bars = read_inputs(
        spark, data_dir, "bar_pages", "symbols", "bars"
    )
    versions = feed.get_accepted_versions(
        pages.page_lines(bar_pages), symbols, pages.PAGE_LINE_ORDER
    )
    new_bars = feed.filter_after_high_water_mark(
        versions, build_symbol_filter(versions)(bars)
    )
    return new_bars.select(*BARS.names, *pages.PAGE_LINE_KEY, "high_water")


def bars_as_of(
    spark: SparkSession, data_dir: str, base_date: date = date(2024, 5, 31)
) -> DataFrame:
    """Return the feed's raw and adjusted prices as of ``base_date``, ignoring later restatements."""
    return feed.get_history_as_of(read_input(spark, data_dir, "feed_rows"), base_date)


def bars_check_symbols(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Classify each feed symbol as known, in the wrong market or unknown, and save the orphan records."""
    feed_rows, symbols = read_inputs(spark, data_dir, "feed_rows", "symbols")
    return check_feed_symbols(open_store(spark, target), feed_rows, symbols)


def feed_store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars that conflict with the feed, which an insert-only load would not detect."""
    return feed.find_store_conflicts(
        *read_inputs(spark, data_dir, "feed_rows", "symbols", "bars")
    )


def feed_distinct_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct bar counts per as-of date to show redundant fetches."""
    return feed.estimate_distinct_bars(read_input(spark, data_dir, "feed_rows"))


def fetch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch received all its pages and, if not, which page to resume from."""
    return pages.check_fetch_completeness(read_input(spark, data_dir, "bar_pages"))


def misfiled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that contain another symbol's prices because responses arrived out of order."""
    return pages.misfiled_pages(*read_inputs(spark, data_dir, "bar_pages", "bars"))
