"""Repair price history from the feed, landed pages and the legacy database, in that priority order."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.parsing import parse_ymd
from marketframe.operators import catalog, feed, legacy, pages, quality
from marketframe.operators.pruning import build_bar_filter
from marketframe.operators.skew import first_per_key, last_per_key, lookup_join
from marketframe.plans.loads import covering
from marketframe.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, BARS, SYMBOL_KEY
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store


def select_best_replacements(
    symbols: DataFrame,
    feed_rows: DataFrame,
    bar_pages: DataFrame,
    legacy_prices: DataFrame,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Return each bar's latest version with a positive close from its highest-priority ``source``.

    Only known symbols are included. If ``scope`` (materialized ``build_repair_scope`` output) is given,
    lines that cannot repair a defect are filtered out by date before numeric parsing and deduplication.
    """

    def get_latest_versions(lines: DataFrame, order_by: list[str]) -> DataFrame:
        # Use explode so the date is not reparsed for each filter condition.
        dated_lines = lines.select(
            "*", F.explode(F.array(parse_ymd("date_text"))).alias("trade_date")
        )
        valid_lines = feed.usable_lines(
            _filter_to_repair_scope(dated_lines, scope, order_by).drop("trade_date")
        )
        return last_per_key(
            valid_lines.filter("close_price > 0"),
            BAR_KEY,
            order_by,
            BAR_NUMERIC_COLUMNS,
        )

    legacy_bars = legacy.normalize_legacy_prices(legacy_prices).filter(
        "trade_date IS NOT NULL AND close_price > 0"
    )
    page_lines = pages.page_lines(bar_pages).withColumn("earliness", -F.col("line_no"))
    sources = {
        "feed": get_latest_versions(feed_rows, feed.LINE_ORDER),
        "pages": get_latest_versions(
            page_lines, ["received_at", "page_id", "earliness"]
        ),
        "legacy": _filter_to_repair_scope(legacy_bars, scope, ["trade_date"]),
    }
    candidates = (
        df.select(*BARS.names, F.lit(name).alias("source"), F.lit(rank).alias("rank"))
        for rank, (name, df) in enumerate(sources.items())
    )
    replacements = first_per_key(
        reduce(DataFrame.union, candidates),
        BAR_KEY,
        ["rank"],
        ["source", *BAR_NUMERIC_COLUMNS],
    )
    return feed.filter_known_symbols(replacements.drop("rank"), symbols)


def _filter_to_repair_scope(
    df: DataFrame, scope: DataFrame | None, row_id: list[str]
) -> DataFrame:
    """Return rows whose symbol and date are in ``scope``, or all rows if ``scope`` is None."""
    if scope is None:
        return df
    in_scope = (
        "trade_date < first_date OR array_contains(hole_days, unix_date(trade_date))"
    )
    return (
        lookup_join(df, scope, SYMBOL_KEY, row_id).filter(in_scope).select(df.columns)
    )


def find_gaps_and_invalid_closes(bars: DataFrame) -> DataFrame:
    """Return each ``defect`` detectable from the bars alone: an invalid close or a missing trading day."""
    calendar = materialize(quality.build_market_calendar(bars))
    gap_dates = quality.find_history_gaps(bars, calendar).selectExpr(
        *SYMBOL_KEY, "explode(sequence(gap_start, gap_end)) AS trade_date"
    )
    defects_by_type = {
        "bad_close": bars.filter("(close_price > 0) IS NOT TRUE"),
        "gap": lookup_join(
            gap_dates, calendar.filter("is_trading"), ["market", "trade_date"], ["code"]
        ),
    }
    labeled = (
        df.select(*BAR_KEY, F.lit(name).alias("defect"))
        for name, df in defects_by_type.items()
    )
    return reduce(DataFrame.union, labeled)


def build_repair_scope(bars: DataFrame, bar_defects: DataFrame) -> DataFrame:
    """Return the dates to repair per symbol in ``bars``: all before ``first_date``, plus ``hole_days``.

    ``hole_days`` holds the ``bar_defects`` dates as epoch days, so its size is bounded by the calendar.
    """
    defect_days = bar_defects.groupBy(*SYMBOL_KEY).agg(
        F.expr("collect_set(unix_date(trade_date)) AS hole_days")
    )
    return (
        catalog.bar_coverage(bars)
        .select(*SYMBOL_KEY, "first_date")
        .join(defect_days, SYMBOL_KEY, "left")
    )


def find_history_defects(
    bar_defects: DataFrame, scope: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return ``bar_defects`` plus a ``defect`` for each replacement that predates its symbol's history."""
    older_bars = replacements.join(scope, SYMBOL_KEY).filter("trade_date < first_date")
    return bar_defects.union(
        older_bars.select(*BAR_KEY, F.lit("older").alias("defect"))
    )


def repair_history(
    store: Store,
    bars: DataFrame,
    feed_rows: DataFrame,
    bar_pages: DataFrame,
    legacy_prices: DataFrame,
) -> DataFrame:
    """Upsert the best replacement for each defect in ``bars``; publish unresolved ones as ``refetch_list``.

    Returns every defect with its replacement. Rerunning with the same ``bars`` gives the same rows and tables.
    """

    def find_defects_and_scope() -> tuple[DataFrame, DataFrame]:
        bar_defects = materialize(find_gaps_and_invalid_closes(bars))
        return bar_defects, materialize(build_repair_scope(bars, bar_defects))

    def quarantine_misfiled_pages() -> DataFrame:
        return store.publish("misfiled_pages", pages.misfiled_pages(bar_pages, bars))

    (bar_defects, scope), misfiled = run_concurrently(
        store.spark, find_defects_and_scope, quarantine_misfiled_pages
    )
    valid_pages = bar_pages.join(misfiled, "page_id", "left_anti")
    replacements = materialize(
        select_best_replacements(
            store.symbols.read(), feed_rows, valid_pages, legacy_prices, scope
        )
    )
    defects = find_history_defects(bar_defects, scope, replacements).join(
        replacements, BAR_KEY, "left"
    )
    defects = materialize(defects.fillna({"source": "none"}))

    repaired_bars = defects.filter("source != 'none'")
    existing_bars = _filter_to_repair_scope(
        store.bars.read(build_bar_filter(repaired_bars)), scope, ["trade_date"]
    )
    changed_bars = materialize(feed.changed_bars(repaired_bars, existing_bars))
    with covering(store, changed_bars):
        store.bars.merge(changed_bars, "is_stored")
    store.publish(
        "refetch_list", defects.filter("source = 'none'").select(*BAR_KEY, "defect")
    )
    return defects
