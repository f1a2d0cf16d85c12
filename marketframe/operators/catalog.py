"""Symbol master operations: listing symbols, tracking price history coverage and planning refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.skew import lookup_join, number_rows
from marketframe.schemas import SYMBOL_KEY, SYMBOLS
from marketframe.session import materialize


def filter_by_market(df: DataFrame, market: str | None) -> DataFrame:
    """Filter to one market, or return all rows if ``market`` is None."""
    return df if market is None else df.filter(F.col("market") == market)


def symbol_catalog(symbols: DataFrame) -> DataFrame:
    """Return the user-selectable symbols, which are those with a non-empty code."""
    return symbols.filter("code != ''").select(*SYMBOLS.names)


def symbol_counts(symbols: DataFrame, code: str | None = None) -> DataFrame:
    """Count symbols per market: total, never loaded, and those with a first date but no last date.

    If ``code`` is given, only that code is counted and markets without it are omitted.
    """
    filtered = symbols if code is None else symbols.filter(F.col("code") == code)
    return filtered.groupBy("market").agg(
        F.expr("count(*) AS n_symbols"),
        F.expr("count_if(first_date IS NULL) AS n_pending"),
        F.expr(
            "count_if(first_date IS NOT NULL AND last_date IS NULL) AS n_half_recorded"
        ),
    )


def bar_coverage(bars: DataFrame) -> DataFrame:
    """Return the earliest bar date, latest bar date and bar count for each symbol."""
    return bars.groupBy(*SYMBOL_KEY).agg(
        F.expr("min(trade_date) AS first_date"),
        F.expr("max(trade_date) AS last_date"),
        F.expr("count(*) AS n_bars"),
    )


def coverage_lag(bars: DataFrame) -> DataFrame:
    """Return ``bar_coverage`` with the number of days each symbol lags its market's latest bar."""
    coverage = materialize(bar_coverage(bars))
    latest_dates = coverage.groupBy("market").agg(
        F.expr("max(last_date) AS market_date")
    )
    return lookup_join(
        coverage, latest_dates, ["market"], ["code"], "inner"
    ).selectExpr(*coverage.columns, "datediff(market_date, last_date) AS days_behind")


def with_coverage(
    symbols: DataFrame, coverage: DataFrame, widen_only: bool = False
) -> DataFrame:
    """Update the symbol master's dates from a ``bar_coverage`` result, leaving unmatched symbols unchanged.

    With ``widen_only``, existing date ranges only grow, so ``coverage`` may come from an incremental batch.
    """
    return _join_coverage(symbols, coverage, widen_only, "left").drop("recorded")


def coverage_changes(
    symbols: DataFrame, coverage: DataFrame, widen_only: bool = False
) -> DataFrame:
    """Return only the rows of ``with_coverage`` that differ from the symbol master."""
    joined = _join_coverage(symbols, coverage, widen_only, "inner")
    return joined.filter("struct(first_date, last_date) != recorded").drop("recorded")


def _join_coverage(
    symbols: DataFrame, coverage: DataFrame, widen_only: bool, how: str
) -> DataFrame:
    date_ranges = coverage.selectExpr(
        *SYMBOL_KEY, "first_date AS oldest", "last_date AS newest"
    )
    first_date_fn, last_date_fn = (
        ("least", "greatest") if widen_only else ("coalesce", "coalesce")
    )
    return symbols.join(date_ranges, SYMBOL_KEY, how).selectExpr(
        *SYMBOL_KEY,
        "symbol_name",
        "struct(first_date, last_date) AS recorded",
        f"{first_date_fn}(oldest, first_date) AS first_date",
        f"{last_date_fn}(newest, last_date) AS last_date",
    )


def refresh_worklist(symbols: DataFrame, include_loaded: bool = False) -> DataFrame:
    """Return the symbols to fetch, numbered per market: never-loaded symbols if any, otherwise all.

    A symbol with no broker prices stays pending and would block the others from refreshing
    indefinitely. Set ``include_loaded`` to return all symbols regardless.
    """
    to_refresh = symbols.selectExpr("*", "first_date IS NULL AS is_pending")
    if not include_loaded:
        market_status = to_refresh.groupBy("market").agg(
            F.expr("bool_or(is_pending) AS any_pending")
        )
        to_refresh = lookup_join(
            to_refresh, market_status, ["market"], ["code"], "inner"
        )
        to_refresh = to_refresh.filter("is_pending OR NOT any_pending")
    numbered = number_rows(to_refresh, ["market"], ["code"])
    return numbered.selectExpr(*symbols.columns, "int(place) AS place", "is_pending")
