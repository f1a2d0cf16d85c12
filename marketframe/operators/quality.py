"""Data quality checks for stored bars: suspect values and gaps in history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.catalog import bar_coverage
from marketframe.operators.prices import SYMBOL_DATE_WINDOW
from marketframe.operators.skew import lookup_join
from marketframe.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, SYMBOL_KEY
from marketframe.session import materialize


def audit_bar_quality(bars: DataFrame, jump_pct: int = 30) -> DataFrame:
    """Count the bars that fail each quality check, per symbol. A bar can fail several checks.

    A jump is a move of more than ``jump_pct`` percent between consecutive positive closes.
    """
    previous_close = f"lag(if(close_price > 0, close_price, NULL)) IGNORE NULLS OVER {SYMBOL_DATE_WINDOW}"
    # Compute floor(previous * jump_pct / 100) without overflowing.
    jump_threshold = (
        f"previous div 100 * {jump_pct} + previous % 100 * {jump_pct} div 100"
    )
    checks = {
        "n_incomplete": " OR ".join(f"{name} IS NULL" for name in BAR_NUMERIC_COLUMNS),
        "n_unusable_close": "close_price IS NULL OR close_price <= 0",
        "n_inverted": "high_price < low_price",
        "n_close_outside": (
            "high_price >= low_price AND close_price > 0"
            " AND (close_price < low_price OR close_price > high_price)"
        ),
        "n_no_volume": "volume = 0",
        "n_jumps": f"if(close_price > 0, abs(close_price - previous) > {jump_threshold}, false)",
    }
    return (
        bars.selectExpr("*", f"{previous_close} AS previous")
        .groupBy(*SYMBOL_KEY)
        .agg(
            F.expr("count(*) AS n_bars"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in checks.items()
            ),
        )
    )


def build_market_calendar(bars: DataFrame) -> DataFrame:
    """Return each market's bar dates, flagged ``is_trading`` if at least half its active symbols have a bar.

    A symbol is active from its first bar to its last. Active symbols are counted with a running
    sum of listings and delistings, which avoids a cross join of symbols and dates.
    """
    count_columns = ["n_bars", "n_listed", "n_ended"]
    listing_events = f"stack(2, first_date, 0, 1, 0, last_date, 0, 0, 1) AS (trade_date, {', '.join(count_columns)})"
    daily_counts = (
        bars.selectExpr(
            "market", "trade_date", "1 AS n_bars", "0 AS n_listed", "0 AS n_ended"
        )
        .unionByName(bar_coverage(bars).selectExpr("market", listing_events))
        .groupBy("market", "trade_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    n_active = "n_ended + sum(n_listed - n_ended) OVER (PARTITION BY market ORDER BY trade_date)"
    return daily_counts.selectExpr(
        "market", "trade_date", f"2 * n_bars >= {n_active} AS is_trading"
    )


def find_history_gaps(bars: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Find the maximal ranges of consecutive trading days missing within each symbol's history.

    Pass the ``build_market_calendar`` result for these bars as ``calendar`` to avoid recomputing it.
    """
    market_window = "(PARTITION BY market ORDER BY trade_date)"
    trading_date = "if(is_trading, trade_date, NULL)"
    days = (build_market_calendar(bars) if calendar is None else calendar).selectExpr(
        "*",
        f"int(count_if(is_trading) OVER {market_window}) AS n_through",
        f"lag({trading_date}) IGNORE NULLS OVER {market_window} AS day_before",
        f"lead({trading_date}) IGNORE NULLS OVER {market_window} AS day_after",
    )
    days = materialize(days)
    boundaries = _find_island_boundaries(
        lookup_join(bars.select(*BAR_KEY), days, ["market", "trade_date"], ["code"])
    )
    symbol_window = "(PARTITION BY market, code ORDER BY n_through, is_trading DESC)"
    is_inner = f"lag(true) OVER {symbol_window} AND lead(true) OVER {symbol_window}"
    # A bar on a non-trading day does not split a gap; keep it only if it is the symbol's first or last.
    return (
        lookup_join(
            boundaries,
            days.drop("trade_date").distinct(),
            ["market", "n_through", "is_trading"],
            ["code"],
        )
        .selectExpr("*", f"{is_inner} AS is_inner")
        .filter("is_trading OR is_inner IS NULL")
        .selectExpr(
            *SYMBOL_KEY,
            f"lag(day_after) OVER {symbol_window} AS gap_start",
            "day_before AS gap_end",
            f"if(continues, 0, n_through - int(is_trading) - lag(n_through) OVER {symbol_window}) AS n_missing",
        )
        .filter("n_missing > 0")
    )


def _find_island_boundaries(bars: DataFrame) -> DataFrame:
    """Return the endpoints of each island of consecutive trading days, plus bars on non-trading days.

    ``continues`` flags the last day of a multi-day island. Each symbol's days, indexed by ``n_through``,
    are packed into 64-bit bitmaps before the shuffle, so interior bars are never shuffled or sorted.
    Islands are split at bitmap boundaries.
    """
    return (
        bars.groupBy(
            *SYMBOL_KEY, "is_trading", F.expr("n_through - n_through % 64 AS first_day")
        )
        .agg(F.expr("bit_or(shiftleft(1L, n_through % 64)) AS held"))
        .selectExpr("*", "if(is_trading, shiftleft(held, 1), 0) AS after_held")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("bit_get(held & ~(after_held & shiftrightunsigned(held, 1)), bit) = 1")
        .selectExpr(
            *SYMBOL_KEY,
            "is_trading",
            "first_day + bit AS n_through",
            "bit_get(after_held, bit) = 1 AS continues",
        )
    )
