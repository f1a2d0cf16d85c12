"""Per-symbol price history: returns, resampling, split adjustment and performance.

Windows are partitioned by symbol, and each symbol has at most one bar per date.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exact import change_pct, scale_down
from marketframe.operators.feed import LINE_ORDER, parse_valid_lines
from marketframe.operators.skew import last_per_key
from marketframe.schemas import BAR_KEY, SYMBOL_KEY

BY_SYMBOL = f"PARTITION BY {', '.join(SYMBOL_KEY)}"
SYMBOL_DATE_WINDOW = f"({BY_SYMBOL} ORDER BY trade_date)"
GRAINS = ("week", "month")


def get_symbol_closes(
    bars: DataFrame, market: str, code: str, start: date, end: date
) -> DataFrame:
    """Return one symbol's stored closes over an inclusive date range, oldest first."""
    matches_symbol = (F.col("market") == market) & (F.col("code") == code)
    bars_in_range = bars.filter(
        matches_symbol & F.col("trade_date").between(start, end)
    )
    return bars_in_range.select("trade_date", "close_price").orderBy("trade_date")


def filter_positive_closes(bars: DataFrame) -> DataFrame:
    """Return the key and close price of each bar with a positive close."""
    return bars.filter("close_price > 0").select(*BAR_KEY, "close_price")


def compute_close_changes(bars: DataFrame) -> DataFrame:
    """Return each positive close with the ``previous`` one, their ``ratio`` and the running ``peak``."""
    running_window = f"({BY_SYMBOL} ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"
    closes = filter_positive_closes(bars).selectExpr(
        "*",
        f"lag(close_price) OVER {SYMBOL_DATE_WINDOW} AS previous",
        f"max(close_price) OVER {running_window} AS peak",
    )
    return closes.selectExpr("*", "close_price / previous AS ratio")


def get_monthly_closes(bars: DataFrame) -> DataFrame:
    """Return each symbol's last positive close per month; ``month_no`` is a consecutive month index."""
    return (
        filter_positive_closes(bars)
        .groupBy(*SYMBOL_KEY, F.expr("trunc(trade_date, 'month') AS month_start"))
        .agg(F.expr("max_by(close_price, trade_date) AS close_price"))
        .selectExpr("*", "year(month_start) * 12 + month(month_start) AS month_no")
    )


def month_close_sql(start_offset: int, end_offset: int | None = None) -> str:
    """Return SQL over ``get_monthly_closes`` for the earliest close in a range of month offsets, if any."""
    frame = f"RANGE BETWEEN {start_offset} FOLLOWING AND {start_offset if end_offset is None else end_offset} FOLLOWING"
    return f"first(close_price) OVER ({BY_SYMBOL} ORDER BY month_no {frame})"


def compute_consecutive_month_returns(monthly_closes: DataFrame) -> DataFrame:
    """Add current-month (``signal_pct``) and next-month (``next_pct``) returns, keeping rows with both."""
    return (
        monthly_closes.selectExpr(
            "*", f"{month_close_sql(-1)} AS before", f"{month_close_sql(1)} AS after"
        )
        .filter("before IS NOT NULL AND after IS NOT NULL")
        .withColumns(
            {
                "signal_pct": change_pct("close_price", "before"),
                "next_pct": change_pct("after", "close_price"),
            }
        )
        .drop("before", "after")
    )


def resample_bars(bars: DataFrame, grain: str) -> DataFrame:
    """Resample daily bars by week (starting Monday) or month, ignoring non-positive prices."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return (
        bars.selectExpr(
            "*", f"'{grain}' AS grain", f"trunc(trade_date, '{grain}') AS period_start"
        )
        .groupBy(*SYMBOL_KEY, "grain", "period_start")
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr("max(trade_date) AS last_date"),
            F.expr(
                "min_by(open_price, trade_date) FILTER (WHERE open_price > 0) AS open_price"
            ),
            F.expr("max(high_price) FILTER (WHERE high_price > 0) AS high_price"),
            F.expr("min(low_price) FILTER (WHERE low_price > 0) AS low_price"),
            F.expr(
                "max_by(close_price, trade_date) FILTER (WHERE close_price > 0) AS close_price"
            ),
            F.expr("try_sum(volume) AS volume"),
            F.expr("try_sum(turnover) AS turnover"),
        )
    )


def compute_symbol_performance(bars: DataFrame) -> DataFrame:
    """Compute the backtest metrics and current drawdown from each symbol's positive closes."""
    daily_return = F.coalesce(change_pct("close_price", "previous"), F.lit(0.0))
    return (
        compute_close_changes(bars)
        .withColumns(
            {"return_pct": daily_return, "fall_pct": change_pct("close_price", "peak")}
        )
        .groupBy(*SYMBOL_KEY)
        .agg(
            F.expr("count(*) AS n_closes"),
            F.expr("max(trade_date) AS last_date"),
            F.expr("min_by(close_price, trade_date) AS first_close"),
            F.expr("max_by(close_price, trade_date) AS last_close"),
            F.expr("max(close_price) AS peak_close"),
            F.expr("min(fall_pct) AS mdd_pct"),
            F.expr("max(return_pct) AS best_day_pct"),
            F.expr("min(return_pct) AS worst_day_pct"),
        )
        .withColumns(
            {
                "total_return_pct": change_pct("last_close", "first_close"),
                "drawdown_pct": change_pct("last_close", "peak_close"),
            }
        )
    )


def adjust_for_splits(feed_rows: DataFrame, bars: DataFrame) -> DataFrame:
    """Adjust each stored bar's close for subsequent stock splits.

    An anchor is a date with both a stored close and a close in the symbol's latest adjusted fetch.
    Their ratio is the adjustment factor for bars after the previous anchor, up to and including this one.
    """
    adjusted_lines = parse_valid_lines(feed_rows.filter("adjusted = 1")).filter(
        "close_price > 0"
    )
    latest_fetch = (
        last_per_key(adjusted_lines, BAR_KEY, ["as_of", *LINE_ORDER], ["close_price"])
        .selectExpr("*", f"max(as_of) OVER ({BY_SYMBOL}) AS newest")
        .filter("as_of = newest")
        .selectExpr(*BAR_KEY, "close_price AS rescaled")
    )
    anchor = "if(rescaled > 0 AND close_price > 0, struct(trade_date, rescaled, close_price), NULL)"
    backfill_window = f"({BY_SYMBOL} ORDER BY trade_date DESC ROWS UNBOUNDED PRECEDING)"
    next_anchor = f"last({anchor}) IGNORE NULLS OVER {backfill_window}"
    adjusted_close = F.when(F.expr("anchor IS NULL"), F.col("close_price")).otherwise(
        scale_down("close_price", "anchor.rescaled", "anchor.close_price")
    )
    return (
        bars.join(latest_fetch, BAR_KEY, "left")
        .selectExpr(*BAR_KEY, "close_price", f"{next_anchor} AS anchor")
        .select(
            *BAR_KEY,
            "close_price",
            F.col("anchor.trade_date").alias("anchor_date"),
            F.when(F.expr("close_price > 0"), adjusted_close).alias("adjusted_close"),
        )
    )
