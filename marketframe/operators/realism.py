"""Backtest realism checks: market exposure and whether trades could have been filled."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.market import INDEX_BASE, compute_equal_weight_index
from marketframe.operators.metrics import TRADING_DAYS_PER_YEAR
from marketframe.operators.portfolio import trade_ledger
from marketframe.operators.pruning import build_bar_filter
from marketframe.operators.skew import lookup_join, salted_join
from marketframe.schemas import BAR_KEY
from marketframe.session import materialize

# Floating-point error alone makes the returns of a constant-growth index vary by about this much.
_ROUNDING_TOLERANCE = 1e-13


def compute_index_levels(bars: DataFrame) -> DataFrame:
    """Return each market's index ``level``, forward-filled to every date on which the market has a bar."""
    latest_level = (
        "last(index_level, true) OVER (PARTITION BY market ORDER BY trade_date)"
    )
    join_key = ["market", "trade_date"]
    daily_index = (
        bars.select(*join_key)
        .distinct()
        .join(compute_equal_weight_index(bars), join_key, "left")
    )
    return daily_index.selectExpr(
        *join_key, f"coalesce({latest_level}, {INDEX_BASE}) AS level"
    )


def compute_market_exposure(
    runs: DataFrame, epochs: DataFrame, bars: DataFrame, min_days: int = 20
) -> DataFrame:
    """Regress each run's daily returns on those of its market's equal-weight index.

    Uses the days after the first rebalance and drops runs with fewer than ``min_days``. ``alpha_pct`` and
    ``tracking_error_pct`` are annualized. Metrics left undefined by constant returns are null.
    """
    invested_epochs = epochs.filter("epoch > 0").select("run_id", "days", "equities")
    daily_equity = invested_epochs.join(
        runs.select("run_id", "market").hint("merge"), "run_id"
    ).selectExpr(
        "run_id", "market", "inline(arrays_zip(days, equities)) AS (trade_date, equity)"
    )
    equity_with_index = lookup_join(
        daily_equity,
        materialize(compute_index_levels(bars)),
        ["market", "trade_date"],
        ["run_id"],
    )
    run_window = "OVER (PARTITION BY run_id ORDER BY trade_date)"
    x_varies = f"max(x) - min(x) > {_ROUNDING_TOLERANCE} * (1 + max(x))"
    y_varies = "min(y) < max(y)"
    days_per_year = TRADING_DAYS_PER_YEAR
    return (
        equity_with_index.selectExpr(
            "run_id",
            f"equity / lag(equity) {run_window} - 1 AS y",
            f"level / lag(level) {run_window} - 1 AS x",
        )
        .filter("y IS NOT NULL")
        .groupBy("run_id")
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr(f"if({x_varies}, regr_slope(y, x), NULL) AS beta"),
            F.expr(
                f"if({x_varies}, regr_intercept(y, x) * {days_per_year} * 100, NULL) AS alpha_pct"
            ),
            F.expr(f"if({x_varies} AND {y_varies}, regr_r2(y, x), NULL) AS r_squared"),
            F.expr(
                f"stddev_samp(y - x) * sqrt({days_per_year}) * 100 AS tracking_error_pct"
            ),
        )
        .filter(F.col("n_days") >= min_days)
    )


def audit_trade_fills(
    runs: DataFrame, epochs: DataFrame, bars: DataFrame, max_share: float = 0.1
) -> DataFrame:
    """Return each run's net trade per day and code, with a fill ``verdict`` and ``unfilled_shares``.

    A fill requires a close on the trade date and is capped at ``max_share`` of that day's volume, in
    whole shares. Runs are evaluated independently, and same-day sells and buys are netted.
    """
    if not 0 <= max_share <= 1:
        raise ValueError(f"max_share must be from 0 to 1, but is {max_share}")
    net_trades = materialize(
        trade_ledger(epochs)
        .groupBy("run_id", "trade_date", "code")
        .agg(
            F.expr("sum(if(side = 'buy', shares, -shares)) AS net_shares"),
            F.max("price").alias("price"),
        )
        .filter("net_shares != 0")
        .join(runs.select("run_id", "market"), "run_id")
    )
    pruned_bars = build_bar_filter(net_trades)(bars).select(
        *BAR_KEY, "close_price", "volume"
    )
    fillable_shares = F.floor(
        F.col("volume").cast("decimal(19, 0)") * round(Decimal(str(max_share)), 12)
    ).cast("long")
    verdict = """CASE
        WHEN (close_price > 0) IS NOT TRUE THEN 'no_price'
        WHEN (volume >= 0) IS NOT TRUE THEN 'unknown_volume'
        WHEN volume = 0 THEN 'halted'
        WHEN abs(net_shares) > fillable THEN 'too_large'
        ELSE 'ok' END"""
    unfilled_shares = """CASE verdict
        WHEN 'no_price' THEN abs(net_shares)
        WHEN 'unknown_volume' THEN NULL
        ELSE greatest(abs(net_shares) - fillable, 0) END"""
    return (
        salted_join(net_trades, pruned_bars, BAR_KEY, ["run_id"], "left")
        .withColumn("fillable", fillable_shares)
        .withColumn("verdict", F.expr(verdict))
        .selectExpr(
            *(
                "run_id",
                "trade_date",
                "code",
                "net_shares",
                "price",
                "volume",
                "verdict",
            ),
            f"{unfilled_shares} AS unfilled_shares",
        )
    )
