"""Returns, drawdowns and risk metrics of equity curves.

Every window here is partitioned by portfolio, which has one row per trading day, and all of them reuse
the curve's existing partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exact import basis_points, change_pct
from marketframe.operators.portfolio import BY_PORTFOLIO, PORTFOLIO_KEY

METRIC_COLUMNS = [
    "final_money",
    "total_return_pct",
    "mdd_pct",
    "best_day_pct",
    "worst_day_pct",
]
TRADING_DAYS_PER_YEAR = 252

_DAILY_WINDOW = f"({BY_PORTFOLIO} ORDER BY trade_date)"
_CUMULATIVE_WINDOW = f"({BY_PORTFOLIO} ORDER BY trade_date ROWS UNBOUNDED PRECEDING)"


def compute_daily_returns(curve: DataFrame) -> DataFrame:
    """Add ``daily_return_pct``, the running maximum ``peak`` and the ``drawdown_pct`` from it.

    The return is 0 on the first day and on any day that ends without holdings.
    """
    is_invested = F.expr("n_positions > 0 AND previous IS NOT NULL")
    daily_return = F.when(is_invested, change_pct("equity", "previous")).otherwise(0.0)
    return (
        curve.selectExpr(
            "*",
            f"lag(equity) OVER {_DAILY_WINDOW} AS previous",
            f"max(equity) OVER {_CUMULATIVE_WINDOW} AS peak",
        )
        .withColumns(
            {
                "daily_return_pct": daily_return,
                "drawdown_pct": change_pct("equity", "peak"),
            }
        )
        .drop("previous")
    )


def compute_summary_metrics(daily: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute each portfolio's ``initial_money`` and ``METRIC_COLUMNS``."""
    return (
        daily.groupBy(*PORTFOLIO_KEY)
        .agg(
            F.expr("min_by(equity, trade_date) AS initial_money"),
            F.expr("max_by(equity, trade_date) AS final_money"),
            F.expr("min(drawdown_pct) AS mdd_pct"),
            F.expr("max(daily_return_pct) AS best_day_pct"),
            F.expr("min(daily_return_pct) AS worst_day_pct"),
            *extra_aggregates,
        )
        .withColumn("total_return_pct", change_pct("final_money", "initial_money"))
    )


def find_drawdown_episodes(daily: DataFrame) -> DataFrame:
    """Return one row per drawdown episode; recovery requires equity strictly above the peak.

    Days that share a running maximum contain at most one drawdown, so they are grouped by ``peak``.
    """
    peak_window = f"({BY_PORTFOLIO} ORDER BY peak)"
    return (
        daily.groupBy(*PORTFOLIO_KEY, "peak")
        .agg(
            F.expr("min(trade_date) AS peak_date"),
            F.expr("max(trade_date) AS last_date"),
            F.expr("min(trade_date) FILTER (WHERE equity < peak) AS start_date"),
            F.expr("min(struct(equity, trade_date)) AS lowest"),
        )
        .selectExpr("*", f"lead(peak_date) OVER {peak_window} AS recovery_date")
        .filter("start_date IS NOT NULL")
        .withColumn("depth_pct", change_pct("lowest.equity", "peak"))
        .selectExpr(
            "run_id",
            f"row_number() OVER {peak_window} AS episode",
            "start_date",
            "peak",
            "lowest.equity AS trough",
            "lowest.trade_date AS trough_date",
            "depth_pct",
            "coalesce(recovery_date, last_date) AS end_date",
            "recovery_date IS NOT NULL AS recovered",
        )
    )


def drawdown_trace(daily: DataFrame) -> DataFrame:
    """Return each run's daily equity and the fields added by ``with_drawdown_trace``."""
    return select_trace_columns(with_drawdown_trace(daily))


def select_trace_columns(daily_with_trace: DataFrame) -> DataFrame:
    """Select the output columns from the result of ``with_drawdown_trace``."""
    return daily_with_trace.select("run_id", "trade_date", "equity", "trace.*")


def with_drawdown_trace(daily: DataFrame) -> DataFrame:
    """Add the ``trace`` struct: last recorded ``peak``, last finalized ``trough`` and worst finalized drawdown.

    The peak is recorded when a drawdown starts or recovers. A drawdown is finalized when it recovers,
    or on the last day if it is still open.
    """
    # The peak never decreases, so this is the lowest equity since the current peak was set.
    running_low = (
        f"-(max(struct(peak, -equity AS negated)) OVER {_CUMULATIVE_WINDOW}).negated"
    )
    finalized_drawdown = """CASE
        WHEN peak > before.peak AND before.low < before.peak THEN before
        WHEN is_last_day AND low < peak THEN struct(low, peak) END"""

    def forward_fill(expr: str) -> str:
        return f"last({expr}) IGNORE NULLS OVER {_CUMULATIVE_WINDOW}"

    trace = f"""struct(
        {forward_fill("if(low < peak OR settled IS NOT NULL, peak, NULL)")} AS peak,
        coalesce({forward_fill("settled.low")}, first(equity) OVER {_CUMULATIVE_WINDOW}) AS trough,
        coalesce(min(depth_pct) OVER {_CUMULATIVE_WINDOW}, 0D) AS mdd_pct)"""
    return (
        daily.selectExpr("*", f"{running_low} AS low")
        .selectExpr(
            "*",
            f"lag(struct(low, peak)) OVER {_DAILY_WINDOW} AS before",
            f"lead(trade_date) OVER {_DAILY_WINDOW} IS NULL AS is_last_day",
        )
        .selectExpr("*", f"{finalized_drawdown} AS settled")
        .withColumn("depth_pct", change_pct("settled.low", "settled.peak"))
        .selectExpr(*daily.columns, f"{trace} AS trace")
    )


def compute_monthly_returns(curve: DataFrame) -> DataFrame:
    """Compute each month's closing equity and its month-over-month return."""
    month_window = f"({BY_PORTFOLIO} ORDER BY month_start)"
    return (
        curve.groupBy(
            *PORTFOLIO_KEY, F.expr("trunc(trade_date, 'month') AS month_start")
        )
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr("min_by(equity, trade_date) AS first_equity"),
            F.expr("max_by(equity, trade_date) AS end_equity"),
        )
        .selectExpr(
            "run_id",
            "month_start",
            "n_days",
            f"coalesce(lag(end_equity) OVER {month_window}, first_equity) AS start_equity",
            "end_equity",
        )
        .withColumn("return_pct", change_pct("end_equity", "start_equity"))
    )


def compute_risk_stats(daily: DataFrame) -> DataFrame:
    """Compute best and worst dates, annualized volatility, Sharpe ratio and the longest drawdown duration."""
    last_day_at_peak = f"max(if(equity = peak, day_no, NULL)) OVER {_CUMULATIVE_WINDOW}"
    annualized_mean = f"double(sum_bps) / 100 / (n_days - 1) * {TRADING_DAYS_PER_YEAR}"
    return (
        daily.selectExpr("*", f"row_number() OVER {_DAILY_WINDOW} AS day_no")
        .selectExpr("*", f"day_no - {last_day_at_peak} AS days_underwater")
        .withColumn(
            "return_bps", F.when(F.expr("day_no > 1"), basis_points("daily_return_pct"))
        )
        .groupBy(*PORTFOLIO_KEY)
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr(
                "min_by(trade_date, struct(-daily_return_pct, trade_date)) AS best_date"
            ),
            F.expr(
                "min_by(trade_date, struct(daily_return_pct, trade_date)) AS worst_date"
            ),
            F.expr(
                f"stddev(return_bps) / 100 * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility_pct"
            ),
            F.expr("sum(return_bps) AS sum_bps"),
            F.expr("max(days_underwater) AS longest_underwater"),
        )
        .selectExpr(
            "run_id",
            "n_days",
            "best_date",
            "worst_date",
            "volatility_pct",
            f"if(volatility_pct > 0, {annualized_mean} / volatility_pct, NULL) AS sharpe",
            "longest_underwater",
        )
    )
