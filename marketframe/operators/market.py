"""Cross-sectional market metrics. No window puts all of a market's symbols in one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.exact import basis_points, change_pct, divide_half_even
from marketframe.operators.prices import (
    SYMBOL_DATE_WINDOW,
    compute_close_changes,
    compute_consecutive_month_returns,
    month_close_sql,
    get_monthly_closes,
    filter_positive_closes,
)
from marketframe.operators.skew import number_rows, top_n_per_group
from marketframe.session import materialize

INDEX_BASE = 100
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def screen_by_momentum(
    bars: DataFrame, lookback: int = 90, top_n: int = 10
) -> DataFrame:
    """Select the ``top_n`` symbols per market and day by return over their last ``lookback`` closes."""
    candidates = materialize(
        filter_positive_closes(bars)
        .selectExpr(
            "*", f"lag(close_price, {lookback}) OVER {SYMBOL_DATE_WINDOW} AS base_price"
        )
        .filter("base_price IS NOT NULL")
        .withColumn("momentum_pct", change_pct("close_price", "base_price"))
    )
    day_key = ["market", "trade_date"]
    return top_n_per_group(
        candidates, day_key, [F.desc("momentum_pct"), "code"], top_n
    ).selectExpr(
        *day_key,
        "place",
        "code",
        "close_price",
        "base_price",
        "momentum_pct",
        "group_size AS n_candidates",
    )


def compute_quintile_returns(bars: DataFrame) -> DataFrame:
    """Compute mean current and next-month returns per market, month and current-month return quintile."""
    month_key = ["market", "month_start"]
    samples = compute_consecutive_month_returns(get_monthly_closes(bars))
    ranked = number_rows(
        samples.select(*month_key, "code", "signal_pct", "next_pct"),
        month_key,
        [F.desc("signal_pct"), "code"],
    )
    return (
        ranked.groupBy(
            *month_key, F.expr("int(1 + 5 * (place - 1) div group_size) AS quintile")
        )
        .agg(
            F.count("*").alias("n_symbols"),
            F.sum(basis_points("signal_pct")).alias("signal_bps"),
            F.sum(basis_points("next_pct")).alias("next_bps"),
        )
        .select(
            *month_key,
            "quintile",
            "n_symbols",
            (divide_half_even("signal_bps", "n_symbols") / 100).alias(
                "mean_signal_pct"
            ),
            (divide_half_even("next_bps", "n_symbols") / 100).alias("mean_next_pct"),
        )
    )


def compute_equal_weight_index(bars: DataFrame) -> DataFrame:
    """Compute advances, declines, the mean price ratio and the compounded index level per market and day."""
    log_level = "sum(ln(growth)) OVER (PARTITION BY market ORDER BY trade_date)"
    return (
        compute_close_changes(bars)
        .filter("previous IS NOT NULL")
        .groupBy("market", "trade_date")
        .agg(
            F.expr("count(*) AS n_symbols"),
            F.expr("count_if(close_price > previous) AS n_up"),
            F.expr("count_if(close_price < previous) AS n_down"),
            F.expr("avg(ratio) AS growth"),
        )
        .selectExpr("*", f"{INDEX_BASE} * exp({log_level}) AS index_level")
    )


def estimate_return_quantiles(bars: DataFrame) -> DataFrame:
    """Estimate ``QUANTILES`` of daily percent returns per market and year, using mergeable sketches."""
    returns = F.expr("100D * (close_price - previous) / previous")
    estimates = F.percentile_approx(
        returns, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        compute_close_changes(bars)
        .filter("previous IS NOT NULL")
        .groupBy("market", F.year("trade_date").alias("trade_year"))
        .agg(F.count("*").alias("n_returns"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def fit_momentum_regression(
    bars: DataFrame, lookbacks: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Fit an OLS regression of next month's log return on the trailing log return, per market and lookback."""
    trailing_returns = ", ".join(
        f"struct({months} AS lookback_months, ln(close_price / {month_close_sql(-months)}) AS x)"
        for months in lookbacks
    )
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    return (
        get_monthly_closes(bars)
        .selectExpr(
            "market",
            f"ln({month_close_sql(1)} / close_price) AS y",
            f"array({trailing_returns}) AS pasts",
        )
        .selectExpr("market", "y", "inline(pasts)")
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("market", "lookback_months")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr(f"if({x_varies}, regr_slope(y, x), NULL) AS slope"),
            F.expr(f"if({x_varies}, regr_intercept(y, x), NULL) AS intercept"),
            F.expr(f"if({x_varies} AND {y_varies}, regr_r2(y, x), NULL) AS r_squared"),
        )
    )
