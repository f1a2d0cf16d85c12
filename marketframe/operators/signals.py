"""Compute momentum signals, rebalance schedules and the members picked at each rebalance.

Picks do not depend on portfolio value, so all operators here parallelize across members and days.
"""

from enum import Enum

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.exact import change_pct
from marketframe.functions.series import non_null_indices

_DAY_PARTITION = "PARTITION BY run_id, timing_period, day_idx"


class Trigger(Enum):
    """Which signal triggers a rebalance: that of the run's first (lead) member, or of any member."""

    LEAD = "lead"
    ANY = "any"


def sample_period_closes(panel: DataFrame) -> DataFrame:
    """Sample each member's close every ``timing_period`` days, skipping days without a close.

    ``base_price`` is the member's previous sampled close, which may be several periods earlier.
    """
    # The outer explode prevents Spark from re-evaluating the array in an inferred filter.
    return (
        panel.withColumn("sampled", non_null_indices("closes", "timing_period"))
        .selectExpr("*", "posexplode_outer(sampled) AS (sample_no, day_idx)")
        .filter("day_idx IS NOT NULL")
        .selectExpr(
            "* EXCEPT (days, closes, sampled)",
            "days[day_idx] AS trade_date",
            "closes[day_idx] AS close_price",
            "closes[get(sampled, sample_no - 1)] AS base_price",
        )
    )


def compute_period_returns(samples: DataFrame) -> DataFrame:
    """Add ``momentum_pct``, the percent change since the previous sample (null for a member's first)."""
    return samples.withColumn("momentum_pct", change_pct("close_price", "base_price"))


def compute_momentum_signals(panel: DataFrame) -> DataFrame:
    """Compute momentum for every sample after each member's first."""
    return compute_period_returns(sample_period_closes(panel).filter("sample_no > 0"))


def build_rebalance_schedule(
    calendar: DataFrame, signals: DataFrame, trigger: Trigger = Trigger.LEAD
) -> DataFrame:
    """Flag the rebalance days in each run's calendar; ``epoch`` is the running count of rebalances."""
    is_rebalance = F.bool_or("is_lead") if trigger is Trigger.LEAD else F.lit(True)
    signal_days = signals.groupBy("run_id", "trade_date").agg(
        F.expr("int(count(*)) AS n_signals"), is_rebalance.alias("is_rebalance")
    )
    cumulative_window = Window.partitionBy("run_id").orderBy("trade_date")
    return (
        calendar.select("run_id", "trade_date")
        .join(signal_days, ["run_id", "trade_date"], "left")
        .fillna({"n_signals": 0, "is_rebalance": False})
        .withColumn(
            "epoch", F.count_if("is_rebalance").over(cumulative_window).cast("int")
        )
    )


def prefilter_top_signals(
    signals: DataFrame, max_top_k: int, by: str = "momentum_pct"
) -> DataFrame:
    """Keep each day's lead signal, which may trigger a rebalance, and at least the top ``max_top_k`` others.

    The limit is a literal, so Spark can drop lower-ranked signals before the window shuffle.
    """
    rank_sql = (
        f"row_number() OVER ({_DAY_PARTITION} ORDER BY is_lead DESC, {by} DESC, pos)"
    )
    return (
        signals.selectExpr("*", f"{rank_sql} AS place")
        .filter(F.col("place") <= max_top_k + 1)
        .drop("place")
    )


def rank_signals(
    signals: DataFrame, trigger: Trigger = Trigger.LEAD, by: str = "momentum_pct"
) -> DataFrame:
    """Rank each rebalance day's signals by column ``by``, descending, breaking ties by watch list order."""
    rank_window = f"{_DAY_PARTITION} ORDER BY {by} DESC, pos"
    day_window = (
        f"{rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    is_rebalance = (
        f"max(is_lead) OVER ({day_window})" if trigger is Trigger.LEAD else "true"
    )
    ranked = signals.selectExpr(
        "*",
        f"row_number() OVER ({rank_window}) AS pick_rank",
        f"int(count(*) OVER ({day_window})) AS n_candidates",
        f"{is_rebalance} AS is_rebalance",
    )
    return ranked.filter("is_rebalance").drop("is_rebalance")


def select_top_k(ranked: DataFrame) -> DataFrame:
    """Select the ``top_k`` highest-ranked signals of each rebalance day, even if they are negative."""
    return ranked.filter("pick_rank <= top_k")
