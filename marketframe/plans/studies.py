"""Studies built on the backtest: other rules, other settings, other prices, and yardsticks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.exact import change_pct
from marketframe.models.return_forecast import forecast_returns
from marketframe.operators import metrics, portfolio
from marketframe.operators.metrics import FIGURES
from marketframe.operators.panel import market_panel, watch_list_panel
from marketframe.operators.signals import Trigger, momentum_top_k
from marketframe.operators.skew import salted_join, series_join, top_per_group
from marketframe.plans.backtest import Backtest, Rules, daily_results
from marketframe.schemas import BAR_KEY
from marketframe.session import materialize

SWEEP_SLOTS = (1, 2, 3)
SWEEP_PERIODS = (5, 10, 90)


def _for_every_run(runs: DataFrame, results: DataFrame) -> DataFrame:
    return runs.select("run_id").join(results, "run_id", "left")


def _beside(figures: DataFrame, other: DataFrame) -> DataFrame:
    """Each run's headline figures next to its row of ``other``, if it has one."""
    return figures.select("run_id", *FIGURES).join(other, "run_id", "left")


def _each_of(values: Sequence[int]) -> Column:
    return F.explode(F.lit(sorted(set(values))))


def any_trigger(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Rebalance on any member's signal; ``n_extra`` counts days that the first member would miss."""
    backtest = Backtest.of(runs, bars, Rules(trigger=Trigger.ANY))
    counts = (
        backtest.signals.groupBy("run_id", "day_idx")
        .agg(F.bool_or("is_lead").alias("has_lead"))
        .groupBy("run_id")
        .agg(
            F.expr("int(count(*)) AS n_rebalances"),
            F.expr("int(count_if(NOT has_lead)) AS n_extra"),
        )
    )
    results = _beside(backtest.figures, counts).fillna(0, ["n_rebalances", "n_extra"])
    return _for_every_run(runs, results.select(*counts.columns, *FIGURES))


def next_day_fill(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Trade one day after each decision, and show what trading on the same day would have left."""
    delayed = Backtest.of(runs, bars, Rules(fill_delay=1))
    same_day = Backtest(delayed.panel).figures
    baseline = same_day.selectExpr("run_id", "final_money AS same_day_final_money")
    return _for_every_run(runs, _beside(delayed.figures, baseline))


def trading_costs(
    runs: DataFrame, bars: DataFrame, sale_charge_bps: int = 30
) -> DataFrame:
    """Pay a charge on every sale, and add the charges up."""
    backtest = Backtest.of(runs, bars, Rules(sale_charge_bps=sale_charge_bps))
    epochs = materialize(backtest.epochs)
    figures = metrics.headline_figures(daily_results(epochs))
    return _for_every_run(
        runs, _beside(figures, portfolio.sale_charges(epochs, sale_charge_bps))
    )


def adjusted_prices(runs: DataFrame, adjusted_history: DataFrame) -> DataFrame:
    """Backtest on split-adjusted closes, next to the final money on the stored ones.

    The two sets of closes are treated as separate markets, so that one backtest covers both.
    """
    market = "concat(basis, ':', market) AS market"
    closes = "stack(2, 'raw', close_price, 'adjusted', adjusted_close) AS (basis, close_price)"
    both_bars = adjusted_history.selectExpr(*BAR_KEY, closes).selectExpr(
        "* EXCEPT (market)", market
    )
    both_runs = runs.selectExpr(
        "*", "explode(array('raw', 'adjusted')) AS basis"
    ).selectExpr(
        "* EXCEPT (run_id, market, basis)", "struct(run_id, basis) AS run_id", market
    )
    results = (
        Backtest.of(both_runs, both_bars)
        .figures.select("run_id.*", *FIGURES)
        .groupBy("run_id")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE basis = 'adjusted') AS {name}")
                for name in FIGURES
            ),
            F.expr("max(final_money) FILTER (WHERE basis = 'raw') AS raw_final_money"),
        )
    )
    return _for_every_run(runs, results)


def whole_market(
    bars: DataFrame,
    initial_money: int = 100_000_000,
    top_k: int = 5,
    timing_period: int = 20,
) -> DataFrame:
    """The daily results of rotating through all the symbols of each market, for all time."""
    if min(initial_money, top_k, timing_period) < 1:
        raise ValueError("initial_money, top_k and timing_period must be at least 1")
    panel = materialize(market_panel(bars)).withColumns(
        {
            "initial_money": F.lit(initial_money).cast("bigint"),
            "top_k": F.lit(top_k),
            "timing_period": F.lit(timing_period),
        }
    )
    return Backtest(panel, Rules(trigger=Trigger.ANY)).daily.selectExpr(
        "run_id AS market", "trade_date", "cash", "equity", "drawdown_pct", "held_codes"
    )


def _funded_panel(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """The panel of the runs that have money, without their own slots and period."""
    funded = runs.filter("initial_money >= 1").drop("top_k", "timing_period")
    return materialize(watch_list_panel(funded, bars))


def _sweep(panel: DataFrame, slots: Sequence[int], periods: Sequence[int]) -> DataFrame:
    """The figures of every run under every setting, with each setting's ``place`` in its run.

    All settings share the panel. Those with one period also share ranks and prices, since fewer
    slots just take the first of the same picks.
    """
    if min(*slots, *periods) < 1:
        raise ValueError("slots and periods must be at least 1")
    widest = Backtest(
        panel.withColumn("timing_period", _each_of(periods)).withColumn(
            "top_k", F.lit(max(slots))
        )
    )
    priced = portfolio.price_picks(widest.picks, panel).withColumn(
        "top_k", _each_of(slots)
    )
    portfolios = widest.portfolios.withColumn("top_k", _each_of(slots))
    epochs = portfolio.compound(portfolios, momentum_top_k(priced))
    best_first = Window.partitionBy("run_id").orderBy(
        F.desc("final_money"), "top_k", "timing_period"
    )
    return metrics.headline_figures(daily_results(epochs)).select(
        "run_id",
        "top_k",
        "timing_period",
        *FIGURES,
        F.row_number().over(best_first).alias("place"),
    )


def parameter_sweep(
    runs: DataFrame,
    bars: DataFrame,
    slots: Sequence[int] = SWEEP_SLOTS,
    periods: Sequence[int] = SWEEP_PERIODS,
) -> DataFrame:
    """Backtest each watch list under every combination of ``slots`` and ``periods``."""
    return _sweep(_funded_panel(runs, bars), slots, periods)


def walk_forward(
    runs: DataFrame,
    bars: DataFrame,
    slots: Sequence[int] = SWEEP_SLOTS,
    periods: Sequence[int] = SWEEP_PERIODS,
) -> DataFrame:
    """Sweep the first half of each run's range, then backtest the winner on the second half."""
    middle = "date_add(start_date, int(floor(datediff(end_date, start_date) / 2)))"
    split = runs.selectExpr("*", f"{middle} AS split_date")
    halves = """stack(2,
        struct(run_id, true AS is_training), start_date, split_date,
        struct(run_id, false AS is_training), date_add(split_date, 1), end_date
    ) AS (run_id, start_date, end_date)"""
    panel = _funded_panel(
        split.selectExpr("market", "initial_money", "codes", halves), bars
    )
    training, testing = (
        panel.filter(condition).withColumn("run_id", F.col("run_id.run_id"))
        for condition in ("run_id.is_training", "NOT run_id.is_training")
    )
    chosen = materialize(
        _sweep(training, slots, periods)
        .filter("place = 1")
        .selectExpr(
            "run_id", "top_k", "timing_period", "total_return_pct AS train_return_pct"
        )
    )
    tuned = series_join(testing, chosen, ["run_id"], ["pos"])
    tested = Backtest(materialize(tuned)).figures.selectExpr(
        "run_id",
        "final_money AS test_final_money",
        "total_return_pct AS test_return_pct",
        "mdd_pct AS test_mdd_pct",
    )
    return (
        split.select("run_id", "split_date")
        .join(chosen, "run_id")
        .join(tested, "run_id")
    )


def versus_buy_and_hold(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Each run's rotation next to buying its whole watch list on day 0 and keeping it."""
    backtest = Backtest.of(runs, bars)
    held = (
        portfolio.buy_and_hold_curve(backtest.panel)
        .selectExpr(
            "*", "max(equity) OVER (PARTITION BY run_id ORDER BY trade_date) AS peak"
        )
        .groupBy("run_id", "n_held")
        .agg(
            F.max_by("equity", "trade_date").alias("last_equity"),
            F.min(change_pct("equity", "peak")).alias("deepest_pct"),
        )
    )
    hold_final_money = "if(n_held > 0, last_equity, initial_money)"
    return backtest.figures.join(held, "run_id", "left").selectExpr(
        "run_id",
        "coalesce(n_held, 0) AS n_held",
        "final_money",
        "mdd_pct",
        f"{hold_final_money} AS hold_final_money",
        "coalesce(deepest_pct, 0D) AS hold_mdd_pct",
        f"final_money - {hold_final_money} AS excess_money",
    )


def leaderboard(runs: DataFrame, bars: DataFrame, places: int = 10) -> DataFrame:
    """Per market and period, the best of the runs that bought something, by return, then fall."""
    has_traded = F.expr("max(n_positions) > 0 AS has_traded")
    figures = metrics.headline_figures(Backtest.of(runs, bars).daily, has_traded)
    competing = materialize(
        figures.filter("has_traded").join(runs.select("run_id", "market"), "run_id")
    )
    group = ["market", "timing_period"]
    order = [F.desc("total_return_pct"), F.desc("mdd_pct"), "run_id"]
    return top_per_group(competing, group, order, places).selectExpr(
        *group,
        "place",
        "run_id",
        "top_k",
        "total_return_pct",
        "mdd_pct",
        "group_size AS n_competing",
    )


def learned_signal(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Rank each rebalance's candidates by forecast return, and compare with plain momentum.

    Both sides trade on the same days and choose among the same members. Until a market has its first
    known outcome, its runs rank by momentum; ``n_model_rebalances`` counts the other days.
    """
    backtest = Backtest.of(runs, bars)
    scored = salted_join(
        backtest.signals, forecast_returns(bars), BAR_KEY, ["run_id", "pos"], "left"
    )
    picks = materialize(backtest.pick(scored, by="coalesce(forecast, momentum_pct)"))
    counts = (
        picks.filter("pick_rank = 1")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rebalances"),
            F.count("forecast").alias("n_model_rebalances"),
        )
    )
    momentum = backtest.figures.selectExpr(
        "run_id",
        "final_money AS momentum_final_money",
        "total_return_pct AS momentum_return_pct",
        "mdd_pct AS momentum_mdd_pct",
    )
    results = (
        _beside(
            metrics.headline_figures(daily_results(backtest.trade(picks))), momentum
        )
        .selectExpr("*", "final_money - momentum_final_money AS excess_money")
        .join(counts, "run_id", "left")
        .fillna(0, ["n_rebalances", "n_model_rebalances"])
    )
    return _for_every_run(runs, results)
