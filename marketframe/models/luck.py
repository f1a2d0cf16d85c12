"""Monte Carlo significance test that compares each backtest run with random picks from its watch list.

Spark prices each rebalance's candidates once. A single task then vectorizes all simulations for a
run, so the simulations do not increase the row count.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from marketframe.operators.portfolio import attach_pick_prices
from marketframe.operators.signals import rank_signals
from marketframe.plans.backtest import Backtest
from marketframe.session import materialize

# Keeps the standard error of an estimated probability below 0.016.
N_SIMULATIONS = 1025
_MAX_MONEY = 2**63 - 1

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def monte_carlo_test(
    runs: DataFrame, bars: DataFrame, n_simulations: int = N_SIMULATIONS
) -> DataFrame:
    """Return the simulated ``median_money`` and the ``p_value`` for each backtested run.

    ``p_value`` is the fraction of simulations that match or beat the run. ``n_choices`` counts the
    rebalances with more than ``top_k`` candidates. Random draws are seeded by ``run_id``.
    """

    def simulate_run(candidates: pa.Table) -> pa.Table:
        run = candidates[:1].to_pylist()[0]
        final_equity, n_choices = _simulate_outcomes(candidates, run, n_simulations)
        result = {
            "run_id": [run["run_id"]],
            "n_choices": pa.array([n_choices], pa.int32()),
            "median": [min(int(np.sort(final_equity)[n_simulations // 2]), _MAX_MONEY)],
            "p_value": [float(np.mean(final_equity >= run["final_money"]))],
        }
        return pa.table(result)

    backtest = Backtest.of(runs, bars)
    results = materialize(
        backtest.figures.select("run_id", "initial_money", "final_money")
    )
    candidates = attach_pick_prices(
        rank_signals(backtest.signals), backtest.panel
    ).selectExpr(
        "run_id",
        "top_k",
        "buy_idx",
        "pos",
        "price",
        "coalesce(exit_price, element_at(marks, -1)) AS worth",
    )
    by_run = candidates.join(results, "run_id").groupBy("run_id")
    simulated = by_run.applyInArrow(
        simulate_run, "run_id long, n_choices int, median long, p_value double"
    )
    return results.join(simulated, "run_id", "left").selectExpr(
        "run_id",
        "coalesce(n_choices, 0) AS n_choices",
        "final_money",
        "coalesce(median, final_money) AS median_money",
        "coalesce(p_value, 1D) AS p_value",
    )


def _simulate_outcomes(
    candidates: pa.Table, run: dict, n_simulations: int
) -> tuple[np.ndarray, int]:
    """Return each simulation's final equity and the number of rebalances that required sampling."""
    candidates = candidates.sort_by([("buy_idx", "ascending"), ("pos", "ascending")])
    buy_indices, *quotes = (
        candidates[name].to_numpy() for name in ("buy_idx", "price", "worth")
    )
    rng = np.random.default_rng(run["run_id"] % 2**64)
    top_k = run["top_k"]
    equity = np.full(n_simulations, run["initial_money"])
    n_choices = 0
    for entry_price, exit_price in np.split(
        np.stack(quotes), np.flatnonzero(np.diff(buy_indices)) + 1, axis=1
    ):
        if equity.max() > _MAX_MONEY / 2 / (exit_price / entry_price).max():
            equity = equity.astype(object)
        if len(entry_price) > top_k:
            picks = rng.random((n_simulations, len(entry_price))).argpartition(
                top_k, axis=1
            )[:, :top_k]
            entry_price = entry_price[picks]
            exit_price = exit_price[picks]
            n_choices = n_choices + 1
        equity = equity + (
            equity[:, None] // top_k // entry_price * (exit_price - entry_price)
        ).sum(axis=1)
    return equity, n_choices
