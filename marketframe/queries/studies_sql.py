"""DuckDB SQL reference queries for the backtest studies. Each variant runs as a separate backtest."""

from marketframe.queries.common_sql import (
    ADDED_BARS,
    ADJUSTED_BARS,
    METRIC_COLUMNS,
    backtest_sql,
    pct_change_sql,
)


def _metrics_sql(**backtest_options) -> str:
    return f"({backtest_sql(**backtest_options)} SELECT run_id, {METRIC_COLUMNS} FROM figures)"


def _sweep_sql(runs_table: str) -> str:
    """Build SQL that backtests and ranks nine parameter combinations for each run in ``runs_table``."""
    return f"""
WITH settings AS (
    SELECT * EXCLUDE (run_id), run_id AS saved_id, concat_ws(' ', run_id, top_k, timing_period) AS run_id
    FROM (
        SELECT *, unnest([5, 10, 90]) AS timing_period
        FROM (SELECT * EXCLUDE (top_k, timing_period), unnest([1, 2, 3]) AS top_k FROM {runs_table}))
)
SELECT saved_id AS run_id, top_k, timing_period, {METRIC_COLUMNS},
    row_number() OVER (PARTITION BY saved_id ORDER BY final_money DESC, top_k, timing_period) AS place
FROM settings JOIN {_metrics_sql(runs="settings")} USING (run_id)
"""


BACKTEST_ANY_TRIGGER = f"""{backtest_sql(any_member=True)},
counts AS (
    SELECT run_id, count(*) FILTER (is_rebalance) AS n_rebalances,
        count(*) FILTER (is_rebalance AND pos IS NULL) AS n_extra
    FROM schedule LEFT JOIN (FROM signals WHERE is_lead) USING (run_id, trade_date) GROUP BY run_id
)
SELECT run_id, n_rebalances, n_extra, {METRIC_COLUMNS}
FROM runs LEFT JOIN counts USING (run_id) LEFT JOIN figures USING (run_id)
"""

BACKTEST_NEXT_DAY_FILL = f"""
SELECT run_id, delayed.* EXCLUDE (run_id), same_day.final_money AS same_day_final_money
FROM runs LEFT JOIN {_metrics_sql(fill_delay=1)} delayed USING (run_id)
LEFT JOIN {_metrics_sql()} same_day USING (run_id)
"""

BACKTEST_TRADING_COSTS = f"""{backtest_sql(charge_bps=30)},
costs AS (
    SELECT run_id, coalesce(sum(charge), 0)::BIGINT AS total_cost
    FROM figures LEFT JOIN purchases USING (run_id) GROUP BY run_id
)
SELECT run_id, {METRIC_COLUMNS}, total_cost
FROM runs LEFT JOIN figures USING (run_id) LEFT JOIN costs USING (run_id)
"""

BACKTEST_ADJUSTED_PRICES = f"""
WITH {ADJUSTED_BARS},
rescaled_bars AS (SELECT market, code, trade_date, adjusted_close AS close_price FROM adjusted_bars)
SELECT run_id, on_adjusted.* EXCLUDE (run_id), on_raw.final_money AS raw_final_money
FROM runs LEFT JOIN {_metrics_sql(bars="rescaled_bars")} on_adjusted USING (run_id)
LEFT JOIN {_metrics_sql()} on_raw USING (run_id)
"""

BACKTEST_WHOLE_MARKET = f"""
WITH market_runs AS (
    SELECT market AS run_id, market, min(trade_date) AS start_date, max(trade_date) AS end_date,
        100000000 AS initial_money, 5 AS top_k, 20 AS timing_period,
        list(DISTINCT code ORDER BY code) AS codes
    FROM bars GROUP BY market
)
FROM (
    {backtest_sql("market_runs", any_member=True)}
    SELECT run_id AS market, c.trade_date, cash, equity, drawdown_pct,
        coalesce(string_agg(code, ',' ORDER BY pick_rank), '') AS held_codes
    FROM curve c LEFT JOIN purchases USING (run_id, epoch) GROUP BY ALL)
"""

BACKTEST_PARAMETER_SWEEP = _sweep_sql("runs")

BACKTEST_WALK_FORWARD = f"""
WITH halved AS (SELECT *, start_date + floor((end_date - start_date) / 2)::INT AS split_date FROM runs),
first_halves AS (SELECT * REPLACE (split_date AS end_date) FROM halved),
second_halves AS (
    SELECT run_id, market, split_date, split_date + 1 AS start_date, end_date, initial_money, codes,
        best.top_k, best.timing_period, total_return_pct AS train_return_pct
    FROM halved JOIN ({_sweep_sql("first_halves")}) best USING (run_id) WHERE place = 1
)
SELECT run_id, split_date, top_k, timing_period, train_return_pct, final_money AS test_final_money,
    total_return_pct AS test_return_pct, mdd_pct AS test_mdd_pct
FROM second_halves JOIN {_metrics_sql(runs="second_halves")} USING (run_id)
"""

BACKTEST_VS_BUY_AND_HOLD = f"""{backtest_sql()},
kept AS (
    SELECT run_id, pos, initial_money, close_price AS price,
        count(close_price) OVER (PARTITION BY run_id) AS n_held
    FROM panel JOIN valid USING (run_id) WHERE day_idx = 0
),
kept_values AS (
    SELECT run_id, n_held, day_idx,
        initial_money + coalesce(sum(initial_money // (n_held * price) * (mark - price)), 0) AS worth
    FROM kept JOIN panel USING (run_id, pos) GROUP BY run_id, n_held, day_idx, initial_money
)
SELECT run_id, n_held, final_money, mdd_pct, arg_max(worth, day_idx)::BIGINT AS hold_final_money,
    min({pct_change_sql("worth", "peak")}) AS hold_mdd_pct, final_money - hold_final_money AS excess_money
FROM (SELECT *, max(worth) OVER (PARTITION BY run_id ORDER BY day_idx) AS peak FROM kept_values)
JOIN figures USING (run_id) GROUP BY run_id, n_held, final_money, mdd_pct
"""

_FORECAST_SIGNALS = """
SELECT signals.*, coalesce(forecast, momentum_pct) AS score
FROM signals JOIN valid USING (run_id) LEFT JOIN forecasts USING (market, code, trade_date)
"""

# Requires the model's predictions in an additional table named forecasts.
METRICS_BY_FORECAST = f"""
SELECT run_id, {METRIC_COLUMNS} FROM runs LEFT JOIN {_metrics_sql(scored_signals=_FORECAST_SIGNALS)} USING (run_id)
"""

RUN_LEADERBOARD = f"""{backtest_sql()}
SELECT market, timing_period,
    row_number() OVER (rivals ORDER BY total_return_pct DESC, mdd_pct DESC, run_id) AS place,
    run_id, top_k, total_return_pct, mdd_pct, count(*) OVER rivals AS n_competing
FROM figures JOIN runs USING (run_id) SEMI JOIN purchases USING (run_id)
WINDOW rivals AS (PARTITION BY market, timing_period) QUALIFY place <= 10
"""

BACKTEST_REFRESH_AFTER_LOAD = f"""
WITH {ADDED_BARS},
all_bars AS (FROM bars UNION ALL FROM added),
touched AS (
    SELECT run_id, count(*) AS n_new_bars
    FROM (SELECT *, unnest(list_distinct(codes)) AS code FROM runs) JOIN added USING (market, code)
    WHERE least(initial_money, top_k, timing_period) >= 1 AND trade_date BETWEEN start_date AND end_date
    GROUP BY run_id
)
SELECT touched.*, earlier.final_money AS old_final_money, later.* EXCLUDE (run_id)
FROM touched LEFT JOIN {_metrics_sql()} earlier USING (run_id)
LEFT JOIN {_metrics_sql(bars="all_bars")} later USING (run_id)
"""
