"""DuckDB SQL for each stage of the backtest."""

from marketframe.queries.common_sql import METRIC_COLUMNS, backtest_sql, pct_change_sql
from marketframe.queries.market_sql import MARKET_INDEX

_BACKTEST_CTES = backtest_sql()

BACKTEST_SUMMARY = f"""{_BACKTEST_CTES}
SELECT run_id, runs.initial_money, {METRIC_COLUMNS} FROM runs LEFT JOIN figures USING (run_id)
"""

_ENTRIES = "(SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) - 1 AS pos FROM runs)"

UNIVERSE_PRICES = f"""
SELECT run_id, pos, code, trade_date, close_price
FROM {_ENTRIES} JOIN bars USING (market, code) WHERE trade_date BETWEEN start_date AND end_date
"""

UNIVERSE_MEMBERS = f"""
SELECT run_id, pos, e.code, count(trade_date) > 0 AS is_member, count(trade_date) AS n_bars,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM {_ENTRIES} e LEFT JOIN ({UNIVERSE_PRICES}) USING (run_id, pos) GROUP BY ALL
"""

TRADING_CALENDAR = f"{_BACKTEST_CTES} SELECT * FROM calendar"

ALIGN_TO_CALENDAR = f"""{_BACKTEST_CTES}
SELECT run_id, pos, trade_date, code, day_idx, close_price, mark FROM panel
"""

PERIOD_RETURNS = f"""{_BACKTEST_CTES}
SELECT run_id, pos, trade_date, code, close_price, base_price, momentum_pct FROM samples
"""

REBALANCE_SCHEDULE = f"""{_BACKTEST_CTES}
SELECT run_id, trade_date, count(pos) AS n_signals, is_rebalance, epoch
FROM schedule LEFT JOIN signals USING (run_id, trade_date) GROUP BY ALL
"""

_RANKED_COLUMNS = (
    "run_id, trade_date, pick_rank, pos, code, momentum_pct, close_price, n_candidates"
)

MOMENTUM_RANK = f"{_BACKTEST_CTES} SELECT {_RANKED_COLUMNS} FROM ranked"

MOMENTUM_TOP_K = f"{_BACKTEST_CTES} SELECT {_RANKED_COLUMNS} FROM picks"

REBALANCE_CASH = f"{_BACKTEST_CTES} SELECT * FROM balances"

BUY_ORDERS = f"""{_BACKTEST_CTES}
SELECT run_id, epoch, trade_date, pos, code, pick_rank, price, shares, price * shares AS amount
FROM purchases
"""

SELL_ORDERS = f"""{_BACKTEST_CTES}
SELECT run_id, epoch + 1 AS epoch, sold_on AS trade_date, pos, code, p.trade_date AS bought_on,
    exit_price AS price, shares, exit_price * shares AS amount, amount - p.price * shares AS gain
FROM purchases p WHERE sold_on IS NOT NULL
"""

TRADE_LEDGER = f"""{_BACKTEST_CTES},
trades AS (
    SELECT run_id, trade_date, code, 'buy' AS side, price, shares, pick_rank FROM purchases
    UNION ALL
    SELECT run_id, sold_on, code, 'sell', exit_price, shares, pick_rank
    FROM purchases WHERE sold_on IS NOT NULL
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY trade_date, side DESC, pick_rank) AS seq,
    trade_date, code, side, price, shares, price * shares AS amount
FROM trades
"""

DAILY_POSITIONS = f"{_BACKTEST_CTES} SELECT * FROM positions"

EQUITY_CURVE = f"""{_BACKTEST_CTES}
SELECT run_id, trade_date, cash, n_positions, equity, daily_return_pct FROM curve
"""

_EPISODES = f"""{_BACKTEST_CTES},
falls AS (
    SELECT run_id, min(trade_date) AS start_date, peak, min(equity) AS trough,
        first(trade_date ORDER BY equity, trade_date) AS trough_date
    FROM curve WHERE equity < peak GROUP BY ALL
),
episodes AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY start_date) AS episode,
        start_date, f.peak, trough, trough_date, {pct_change_sql("trough", "f.peak")} AS depth_pct,
        coalesce(min(trade_date) FILTER (equity > f.peak), max(trade_date)) AS end_date,
        bool_or(equity > f.peak) AS recovered
    FROM falls f JOIN curve USING (run_id) GROUP BY run_id, start_date, f.peak, trough, trough_date
)"""

DRAWDOWN_EPISODES = f"{_EPISODES} SELECT * FROM episodes"

DRAWDOWN_TRACE = f"""{_EPISODES}
SELECT c.run_id, trade_date, equity,
    last_value(if(ended.recovered, equity, started.peak) IGNORE NULLS) OVER so_far AS peak,
    coalesce(last_value(ended.trough IGNORE NULLS) OVER so_far, initial_money) AS trough,
    coalesce(min(ended.depth_pct) OVER so_far, 0) AS mdd_pct
FROM curve c
LEFT JOIN episodes started ON started.run_id = c.run_id AND started.start_date = trade_date
LEFT JOIN episodes ended ON ended.run_id = c.run_id AND ended.end_date = trade_date
WINDOW so_far AS (PARTITION BY c.run_id ORDER BY trade_date)
"""

MONTHLY_RUN_RETURNS = f"""{_BACKTEST_CTES},
months AS (
    SELECT run_id, initial_money, date_trunc('month', trade_date)::DATE AS month_start,
        count(*) AS n_days, arg_max(equity, trade_date) AS end_equity
    FROM curve GROUP BY ALL
)
SELECT *, {pct_change_sql("end_equity", "start_equity")} AS return_pct FROM (
    SELECT run_id, month_start, n_days,
        lag(end_equity, 1, initial_money) OVER (PARTITION BY run_id ORDER BY month_start) AS start_equity,
        end_equity
    FROM months)
"""

PROFIT_BY_SYMBOL = f"""{_BACKTEST_CTES}
SELECT run_id, code, count(*) AS n_buys, count(*) FILTER (exit_price > price) AS n_wins,
    sum(shares * price)::BIGINT AS bought, coalesce(sum(shares * exit_price), 0)::BIGINT AS sold,
    coalesce(sum(shares * last_mark) FILTER (sold_on IS NULL), 0)::BIGINT AS open_value,
    sold + open_value - bought AS profit
FROM purchases
JOIN (SELECT run_id, pos, arg_max(mark, day_idx) AS last_mark FROM panel GROUP BY ALL) USING (run_id, pos)
GROUP BY run_id, code
"""

RUN_RISK_STATS = f"""{_BACKTEST_CTES},
spells AS (
    SELECT run_id, count(*) FILTER (equity < peak) AS n_underwater FROM (
        SELECT *, count(*) FILTER (equity = peak) OVER (PARTITION BY run_id ORDER BY trade_date) AS spell
        FROM curve)
    GROUP BY run_id, spell
)
SELECT run_id, count(*) AS n_days,
    first(trade_date ORDER BY daily_return_pct DESC, trade_date) AS best_date,
    first(trade_date ORDER BY daily_return_pct, trade_date) AS worst_date,
    stddev_samp(daily_return_pct) FILTER (previous IS NOT NULL) * sqrt(252) AS volatility_pct,
    sum(daily_return_pct::DECIMAL(30, 2)) / (n_days - 1) * 252 / nullif(volatility_pct, 0) AS sharpe,
    (SELECT max(n_underwater) FROM spells s WHERE s.run_id = c.run_id) AS longest_underwater
FROM curve c GROUP BY run_id
"""

RUN_MARKET_EXPOSURE = f"""{_BACKTEST_CTES},
levels AS ({MARKET_INDEX}),
levelled AS (
    SELECT run_id, c.trade_date, equity, coalesce(index_level, 100) AS level
    FROM (FROM curve JOIN (SELECT run_id, market FROM runs) USING (run_id)) c
    ASOF LEFT JOIN levels l ON l.market = c.market AND c.trade_date >= l.trade_date
),
changes AS (
    SELECT run_id, trade_date, equity / lag(equity) OVER days - 1 AS y, level / lag(level) OVER days - 1 AS x
    FROM levelled WINDOW days AS (PARTITION BY run_id ORDER BY trade_date)
)
SELECT run_id, count(*) AS n_days, if(min(x) < max(x), covar_pop(x, y) / var_pop(x), NULL) AS beta,
    (avg(y) - beta * avg(x)) * 25200 AS alpha_pct,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y) ^ 2, NULL) AS r_squared,
    100 * stddev_samp(y - x) * sqrt(252) AS tracking_error_pct
FROM changes c JOIN rebalances r USING (run_id) WHERE epoch = 1 AND c.trade_date > r.trade_date
GROUP BY run_id HAVING n_days >= 20
"""

TRADE_FILL_AUDIT = f"""
WITH netted AS (
    SELECT run_id, market, trade_date, code, price,
        sum(if(side = 'buy', shares, -shares))::BIGINT AS net_shares
    FROM ({TRADE_LEDGER}) JOIN runs USING (run_id) GROUP BY ALL
)
SELECT run_id, trade_date, code, net_shares, price, volume,
    CASE WHEN coalesce(close_price, 0) <= 0 THEN 'no_price'
        WHEN coalesce(volume, -1) < 0 THEN 'unknown_volume'
        WHEN volume = 0 THEN 'halted' WHEN abs(net_shares) > volume // 10 THEN 'too_large'
        ELSE 'ok' END AS verdict,
    CASE WHEN verdict IN ('no_price', 'halted') THEN abs(net_shares)
        WHEN verdict = 'too_large' THEN abs(net_shares) - volume // 10
        WHEN verdict = 'ok' THEN 0 END AS unfilled_shares
FROM netted LEFT JOIN bars USING (market, code, trade_date) WHERE net_shares <> 0
"""

REPORT_TABLE = f"""{_BACKTEST_CTES}
SELECT run_id, code || ' : ' || coalesce(symbol_name, '') AS lead_label,
    format('{{:,}}', f.initial_money) AS initial_money_text,
    format('{{:,}}', final_money) AS final_money_text,
    total_return_pct || '%' AS total_return_text, mdd_pct || '%' AS mdd_text,
    best_day_pct || '%' AS best_day_text, worst_day_pct || '%' AS worst_day_text
FROM figures f JOIN runs USING (run_id) JOIN members USING (run_id)
LEFT JOIN symbols USING (market, code) WHERE is_lead
"""
