"""DuckDB SQL reference queries for the streaming jobs' output after all input is processed."""

from marketframe.queries.common_sql import (
    FEED_LINES,
    METRIC_COLUMNS,
    LISTINGS,
    BAR_VALUE_COLUMNS,
    PAGE_LINES,
    REQUESTS,
    backtest_sql,
    pct_change_sql,
)

STREAM_SYMBOLS_LOAD = f"""
WITH {LISTINGS}
SELECT market, code, symbol_name, received_at AS first_seen, list_id
FROM new_symbols JOIN tokens USING (market, code)
QUALIFY row_number() OVER (PARTITION BY market, code ORDER BY received_at, list_id) = 1
"""

BARS_STREAM_INGEST = f"""
WITH {PAGE_LINES}
SELECT market, code, trade_date, {BAR_VALUE_COLUMNS}, page_id
FROM accepted ANTI JOIN bars USING (market, code, trade_date)
QUALIFY row_number() OVER (
    PARTITION BY market, code, trade_date ORDER BY received_at, page_id, line_no) = 1
"""

STREAM_LATEST_CLOSE = f"""
WITH {FEED_LINES}
SELECT market, code, symbol_name, trade_date, close_price, volume, received_at
FROM accepted JOIN symbols USING (market, code) WHERE close_price > 0
QUALIFY row_number() OVER (
    PARTITION BY market, code ORDER BY trade_date DESC, received_at DESC, line_id DESC) = 1
"""

STREAM_SYMBOL_DRAWDOWN = f"""
WITH {FEED_LINES},
fed AS (
    SELECT market, code, trade_date, last(close_price ORDER BY received_at, line_id) AS close_price
    FROM accepted WHERE close_price > 0 GROUP BY ALL
),
series AS (
    FROM fed
    UNION ALL
    SELECT market, code, trade_date, close_price
    FROM bars ANTI JOIN fed USING (market, code, trade_date) SEMI JOIN fed f USING (market, code)
    WHERE close_price > 0
)
SELECT market, code, max(trade_date) AS last_date, arg_max(close_price, trade_date) AS last_close,
    max(close_price) AS peak_close, {pct_change_sql("last_close", "peak_close")} AS drawdown_pct,
    min({pct_change_sql("close_price", "peak")}) AS mdd_pct
FROM (SELECT *, max(close_price) OVER (PARTITION BY market, code ORDER BY trade_date) AS peak FROM series)
GROUP BY market, code
"""

STREAM_FEED_HEALTH = f"""
WITH {FEED_LINES}
SELECT market, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
    count(*) AS n_lines, count(DISTINCT code) AS n_codes,
    count(*) FILTER (bad_fields <> '') AS n_malformed,
    count(*) FILTER (bad_fields = '' AND trade_date > as_of) AS n_future
FROM typed GROUP BY ALL
"""

STREAM_FETCH_SESSIONS = """
WITH replies AS (
    SELECT market, code, received_at, count(DISTINCT line_id) AS n_lines,
        lag(received_at) OVER (PARTITION BY market, code ORDER BY received_at) AS previous
    FROM feed_rows GROUP BY market, code, received_at
)
SELECT market, code, min(received_at) AS session_start, max(received_at) AS session_end,
    count(*) AS n_replies, sum(n_lines)::BIGINT AS n_lines
FROM (
    SELECT *, count(*) FILTER (received_at - previous > INTERVAL 30 MINUTES)
        OVER (PARTITION BY market, code ORDER BY received_at) AS session_no
    FROM replies)
GROUP BY market, code, session_no
"""

STREAM_BACKTEST_REQUESTS = f"""
WITH {REQUESTS}
SELECT run_id AS request_id, requested_at,
    coalesce(reason, if(final_money IS NULL, 'no_data', 'ok')) AS status, {METRIC_COLUMNS}
FROM requests LEFT JOIN ({backtest_sql("requested_runs")} FROM figures) USING (run_id)
"""

STREAM_PORTFOLIO_VALUE = f"""{backtest_sql()},
last_days AS (
    SELECT run_id, market, trade_date AS held_since, cash, equity AS final_money
    FROM curve JOIN runs USING (run_id) QUALIFY trade_date = max(trade_date) OVER (PARTITION BY run_id)
),
newest AS (
    FROM (
        SELECT market, code, trade_date, close_price, false AS is_live FROM bars WHERE close_price > 0
        UNION ALL
        SELECT market, code, trade_date, close_price, true FROM ({STREAM_LATEST_CLOSE}))
    QUALIFY row_number() OVER (PARTITION BY market, code ORDER BY trade_date DESC, is_live DESC) = 1
)
SELECT *, {pct_change_sql("live_money", "final_money")} AS change_pct FROM (
    SELECT d.run_id, held_since, count(shares) AS n_positions, count(*) FILTER (is_live) AS n_live,
        final_money, (cash + coalesce(sum(shares * coalesce(close_price, mark)), 0))::BIGINT AS live_money
    FROM last_days d
    LEFT JOIN positions p ON p.run_id = d.run_id AND p.trade_date = held_since
    LEFT JOIN newest n ON n.market = d.market AND n.code = p.code AND n.trade_date > held_since
    GROUP BY d.run_id, held_since, cash, final_money)
"""
