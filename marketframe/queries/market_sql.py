"""DuckDB SQL reference queries for the price analytics."""

from marketframe.queries.common_sql import ADJUSTED_BARS, nearest, pct_change_sql

DAILY_RETURNS = """
moves AS (
    SELECT market, code, trade_date, close_price, lag(close_price) OVER history AS previous,
        lag(close_price, 90) OVER history AS base_price, max(close_price) OVER history AS peak,
        close_price / previous - 1 AS daily_return
    FROM bars WHERE close_price > 0 WINDOW history AS (PARTITION BY market, code ORDER BY trade_date)
),
returns AS (SELECT * FROM moves WHERE previous IS NOT NULL)"""

MONTHLY_CLOSES = f"""
months AS (
    SELECT market, code, date_trunc('month', trade_date)::DATE AS month_start,
        arg_max(close_price, trade_date) AS close_price
    FROM bars WHERE close_price > 0 GROUP BY ALL
),
triples AS (
    SELECT m.*, earlier.close_price AS earlier_close, later.close_price AS later_close
    FROM (SELECT *, unnest([1, 3, 6, 12]) AS lookback_months FROM months) m
    JOIN months earlier ON earlier.market = m.market AND earlier.code = m.code
        AND earlier.month_start = m.month_start - to_months(lookback_months)
    JOIN months later ON later.market = m.market AND later.code = m.code
        AND later.month_start = m.month_start + to_months(1)
),
month_returns AS (
    SELECT market, code, month_start, {pct_change_sql("close_price", "earlier_close")} AS signal_pct,
        {pct_change_sql("later_close", "close_price")} AS next_pct
    FROM triples WHERE lookback_months = 1
)"""

BARS_QUALITY_AUDIT = f"""
WITH {DAILY_RETURNS}
SELECT market, code, count(*) AS n_bars,
    count(*) FILTER (list_count([open_price, high_price, low_price, close_price, volume, turnover]) < 6)
        AS n_incomplete,
    count(*) FILTER (coalesce(close_price, 0) <= 0) AS n_unusable_close,
    count(*) FILTER (high_price < low_price) AS n_inverted,
    count(*) FILTER (high_price >= low_price AND close_price > 0
        AND close_price NOT BETWEEN low_price AND high_price) AS n_close_outside,
    count(*) FILTER (volume = 0) AS n_no_volume,
    count(*) FILTER (10::HUGEINT * abs(close_price - previous) > 3::HUGEINT * previous) AS n_jumps
FROM bars LEFT JOIN moves USING (market, code, trade_date, close_price) GROUP BY market, code
"""

HISTORY_GAPS = """
WITH spans AS (
    SELECT market, code, min(trade_date) AS first_date, max(trade_date) AS last_date FROM bars GROUP BY ALL
),
attendance AS (
    SELECT market, code, trade_date, bars.code IS NOT NULL AS has_bar
    FROM spans JOIN (SELECT DISTINCT market, trade_date FROM bars) USING (market)
    LEFT JOIN bars USING (market, code, trade_date)
    WHERE trade_date BETWEEN first_date AND last_date
    QUALIFY avg(has_bar::INT) OVER (PARTITION BY market, trade_date) >= 0.5
)
SELECT market, code, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS n_missing
FROM (
    SELECT *, count(*) FILTER (has_bar) OVER (PARTITION BY market, code ORDER BY trade_date) AS stretch
    FROM attendance)
WHERE NOT has_bar GROUP BY market, code, stretch
"""

ADJUSTED_HISTORY = f"WITH {ADJUSTED_BARS} SELECT * FROM adjusted_bars"

SYMBOL_PERFORMANCE = f"""
WITH {DAILY_RETURNS}
SELECT market, code, count(*) AS n_closes, arg_min(close_price, trade_date) AS first_close,
    arg_max(close_price, trade_date) AS last_close,
    {pct_change_sql("last_close", "first_close")} AS total_return_pct,
    min({pct_change_sql("close_price", "peak")}) AS mdd_pct,
    max(coalesce({pct_change_sql("close_price", "previous")}, 0)) AS best_day_pct,
    min(coalesce({pct_change_sql("close_price", "previous")}, 0)) AS worst_day_pct
FROM moves GROUP BY market, code
"""

MARKET_MOMENTUM_SCREEN = f"""
WITH {DAILY_RETURNS}
SELECT market, trade_date, row_number() OVER (same_day ORDER BY momentum_pct DESC, code) AS place,
    code, close_price, base_price, momentum_pct, count(*) OVER same_day AS n_candidates
FROM (SELECT *, {pct_change_sql("close_price", "base_price")} AS momentum_pct FROM moves WHERE base_price > 0)
WINDOW same_day AS (PARTITION BY market, trade_date) QUALIFY place <= 10
"""

MOMENTUM_QUINTILE_RETURNS = f"""
WITH {MONTHLY_CLOSES},
sorted AS (
    SELECT *, (100 * signal_pct)::HUGEINT AS signal_bps, (100 * next_pct)::HUGEINT AS next_bps,
        1 + 5 * (row_number() OVER (same_month ORDER BY signal_pct DESC, code) - 1)
            // count(*) OVER same_month AS quintile
    FROM month_returns WINDOW same_month AS (PARTITION BY market, month_start)
)
SELECT market, month_start, quintile, count(*) AS n_symbols,
    {nearest("sum(signal_bps)", "count(*)")} / 100 AS mean_signal_pct,
    {nearest("sum(next_bps)", "count(*)")} / 100 AS mean_next_pct
FROM sorted GROUP BY market, month_start, quintile
"""

MOMENTUM_REGRESSION = f"""
WITH {MONTHLY_CLOSES}
SELECT market, lookback_months, count(*) AS n_samples,
    covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, avg(y) - slope * avg(x) AS intercept,
    covar_pop(x, y) ** 2 / nullif(var_pop(x) * var_pop(y), 0) AS r_squared
FROM (SELECT *, ln(close_price / earlier_close) AS x, ln(later_close / close_price) AS y FROM triples)
GROUP BY market, lookback_months
"""

MARKET_INDEX = f"""
WITH {DAILY_RETURNS}
SELECT *, 100 * product(growth) OVER (PARTITION BY market ORDER BY trade_date) AS index_level FROM (
    SELECT market, trade_date, count(*) AS n_symbols, count(*) FILTER (daily_return > 0) AS n_up,
        count(*) FILTER (daily_return < 0) AS n_down, 1 + avg(daily_return) AS growth
    FROM returns GROUP BY ALL)
"""

SORTED_YEARLY_RETURNS = f"""
WITH {DAILY_RETURNS}
SELECT market, year(trade_date) AS trade_year, list(100 * daily_return ORDER BY daily_return) AS returns
FROM returns GROUP BY ALL
"""

WATCHED_PAIR_CORRELATION = f"""
WITH {DAILY_RETURNS},
watched AS (SELECT DISTINCT run_id, market, unnest(codes) AS code FROM runs),
pairs AS (
    SELECT market, a.code AS code_a, b.code AS code_b, count(*) AS n_runs
    FROM watched a JOIN watched b USING (run_id, market) WHERE a.code < b.code GROUP BY ALL
)
SELECT p.*, count(*) AS n_days,
    covar_pop(a.daily_return, b.daily_return)
        / nullif(stddev_pop(a.daily_return) * stddev_pop(b.daily_return), 0) AS correlation
FROM pairs p JOIN returns a ON a.market = p.market AND a.code = code_a
JOIN returns b ON b.market = p.market AND b.code = code_b AND b.trade_date = a.trade_date
GROUP BY ALL HAVING n_days >= 60
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE
links AS (
    SELECT market, unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS neighbour
    FROM ({WATCHED_PAIR_CORRELATION}) WHERE correlation >= 0.5
),
reach(market, origin, code) AS (
    SELECT DISTINCT market, code, code FROM bars
    UNION
    SELECT market, origin, neighbour FROM reach JOIN links USING (market, code)
)
SELECT market, origin AS code, min(r.code) AS cluster_code, count(*) AS cluster_size,
    (SELECT count(*) FROM links l WHERE l.market = r.market AND l.code = origin) AS n_links
FROM reach r GROUP BY market, origin
"""
