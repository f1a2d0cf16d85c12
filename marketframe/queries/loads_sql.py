"""DuckDB SQL that reproduces the results of the load queries."""

from marketframe.queries.common_sql import (
    ADDED_BARS,
    FEED_LINES,
    LISTINGS,
    BAR_VALUE_COLUMNS,
    PAGE_LINES,
    parse_ymd_date_sql,
)

STORE_REBUILD = f"""
WITH {LISTINGS}, {FEED_LINES},
loaded AS (
    SELECT * FROM readable WHERE adjusted = 0
    QUALIFY row_number() OVER (PARTITION BY market, code, trade_date ORDER BY received_at, line_id) = 1
)
SELECT market, code, symbol_name, count(trade_date) AS n_bars, min(trade_date) AS first_date,
    max(trade_date) AS last_date, last(close_price ORDER BY trade_date) AS last_close
FROM fit LEFT JOIN loaded USING (market, code) GROUP BY ALL
"""

_EXTENDED_MASTER = """
SELECT *, false AS is_new FROM symbols UNION ALL SELECT *, NULL, NULL, true FROM new_symbols
"""

SYMBOLS_LOAD = f"WITH {LISTINGS} {_EXTENDED_MASTER}"

BARS_LOAD = f"""
WITH {ADDED_BARS}
SELECT *, false AS is_new FROM bars UNION ALL SELECT *, true FROM added
"""

BARS_LOAD_HIGH_WATER = f"""
WITH {PAGE_LINES}
SELECT market, code, trade_date, {BAR_VALUE_COLUMNS} FROM accepted a
WHERE NOT EXISTS (
    FROM bars b WHERE b.market = a.market AND b.code = a.code AND b.trade_date >= a.trade_date)
QUALIFY row_number() OVER (
    PARTITION BY market, code, trade_date ORDER BY received_at, page_id, line_no) = 1
"""

BARS_APPLY_CORRECTIONS = f"""
WITH {FEED_LINES},
winners AS (
    SELECT market, code, trade_date, {BAR_VALUE_COLUMNS} FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY market, code, trade_date ORDER BY received_at DESC, line_id DESC) = 1
),
changes AS (FROM winners EXCEPT FROM bars)
SELECT *, 'kept' AS outcome FROM bars ANTI JOIN changes USING (market, code, trade_date)
UNION ALL SELECT *, 'updated' FROM changes SEMI JOIN bars USING (market, code, trade_date)
UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN bars USING (market, code, trade_date)
"""

NIGHTLY_REFRESH = f"""
WITH {LISTINGS}, {FEED_LINES},
master AS (
    SELECT *,
        first_date IS NULL OR bool_and(first_date IS NOT NULL) OVER (PARTITION BY market) AS on_worklist
    FROM ({_EXTENDED_MASTER})
),
dates AS (
    SELECT market, code, trade_date, false AS is_added FROM bars
    UNION
    SELECT market, code, trade_date, true
    FROM readable ANTI JOIN bars USING (market, code, trade_date) WHERE adjusted = 0
)
SELECT m.market, m.code, is_new, on_worklist, count(*) FILTER (is_added) AS n_added,
    coalesce(min(trade_date), m.first_date) AS first_date,
    coalesce(max(trade_date), m.last_date) AS last_date
FROM master m LEFT JOIN dates d ON d.market = m.market AND d.code = m.code AND on_worklist
GROUP BY m.market, m.code, is_new, on_worklist, m.first_date, m.last_date
"""

LEGACY_PRICES_IMPORT = f"""
SELECT market, code, date_ymd, trade_date, l.open_price, l.low_price AS high_price,
    l.high_price AS low_price, l.close_price, trade_count AS volume, trade_money AS turnover,
    CASE WHEN trade_date IS NULL THEN 'bad_date' WHEN s.code IS NULL THEN 'unknown_symbol'
        WHEN b.code IS NULL THEN 'added' ELSE 'stored' END AS outcome
FROM (SELECT *, {parse_ymd_date_sql("date_ymd::VARCHAR")} AS trade_date FROM legacy_prices) l
LEFT JOIN symbols s USING (market, code) LEFT JOIN bars b USING (market, code, trade_date)
"""

COVERAGE_UPDATE = """
WITH updated AS (
    SELECT s.*, coalesce(min(trade_date), first_date) AS oldest,
        coalesce(max(trade_date), last_date) AS newest
    FROM symbols s LEFT JOIN bars USING (market, code)
    GROUP BY s.market, s.code, symbol_name, first_date, last_date
)
SELECT market, code, symbol_name, oldest AS first_date, newest AS last_date,
    oldest IS DISTINCT FROM u.first_date OR newest IS DISTINCT FROM u.last_date AS changed
FROM updated u
"""

MARKET_SELECT = "SELECT * FROM bars WHERE market = 'kospi'"

WEEKLY_MONTHLY_BARS = """
SELECT market, code, grain, date_trunc(grain, trade_date)::DATE AS period_start,
    count(*) AS n_days, max(trade_date) AS last_date,
    first(open_price ORDER BY trade_date) FILTER (open_price > 0) AS open_price,
    max(high_price) FILTER (high_price > 0) AS high_price,
    min(low_price) FILTER (low_price > 0) AS low_price,
    last(close_price ORDER BY trade_date) FILTER (close_price > 0) AS close_price,
    sum(volume)::BIGINT AS volume, sum(turnover)::BIGINT AS turnover
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM bars) GROUP BY ALL
"""

APP_TABLES_EXPORT = """
WITH fit AS (
    SELECT market, code, symbol_name, true AS fits FROM symbols
    WHERE market IN ('kospi', 'kosdaq') AND length(code) <= 6 AND coalesce(length(symbol_name), 0) <= 40
),
judged AS (
    SELECT *, [0, open_price, high_price, low_price, close_price, volume, turnover] AS numbers,
        CASE WHEN fits IS NULL THEN 'unknown_symbol'
             WHEN list_min(numbers) < -2147483648 OR list_max(numbers) > 2147483647 THEN 'overflow'
             ELSE 'written' END AS outcome
    FROM bars LEFT JOIN fit USING (market, code)
),
written AS (
    SELECT market, code, trade_date, strftime(trade_date, '%Y%m%d')::INT AS date_ymd,
        open_price, low_price, high_price, close_price, volume AS trade_count, turnover AS trade_money,
        symbol_name, min(date_ymd) OVER symbol AS odate, max(date_ymd) OVER symbol AS rdate
    FROM judged WHERE outcome = 'written' WINDOW symbol AS (PARTITION BY market, code)
)
FROM (SELECT market, code, trade_date, outcome FROM judged) LEFT JOIN written USING (market, code, trade_date)
"""

STORE_NAMED_TABLES = f"""
WITH {ADDED_BARS},
stored AS (FROM bars UNION ALL FROM added),
master AS (
    SELECT market, code, symbol_name, min(trade_date) AS oldest, max(trade_date) AS newest
    FROM symbols JOIN stored USING (market, code) GROUP BY ALL
)
SELECT market, code, year(trade_date) AS trade_year, symbol_name, oldest AS first_date, newest AS last_date,
    count(*) AS n_bars, min(close_price) FILTER (close_price > 0) AS min_close,
    max(close_price) FILTER (close_price > 0) AS max_close,
    last(close_price ORDER BY trade_date) AS last_close
FROM stored LEFT JOIN master USING (market, code) GROUP BY ALL
"""
