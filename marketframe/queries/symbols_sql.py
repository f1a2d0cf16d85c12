"""DuckDB SQL reference implementations of the symbol queries."""

from marketframe.queries.common_sql import LISTINGS

SYMBOL_CATALOG = "SELECT * FROM symbols WHERE code <> ''"

SYMBOL_COUNTS = """
SELECT market, count(*) AS n_symbols, count(*) - count(first_date) AS n_pending,
    count(first_date) FILTER (last_date IS NULL) AS n_half_recorded
FROM symbols GROUP BY market
"""

SYMBOL_COVERAGE = """
SELECT market, code, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_bars,
    max(max(trade_date)) OVER (PARTITION BY market) - max(trade_date) AS days_behind
FROM bars GROUP BY market, code
"""

REFRESH_WORKLIST = """
SELECT market, code, row_number() OVER (PARTITION BY market ORDER BY code) AS place,
    first_date IS NULL AS is_pending
FROM symbols
WHERE first_date IS NULL OR market NOT IN (SELECT market FROM symbols WHERE first_date IS NULL)
"""

CODE_LIST_EXPLODE = f"""
WITH {LISTINGS}
SELECT market_id, code, market, count(*) AS n_lists, min(received_at) AS first_seen,
    max(received_at) AS last_seen
FROM tokens GROUP BY ALL
"""

SYMBOL_NAMES_ATTACH = f"""
WITH {LISTINGS}
SELECT *, code || ' : ' || coalesce(symbol_name, '') AS label FROM listed
"""

SYMBOLS_INSERT_NEW = f"""
WITH {LISTINGS}
SELECT *, CASE WHEN length(code) > 6 THEN 'code_too_long'
    WHEN symbol_name IS NULL THEN 'name_missing'
    WHEN length(symbol_name) > 40 THEN 'name_too_long' END AS reason
FROM listed ANTI JOIN symbols USING (market, code)
"""

LISTING_CHANGES = f"""
WITH {LISTINGS},
changes AS (
    SELECT market, code, if(code IN (SELECT code FROM symbols), 'moved', 'new') AS change_kind
    FROM listed ANTI JOIN symbols USING (market, code)
    UNION ALL
    SELECT market, code, 'delisted' FROM symbols ANTI JOIN listed USING (market, code) WHERE code <> ''
    UNION ALL
    SELECT market, code, 'renamed'
    FROM symbols s JOIN listed l USING (market, code) WHERE s.symbol_name <> l.symbol_name
)
SELECT DISTINCT changes.*, s.symbol_name AS stored_name, n.symbol_name AS broker_name
FROM changes LEFT JOIN symbols s USING (market, code) LEFT JOIN code_names n USING (code)
"""

DATABASE_ROUND_TRIP = """
SELECT market, code, symbol_name, coalesce(strftime(first_date, '%Y%m%d')::INT, -1) AS odate,
    coalesce(strftime(last_date, '%Y%m%d')::INT, -1) AS rdate
FROM symbols
"""
