"""DuckDB SQL equivalents of the feed diagnostic queries."""

from marketframe.queries.common_sql import (
    FEED_LINES,
    BAR_VALUE_COLUMNS,
    PAGE_LINES,
    strip_sql,
    parse_ymd_date_sql,
)
from marketframe.schemas import LINE_TEXT_COLUMNS

BAR_PAGES_FLATTEN = f"""
WITH {PAGE_LINES}
SELECT page_id, line_no, market, code, as_of, adjusted, page_no,
    coalesce(next_flag = '2', false) AS has_more,
    date_text, open_text, high_text, low_text, close_text, volume_text, turnover_text
FROM page_lines
"""

BARS_NORMALIZE = f"""
WITH {FEED_LINES}
SELECT line_id, market, code, adjusted, trade_date, {BAR_VALUE_COLUMNS}, bad_fields FROM typed
"""

ROWS_VALIDATE = f"""
WITH {FEED_LINES},
checked AS (
    SELECT line_id, market, code, trade_date, received_at, CASE
        WHEN adjusted <> 0 THEN 'adjusted'
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN bad_fields <> '' THEN 'bad_number'
        WHEN trade_date > as_of THEN 'after_as_of'
        WHEN s.code IS NULL THEN 'unknown_symbol'
        WHEN b.code IS NOT NULL THEN 'stored' END AS obstacle
    FROM typed LEFT JOIN symbols s USING (market, code) LEFT JOIN bars b USING (market, code, trade_date)
)
SELECT line_id, market, code, trade_date,
    coalesce(obstacle, if(row_number() OVER arrivals = 1, 'new', 'duplicate')) AS verdict
FROM checked
WINDOW arrivals AS (PARTITION BY market, code, trade_date, obstacle ORDER BY received_at, line_id)
"""

BARS_INSERT_NEW = f"""
WITH {FEED_LINES}
SELECT market, code, trade_date, {BAR_VALUE_COLUMNS}, received_at, line_id
FROM typed SEMI JOIN (FROM ({ROWS_VALIDATE}) WHERE verdict = 'new') USING (line_id)
"""

BARS_AFTER_HIGH_WATER = f"""
WITH {PAGE_LINES}
SELECT market, code, trade_date, {BAR_VALUE_COLUMNS}, page_id, line_no, high_water
FROM accepted
LEFT JOIN (SELECT market, code, max(trade_date) AS high_water FROM bars GROUP BY ALL)
    USING (market, code)
WHERE coalesce(trade_date > high_water, true)
QUALIFY row_number() OVER (
    PARTITION BY market, code, trade_date ORDER BY received_at, page_id, line_no) = 1
"""

BARS_AS_OF = f"""
WITH {FEED_LINES}
SELECT market, code, adjusted, trade_date, as_of, {BAR_VALUE_COLUMNS}
FROM readable WHERE as_of <= DATE '2024-05-31'
QUALIFY row_number() OVER (
    PARTITION BY market, code, adjusted, trade_date ORDER BY as_of DESC, received_at DESC, line_id DESC) = 1
"""

BARS_CHECK_SYMBOLS = """
SELECT market, code,
    CASE WHEN symbol_name IS NOT NULL THEN 'known'
        WHEN code IN (SELECT code FROM symbols) THEN 'other_market' ELSE 'unknown' END AS status,
    n_lines, first_received, last_received
FROM (
    SELECT market, code, count(DISTINCT line_id) AS n_lines, min(received_at) AS first_received,
        max(received_at) AS last_received
    FROM feed_rows GROUP BY ALL
) LEFT JOIN symbols USING (market, code)
"""

FEED_STORE_CONFLICTS = f"""
WITH {FEED_LINES},
compared AS (
    SELECT a.*, b.close_price AS stored_close, a.numbers IS DISTINCT FROM b.numbers AS differs
    FROM (SELECT *, [{BAR_VALUE_COLUMNS}] AS numbers FROM accepted) a
    JOIN (SELECT *, [{BAR_VALUE_COLUMNS}] AS numbers FROM bars) b USING (market, code, trade_date)
)
SELECT market, code, trade_date, count(*) AS n_lines, count(*) FILTER (differs) AS n_differing,
    stored_close, last(close_price ORDER BY received_at, line_id) AS latest_close,
    last(differs ORDER BY received_at, line_id) AS latest_differs
FROM compared GROUP BY ALL HAVING bool_or(differs)
"""

TRUE_DISTINCT_BARS = f"""
WITH dated AS (
    SELECT market, as_of, code, {parse_ymd_date_sql(strip_sql("date_text"))} AS trade_date
    FROM feed_rows WHERE adjusted = 0 AND trade_date IS NOT NULL
),
first_deliveries AS (SELECT market, min(as_of) AS as_of FROM dated GROUP BY market, code, trade_date)
SELECT market, as_of, count(*) AS n_rows, count(DISTINCT (code, trade_date)) AS distinct_bars,
    (SELECT count(*) FROM first_deliveries f WHERE f.market = d.market AND f.as_of <= d.as_of)
        AS distinct_bars_so_far
FROM dated d GROUP BY market, as_of
"""

FETCH_COMPLETENESS = """
WITH fetches AS (
    SELECT market, code, as_of, adjusted, count(DISTINCT page_no) AS n_pages,
        count(DISTINCT page_id) - count(DISTINCT page_no) AS n_retries,
        min(page_no) FILTER (next_flag IS DISTINCT FROM '2') AS final_page, list(page_no) AS present
    FROM bar_pages GROUP BY market, code, as_of, adjusted
)
SELECT * EXCLUDE (present, absent), coalesce(absent > final_page, false) AS is_complete,
    CASE WHEN NOT is_complete THEN absent END AS resume_page
FROM (
    SELECT *, list_min([n FOR n IN range(1, n_pages + 2) IF NOT list_contains(present, n)]) AS absent
    FROM fetches)
"""

MISFILED_PAGES = f"""
WITH {PAGE_LINES},
quotes AS (
    SELECT *, count(*) OVER (PARTITION BY page_id) AS n_compared FROM (
        SELECT DISTINCT page_id, market, code, trade_date, close_price, volume FROM typed
        WHERE adjusted = 0 AND bad_fields = '' AND close_price > 0 AND volume > 0)
),
matches AS (
    SELECT page_id, q.market, q.code, b.market AS owner_market, b.code AS owner_code, n_compared,
        count(*) AS n_matching, b.market = q.market AND b.code = q.code AS is_own
    FROM quotes q JOIN bars b USING (trade_date, close_price, volume) GROUP BY ALL
)
SELECT * EXCLUDE (is_own) FROM matches
QUALIFY NOT is_own AND 2 * n_matching >= n_compared AND row_number() OVER (
    PARTITION BY page_id ORDER BY n_matching DESC, is_own DESC, owner_market, owner_code) = 1
"""


def _parse_int_sql(expr: str) -> str:
    return f"if(regexp_full_match({strip_sql(expr)}, '[+-]?[0-9]+'), try_cast({strip_sql(expr)} AS INT), NULL)"


_HAS_INVALID_INTEGER = " OR ".join(
    f"{col} NOTNULL AND {_parse_int_sql(col)} ISNULL" for col in LINE_TEXT_COLUMNS
)

TABLE_RULES_CHECK = f"""
WITH names AS (
    SELECT *, CASE WHEN code ISNULL OR symbol_name ISNULL THEN 1
        WHEN length(code) > 6 OR length(symbol_name) > 40 THEN 2 END AS fault
    FROM code_names
),
lines AS (
    SELECT f.*, {_parse_int_sql("date_text")} AS day, CASE WHEN f.code ISNULL OR date_text ISNULL THEN 1
        WHEN length(f.code) > 6 THEN 2 WHEN {_HAS_INVALID_INTEGER} THEN 3 WHEN s.code ISNULL THEN 4 END AS fault
    FROM feed_rows f LEFT JOIN symbols s USING (market, code)
),
judged(table_name, fault) AS (
    SELECT 'code_names', coalesce(fault, if(row_number() OVER (PARTITION BY fault, code) > 1, 3, 9))
    FROM names
    UNION ALL
    SELECT 'feed_rows',
        coalesce(fault, if(row_number() OVER (PARTITION BY fault, market, code, adjusted, day) > 1, 5, 9))
    FROM lines
),
rules AS (
    SELECT table_name, generate_subscripts(kinds, 1) AS rule_no, unnest(kinds) AS kind FROM (VALUES
        ('code_names', ['required', 'length', 'unique']),
        ('feed_rows', ['required', 'length', 'integer', 'reference', 'unique'])) t(table_name, kinds)
)
SELECT table_name, rule_no, kind, count(*) FILTER (fault >= rule_no) AS n_checked,
    count(*) FILTER (fault = rule_no) AS n_failed, count(*) FILTER (fault > rule_no) AS n_passed
FROM rules LEFT JOIN judged USING (table_name) GROUP BY ALL
"""
