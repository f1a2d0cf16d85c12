"""DuckDB SQL reference queries for web requests and the contents of their response documents."""

from marketframe.queries.common_sql import (
    METRIC_COLUMNS,
    REQUESTS,
    backtest_sql,
    date_ranges_sql,
)

REQUESTS_NORMALIZE = f"""
WITH {REQUESTS}
SELECT run_id AS request_id, r.reason, a.market, a.start_date, a.end_date, a.initial_money, a.top_k,
    a.timing_period, len(a.codes) AS n_codes
FROM requests r LEFT JOIN requested_runs a USING (run_id)
"""

PRICE_SERIES = f"""
WITH {date_ranges_sql("series_requests")}
SELECT request_id, trade_date, code,
    row_number() OVER (PARTITION BY request_id ORDER BY trade_date) AS point_no, close_price
FROM ranged JOIN bars USING (code)
WHERE market = 'kospi' AND trade_date BETWEEN start_date AND end_date
"""

SERIES_CONTENTS = f"""
WITH {date_ranges_sql("series_requests")},
series AS (
    SELECT request_id, list(trade_date ORDER BY point_no) AS dates,
        list(close_price ORDER BY point_no) AS closes
    FROM ({PRICE_SERIES}) GROUP BY request_id
)
SELECT request_id, headername, start_date IS NULL OR end_date IS NULL OR code IS NULL AS is_rejected,
    coalesce(dates, []) AS dates, coalesce(closes, []) AS closes
FROM ranged LEFT JOIN series USING (request_id)
"""

BACKTEST_CONTENTS = f"""
WITH {REQUESTS},
results AS (
    {backtest_sql("requested_runs")}
    SELECT * FROM figures JOIN (
        SELECT run_id, list(trade_date ORDER BY trade_date) AS dates,
            list(equity ORDER BY trade_date) AS equities
        FROM curve GROUP BY run_id) USING (run_id)
)
SELECT run_id AS request_id, reason, results.initial_money, {METRIC_COLUMNS}, dates, equities
FROM requests LEFT JOIN results USING (run_id)
"""

TRUE_MENTIONS = """
WITH mentions AS (
    SELECT 'chart' AS form, request_id, code FROM series_requests
    UNION
    SELECT 'backtest', request_id, unnest(string_split(consider_item__list, ',')) FROM raw_requests
)
SELECT code, count(*) AS n_mentions FROM mentions WHERE code <> '' GROUP BY code
"""

_NORMALIZED_CODE = (
    r"ltrim(regexp_replace(code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '0')"
)

REQUESTED_CODES_LOOKUP = f"""
WITH mentions AS (
    SELECT 'kospi' AS market, code FROM (SELECT DISTINCT * FROM series_requests)
    UNION ALL
    SELECT coalesce(market, 'kospi'), unnest(list_distinct(string_split(consider_item__list, ',')))
    FROM (SELECT DISTINCT * FROM raw_requests)
    UNION ALL
    SELECT market, unnest(list_distinct(codes)) FROM (SELECT DISTINCT * FROM runs)
),
asked AS (SELECT market, code, {_NORMALIZED_CODE} AS stem, count(*) AS n FROM mentions WHERE code != '' GROUP BY ALL),
master AS (SELECT market, code, {_NORMALIZED_CODE} AS stem FROM symbols)
SELECT asked.market, asked.code, n AS n_mentions, count(exact.code) AS n_matches,
    count(alike.code) AS n_candidates,
    first(alike.market ORDER BY alike.market != asked.market, alike.market) AS suggested_market,
    first(alike.code ORDER BY alike.market != asked.market, alike.market, alike.code) AS suggested_code
FROM asked
LEFT JOIN master exact ON exact.market = asked.market AND exact.code = asked.code
LEFT JOIN master alike ON exact.code IS NULL AND alike.stem = asked.stem AND alike.stem != ''
GROUP BY asked.market, asked.code, n
"""
