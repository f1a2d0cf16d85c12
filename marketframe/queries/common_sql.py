"""DuckDB SQL fragments shared by the ``*_sql`` modules.

They favor readability over performance: one row per universe member per day, and a recursive CTE
for portfolio value.
"""

BAR_VALUE_COLUMNS = "open_price, high_price, low_price, close_price, volume, turnover"
METRIC_COLUMNS = "final_money, total_return_pct, mdd_pct, best_day_pct, worst_day_pct"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def nearest(dividend: str, divisor: str) -> str:
    """Return SQL that rounds a quotient half-even to an integer. The divisor must be positive."""
    abs_dividend = f"abs(({dividend})::HUGEINT)"
    quotient = f"({abs_dividend} // ({divisor}))"
    remainder = f"({abs_dividend} % ({divisor}))"
    return f"(sign({dividend}) * ({quotient} + (2 * {remainder} + {quotient} % 2 > ({divisor}))::INT))"


def pct_change_sql(new: str, old: str) -> str:
    """Return SQL for the exact percent change, rounded half-even to two decimal places."""
    return f"({nearest(f'10000::HUGEINT * ({new} - {old})', old)}::DOUBLE / 100)"


def parse_ymd_date_sql(expr: str) -> str:
    """Return SQL that parses a YYYYMMDD string to a date, or null if it is invalid."""
    matches_format = (
        f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def _parse_bigint_sql(expr: str) -> str:
    stripped = strip_sql(expr)
    return f"CASE WHEN regexp_full_match({stripped}, '[+-]?[0-9]+') THEN try_cast({stripped} AS BIGINT) END"


def typed_lines_sql(source: str) -> str:
    """Return CTEs that parse (``typed``) and validate (``accepted``) the raw lines in ``source``."""
    return f"""
parsed AS (
    SELECT *,
        {parse_ymd_date_sql(strip_sql("date_text"))} AS trade_date,
        {_parse_bigint_sql("open_text")} AS open_price,
        {_parse_bigint_sql("high_text")} AS high_price,
        {_parse_bigint_sql("low_text")} AS low_price,
        {_parse_bigint_sql("close_text")} AS close_price,
        {_parse_bigint_sql("volume_text")} AS volume,
        {_parse_bigint_sql("turnover_text")} AS turnover
    FROM (SELECT DISTINCT * FROM {source})
),
typed AS (
    SELECT *, concat_ws(',',
        CASE WHEN trade_date IS NULL THEN 'date_text' END,
        CASE WHEN open_text IS NOT NULL AND open_price IS NULL THEN 'open_text' END,
        CASE WHEN high_text IS NOT NULL AND high_price IS NULL THEN 'high_text' END,
        CASE WHEN low_text IS NOT NULL AND low_price IS NULL THEN 'low_text' END,
        CASE WHEN close_text IS NOT NULL AND close_price IS NULL THEN 'close_text' END,
        CASE WHEN volume_text IS NOT NULL AND volume IS NULL THEN 'volume_text' END,
        CASE WHEN turnover_text IS NOT NULL AND turnover IS NULL THEN 'turnover_text' END
    ) AS bad_fields
    FROM parsed
),
readable AS (SELECT * FROM typed WHERE bad_fields = '' AND trade_date <= as_of),
accepted AS (SELECT * FROM readable SEMI JOIN symbols USING (market, code) WHERE adjusted = 0)"""


FEED_LINES = typed_lines_sql("feed_rows")

ADDED_BARS = f"""{FEED_LINES},
added AS (
    SELECT market, code, trade_date, {BAR_VALUE_COLUMNS}
    FROM accepted ANTI JOIN bars USING (market, code, trade_date)
    QUALIFY row_number() OVER (PARTITION BY market, code, trade_date ORDER BY received_at, line_id) = 1
)"""

PAGE_LINES = f"""
slots AS (
    SELECT * EXCLUDE (page_lines), unnest(page_lines) AS line,
        generate_subscripts(page_lines, 1) - 1 AS line_no
    FROM (SELECT DISTINCT * FROM bar_pages)
),
page_lines AS (
    SELECT * EXCLUDE (line), line.*
    FROM slots
    QUALIFY NOT bool_or(coalesce({strip_sql("line.date_text")}, '') = '')
        OVER (PARTITION BY page_id ORDER BY line_no)
),{typed_lines_sql("page_lines")}"""

LISTINGS = """
tokens AS (
    SELECT DISTINCT * FROM (
        SELECT list_id, market_id, received_at, unnest(string_split(codes, ';')) AS code,
            CASE market_id WHEN '0' THEN 'kospi' WHEN '10' THEN 'kosdaq' END AS market
        FROM code_lists
    ) WHERE code <> ''
),
listed AS (
    SELECT DISTINCT market, code, symbol_name
    FROM tokens LEFT JOIN code_names USING (code) WHERE market IS NOT NULL
),
fit AS (SELECT * FROM listed WHERE length(code) <= 6 AND length(symbol_name) <= 40),
new_symbols AS (SELECT * FROM fit ANTI JOIN symbols USING (market, code))"""

ADJUSTED_BARS = f"""{FEED_LINES},
newest_fetch AS (
    SELECT * FROM readable WHERE adjusted = 1 AND close_price > 0
    QUALIFY as_of = max(as_of) OVER (PARTITION BY market, code)
),
anchors AS (
    SELECT market, code, trade_date AS anchor_date, n.close_price AS rescaled, b.close_price AS stored
    FROM newest_fetch n JOIN bars b USING (market, code, trade_date) WHERE b.close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY market, code, trade_date ORDER BY received_at DESC, line_id DESC) = 1
),
adjusted_bars AS (
    SELECT b.market, b.code, trade_date, close_price, anchor_date,
        CASE WHEN close_price > 0
            THEN coalesce(close_price::HUGEINT * rescaled // stored, close_price)::BIGINT
        END AS adjusted_close
    FROM bars b ASOF LEFT JOIN anchors a
        ON a.market = b.market AND a.code = b.code AND b.trade_date <= a.anchor_date
)"""


def date_ranges_sql(source: str) -> str:
    """Return the ``ranged`` CTE: deduplicated requests with their parsed start and end dates."""

    def parse_date_sql(part_index: int) -> str:
        date_pattern = "[0-9]{2}/[0-9]{2}/[0-9]{4}"
        return f"""CASE WHEN regexp_full_match(compact, '{date_pattern}-{date_pattern}') AND compact NOT LIKE '%/0000%'
            THEN try_strptime(split_part(compact, '-', {part_index}), '%m/%d/%Y')::DATE END"""

    return f"""
ranged AS (
    SELECT *, {parse_date_sql(1)} AS start_date, {parse_date_sql(2)} AS end_date
    FROM (SELECT DISTINCT *, replace(startenddate, ' ', '') AS compact FROM {source})
)"""


def _parse_count_sql(expr: str, sql_type: str) -> str:
    stripped = strip_sql(expr)
    value = f"nullif(try_cast({stripped} AS {sql_type}), 0)"
    return f"CASE WHEN regexp_full_match({stripped}, '[+]?[0-9]+') THEN {value} END"


REQUESTS = f"""{date_ranges_sql("raw_requests")},
form_values AS (
    SELECT request_id AS run_id, requested_at, coalesce(market, 'kospi') AS market,
        start_date, end_date,
        {_parse_count_sql("replace(initial_money, ',', '')", "BIGINT")} AS initial_money,
        {_parse_count_sql("number_keep", "INT")} AS top_k,
        {_parse_count_sql("timing_period", "INT")} AS timing_period,
        string_split(consider_item__list, ',') AS codes
    FROM ranged
),
requests AS (
    SELECT *, CASE
        WHEN NOT coalesce(start_date <= end_date, false) THEN 'bad_range'
        WHEN initial_money IS NULL THEN 'bad_money'
        WHEN top_k IS NULL THEN 'bad_top_k'
        WHEN timing_period IS NULL THEN 'bad_period'
        WHEN codes IS NULL THEN 'bad_codes' END AS reason
    FROM form_values
),
requested_runs AS (SELECT * FROM requests WHERE reason IS NULL)"""


def backtest_sql(
    runs: str = "runs",
    bars: str = "bars",
    any_member: bool = False,
    fill_delay: int = 0,
    charge_bps: int = 0,
    scored_signals: str = "SELECT *, momentum_pct AS score FROM signals",
) -> str:
    """Return a ``WITH`` clause with a CTE for each backtest stage, from ``entries`` to ``figures``."""
    shares = "coalesce(wealth // (top_k * price), 0)"
    sell_fee = f"coalesce({shares} * exit_price * {charge_bps} // 10000, 0)"
    return f"""
WITH RECURSIVE
valid AS (SELECT * FROM {runs} WHERE least(initial_money, top_k, timing_period) >= 1),
entries AS (
    SELECT run_id, market, start_date, end_date, unnest(codes) AS code,
        generate_subscripts(codes, 1) - 1 AS pos
    FROM valid
),
prices AS (
    SELECT run_id, pos, code, trade_date, close_price
    FROM entries JOIN {bars} USING (market, code) WHERE trade_date BETWEEN start_date AND end_date
),
members AS (
    SELECT run_id, pos, code, pos = min(pos) OVER (PARTITION BY run_id) AS is_lead,
        row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, pos) = 1 AS is_source
    FROM prices GROUP BY run_id, pos, code
),
calendar AS (
    SELECT run_id, trade_date, row_number() OVER (PARTITION BY run_id ORDER BY trade_date) - 1 AS day_idx,
        code AS source_code, day_idx % timing_period = 0 AS is_sample
    FROM prices JOIN members USING (run_id, pos, code) JOIN valid USING (run_id) WHERE is_source
),
panel AS (
    SELECT run_id, pos, code, is_lead, trade_date, day_idx, is_sample, close_price,
        last_value(close_price IGNORE NULLS) OVER (PARTITION BY run_id, pos ORDER BY day_idx) AS mark
    FROM members JOIN calendar USING (run_id)
    LEFT JOIN (SELECT * FROM prices WHERE close_price > 0) USING (run_id, pos, code, trade_date)
),
samples AS (
    SELECT *, {pct_change_sql("close_price", "base_price")} AS momentum_pct FROM (
        SELECT *, lag(close_price) OVER (PARTITION BY run_id, pos ORDER BY day_idx) AS base_price
        FROM panel WHERE is_sample AND close_price IS NOT NULL)
),
signals AS (SELECT * FROM samples WHERE base_price IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (same_day ORDER BY score DESC, pos) AS pick_rank,
        count(*) OVER same_day AS n_candidates
    FROM ({scored_signals}) WINDOW same_day AS (PARTITION BY run_id, day_idx)
    QUALIFY bool_or(is_lead OR {any_member}) OVER same_day
),
picks AS (SELECT ranked.*, top_k FROM ranked JOIN valid USING (run_id) WHERE pick_rank <= top_k),
rebalances AS (
    SELECT run_id, day_idx, trade_date, row_number() OVER in_order AS epoch,
        lead(trade_date) OVER in_order AS sold_on
    FROM (SELECT DISTINCT run_id, day_idx + {fill_delay} AS day_idx FROM picks)
    JOIN calendar USING (run_id, day_idx)
    WINDOW in_order AS (PARTITION BY run_id ORDER BY day_idx)
),
orders AS (
    SELECT r.*, p.pos, p.code, pick_rank, top_k::HUGEINT AS top_k, bought.close_price AS price,
        sold.mark AS exit_price
    FROM picks p
    JOIN rebalances r ON r.run_id = p.run_id AND r.day_idx = p.day_idx + {fill_delay}
    JOIN panel bought ON bought.run_id = p.run_id AND bought.pos = p.pos AND bought.day_idx = r.day_idx
    LEFT JOIN panel sold ON sold.run_id = p.run_id AND sold.pos = p.pos AND sold.trade_date = sold_on
),
wealths(run_id, epoch, wealth) AS (
    SELECT run_id, 1, initial_money::HUGEINT FROM valid
    UNION ALL
    SELECT run_id, epoch + 1, wealth + sum({shares} * coalesce(exit_price - price, 0) - {sell_fee})
    FROM wealths JOIN orders USING (run_id, epoch) GROUP BY run_id, epoch, wealth
),
sized AS (
    SELECT *, {shares}::BIGINT AS shares, {sell_fee} AS charge FROM orders JOIN wealths USING (run_id, epoch)
),
purchases AS (SELECT * FROM sized WHERE shares > 0),
balances AS (
    SELECT run_id, epoch, trade_date, wealth::BIGINT AS wealth,
        count(*) FILTER (shares > 0) AS n_positions,
        coalesce(sum(shares * price), 0)::BIGINT AS invested, (wealth - invested)::BIGINT AS cash
    FROM sized GROUP BY run_id, epoch, trade_date, wealth
),
schedule AS (
    SELECT run_id, trade_date, r.epoch IS NOT NULL AS is_rebalance,
        count(r.epoch) OVER (PARTITION BY run_id ORDER BY trade_date) AS epoch
    FROM calendar LEFT JOIN rebalances r USING (run_id, trade_date)
),
positions AS (
    SELECT run_id, s.trade_date, pos, p.code, p.trade_date AS bought_on, shares, mark,
        shares * mark AS market_value
    FROM schedule s JOIN panel USING (run_id, trade_date) JOIN purchases p USING (run_id, epoch, pos)
),
valued AS (
    SELECT run_id, s.trade_date, epoch, initial_money, coalesce(b.cash, initial_money) AS cash,
        coalesce(n_positions, 0) AS n_positions,
        (coalesce(b.cash, initial_money) + coalesce(held, 0))::BIGINT AS equity
    FROM schedule s JOIN valid USING (run_id)
    LEFT JOIN (SELECT run_id, trade_date, sum(market_value) AS held FROM positions GROUP BY ALL)
        USING (run_id, trade_date)
    LEFT JOIN balances b USING (run_id, epoch)
),
curve AS (
    SELECT *, if(n_positions > 0, {pct_change_sql("equity", "previous")}, 0) AS daily_return_pct,
        {pct_change_sql("equity", "peak")} AS drawdown_pct
    FROM (
        SELECT *, lag(equity) OVER in_order AS previous, max(equity) OVER in_order AS peak
        FROM valued WINDOW in_order AS (PARTITION BY run_id ORDER BY trade_date))
),
figures AS (
    SELECT *, {pct_change_sql("final_money", "initial_money")} AS total_return_pct FROM (
        SELECT run_id, initial_money, arg_max(equity, trade_date) AS final_money,
            min(drawdown_pct) AS mdd_pct, max(daily_return_pct) AS best_day_pct,
            min(daily_return_pct) AS worst_day_pct
        FROM curve GROUP BY ALL)
)
"""
