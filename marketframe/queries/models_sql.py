"""DuckDB SQL reference queries for the model outputs that do not depend on fitting."""

from marketframe.queries.common_sql import backtest_sql
from marketframe.queries.market_sql import MONTHLY_CLOSES, DAILY_RETURNS

DIRECTION_LABELS = f"""
WITH {MONTHLY_CLOSES}
SELECT market, code, month_start, signal_pct,
    (next_pct > median(next_pct) OVER (PARTITION BY market, month_start))::INT AS label
FROM month_returns WHERE month_start >= DATE '2023-01-01'
"""

RISK_FEATURES = f"""
WITH {DAILY_RETURNS}
SELECT market, code, 100 * avg(abs(daily_return)) AS mean_move_pct,
    100 * min(close_price / peak - 1) AS mdd_pct
FROM moves GROUP BY ALL HAVING count(previous) >= 60
"""

PANEL_RETURNS = f"""{backtest_sql()}
SELECT run_id, code, list(daily_return ORDER BY day_idx) AS returns FROM (
    SELECT DISTINCT run_id, code, day_idx,
        coalesce(mark / lag(mark) OVER (PARTITION BY run_id, pos ORDER BY day_idx) - 1, 0) AS daily_return
    FROM panel)
WHERE day_idx > 0 GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT daily_return) > 1
"""
