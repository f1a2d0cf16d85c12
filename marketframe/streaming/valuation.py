"""Mark each run's final portfolio to market as prices arrive. No further trades are made."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe import schemas
from marketframe.functions.exact import change_pct
from marketframe.operators.feed import filter_known_symbols
from marketframe.operators.prices import filter_positive_closes
from marketframe.operators.skew import last_per_key, salted_join
from marketframe.plans.backtest import Backtest
from marketframe.schemas import DATE, DOUBLE, INT, LONG, SYMBOL_KEY, struct_of
from marketframe.session import materialize
from marketframe.sources.store import Store
from marketframe.sources.tables import TableSpec, by_id_range
from marketframe.streaming.boards import get_latest_lines
from marketframe.streaming.runner import StaticSource, read_snapshot, start_stream

PORTFOLIO_CLOSES = TableSpec(
    "portfolio_closes",
    struct_of(schemas.SYMBOL, trade_date=DATE, close_price=LONG),
    SYMBOL_KEY,
    ["market"],
)
PORTFOLIO_VALUES = TableSpec(
    "portfolio_values",
    struct_of(
        struct_of(run_id=LONG, held_since=DATE, n_positions=INT, n_live=INT),
        struct_of(final_money=LONG, live_money=LONG, change_pct=DOUBLE),
    ),
    ["run_id"],
    periods=by_id_range("run_id"),
)


def get_final_positions(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Return each run's final holdings with the latest ``stored_price``, or one cash-only row if none."""
    holdings = (
        Backtest.of(runs, bars)
        .epochs.filter("sold_on IS NULL")
        .selectExpr(
            "run_id",
            "cash",
            "element_at(days, -1) AS held_since",
            "element_at(equities, -1) AS final_money",
            "inline_outer(holdings)",
        )
    )
    holdings = materialize(holdings.join(runs.select("run_id", "market"), "run_id"))
    latest_closes = last_per_key(
        filter_positive_closes(bars), SYMBOL_KEY, ["trade_date"], ["close_price"]
    )
    return salted_join(
        holdings, latest_closes, SYMBOL_KEY, ["run_id"], "left"
    ).selectExpr(
        *("run_id", "cash", "held_since", "final_money", *SYMBOL_KEY, "shares"),
        "greatest(trade_date, date_add(held_since, 1)) AS live_from",
        "if(trade_date > held_since, close_price, element_at(marks, -1)) AS stored_price",
    )


def portfolio_values(positions: DataFrame, live_closes: DataFrame) -> DataFrame:
    """Compute each run's portfolio value from the output of ``get_final_positions``.

    A live close is only used if it is dated after the run's last day and is no older than the stored close.
    """
    is_live = "trade_date >= live_from"
    position_value = f"coalesce(CAST(shares AS DECIMAL(19, 0)) * if({is_live}, close_price, stored_price), 0)"
    return (
        salted_join(positions, live_closes, SYMBOL_KEY, ["run_id"], "left")
        .groupBy("run_id", "held_since", "final_money", "cash")
        .agg(
            F.expr("int(count(shares)) AS n_positions"),
            F.expr(f"int(count_if({is_live})) AS n_live"),
            F.expr(
                f"try_add(cash, try_cast(try_sum({position_value}) AS BIGINT)) AS live_money"
            ),
        )
        .withColumn("change_pct", change_pct("live_money", "final_money"))
    )


def stream_portfolio_values(
    store: Store,
    feed_rows: DataFrame,
    symbols: StaticSource,
    positions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Write ``PORTFOLIO_VALUES`` for all ``positions``, then update the runs affected by each batch."""
    closes_table = store.table(PORTFOLIO_CLOSES)
    values_table = store.table(PORTFOLIO_VALUES)
    positions = materialize(positions)
    has_stale_runs = (
        not values_table.read().join(positions, "run_id", "left_anti").isEmpty()
    )
    (values_table.replace if has_stale_runs else values_table.upsert)(
        portfolio_values(positions, closes_table.read())
    )

    def revalue(updates: DataFrame) -> None:
        updates = filter_known_symbols(materialize(updates), read_snapshot(symbols))
        closes_table.upsert(updates)
        affected_runs = salted_join(positions, updates, SYMBOL_KEY, ["run_id"]).select(
            "run_id"
        )
        values_table.upsert(
            portfolio_values(
                positions.join(affected_runs, "run_id", "left_semi"),
                closes_table.read(),
            )
        )

    return start_stream(
        get_latest_lines(feed_rows), store, PORTFOLIO_VALUES.name, revalue, every
    )
