"""Live tables with one row per symbol: latest close and drawdown."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketframe import schemas
from marketframe.operators import feed, prices
from marketframe.operators.feed import LINE_ORDER
from marketframe.operators.pruning import build_symbol_filter
from marketframe.operators.skew import last_per_key
from marketframe.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    SYMBOL_KEY,
    TIMESTAMP,
    struct_of,
)
from marketframe.session import materialize
from marketframe.sources.store import BY_YEAR, Store
from marketframe.sources.tables import TableSpec
from marketframe.streaming.runner import StaticSource, read_snapshot, start_stream

LATEST_CLOSES = TableSpec(
    "latest_closes",
    struct_of(
        schemas.SYMBOL,
        symbol_name=STRING,
        trade_date=DATE,
        close_price=LONG,
        volume=LONG,
        received_at=TIMESTAMP,
    ),
    SYMBOL_KEY,
    ["market"],
)
FEED_CLOSES = TableSpec(
    "feed_closes",
    struct_of(
        schemas.SYMBOL,
        trade_date=DATE,
        received_at=TIMESTAMP,
        line_id=LONG,
        close_price=LONG,
    ),
    BAR_KEY,
    ["market"],
    periods=BY_YEAR,
)
SYMBOL_DRAWDOWNS = TableSpec(
    "symbol_drawdowns",
    struct_of(
        schemas.SYMBOL,
        last_date=DATE,
        last_close=LONG,
        peak_close=LONG,
        drawdown_pct=DOUBLE,
        mdd_pct=DOUBLE,
    ),
    SYMBOL_KEY,
    ["market"],
)


def _filter_priced_lines(feed_rows: DataFrame) -> DataFrame:
    return feed.usable_lines(feed_rows).filter("close_price > 0")


def get_latest_lines(feed_rows: DataFrame) -> DataFrame:
    """Return the latest version of each symbol's most recent bar with a positive close."""
    order_by = ["trade_date", *LINE_ORDER]
    return last_per_key(
        _filter_priced_lines(feed_rows), SYMBOL_KEY, order_by, ["close_price", "volume"]
    )


def stream_latest_closes(
    store: Store, feed_rows: DataFrame, symbols: StaticSource, every: str | None = None
) -> StreamingQuery:
    """Maintain ``LATEST_CLOSES``: the latest version of each symbol's most recent bar.

    The state is only one line per symbol, so this uses Spark's built-in streaming aggregation.
    """

    def upsert_batch(updates: DataFrame) -> None:
        # State is only committed if the batch is fully consumed, which a join does not guarantee.
        store.table(LATEST_CLOSES).upsert(
            materialize(updates).join(read_snapshot(symbols), SYMBOL_KEY)
        )

    return start_stream(
        get_latest_lines(feed_rows), store, LATEST_CLOSES.name, upsert_batch, every
    )


def update_drawdowns(
    store: Store, feed_rows: DataFrame, symbols: StaticSource, bars: StaticSource
) -> None:
    """Upsert a batch's closes and recompute the drawdowns of the affected symbols.

    A correction can lower a peak and a backfill can raise one, so a running maximum is not enough.
    """
    closes_table = store.table(FEED_CLOSES)
    latest_versions = last_per_key(
        _filter_priced_lines(feed_rows), BAR_KEY, LINE_ORDER, ["close_price"]
    )
    incoming = materialize(
        feed.filter_known_symbols(latest_versions, read_snapshot(symbols))
    )
    symbol_filter = build_symbol_filter(incoming)

    arrival_order = f"struct({', '.join(LINE_ORDER)})"
    existing = closes_table.read(symbol_filter).selectExpr(
        *BAR_KEY, f"{arrival_order} AS held"
    )
    updates = incoming.join(existing, BAR_KEY, "left").filter(
        f"held IS NULL OR {arrival_order} > held"
    )
    closes_table.merge(materialize(updates), "held IS NOT NULL")

    # Stored bars have no arrival time, so any feed line for the same date takes precedence.
    stored_bars = prices.filter_positive_closes(symbol_filter(read_snapshot(bars)))
    candidates = closes_table.read(symbol_filter).unionByName(
        stored_bars, allowMissingColumns=True
    )
    closes = last_per_key(
        candidates.repartition(*SYMBOL_KEY), BAR_KEY, LINE_ORDER, ["close_price"]
    )
    affected_symbols = incoming.select(*SYMBOL_KEY).distinct()
    store.table(SYMBOL_DRAWDOWNS).upsert(
        prices.compute_symbol_performance(closes).join(affected_symbols, SYMBOL_KEY)
    )


def stream_drawdowns(
    store: Store,
    feed_rows: DataFrame,
    symbols: StaticSource,
    bars: StaticSource,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``SYMBOL_DRAWDOWNS`` as new, corrected and backfilled closes arrive."""
    handle_batch = partial(update_drawdowns, store, symbols=symbols, bars=bars)
    return start_stream(
        feed_rows, store, SYMBOL_DRAWDOWNS.name, handle_batch, every, [FEED_CLOSES]
    )
