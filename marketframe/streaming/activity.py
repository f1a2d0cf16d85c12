"""Feed monitoring: hourly volume and quality metrics, and fetch sessions per symbol.

Duplicate lines count once no matter how late they arrive, so each job logs the ids it has seen. The
log stores one bit per line, in a bigint bitmap per response and block of 64 ids. This lets adjacent
ids be aggregated before the shuffle, and since setting a bit is idempotent, duplicate lines and
replayed batches are never double-counted. Duplicates keep their original arrival time and the log is
partitioned by arrival date, so a batch only reads the partitions it affects.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe import schemas
from marketframe.operators.feed import type_lines
from marketframe.operators.prices import BY_SYMBOL
from marketframe.operators.pruning import build_key_filter, build_symbol_filter
from marketframe.schemas import DATE, LONG, STRING, SYMBOL_KEY, TIMESTAMP, struct_of
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store
from marketframe.sources.tables import Table, TableSpec, by_month
from marketframe.streaming.runner import start_stream

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
SESSION_GAP_SECONDS = 1_800

_BLOCK_SCHEMA = struct_of(
    schemas.SYMBOL,
    received_day=DATE,
    period_start=TIMESTAMP,
    received_at=TIMESTAMP,
    block_no=LONG,
)
_SESSION_SCHEMA = struct_of(
    session_start=TIMESTAMP, session_end=TIMESTAMP, n_replies=LONG, n_lines=LONG
)

HEALTH_LOG = TableSpec(
    "feed_health_log",
    struct_of(_BLOCK_SCHEMA, seen=LONG, malformed=LONG, future=LONG),
    partition_by=["received_day"],
)
FEED_HEALTH = TableSpec(
    "feed_health",
    struct_of(
        market=STRING,
        hour_start=TIMESTAMP,
        n_lines=LONG,
        n_codes=LONG,
        n_malformed=LONG,
        n_future=LONG,
    ),
    ["market", "hour_start"],
    periods=by_month("hour_start"),
)
FETCH_LOG = TableSpec(
    "fetch_log", struct_of(_BLOCK_SCHEMA, seen=LONG), partition_by=["received_day"]
)
FETCH_SLOTS = TableSpec(
    "fetch_slots",
    struct_of(schemas.SYMBOL, _SESSION_SCHEMA, period_start=TIMESTAMP),
    [*SYMBOL_KEY, "period_start"],
    periods=by_month("period_start"),
)
# Keyed by symbol: an upsert replaces all its sessions, since a late line can merge two of them.
FETCH_SESSIONS = TableSpec(
    "fetch_sessions",
    struct_of(schemas.SYMBOL, _SESSION_SCHEMA),
    SYMBOL_KEY,
    periods={"shard": "pmod(hash(code), 8)"},
)


def _build_line_bitmaps(
    lines: DataFrame, period_seconds: int, **conditions: str
) -> DataFrame:
    """Build log rows for ``lines``, with a bitmap of the matching ids for each named condition."""
    # Epoch arithmetic gives UTC days and periods regardless of the session time zone.
    epoch_day = f"int(floor(unix_seconds(received_at) / {DAY_SECONDS}))"
    period_index = f"floor(unix_seconds(received_at) / {period_seconds})"
    bitmask = "shiftleft(1L, int(line_id & 63))"
    return lines.selectExpr(
        *SYMBOL_KEY,
        f"date_from_unix_date({epoch_day}) AS received_day",
        f"timestamp_seconds({period_index} * {period_seconds}) AS period_start",
        "received_at",
        "shiftright(line_id, 6) AS block_no",
        *(
            f"if({condition}, {bitmask}, 0L) AS {name}"
            for name, condition in conditions.items()
        ),
    )


def _merge_bitmaps(blocks: DataFrame) -> DataFrame:
    bitmap_columns = [
        name for name in blocks.columns if name not in _BLOCK_SCHEMA.names
    ]
    return blocks.groupBy(*_BLOCK_SCHEMA.names).agg(
        *(F.bit_or(name).alias(name) for name in bitmap_columns)
    )


def _log_and_recount(
    log_table: Table,
    blocks: DataFrame,
    group_keys: Sequence[str],
    recount: Callable[[DataFrame], None],
) -> None:
    """Append a batch to the log and call ``recount`` with all old and new blocks of the affected groups.

    A group must not span more than one day.
    """
    batch = materialize(_merge_bitmaps(blocks))
    days = batch.agg(F.collect_set("received_day")).first()[0]
    existing = build_key_filter(batch, group_keys)(
        log_table.read().filter(F.col("received_day").isin(days))
    )
    # Range partitioning spreads a busy day across tasks without every task writing a file per day.
    repartitioned = batch.repartitionByRange("received_day", "block_no")
    run_concurrently(
        log_table.spark,
        lambda: log_table.append(repartitioned),
        lambda: recount(_merge_bitmaps(batch.unionByName(existing))),
    )


def update_feed_health(store: Store, feed_rows: DataFrame) -> None:
    """Recompute the health metrics for the hours in which the batch's lines were received."""

    def recount(blocks: DataFrame) -> None:
        hourly_counts = blocks.groupBy(
            "market", F.col("period_start").alias("hour_start")
        ).agg(
            F.expr("sum(bit_count(seen)) AS n_lines"),
            F.expr("count(DISTINCT code) AS n_codes"),
            F.expr("sum(bit_count(malformed)) AS n_malformed"),
            F.expr("sum(bit_count(future)) AS n_future"),
        )
        store.table(FEED_HEALTH).upsert(hourly_counts)

    bitmaps = _build_line_bitmaps(
        type_lines(feed_rows),
        HOUR_SECONDS,
        seen="true",
        malformed="bad_fields != ''",
        future="reason = 'after_as_of'",
    )
    _log_and_recount(
        store.table(HEALTH_LOG), bitmaps, ["market", "period_start"], recount
    )


def _sessionize(slots: DataFrame) -> DataFrame:
    """Merge each symbol's time slots into sessions, splitting on gaps over ``SESSION_GAP_SECONDS``."""
    window = f"({BY_SYMBOL} ORDER BY period_start)"
    gap_micros = (
        f"unix_micros(session_start) - unix_micros(lag(session_end) OVER {window})"
    )
    return (
        slots.selectExpr(
            "*", f"{gap_micros} > {SESSION_GAP_SECONDS * 10**6} AS follows_pause"
        )
        .selectExpr("*", f"count_if(follows_pause) OVER {window} AS session_no")
        .groupBy(*SYMBOL_KEY, "session_no")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(n_replies) AS n_replies"),
            F.expr("sum(n_lines) AS n_lines"),
        )
    )


def update_fetch_sessions(store: Store, feed_rows: DataFrame) -> None:
    """Rebuild the sessions of the symbols in a batch.

    Lines are pre-aggregated into time slots as long as the session gap. A slot therefore never spans
    two sessions, and even the most frequently polled symbol has only a few slots per day to sort.
    """
    slots_table = store.table(FETCH_SLOTS)

    def recount(blocks: DataFrame) -> None:
        slot_stats = blocks.groupBy(*FETCH_SLOTS.key).agg(
            F.expr("min(received_at) AS session_start"),
            F.expr("max(received_at) AS session_end"),
            F.expr("count(DISTINCT received_at) AS n_replies"),
            F.expr("sum(bit_count(seen)) AS n_lines"),
        )
        slot_stats = materialize(slot_stats)
        slots_table.upsert(slot_stats)
        store.table(FETCH_SESSIONS).upsert(
            _sessionize(slots_table.read(build_symbol_filter(slot_stats)))
        )

    bitmaps = _build_line_bitmaps(feed_rows, SESSION_GAP_SECONDS, seen="true")
    _log_and_recount(store.table(FETCH_LOG), bitmaps, FETCH_SLOTS.key, recount)


def stream_feed_health(
    store: Store, feed_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FEED_HEALTH``: counts of lines, codes and invalid lines per market and UTC hour."""
    handle_batch = partial(update_feed_health, store)
    return start_stream(
        feed_rows, store, FEED_HEALTH.name, handle_batch, every, [HEALTH_LOG]
    )


def stream_fetch_sessions(
    store: Store, feed_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``FETCH_SESSIONS``: each symbol's responses grouped into sessions."""
    handle_batch = partial(update_fetch_sessions, store)
    return start_stream(
        feed_rows, store, FETCH_SESSIONS.name, handle_batch, every, [FETCH_LOG]
    )
