"""Streaming ingestion of code lists and feed pages into the store.

Deduplication keeps the earliest received record, even if its file lands last. Each job therefore
records the origin of the rows it inserts. Origins are written before the rows themselves, so a
replayed batch can always distinguish its own inserts from pre-existing rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketframe import schemas
from marketframe.operators import feed, listings
from marketframe.operators.pages import PAGE_LINE_ORDER, page_lines
from marketframe.operators.pruning import build_bar_filter
from marketframe.operators.rules import Rule
from marketframe.operators.skew import first_per_key
from marketframe.plans import intake, loads
from marketframe.schemas import (
    BAR_KEY,
    DATE,
    INT,
    LONG,
    SYMBOL_KEY,
    TIMESTAMP,
    struct_of,
)
from marketframe.session import materialize
from marketframe.sources.store import BARS, BY_YEAR, SYMBOLS, Store
from marketframe.sources.tables import TableSpec
from marketframe.streaming.runner import start_stream

SYMBOL_ORIGINS = TableSpec(
    "symbol_origins",
    struct_of(schemas.SYMBOL, first_seen=TIMESTAMP, list_id=LONG),
    SYMBOL_KEY,
    ["market"],
)
BAR_ORIGINS = TableSpec(
    "bar_origins",
    struct_of(
        schemas.SYMBOL,
        trade_date=DATE,
        received_at=TIMESTAMP,
        page_id=LONG,
        line_no=INT,
    ),
    BAR_KEY,
    ["market"],
    periods=BY_YEAR,
)
_BAR_TABLES = [BARS, BAR_ORIGINS, loads.REJECTED_PAGE_LINES]


def ingest_code_lists(
    store: Store, code_lists: DataFrame, code_names: DataFrame
) -> None:
    """Load a batch of code lists into the symbol master, recording each new symbol's earliest list."""
    origins_table = store.table(SYMBOL_ORIGINS)
    master = store.symbols.read()
    existing_origins = origins_table.read()
    listed_codes = listings.explode_code_lists(code_lists).filter("market IS NOT NULL")
    first_occurrences = first_per_key(
        listed_codes.withColumnRenamed("received_at", "first_seen"),
        SYMBOL_KEY,
        ["first_seen", "list_id"],
    )
    externally_loaded = master.join(existing_origins, SYMBOL_KEY, "left_anti")
    arrival_order = "struct(first_seen, list_id)"
    candidates = materialize(
        listings.find_new_symbol_candidates(
            first_occurrences, code_names, externally_loaded
        ).join(
            existing_origins.selectExpr(*SYMBOL_KEY, f"{arrival_order} AS origin"),
            SYMBOL_KEY,
            "left",
        )
    )
    origins_table.upsert(
        candidates.filter(
            f"reason IS NULL AND (origin IS NULL OR {arrival_order} < origin)"
        )
    )
    loads.add_symbols(store, candidates.join(master, SYMBOL_KEY, "left_anti"))


def ingest_pages(
    store: Store, bar_pages: DataFrame, rules: Sequence[Rule] = ()
) -> None:
    """Load a batch of pages into the bar table and extend the recorded date coverage."""
    batch = feed.validate_and_deduplicate_lines(
        page_lines(bar_pages), store.symbols.read(), PAGE_LINE_ORDER, rules=rules
    )
    with loads.covering(store, batch.versions):
        loads.store_delivery(
            store,
            batch,
            loads.REJECTED_PAGE_LINES,
            partial(_upsert_earliest_bars, store),
        )


def _upsert_earliest_bars(store: Store, arrivals: DataFrame) -> None:
    origins_table = store.table(BAR_ORIGINS)
    bar_filter = build_bar_filter(arrivals)
    arrival_order = f"struct({', '.join(PAGE_LINE_ORDER)})"
    existing_bars = store.bars.read(bar_filter).selectExpr(
        *BAR_KEY, "true AS is_stored"
    )
    existing_origins = origins_table.read(bar_filter).selectExpr(
        *BAR_KEY, f"{arrival_order} AS origin"
    )
    updates = materialize(
        feed.join_stored_bars(arrivals, existing_bars, "left")
        .join(existing_origins, BAR_KEY, "left")
        .filter(f"is_stored IS NULL OR {arrival_order} <= origin")
    )
    origins_table.merge(updates, "origin IS NOT NULL")
    store.bars.merge(updates, "is_stored IS NOT NULL")


def stream_symbols(
    store: Store, code_lists: DataFrame, code_names: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add newly listed symbols from the ``code_lists`` stream to the symbol master."""
    handle_batch = partial(ingest_code_lists, store, code_names=code_names)
    return start_stream(
        code_lists,
        store,
        "symbols",
        handle_batch,
        every,
        [SYMBOLS, loads.REJECTED_CODES],
    )


def stream_bars(
    store: Store,
    bar_pages: DataFrame,
    every: str | None = None,
    rules: Sequence[Rule] = (),
) -> StreamingQuery:
    """Ingest bars from the ``bar_pages`` stream and update the recorded date coverage.

    ``rules`` are extra line validation rules, as in the batch loads. ``unique`` rules are not supported.
    """
    _reject_unique_rules(rules)
    handle_batch = partial(ingest_pages, store, rules=rules)
    return start_stream(bar_pages, store, "bars", handle_batch, every, _BAR_TABLES)


def stream_json_pages(
    store: Store, lines: DataFrame, every: str | None = None, rules: Sequence[Rule] = ()
) -> StreamingQuery:
    """Like ``stream_bars``, but for a stream of JSON ``lines``, parsed first by ``take_in_pages``."""
    _reject_unique_rules(rules)

    def handle_batch(batch: DataFrame) -> None:
        ingest_pages(store, intake.take_in_pages(store, batch), rules)

    tables_to_compact = [*_BAR_TABLES, intake.PAGES, intake.REJECTED_PAGES]
    return start_stream(
        lines, store, "json_pages", handle_batch, every, tables_to_compact
    )


def _reject_unique_rules(rules: Sequence[Rule]) -> None:
    if any(rule.kind == "unique" for rule in rules):
        raise ValueError(
            "a stream takes no unique rule, as its outcome would depend on where batches end"
        )


def read_streamed_symbols(store: Store) -> DataFrame:
    """Return the symbols added by ``stream_symbols``, with the list each first appeared in."""
    names = store.symbols.read().select(*SYMBOL_KEY, "symbol_name")
    return names.join(store.table(SYMBOL_ORIGINS).read(), SYMBOL_KEY)


def read_streamed_bars(store: Store) -> DataFrame:
    """Return the bars added by ``stream_bars``, with the id of each bar's source page."""
    origins = store.table(BAR_ORIGINS).read().select(*BAR_KEY, "page_id")
    return store.bars.read().join(origins, BAR_KEY)
