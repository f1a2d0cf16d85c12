"""Jobs that load and maintain the store's tables.

Jobs are idempotent: rerunning after an interruption at any point produces the same tables. Invalid
records go to a quarantine table with a rejection reason and never affect other rows. A ``load_id``
tags the symbols and bars that a job writes; see ``Table.read_load``.

A price load parses the feed once, prunes stored bars to the years in the batch, and never shuffles
them. Only corrections rewrite stored bars, and only for the affected markets and years.
Pass ``rules`` to add line validation rules to a load; see ``feed.validate_and_deduplicate_lines``.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe import schemas
from marketframe.operators import catalog, feed, legacy, listings, pages, prices
from marketframe.operators.pages import PAGE_LINE_KEY, PAGE_LINE_ORDER
from marketframe.operators.pruning import build_bar_filter, build_symbol_filter
from marketframe.operators.rules import Rule
from marketframe.schemas import (
    BOOLEAN,
    INT,
    LONG,
    STRING,
    SYMBOL_KEY,
    TIMESTAMP,
    struct_of,
)
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store, validate_name, new_load_id
from marketframe.sources.tables import TableSpec, by_month

REJECTED_CODES = TableSpec(
    "rejected_codes",
    struct_of(schemas.SYMBOL, symbol_name=STRING, reason=STRING),
    SYMBOL_KEY,
    ["market"],
)
REJECTED_LINES = TableSpec(
    "rejected_lines",
    struct_of(schemas.FEED_ROWS, reason=STRING),
    ["line_id"],
    periods=by_month("received_at"),
)
REJECTED_PAGE_LINES = TableSpec(
    "rejected_page_lines",
    struct_of(
        schemas.FETCH,
        schemas.LINE,
        page_id=LONG,
        line_no=INT,
        received_at=TIMESTAMP,
        reason=STRING,
    ),
    PAGE_LINE_KEY,
    periods=by_month("received_at"),
)
REJECTED_LEGACY_PRICES = TableSpec(
    "rejected_legacy_prices",
    struct_of(schemas.BARS, date_ymd=LONG, reason=STRING),
    [*SYMBOL_KEY, "date_ymd"],
    ["reason"],
)
ORPHAN_LINES = TableSpec("orphan_lines", schemas.FEED_ROWS, ["line_id"])

# Metadata key for the bar table version that the symbol master's coverage dates reflect.
_COVERAGE_VERSION_KEY = "covered_bars"


@contextmanager
def resumable_load(store: Store, job: str, load_id: str | None = None) -> Iterator[str]:
    """Yield ``load_id``, falling back to the ID of the job's unfinished load, then to a new ID.

    A new ID is persisted in the store before the block starts and cleared once it succeeds.
    """
    if load_id:
        yield load_id
        return
    state_key = f"open_loads/{job}"
    load_id = store.folder.note(state_key)
    if not load_id:
        load_id = new_load_id()
        store.folder.write_note(state_key, load_id)
    yield load_id
    store.folder.write_note(state_key, "")


def worklist_table(night: str) -> TableSpec:
    """Return the table spec for a nightly worklist. New symbols are pending, so all are included."""
    schema = struct_of(schemas.SYMBOL, place=INT, is_pending=BOOLEAN, is_new=BOOLEAN)
    return TableSpec(
        f"worklists/{validate_name(night)}", schema, SYMBOL_KEY, ["market"]
    )


def add_symbols(
    store: Store, candidates: DataFrame, load_id: str | None = None
) -> None:
    """Append valid ``find_new_symbol_candidates`` rows to the symbol master and quarantine the rest."""
    run_concurrently(
        store.spark,
        lambda: store.table(REJECTED_CODES).insert_new(
            candidates.filter("reason IS NOT NULL")
        ),
        lambda: store.symbols.append(candidates.filter("reason IS NULL"), load_id),
    )


def load_symbols(
    store: Store,
    code_lists: DataFrame,
    code_names: DataFrame,
    load_id: str | None = None,
) -> None:
    """Add newly listed symbols to the symbol master. Existing symbols are never updated."""
    listed = listings.get_listed_symbols(code_lists)
    add_symbols(
        store,
        listings.find_new_symbol_candidates(listed, code_names, store.symbols.read()),
        load_id,
    )


def set_coverage(store: Store, coverage: DataFrame, widen_only: bool = False) -> None:
    """Upsert ``bar_coverage`` output into the symbol master; other symbols keep their existing dates."""
    store.symbols.upsert(
        catalog.coverage_changes(store.symbols.read(), coverage, widen_only)
    )


def refresh_coverage(store: Store) -> None:
    """Recompute the symbol master's coverage from all stored bars, unless it is marked as current."""
    if store.bars.exists() and not _is_coverage_current(store):
        set_coverage(store, catalog.bar_coverage(store.bars.read()))
        store.symbols.folder.write_note(_COVERAGE_VERSION_KEY, store.bars.version())


@contextmanager
def covering(store: Store, arrivals: DataFrame) -> Iterator[None]:
    """Update coverage after the block. ``arrivals`` must be materialized, and fully stored by then.

    Date ranges are normally extended incrementally. All bar keys are scanned only if the symbol master
    may be stale: after either table was replaced, or bars were written without a coverage update.
    """
    was_current = _is_coverage_current(store)
    yield
    if was_current:
        set_coverage(store, catalog.bar_coverage(arrivals), widen_only=True)
        store.symbols.folder.write_note(_COVERAGE_VERSION_KEY, store.bars.version())
    else:
        refresh_coverage(store)


def _is_coverage_current(store: Store) -> bool:
    return (
        store.symbols.folder.note(_COVERAGE_VERSION_KEY) == store.bars.version() != ""
    )


def store_delivery(
    store: Store,
    delivery: feed.ParsedBatch,
    quarantine: TableSpec,
    store_bars: Callable[[DataFrame], None],
) -> None:
    """Quarantine rejected lines and concurrently pass the accepted versions to ``store_bars``."""
    run_concurrently(
        store.spark,
        lambda: store.table(quarantine).insert_new(delivery.rejected),
        lambda: store_bars(delivery.versions),
    )


def _append_new_bars(store: Store, load_id: str | None, versions: DataFrame) -> None:
    store.bars.append(
        feed.unseen_bars(versions, store.bars.read(build_bar_filter(versions))), load_id
    )


def load_bars(
    store: Store,
    feed_rows: DataFrame,
    market: str | None = None,
    load_id: str | None = None,
    rules: Sequence[Rule] = (),
) -> None:
    """Insert the first accepted version of each missing bar, optionally for a single market."""
    batch = feed.validate_and_deduplicate_lines(
        catalog.filter_by_market(feed_rows, market), store.symbols.read(), rules=rules
    )
    with covering(store, batch.versions):
        store_delivery(
            store, batch, REJECTED_LINES, partial(_append_new_bars, store, load_id)
        )


def load_newer_bars(
    store: Store,
    bar_pages: DataFrame,
    load_id: str | None = None,
    rules: Sequence[Rule] = (),
) -> None:
    """Append the bars in ``bar_pages`` after each symbol's high-water mark (its latest stored date)."""

    def append_newer_bars(versions: DataFrame) -> None:
        # Skip stored bars older than the entire batch, since they cannot filter out any incoming rows.
        existing_bars = store.bars.read(build_bar_filter(versions, and_later=True))
        newer_bars = materialize(
            feed.filter_after_high_water_mark(versions, existing_bars)
        )
        with covering(store, newer_bars):
            store.bars.append(newer_bars, load_id)

    lines = pages.page_lines(bar_pages)
    batch = feed.validate_and_deduplicate_lines(
        lines, store.symbols.read(), PAGE_LINE_ORDER, rules=rules
    )
    store_delivery(store, batch, REJECTED_PAGE_LINES, append_newer_bars)


def apply_corrections(
    store: Store,
    feed_rows: DataFrame,
    load_id: str | None = None,
    rules: Sequence[Rule] = (),
) -> None:
    """Upsert the latest accepted version of each bar, replacing partial and restated bars."""

    def merge_changed_bars(versions: DataFrame) -> None:
        changed_bars = feed.changed_bars(
            versions, store.bars.read(build_bar_filter(versions))
        )
        store.bars.merge(materialize(changed_bars), "is_stored", load_id)

    batch = feed.validate_and_deduplicate_lines(
        feed_rows, store.symbols.read(), latest=True, rules=rules
    )
    with covering(store, batch.versions):
        store_delivery(store, batch, REJECTED_LINES, merge_changed_bars)


def reset_store(store: Store, symbols: DataFrame, bars: DataFrame) -> None:
    """Overwrite the symbol master and the bar table with the given rows."""
    run_concurrently(
        store.spark,
        lambda: store.symbols.replace(symbols),
        lambda: store.bars.replace(bars),
    )


def rebuild_store(
    store: Store, code_lists: DataFrame, code_names: DataFrame, feed_rows: DataFrame
) -> None:
    """Truncate the symbol master and the bar table, then reload them from the broker's lists and feed."""
    store.create(reset=True)
    for spec in (REJECTED_CODES, REJECTED_LINES):
        if store.table(spec).exists():
            store.table(spec).create(reset=True)
    load_symbols(store, code_lists, code_names)
    load_bars(store, feed_rows)


def nightly_refresh(
    store: Store,
    night: str | None,
    code_lists: DataFrame,
    code_names: DataFrame,
    feed_rows: DataFrame,
    include_loaded: bool = False,
) -> DataFrame:
    """Add new symbols, persist a worklist, load its bars and update their coverage.

    To resume an interrupted refresh with the same worklist, call again with the same ``night`` (or
    None if none was given). Returns the load status and coverage of each symbol in the symbol master.
    """
    with resumable_load(store, "nightly_refresh", night) as load_id:
        worklist = store.table(worklist_table(load_id))
        if not worklist.exists():
            load_symbols(store, code_lists, code_names, load_id)
            symbol_master = store.symbols.scan().withColumn(
                "is_new", F.col("load_id") == load_id
            )
            worklist.replace(catalog.refresh_worklist(symbol_master, include_loaded))
        _load_worklist(store, load_id, worklist.read(), feed_rows)
        return _build_nightly_report(store, load_id, worklist.read())


def _load_worklist(
    store: Store, night: str, worklist: DataFrame, feed_rows: DataFrame
) -> None:
    batch = feed.validate_and_deduplicate_lines(feed_rows, store.symbols.read())
    batch = batch._replace(versions=feed.filter_known_symbols(batch.versions, worklist))
    write_batch = partial(
        store_delivery,
        store,
        batch,
        REJECTED_LINES,
        partial(_append_new_bars, store, night),
    )
    if _is_coverage_current(store) or worklist.count() == store.symbols.read().count():
        with covering(store, batch.versions):
            write_batch()
    else:
        write_batch()
        # Symbols outside the worklist may have stale coverage, but are out of scope for this refresh.
        coverage = catalog.bar_coverage(store.bars.read(build_symbol_filter(worklist)))
        set_coverage(store, feed.filter_known_symbols(coverage, worklist))


def _build_nightly_report(store: Store, night: str, worklist: DataFrame) -> DataFrame:
    added_counts = store.bars.read_load(night).groupBy(*SYMBOL_KEY).count()
    return (
        store.symbols.read()
        .join(worklist, SYMBOL_KEY, "left")
        .join(added_counts, SYMBOL_KEY, "left")
        .selectExpr(
            *SYMBOL_KEY,
            "is_new IS TRUE AS is_new",
            "place IS NOT NULL AS on_worklist",
            "coalesce(count, 0) AS n_added",
            "first_date",
            "last_date",
        )
    )


def import_legacy_prices(
    store: Store, legacy_prices: DataFrame, swap_high_low: bool = True
) -> DataFrame:
    """Backfill missing bars from a legacy database dump and return every row with its ``outcome``."""
    normalized = materialize(
        legacy.normalize_legacy_prices(legacy_prices, swap_high_low)
    )
    existing_bars = store.bars.read(build_bar_filter(normalized))
    outcomes = materialize(
        legacy.classify_import_rows(normalized, store.symbols.read(), existing_bars)
    )
    rejected = outcomes.filter("outcome IN ('bad_date', 'unknown_symbol')")
    quarantine = store.table(REJECTED_LEGACY_PRICES)
    new_bars = outcomes.filter("outcome = 'added'")
    with covering(store, new_bars):
        run_concurrently(
            store.spark,
            lambda: quarantine.insert_new(
                rejected.withColumnRenamed("outcome", "reason")
            ),
            lambda: store.bars.append(new_bars),
        )
    return outcomes


def check_feed_symbols(
    store: Store, feed_rows: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Overwrite the orphan table with lines for unknown symbols and return each symbol's status."""
    orphans = feed.flag_known_symbols(feed_rows, symbols, ORPHAN_LINES.key).filter(
        "NOT is_known"
    )
    store.table(ORPHAN_LINES).replace(orphans.dropDuplicates(ORPHAN_LINES.key))
    return feed.summarize_feed_symbols(feed_rows, symbols)


def publish_period_bars(
    store: Store, bars: DataFrame, grains: Sequence[str] = prices.GRAINS
) -> list[DataFrame]:
    """Overwrite the ``weekly_bars`` and ``monthly_bars`` tables and return them as written."""

    def publish(grain: str) -> DataFrame:
        return store.publish(
            f"{grain}ly_bars", prices.resample_bars(bars, grain), ["market"]
        )

    return run_concurrently(store.spark, *(partial(publish, grain) for grain in grains))
