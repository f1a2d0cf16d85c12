"""Test load side effects and safe reruns after an interruption."""

from contextlib import nullcontext
from datetime import UTC, date, datetime
from pathlib import Path
from unittest.mock import patch

import pytest

from marketframe.operators import catalog, feed, legacy
from marketframe.plans import loads
from marketframe.plans.backtest import Backtest, summarize_runs
from marketframe.plans.refresh import RUN_RESULTS, load_and_refresh
from marketframe.queries import loads as queries
from marketframe.queries import loads_sql, studies, studies_sql
from marketframe.queries.workspace import open_store_with_prices
from marketframe.sources.inputs import read_input, read_inputs
from marketframe.sources.store import Store
from tests.faults import corrupt_files, stopped_after_writing
from tests.support import assert_same_table, to_multiset, make_df, run_sql, values


def day(number: int) -> date:
    return date(2024, 5, number)


def line(number: int, close: str = "200", **others) -> dict:
    return {
        "market": "kospi",
        "code": "A",
        "as_of": day(9),
        "adjusted": 0,
        "received_at": datetime(2024, 5, 9, tzinfo=UTC),
        "date_text": f"202405{number:02d}",
        "close_text": close,
        **others,
    }


@pytest.fixture
def feed_of(spark):
    return lambda *lines: make_df(
        spark,
        "feed_rows",
        [row | {"line_id": line_id} for line_id, row in enumerate(lines)],
    )


@pytest.fixture
def store(spark, store):
    """Seed the store with symbol A in both markets and kospi bars on days 1 and 3."""
    symbols = [
        {"market": market, "code": "A", "symbol_name": "a"}
        for market in ("kospi", "kosdaq")
    ]
    bars = [
        symbols[0] | {"trade_date": day(number), "close_price": 100}
        for number in (1, 3)
    ]
    store.symbols.replace(make_df(spark, "symbols", symbols))
    store.bars.replace(make_df(spark, "bars", bars))
    return store


def closes(store) -> list[tuple]:
    return values(store.bars.read().selectExpr("day(trade_date) AS day", "close_price"))


def test_load_bars_backfills_gaps_and_preserves_existing_values(store, feed_of):
    loads.load_bars(store, feed_of(*map(line, (4, 3, 2, 1)), line(4, "999")))
    assert closes(store) == [(1, 100), (2, 200), (3, 100), (4, 200)]
    assert values(store.symbols.read(), "market", "first_date", "last_date") == [
        ("kosdaq", None, None),
        ("kospi", day(1), day(4)),
    ]


def test_append_only_load_does_not_backfill_gaps(spark, store):
    page = line(0) | {
        "page_id": 7,
        "page_lines": [line(5, "?"), *map(line, (4, 3, 2, 1))],
    }
    loads.load_newer_bars(store, make_df(spark, "bar_pages", [page, page]))
    assert closes(store) == [(1, 100), (3, 100), (4, 200)]
    rejected = store.table(loads.REJECTED_PAGE_LINES).read()
    assert values(rejected, "page_id", "line_no", "reason") == [(7, 0, "bad_number")]


def test_corrections_upsert_latest_version(store, feed_of):
    loads.apply_corrections(store, feed_of(line(3, "150"), line(3, "160"), line(4)))
    assert closes(store) == [(1, 100), (3, 160), (4, 200)]


def test_load_bars_filters_by_market(store, feed_of):
    loads.load_bars(store, feed_of(line(4), line(5, market="kosdaq")), market="kosdaq")
    assert closes(store) == [(1, 100), (3, 100), (5, 200)]


def test_quarantines_invalid_lines_once_and_loads_valid_lines(store, feed_of):
    # Synthetic lines, deliberately invalid for this test.
    invalid_lines = [line(32), line(5, "1,250"), line(10), line(5, code=" A")]
    feed_rows = feed_of(*invalid_lines, line(6, adjusted=1), line(7, "\t+0200 "))
    for _ in range(2):
        loads.load_bars(store, feed_rows.union(feed_rows))
    assert closes(store) == [(1, 100), (3, 100), (7, 200)]
    assert values(
        store.table(loads.REJECTED_LINES).read(), "line_id", "close_text", "reason"
    ) == [
        (0, "200", "bad_date"),
        (1, "1,250", "bad_number"),
        (2, "200", "after_as_of"),
        (3, "200", "unknown_symbol"),
    ]


@pytest.mark.parametrize(
    "load", [loads.load_bars, loads.apply_corrections, loads.load_newer_bars]
)
def test_single_day_load_parses_once_and_prunes_other_year_partitions(
    spark, store, feed_of, load
):
    old_bar = {
        "market": "kospi",
        "code": "A",
        "trade_date": date(2019, 5, 4),
        "close_price": 50,
    }
    store.bars.append(make_df(spark, "bars", [old_bar]))
    loads.refresh_coverage(store)
    corrupt_files(Path(store.bars.path).glob("*/trade_year=2019/*.parquet"))

    page = line(0) | {"page_id": 7, "page_lines": [line(4)]}
    input_df = (
        make_df(spark, "bar_pages", [page])
        if load is loads.load_newer_bars
        else feed_of(line(4))
    )
    kosdaq_files = set(Path(store.symbols.path).glob("market=kosdaq/*"))
    with patch.object(feed, "type_lines", wraps=feed.type_lines) as parse_spy:
        load(store, input_df, load_id="today")
    assert parse_spy.call_count == 1
    inserted = store.bars.scan().filter("trade_year = 2024 AND load_id = 'today'")
    assert values(inserted, "trade_date") == [(day(4),)]
    assert ("kospi", "A", "a", date(2019, 5, 4), day(4)) in values(store.symbols.read())
    assert set(Path(store.symbols.path).glob("market=kosdaq/*")) == kosdaq_files


def test_loading_different_feed_repairs_coverage_after_interrupted_load(store, feed_of):
    loads.refresh_coverage(store)
    with stopped_after_writing("bars"):
        loads.load_bars(store, feed_of(line(8)))
    loads.load_bars(store, feed_of(line(2, market="kosdaq")))
    assert values(store.symbols.read(), "first_date", "last_date") == [
        (day(1), day(8)),
        (day(2), day(2)),
    ]


def test_orphan_lines_are_saved(store, feed_of):
    feed_rows = feed_of(line(4), line(4, code="B"))
    loads.check_feed_symbols(store, feed_rows.union(feed_rows), store.symbols.read())
    assert values(store.table(loads.ORPHAN_LINES).read(), "line_id", "code") == [
        (1, "B")
    ]


def test_load_symbols_quarantines_invalid_codes_and_is_idempotent(spark, store):
    code_lists = make_df(
        spark, "code_lists", [{"market_id": "0", "codes": "A;B;C;D;;1234567"}]
    )
    names_by_code = {"A": "renamed", "B": "", "C": "n" * 41, "1234567": "x"}
    code_names = make_df(
        spark,
        "code_names",
        [{"code": c, "symbol_name": n} for c, n in names_by_code.items()],
    )
    for _ in range(2):
        loads.load_symbols(store, code_lists, code_names)
    assert values(store.symbols.read(), "code", "symbol_name") == [
        ("A", "a"),
        ("A", "a"),
        ("B", ""),
    ]
    assert values(store.table(loads.REJECTED_CODES).read(), "code", "reason") == [
        ("1234567", "code_too_long"),
        ("C", "name_too_long"),
        ("D", "name_missing"),
    ]


def test_legacy_import_swaps_high_and_low_and_quarantines_invalid_rows(spark, store):
    row = {
        "market": "kospi",
        "code": "A",
        "date_ymd": 20240502,
        "low_price": 9,
        "high_price": 1,
    }
    dump = make_df(
        spark, "legacy_prices", [row, row | {"date_ymd": 240502}, row | {"code": "B"}]
    )
    loads.import_legacy_prices(store, dump)
    assert (day(2), 9, 1) in values(
        store.bars.read(), "trade_date", "high_price", "low_price"
    )
    rejected = store.table(loads.REJECTED_LEGACY_PRICES).read()
    assert values(rejected, "reason") == [("bad_date",), ("unknown_symbol",)]
    assert (
        legacy.normalize_legacy_prices(dump, swap_high_low=False).first().high_price
        == 1
    )


def test_symbol_counts_filters_by_code(store):
    assert values(catalog.symbol_counts(store.symbols.read(), "A"), "n_symbols") == [
        (1,),
        (1,),
    ]
    assert catalog.symbol_counts(store.symbols.read(), "B").isEmpty()


def test_worklist_optionally_includes_loaded_symbols(spark):
    rows = [
        {"market": "kospi", "code": "A", "first_date": day(1)},
        {"market": "kospi", "code": "B"},
    ]
    symbols = make_df(spark, "symbols", rows)
    assert values(catalog.refresh_worklist(symbols), "place", "code") == [(1, "B")]
    full_worklist = catalog.refresh_worklist(symbols, include_loaded=True)
    assert values(full_worklist, "place", "code") == [(1, "A"), (2, "B")]


@pytest.mark.parametrize(
    "load",
    [
        queries.bars_load,
        queries.bars_load_high_water,
        queries.bars_apply_corrections,
        queries.legacy_prices_import,
    ],
)
def test_resumed_load_matches_uninterrupted_load(spark, awkward_dir, tmp_path, load):
    baseline = Store(spark, tmp_path / "unbroken")
    resumed = Store(spark, tmp_path / "resumed")
    load(spark, awkward_dir, baseline.root)
    open_store_with_prices(spark, awkward_dir, resumed.root)
    with stopped_after_writing("bars"):
        load(spark, awkward_dir, resumed.root)
    load(spark, awkward_dir, resumed.root)
    assert to_multiset(resumed.bars.read()) == to_multiset(baseline.bars.read())
    master = resumed.symbols.read()
    assert to_multiset(master) == to_multiset(
        catalog.with_coverage(master, catalog.bar_coverage(resumed.bars.read()))
    )


@pytest.mark.parametrize("stage", ["symbols", "worklists/tonight", "bars", None])
def test_nightly_refresh_resumes_after_any_stage(spark, awkward_dir, tmp_path, stage):
    target = open_store_with_prices(spark, awkward_dir, str(tmp_path / "nightly")).root
    with stopped_after_writing(stage) if stage else nullcontext():
        queries.nightly_refresh(spark, awkward_dir, target, "tonight")
    report = queries.nightly_refresh(spark, awkward_dir, target, "tonight")
    assert_same_table(report.toArrow(), run_sql(awkward_dir, loads_sql.NIGHTLY_REFRESH))


def test_rebuild_discards_existing_store_data(spark, store, awkward_dir):
    report = queries.store_rebuild(spark, awkward_dir, store.root)
    assert_same_table(report.toArrow(), run_sql(awkward_dir, loads_sql.STORE_REBUILD))


def test_rerun_overwrites_period_bars(spark, store, awkward_dir):
    loads.publish_period_bars(store, read_input(spark, awkward_dir, "bars"))
    loads.publish_period_bars(store, store.bars.read())
    assert values(store.published("weekly_bars"), "period_start", "n_days") == [
        (date(2024, 4, 29), 2)
    ]
    assert values(store.published("monthly_bars"), "period_start", "n_days") == [
        (day(1), 2)
    ]


def test_refresh_matches_full_recomputation_after_interruption(
    spark, awkward_dir, tmp_path
):
    store = open_store_with_prices(spark, awkward_dir, str(tmp_path / "refresh"))
    runs, feed_rows = read_inputs(spark, awkward_dir, "runs", "feed_rows")
    expected_report = run_sql(awkward_dir, studies_sql.BACKTEST_REFRESH_AFTER_LOAD)
    with stopped_after_writing("bars"):
        load_and_refresh(store, runs, feed_rows, "tonight")
    recomputed = to_multiset(
        summarize_runs(runs, Backtest.of(runs, store.bars.read()).figures)
    )
    for _ in range(2):
        report = load_and_refresh(store, runs, feed_rows, "tonight")
        assert_same_table(report.toArrow(), expected_report)
        assert to_multiset(store.table(RUN_RESULTS).read()) == recomputed


def test_nightly_refresh_without_load_id_resumes_from_store_state(
    spark, awkward_dir, tmp_path
):
    store = open_store_with_prices(spark, awkward_dir, str(tmp_path / "nightly"))
    for table in ["open_loads/*", "symbols", "worklists/*", "bars", "symbols"]:
        with stopped_after_writing(table):
            queries.nightly_refresh(spark, awkward_dir, store.root)
    report = queries.nightly_refresh(spark, awkward_dir, store.root)
    assert_same_table(report.toArrow(), run_sql(awkward_dir, loads_sql.NIGHTLY_REFRESH))
    assert len(list(Path(store.root, "worklists").iterdir())) == 1
    next_report = queries.nightly_refresh(spark, awkward_dir, store.root)
    assert next_report.filter("is_new").isEmpty()


def test_backtest_refresh_without_load_id_resumes_from_store_state(
    spark, awkward_dir, tmp_path
):
    store = open_store_with_prices(spark, awkward_dir, str(tmp_path / "refresh"))
    for table in ["open_loads/*", "bars", "symbols", RUN_RESULTS.name]:
        with stopped_after_writing(table):
            studies.backtest_refresh_after_load(spark, awkward_dir, store.root)
    report = studies.backtest_refresh_after_load(spark, awkward_dir, store.root)
    assert_same_table(
        report.toArrow(), run_sql(awkward_dir, studies_sql.BACKTEST_REFRESH_AFTER_LOAD)
    )
    runs = read_input(spark, awkward_dir, "runs")
    recomputed = summarize_runs(runs, Backtest.of(runs, store.bars.read()).figures)
    assert to_multiset(store.table(RUN_RESULTS).read()) == to_multiset(recomputed)
