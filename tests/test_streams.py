"""Streaming results match batch results regardless of arrival order or where a stream is interrupted."""

import json
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketframe.operators.catalog import bar_coverage, with_coverage
from marketframe.plans.exports import REJECTED_REQUESTS
from marketframe.plans.loads import REJECTED_CODES, REJECTED_PAGE_LINES
from marketframe.queries import streams, streams_sql
from marketframe.queries.workspace import open_store_with_prices
from marketframe.schemas import BAR_PAGES, CODE_LISTS
from marketframe.session import get_shared_dir
from marketframe.sources.inputs import input_path, stream_input
from marketframe.sources.tables import TableSpec
from marketframe.streaming import activity, ingest, runner
from tests.faults import stopped_after_writing
from tests.support import (
    make_arrow_table,
    assert_same_table,
    to_multiset,
    make_df,
    run_sql,
    values,
)


def write_landing_file(
    data_dir, table_name: str, file_no: int, rows: list[dict]
) -> None:
    """Atomically write a Parquet file to a table's landing directory."""
    landing_dir = Path(input_path(str(data_dir), table_name))
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), landing_dir / "_incoming")
    (landing_dir / "_incoming").rename(landing_dir / f"part-{file_no}.parquet")


# (streaming query, source table, tables whose writes trigger an injected failure, quarantine table)
CASES = [
    (
        streams.stream_symbols_load,
        "code_lists",
        ["symbol_origins", "symbols"],
        REJECTED_CODES,
    ),
    (
        streams.bars_stream_ingest,
        "bar_pages",
        ["bar_origins", "bars"],
        REJECTED_PAGE_LINES,
    ),
    (streams.stream_latest_close, "feed_rows", ["latest_closes"], None),
    (streams.stream_symbol_drawdown, "feed_rows", ["feed_closes"], None),
    (streams.stream_feed_health, "feed_rows", ["feed_health_log"], None),
    (streams.stream_fetch_sessions, "feed_rows", ["fetch_log", "fetch_slots"], None),
    (
        streams.stream_backtest_requests,
        "raw_requests",
        ["backtest_answers"],
        REJECTED_REQUESTS,
    ),
    (streams.stream_portfolio_value, "feed_rows", ["portfolio_closes"], None),
]


@pytest.mark.parametrize(
    ("query", "source", "stops", "quarantine"),
    CASES,
    ids=[case[0].__name__ for case in CASES],
)
def test_stream_matches_batch_result_with_out_of_order_input_and_restarts(
    spark, awkward_tables, awkward_dir, tmp_path, query, source, stops, quarantine
):
    data_dir = str(tmp_path / "data")
    shutil.copytree(awkward_dir, data_dir, ignore=shutil.ignore_patterns(f"{source}.*"))
    store = open_store_with_prices(spark, data_dir, str(tmp_path / "store"))
    rows = awkward_tables[source]
    n_files = len(stops) + 1

    write_landing_file(data_dir, source, 0, rows[::n_files])
    result = query(spark, data_dir, store.root)
    for file_no, table_name in enumerate(stops, start=1):
        write_landing_file(data_dir, source, file_no, rows[file_no::n_files])
        with stopped_after_writing(table_name):
            query(spark, data_dir, store.root)
        result = query(spark, data_dir, store.root)

    expected = run_sql(awkward_dir, getattr(streams_sql, query.__name__.upper()))
    assert_same_table(result.toArrow(), expected)
    if quarantine:
        rejected_key_counts = to_multiset(
            store.table(quarantine).read().select(*quarantine.key)
        )
        assert set(rejected_key_counts.values()) == {1}
    if source == "bar_pages":
        symbols = store.symbols.read()
        assert to_multiset(symbols) == to_multiset(
            with_coverage(symbols, bar_coverage(store.bars.read()))
        )


def test_running_stream_merges_sessions_bridged_by_late_event(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 1)
    start = datetime(2024, 5, 1, 23, 20, tzinfo=UTC)

    def make_event(minutes: int) -> dict:
        received_at = start + timedelta(minutes=minutes)
        return {
            "line_id": minutes,
            "market": "kospi",
            "code": "A",
            "received_at": received_at,
        }

    sessions = store.table(activity.FETCH_SESSIONS)
    write_landing_file(
        tmp_path, "feed_rows", 0, [make_event(0), make_event(60), make_event(91)]
    )
    feed_rows = stream_input(spark, str(tmp_path), "feed_rows")
    query = activity.stream_fetch_sessions(store, feed_rows, every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert values(sessions.read(), "n_lines") == [(1,), (1,), (1,)]
        write_landing_file(tmp_path, "feed_rows", 1, [make_event(30), make_event(0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(sessions.read(), "n_lines") == [(1,), (3,)]
    assert pq.read_table(sessions.path).num_rows == 2


def test_json_page_ingest_keeps_earliest_received_bar(spark, store, tmp_path):
    store.symbols.replace(
        make_df(spark, "symbols", [{"market": "kospi", "code": "007"}])
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for page_id, hour in enumerate([12, 10, 11]):
        page = {
            "page_id": page_id,
            "market": "kospi",
            "code": "007",
            "as_of": "2024-05-02",
            "adjusted": 0,
        }
        page["received_at"] = f"2024-05-02T{hour}:00:00Z"
        page["page_lines"] = [{"date_text": "20240502", "close_text": str(hour)}]
        (landing_dir / f"{page_id}.json").write_text(json.dumps(page))
        ingest.stream_bars(
            store, spark.readStream.schema(BAR_PAGES).json(str(landing_dir))
        ).awaitTermination()
    assert values(
        ingest.read_streamed_bars(store), "code", "close_price", "page_id"
    ) == [("007", 10, 1)]


def count_dirs_and_files(table) -> tuple[int, int]:
    entries = list(Path(table.path).rglob("*"))
    return sum(entry.is_dir() for entry in entries), sum(
        entry.suffix == ".parquet" for entry in entries
    )


def test_page_batches_do_not_leak_dirs_or_rewrite_other_markets(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_EVERY", 3)
    symbol_rows = [
        {"market": market, "code": code}
        for market in ("kospi", "kosdaq")
        for code in "AB"
    ]
    store.symbols.replace(make_df(spark, "symbols", symbol_rows))
    kosdaq_files_before = set(Path(store.symbols.path).glob("market=kosdaq/*"))
    for day in range(1, 7):
        page = {
            "page_id": day,
            "market": "kospi",
            "code": "A",
            "as_of": date(2024, 5, 9),
            "adjusted": 0,
        }
        page["received_at"] = datetime(2024, 5, 9, day, tzinfo=UTC)
        page["page_lines"] = [{"date_text": f"2024050{day}"}, {"date_text": "no date"}]
        write_landing_file(tmp_path, "bar_pages", day, [page])
    scratch_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    scratch_paths_before = set(scratch_dir.rglob("*"))
    ingest.stream_bars(
        store, stream_input(spark, str(tmp_path), "bar_pages", 1)
    ).awaitTermination()

    assert scratch_dir.is_dir() and set(scratch_dir.rglob("*")) <= scratch_paths_before
    for table in (store.table(ingest.BAR_ORIGINS), store.table(REJECTED_PAGE_LINES)):
        assert table.read().count() == 6 and count_dirs_and_files(table)[1] == 1
    assert count_dirs_and_files(store.bars)[0] == 3 and store.obsolete_folders() == []
    assert spark.table(store.bars.name).count() == 6
    symbols = spark.table(store.symbols.name)
    coverage = values(
        symbols.dropna(subset="last_date"), "code", "first_date", "last_date"
    )
    assert coverage == [("A", date(2024, 5, 1), date(2024, 5, 6))]
    assert set(Path(store.symbols.path).glob("market=kosdaq/*")) == kosdaq_files_before


def test_dir_and_file_counts_stay_bounded_over_200_batches(spark, store, tmp_path):
    log = store.table(TableSpec("log", CODE_LISTS, partition_by=["market_id"]))
    dir_and_file_counts = []

    def append_batch(batch):
        log.append(batch)
        dir_and_file_counts.append(count_dirs_and_files(log))

    for list_id in range(200):
        write_landing_file(
            tmp_path, "code_lists", list_id, [{"list_id": list_id, "market_id": "0"}]
        )
    stream = stream_input(spark, str(tmp_path), "code_lists", 1)
    runner.start_stream(
        stream, store, "log", append_batch, compacting=[log.spec]
    ).awaitTermination()
    assert values(log.read(), "list_id") == [(list_id,) for list_id in range(200)]
    assert len(dir_and_file_counts) == 200 and max(dir_and_file_counts) <= (
        2,
        2 * runner.COMPACT_EVERY,
    )
    assert store.obsolete_folders() == []


@pytest.mark.parametrize("partitions", [["code"], ["day"], ["day", "code"]])
def test_stream_reads_partitioned_landing_dir(spark, store, tmp_path, partitions):
    names = make_arrow_table(
        "code_names", [{"code": "007", "symbol_name": "seven"}]
    ).append_column("day", [[1]])
    pq.write_to_dataset(names, input_path(str(tmp_path), "code_names"), partitions)
    stream = stream_input(spark, str(tmp_path), "code_names")
    rows = []
    runner.start_stream(
        stream, store, "names", lambda batch: rows.extend(values(batch))
    ).awaitTermination()
    assert rows == [("007", "seven")]
