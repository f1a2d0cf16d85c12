"""Test page ingestion from JSON Lines files. All pages are synthetic, and malformed lines are intentional."""

import gzip
import json
from datetime import UTC, datetime

import pytest

from marketframe import cli
from marketframe.operators.rules import Rule
from marketframe.plans.intake import (
    PAGES,
    REJECTED_PAGES,
    build_ingestion_report,
    take_in_pages,
)
from marketframe.plans.loads import REJECTED_PAGE_LINES
from marketframe.schemas import BAR_PAGES, LINE_TEXT_COLUMNS
from marketframe.sources.json_lines import parse_lines, read_lines, stream_lines
from marketframe.streaming import ingest
from tests.faults import stopped_after_writing
from tests.support import make_df, values


def make_page_json(page_id, **overrides) -> str:
    request_fields = {
        "market": "kospi",
        "code": "007",
        "as_of": "2024-05-09",
        "adjusted": 0,
        "page_no": 1,
    }
    lines = [{"date_text": f"2024050{page_id}", "close_text": "10"}]
    response_fields = {"received_at": "2024-05-09T10:00:00Z", "page_lines": lines}
    return json.dumps(
        {"page_id": page_id, **request_fields, **response_fields, **overrides},
        ensure_ascii=False,
    )


def get_reject_reasons(spark, lines: list[str]) -> dict[str, str | None]:
    raw_df = spark.createDataFrame([(line,) for line in lines], "value string")
    parsed = parse_lines(raw_df, BAR_PAGES).collect()
    assert all((row.record is None) != (row.reason is None) for row in parsed)
    return {row.value: row.reason for row in parsed}


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing" / "evening").mkdir(parents=True)
    return tmp_path / "landing"


@pytest.fixture
def store(spark, store):
    store.symbols.replace(
        make_df(spark, "symbols", [{"market": "kospi", "code": "007"}])
    )
    return store


def test_rejects_line_truncated_at_any_position(spark):
    line = make_page_json(1, next_flag='"}]},{')
    truncated = [line[:length] for length in range(len(line))]
    assert get_reject_reasons(spark, [*truncated, line]) == dict.fromkeys(
        truncated, "not_an_object"
    ) | {line: None}


def test_requires_exactly_one_valid_json_object_per_line(spark):
    line = make_page_json(1)
    malformed = [
        line + " junk",
        line + line,
        f"{line},{line}",
        f"[{line}]",
        line + "]}",
        line.replace('"', "'"),
    ]
    malformed += [
        "null",
        "7",
        '"text"',
        f'{line}],"objects":[{line}',
        f'{line},{{"line_hash":0}}]}}',
    ]
    wrong_type = [
        make_page_json("one"),
        make_page_json(1, as_of="soon"),
        make_page_json(1, page_no=2**31),
        make_page_json(1, page_lines=[7]),
    ]
    valid = [f" {line}\t", make_page_json(1, unknown={"deep": [1]}), "{}"]
    assert get_reject_reasons(spark, malformed + wrong_type + valid) == (
        dict.fromkeys(malformed, "not_an_object")
        | dict.fromkeys(wrong_type, "wrong_type")
        | dict.fromkeys(valid)
    )


def test_ingestion_preserves_values(spark, store, landing, as_on_a_large_cluster):
    text_fields = {
        "date_text": " 20240501\r\n",
        "open_text": "",
        "close_text": '　"\\ \U0001f600',
    }
    page_json = make_page_json(
        1, received_at="2024-05-09T10:00:00.000123", page_lines=[text_fields, None, {}]
    )
    (landing / "a.txt").write_text(
        "\r\n".join(
            [
                page_json,
                make_page_json(2, page_lines=[]),
                make_page_json(3, page_lines=None),
            ]
        )
    )
    take_in_pages(store, read_lines(spark, landing))
    first_page, empty_page, null_page = (
        store.table(PAGES).read().orderBy("page_id").toArrow().to_pylist()
    )
    null_fields = dict.fromkeys(LINE_TEXT_COLUMNS)
    assert first_page["page_lines"] == [null_fields | text_fields, None, null_fields]
    assert empty_page["page_lines"] == [] and null_page["page_lines"] is None
    assert first_page["received_at"] == datetime(2024, 5, 9, 10, 0, 0, 123, UTC)
    sizes = values(
        build_ingestion_report(store), "page_id", "n_slots", "n_lines", "n_chars"
    )
    assert sizes == [(1, 3, 1, 16), (2, 0, 0, 0), (3, None, 0, 0)]


def test_quarantines_corrupt_lines_once_and_loads_valid_lines(store, landing):
    truncated = make_page_json(2)[:40]
    invalid_utf8 = (
        make_page_json(4, code="한").encode().replace("한".encode(), b"\xed\x95")
    )
    lines = [
        make_page_json(1).encode(),
        truncated.encode(),
        make_page_json(3).encode(),
        invalid_utf8,
        b"{}",
        make_page_json(1).encode(),
    ]
    (landing / "a.json").write_bytes(b"\n".join(lines))
    (landing / "evening" / "b.json.gz").write_bytes(
        gzip.compress(make_page_json(5).encode())
    )
    for _ in range(2):
        cli.main(["take-in-pages", "--store", store.root, "--landing", str(landing)])
    rejected = store.table(REJECTED_PAGES).read()
    expected = [(None, "no_page_id"), (2, "not_an_object"), (4, "bad_encoding")]
    assert values(rejected, "page_id", "reason") == expected
    assert values(
        rejected.filter("page_id = 2 AND file LIKE '%/a.json'"), "raw_text"
    ) == [(truncated,)]
    assert values(store.table(PAGES).read(), "page_id") == [(1,), (3,), (5,)]
    cli.main(["load-pages", "--store", store.root, "--data", store.root])
    assert [
        row.trade_date.day for row in store.bars.read().orderBy("trade_date").collect()
    ] == [1, 3, 5]


def test_json_stream_resumes_and_loads_refetched_page(spark, store, landing):
    def run_stream():
        ingest.stream_json_pages(store, stream_lines(spark, landing)).awaitTermination()

    (landing / "a.json").write_text(f"{make_page_json(1)}\n{make_page_json(2)[:-1]}\n")
    with stopped_after_writing(PAGES.name):
        run_stream()
    (landing / "evening" / "b.json").write_text(make_page_json(2))
    run_stream()
    assert values(ingest.read_streamed_bars(store), "page_id") == [(1,), (2,)]
    report = values(build_ingestion_report(store), "page_id", "status")
    assert report == [(1, "loaded"), (2, "loaded"), (2, "quarantined")]


def test_empty_landing_directory_produces_empty_report(spark, store, landing):
    take_in_pages(store, read_lines(spark, landing))
    assert build_ingestion_report(store).isEmpty()


@pytest.mark.parametrize("command", ["stream-json-pages", "stream-bars"])
def test_stream_quarantines_lines_that_fail_validation(
    store, landing, tmp_path, command
):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        '[{"kind": "integer", "columns": ["close_price"], "reason": "too_wide"}]'
    )
    source_args = (
        ["--data", store.root]
        if command == "stream-bars"
        else ["--landing", str(landing)]
    )
    stream_args = [
        command,
        "--store",
        store.root,
        *source_args,
        "--line-rules",
        str(rules_path),
    ]

    def write_page(page_id: int, close: int) -> None:
        lines = [{"date_text": "20240502", "close_text": str(close)}]
        (landing / f"{page_id}.json").write_text(
            make_page_json(page_id, page_lines=lines)
        )
        if command == "stream-bars":
            take_in_pages(store, read_lines(store.spark, str(landing)))

    write_page(2, 11)
    cli.main(stream_args)
    # Without the rule, this earlier page would replace the stored bar.
    write_page(1, 2**31)
    with stopped_after_writing(REJECTED_PAGE_LINES.name):
        cli.main(stream_args)
    cli.main(stream_args)
    assert values(ingest.read_streamed_bars(store), "close_price", "page_id") == [
        (11, 2)
    ]
    assert values(store.table(REJECTED_PAGE_LINES).read(), "page_id", "reason") == [
        (1, "too_wide")
    ]


def test_stream_rejects_rule_that_depends_on_micro_batch_boundaries(
    spark, store, landing
):
    with pytest.raises(ValueError, match="no unique rule"):
        ingest.stream_json_pages(
            store, stream_lines(spark, str(landing)), rules=[Rule("unique", ["code"])]
        )
