"""Test that web client payloads decode to exactly the requested data."""

import json
import re
from urllib.parse import unquote

from marketframe.operators import documents
from marketframe.plans import exports
from marketframe.queries import web, web_sql
from marketframe.sources.inputs import read_input
from tests.support import make_df, run_sql, values


def decode(payload: str):
    assert re.fullmatch(r"([A-Za-z0-9._~/-]|%[0-9A-F]{2})*", payload)
    return json.loads(unquote(payload, errors="strict"))


def ymd(day) -> int:
    return int(f"{day:%Y%m%d}") if day else -1


def sort_by_request_id(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["request_id"])


def expected_catalog(data_dir: str, market: str, with_coverage: bool) -> list[dict]:
    return [
        {"code": row["code"], "name": row["symbol_name"]}
        | (
            {"odate": ymd(row["first_date"]), "rdate": ymd(row["last_date"])}
            if with_coverage
            else {}
        )
        for row in run_sql(
            data_dir, "FROM symbols WHERE code <> '' ORDER BY code"
        ).to_pylist()
        if row["market"] == market
    ]


def test_export_catalog(spark, data_dir):
    rows = web.export_catalog(spark, data_dir).collect()
    assert len({(row.market, row.with_coverage) for row in rows}) == len(rows) == 4
    for row in rows:
        expected = expected_catalog(data_dir, row.market, row.with_coverage)
        assert (
            sorted(decode(row.payload), key=lambda symbol: symbol["code"]) == expected
        )
        assert row.n_symbols == len(expected)
        assert "\\u" not in unquote(row.payload)


def test_market_with_only_empty_code_has_empty_catalog(spark):
    symbols = make_df(
        spark, "symbols", [{"market": "kospi", "code": "", "symbol_name": "x"}]
    )
    assert (
        values(documents.catalog_documents(symbols), "n_symbols", "payload")
        == [(0, "%5B%5D")] * 2
    )


def test_catalog_pagination_returns_all_symbols_in_code_order(spark, data_dir):
    pages = documents.catalog_pages(read_input(spark, data_dir, "symbols"), page_size=5)
    rows = (
        pages.filter("market = 'kospi' AND with_coverage").orderBy("page_no").collect()
    )
    assert [row.page_no for row in rows] == list(range(1, rows[0].n_pages + 1))
    assert {row.n_symbols for row in rows[:-1]} == {5}
    symbols = [symbol for row in rows for symbol in decode(row.payload)]
    assert symbols == expected_catalog(data_dir, "kospi", with_coverage=True)


def test_export_series(spark, store, data_dir):
    responses = sort_by_request_id(
        web.export_series(spark, data_dir, store.root).toArrow().to_pylist()
    )
    expected_rows = sort_by_request_id(
        run_sql(data_dir, web_sql.SERIES_CONTENTS).to_pylist()
    )
    for response, expected in zip(responses, expected_rows, strict=True):
        assert response.pop("request_id") == expected["request_id"]
        assert response.pop("status") == (
            "rejected" if expected["is_rejected"] else "ok"
        )
        if expected["is_rejected"]:
            assert set(response.values()) == {None}
            continue
        dates, closes, title = (
            expected["dates"],
            expected["closes"],
            expected["headername"],
        )
        assert decode(response.pop("payload")) == {
            "date": [str(ymd(day)) for day in dates],
            "evaluation_money": [
                None if close is None else str(close) for close in closes
            ],
            **({} if title is None else {"headername": title}),
        }
        boundary_values = [dates[0], dates[-1], closes[-1]] if dates else [None] * 3
        assert list(response.values()) == [len(dates), *boundary_values]
    quarantined = values(
        store.table(exports.REJECTED_SERIES_REQUESTS).read(), "request_id"
    )
    assert quarantined == [
        (row["request_id"],) for row in expected_rows if row["is_rejected"]
    ]


def test_export_backtests(spark, store, data_dir):
    responses = sort_by_request_id(
        web.export_backtests(spark, data_dir, store.root).toArrow().to_pylist()
    )
    expected_rows = sort_by_request_id(
        run_sql(data_dir, web_sql.BACKTEST_CONTENTS).to_pylist()
    )
    for response, expected in zip(responses, expected_rows, strict=True):
        assert response.pop("request_id") == expected["request_id"]
        status = response.pop("status")
        assert status == (
            "rejected"
            if expected["reason"]
            else "ok" if expected["dates"] else "no_data"
        )
        if status != "ok":
            assert set(response.values()) == {None}
            continue
        summary_fields = {
            "initial_money": str(expected["initial_money"]),
            "final_money": str(expected["final_money"]),
            "final_benefit": str(expected["total_return_pct"]),
            "mdd": str(expected["mdd_pct"]),
            "best_benefit_day": str(expected["best_day_pct"]),
            "worst_benefit_day": str(expected["worst_day_pct"]),
        }
        equity_curve = {
            "date": list(map(ymd, expected["dates"])),
            "evaluation_money": expected["equities"],
        }
        assert decode(response.pop("payload")) == summary_fields | equity_curve
        assert response == summary_fields | {"n_days": len(expected["dates"])}
    quarantined = values(
        store.table(exports.REJECTED_REQUESTS).read(), "request_id", "reason"
    )
    assert quarantined == [
        (row["request_id"], row["reason"]) for row in expected_rows if row["reason"]
    ]


def test_saves_valid_requests_as_runs_and_rejected_requests_as_raw_text(spark, store):
    form = {
        "request_id": 1,
        "startenddate": "03/01/2021 - 03/31/2021",
        "initial_money": "450,000",
        "number_keep": "2",
        "timing_period": "5",
        "consider_item__list": "B, A,,B",
    }
    requests = make_df(
        spark,
        "raw_requests",
        [form, form, form | {"request_id": 2, "number_keep": "0"}],
    )
    for _ in range(2):
        exports.save_requests(store, requests)
    runs = store.table(exports.REQUESTED_RUNS).read()
    assert values(runs, "run_id", "market", "initial_money", "codes") == [
        (1, "kospi", 450_000, ["B", " A", "", "B"])
    ]
    rejected = store.table(exports.REJECTED_REQUESTS).read()
    assert values(rejected, "request_id", "number_keep", "reason") == [
        (2, "0", "bad_top_k")
    ]
