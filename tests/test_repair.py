"""Check that repairs process only defects and suspect pages, without missing any. Prices are synthetic."""

from unittest.mock import patch

from marketframe.operators import feed, pages, quality
from marketframe.plans import repair
from tests.support import make_df, values
from tests.test_worked_examples import (
    make_bars_df,
    day,
    make_feed_line,
    line,
    make_symbols_df,
)


def make_page(page_id: int, code: str, lines: list[dict]) -> dict:
    return make_feed_line(code, 0, 0) | {"page_id": page_id, "page_lines": lines}


def test_repair_parses_and_compares_only_rows_matching_defects(spark, store):
    bars_df = make_bars_df(
        spark, A={1: 10, 2: 0, 4: 10, 5: 10}, B=dict.fromkeys(range(1, 6), 1)
    )
    store.symbols.replace(make_symbols_df(spark, "A", "B", "C"))
    store.bars.replace(bars_df)
    lines = [
        make_feed_line(code, offset, 20 + offset)
        for code in "AC"
        for offset in range(7)
    ]
    empty_sources = make_df(spark, "bar_pages", []), make_df(spark, "legacy_prices", [])
    with (
        patch.object(feed, "usable_lines", wraps=feed.usable_lines) as parse_spy,
        patch.object(feed, "changed_bars", wraps=feed.changed_bars) as compare_spy,
        patch.object(store.bars, "merge"),
    ):
        defects_df = repair.repair_history(
            store, bars_df, make_df(spark, "feed_rows", lines), *empty_sources
        )
    assert values(defects_df, "defect", "close_price") == [
        ("bad_close", 22),
        ("gap", 23),
        ("older", 20),
    ]
    assert sum(call.args[0].count() for call in parse_spy.call_args_list) == 3
    assert values(compare_spy.call_args.args[1], "code", "trade_date") == [
        ("A", day(2))
    ]


def test_owner_lookup_runs_only_when_at_least_half_of_page_matches_other_symbols(spark):
    bars_df = make_bars_df(
        spark, A={0: 10, 1: 11, 2: 12}, B={0: 10, 1: 21, 2: 22}, C={3: 33}
    )
    closes_by_page = {
        1: [
            10,
            11,
            12,
            13,
        ],  # Correctly filed under A, with a new day and one quote shared with B
        2: [99, 21, 22, 99],  # Half of the quotes match B
        3: [99, 21, 99, 33],  # A quarter match B and a quarter match C
    }
    lines_by_page = {
        key: [line(*quote) for quote in enumerate(closes)]
        for key, closes in closes_by_page.items()
    }
    # Duplicate and malformed lines must not lower B's 50% match rate.
    lines_by_page[2] += [line(0, 99), line(4, 99) | {"open_text": "1e3"}]
    pages_df = make_df(
        spark,
        "bar_pages",
        [make_page(page_id, "A", lines) for page_id, lines in lines_by_page.items()],
    )
    with patch.object(
        pages, "_possible_owners", wraps=pages._possible_owners
    ) as lookup_spy:
        misfiled_df = pages.misfiled_pages(pages_df, bars_df)
    assert values(misfiled_df, "page_id", "owner_code", "n_compared", "n_matching") == [
        (2, "B", 4, 2)
    ]
    assert lookup_spy.call_args.args[0].select("content_id").distinct().count() == 2


def test_detects_page_filed_under_wrong_market(spark):
    pages_df = make_df(
        spark, "bar_pages", [make_page(1, "A", [line(0, 10)]) | {"market": "kosdaq"}]
    )
    misfiled_df = pages.misfiled_pages(pages_df, make_bars_df(spark, A={0: 10}))
    assert values(misfiled_df, "market", "owner_market", "owner_code") == [
        ("kosdaq", "kospi", "A")
    ]


def test_detects_gaps_from_island_boundaries_across_bitmaps(spark):
    gaps_by_code = dict(
        A=[(62, 62)],
        B=[(63, 63), (65, 66)],
        C=[(60, 195)],
        D=[(1, 1), (126, 127)],
        E=[],
    )
    closes = {
        code: {
            offset: 1
            for offset in range(200)
            if not any(start <= offset <= end for start, end in gaps)
        }
        for code, gaps in gaps_by_code.items()
    }
    with patch.object(quality, "lookup_join", wraps=quality.lookup_join) as join_spy:
        gaps_df = quality.find_history_gaps(make_bars_df(spark, **closes))
    assert values(gaps_df, "code", "gap_start", "gap_end", "n_missing") == [
        (code, day(start), day(end), end - start + 1)
        for code, gaps in gaps_by_code.items()
        for start, end in gaps
    ]
    assert join_spy.call_args.args[0].count() < sum(map(len, closes.values())) / 10
