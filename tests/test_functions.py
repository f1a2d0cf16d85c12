"""Test column expressions against Python reference implementations on generated and hand-picked inputs."""

import bisect
import re
from datetime import date
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.functions import exact, parsing, series

MAX_LONG = 2**63 - 1
AMOUNTS = st.one_of(st.integers(1, 50_000), st.integers(1, MAX_LONG))
few_examples = settings(max_examples=12, deadline=None, database=None, derandomize=True)


def evaluate(spark, schema_ddl: str, rows: list[tuple], expression) -> list:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    return [row[0] for row in df.coalesce(1).select(expression).collect()]


@few_examples
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS), min_size=30))
@example([(40_000 + delta, 40_000) for delta in range(-40, 41)])
@example([(20_001 * 10**14 + delta, 2 * 10**18) for delta in (-1, 0, 1)])
@example([(19_997 * 10**14 + delta, 2 * 10**18) for delta in (-1, 0, 1)])
@example([(MAX_LONG - 10**12, MAX_LONG), (1, MAX_LONG), (MAX_LONG, 1)])
def test_change_pct_matches_exact_value_rounded_half_even(spark, pairs):
    actual = evaluate(
        spark, "new long, old long", pairs, exact.change_pct("new", "old")
    )
    expected = [
        float(round(Fraction(10_000 * (new - old), old))) / 100 for new, old in pairs
    ]
    assert list(map(repr, actual)) == list(map(repr, expected))


@few_examples
@given(st.lists(st.tuples(AMOUNTS, AMOUNTS, AMOUNTS), min_size=30))
@example(
    [
        (MAX_LONG, MAX_LONG, MAX_LONG),
        (MAX_LONG, MAX_LONG, 1),
        (MAX_LONG, MAX_LONG - 1, MAX_LONG),
    ]
)
def test_scale_down_rounds_down_and_returns_null_on_overflow(spark, triples):
    actual = evaluate(
        spark, "a long, b long, c long", triples, exact.scale_down("a", "b", "c")
    )
    assert actual == [
        a * b // c if a * b // c <= MAX_LONG else None for a, b, c in triples
    ]


@few_examples
@given(st.lists(st.lists(st.none() | st.integers(0, 9), min_size=1), min_size=20))
def test_fill_forward(spark, arrays):
    actual = evaluate(
        spark, "v array<long>", [(v,) for v in arrays], series.fill_forward("v")
    )
    assert actual == [
        list(accumulate(v, lambda acc, x: acc if x is None else x)) for v in arrays
    ]


DAY_LISTS = st.sets(st.integers(0, 30)).map(sorted)


@few_examples
@given(st.lists(st.tuples(DAY_LISTS, DAY_LISTS), min_size=20))
def test_reindex_aligns_by_date(spark, pairs):
    rows = [(days, [day * 10 for day in days], calendar) for days, calendar in pairs]
    schema_ddl = "d array<int>, v array<long>, c array<int>"
    actual = evaluate(spark, schema_ddl, rows, series.reindex("d", "v", "c"))
    assert actual == [
        [day * 10 if day in days else None for day in calendar]
        for days, calendar in pairs
    ]


@pytest.mark.parametrize(
    ("inclusive", "search"), [(False, bisect.bisect_left), (True, bisect.bisect)]
)
def test_count_before(spark, inclusive, search):
    rows = [
        (list(range(0, 2 * n, 2)), limit)
        for n in (0, 1, 8, 33)
        for limit in range(-1, 70)
    ]
    actual = evaluate(
        spark, "d array<int>, x int", rows, series.count_before("d", "x", inclusive)
    )
    assert actual == [search(days, limit) for days, limit in rows]


def parsed(spark, cases: dict, expression) -> dict:
    results = evaluate(spark, "text string", [(text,) for text in cases], expression)
    return dict(zip(cases, results, strict=True))


def test_parse_integer(spark):
    valid_cases = {
        "12": 12,
        " +007\t": 7,
        "　-5\n": -5,
        "0" * 30: 0,
        str(-(2**63)): -(2**63),
    }
    # Synthetic inputs, deliberately malformed for this test.
    invalid_inputs = [
        None,
        "",
        " ",
        "1,250",
        "12.5",
        "1e3",
        "１２",
        "1 2",
        "--4",
        "\x1f4",
        "4L",
        str(2**63),
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert parsed(spark, cases, parsing.parse_integer("text")) == cases


def test_parse_count(spark):
    cases = {"+03\t": 3, "010": 10} | dict.fromkeys(
        ["0", "00", "-1", "2.5", str(2**31), None]
    )
    assert parsed(spark, cases, parsing.parse_count("text", "INT")) == cases


def test_parse_ymd(spark):
    valid_cases = {
        "20240229": date(2024, 2, 29),
        "\t00010101 ": date.min,
        "15821010": date(1582, 10, 10),
    }
    cases = valid_cases | dict.fromkeys(
        ["20230229", "00000101", "2024052", "2024-5-2", "", None]
    )
    assert parsed(spark, cases, parsing.parse_ymd("text")) == cases
