"""Tests for declarative validation rules. All rows are synthetic, and many are deliberately invalid."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from marketframe import cli
from marketframe.operators.rules import Rule, parse_rules, validate, with_failure_reason
from marketframe.plans import loads
from marketframe.plans.checks import INCOMING_RULES, check_table
from marketframe.queries import models
from marketframe.sources.inputs import input_path
from tests.support import to_multiset, get_data_dir, make_df, values, write_tables


def texts(spark, *strings):
    return spark.createDataFrame(list(enumerate(strings)), "place int, text string")


def collect_failures(df, *rules, **tables) -> list:
    failed_df = with_failure_reason(df, rules, tables).filter("rule_no > 0")
    return [text for _, text in values(failed_df, "place", "text")]


def test_rule_edge_cases(spark):
    df = texts(spark, None, "", "\U0001f600\U0001f600", "ab ")
    assert collect_failures(df, Rule("required", ["text"])) == [None]
    assert collect_failures(df, Rule("length", ["text"], limits=[2])) == ["ab "]
    assert collect_failures(df, Rule("one_of", ["text"], values=["", "ab "])) == [
        "\U0001f600\U0001f600"
    ]
    reference_df = texts(spark, None, "", "", "ab", "\U0001f600\U0001f600")
    assert collect_failures(
        df, Rule("reference", ["text"], table="known"), known=reference_df
    ) == [None, "ab "]
    assert collect_failures(df) == []


def test_integer_rule_accepts_signed_ascii_digits_within_range(spark):
    valid_texts = [None, "　+007\t", "-2147483648", "2147483647", "0" * 30]
    invalid_texts = ["", "2147483648", "1,250", "12.5", "1e3", "１２", "+-1", "1 2"]
    df = texts(spark, *valid_texts, *invalid_texts)
    result = validate(df, [Rule("integer", ["text"])])
    assert [text for _, text in values(result.failed, "place", "text")] == invalid_texts
    assert values(result.passed) == list(enumerate(valid_texts))
    assert values(result.typed) == list(enumerate([None, 7, -(2**31), 2**31 - 1, 0]))
    assert "2147483648" not in collect_failures(df, Rule("integer", ["text"], bits=64))


def test_rules_apply_in_order_to_filtered_rows_and_cast_values(spark):
    rules = [
        Rule("one_of", ["place"], values=[1, 2, 3, 4, 5]),
        Rule("integer", ["text"]),
        Rule("unique", ["text"], order=["place"], reason="repeat"),
        Rule("required", ["text"]),
    ]
    result = validate(texts(spark, "7", "07", " 7", None, None, "x"), rules)
    assert values(result.passed) == [(1, "07")]
    assert values(result.failed, "place", "rule_no", "reason") == [
        (0, 1, "one_of"),
        (2, 3, "repeat"),
        (3, 4, "required"),
        (4, 3, "repeat"),
        (5, 2, "integer"),
    ]
    assert [count[2:] for count in result.counts] == [
        (6, 1, 5),
        (5, 1, 4),
        (4, 2, 2),
        (2, 1, 1),
    ]


def test_validate_handles_hot_key_and_internal_column_name_collisions(
    spark, as_on_a_large_cluster
):
    colliding_cols = dict.fromkeys(
        ["row", "row_no", "passes", "key_0", "salt", "reason", "odd.name"],
        F.lit("given"),
    )
    df = (
        spark.range(3000)
        .selectExpr("if(id % 2 = 0, 0, id % 500) AS key")
        .withColumns(colliding_cols)
    )
    rules = [
        Rule("reference", ["key"], table="keys"),
        Rule("unique", ["key", "odd.name"]),
    ]
    result = validate(df, rules, {"keys": spark.range(100).toDF("key")})
    assert to_multiset(result.passed) == to_multiset(df.filter("key < 100").distinct())
    assert to_multiset(result.failed.select("reason")) == {
        ("reference",): 1200,
        ("unique",): 1800 - 51,
    }


@pytest.mark.parametrize("name", INCOMING_RULES)
def test_empty_table_reports_zero_counts_for_every_rule(spark, store, name):
    tables = {"symbols": make_df(spark, "symbols", [])}
    rules = INCOMING_RULES[name]
    counts_df = check_table(store, name, make_df(spark, name, []), rules, tables)
    assert values(counts_df) == [
        (name, rule_no, rule.kind, 0, 0, 0) for rule_no, rule in enumerate(rules, 1)
    ]
    assert store.published(f"checked/{name}_passed").isEmpty()


@pytest.mark.parametrize(
    "fields",
    [
        {"kind": "positive", "columns": ["text"]},
        {"kind": "required", "columns": "text"},
        {"kind": "required", "columns": ["missing"]},
        {"kind": "length", "columns": ["text"]},
        {"kind": "integer", "columns": ["text"], "bits": 31},
        {"kind": "reference", "columns": ["text"], "table": "absent"},
    ],
)
def test_invalid_rules_are_rejected(spark, fields):
    with pytest.raises(ValueError):
        validate(texts(spark), parse_rules(json.dumps([fields])))


def test_check_table_command_validates_against_rules_file(store, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, code_names=[{"code": "A"}, {"code": "A"}, {"code": "B"}]
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text('[{"kind": "unique", "columns": ["code"]}]')
    for _ in range(2):
        cli_args = [
            "--rows",
            input_path(data_dir, "code_names"),
            "--rules",
            str(rules_path),
        ]
        cli.main(["check-table", "--store", store.root, *cli_args])
    assert "| code_names | 1 | unique | 3 | 1 | 2 |" in capsys.readouterr().out
    assert values(store.published("checked/code_names_passed"), "code") == [
        ("A",),
        ("B",),
    ]
    assert values(store.published("checked/code_names_failed"), "code", "reason") == [
        ("A", "unique")
    ]


@pytest.mark.parametrize(
    ("command", "quarantine", "close"),
    [
        ("load-bars", loads.REJECTED_LINES, 11),
        ("load-pages", loads.REJECTED_PAGE_LINES, 11),
        ("apply-corrections", loads.REJECTED_LINES, 12),
    ],
)
def test_price_load_quarantines_lines_that_fail_validation(
    store, tmp_path, command, quarantine, close
):
    symbol = {"market": "kospi", "code": "007"}
    response = symbol | {"as_of": date(2024, 5, 2), "adjusted": 0}
    response["received_at"] = datetime(2024, 5, 2, tzinfo=UTC)
    lines = [
        {"date_text": "20240502", "close_text": text}
        for text in (None, "11", "12", "2147483648", "x")
    ]
    data_dir = write_tables(
        tmp_path,
        feed_rows=[
            response | line | {"line_id": line_id} for line_id, line in enumerate(lines)
        ],
        bar_pages=[response | {"page_id": 1, "page_no": 1, "page_lines": lines}],
    )
    rules = [{"kind": "required", "columns": ["close_price"], "reason": "no_close"}]
    rules.append({"kind": "integer", "columns": ["close_price"]})
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    store.symbols.replace(make_df(store.spark, "symbols", [symbol]))

    cli.main(
        [
            command,
            "--store",
            store.root,
            "--data",
            data_dir,
            "--line-rules",
            str(tmp_path / "rules.json"),
        ]
    )
    assert values(store.bars.read(), "trade_date", "close_price") == [
        (date(2024, 5, 2), close)
    ]
    rejected = values(store.table(quarantine).read(), "reason", "close_text")
    assert rejected == [
        ("bad_number", "x"),
        ("integer", "2147483648"),
        ("no_close", None),
    ]


def test_model_scoring_works_after_validation_in_same_session(spark):
    validate(texts(spark, "a"), [Rule("required", ["text"])])
    probabilities = values(
        models.direction_classifier(spark, get_data_dir("sf0.001")), "probability"
    )
    assert probabilities and all(
        0 < probability < 1 for (probability,) in probabilities
    )
