"""Validate incoming tables against the application's database constraints before loading."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from marketframe.operators.listings import MAX_CODE_LENGTH, MAX_NAME_LENGTH
from marketframe.operators.rules import Rule, validate
from marketframe.schemas import (
    INT,
    LINE_TEXT_COLUMNS,
    LONG,
    STRING,
    SYMBOL_KEY,
    struct_of,
)
from marketframe.session import run_concurrently
from marketframe.sources.store import Store, validate_name

RULE_COUNTS_SCHEMA = struct_of(
    table_name=STRING,
    rule_no=INT,
    kind=STRING,
    n_checked=LONG,
    n_failed=LONG,
    n_passed=LONG,
)

# Constraints that the application's tables impose on incoming symbol names and price rows.
INCOMING_RULES = {
    "code_names": [
        Rule("required", ["code", "symbol_name"]),
        Rule(
            "length", ["code", "symbol_name"], limits=[MAX_CODE_LENGTH, MAX_NAME_LENGTH]
        ),
        Rule("unique", ["code"]),
    ],
    "feed_rows": [
        Rule("required", ["code", "date_text"]),
        Rule("length", ["code"], limits=[MAX_CODE_LENGTH]),
        Rule("integer", LINE_TEXT_COLUMNS),
        Rule("reference", SYMBOL_KEY, table="symbols"),
        Rule(
            "unique",
            [*SYMBOL_KEY, "adjusted", "date_text"],
            order=["received_at", "line_id"],
        ),
    ],
}


def check_table(
    store: Store,
    name: str,
    rows: DataFrame,
    rules: Sequence[Rule],
    tables: Mapping[str, DataFrame] = {},
) -> DataFrame:
    """Validate ``rows`` and overwrite ``checked/<name>_passed``, ``_failed`` and ``_counts``.

    Returns the counts table, with one row per rule.
    """
    prefix = f"checked/{validate_name(name)}"
    result = validate(rows, rules, tables)
    counts = [{"table_name": name, **count._asdict()} for count in result.counts]
    report = store.spark.createDataFrame(
        pa.Table.from_pylist(counts, to_arrow_schema(RULE_COUNTS_SCHEMA))
    )
    run_concurrently(
        store.spark,
        lambda: store.publish(f"{prefix}_passed", result.passed),
        lambda: store.publish(f"{prefix}_failed", result.failed),
    )
    return store.publish(f"{prefix}_counts", report.coalesce(1))
