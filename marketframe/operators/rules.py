"""Declarative validation rules that enforce database-style constraints on any DataFrame.

Rules apply in order, each to the rows that passed all earlier rules, so only a row's first failure
is reported.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marketframe.functions.parsing import parse_integer
from marketframe.operators.skew import lookup_join
from marketframe.session import write_scratch

RULE_KINDS = ("required", "length", "integer", "one_of", "reference", "unique")
INTEGER_TYPES = {8: "tinyint", 16: "smallint", 32: "int", 64: "bigint"}


@dataclass(frozen=True)
class Rule:
    """A constraint on ``columns``. Failing rows are tagged with ``reason``, which defaults to ``kind``.

    - ``required``: no value is null.
    - ``length``: no value has more code points than the corresponding entry in ``limits``.
    - ``integer``: each value is null or, after trimming whitespace, an integer in ASCII digits that fits
      in ``bits`` bits. Later rules use the parsed integer.
    - ``one_of``: each value is null or in ``values``.
    - ``reference``: ``table`` has a row with matching values in columns of the same names (a foreign key).
    - ``unique``: among rows with equal values, nulls included, only the first by ``order`` passes. Ties
      are broken arbitrarily.
    """

    kind: str
    columns: Sequence[str]
    limits: Sequence[int] = ()
    bits: int = 32
    values: Sequence = ()
    table: str | None = None
    order: Sequence[str] = ()
    reason: str | None = None

    def __post_init__(self):
        if self.kind not in RULE_KINDS:
            raise ValueError(
                f"a rule's kind is one of {', '.join(RULE_KINDS)}, not {self.kind!r}"
            )
        if isinstance(self.columns, str) or not self.columns:
            raise ValueError(f"a {self.kind} rule needs a list of columns")
        if self.kind == "length" and len(self.limits) != len(self.columns):
            raise ValueError("a length rule needs one limit per column")
        if self.bits not in INTEGER_TYPES:
            raise ValueError(f"an integer has 8, 16, 32 or 64 bits, not {self.bits}")


def parse_rules(text: str) -> list[Rule]:
    """Parse rules from a JSON array of objects with the fields of ``Rule``."""
    return [Rule(**fields) for fields in json.loads(text)]


class RuleCount(NamedTuple):
    """Counts of checked, failed and passed rows for one rule."""

    rule_no: int
    kind: str
    n_checked: int
    n_failed: int
    n_passed: int


class ValidationResult(NamedTuple):
    """Valid rows (``passed``), the same rows with parsed integers (``typed``) and invalid rows (``failed``).

    Failed rows are unchanged except for a 1-based ``rule_no`` and a ``reason``. Duplicates are preserved.
    """

    passed: DataFrame
    typed: DataFrame
    failed: DataFrame
    counts: list[RuleCount]


def validate(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame] = {}
) -> ValidationResult:
    """Split ``df`` into rows that pass and fail ``rules``; ``tables`` holds the referenced tables by name.

    The evaluated rows are written once to shared scratch storage, and counts are observed during the write.
    """
    evaluated, column_exprs = _evaluate_rules(df, rules, tables)
    observation = Observation()
    failure_counts = (
        F.count_if(F.col("rule_no") == i).alias(str(i))
        for i in range(1, len(rules) + 1)
    )
    evaluated = write_scratch(
        evaluated.observe(observation, F.count("*").alias("n_rows"), *failure_counts),
        "judged-rows",
    )

    metrics, counts = observation.get, []
    n_remaining = metrics["n_rows"]
    for rule_no, rule in enumerate(rules, 1):
        n_failed = metrics[str(rule_no)]
        counts.append(
            RuleCount(rule_no, rule.kind, n_remaining, n_failed, n_remaining - n_failed)
        )
        n_remaining -= n_failed
    passed = evaluated.filter("rule_no IS NULL")
    typed = passed.select(
        *(F.expr(expr).alias(name) for name, expr in column_exprs.items())
    )
    return ValidationResult(
        passed.select("row.*"),
        typed,
        _attach_reasons(evaluated.filter("rule_no > 0"), rules),
        counts,
    )


def with_failure_reason(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame] = {}
) -> DataFrame:
    """Add the ``rule_no`` and ``reason`` of each row's first failure; both are null for valid rows."""
    return _attach_reasons(_evaluate_rules(df, rules, tables)[0], rules)


def _attach_reasons(evaluated: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    reasons = F.array(*(F.lit(rule.reason or rule.kind) for rule in rules)).cast(
        "array<string>"
    )
    names = [
        name
        for name in evaluated.select("row.*").columns
        if name.lower() not in ("rule_no", "reason")
    ]
    input_cols = (F.col("row")[name].alias(name) for name in names)
    return evaluated.select(
        *input_cols, "rule_no", F.try_element_at(reasons, "rule_no").alias("reason")
    )


def _evaluate_rules(
    df: DataFrame, rules: Sequence[Rule], tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, str]]:
    """Return each ``row`` as a struct with its first failed ``rule_no``, plus a SQL expression per column."""
    evaluated = df.select(
        F.struct("*").alias("row"), F.lit(None).cast("int").alias("rule_no")
    )
    column_exprs = {
        name: "row.`" + name.replace("`", "``") + "`" for name in df.columns
    }
    for rule_no, rule in enumerate(rules, 1):
        if missing_cols := {*rule.columns, *rule.order}.difference(column_exprs):
            raise ValueError(
                f"rule {rule_no} names {', '.join(sorted(missing_cols))}, which the table lacks"
            )
        if rule.kind == "reference" and rule.table not in tables:
            raise ValueError(
                f"rule {rule_no} refers to the table {rule.table}, which was not given"
            )
        rule_cols = [F.expr(column_exprs[name]) for name in rule.columns]
        match rule.kind:
            case "required":
                violations = [col.isNull() for col in rule_cols]
            case "length":
                violations = [
                    F.length(col) > limit
                    for col, limit in zip(rule_cols, rule.limits, strict=True)
                ]
            case "one_of":
                violations = [~col.isin(list(rule.values)) for col in rule_cols]
            case "integer":
                aliases = {
                    name: f"number_{rule_no}_{i}" for i, name in enumerate(rule.columns)
                }
                evaluated = _with_parsed_integers(
                    evaluated,
                    {aliases[name]: column_exprs[name] for name in aliases},
                    rule.bits,
                )
                violations = [
                    F.expr(column_exprs[name]).isNotNull() & F.isnull(aliases[name])
                    for name in aliases
                ]
                column_exprs |= aliases
            case "reference":
                evaluated = _with_reference_match(
                    evaluated, rule_cols, tables[rule.table].select(*rule.columns)
                )
                violations = [F.col("passes").isNull()]
            case _:
                evaluated = _with_first_row_per_key(
                    evaluated,
                    rule_cols,
                    [F.expr(column_exprs[name]) for name in rule.order],
                )
                violations = [F.col("passes").isNull()]
        first_failure = F.coalesce("rule_no", F.when(reduce(or_, violations), rule_no))
        evaluated = evaluated.withColumn("rule_no", first_failure).drop("passes")
    return evaluated, column_exprs


def _with_parsed_integers(
    evaluated: DataFrame, source_exprs: Mapping[str, str], bits: int
) -> DataFrame:
    schema = evaluated.selectExpr(*source_exprs.values()).schema
    parsed_cols = (
        (
            F.expr(expr)
            if isinstance(field.dataType, IntegralType)
            else parse_integer(f"string({expr})")
        )
        for expr, field in zip(source_exprs.values(), schema, strict=True)
    )
    typed_cols = (
        col.try_cast(INTEGER_TYPES[bits]).alias(name)
        for col, name in zip(parsed_cols, source_exprs)
    )
    # Filters are not pushed down through a generator, so each string is parsed only once.
    return evaluated.select("*", F.inline(F.array(F.struct(*typed_cols))))


def _with_reference_match(
    evaluated: DataFrame, key: Sequence[Column], reference: DataFrame
) -> DataFrame:
    join_key = [f"key_{i}" for i in range(len(key))]
    reference = reference.toDF(*join_key).distinct().withColumn("passes", F.lit(True))
    keyed = evaluated.withColumns(dict(zip(join_key, key, strict=True)))
    return lookup_join(keyed, reference, join_key, ["to_json(row)"], "left").drop(
        *join_key
    )


def _with_first_row_per_key(
    evaluated: DataFrame, key: Sequence[Column], order: Sequence[Column]
) -> DataFrame:
    """Flag the first valid row per key, aggregating map-side and joining back on row number to avoid skew."""
    numbered = write_scratch(
        evaluated.withColumn("row_no", F.monotonically_increasing_id()), "numbered-rows"
    )
    first_row_no = (
        F.min(F.struct(*order, "row_no"))["row_no"] if order else F.min("row_no")
    )
    valid_by_key = numbered.filter("rule_no IS NULL").groupBy(
        F.struct(*key).alias("key")
    )
    first_rows = valid_by_key.agg(first_row_no.alias("row_no")).selectExpr(
        "row_no", "true AS passes"
    )
    return numbered.join(first_rows, "row_no", "left").drop("row_no")
