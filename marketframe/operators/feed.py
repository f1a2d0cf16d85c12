"""Parse, validate and deduplicate price lines from the broker's feed.

A line is *usable* if it is unadjusted, well formed and not dated after its own as-of date, and
*accepted* if its symbol is also in the symbol master. A heavily polled code repeats the same few dates,
so wherever possible lines are deduplicated to one per bar before joining the master or the bar table.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.functions.parsing import parse_integer, parse_ymd
from marketframe.operators.catalog import bar_coverage
from marketframe.operators.listings import get_stored_codes
from marketframe.operators.pruning import build_bar_filter
from marketframe.operators.rules import Rule, with_failure_reason
from marketframe.operators.skew import (
    bucket_join,
    first_per_key,
    last_per_key,
    lookup_join,
    salted_join,
)
from marketframe.schemas import (
    BAR_BUCKET_KEY,
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    SYMBOL_KEY,
)
from marketframe.session import materialize

# Columns that sort lines by arrival order.
LINE_ORDER = ["received_at", "line_id"]

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14

_NUMBERS = f"struct({', '.join(BAR_NUMERIC_COLUMNS)})"


def type_lines(lines: DataFrame) -> DataFrame:
    """Parse ``trade_date`` and the six numeric columns, and add ``bad_fields`` and ``reason``.

    An unparseable field becomes null and is listed in ``bad_fields``; a number sent as null is
    missing, not invalid. ``reason`` is the line's first validation error, or null if it is valid.
    """
    numeric_cols = [
        parse_integer(text_col).alias(name)
        for name, text_col in NUMERIC_TEXT_COLUMNS.items()
    ]
    parsed = F.struct(parse_ymd("date_text").alias("trade_date"), *numeric_cols)
    bad_numbers = [
        f"if({text_col} IS NOT NULL AND {name} IS NULL, '{text_col}', NULL)"
        for name, text_col in NUMERIC_TEXT_COLUMNS.items()
    ]
    bad_fields = f"concat_ws(',', if(trade_date IS NULL, 'date_text', NULL), {', '.join(bad_numbers)})"
    reason = """CASE
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN bad_fields != '' THEN 'bad_number'
        WHEN trade_date > as_of THEN 'after_as_of' END"""
    # The generator blocks predicate pushdown, so each field is parsed once, not once per condition.
    return (
        lines.select("*", F.inline(F.array(parsed)))
        .withColumn("bad_fields", F.expr(bad_fields))
        .withColumn("reason", F.expr(reason))
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Return parsed lines, raw or adjusted, that are well formed and not dated after their as-of date."""
    return type_lines(lines).filter("reason IS NULL")


def usable_lines(lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines with unadjusted prices."""
    return parse_valid_lines(lines.filter("adjusted = 0"))


def filter_known_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep rows whose symbol is in ``symbols``; intended for tables with at most one row per symbol and day."""
    return rows.join(symbols, SYMBOL_KEY, "left_semi")


def flag_known_symbols(
    lines: DataFrame, symbols: DataFrame, line_key: Sequence[str]
) -> DataFrame:
    """Add ``is_known`` to line-level data, which may be skewed by symbol."""
    known_symbols = symbols.selectExpr(*SYMBOL_KEY, "true AS is_known")
    return lookup_join(lines, known_symbols, SYMBOL_KEY, line_key, "left").fillna(
        {"is_known": False}
    )


class ParsedBatch(NamedTuple):
    """The result of parsing a batch: one accepted version of each bar, and the lines to quarantine."""

    versions: DataFrame
    rejected: DataFrame


def validate_and_deduplicate_lines(
    lines: DataFrame,
    symbols: DataFrame,
    order: Sequence[str] = tuple(LINE_ORDER),
    latest: bool = False,
    rules: Sequence[Rule] = (),
) -> ParsedBatch:
    """Parse ``lines`` once, keeping each bar's first accepted line by ``order``, or its last if ``latest``.

    Malformed, future-dated and unknown-symbol lines are rejected with their raw fields and a ``reason``. Valid
    adjusted lines are skipped. The rest must also pass ``rules``, which can reference raw and parsed fields
    as well as ``symbols``. If a line fails a rule, the next version of its bar is used instead.
    """
    reason = F.expr("coalesce(reason, if(is_known, NULL, 'unknown_symbol'))")
    validated = (
        type_lines(
            flag_known_symbols(_repartition_for_parsing(lines, order), symbols, order)
        )
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL OR adjusted = 0")
    )
    if rules:
        parsed = materialize(validated)
        rule_results = with_failure_reason(
            parsed.filter("reason IS NULL"), rules, {"symbols": symbols}
        )
        validated = parsed.filter("reason IS NOT NULL").unionByName(
            rule_results.drop("rule_no")
        )
    rejected_struct = F.when(
        F.col("reason").isNotNull(), F.struct(*lines.columns, "reason")
    )
    validated = validated.withColumn("rejected", rejected_struct)
    deduplicate = last_per_key if latest else first_per_key
    deduplicated = materialize(
        deduplicate(validated, [*BAR_KEY, "rejected"], order, BAR_NUMERIC_COLUMNS)
    )
    return ParsedBatch(
        deduplicated.filter("rejected IS NULL").drop("rejected"),
        deduplicated.filter("rejected IS NOT NULL").select("rejected.*"),
    )


def _repartition_for_parsing(lines: DataFrame, line_key: Sequence[str]) -> DataFrame:
    """Repartition a batch with few partitions across all cores, as parsing costs more than a shuffle."""
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, *line_key)
        if 2 * lines.rdd.getNumPartitions() <= cores
        else lines
    )


def select_earliest_versions(
    lines: DataFrame, order: Sequence[str] = tuple(LINE_ORDER)
) -> DataFrame:
    """Return the earliest usable line for each bar."""
    return first_per_key(usable_lines(lines), BAR_KEY, order, BAR_NUMERIC_COLUMNS)


def get_accepted_versions(
    lines: DataFrame, symbols: DataFrame, order: Sequence[str] = tuple(LINE_ORDER)
) -> DataFrame:
    """Return the same ``versions`` as ``validate_and_deduplicate_lines``, without the rejected lines."""
    return materialize(
        filter_known_symbols(select_earliest_versions(lines, order), symbols)
    )


def join_stored_bars(incoming: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Join on the bar key. If ``stored`` has the store's bucketing, only ``incoming`` is shuffled."""
    return bucket_join(incoming, stored, BAR_KEY, BAR_BUCKET_KEY, how)


def unseen_bars(versions: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the versions of bars not yet stored, including those that backfill a gap."""
    return join_stored_bars(versions, bars, "left_anti")


def filter_after_high_water_mark(versions: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep the versions dated after their symbol's latest stored bar.

    Only one row per stored symbol is shuffled, even without bucketing, but gaps are not backfilled.
    """
    high_water_marks = bar_coverage(bars).selectExpr(
        *SYMBOL_KEY, "last_date AS high_water"
    )
    return versions.join(high_water_marks, SYMBOL_KEY, "left").filter(
        "high_water IS NULL OR trade_date > high_water"
    )


def changed_bars(incoming: DataFrame, bars: DataFrame) -> DataFrame:
    """Return incoming bars that are new or differ from the stored values, with an ``is_stored`` flag."""
    stored = bars.selectExpr(*BAR_KEY, f"{_NUMBERS} AS stored")
    return (
        join_stored_bars(incoming, stored, "left")
        .filter(f"stored IS DISTINCT FROM {_NUMBERS}")
        .selectExpr(*incoming.columns, "stored IS NOT NULL AS is_stored")
    )


def classify_lines(
    feed_rows: DataFrame, symbols: DataFrame, bars: DataFrame
) -> DataFrame:
    """Classify lines by load outcome: adjusted, a validation error, unknown_symbol, stored, duplicate or new."""
    reason = "if(adjusted != 0, 'adjusted', reason) AS reason"
    lines = materialize(
        type_lines(feed_rows).selectExpr(*BAR_KEY, *LINE_ORDER, reason).distinct()
    )
    usable = lines.filter("reason IS NULL")
    bar_status = (
        first_per_key(usable, BAR_KEY, LINE_ORDER)
        .selectExpr(*BAR_KEY, "line_id AS first_line_id")
        .join(
            build_bar_filter(usable)(bars).selectExpr(*BAR_KEY, "true AS is_stored"),
            BAR_KEY,
            "left",
        )
        .join(symbols.selectExpr(*SYMBOL_KEY, "true AS is_known"), SYMBOL_KEY, "left")
    )
    outcome = """CASE
        WHEN is_known IS NULL THEN 'unknown_symbol'
        WHEN is_stored THEN 'stored'
        WHEN line_id != first_line_id THEN 'duplicate'
        ELSE 'new' END"""
    with_status = salted_join(usable, bar_status, BAR_KEY, ["line_id"])
    unusable = lines.filter("reason IS NOT NULL")
    return with_status.selectExpr(
        "line_id", *BAR_KEY, f"{outcome} AS verdict"
    ).unionByName(unusable.selectExpr("line_id", *BAR_KEY, "reason AS verdict"))


def get_history_as_of(feed_rows: DataFrame, as_of_date: date) -> DataFrame:
    """Return raw and adjusted history as of ``as_of_date``, keeping the latest fetch of each bar."""
    lines = parse_valid_lines(feed_rows.filter(F.col("as_of") <= F.lit(as_of_date)))
    key = [*SYMBOL_KEY, "adjusted", "trade_date"]
    return last_per_key(lines, key, ["as_of", *LINE_ORDER], BAR_NUMERIC_COLUMNS).drop(
        *LINE_ORDER
    )


def summarize_feed_symbols(feed_rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Summarize each feed symbol's traffic and its status in the master: known, other_market or unknown."""
    status = "CASE WHEN is_known THEN 'known' WHEN code_is_stored THEN 'other_market' ELSE 'unknown' END"
    return (
        feed_rows.groupBy(*SYMBOL_KEY)
        .agg(
            F.expr("count(DISTINCT line_id) AS n_lines"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
        .join(symbols.selectExpr(*SYMBOL_KEY, "true AS is_known"), SYMBOL_KEY, "left")
        .join(get_stored_codes(symbols), "code", "left")
        .selectExpr(
            *SYMBOL_KEY,
            f"{status} AS status",
            "n_lines",
            "first_received",
            "last_received",
        )
    )


def find_store_conflicts(
    feed_rows: DataFrame, symbols: DataFrame, bars: DataFrame
) -> DataFrame:
    """Find stored bars whose values differ from at least one accepted line."""
    lines = materialize(
        usable_lines(feed_rows)
        .select(*BAR_KEY, *LINE_ORDER, *BAR_NUMERIC_COLUMNS)
        .distinct()
    )
    stored = build_bar_filter(lines)(bars).selectExpr(*BAR_KEY, f"{_NUMBERS} AS stored")
    conflicts = (
        salted_join(lines, stored, BAR_KEY, ["line_id"])
        .selectExpr("*", f"stored IS DISTINCT FROM {_NUMBERS} AS differs")
        .groupBy(*BAR_KEY, F.expr("stored.close_price AS stored_close"))
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(differs) AS n_differing"),
            F.expr("max(struct(received_at, line_id, close_price, differs)) AS latest"),
        )
        .filter("n_differing > 0")
    )
    return filter_known_symbols(conflicts, symbols).selectExpr(
        *BAR_KEY,
        "n_lines",
        "n_differing",
        "stored_close",
        "latest.close_price AS latest_close",
        "latest.differs AS latest_differs",
    )


def estimate_distinct_bars(feed_rows: DataFrame) -> DataFrame:
    """Count rows and estimate daily and cumulative distinct bars per market and as-of date.

    The cumulative estimate merges the daily sketches, so the feed is read once and never shuffled.
    """
    cumulative_window = Window.partitionBy("market").orderBy("as_of")
    sketch = f"hll_sketch_agg(xxhash64(code, trade_date), {SKETCH_LOG_REGISTERS})"
    return (
        feed_rows.filter("adjusted = 0")
        .select("*", F.explode(F.array(parse_ymd("date_text"))).alias("trade_date"))
        .filter("trade_date IS NOT NULL")
        .groupBy("market", "as_of")
        .agg(F.expr("count(*) AS n_rows"), F.expr(f"{sketch} AS sketch"))
        .withColumn("merged", F.hll_union_agg("sketch").over(cumulative_window))
        .selectExpr(
            "market",
            "as_of",
            "n_rows",
            "hll_sketch_estimate(sketch) AS distinct_bars",
            "hll_sketch_estimate(merged) AS distinct_bars_so_far",
        )
    )
