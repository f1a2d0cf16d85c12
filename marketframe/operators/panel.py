"""Build price panels from saved runs: members, trading calendars and aligned closes.

An *entry* is one position (``pos``) in a run's watch list; duplicate codes are separate entries. A
*member* is an entry with at least one bar in the run's date range. The *panel* has one row per member,
with the run's calendar in ``days`` and the member's positive closes on those days in ``closes``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.series import fill_forward, reindex
from marketframe.operators.history import attach_history, collect_close_histories
from marketframe.session import materialize

# Align each run's members in shards to spread very long watch lists across tasks.
ENTRIES_PER_SHARD = 256
MARKET_SHARDS = 4096


def filter_valid_runs(runs: DataFrame) -> DataFrame:
    """Keep runs whose ``initial_money``, ``top_k`` and ``timing_period`` are all at least 1."""
    return runs.filter("initial_money >= 1 AND top_k >= 1 AND timing_period >= 1")


def build_watch_list_entries(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Return one row per entry, with the run's other columns and the in-range ``dates`` and ``closes``."""
    entries = runs.selectExpr("* EXCEPT (codes)", "posexplode(codes) AS (pos, code)")
    return attach_history(entries, bars, ["run_id", "pos"])


def summarize_universe_members(entries: DataFrame) -> DataFrame:
    """Return each entry's membership flag, in-range bar count, and first and last bar dates."""
    return entries.selectExpr(
        "run_id",
        "pos",
        "code",
        "size(dates) > 0 AS is_member",
        "bigint(size(dates)) AS n_bars",
        "try_element_at(dates, 1) AS first_date",
        "try_element_at(dates, -1) AS last_date",
    )


def explode_universe_prices(entries: DataFrame) -> DataFrame:
    """Return one row per entry and in-range bar, with the close as stored."""
    price_points = "inline(arrays_zip(dates, closes)) AS (trade_date, close_price)"
    return entries.selectExpr("run_id", "pos", "code", price_points)


def build_watch_list_panel(runs: DataFrame, bars: DataFrame) -> DataFrame:
    """Build the panel for each run's watch list. Runs without members produce no rows."""
    members = build_watch_list_entries(runs, _nullify_invalid_closes(bars)).filter(
        "size(dates) > 0"
    )
    shard = f"pos div {ENTRIES_PER_SHARD} AS shard"
    return _align_members(members.selectExpr("* EXCEPT (start_date, end_date)", shard))


def build_market_panel(bars: DataFrame) -> DataFrame:
    """Build a panel with one run per market, covering the full history of all its symbols in code order.

    ``pos`` is only a sort key, so using the code for it avoids building a watch list.
    """
    shard = f"pmod(xxhash64(code), {MARKET_SHARDS}) AS shard"
    histories = collect_close_histories(_nullify_invalid_closes(bars))
    return _align_members(
        histories.selectExpr("*", "market AS run_id", "code AS pos", shard)
    )


def _nullify_invalid_closes(bars: DataFrame) -> DataFrame:
    """Set non-positive (untradable) closes to null. Their bars still count toward the calendar."""
    return bars.withColumn(
        "close_price", F.expr("if(close_price > 0, close_price, NULL)")
    )


def _align_members(members: DataFrame) -> DataFrame:
    """Reindex each member's closes to its run's calendar.

    The calendar comes from the member with the most bars (``source_code``), with ties broken by lowest
    ``pos``. Bars on other dates are ignored. ``is_lead`` flags each run's first member.
    """
    members = materialize(members)
    calendars = (
        members.groupBy("run_id")
        .agg(
            F.expr("min_by(struct(code, dates), struct(-size(dates), pos)) AS source"),
            F.expr("min(pos) AS lead_pos"),
            F.expr("collect_set(shard) AS shards"),
        )
        .selectExpr(
            "run_id",
            "lead_pos",
            "source.code AS source_code",
            "source.dates AS days",
            "explode(shards) AS shard",
        )
    )
    return (
        members.join(calendars.hint("merge"), ["run_id", "shard"])
        .withColumns(
            {
                "closes": reindex("dates", "closes", "days"),
                "is_lead": F.expr("pos = lead_pos"),
            }
        )
        .drop("dates", "shard", "lead_pos")
    )


def with_forward_filled_marks(panel: DataFrame) -> DataFrame:
    """Add ``marks``, the forward-filled closes used for valuation."""
    return panel.withColumn("marks", fill_forward("closes"))


def build_trading_calendar(panel: DataFrame) -> DataFrame:
    """Return one row per run and trading day; ``is_sample`` flags every ``timing_period``-th day."""
    return (
        panel.filter("is_lead")
        .selectExpr("*", "posexplode(days) AS (day_idx, trade_date)")
        .selectExpr(
            "run_id",
            "trade_date",
            "day_idx",
            "source_code",
            "day_idx % timing_period = 0 AS is_sample",
        )
    )


def align_to_calendar(panel: DataFrame) -> DataFrame:
    """Explode the panel into one row per member and day, with its close (if any) and mark."""
    return (
        with_forward_filled_marks(panel)
        .selectExpr(
            "*", "posexplode(arrays_zip(days, closes, marks)) AS (day_idx, cell)"
        )
        .selectExpr(
            "run_id",
            "pos",
            "cell.days AS trade_date",
            "code",
            "day_idx",
            "cell.closes AS close_price",
            "cell.marks AS mark",
        )
    )
