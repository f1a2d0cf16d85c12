"""Incrementally refresh saved backtest results as prices are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.panel import filter_valid_runs, build_watch_list_entries
from marketframe.plans.backtest import METRICS_SCHEMA, Backtest, summarize_runs
from marketframe.plans.loads import load_bars, resumable_load
from marketframe.schemas import LONG, struct_of
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store, validate_name
from marketframe.sources.tables import TableSpec, by_id_range

RUN_RESULTS = TableSpec(
    "run_results",
    struct_of(struct_of(run_id=LONG, initial_money=LONG), METRICS_SCHEMA),
    ["run_id"],
    periods=by_id_range("run_id"),
)
_OLD_RESULT_SCHEMA = struct_of(run_id=LONG, old_final_money=LONG)


def replaced_results(load_id: str) -> TableSpec:
    """Return the table spec for the pre-load snapshot of each affected run's final equity."""
    return TableSpec(
        f"replaced_results/{validate_name(load_id)}", _OLD_RESULT_SCHEMA, ["run_id"]
    )


def find_affected_runs(runs: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return valid runs with new bars for a watch-list symbol in their date range, adding ``n_new_bars``."""
    runs_with_distinct_codes = filter_valid_runs(runs).withColumn(
        "codes", F.array_distinct("codes")
    )
    counts = (
        build_watch_list_entries(runs_with_distinct_codes, new_bars)
        .groupBy("run_id")
        .agg(F.expr("sum(size(dates)) AS n_new_bars"))
    )
    return runs.join(counts.filter("n_new_bars > 0"), "run_id")


def _compute_run_results(runs: DataFrame, bars: DataFrame) -> DataFrame:
    return summarize_runs(runs, Backtest.of(runs, bars).figures)


def load_and_refresh(
    store: Store, runs: DataFrame, feed_rows: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Load the feed, then recompute only the runs affected by the new bars.

    Runs without a stored result are first backfilled from the pre-load bars. To resume after an
    interruption, call again with the same ``load_id`` (or None if none was given). Returns the affected
    runs' results as written, with their ``old_final_money``.
    """
    with resumable_load(store, RUN_RESULTS.name, load_id) as active_load_id:
        return _refresh(store, runs, feed_rows, active_load_id)


def _refresh(
    store: Store, runs: DataFrame, feed_rows: DataFrame, load_id: str
) -> DataFrame:
    results = store.table(RUN_RESULTS)

    def backfill_results() -> None:
        missing_runs = materialize(runs.join(results.read(), "run_id", "left_anti"))
        if not missing_runs.isEmpty():
            results.append(
                _compute_run_results(missing_runs, store.bars.read_without(load_id))
            )

    def load_and_recompute() -> DataFrame:
        load_bars(store, feed_rows, load_id=load_id)
        affected_runs = materialize(
            find_affected_runs(runs, store.bars.read_load(load_id))
        )
        counts = affected_runs.select("run_id", "n_new_bars")
        return materialize(
            counts.join(
                _compute_run_results(affected_runs, store.bars.scan()), "run_id"
            )
        )

    _, recomputed = run_concurrently(store.spark, backfill_results, load_and_recompute)
    counts = recomputed.select("run_id", "n_new_bars")
    snapshot = store.table(replaced_results(load_id))
    # Snapshot old results once, before the upsert: a resumed load may find them already overwritten.
    old_results = results.read().withColumnRenamed("final_money", "old_final_money")
    snapshot.insert_new(counts.join(old_results, "run_id"))
    results.upsert(recomputed)
    return counts.join(snapshot.read(), "run_id").join(
        results.read().drop("initial_money"), "run_id"
    )
