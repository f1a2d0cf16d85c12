"""Process backtest requests as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.metrics import METRIC_COLUMNS
from marketframe.operators.pruning import build_key_filter
from marketframe.operators.requests import get_accepted_runs, normalize_requests
from marketframe.plans.backtest import METRICS_SCHEMA, Backtest
from marketframe.plans.exports import (
    BY_REQUEST_MONTH,
    REJECTED_REQUESTS,
    quarantine_requests,
)
from marketframe.schemas import LONG, STRING, TIMESTAMP, struct_of
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store
from marketframe.sources.tables import TableSpec
from marketframe.streaming.runner import StaticSource, read_snapshot, start_stream

BACKTEST_ANSWERS = TableSpec(
    "backtest_answers",
    struct_of(
        struct_of(request_id=LONG, requested_at=TIMESTAMP, status=STRING),
        METRICS_SCHEMA,
    ),
    ["request_id"],
    periods=BY_REQUEST_MONTH,
)


def answer_requests(store: Store, raw_requests: DataFrame, bars: StaticSource) -> None:
    """Run backtests for the requests in a batch that have not been answered yet.

    Answers are written last, so an invalid request is always quarantined before it is answered.
    """
    answers_table = store.table(BACKTEST_ANSWERS)
    existing_answers = build_key_filter(raw_requests, ["request_id"])(
        answers_table.read()
    )
    pending_requests = raw_requests.join(existing_answers, "request_id", "left_anti")
    normalized = materialize(normalize_requests(pending_requests))
    _, backtest = run_concurrently(
        store.spark,
        lambda: quarantine_requests(store, normalized),
        lambda: Backtest.of(get_accepted_runs(normalized), read_snapshot(bars)),
    )
    results = backtest.portfolios.join(
        backtest.figures.select("run_id", *METRIC_COLUMNS), "run_id", "left"
    )
    results = results.selectExpr(
        "run_id AS request_id", "'ok' AS outcome", *METRIC_COLUMNS
    )
    status = F.expr("coalesce(reason, outcome, 'no_data')")
    answers_table.append(
        normalized.join(results, "request_id", "left").withColumn("status", status)
    )


def stream_backtests(
    store: Store, raw_requests: DataFrame, bars: StaticSource, every: str | None = None
) -> StreamingQuery:
    """Write exactly one row to ``BACKTEST_ANSWERS`` for each request in the stream."""
    handle_batch = partial(answer_requests, store, bars=bars)
    tables_to_compact = [BACKTEST_ANSWERS, REJECTED_REQUESTS]
    return start_stream(
        raw_requests,
        store,
        BACKTEST_ANSWERS.name,
        handle_batch,
        every,
        tables_to_compact,
    )
