"""Export payloads for the web client. Each export overwrites its previous output and returns the written data."""

from pyspark.sql import DataFrame

from marketframe import schemas
from marketframe.operators import documents, requests
from marketframe.plans.backtest import Backtest
from marketframe.schemas import STRING, struct_of
from marketframe.session import materialize, run_concurrently
from marketframe.sources.store import Store
from marketframe.sources.tables import TableSpec, by_id_range, by_month

BY_REQUEST_MONTH = by_month("requested_at")
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    struct_of(schemas.RAW_REQUESTS, reason=STRING),
    ["request_id"],
    periods=BY_REQUEST_MONTH,
)
REJECTED_SERIES_REQUESTS = TableSpec(
    "rejected_series_requests",
    struct_of(schemas.SERIES_REQUESTS, reason=STRING),
    ["request_id"],
    periods=BY_REQUEST_MONTH,
)
REQUESTED_RUNS = TableSpec(
    "requested_runs", schemas.RUNS, ["run_id"], periods=by_id_range("run_id")
)


def quarantine_requests(
    store: Store, normalized: DataFrame, table: TableSpec = REJECTED_REQUESTS
) -> None:
    """Insert rejected requests into ``table``, with their raw form fields and rejection reason."""
    store.table(table).insert_new(normalized.filter("reason IS NOT NULL"))


def save_requests(store: Store, raw_requests: DataFrame) -> DataFrame:
    """Save accepted backtest requests as runs, quarantine the rest and return all normalized requests."""
    normalized = materialize(requests.normalize_requests(raw_requests))
    run_concurrently(
        store.spark,
        lambda: quarantine_requests(store, normalized),
        lambda: store.table(REQUESTED_RUNS).insert_new(
            requests.get_accepted_runs(normalized)
        ),
    )
    return normalized


def export_catalog(store: Store, symbols: DataFrame) -> DataFrame:
    """Publish each market's symbol list, partitioned by ``market`` and ``with_coverage``."""
    payloads = documents.catalog_documents(symbols)
    return store.publish("catalog_payloads", payloads, ["market", "with_coverage"])


def export_series(
    store: Store, series_requests: DataFrame, bars: DataFrame
) -> DataFrame:
    """Publish a response payload for every price chart request."""
    normalized = materialize(requests.normalize_series_requests(series_requests))
    payloads = documents.series_documents(
        requests.attach_requested_series(normalized, bars)
    )
    _, published = run_concurrently(
        store.spark,
        lambda: quarantine_requests(store, normalized, REJECTED_SERIES_REQUESTS),
        lambda: store.publish("series_payloads", payloads),
    )
    return published


def export_backtests(
    store: Store, raw_requests: DataFrame, bars: DataFrame
) -> DataFrame:
    """Publish a response payload for every backtest request."""
    normalized = materialize(requests.normalize_requests(raw_requests))

    def publish_payloads() -> DataFrame:
        backtest = Backtest.of(requests.get_accepted_runs(normalized), bars)
        payloads = documents.backtest_documents(
            normalized, backtest.portfolios, backtest.daily
        )
        return store.publish("backtest_payloads", payloads)

    _, published = run_concurrently(
        store.spark, lambda: quarantine_requests(store, normalized), publish_payloads
    )
    return published
