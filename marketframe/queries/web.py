"""Queries that process web form requests and build their response documents."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.operators import documents, requests
from marketframe.plans import exports
from marketframe.queries.workspace import open_store
from marketframe.session import materialize
from marketframe.sources.inputs import read_input, read_inputs


def requests_normalize(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Save raw backtest requests as typed runs and return their parsed fields or rejection reasons."""
    raw_requests = read_input(spark, data_dir, "raw_requests")
    normalized = exports.save_requests(open_store(spark, target), raw_requests)
    flattened = normalized.selectExpr(
        "request_id", "reason", "run.*", "array_size(run.codes) AS n_codes"
    )
    return flattened.drop("run_id", "codes")


def price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing prices for each chart request, one row per data point."""
    series_requests, bars = read_inputs(spark, data_dir, "series_requests", "bars")
    normalized = materialize(
        requests.normalize_series_requests(series_requests.drop("headername"))
    )
    return requests.explode_series_points(
        requests.attach_requested_series(normalized, bars)
    )


def popular_codes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently requested codes, to prioritize price refreshes."""
    return requests.find_popular_codes(
        *read_inputs(spark, data_dir, "raw_requests", "series_requests")
    )


def export_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export each market's symbol catalog as a document for the symbol picker."""
    return exports.export_catalog(
        open_store(spark, target), read_input(spark, data_dir, "symbols")
    )


def paginate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the symbol picker's catalog, for lists too large for a single response."""
    return documents.catalog_pages(read_input(spark, data_dir, "symbols"))


def export_series(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export a price chart document for each chart request."""
    series_requests, bars = read_inputs(spark, data_dir, "series_requests", "bars")
    return exports.export_series(open_store(spark, target), series_requests, bars)


def export_backtests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse and run each backtest request, then export its result document."""
    raw_requests, bars = read_inputs(spark, data_dir, "raw_requests", "bars")
    return exports.export_backtests(open_store(spark, target), raw_requests, bars)


def requested_codes_lookup(
    spark: SparkSession,
    data_dir: str,
    code: str | None = None,
    market: str = requests.DEFAULT_MARKET,
) -> DataFrame:
    """Look up all requested codes, or just ``code``, in the symbol master and suggest corrections."""
    if code is None:
        request_dfs = read_inputs(
            spark, data_dir, "series_requests", "raw_requests", "runs"
        )
        codes = requests.count_code_mentions(*request_dfs)
    else:
        codes = spark.createDataFrame([(market, code)], "market string, code string")
    return requests.look_up_codes(codes, read_input(spark, data_dir, "symbols"))
