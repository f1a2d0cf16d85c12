"""Join each request to its symbol's closing prices over the requested date range.

A history is represented as two parallel arrays, ``dates`` and ``closes``. A symbol has at most one bar
per date, so array length is bounded by the number of days however many symbols and requests there are,
and the bar table is shuffled once rather than once per request.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.series import count_before
from marketframe.operators.pruning import build_code_predicate, build_date_span_filter
from marketframe.operators.skew import series_join
from marketframe.schemas import SYMBOL_KEY
from marketframe.session import run_concurrently


def collect_close_histories(bars: DataFrame) -> DataFrame:
    """Collect each symbol's ``dates`` and stored ``closes`` into one row, oldest first."""
    return (
        bars.groupBy(*SYMBOL_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(trade_date, close_price))) AS points"
            )
        )
        .selectExpr(
            *SYMBOL_KEY, "points.trade_date AS dates", "points.close_price AS closes"
        )
    )


def _filter_requested_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Keep the bars a request may need. Dates are always pushed down to the scan; codes only if there are few."""
    filter_date_span, is_requested = run_concurrently(
        requests.sparkSession,
        lambda: build_date_span_filter(requests),
        lambda: build_code_predicate(requests),
    )
    if is_requested is not None:
        return filter_date_span(bars.filter(is_requested))
    date_ranges = requests.groupBy(*SYMBOL_KEY).agg(
        F.expr("min(start_date) AS wanted_from"), F.expr("max(end_date) AS wanted_to")
    )
    return (
        filter_date_span(bars)
        .join(date_ranges, SYMBOL_KEY)
        .filter("trade_date BETWEEN wanted_from AND wanted_to")
    )


def attach_history(
    requests: DataFrame, bars: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Add ``dates`` and ``closes`` to rows of ``market``, ``code``, ``start_date``, ``end_date``.

    The range is inclusive. Every request is kept, with empty arrays if it matches no bar.
    ``request_key`` lists the columns that identify a request; they are used to salt hot symbols.
    """
    histories = collect_close_histories(_filter_requested_bars(requests, bars))
    slice_args = "n_before + 1, if(start_date <= end_date, n_through - n_before, 0)"
    return (
        series_join(requests, histories, SYMBOL_KEY, request_key, "left")
        .withColumns(
            {
                "n_before": count_before("dates", "start_date"),
                "n_through": count_before("dates", "end_date", inclusive=True),
            }
        )
        .selectExpr(
            *requests.columns,
            f"slice(coalesce(dates, array()), {slice_args}) AS dates",
            f"slice(coalesce(closes, array()), {slice_args}) AS closes",
        )
    )
