"""Prefilters that avoid scanning or shuffling a whole large table for a small request or micro-batch.

They are only an optimization: rows with other keys may remain, but rows with a requested key are
never dropped. Building a filter evaluates its input eagerly, so the input should be cheap to read.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.schemas import SYMBOL_KEY
from marketframe.session import run_concurrently

MAX_PUSHED_CODES = 250
MAX_BROADCAST_HASHES = 1_000_000
# Years are clamped to this range to bound the size of year lists.
FIRST_YEAR, LAST_YEAR = 1900, 2100

Prefilter = Callable[[DataFrame], DataFrame]


def build_code_predicate(requested: DataFrame) -> Column | None:
    """Build an IN predicate for the codes in ``requested``, or return None if there are too many.

    The predicate is pushed down to the Parquet reader, which skips most of a table sorted by code.
    """
    codes = requested.select("code").dropna().distinct().take(MAX_PUSHED_CODES + 1)
    return (
        F.col("code").isin([row.code for row in codes])
        if len(codes) <= MAX_PUSHED_CODES
        else None
    )


def build_key_filter(requested: DataFrame, key: Sequence[str]) -> Prefilter:
    """Build a pre-shuffle semi-join filter on key hashes, or a no-op if there are too many to broadcast."""
    key_hash = F.xxhash64(*key)
    hashes = requested.select(key_hash.alias("key_hash")).distinct()
    if hashes.count() > MAX_BROADCAST_HASHES:
        return lambda df: df
    return lambda df: df.join(
        F.broadcast(hashes), key_hash == F.col("key_hash"), "left_semi"
    )


def build_symbol_filter(requested: DataFrame) -> Prefilter:
    """Build a symbol filter using predicate pushdown for a few codes, otherwise ``build_key_filter``."""
    code_predicate = build_code_predicate(requested)
    if code_predicate is None:
        return build_key_filter(requested, SYMBOL_KEY)
    return lambda df: df.filter(code_predicate)


def build_range_filter(requested: DataFrame, column: str) -> Prefilter:
    """Build a min/max filter that keeps nulls and enables file skipping on data sorted by ``column``."""
    min_value, max_value = requested.agg(F.min(column), F.max(column)).first()
    return lambda df: df.filter(
        F.col(column).between(min_value, max_value) | F.col(column).isNull()
    )


def build_date_span_filter(requests: DataFrame) -> Prefilter:
    """Build a filter for bars from the earliest ``start_date`` through the latest ``end_date``.

    If the table has a ``trade_year`` column, partitions that overlap no request are pruned, even
    those between two requested years.
    """

    def clamp_year(year: Column) -> Column:
        return F.least(F.greatest(year, F.lit(FIRST_YEAR)), F.lit(LAST_YEAR))

    min_day, max_day, year_ranges = (
        requests.filter("start_date <= end_date")
        .agg(
            F.unix_date(F.min("start_date")),
            F.unix_date(F.max("end_date")),
            F.collect_set(
                F.array(
                    clamp_year(F.year("start_date")), clamp_year(F.year("end_date"))
                )
            ),
        )
        .first()
    )
    date_predicate = F.col("trade_date").between(
        *(F.date_from_unix_date(F.lit(day)) for day in (min_day, max_day))
    )
    requested_years = {
        year for start, end in year_ranges for year in range(start, end + 1)
    }
    return _build_date_filter(
        date_predicate, clamp_year(F.col("trade_year")).isin(sorted(requested_years))
    )


def _build_date_filter(date_predicate: Column, year_predicate: Column) -> Prefilter:
    return lambda bars: bars.filter(
        date_predicate & year_predicate
        if "trade_year" in bars.columns
        else date_predicate
    )


def build_bar_filter(requested: DataFrame, and_later: bool = False) -> Prefilter:
    """Build a filter for the requested symbols and date range; ``and_later`` removes the upper date bound.

    If the table has a ``trade_year`` column, as a store ``scan`` does, other years' partitions are pruned.
    """
    date_stats = requested.agg(
        F.min("trade_date"), F.max("trade_date"), F.collect_set(F.year("trade_date"))
    )
    (min_date, max_date, years), symbol_filter = run_concurrently(
        requested.sparkSession, date_stats.first, lambda: build_symbol_filter(requested)
    )
    if and_later:
        dates, years = F.col("trade_date") >= min_date, F.col("trade_year") >= min(
            years, default=None
        )
    else:
        dates, years = F.col("trade_date").between(min_date, max_date), F.col(
            "trade_year"
        ).isin(years)
    return lambda bars: symbol_filter(_build_date_filter(dates, years)(bars))
