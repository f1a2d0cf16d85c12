"""Normalize a dump of the legacy price database for import into the store."""

from pyspark.sql import DataFrame

from marketframe.functions.parsing import parse_ymd
from marketframe.operators.feed import join_stored_bars
from marketframe.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, SYMBOL_KEY


def normalize_legacy_prices(
    legacy_prices: DataFrame, swap_high_low: bool = True
) -> DataFrame:
    """Convert the dump to the ``bars`` schema; ``trade_date`` is null where ``date_ymd`` is invalid.

    The legacy loader swapped the high and low columns.
    """
    high_col, low_col = (
        ("low_price", "high_price") if swap_high_low else ("high_price", "low_price")
    )
    return legacy_prices.withColumn(
        "trade_date", parse_ymd("string(date_ymd)")
    ).selectExpr(
        *SYMBOL_KEY,
        "date_ymd",
        "trade_date",
        "bigint(open_price) AS open_price",
        f"bigint({high_col}) AS high_price",
        f"bigint({low_col}) AS low_price",
        "bigint(close_price) AS close_price",
        "bigint(trade_count) AS volume",
        "bigint(trade_money) AS turnover",
    )


def classify_import_rows(
    normalized_prices: DataFrame, symbols: DataFrame, bars: DataFrame
) -> DataFrame:
    """Add each row's ``outcome``: bad_date, unknown_symbol, stored or added."""
    outcome = """CASE
        WHEN trade_date IS NULL THEN 'bad_date'
        WHEN is_known IS NULL THEN 'unknown_symbol'
        WHEN is_stored THEN 'stored'
        ELSE 'added' END"""
    return (
        join_stored_bars(
            normalized_prices, bars.selectExpr(*BAR_KEY, "true AS is_stored"), "left"
        )
        .join(symbols.selectExpr(*SYMBOL_KEY, "true AS is_known"), SYMBOL_KEY, "left")
        .selectExpr(
            *SYMBOL_KEY,
            "date_ymd",
            "trade_date",
            *BAR_NUMERIC_COLUMNS,
            f"{outcome} AS outcome",
        )
    )
