"""Import and export the web application's four tables (symbols and prices per market) via files or a database."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.functions.display import ymd_number
from marketframe.functions.parsing import parse_ymd
from marketframe.operators.catalog import bar_coverage, filter_by_market
from marketframe.operators.listings import MAX_CODE_LENGTH, MAX_NAME_LENGTH
from marketframe.operators.rules import Rule, validate
from marketframe.plans.loads import REJECTED_LEGACY_PRICES, import_legacy_prices
from marketframe.schemas import (
    BAR_KEY,
    BAR_NUMERIC_COLUMNS,
    INT,
    LONG,
    STRING,
    SYMBOL_KEY,
    struct_of,
)
from marketframe.session import run_concurrently
from marketframe.sources.database import (
    APPLICATION_NAMES,
    to_legacy_master,
    to_legacy_prices,
)
from marketframe.sources.foreign import ForeignTables
from marketframe.sources.store import Store

MARKETS = ("kospi", "kosdaq")
# Name templates and schemas of the application's tables.
SYMBOL_TABLE = (
    "stock_code.{}",
    struct_of(code=STRING, name=STRING, odate=INT, rdate=INT),
)
PRICE_TABLE = (
    "stock_{}.daily_price",
    struct_of(
        code=STRING,
        date=INT,
        open=INT,
        low=INT,
        high=INT,
        close=INT,
        count=INT,
        money=INT,
    ),
)

# Constraints that symbols and bars must satisfy to be written to those tables.
SYMBOL_RULES = [
    Rule("required", SYMBOL_KEY, reason="key_missing"),
    Rule("one_of", ["market"], values=MARKETS, reason="other_market"),
    Rule("length", ["code"], limits=[MAX_CODE_LENGTH], reason="code_too_long"),
    Rule("length", ["symbol_name"], limits=[MAX_NAME_LENGTH], reason="name_too_long"),
    Rule("unique", SYMBOL_KEY, order=["symbol_name"], reason="duplicate"),
]
BAR_RULES = [
    Rule("required", BAR_KEY, reason="key_missing"),
    Rule("reference", SYMBOL_KEY, table="symbols", reason="unknown_symbol"),
    Rule("integer", BAR_NUMERIC_COLUMNS, reason="overflow"),
    Rule("unique", BAR_KEY, order=BAR_NUMERIC_COLUMNS, reason="duplicate"),
]


def write_app_tables(
    target: ForeignTables, master: DataFrame, prices: DataFrame
) -> None:
    """Overwrite the tables, symbols first, with ``to_legacy_master`` and ``to_legacy_prices`` output as is."""
    target.replace(
        {
            name_template.format(market): filter_by_market(df, market)
            .withColumnsRenamed(APPLICATION_NAMES)
            .to(schema)
            for (name_template, schema), df in (
                (SYMBOL_TABLE, master),
                (PRICE_TABLE, prices),
            )
            for market in MARKETS
        }
    )


def read_app_tables(source: ForeignTables) -> list[DataFrame]:
    """Read the symbol master and prices in the format that ``write_app_tables`` accepts.

    Each row's market is derived from its source table. Integers are read as 64-bit, since an
    installation may have widened its columns.
    """
    internal_names = {
        app_name: internal_name for internal_name, app_name in APPLICATION_NAMES.items()
    }

    def read_all_markets(name_template: str, schema: StructType) -> DataFrame:
        widened_schema = struct_of(
            **{
                field.name: LONG if field.dataType == INT else STRING
                for field in schema
            }
        )
        tables = {
            market: source.read(name_template.format(market), widened_schema)
            for market in MARKETS
        }
        market_dfs = (
            table.select(F.lit(market).alias("market"), "*")
            for market, table in tables.items()
        )
        return reduce(DataFrame.union, market_dfs).withColumnsRenamed(internal_names)

    return [read_all_markets(*SYMBOL_TABLE), read_all_markets(*PRICE_TABLE)]


def export_app_tables(
    store: Store, target: ForeignTables, symbols: DataFrame, bars: DataFrame
) -> DataFrame:
    """Export valid symbols and bars to ``target`` and quarantine the rest in ``store``.

    Returns each bar's outcome and, if it was written, the values read back from ``target``.
    """
    symbol_result = validate(symbols.select(*SYMBOL_KEY, "symbol_name"), SYMBOL_RULES)
    bar_result = validate(
        bars.select(*BAR_KEY, *BAR_NUMERIC_COLUMNS),
        BAR_RULES,
        {"symbols": symbol_result.passed},
    )
    with_coverage = symbol_result.passed.join(
        bar_coverage(bar_result.passed), SYMBOL_KEY, "left"
    )
    run_concurrently(
        store.spark,
        lambda: store.publish("unexported_symbols", symbol_result.failed),
        lambda: store.publish("unexported_bars", bar_result.failed),
        lambda: write_app_tables(
            target, to_legacy_master(with_coverage), to_legacy_prices(bar_result.typed)
        ),
    )

    written_master, written_prices = read_app_tables(target)
    read_back = written_prices.join(written_master, SYMBOL_KEY).withColumn(
        "day", F.col("date_ymd")
    )
    int_casts = {
        name: F.col(name).cast(INT)
        for name, dtype in read_back.dtypes
        if dtype == "bigint"
    }
    exported = bar_result.passed.selectExpr(*BAR_KEY, "'written' AS outcome")
    return (
        exported.withColumn("day", ymd_number("trade_date"))
        .join(read_back.withColumns(int_casts), [*SYMBOL_KEY, "day"], "left")
        .drop("day")
        .unionByName(
            bar_result.failed.selectExpr(*BAR_KEY, "reason AS outcome"),
            allowMissingColumns=True,
        )
    )


def import_app_tables(
    store: Store, source: ForeignTables, swap_high_low: bool = True
) -> DataFrame:
    """Load the tables of ``source`` into ``store`` and return each symbol with its control totals.

    Nothing is written unless all four tables have the expected columns. Files do not enforce primary keys,
    so rows with missing or duplicate keys are quarantined in ``unimported_symbols`` and ``unimported_prices``.
    """
    master, prices = read_app_tables(source)
    master, prices = run_concurrently(
        store.spark,
        lambda: _validate_keys(store, master, SYMBOL_KEY, "unimported_symbols"),
        lambda: _validate_keys(
            store, prices, [*SYMBOL_KEY, "date_ymd"], "unimported_prices"
        ),
    )
    store.symbols.insert_new(master)
    import_legacy_prices(store, prices, swap_high_low)

    date_cols = {
        "recorded_first": parse_ymd("string(odate)"),
        "recorded_last": parse_ymd("string(rdate)"),
    }
    sum_cols = {
        f"sum_{name.removesuffix('_price')}": name for name in BAR_NUMERIC_COLUMNS
    }
    totals = (
        store.bars.read()
        .groupBy(*SYMBOL_KEY)
        .agg(
            F.count("*").alias("n_bars"),
            *(F.sum(col).alias(name) for name, col in sum_cols.items()),
        )
    )
    quarantine_dfs = store.table(REJECTED_LEGACY_PRICES).read(), store.published(
        "unimported_prices"
    )
    rejected = reduce(
        DataFrame.union, (df.select(SYMBOL_KEY) for df in quarantine_dfs)
    ).groupBy(SYMBOL_KEY)
    total_cols = ["n_bars", "n_rejected", *sum_cols]
    return (
        store.symbols.read()
        .join(
            master.withColumns(date_cols).select(*SYMBOL_KEY, *date_cols),
            SYMBOL_KEY,
            "left",
        )
        .join(totals, SYMBOL_KEY, "left")
        .join(rejected.agg(F.count("*").alias("n_rejected")), SYMBOL_KEY, "left")
        .select(
            *SYMBOL_KEY,
            "symbol_name",
            *date_cols,
            "first_date",
            "last_date",
            *total_cols,
        )
        .fillna(0, total_cols)
    )


def _validate_keys(
    store: Store, df: DataFrame, key: list[str], quarantine_table: str
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in key]
    rules = [
        Rule("required", key, reason="key_missing"),
        Rule("unique", key, order=non_key_cols, reason="duplicate"),
    ]
    result = validate(df, rules)
    store.publish(quarantine_table, result.failed)
    return result.passed
