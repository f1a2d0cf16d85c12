"""Input table schemas and column groups shared across the library."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

SYMBOL_KEY = ["market", "code"]
BAR_KEY = [*SYMBOL_KEY, "trade_date"]
# Bucket columns for stored bars. Excludes market because Spark cannot bucket by a partition column.
BAR_BUCKET_KEY = ["code", "trade_date"]

# Maps each numeric bar column to the raw feed column it is parsed from.
NUMERIC_TEXT_COLUMNS = {
    "open_price": "open_text",
    "high_price": "high_text",
    "low_price": "low_text",
    "close_price": "close_text",
    "volume": "volume_text",
    "turnover": "turnover_text",
}
BAR_NUMERIC_COLUMNS = list(NUMERIC_TEXT_COLUMNS)
LINE_TEXT_COLUMNS = ["date_text", *NUMERIC_TEXT_COLUMNS.values()]


def struct_of(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SYMBOL = struct_of(market=STRING, code=STRING)
LINE = struct_of(**dict.fromkeys(LINE_TEXT_COLUMNS, STRING))
FETCH = struct_of(SYMBOL, as_of=DATE, adjusted=INT)

SYMBOLS = struct_of(SYMBOL, symbol_name=STRING, first_date=DATE, last_date=DATE)
BARS = struct_of(SYMBOL, trade_date=DATE, **dict.fromkeys(BAR_NUMERIC_COLUMNS, LONG))
LEGACY_PRICES = struct_of(
    SYMBOL,
    date_ymd=INT,
    open_price=INT,
    low_price=INT,
    high_price=INT,
    close_price=INT,
    trade_count=INT,
    trade_money=INT,
)
CODE_LISTS = struct_of(
    list_id=LONG, market_id=STRING, codes=STRING, received_at=TIMESTAMP
)
CODE_NAMES = struct_of(code=STRING, symbol_name=STRING)
FEED_ROWS = struct_of(
    struct_of(line_id=LONG), FETCH, struct_of(received_at=TIMESTAMP), LINE
)
BAR_PAGES = struct_of(
    struct_of(page_id=LONG),
    FETCH,
    page_no=INT,
    next_flag=STRING,
    received_at=TIMESTAMP,
    page_lines=ArrayType(LINE),
)
RUNS = struct_of(
    run_id=LONG,
    market=STRING,
    start_date=DATE,
    end_date=DATE,
    initial_money=LONG,
    top_k=INT,
    timing_period=INT,
    codes=ArrayType(STRING),
)
RAW_REQUESTS = struct_of(
    request_id=LONG,
    market=STRING,
    startenddate=STRING,
    initial_money=STRING,
    number_keep=STRING,
    timing_period=STRING,
    consider_item__list=STRING,
    requested_at=TIMESTAMP,
)
SERIES_REQUESTS = struct_of(
    request_id=LONG,
    code=STRING,
    startenddate=STRING,
    headername=STRING,
    requested_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "symbols": SYMBOLS,
    "bars": BARS,
    "legacy_prices": LEGACY_PRICES,
    "code_lists": CODE_LISTS,
    "code_names": CODE_NAMES,
    "feed_rows": FEED_ROWS,
    "bar_pages": BAR_PAGES,
    "runs": RUNS,
    "raw_requests": RAW_REQUESTS,
    "series_requests": SERIES_REQUESTS,
}
