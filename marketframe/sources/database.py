"""Read and write relational databases over JDBC.

``connection`` holds Spark's JDBC options (``url``, ``user``, ``password`` and so on). The caller
supplies it, either directly or through the Spark session config.

A database holds either one table for all markets, with a ``market`` column, or the web application's
per-market tables. Jobs use the per-market layout when they are given a ``market``.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.display import ymd_number
from marketframe.functions.parsing import parse_ymd
from marketframe.schemas import LEGACY_PRICES, SYMBOL_KEY
from marketframe.session import is_local

SETTING_PREFIX = "spark.marketframe.jdbc."
DEFAULT_CONNECTIONS = 8
WRITE_ATTEMPTS = 3

# Maps symbol master and price dump columns to their names in the web application's per-market tables.
APPLICATION_NAMES = {
    "symbol_name": "name",
    "date_ymd": "date",
    "open_price": "open",
    "low_price": "low",
    "high_price": "high",
    "close_price": "close",
    "trade_count": "count",
    "trade_money": "money",
}


def get_jdbc_options(
    spark: SparkSession, allow_embedded: bool = False
) -> dict[str, str]:
    """Return the JDBC options configured as ``spark.marketframe.jdbc.<option>``.

    With ``allow_embedded``, a local session with no JDBC URL falls back to an in-memory Derby database
    (bundled with Spark). It is visible only to the current process, so a cluster cannot use it.
    """
    options = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    if "url" in options:
        return options
    if allow_embedded and is_local(spark):
        return {"url": "jdbc:derby:memory:marketframe;create=true"}
    raise ValueError(
        f"set {SETTING_PREFIX}url to a database that all executors can reach"
    )


def write_table(
    rows: DataFrame,
    connection: Mapping[str, str],
    table: str,
    replace: bool = True,
    column_types: str | None = None,
) -> None:
    """Overwrite ``table`` (data and schema) or append to it, using a limited number of connections."""
    options = {"numPartitions": DEFAULT_CONNECTIONS, "batchsize": 10_000, **connection}
    if column_types:
        options["createTableColumnTypes"] = column_types
    writer = rows.write.format("jdbc").options(**options).option("dbtable", table)
    writer.mode("overwrite" if replace else "append").save()


def read_table(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    slices: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``table``, with one partition for each SQL predicate in ``slices``."""
    return spark.read.jdbc(
        connection["url"], table, predicates=slices, properties=dict(connection)
    )


def read_query(
    spark: SparkSession,
    connection: Mapping[str, str],
    query: str,
    slices: Sequence[str] | None = None,
) -> DataFrame:
    """Push ``query`` down to the database, which runs it once for each predicate in ``slices``."""
    return read_table(spark, connection, f"({query}) queried", slices)


def build_code_predicates(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    n_slices: int = DEFAULT_CONNECTIONS,
) -> list[str]:
    """Build up to ``n_slices`` range predicates on ``code`` that partition ``table`` about evenly.

    Row counts per code are computed in the database. Bounds are six-digit strings, which sort the
    same under every collation.
    """
    counts_df = read_query(
        spark, connection, f'SELECT "code", count(*) AS n FROM {table} GROUP BY "code"'
    )
    numeric_code = F.rpad(F.regexp_extract("code", "^[0-9]{0,6}", 0), 6, "0").cast(
        "int"
    )
    fractions = [i / n_slices for i in range(n_slices)]
    quantiles = (
        counts_df.select(
            F.percentile(numeric_code, fractions, F.col("n").cast("long"))
        ).first()[0]
        or []
    )
    bounds = sorted({f"'{round(quantile):06d}'" for quantile in quantiles[1:]})
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f'"code" >= {low} AND "code" < {high}' for low, high in pairwise(bounds)
    ]
    return [
        f'"code" < {bounds[0]} OR "code" IS NULL',
        *inner_predicates,
        f'"code" >= {bounds[-1]}',
    ]


def to_legacy_master(symbols: DataFrame) -> DataFrame:
    """Convert the symbol master's coverage dates to integer ``odate`` and ``rdate`` (-1 if never loaded)."""
    date_columns = ymd_number("first_date").alias("odate"), ymd_number(
        "last_date"
    ).alias("rdate")
    return symbols.select(*SYMBOL_KEY, "symbol_name", *date_columns)


def to_legacy_prices(bars: DataFrame) -> DataFrame:
    """Convert bars to the ``legacy_prices`` schema, without swapping high and low."""
    return bars.select(
        *SYMBOL_KEY,
        ymd_number("trade_date").alias("date_ymd"),
        *("open_price", "low_price", "high_price", "close_price"),
        F.col("volume").alias("trade_count"),
        F.col("turnover").alias("trade_money"),
    )


def export_master(
    symbols: DataFrame,
    connection: Mapping[str, str],
    table: str,
    market: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the symbol master, optionally for one ``market``, and read it back."""
    overwrite_and_verify(to_legacy_master(symbols), connection, table, market)
    return _read_partitioned_by_code(
        symbols.sparkSession, connection, table, market, DEFAULT_CONNECTIONS
    )


def import_master(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    market: str | None = None,
    n_slices: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read the symbol master from a table, view or subquery with a schema that ``export_master`` writes."""
    return _read_partitioned_by_code(spark, connection, table, market, n_slices).select(
        "market",
        "code",
        "symbol_name",
        parse_ymd("string(odate)").alias("first_date"),
        parse_ymd("string(rdate)").alias("last_date"),
    )


def export_bars(
    bars: DataFrame,
    connection: Mapping[str, str],
    table: str,
    market: str | None = None,
) -> None:
    """Overwrite ``table`` with the bars, optionally for one ``market``. High and low are not swapped."""
    overwrite_and_verify(to_legacy_prices(bars), connection, table, market)


def read_price_dump(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    market: str | None = None,
    n_slices: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Read a price table for all markets or one ``market``, returning the ``legacy_prices`` columns."""
    return _read_partitioned_by_code(spark, connection, table, market, n_slices).select(
        *LEGACY_PRICES.names
    )


def _read_partitioned_by_code(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    market: str | None,
    n_slices: int,
) -> DataFrame:
    rows = read_table(
        spark,
        connection,
        table,
        build_code_predicates(spark, connection, table, n_slices),
    )
    if market is None:
        return rows
    column_mapping = {
        app_name: internal_name for internal_name, app_name in APPLICATION_NAMES.items()
    }
    return rows.withColumnsRenamed(column_mapping).select(
        F.lit(market).alias("market"), "*"
    )


def overwrite_and_verify(
    rows: DataFrame,
    connection: Mapping[str, str],
    table: str,
    market: str | None = None,
) -> None:
    """Overwrite ``table`` with ``rows``, optionally for one ``market``, retrying on a row count mismatch."""
    if market is not None:
        rows = (
            rows.filter(F.col("market") == market)
            .drop("market")
            .withColumnsRenamed(APPLICATION_NAMES)
        )
    # Key columns need a type that every database can compare; names keep the dialect's long text type.
    column_types = ", ".join(
        f"{name} VARCHAR(255)" for name in SYMBOL_KEY if name in rows.columns
    )
    expected_count = rows.count()
    count_query = f"SELECT count(*) AS n FROM {table}"
    # Spark retries a task that is lost just after it commits, which would leave duplicate rows.
    for _ in range(WRITE_ATTEMPTS):
        write_table(rows, connection, table, column_types=column_types)
        if (
            read_query(rows.sparkSession, connection, count_query).first()[0]
            == expected_count
        ):
            return
    raise RuntimeError(f"{table} does not hold each of the {expected_count} rows once")
