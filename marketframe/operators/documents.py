"""Build web client responses: percent-encoded JSON documents and results formatted as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.functions.display import (
    money_text,
    percent_encode,
    percent_text,
    symbol_label,
    ymd_number,
)
from marketframe.operators.metrics import compute_summary_metrics
from marketframe.operators.skew import number_rows, salted_join
from marketframe.schemas import SYMBOL_KEY

CATALOG_FRAGMENTS = 1024

# Maps client field names to backtest percentage columns.
CLIENT_PERCENTAGES = {
    "final_benefit": "total_return_pct",
    "mdd": "mdd_pct",
    "best_benefit_day": "best_day_pct",
    "worst_benefit_day": "worst_day_pct",
}

# The percent-encoded brackets and separator of a JSON array.
_OPEN, _COMMA, _CLOSE = "%5B", "%2C", "%5D"


def _encoded_object(*fields: str) -> Column:
    """Serialize the fields as a percent-encoded JSON object, omitting nulls."""
    return percent_encode(
        f"to_json(struct({', '.join(fields)}), map('ignoreNullFields', 'true'))"
    )


def _concat_agg_sql(text_col: str, order_col: str) -> str:
    """Return a SQL aggregate that concatenates non-null strings in order, separated by encoded commas."""
    return f"array_join(sort_array(collect_list(struct({order_col}, {text_col}))).{text_col}, '{_COMMA}')"


def _catalog_objects(symbols: DataFrame) -> DataFrame:
    """Encode each symbol as an ``object``, with and without coverage dates; null for an empty code."""
    encoded = _encoded_object(
        "code",
        "symbol_name AS name",
        "if(with_coverage, oldest, NULL) AS odate",
        "if(with_coverage, newest, NULL) AS rdate",
    )
    return (
        symbols.selectExpr("*", "explode(array(true, false)) AS with_coverage")
        .withColumns(
            {"oldest": ymd_number("first_date"), "newest": ymd_number("last_date")}
        )
        .withColumn("object", F.when(F.col("code") != "", encoded))
    )


def catalog_documents(symbols: DataFrame) -> DataFrame:
    """Serialize each market's symbol list as one document, with and without coverage dates.

    Objects are encoded and concatenated into fragments in parallel; only the final merge of a
    document's fragments runs in one task. Use ``catalog_pages`` for lists too large for a single value.
    """
    return (
        _catalog_objects(symbols)
        .selectExpr("*", f"pmod(xxhash64(code), {CATALOG_FRAGMENTS}) AS fragment_no")
        .groupBy("market", "with_coverage", "fragment_no")
        .agg(
            F.expr("count(object) AS n_symbols"),
            F.expr(f"nullif({_concat_agg_sql('object', 'code')}, '') AS fragment"),
        )
        .groupBy("market", "with_coverage")
        .agg(
            F.expr("sum(n_symbols) AS n_symbols"),
            F.expr(
                f"'{_OPEN}' || {_concat_agg_sql('fragment', 'fragment_no')} || '{_CLOSE}' AS payload"
            ),
        )
    )


def catalog_pages(symbols: DataFrame, page_size: int = 100) -> DataFrame:
    """Paginate each market's symbol list in code order into documents of at most ``page_size`` symbols."""
    numbered = number_rows(
        symbols.filter("code != ''"), ["market"], ["code"]
    ).selectExpr(
        "*",
        f"int((place - 1) div {page_size} + 1) AS page_no",
        f"int((group_size - 1) div {page_size} + 1) AS n_pages",
    )
    return (
        _catalog_objects(numbered)
        .groupBy("market", "with_coverage", "page_no", "n_pages")
        .agg(
            F.expr("count(*) AS n_symbols"),
            F.expr(
                f"'{_OPEN}' || {_concat_agg_sql('object', 'code')} || '{_CLOSE}' AS payload"
            ),
        )
    )


def series_documents(series: DataFrame) -> DataFrame:
    """Build the response to each chart request; the client expects dates and closes as strings."""
    fields = [
        "days AS date",
        "CAST(closes AS ARRAY<STRING>) AS evaluation_money",
        "headername",
    ]
    return (
        series.withColumn(
            "days", F.transform("dates", lambda day: F.lpad(ymd_number(day), 8, "0"))
        )
        .withColumn("payload", _encoded_object(*fields))
        .selectExpr(
            "request_id",
            "if(reason IS NULL, 'ok', 'rejected') AS status",
            "if(reason IS NULL, bigint(size(dates)), NULL) AS n_points",
            "try_element_at(dates, 1) AS first_date",
            "try_element_at(dates, -1) AS last_date",
            "try_element_at(closes, -1) AS last_close",
            "if(reason IS NULL, payload, NULL) AS payload",
        )
    )


def backtest_documents(
    normalized_requests: DataFrame, portfolios: DataFrame, daily: DataFrame
) -> DataFrame:
    """Build the response to each backtest request: six metrics as text, and the equity curve.

    A request with members appears in ``portfolios``, so its status is ``ok``. If its equity overflowed
    a bigint, it has no ``daily`` rows, and its results and payload are null.
    """
    point = F.struct(ymd_number("trade_date").alias("day"), "equity")
    text_cols = {
        "initial_money": F.expr("string(initial_money)"),
        "final_money": F.expr("string(final_money)"),
        **{name: percent_text(metric) for name, metric in CLIENT_PERCENTAGES.items()},
    }
    payload = _encoded_object(
        "curve.day AS date", "curve.equity AS evaluation_money", *text_cols
    )
    responses = (
        compute_summary_metrics(
            daily, F.sort_array(F.collect_list(point)).alias("curve")
        )
        .withColumns(text_cols)
        .withColumn("payload", payload)
        .select("run_id", *text_cols, "payload")
        .drop("initial_money")
    )
    backtested = portfolios.selectExpr(
        "run_id",
        "bigint(size(days)) AS n_days",
        "string(initial_money) AS initial_money",
    )
    status = "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN n_days > 0 THEN 'ok' ELSE 'no_data' END"
    return (
        normalized_requests.selectExpr("request_id AS run_id", "reason")
        .join(backtested, "run_id", "left")
        .join(responses, "run_id", "left")
        .selectExpr(
            "run_id AS request_id",
            f"{status} AS status",
            "n_days",
            *text_cols,
            "payload",
        )
    )


def format_report_table(
    metrics: DataFrame, panel: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Format each run's metrics as display text, labelled with its first member."""
    lead_symbols = panel.filter("is_lead").select("run_id", *SYMBOL_KEY)
    with_names = salted_join(lead_symbols, symbols, SYMBOL_KEY, ["run_id"], "left")
    return metrics.join(with_names, "run_id").select(
        "run_id",
        symbol_label("code", "symbol_name").alias("lead_label"),
        *(
            money_text(name).alias(f"{name}_text")
            for name in ("initial_money", "final_money")
        ),
        *(
            percent_text(name, "%").alias(name.replace("_pct", "_text"))
            for name in CLIENT_PERCENTAGES.values()
        ),
    )
