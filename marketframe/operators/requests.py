"""Parse and validate backtest and price chart requests submitted through the web forms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.functions.parsing import parse_count, parse_date_range
from marketframe.operators.history import attach_history
from marketframe.schemas import RUNS, SYMBOL_KEY

DEFAULT_MARKET = "kospi"


def normalize_requests(raw_requests: DataFrame) -> DataFrame:
    """Deduplicate raw backtest requests and add either a typed ``run`` or a rejection ``reason``."""
    fields = {
        "run_id": F.col("request_id"),
        "market": F.coalesce("market", F.lit(DEFAULT_MARKET)),
        **parse_date_range("startenddate"),
        "initial_money": parse_count("replace(initial_money, ',')", "BIGINT"),
        "top_k": parse_count("number_keep", "INT"),
        "timing_period": parse_count("timing_period", "INT"),
        "codes": F.split("consider_item__list", ","),
    }
    reason = """CASE
        WHEN (run.start_date <= run.end_date) IS NOT TRUE THEN 'bad_range'
        WHEN run.initial_money IS NULL THEN 'bad_money'
        WHEN run.top_k IS NULL THEN 'bad_top_k'
        WHEN run.timing_period IS NULL THEN 'bad_period'
        WHEN run.codes IS NULL THEN 'bad_codes' END"""
    return (
        raw_requests.distinct()
        .withColumn("run", F.struct(*(fields[name].alias(name) for name in RUNS.names)))
        .withColumn("reason", F.expr(reason))
        .withColumn("run", F.expr("if(reason IS NULL, run, NULL)"))
    )


def get_accepted_runs(normalized: DataFrame) -> DataFrame:
    """Return the accepted requests in the ``runs`` schema, using the request id as the run id."""
    return normalized.filter("reason IS NULL").select("run.*")


def normalize_series_requests(series_requests: DataFrame) -> DataFrame:
    """Deduplicate chart requests, parse their date ranges and set a ``reason`` on invalid ones."""
    reason = """CASE
        WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_range'
        WHEN code IS NULL THEN 'no_code' END"""
    parsed = series_requests.distinct().withColumns(parse_date_range("startenddate"))
    return parsed.withColumn("reason", F.expr(reason))


def attach_requested_series(
    normalized: DataFrame, bars: DataFrame, market: str = DEFAULT_MARKET
) -> DataFrame:
    """Add the requested ``dates`` and stored ``closes`` to each chart request."""
    market_bars = bars.filter(F.col("market") == market)
    return attach_history(
        normalized.withColumn("market", F.lit(market)), market_bars, ["request_id"]
    )


def explode_series_points(series: DataFrame) -> DataFrame:
    """Explode ``attach_requested_series`` output to one row per point, numbered from 1 by date."""
    points = series.selectExpr(
        "*", "posexplode(arrays_zip(dates, closes)) AS (idx, point)"
    )
    return points.selectExpr(
        "request_id",
        "point.dates AS trade_date",
        "code",
        "idx + 1 AS point_no",
        "point.closes AS close_price",
    )


def find_popular_codes(
    raw_requests: DataFrame, series_requests: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the codes with at least ``min_share`` of all mentions in backtest and chart requests.

    Map-side aggregation shuffles only one row per code per task, so ``est_mentions`` is computed exactly.
    """
    watch_lists = raw_requests.select("request_id", "consider_item__list").distinct()
    chart_codes = series_requests.select("request_id", "code").distinct()
    counts = (
        watch_lists.selectExpr(
            "explode(array_distinct(split(consider_item__list, ','))) AS code"
        )
        .unionByName(chart_codes.select("code"))
        .filter("code != ''")
        .groupBy("code")
        .agg(F.count("*").alias("est_mentions"))
    )
    with_total = counts.withColumn(
        "total_mentions", counts.agg(F.sum("est_mentions")).scalar()
    )
    return with_total.filter(
        F.col("est_mentions") >= min_share * F.col("total_mentions")
    )


def count_code_mentions(
    series_requests: DataFrame, raw_requests: DataFrame, runs: DataFrame
) -> DataFrame:
    """Count the requests and runs that mention each market and non-empty code, without normalizing codes."""
    chart_codes = series_requests.distinct().selectExpr(
        f"'{DEFAULT_MARKET}' AS market", "array(code) AS codes"
    )
    backtest_codes = raw_requests.distinct().selectExpr(
        f"coalesce(market, '{DEFAULT_MARKET}')", "split(consider_item__list, ',')"
    )
    code_lists = chart_codes.union(backtest_codes).union(
        runs.distinct().select("market", "codes")
    )
    mentions = code_lists.selectExpr(
        "market", "explode(array_distinct(codes)) AS code"
    ).filter("code != ''")
    return mentions.groupBy(*SYMBOL_KEY).agg(F.count("*").alias("n_mentions"))


def look_up_codes(codes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Look up each code in the symbol master, adding ``n_matches`` and a suggestion if it is unmatched.

    Candidates match after ignoring market, surrounding whitespace and leading zeros. Candidates in the
    code's own market are preferred.
    """
    padding_pattern = r"\A\p{IsWhite_Space}*+0*+|\p{IsWhite_Space}++\z"
    normalized_code = F.regexp_replace("code", padding_pattern, "").alias("stem")
    master = symbols.select(*SYMBOL_KEY, normalized_code).filter("stem != ''")
    best_match = F.min(F.struct(*SYMBOL_KEY))
    global_candidates = master.groupBy("stem").agg(
        F.count("*").alias("n_similar"), best_match.alias("best")
    )
    suggestion_sql = "if(is_known, NULL, coalesce(best_here, best))"
    return (
        codes.select("*", normalized_code)
        .join(symbols.selectExpr(*SYMBOL_KEY, "true AS is_known"), SYMBOL_KEY, "left")
        .join(
            master.groupBy("market", "stem").agg(best_match.alias("best_here")),
            ["market", "stem"],
            "left",
        )
        .join(global_candidates, "stem", "left")
        .selectExpr(
            *codes.columns,
            "int(is_known IS TRUE) AS n_matches",
            "int(if(is_known, 0, coalesce(n_similar, 0))) AS n_candidates",
            f"{suggestion_sql}.market AS suggested_market",
            f"{suggestion_sql}.code AS suggested_code",
        )
    )
