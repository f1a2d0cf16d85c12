"""Ingest raw broker responses from JSON Lines files with one page per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.pages import count_lines_sql
from marketframe.schemas import BAR_PAGES, LINE_TEXT_COLUMNS, LONG, STRING, struct_of
from marketframe.session import materialize, run_concurrently
from marketframe.sources.json_lines import parse_lines
from marketframe.sources.store import Store
from marketframe.sources.tables import TableSpec, by_month

# Named after the input table so that the page load jobs can use the store as their data directory.
PAGES = TableSpec(
    "bar_pages.parquet", BAR_PAGES, ["page_id"], periods=by_month("received_at")
)
REJECTED_PAGES = TableSpec(
    "rejected_pages",
    struct_of(
        text_sha256=STRING, page_id=LONG, file=STRING, raw_text=STRING, reason=STRING
    ),
    ["text_sha256"],
    ["reason"],
)

_PAGE_ID_PATTERN = r'"page_id"\s*:\s*(-?[0-9]+)\s*[,}]'


def take_in_pages(store: Store, lines: DataFrame) -> DataFrame:
    """Insert valid ``lines`` into ``PAGES`` and the rest into ``REJECTED_PAGES``; return the valid pages.

    A malformed line is stored in full with its source file and, if recoverable, the page id to refetch.
    A page without an id cannot be deduplicated and is rejected as ``no_page_id``. Pages
    and rejected lines that are already stored are skipped.
    """
    reason = F.expr("coalesce(reason, if(record.page_id IS NULL, 'no_page_id', NULL))")
    parsed = parse_lines(lines, BAR_PAGES).withColumn("reason", reason)
    corrupt_record_sql = "if(reason IS NULL, NULL, struct(sha2(value, 256) AS text_sha256, file, value)) AS damage"
    parsed = materialize(parsed.selectExpr("record", "reason", corrupt_record_sql))
    pages = parsed.filter("reason IS NULL").select("record.*")
    rejected = (
        parsed.filter("reason IS NOT NULL")
        .selectExpr("damage.*", "make_valid_utf8(damage.value) AS raw_text", "reason")
        .withColumn(
            "page_id",
            F.regexp_extract("raw_text", _PAGE_ID_PATTERN, 1).try_cast("long"),
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.table(PAGES).insert_new(pages),
        lambda: store.table(REJECTED_PAGES).insert_new(rejected.drop("value")),
    )
    return pages


def build_ingestion_report(store: Store) -> DataFrame:
    """Report slot, data line and character counts per loaded page, plus one row per quarantined line."""
    text_fields = ", ".join(f"line.{name}" for name in LINE_TEXT_COLUMNS)
    n_chars = f"aggregate(page_lines, 0L, (total, line) -> total + length(concat_ws('', {text_fields})))"
    loaded = (
        store.table(PAGES)
        .read()
        .selectExpr(
            "page_id",
            "'loaded' AS status",
            "* EXCEPT (page_id, page_lines)",
            "array_size(page_lines) AS n_slots",
            f"coalesce({count_lines_sql()}, 0) AS n_lines",
            f"coalesce({n_chars}, 0) AS n_chars",
        )
    )
    rejected = (
        store.table(REJECTED_PAGES)
        .read()
        .selectExpr("page_id", "'quarantined' AS status")
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)
