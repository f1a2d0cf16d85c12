"""Helpers and small corpora for testing the corpus operators. All texts here are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketframe.llm.tables import SCHEMAS
from marketframe.sources.inputs import input_path
from tests.support import get_data_dir

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "row row_no id_key text_key count salt score size copies rate draw words lines chunks spans ids digest"
    " fingerprint leader mask path host verdict kept n_lines n_tokens source_key col odd.name"
    " place n_turns depth node parent content stretch cost audit cell distances rank query_id"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\n\nlines\n\nlines\n",
    "ÉCOLE école İ ΣΑΣ e\u0301 \U0001f600 no\u00a0break\u3000wide\x1fsep\x00nul\x85end",
    "it's <|endoftext|> 3.14, a,b.c #*$%&|<> \\ '",
]


def generate_text(seed: int, n_words: int, n_distinct: int = 5000) -> str:
    """Generate ``n_words`` random words from a synthetic vocabulary of size ``n_distinct``."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(n_distinct) for _ in range(n_words))
    return " ".join(
        "".join("taeinorsld"[int(digit)] for digit in str(word_id))
        for word_id in word_ids
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the corpus table ``name``. Missing columns are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return table(
        spark,
        "documents",
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows],
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build ``(doc_id, text)`` rows with nulls in both columns, duplicate rows and ids, and boundary ids."""
    shared_text = generate_text(900, 70)
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id + 50, generate_text(901, 60))] * 3,
        (first_id + 51, generate_text(902, 60)),
        (first_id + 51, shared_text),
        (None, shared_text),
        (None, generate_text(903, 60)),
        (None, None),
        (-(2**63), generate_text(904, 60)),
        (2**63 - 2, generate_text(904, 60)),
    ]


def read_fixture_table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(input_path(get_data_dir(scale), name))


def read_fixture_docs(scale: str = "sf0.01") -> list[tuple]:
    """Return the fixture documents at the given scale as ``(doc_id, text)`` tuples."""
    return [
        (row["doc_id"], row["text"])
        for row in read_fixture_table("documents", scale).to_pylist()
    ]
