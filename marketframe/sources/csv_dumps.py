"""CSV table dumps in the dialect of PostgreSQL's ``COPY ... (FORMAT csv, HEADER)``.

Every file has a header row. An unquoted empty field is null and ``""`` is an empty string. Embedded
quotes are escaped by doubling, and whitespace is preserved.
"""

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql import functions as F

DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    # Validate each file's header and each row's field count, regardless of which columns are selected.
    "enforceSchema": False,
    "columnPruning": False,
    # Spark reads "" as null unless nullValue is overridden. NUL never occurs in PostgreSQL text values.
    "nullValue": "\0",
}


def build_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Build a reader for the dump at ``path`` that reads all columns as strings and fails on malformed rows.

    Spark cannot split multiline CSV files across tasks. ``multiLine`` is enabled only if a scan finds
    lines with unbalanced quotes, so large dumps are read in parallel whenever possible.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    unbalanced_lines = lines.filter(F.regexp_count("value", F.lit('"')) % 2 == 1)
    return spark.read.format("csv").options(
        **DIALECT, **_STRICT_OPTIONS, multiLine=not unbalanced_lines.isEmpty()
    )
