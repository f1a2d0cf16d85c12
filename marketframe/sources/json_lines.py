"""Read and strictly parse JSON Lines files that may contain malformed records.

Spark's JSON reader is permissive: it accepts trailing text, arrays of objects and single quotes.
Here each line is either parsed in full or rejected, and never affects other lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketframe.schemas import LONG, STRING, struct_of

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt_record",
    "timeZone": "UTC",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read plain or compressed files, returning each line's ``value`` and source ``file``."""
    return _with_file_path(spark.read.text(str(folder), recursiveFileLookup=True))


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the same columns as ``read_lines``, picking up new files as they arrive."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_path(reader.text(str(folder), recursiveFileLookup=True))


def _with_file_path(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr("value", "_metadata.file_path AS file")


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a ``record`` struct matching ``schema``, or set a rejection ``reason``.

    The reason is ``bad_encoding`` for invalid UTF-8, ``not_an_object`` for anything but one complete
    JSON object, and ``wrong_type`` for a value that does not fit its field's type. Missing fields are
    null and unknown fields are ignored. Timestamps without a time zone are treated as UTC.
    """
    reason = (
        F.when(~F.is_valid_utf8("value"), "bad_encoding")
        .when(_is_single_object(F.col("parsed")), None)
        .when(_is_single_object(_parse_with_sentinels(StructType())), "wrong_type")
        .otherwise("not_an_object")
    )
    record = F.when(
        F.col("reason").isNull(), F.get("parsed.objects", 1).dropFields("line_hash")
    )
    # explode() acts as a pushdown barrier, so a valid line is parsed only once, however it is used.
    parsed_df = lines_df.select(
        "*", F.explode(F.array(_parse_with_sentinels(schema))).alias("parsed")
    )
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("record", record)
        .drop("parsed")
    )


def _parse_with_sentinels(schema: StructType) -> Column:
    """Parse the line in a JSON array between two sentinels, which hold its hash so it cannot forge them."""
    sentinel = F.concat(F.lit('{"line_hash":'), F.xxhash64("value"), F.lit("}"))
    wrapped_json = F.concat(
        F.lit('{"objects":['),
        F.concat_ws(",", sentinel, "value", sentinel),
        F.lit("]}"),
    )
    array_type = ArrayType(struct_of(schema, line_hash=LONG))
    return F.from_json(
        wrapped_json,
        struct_of(objects=array_type, corrupt_record=STRING),
        _STRICT_OPTIONS,
    )


def _is_single_object(parsed: Column) -> Column:
    objects = parsed["objects"]
    line_hash = F.xxhash64("value")
    sentinels_match = objects["line_hash"] == F.array(
        line_hash, F.get(objects, 1)["line_hash"], line_hash
    )
    return (
        parsed["corrupt_record"].isNull()
        & F.get(objects, 1).isNotNull()
        & sentinels_match
    )
