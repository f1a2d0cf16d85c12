"""Shared DataFrame helpers for corpus operators."""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.session import ARROW_BATCH_BYTES, ARROW_BATCH_LIMIT, write_scratch
from marketframe.sources.folders import Folder

WORD = r"[^\x20\x09-\x0D]+"

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOC_KEY = ["id_key", "text_key"]
NULL_ID_KEY = 2**63 - 1

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_settings_lock = Lock()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def words(text: Column) -> Column:
    """Tokenize ``text`` on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def doc_key() -> list[Column]:
    """Build the ``DOC_KEY`` columns. They are never null and sort null ids last."""
    id_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_KEY))
    text_hash = F.xxhash64(text_or_empty())
    # Null ids and the maximum id share an id key, so the text key's sign bit distinguishes them.
    sign_bit = F.when(F.col("doc_id").isNull(), 0).otherwise(-(2**63))
    text_key = F.when(
        id_key == NULL_ID_KEY, text_hash.bitwiseAND(NULL_ID_KEY).bitwiseOR(sign_bit)
    ).otherwise(text_hash)
    return [id_key.alias("id_key"), text_key.alias("text_key")]


def pack_rows(rows: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return rows.select(F.struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse ``pack_rows`` and add ``result_cols``, replacing input columns with the same name."""
    result_names = {name.lower() for name in result_cols}
    input_cols = rows.schema["row"].dataType.names
    new_cols = [name for name in result_cols if name not in map(str.lower, input_cols)]
    unpacked_cols = (
        name.lower() if name.lower() in result_names else F.col("row")[name].alias(name)
        for name in input_cols
    )
    return rows.select(*unpacked_cols, *new_cols)


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``docs`` to ``results``, a materialized table with at most one row per ``DOC_KEY``.

    A shuffle hash join avoids sorting the texts, and AQE splits partitions skewed by duplicate rows.
    """
    return docs.join(results.hint("shuffle_hash"), DOC_KEY, how)


def repartition_single_file(rows: DataFrame, *order: str) -> DataFrame:
    """Repartition a single-file input, which often has one row group and would run as a single task.

    If ``order`` is given, sort within partitions so that a retried task sees its rows in the same order.
    """
    if len(rows.inputFiles()) != 1:
        return rows
    rows = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows.sortWithinPartitions(*order) if order else rows


def prepare_for_python(rows: DataFrame, *order: str) -> DataFrame:
    """Limit the Arrow batch size and apply ``repartition_single_file`` before sending full texts to Python.

    A task holds several copies of each Arrow batch outside the JVM heap, hundreds of megabytes by
    default. If the session has no batch size limit, this sets the one used by ``build_session``.
    """
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_LIMIT, None) is None:
        conf.set(ARROW_BATCH_LIMIT, str(ARROW_BATCH_BYTES))
    return repartition_single_file(rows, *order)


def materialize_step(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` with ``write_scratch`` and have Spark delete the step's shuffle files.

    A job then only needs disk space for its largest step, not for all steps combined.
    """
    with _shuffle_cleanup(rows.sparkSession):
        return write_scratch(rows, name)


@contextmanager
def passing_step(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize_step``, but delete the files on exit. The result is only valid inside the block."""
    with Folder.temporary(rows.sparkSession, name) as folder:
        with _shuffle_cleanup(rows.sparkSession):
            rows.write.parquet(folder.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup. Only the enabling thread resets it, preserving the caller's setting."""
    with _settings_lock:
        was_disabled = spark.conf.get(_SHUFFLE_CLEANUP) != "true"
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _settings_lock:
                spark.conf.set(_SHUFFLE_CLEANUP, "false")
