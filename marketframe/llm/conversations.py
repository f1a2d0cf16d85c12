"""Shared helpers for conversation operators. A conversation is the set of rows with the same ``conv_id``.

The data can be heavily skewed toward one conversation, so these helpers never load a whole one into memory.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.llm.frames import materialize_step
from marketframe.operators.skew import lookup_join, number_rows

# Conversations with more rows than this are sorted across multiple tasks. Does not affect results.
MAX_WINDOW_TURNS = 50_000


def number_turns(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add the 1-based row number ``place`` and row count ``n_turns`` per conversation, and materialize.

    Rows are ordered by ``turn`` (nulls first), then ``tie_breakers``. Rows with a null ``conv_id`` are dropped.
    """
    turns = turns.filter("conv_id IS NOT NULL")
    order = ["turn", *tie_breakers]
    skewed_keys = turns.groupBy("conv_id").agg(
        (F.count("*") > MAX_WINDOW_TURNS).alias("is_long")
    )
    skewed_keys = materialize_step(skewed_keys.filter("is_long"), "long-conversations")

    def number_with_window(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy("conv_id")
        row_number = F.row_number().over(window.orderBy(*order)).cast("long")
        return rows.withColumns(
            {"place": row_number, "n_turns": F.count("*").over(window)}
        )

    if skewed_keys.isEmpty():
        return materialize_step(number_with_window(turns), "turns")
    flagged = lookup_join(turns, skewed_keys, ["conv_id"], order, "left")
    regular, skewed = (
        flagged.filter(F.col("is_long").eqNullSafe(flag)).drop("is_long")
        for flag in (None, True)
    )
    numbered_skewed = number_rows(skewed, ["conv_id"], order).withColumnRenamed(
        "group_size", "n_turns"
    )
    return materialize_step(
        number_with_window(regular).unionByName(numbered_skewed), "turns"
    )


def joined_sha256(
    rows: DataFrame, key: str, order: Sequence[str], value: Column, separator: str
) -> DataFrame:
    """Compute a hex ``sha256`` for each ``key`` over its non-null values, concatenated in ``order``.

    SHA-256 has no partial aggregation, so all values for a key go through one task. They are sorted on
    disk and hashed incrementally, without building the concatenated string.
    """
    partitioned = rows.select(
        key, *order, value.cast("binary").alias("piece")
    ).repartition(key)
    schema = StructType([rows.schema[key]]).add("sha256", "string")
    sorted_values = partitioned.sortWithinPartitions(key, *order).select(key, "piece")
    return sorted_values.mapInArrow(
        partial(_hash_sorted_groups, separator.encode()), schema
    )


def _hash_sorted_groups(
    separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    groups = []

    def flush_groups(n_groups: int, key: pa.Field) -> pa.RecordBatch:
        keys = pa.array([group_key for group_key, _ in groups[:n_groups]], key.type)
        digests = pa.array(
            [hasher.hexdigest() for _, hasher in groups[:n_groups]], pa.string()
        )
        del groups[:n_groups]
        return pa.record_batch({key.name: keys, "sha256": digests})

    for batch in batches:
        for group_key, value in zip(batch[0].to_pylist(), batch["piece"], strict=True):
            if groups and groups[-1][0] == group_key:
                groups[-1][1].update(separator)
            else:
                groups.append((group_key, hashlib.sha256()))
            groups[-1][1].update(value.as_buffer())
        # The last group may continue in the next batch.
        yield flush_groups(len(groups) - 1, batch.field(0))
    if groups:
        yield flush_groups(1, batch.field(0))
