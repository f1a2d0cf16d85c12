"""Joins, deduplication and rankings that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketframe.session import materialize

# Row counts above which a key is hot: for plain rows, and for rows that each join to a time series.
ROWS_PER_SALT = 20_000
SERIES_PER_SALT = 500
# Cap on a key's salts per shuffle partition; more would not improve task balance.
SALTS_PER_PARTITION = 4

# Broadcast size limits. Any key outside the MAX_HOT_KEYS most frequent accounts for
# less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 32


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key by ``order``; map-side aggregation limits the shuffle for hot keys."""
    first_row = F.min(F.struct(*order, *values)).alias("winner")
    return rows.groupBy(*key).agg(first_row).select(*key, "winner.*")


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key by ``order``, aggregating map-side like ``first_per_key``."""
    last_row = F.max(F.struct(*order, *values)).alias("winner")
    return rows.groupBy(*key).agg(last_row).select(*key, "winner.*")


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the ``key_hash`` and number of salts for each hot key, or None if there are no hot keys."""
    spark = rows.sparkSession
    max_salts = SALTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = (
        rows.groupBy(F.xxhash64(*key).alias("key_hash"))
        .count()
        .filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"))
        .selectExpr(
            "key_hash", f"least(ceil(count / {rows_per_salt}), {max_salts}) AS n_salts"
        )
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return spark.createDataFrame(
        pa.Table.from_pylist([row.asDict() for row in hot_keys])
    )


def _join_with_salt(
    many: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
    strategy: str | None = None,
) -> DataFrame:
    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.xxhash64(*key) == F.col("key_hash"), "left"
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (key_hash, n_salts)", f"{salt_sql} AS salt"
        )

    join_key = list(key)
    if hot_keys is not None:
        many = with_salt(
            many, f"pmod(xxhash64({', '.join(row_id)}), coalesce(n_salts, 1))"
        )
        lookup = with_salt(lookup, "explode(sequence(0L, coalesce(n_salts, 1) - 1))")
        join_key.append("salt")
    return many.join(lookup.hint(strategy) if strategy else lookup, join_key, how).drop(
        "salt"
    )


def salted_join(
    many: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the hot keys of ``many`` to spread them across tasks.

    The keys are counted first. Rows with a hot key are salted by the hash of ``row_id``, and only
    the matching ``lookup`` rows are replicated. Adaptive query execution cannot split a skewed join
    directly before or after an aggregation, which is where most of these joins occur.
    """
    return _join_with_salt(
        many, lookup, key, row_id, how, _find_hot_keys(many, key, ROWS_PER_SALT)
    )


def series_join(
    many: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Perform a ``salted_join`` tuned for large output rows that each hold a full time series.

    Series compress too well for Spark to estimate their size, so neither side is broadcast.
    ``count_on`` is an optional table with the same keys as ``many`` that is cheaper to count.
    """
    hot_keys = _find_hot_keys(
        many if count_on is None else count_on, key, SERIES_PER_SALT
    )
    return _join_with_salt(many, lookup, key, row_id, how, hot_keys, strategy="merge")


def lookup_join(
    many: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Estimate the size of ``lookup``, then use a broadcast join if it is small or ``salted_join`` if not."""
    row_bytes = f"octet_length(to_json(struct(*))) + {ROW_OVERHEAD_BYTES}"
    if (
        lookup.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        return many.join(F.broadcast(lookup), list(key), how)
    return salted_join(many, lookup, key, row_id, how)


def bucket_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    bucket_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on ``key`` without shuffling a side that is bucketed by a subset of the key columns.

    Spark uses bucketing only if it covers every equi-join key. The remaining key columns are
    therefore compared with range predicates, and should have low cardinality.
    """
    right_names = {name: f"right_{name}" for name in key}
    conditions = [
        F.expr(
            f"{lhs} = {rhs}"
            if lhs in bucket_by
            else f"{lhs} >= {rhs} AND {lhs} <= {rhs}"
        )
        for lhs, rhs in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def top_n_per_group(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with their rank (``place``) and the full ``group_size``.

    The size is aggregated separately so that Spark can apply the limit before the shuffle. The input
    is therefore read twice, and should be materialized if it is expensive to compute.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    top_rows = rows.withColumn("place", rank).filter(F.col("place") <= limit)
    return top_rows.join(
        rows.groupBy(*group_by).agg(F.count("*").alias("group_size")), list(group_by)
    )


def number_rows(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based rank (``place``) and ``group_size`` without shuffling a group into one partition.

    The rows are range-partitioned and sorted; a row's rank is its offset in its own partition
    plus the group's row count in earlier partitions. Range bounds are sampled, so the sorted rows are
    materialized before they are read twice.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group_by, *order)
        .sortWithinPartitions(*group_by, *order)
        .withColumns(
            {
                "slice_no": F.spark_partition_id(),
                "row_no": F.monotonically_increasing_id(),
            }
        )
    )
    group_window = Window.partitionBy(*group_by)
    n_preceding = F.sum("n_rows").over(group_window.orderBy("slice_no")) - F.col(
        "n_rows"
    )
    offsets = (
        partitioned.groupBy(*group_by, "slice_no")
        .agg(F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no"))
        .select(
            *group_by,
            "slice_no",
            (n_preceding + 1 - F.col("first_row_no")).alias("shift"),
            F.sum("n_rows").over(group_window).alias("group_size"),
        )
    )
    rank = (F.col("row_no") + F.col("shift")).alias("place")
    return partitioned.join(offsets, [*group_by, "slice_no"]).select(
        *rows.columns, rank, "group_size"
    )
