"""Approximate nearest neighbour search by inner product, using collision counting.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate embeddings
cannot cause skew. Each vector is sent to one task, which sorts its shard's projections once and
streams the query blocks through that index. The per-shard top-k results are then merged. No fitting,
sampling or broadcast is needed.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.collision_index import CollisionIndex
from marketframe.llm.frames import prepare_for_python, materialize_step

# Target size of a shard or query block, limited by both row count and total vector elements.
ROWS_PER_PART = 8192
VALUES_PER_PART = 2**22
_QUERIES_AT_ONCE = 64

_FOUND = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_projections: int = 256,
    recall: float = 0.8,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, with ties broken by the smaller id. ``recall`` is the probability
    of finding a shard's k-th nearest vector; nearer vectors are found with higher probability.

    A query is compared with vectors of the same dimension, excluding the one with its own id. Rows are
    dropped if the id is null or the vector is null, is zero, contains a null or non-finite value, or has
    a squared norm that overflows. The last check ensures that no other inner product can overflow.
    Duplicate ids keep the lexicographically smallest vector. A query with no candidates, for example
    when ``vectors`` is empty, produces no rows.
    """
    vectors = materialize_step(_filter_valid_vectors(vectors), "vectors")
    queries = materialize_step(_filter_valid_vectors(queries), "queries")
    n_shards = _num_partitions(vectors)
    shards = _partition_vectors(vectors, n_shards).selectExpr(
        "part AS shard", "n_values", "NULL AS block", "members"
    )
    query_blocks = _partition_vectors(queries, _num_partitions(queries)).selectExpr(
        f"explode(sequence(0, {n_shards - 1})) AS shard",
        "n_values",
        "part AS block",
        "members",
    )
    partitioned = prepare_for_python(shards.union(query_blocks)).repartitionById(
        n_shards, "shard"
    )
    new_index = partial(
        CollisionIndex, n_projections=n_projections, recall=recall, seed=seed
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partitioned.sortWithinPartitions("shard", "n_values", "block")
        .mapInArrow(
            partial(_search_shards, new_index, k),
            "query_id long, vec_id long, score double",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("aggregate(embedding, 0D, (total, x) -> total + x * x) < double('inf')")
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _num_partitions(vectors: DataFrame) -> int:
    n_rows, n_values = vectors.selectExpr(
        "count(*)", "coalesce(sum(size(embedding)), 0)"
    ).first()
    return max(
        1, math.ceil(n_rows / ROWS_PER_PART), math.ceil(n_values / VALUES_PER_PART)
    )


def _partition_vectors(vectors: DataFrame, n_partitions: int) -> DataFrame:
    """Collect vectors into ``members``, with one row per hash partition ``part`` and dimension ``n_values``."""
    partition_id = F.pmod(F.xxhash64("vec_id"), n_partitions).cast("int").alias("part")
    members = F.collect_list(F.struct("vec_id", "embedding")).alias("members")
    return vectors.groupBy(partition_id, F.size("embedding").alias("n_values")).agg(
        members
    )


def _search_shards(
    new_index: Callable[..., CollisionIndex], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index each shard and yield its top ``k`` matches for every query.

    A shard is a row with a null ``block`` and must directly precede the query blocks of its dimension.
    """
    index, indexed_key = None, None
    for row in (row for batch in batches for row in batch.to_struct_array()):
        shard_key = row["shard"].as_py(), row["n_values"].as_py()
        ids, matrix = _as_matrix(row["members"].values)
        if not row["block"].is_valid:
            index = new_index(ids, matrix)
            indexed_key = shard_key
        elif shard_key == indexed_key:
            results = []
            for start in range(0, len(ids), _QUERIES_AT_ONCE):
                rows = slice(start, start + _QUERIES_AT_ONCE)
                results += index.search(ids[rows], matrix[rows], k)
            neighbour_ids, scores = zip(*results, strict=True)
            query_ids = np.repeat(ids, list(map(len, neighbour_ids)))
            yield pa.record_batch(
                [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
                _FOUND,
            )


def _as_matrix(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids, embeddings = members.sort(by="vec_id").flatten()
    return ids.to_numpy(), embeddings.flatten().to_numpy().reshape(len(ids), -1)
