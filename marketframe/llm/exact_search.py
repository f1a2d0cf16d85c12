"""Exact maximum inner product search over integer vectors, using pivot-based pruning.

Each vector's pivot distances are materialized once and range-partitioned into regions of roughly equal
size. Ids break ties, so duplicate vectors do not cause skew. A query first searches its closest (home)
region. Its k-th score there is a lower bound, and it is then routed only to regions whose upper bound
is at least that high. Each task searches one shard of a region for one block of the queries routed to
it, and Spark merges the top-k results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketframe.llm.arrays import list_lengths, lengths_to_offsets, to_lists
from marketframe.llm.frames import repartition_single_file, materialize_step
from marketframe.llm.pivot_table import (
    NO_LOWER_BOUND,
    Regions,
    Shard,
    choose_pivots,
    pivot_distances,
)

# Maximum sample size for pivot selection. Pivots affect performance only, never results.
PIVOT_SAMPLE = 4096
# Approximate maximum number of values in a table shard, a query block or the pivot sample.
BLOCK_NUMBERS = 2**22
# Small tables are split further to use all cores, down to this minimum number of vectors per region.
MIN_REGION_VECTORS = 4096
# Region bounds are sent to every task (3 MB with 32 pivots). Past this cap, regions have multiple shards.
MAX_REGIONS = 4096

_FOUND = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class PivotTable:
    """An index with materialized ``rows``: ``vec_id``, ``vector``, ``distances`` to ``pivots``, ``region``."""

    pivots: np.ndarray
    rows: DataFrame
    regions: Regions


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``.

    A component becomes null if it is null, not finite or too large for a long.
    """
    scaled_expr = f"double(x) * {scale}"
    quantized_expr = f"if(abs({scaled_expr}) < {2.0**63}, floor({scaled_expr}), NULL)"
    return embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantized_expr}) AS vector"
    )


def build_pivot_table(vectors: DataFrame, n_pivots: int = 32) -> PivotTable:
    """Build a pivot index from the ``vec_id`` and integer ``vector`` columns; other columns are ignored.

    Rows are dropped if the id, the vector or any component is null, or if the squared norm overflows a
    long; this ensures that no inner product overflows. Zero and empty vectors are kept, and shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the minimum vector.
    """
    valid = materialize_step(_filter_valid_vectors(vectors), "vectors")
    n_rows, width = valid.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    sample_size = max(1, min(PIVOT_SAMPLE, BLOCK_NUMBERS // width))
    candidates = valid.filter(
        F.pmod(F.xxhash64("vec_id"), max(1, n_rows // sample_size)) == 0
    )
    sample = candidates.orderBy(F.hash("vec_id"), "vec_id").limit(sample_size).toArrow()
    pivots = choose_pivots(
        _to_matrix(sample["vector"], width), min(n_pivots, sample_size)
    )

    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        n_rows // MIN_REGION_VECTORS,
    )
    n_regions = min(
        MAX_REGIONS, max(1, parallelism, math.ceil(n_rows / _block_rows(pivots)))
    )
    rows = materialize_step(
        _assign_regions(
            _with_distances(repartition_single_file(valid), pivots), n_regions
        ),
        "pivot-table",
    )
    return PivotTable(pivots, rows, _summarize_regions(rows, len(pivots)))


def top_inner_products(table: PivotTable, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries`` follow the input rules of ``build_pivot_table`` and never match their own id. Ties go to the
    smaller id. All candidates are returned if there are fewer than ``k``, so an empty table yields no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, but is {k}")
    home_probes = _route_probes(
        _with_distances(_filter_valid_vectors(queries), table.pivots),
        table.regions.home,
        "distances",
    )
    home_top_k = materialize_step(
        _select_top_k(_search_regions(table, home_probes, k), k), "pivot-winners"
    )
    lower_bounds = home_top_k.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    with_bounds = home_probes.withColumnRenamed("regions", "home").join(
        lower_bounds, "vec_id", "left"
    )
    with_bounds = with_bounds.withColumn(
        "floor", F.coalesce("floor", F.lit(NO_LOWER_BOUND))
    )
    extra_probes = _route_probes(
        with_bounds, table.regions.reaching, "distances", "floor"
    )
    extra_matches = _search_regions(
        table, extra_probes.withColumn("regions", F.array_except("regions", "home")), k
    )
    return _select_top_k(home_top_k.drop("rank").unionByName(extra_matches), k)


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _block_rows(pivots: np.ndarray) -> int:
    return max(1, BLOCK_NUMBERS // sum(pivots.shape))


def _assign_regions(rows: DataFrame, n_regions: int) -> DataFrame:
    """Range-partition rows into regions by nearest pivot (excluding the origin) and distance to it."""
    distances = F.slice("distances", 2, F.size("distances"))
    range_keys = (
        F.array_position(distances, F.array_min(distances)),
        F.array_min(distances),
        "vec_id",
    )
    return rows.repartitionByRange(n_regions, *range_keys).withColumn(
        "region", F.spark_partition_id()
    )


def _summarize_regions(rows: DataFrame, n_pivots: int) -> Regions:
    distance_cols = [F.col("distances")[i] for i in range(n_pivots)]
    agg_exprs = (
        F.array(*map(agg_fn, distance_cols)) for agg_fn in (F.min, F.avg, F.max)
    )
    region_ids, sizes, *stats = (
        rows.groupBy("region").agg(F.count("*"), *agg_exprs).toArrow().sort_by("region")
    )
    return Regions(
        region_ids.to_numpy(),
        sizes.to_numpy(),
        *(_to_matrix(stat, n_pivots) for stat in stats),
    )


def _route_probes(
    probes: DataFrame, route_fn: Callable[..., np.ndarray], *input_cols: str
) -> DataFrame:
    """Add ``regions`` to ``probes`` by applying ``route_fn`` to each row's ``input_cols``, and materialize."""
    batch_size = max(1, BLOCK_NUMBERS // MAX_REGIONS)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slice_batches(batches, batch_size):
            regions = list(
                map(
                    route_fn,
                    *(rows[name].to_numpy(zero_copy_only=False) for name in input_cols),
                )
            )
            yield rows.append_column("regions", pa.array(regions, pa.list_(pa.int32())))

    routed = probes.mapInArrow(
        route_batches, f"{probes.schema.toDDL()}, regions array<int>"
    )
    return materialize_step(routed, "pivot-routes")


def _search_regions(table: PivotTable, routed: DataFrame, k: int) -> DataFrame:
    """Return the top matches per shard of each query's ``regions``. Regions with no queries are not shuffled."""
    lower_bound = (
        "floor" if "floor" in routed.columns else F.lit(NO_LOWER_BOUND).alias("floor")
    )
    probes = routed.select(
        "vec_id",
        "vector",
        "distances",
        lower_bound,
        F.explode("regions").alias("region"),
    )
    region_ids, n_probes = (
        column.to_numpy() for column in probes.groupBy("region").count().toArrow()
    )
    if not len(region_ids):
        return routed.selectExpr("vec_id AS query_id", "vec_id", "0L AS score").limit(0)
    sizes = table.regions.sizes[np.searchsorted(table.regions.numbers, region_ids)]
    n_shards, n_blocks = (
        -(-n_rows // _block_rows(table.pivots)) for n_rows in (sizes, n_probes)
    )
    cell_offsets = lengths_to_offsets(n_shards * n_blocks)
    grid = pa.table(
        {
            "region": region_ids,
            "n_shards": n_shards,
            "n_blocks": n_blocks,
            "first_cell": cell_offsets[:-1],
        }
    )
    grid = F.broadcast(routed.sparkSession.createDataFrame(grid))

    def group_by_cell(rows: DataFrame, hash_axis: str, replica_axis: str):
        hash_expr = f"pmod(xxhash64(vec_id), n_{hash_axis}s)"
        replica_expr = f"explode(sequence(0, n_{replica_axis}s - 1))"
        replicated = rows.join(grid, "region").selectExpr(
            "*", f"{hash_expr} AS {hash_axis}", f"{replica_expr} AS {replica_axis}"
        )
        with_cell = replicated.selectExpr(
            *rows.columns, "int(first_cell + block * n_shards + shard) AS cell"
        )
        return with_cell.repartitionById(int(cell_offsets[-1]), "cell").groupBy("cell")

    def search_cell(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_region(shard, block, pivots_shape, k)

    pivots_shape = table.pivots.shape
    shards = group_by_cell(table.rows, "shard", "block")
    blocks = group_by_cell(probes, "block", "shard")
    return shards.cogroup(blocks).applyInArrow(search_cell, _FOUND)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    sq_norm_expr = (
        "aggregate(vector, 0L, (total, x) -> try_add(total, try_multiply(x, x)))"
    )
    return (
        vectors.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
        )
        .filter(f"vec_id IS NOT NULL AND {sq_norm_expr} IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Truncate vectors to the index width (extra components only multiply zeros) and add pivot distances."""
    truncated = vectors.select(
        "vec_id", F.slice("vector", 1, pivots.shape[1]).alias("vector")
    )
    schema = "vec_id long, vector array<long>, distances array<float>"
    return truncated.mapInArrow(partial(_compute_batch_distances, pivots), schema)


def _compute_batch_distances(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_pivots, width = pivots.shape
    for rows in _slice_batches(batches, max(1, BLOCK_NUMBERS // width)):
        distances = pivot_distances(_to_matrix(rows["vector"], width), pivots)
        yield rows.append_column(
            "distances", to_lists(distances.ravel(), np.full(len(rows), n_pivots))
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, n_rows)
        for batch in batches
        for offset in range(0, batch.num_rows, n_rows)
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < list_lengths(lists)[:, None]] = values
    return matrix


def _search_region(
    rows: pa.Table, block: pa.Table, pivots_shape: tuple[int, int], k: int
) -> pa.Table:
    n_pivots, width = pivots_shape

    def to_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids = table["vec_id"].to_numpy()
        return (
            ids,
            _to_matrix(table["vector"], width),
            _to_matrix(table["distances"], n_pivots),
        )

    matches = [np.empty((3, 0), np.int64)]
    if rows.num_rows:
        shard = Shard(*to_arrays(rows))
        for query_id, query, distances, lower_bound in zip(
            *to_arrays(block), block["floor"].to_numpy(), strict=True
        ):
            ids, scores, _ = shard.search(query_id, query, distances, k, lower_bound)
            matches.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])
