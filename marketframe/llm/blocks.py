"""Shuffle small records as compressed Arrow blocks.

Spark's per-row time and disk overhead dominates for records of a few bytes. Tasks therefore apply a
map-side combine and pack each bucket's records into one row for the shuffle. With very many buckets
a block would shrink to a single record, so the records are then routed in multiple shuffle rounds.

A record's destination may depend on the records it was combined with. A retried task must route
them all identically, so every task has to read its input in a deterministic order.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.arrays import flat_bytes, find_equal_runs

# These limits affect only the execution plan, not the result. Sizes refer to uncompressed records.
BUCKET_BYTES = 2**22
BUFFER_BYTES = 2**24
# Below this size a block compresses so poorly that an extra shuffle is cheaper.
MIN_BLOCK_BYTES = 2**12

Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


class RecordKind(NamedTuple):
    """A record schema, its map-side combiner, and a 32-bit hash whose top bits select the bucket."""

    schema: pa.Schema
    combine: Callable[[pa.RecordBatch], pa.RecordBatch]
    route: Callable[[pa.RecordBatch], np.ndarray]


def bucket_bits(n_bytes: float) -> int:
    """Return the number of bucket id bits needed to fit ``n_bytes`` into buckets of ``BUCKET_BYTES``."""
    return min(32, math.ceil(math.log2(max(n_bytes / BUCKET_BYTES, 8))))


def into_buckets(
    rows: DataFrame, produce: Producer, kind: RecordKind, bits: int
) -> DataFrame:
    """Shuffle the records that ``produce`` generates from ``rows`` into one ``blocks`` row per bucket."""
    n_shuffles = math.ceil(bits / math.log2(BUFFER_BYTES / MIN_BLOCK_BYTES))
    for shuffle_round in range(1, n_shuffles + 1):
        prefix_bits = bits * shuffle_round // n_shuffles
        pack = partial(_pack, produce, kind, prefix_bits, BUFFER_BYTES)
        # Salt each intermediate bucket into as many parts as the final buckets it will split into.
        salt = F.pmod(F.xxhash64("block"), 2 ** (bits - prefix_bits)).alias("part")
        rows = (
            rows.mapInArrow(pack, "bucket long, block binary")
            .groupBy("bucket", salt)
            .agg(F.sort_array(F.collect_list("block")).alias("blocks"))
            .sortWithinPartitions("bucket", "part")
            .select("blocks")
        )
        produce = partial(unpack, kind)
    return rows


def unpack(
    kind: RecordKind, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decompress the output of ``into_buckets`` into one record batch per bucket."""
    for batch in batches:
        for blocks in batch["blocks"]:
            compressed = pa.BufferReader(flat_bytes(blocks.values))
            messages = pa.ipc.MessageReader.open_stream(
                pa.CompressedInputStream(compressed, "zstd")
            )
            yield pa.concat_batches(
                [pa.ipc.read_record_batch(message, kind.schema) for message in messages]
            )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each 64-bit value, with uniformly distributed upper bits."""
    product = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (product ^ (product >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def routing_hash(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each 64-bit hash."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _pack(
    produce: Producer,
    kind: RecordKind,
    bits: int,
    buffer_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def compress_block(records: pa.RecordBatch) -> bytes:
        return pa.compress(records.serialize(), "zstd", asbytes=True)

    for records in map(kind.combine, _coalesce_batches(produce(batches), buffer_bytes)):
        buckets = kind.route(records) >> np.uint32(32 - bits)
        order = np.argsort(
            buckets.astype(np.min_scalar_type(2**bits - 1)), kind="stable"
        )
        records, buckets = records.cast(kind.schema).take(order), buckets[order].astype(
            np.int64
        )
        starts, sizes = find_equal_runs(buckets)
        blocks = pa.array(
            map(compress_block, map(records.slice, starts, sizes)), pa.binary()
        )
        yield pa.record_batch({"bucket": buckets[starts], "block": blocks})


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= target_bytes:
            coalesced = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield coalesced
    if pending:
        yield pa.concat_batches(pending)
