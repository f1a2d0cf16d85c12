"""Exact substring deduplication: remove long substrings that also occur in an earlier document.

The suffix array of a corpus does not fit on one machine, so it is built in buckets partitioned by
anchor (see ``suffix_records`` for terminology). Identical windows always land in the same bucket.

1. Shuffle only the anchors, to find the passages whose anchors occur more than once.
2. Shuffle the bytes of those passages and sort each bucket's suffixes by bucket-pointer refinement.
   Hashes only assign buckets; duplicates are confirmed by comparing bytes.
3. Join the duplicate spans back to the documents.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm import blocks
from marketframe.llm.blocks import (
    Producer,
    bucket_bits,
    into_buckets,
    routing_hash,
    unpack,
)
from marketframe.llm.frames import (
    doc_key,
    prepare_for_python,
    text_or_empty,
    materialize_step,
)
from marketframe.llm.suffix_buckets import Q
from marketframe.llm.suffix_records import (
    FRAGMENTS,
    OCCURRENCES,
    SPANS,
    find_runs,
    build_fragments,
    merge_spans,
    repeated_spans,
    shared_spans,
    build_occurrences,
    split_into_windows,
)

# A bucket is considered skewed if it exceeds this multiple of its target size.
CROWDING = 1.5
# Skewed buckets are sent to the tasks as a bitmap, indexed by at most this many bits of the bucket id.
MAX_BITMAP_BITS = 24
# Occurrences keep just enough anchor bits that one in this many collides by chance.
FALSE_SHARING_ODDS = 256
_RECORD_BYTES = 32


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove duplicate substrings from each row of ``docs``.

    Returns one row per input row, with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` and ``kept``.
    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs in the
    original text of a document with a smaller ``doc_id``. ``spans`` lists the maximal removed ranges as
    zero-based ``[start, end)`` offsets. ``kept`` is the remaining bytes; a removal may split a character.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other. Rows with
    a null id are left intact and do not affect other rows. Other columns are ignored. Texts are never
    truncated, and empty input returns no rows.
    ``docs`` should be read from files: it is scanned several times, and its row order must be stable
    across task retries.
    """
    _, text_key = doc_key()
    rows = docs.select(
        F.col("doc_id").cast("long"),
        text_key,
        text_or_empty().cast("binary").alias("text"),
    )
    duplicate_spans = find_repeats(rows.filter("doc_id IS NOT NULL"), min_bytes)
    gap_start = "coalesce(get(spans, i - 1).end, 0)"
    gap_end = "coalesce(get(spans, i).start, length(text))"
    gap = f"string(substr(text, {gap_start} + 1, {gap_end} - {gap_start}))"
    gaps = f"transform(sequence(0, size(spans)), i -> {gap})"
    return (
        rows.join(duplicate_spans.hint("shuffle_hash"), ["doc_id", "text_key"], "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .selectExpr(
            "doc_id",
            "bigint(length(text)) AS n_bytes",
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
            "spans",
            f"binary(concat_ws('', {gaps})) AS kept",
        )
    )


def find_repeats(rows: DataFrame, window: int) -> DataFrame:
    """Return the sorted ``spans`` to remove for each (``doc_id``, ``text_key``) in ``rows`` that has any."""
    if window < Q:
        raise ValueError(f"a repeat must have at least {Q} bytes")
    passages = _shared_passages(rows, window)
    n_runs = _expected_runs(passages, window)
    bits = bucket_bits(n_runs * (_RECORD_BYTES + 1.25 * window))
    producer = partial(
        _emit_fragments, window, *_crowded_buckets(passages, window, bits)
    )
    buckets = into_buckets(passages, producer, FRAGMENTS, bits)
    return _spans_per_document(buckets, partial(_repeated_spans, window), n_runs)


def _shared_passages(rows: DataFrame, window: int) -> DataFrame:
    """Return candidate passages (``text``, ``start``) covering every window shared between documents."""
    n_runs = _expected_runs(rows, window)
    texts = prepare_for_python(rows.select("doc_id", "text"), "doc_id", "text")
    producer = partial(
        _emit_occurrences,
        window,
        math.ceil(math.log2((n_runs + 1) * FALSE_SHARING_ODDS)),
    )
    buckets = into_buckets(
        texts, producer, OCCURRENCES, bucket_bits(n_runs * _RECORD_BYTES)
    )
    candidate_spans = _spans_per_document(buckets, _shared_spans, n_runs).drop(
        "text_key"
    )
    passages = (
        rows.join(candidate_spans.hint("shuffle_hash"), "doc_id")
        .select("doc_id", "text_key", "text", F.inline("spans"))
        .selectExpr(
            "doc_id",
            "text_key",
            "start",
            "substr(text, start + 1, end - start) AS text",
        )
    )
    return materialize_step(passages, "shared-passages")


def _expected_runs(rows: DataFrame, window: int) -> float:
    """Estimate the number of runs, given that the anchor changes about four times per window length."""
    return 4 * (rows.select(F.sum(F.length("text"))).first()[0] or 0) / window


def _crowded_buckets(
    passages: DataFrame, window: int, bits: int
) -> tuple[np.ndarray, int]:
    """Return a bitmap of the buckets skewed by frequent anchors, and the number of bits that index it."""
    bitmap_bits = min(bits, MAX_BITMAP_BITS)
    bitmap_words = (
        passages.select("text")
        .mapInArrow(partial(_bucket_sizes, window, bits), "bucket long, n_bytes long")
        .groupBy("bucket")
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .filter(F.col("n_bytes") > CROWDING * blocks.BUCKET_BYTES)
        .select(F.shiftright("bucket", bits - bitmap_bits).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word_no"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS word"))
        .toArrow()
    )
    bitmap = np.zeros(2**bitmap_bits // 64 + 1, np.int64)
    bitmap[bitmap_words["word_no"].to_numpy()] = bitmap_words["word"].to_numpy()
    return bitmap, bitmap_bits


def _spans_per_document(
    buckets: DataFrame, producer: Producer, max_spans: float
) -> DataFrame:
    by_document = into_buckets(
        buckets, producer, SPANS, bucket_bits(max_spans * _RECORD_BYTES / 4)
    )
    merged = by_document.mapInArrow(
        _merged_spans, "doc_id long, text_key long, start int, end int"
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    return materialize_step(merged.groupBy("doc_id", "text_key").agg(spans), "spans")


def _emit_occurrences(
    window: int, anchor_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        yield from (
            build_occurrences(docs, runs, anchor_bits)
            for runs in find_runs(docs["text"], window)
        )


def _shared_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(shared_spans, unpack(OCCURRENCES, batches))


def _bucket_sizes(
    window: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for passages in batches:
        chunks = [
            (routing_hash(runs.anchors), runs.lengths)
            for runs in find_runs(passages["text"], window)
        ]
        if chunks:
            hashes, lengths = map(np.concatenate, zip(*chunks, strict=True))
            sizes = pa.table(
                {
                    "bucket": (hashes >> np.uint32(32 - bits)).astype(np.int64),
                    "length": lengths,
                }
            )
            sizes = sizes.group_by("bucket", use_threads=False).aggregate(
                [("length", "sum")]
            )
            yield from sizes.rename_columns({"length_sum": "n_bytes"}).to_batches()


def _emit_fragments(
    window: int,
    crowded: np.ndarray,
    bitmap_bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for passages in batches:
        for runs in find_runs(passages["text"], window):
            records = build_fragments(passages, runs)
            slots = records["route"].to_numpy() >> np.uint32(32 - bitmap_bits)
            is_skewed = (crowded[slots // 64] >> (slots % 64)) & 1 == 1
            if is_skewed.any():
                yield split_into_windows(records.filter(is_skewed), window)
                records = records.filter(~is_skewed)
            yield records


def _repeated_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        spans
        for bucket in unpack(FRAGMENTS, batches)
        for spans in repeated_spans(bucket, window)
    )


def _merged_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(merge_spans, unpack(SPANS, batches))
