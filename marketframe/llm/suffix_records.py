"""Shuffle record types and task-level operations for suffix array deduplication.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the minimum hash
of its n-grams, so identical windows have the same anchor. A *run* is a contiguous range of text whose
windows all share one anchor. Three record types describe runs:

- an *occurrence* holds a run's location, without its bytes;
- a *fragment* holds its bytes and all their offsets (``starts``) in one document;
- a *span* is any byte range of a document.

Each task resolves as many records as it can locally. Resolved records are scattered across buckets
instead of being partitioned by anchor, so a passage shared by many documents does not cause skew.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketframe.llm.arrays import (
    byte_lengths,
    run_start_mask,
    flat_bytes,
    list_lengths,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    find_equal_runs,
    to_binaries,
    to_lists,
)
from marketframe.llm.blocks import RecordKind, mix_hash64, routing_hash
from marketframe.llm.suffix_buckets import Q, equal_prefix_buckets, q_grams

_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "text_key": pa.int64()}
_OCCURRENCE_SCHEMA = pa.schema(
    dict(anchor=pa.uint64(), doc_id=pa.int64(), start=pa.int32(), length=pa.int32())
)
_FRAGMENT_SCHEMA = pa.schema(
    dict(
        _DOCUMENT_FIELDS,
        starts=pa.list_(pa.int32()),
        length=pa.int32(),
        route=pa.uint32(),
        text=pa.binary(),
    )
)
_SPAN_SCHEMA = pa.schema(dict(_DOCUMENT_FIELDS, start=pa.int32(), end=pa.int32()))

_BATCH_BYTES = 2**16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel anchor for occurrences known to be shared. All other occurrences have odd anchors.
_SHARED_ANCHOR = np.uint64(0)


class Runs(NamedTuple):
    """A chunk of runs from a text batch, with ``positions`` in ``data`` and ``starts`` within their ``rows``."""

    data: np.ndarray
    positions: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def find_runs(texts: pa.Array, window: int) -> Iterator[Runs]:
    """Yield runs that cover every window of ``texts`` exactly once, in chunks of bounded size."""
    text_bytes = flat_bytes(texts)
    offsets = lengths_to_offsets(byte_lengths(texts))
    # Runs also break at the start of each text, and where less than a full window of the text remains.
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    ngram_size = max(Q, window // 2 - 1)
    for base in range(0, len(text_bytes) - window + 1, _BATCH_BYTES):
        data = text_bytes[base : base + _BATCH_BYTES + window - 1]
        anchors = _sliding_minimum(
            _rolling_hashes(data, ngram_size), window - ngram_size + 1
        )
        is_start = run_start_mask(anchors)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [base, base + len(anchors)]))]
            - base
        ] = True
        positions = np.flatnonzero(is_start)
        lengths = np.diff(positions, append=len(anchors)) + window - 1
        rows = np.searchsorted(offsets, base + positions, "right") - 1
        in_bounds = base + positions + window <= offsets[rows + 1]
        positions = positions[in_bounds]
        rows = rows[in_bounds]
        lengths = lengths[in_bounds].astype(np.int32)
        starts = (base + positions - offsets[rows]).astype(np.int32)
        yield Runs(
            data, positions, rows, starts, lengths, mix_hash64(anchors[positions])
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every ``length``-byte substring of ``data``."""
    grams = q_grams(data)
    hashes = np.ones(len(data) - length + 1, np.uint64)
    for offset in [*range(0, length - Q, Q), length - Q]:
        hashes ^= grams[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MULTIPLIER
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _columns_to_numpy(records: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [records[name].to_numpy() for name in names]


def _scatter_hashes(records: pa.RecordBatch) -> np.ndarray:
    """Return routing hashes that scatter resolved records, which can go to any bucket."""
    return routing_hash(
        mix_hash64(records["doc_id"].to_numpy() ^ (np.arange(len(records)) << 32))
    )


def build_occurrences(
    docs: pa.RecordBatch, runs: Runs, anchor_bits: int
) -> pa.RecordBatch:
    """Build occurrence records for ``runs`` of ``docs``, keeping only the top ``anchor_bits`` of each anchor.

    Anchor collisions only cause false positives, which the later byte comparison eliminates.
    """
    anchors = runs.anchors & np.uint64(2**64 - 2 ** (64 - anchor_bits)) | np.uint64(1)
    return pa.record_batch(
        [anchors, docs["doc_id"].take(runs.rows), runs.starts, runs.lengths],
        _OCCURRENCE_SCHEMA,
    )


def _combine_occurrences(records: pa.RecordBatch) -> pa.RecordBatch:
    """Mark occurrences as shared if their anchor appears more than once.

    Emits one zero-length marker per shared anchor, so its occurrences from other tasks get marked too.
    """
    records = records.take(np.argsort(records["anchor"].to_numpy()))
    anchors, lengths = _columns_to_numpy(records, "anchor", "length")
    first_idx, sizes = find_equal_runs(anchors)
    is_shared = ((sizes > 1) | (lengths[first_idx] == 0)) & (
        anchors[first_idx] != _SHARED_ANCHOR
    )
    markers = records.take(first_idx[is_shared])
    markers = markers.set_column(
        3, "length", pa.array(np.zeros(len(markers), np.int32))
    )
    flagged = records.set_column(
        0,
        "anchor",
        pa.array(np.where(np.repeat(is_shared, sizes), _SHARED_ANCHOR, anchors)),
    )
    return pa.concat_batches([flagged.filter(lengths > 0), markers])


def _route_occurrences(records: pa.RecordBatch) -> np.ndarray:
    anchors = records["anchor"].to_numpy()
    return np.where(
        anchors == _SHARED_ANCHOR, _scatter_hashes(records), routing_hash(anchors)
    )


def shared_spans(bucket: pa.RecordBatch) -> pa.RecordBatch:
    """Return the spans of a bucket's occurrences whose anchor appears more than once, with ``text_key`` 0."""
    combined = _combine_occurrences(bucket)
    shared = combined.filter(combined["anchor"].to_numpy() == _SHARED_ANCHOR)
    doc_ids, starts, lengths = _columns_to_numpy(shared, "doc_id", "start", "length")
    return _build_span_batch(doc_ids, np.zeros_like(doc_ids), starts, starts + lengths)


def build_fragments(passages: pa.RecordBatch, runs: Runs) -> pa.RecordBatch:
    """Build fragment records for ``runs`` of ``passages``. A passage's ``start`` is its document offset."""
    metadata = passages.select(["doc_id", "text_key", "start"]).take(runs.rows)
    return pa.record_batch(
        {
            "doc_id": metadata["doc_id"],
            "text_key": metadata["text_key"],
            "starts": to_lists(
                metadata["start"].to_numpy() + runs.starts, np.ones(len(metadata), int)
            ),
            "length": runs.lengths,
            "route": routing_hash(runs.anchors),
            "text": to_binaries(
                runs.data[concat_ranges(runs.positions, runs.lengths)], runs.lengths
            ),
        }
    )


def _deduplicate_fragments(records: pa.RecordBatch) -> pa.RecordBatch:
    """Keep each distinct ``text`` only for its earliest document, and set it to null in later duplicates."""
    codes = records["text"].dictionary_encode().indices.fill_null(-1).to_numpy()
    unresolved_rows = np.flatnonzero(codes >= 0)
    doc_ids, text_keys = _columns_to_numpy(records, "doc_id", "text_key")
    min_doc_ids = np.full(codes.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes[unresolved_rows], doc_ids[unresolved_rows])
    keep_mask = (codes >= 0) & (doc_ids == min_doc_ids[codes])

    duplicates = records.drop_columns("text").filter(~keep_mask)
    duplicates = duplicates.append_column(
        "text", pa.nulls(len(duplicates), pa.binary())
    )
    rows = np.flatnonzero(keep_mask)
    rows = rows[np.argsort(codes[rows], kind="stable")]
    is_first = run_start_mask(codes[rows], text_keys[rows])
    starts = _union_lists(records["starts"].take(rows), np.cumsum(is_first))
    return pa.concat_batches(
        [records.take(rows[is_first]).set_column(2, "starts", starts), duplicates]
    )


def _union_lists(lists: pa.ListArray, group_ids: np.ndarray) -> pa.ListArray:
    """Return the distinct values in each group of non-empty lists."""
    packed = np.sort(
        np.repeat(group_ids, list_lengths(lists)) << 32 | lists.flatten().to_numpy()
    )
    packed = packed[run_start_mask(packed)]
    return to_lists(packed.astype(np.int32), find_equal_runs(packed >> 32)[1])


def _route_fragments(records: pa.RecordBatch) -> np.ndarray:
    is_resolved = records["text"].is_null().to_numpy(zero_copy_only=False)
    return np.where(is_resolved, _scatter_hashes(records), records["route"].to_numpy())


def split_into_windows(records: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Split fragments into windows, each routed by a hash of all its bytes instead of its anchor."""
    records = _deduplicate_fragments(records)
    resolved = records.filter(records["text"].is_null())
    records = records.drop_null()
    lengths = byte_lengths(records["text"])
    data = flat_bytes(records["text"])
    n_windows = lengths - window + 1
    rows = np.repeat(np.arange(len(records)), n_windows)
    offsets = concat_ranges(np.zeros_like(lengths), n_windows)
    sizes = np.full(len(rows), window)
    positions = lengths_to_offsets(lengths)[rows] + offsets
    windows = _slice_fragments(records, rows, offsets, sizes)
    windows = windows.append_column(
        "route", pa.array(routing_hash(_rolling_hashes(data, window)[positions]))
    )
    windows = windows.append_column(
        "text", to_binaries(data[concat_ranges(positions, sizes)], sizes)
    )
    return pa.concat_batches([resolved, windows])


def repeated_spans(bucket: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the spans of all windows in a bucket's fragments that also occur in an earlier document."""
    records = _deduplicate_fragments(bucket)
    yield _slices_to_spans(records.filter(records["text"].is_null()))
    # Identical windows share a routing hash, so process a few hashes at a time to fit the suffix array in cache.
    records = records.drop_null()
    order = np.argsort(records["route"].to_numpy())
    _, sizes = find_equal_runs(records["route"].to_numpy()[order])
    records = records.take(order[np.repeat(sizes > 1, sizes)])
    sizes = sizes[sizes > 1]
    bounds = lengths_to_offsets(sizes)
    bytes_per_hash = np.diff(lengths_to_offsets(byte_lengths(records["text"]))[bounds])
    for chunk in slice_by_size(bytes_per_hash, _BATCH_BYTES):
        yield _slices_to_spans(
            _find_duplicate_windows(
                records[bounds[chunk.start] : bounds[chunk.stop]], window
            )
        )


def _find_duplicate_windows(records: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the fragment slices whose windows share a suffix bucket with a window of an earlier document."""
    lengths = byte_lengths(records["text"])
    suffixes, sizes = equal_prefix_buckets(flat_bytes(records["text"]), lengths, window)
    byte_to_row = np.repeat(np.arange(len(records), dtype=np.int32), lengths)
    doc_ids = records["doc_id"].to_numpy()[byte_to_row[suffixes]]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(doc_ids, lengths_to_offsets(sizes)[:-1]), sizes
    )
    matches = np.sort(suffixes[doc_ids > min_doc_ids])
    starts, n_windows = find_equal_runs(matches - np.arange(len(matches)))
    rows = byte_to_row[matches[starts]]
    return _slice_fragments(
        records,
        rows,
        matches[starts] - lengths_to_offsets(lengths)[rows],
        n_windows + window - 1,
    )


def _slice_fragments(
    records: pa.RecordBatch, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    """Return the document locations of the slices (``offsets``, ``lengths``) of the fragments at ``rows``."""
    slices = records.select(["doc_id", "text_key", "starts"]).take(rows)
    n_starts = list_lengths(slices["starts"])
    starts = slices["starts"].flatten().to_numpy() + np.repeat(
        offsets, n_starts
    ).astype(np.int32)
    slices = slices.set_column(2, "starts", to_lists(starts, n_starts))
    return slices.append_column("length", pa.array(lengths, pa.int32()))


def _slices_to_spans(slices: pa.RecordBatch) -> pa.RecordBatch:
    exploded = slices.select(["doc_id", "text_key", "length"]).take(
        pc.list_parent_indices(slices["starts"])
    )
    doc_ids, text_keys, lengths = _columns_to_numpy(
        exploded, "doc_id", "text_key", "length"
    )
    starts = slices["starts"].flatten().to_numpy()
    return _build_span_batch(doc_ids, text_keys, starts, starts + lengths)


def _build_span_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(list(columns), _SPAN_SCHEMA)


def merge_spans(records: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping or adjacent spans within each document."""
    order = np.lexsort(_columns_to_numpy(records, "start", "text_key", "doc_id"))
    doc_ids, text_keys, starts, ends = _columns_to_numpy(
        records.take(order), "doc_id", "text_key", "start", "end"
    )
    # Offset each document into a disjoint range so a single running maximum works across all documents.
    doc_offsets = np.cumsum(run_start_mask(doc_ids, text_keys)) << 32
    running_max_end = np.maximum.accumulate(doc_offsets + ends)
    indices = np.flatnonzero(
        doc_offsets + starts > np.concatenate([[0], running_max_end[:-1]])
    )
    return _build_span_batch(
        doc_ids[indices],
        text_keys[indices],
        starts[indices],
        np.maximum.reduceat(ends, indices),
    )


def _route_spans(records: pa.RecordBatch) -> np.ndarray:
    return routing_hash(
        mix_hash64(np.add(*_columns_to_numpy(records, "doc_id", "text_key")))
    )


OCCURRENCES = RecordKind(_OCCURRENCE_SCHEMA, _combine_occurrences, _route_occurrences)
FRAGMENTS = RecordKind(_FRAGMENT_SCHEMA, _deduplicate_fragments, _route_fragments)
SPANS = RecordKind(_SPAN_SCHEMA, merge_spans, _route_spans)
