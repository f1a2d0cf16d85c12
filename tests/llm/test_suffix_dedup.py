"""Suffix dedup against a dictionary of all windows."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketframe.llm import blocks, queries, suffix_dedup
from marketframe.llm.suffix_buckets import equal_prefix_buckets
from tests.llm.support import (
    documents,
    read_fixture_docs,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_data_dir, values


def reference_dedup(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    earliest = {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        earliest.update(
            (data[start : start + window], doc_id)
            for start in range(len(data) - window + 1)
        )
    for doc_id, data in texts:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - window + 1) if doc_id is not None else ():
            if earliest[data[start : start + window]] < doc_id:
                removed[start : start + window] = True
        kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        yield doc_id, len(data), len(data) - len(kept), n_spans, kept


def assert_dedup_matches_reference(spark, rows, window):
    found = suffix_dedup.remove_repeats(
        with_clashing_columns(documents(spark, rows)), window
    ).collect()
    found = [
        (row.doc_id, row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in found
    ]
    assert Counter(found) == Counter(reference_dedup(rows, window))


repetitive_bytes = st.lists(st.sampled_from([b"a" * 7, b"ab", b"\0", b"\xff" * 9])).map(
    b"".join
)


@settings(deadline=None)
@given(st.lists(repetitive_bytes), st.integers(8, 40))
def test_buckets_are_those_of_the_sorted_suffixes(strings, depth):
    expected, offset = defaultdict(list), 0
    for string in strings:
        for start in range(len(string) - depth + 1):
            expected[string[start : start + depth]].append(offset + start)
        offset += len(string)
    lengths = np.array([len(string) for string in strings], int)
    suffixes, sizes = equal_prefix_buckets(
        np.frombuffer(b"".join(strings), np.uint8), lengths, depth
    )
    buckets = [
        sorted(bucket.tolist()) for bucket in np.split(suffixes, np.cumsum(sizes))[:-1]
    ]
    assert buckets == [
        starts for _, starts in sorted(expected.items()) if len(starts) > 1
    ]


def test_fifty_bytes_are_a_repeat_and_forty_nine_are_not(spark):
    passage = generate_text(1, 40)[:60]
    rows = [
        (1, f"{passage}|{passage}"),
        (2, f"<{passage[:49]}>"),
        (3, f"é{passage[:50]}{passage[10:]}!"),
    ]
    cleaned = suffix_dedup.remove_repeats(documents(spark, rows)).filter(
        "n_removed > 0"
    )
    assert values(cleaned, "doc_id", "spans", "kept") == [
        (3, [(2, 102)], "é!".encode())
    ]


def test_the_given_documents(spark):
    expected = [
        (*row[:-1], hashlib.sha256(row[-1]).hexdigest())
        for row in reference_dedup(read_fixture_docs(), 50)
    ]
    assert to_multiset(
        queries.repeated_passages(spark, get_data_dir("sf0.01"))
    ) == Counter(expected)


def test_odd_long_and_periodic_rows(spark):
    long_text = generate_text(1, 50_000)
    rows = [
        *make_edge_case_rows(),
        (1, long_text),
        (2, long_text[70_000:].replace("tot", "x")),
        (3, "a" * 49),
    ]
    rows += [
        (4, "a" * 300_000),
        (5, "b" + "a" * 200_000),
        (6, "ab " * 50_000),
        (7, "b a" * 30 + "c"),
    ]
    assert_dedup_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window", [8, 50])
def test_crowded_buckets_and_several_shuffles(spark, as_on_a_large_cluster, window):
    draw = random.Random(window)
    passage = generate_text(1, 30)
    cuts = [sorted(draw.sample(range(len(passage)), 2)) for _ in range(600)]
    rows = [
        (draw.randrange(400), generate_text(i, 9) + passage[a:b] + generate_text(-i, 9))
        for i, (a, b) in enumerate(cuts)
    ]
    rows += [(400 + i, "z" * (500 + i % 3)) for i in range(20)]
    bitmaps = []
    find_crowded = suffix_dedup._crowded_buckets

    def remember(*arguments):
        bitmaps.append(find_crowded(*arguments))
        return bitmaps[-1]

    with (
        patch.multiple(
            blocks, BUCKET_BYTES=3000, BUFFER_BYTES=4800, MIN_BLOCK_BYTES=150
        ),
        patch.multiple(suffix_dedup, MAX_BITMAP_BITS=6, _crowded_buckets=remember),
    ):
        assert_dedup_matches_reference(spark, rows, window)
    assert bitmaps[0][0].any()


def test_a_third_of_the_rows_being_one_row_crowds_no_bucket(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60)) if doc_id % 3 else (0, generate_text(0, 15))
        for doc_id in range(3000)
    ]
    sizes = []

    def measured(*arguments):
        buckets = blocks.into_buckets(*arguments)
        n_bytes = buckets.selectExpr(
            "aggregate(blocks, 0, (n, block) -> n + length(block))"
        )
        sizes.append([size for (size,) in n_bytes.collect()])
        return buckets

    with patch.object(blocks, "BUCKET_BYTES", 40_000), patch.object(
        suffix_dedup, "into_buckets", measured
    ):
        assert_dedup_matches_reference(spark, rows, 50)
    assert len(sizes[0]) >= 32 and max(sum(sizes, [])) < 1.5 * np.mean(sizes[0])


def test_no_documents(spark):
    assert suffix_dedup.remove_repeats(documents(spark, [])).count() == 0
