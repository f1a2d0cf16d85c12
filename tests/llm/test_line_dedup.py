"""Tests for line deduplication, using a sequential scan of the documents as the reference."""

import math
import random
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from marketframe.llm import line_dedup, queries
from marketframe.llm.frames import doc_key
from tests.llm.support import (
    documents,
    read_fixture_docs,
    make_edge_case_rows,
    generate_text,
    split_words,
    with_clashing_columns,
)
from tests.support import to_multiset, get_data_dir

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed_lines"]


def reference_chunks(lines):
    nonblank_indices = [
        -1,
        *(i for i, line in enumerate(lines) if split_words(line)),
        len(lines),
    ]
    for before, first, last, after in zip(
        nonblank_indices,
        nonblank_indices[1:],
        nonblank_indices[2:],
        nonblank_indices[3:],
    ):
        yield from {(first, last + 1), (before + 1, last + 1), (first, after)}


def reference_dedup(rows):
    first_occurrences, results = {}, {}
    for row in sorted(
        set(rows), key=lambda row: math.inf if row[0] is None else row[0]
    ):
        doc_id, text = row
        lines, removed = [] if text is None else text.split("\n"), set()
        for start, end in reference_chunks(lines):
            first_row, first_end = first_occurrences.setdefault(
                tuple(lines[start:end]), (row, end)
            )
            if first_row is not row or first_end <= start:
                removed.update(range(start, end))
        kept_lines = [line for i, line in enumerate(lines) if i not in removed]
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return Counter(results[row] for row in rows)


def generate_lines(seed, count):
    return [generate_text(1000 * seed + i, 6) for i in range(count)]


def test_matches_reference_on_fixture_docs(spark):
    assert to_multiset(
        queries.deduplicated_lines(spark, get_data_dir("sf0.01"))
    ) == reference_dedup(read_fixture_docs())


def test_removes_duplicate_block_at_any_offset_and_keeps_other_lines(spark):
    block = generate_lines(99, 40)
    lines_by_doc = {
        n: [*generate_lines(n, n), "one shared line", *generate_lines(-n, 3)]
        for n in range(1, 12)
    }
    rows = [
        (doc_id, "\n".join(lines[:-2] + block + lines[-2:]))
        for doc_id, lines in lines_by_doc.items()
    ]
    for row in line_dedup.remove_repeated_chunks(documents(spark, rows)).collect():
        assert [
            line for line in row.text.split("\n") if line not in block
        ] == lines_by_doc[row.doc_id]
        assert row.n_removed_lines == (0 if row.doc_id == 1 else 40)


@pytest.mark.parametrize("size", range(2, 7))
def test_fully_removes_short_duplicate_block_between_unique_lines(spark, size):
    block = generate_lines(99, size)
    lines_by_doc = {n: generate_lines(n, 6) for n in range(1, 22)}
    rows = [
        (n, "\n".join(lines[: n % 7] + block + lines[n % 7 :]))
        for n, lines in lines_by_doc.items()
    ]
    expected = [
        (*rows[0], 6 + size, 0),
        *((n, "\n".join(lines_by_doc[n]), 6 + size, size) for n in range(2, 22)),
    ]
    assert to_multiset(
        line_dedup.remove_repeated_chunks(documents(spark, rows)).select(RESULT_COLUMNS)
    ) == Counter(expected)


@pytest.mark.parametrize("window", [2, 3])
def test_removes_exactly_the_repeated_blocks_of_at_least_window_size(spark, window):
    rng = random.Random(window)
    seen = set()
    rows = []
    expected = Counter()
    for doc_id in range(60):
        lines, removed = rng.choices("abcdefghijkl", k=rng.randrange(1, 16)), set()
        for start in range(len(lines) + 1):
            seen.update(tuple(lines[prev_start:start]) for prev_start in range(start))
            for end in range(start + window, len(lines) + 1):
                if tuple(lines[start:end]) in seen:
                    removed.update(range(start, end))
        kept_lines = [line for i, line in enumerate(lines) if i not in removed]
        rows.append((doc_id, "\n".join(lines)))
        expected[doc_id, "\n".join(kept_lines), len(lines), len(removed)] = 1
    assert (
        to_multiset(
            line_dedup.remove_repeated_chunks(documents(spark, rows), window).select(
                RESULT_COLUMNS
            )
        )
        == expected
    )


def test_line_insertion_changes_only_adjacent_chunks(spark):
    lines = generate_lines(1, 400)
    docs_df = documents(
        spark,
        [(1, "\n".join(lines)), (2, "\n".join([*lines[:7], "a new line", *lines[7:]]))],
    )
    chunks = line_dedup.content_chunks(
        line_dedup.line_hashes(docs_df.select(*doc_key(), "text"))
    ).collect()
    old_hashes, new_hashes = (
        {chunk.chunk_hash for chunk in chunks if chunk.id_key == n} for n in (1, 2)
    )
    assert (
        len(old_hashes) > 25
        and len(old_hashes - new_hashes) <= 2
        and len(new_hashes - old_hashes) <= 2
    )


def test_long_duplicate_matches_by_chunk_with_windows_only_at_boundaries(spark):
    text = "\n".join(generate_lines(1, 400))
    duplicates = line_dedup.repeated_chunks(
        documents(spark, [(1, text), (2, f"a heading\n{text}")])
    ).collect()
    assert (
        len(duplicates) < 150
        and sum(chunk.n_lines for chunk in duplicates if chunk.n_lines > 2) > 350
    )


@pytest.mark.parametrize("chunk_lines", [1, 3, 1000])
def test_result_is_independent_of_chunk_size(spark, monkeypatch, chunk_lines):
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", chunk_lines)
    rng = random.Random(chunk_lines)
    blocks = [
        rng.choices([*"abcdefghijklmnop", "", "", " "], k=rng.randrange(1, 14))
        for _ in range(30)
    ]
    rows = [
        (n, "\n".join(sum(rng.choices(blocks, k=rng.randrange(1, 4)), [])))
        for n in range(80)
    ]
    assert to_multiset(
        line_dedup.remove_repeated_chunks(documents(spark, rows)).select(RESULT_COLUMNS)
    ) == reference_dedup(rows)


def test_handles_blank_lines_and_consecutive_identical_lines(spark):
    cases = [
        ("\na\n \nb\n", "\na\n \nb\n"),
        ("\na\n \nb\n", ""),
        ("c\na\n \nb\n\t\nd", "c\n\t\nd"),
        ("\na\n \ne\n", "\na\n \ne\n"),
        ("a\nb", "a\nb"),
        ("x\nx\nx", "x\nx\nx"),
        ("y\ny\ny\ny\ny", "y\ny"),
    ]
    texts, expected = zip(*cases)
    deduped_df = line_dedup.remove_repeated_chunks(
        documents(spark, list(enumerate(texts)))
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(
        enumerate(expected)
    )


def test_compares_content_when_all_hashes_collide(spark, as_on_a_large_cluster):
    rows = [(doc_id, "\n".join(generate_lines(doc_id % 4, 9))) for doc_id in range(30)]
    original_hashed = line_dedup._hashed

    def force_hash_collisions(*args):
        return original_hashed(*args).withColumn("chunk_hash", F.lit(0))

    with patch.object(line_dedup, "_hashed", force_hash_collisions):
        deduped_df = line_dedup.remove_repeated_chunks(documents(spark, rows))
    assert to_multiset(deduped_df.select(RESULT_COLUMNS)) == reference_dedup(rows)


def test_handles_edge_case_and_long_rows(spark):
    block = "\n".join(generate_lines(1, 12))
    rows = [
        *make_edge_case_rows(),
        (5, block),
        (5, block),
        (None, block),
        (6, block.replace("\n", "\r\n")),
    ]
    rows += [(7, "\n" * 50), (8, "\n".join(generate_lines(2, 50) * 2000))]
    rows += [(9, "same\n" * 50_000), (10, "same\n" * 50_000)]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = line_dedup.remove_repeated_chunks(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert to_multiset(deduped_df.select(RESULT_COLUMNS)) == reference_dedup(rows)


def test_handles_empty_input(spark):
    assert line_dedup.remove_repeated_chunks(documents(spark, [])).count() == 0
