"""Remove blocks of lines repeated across the corpus, such as menus, footers and licence notices.

Texts are split with content-defined chunking: a rolling hash over the hashes of content lines (lines that
contain a word) sets the boundaries, so inserting a line does not shift other boundaries. Chunk hashes
identify duplicate candidates, and only the candidates' bytes are shuffled and compared. Repeated blocks
rarely align with chunk boundaries, so a second pass compares the remaining lines in overlapping sliding
windows to cover each block in full. Only built-in Spark functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.llm.frames import (
    DOC_KEY,
    WORD,
    doc_key,
    join_doc_results,
    pack_rows,
    unpack_rows,
    materialize_step,
)
from marketframe.llm.sieve import prefiltered_join
from marketframe.operators.skew import salted_join

# Average number of content lines per chunk. Affects performance only, never the result.
CHUNK_LINES = 8

# A chunk's position in the corpus. Among identical chunks, the one with the lowest position is kept.
_PLACE = [*DOC_KEY, "first_line"]


def remove_repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Remove duplicate chunks from ``text`` and add ``n_lines`` and ``n_removed_lines`` columns.

    A block of ``window`` or more content lines is removed in full if the same bytes appear in a document
    with a smaller ``doc_id`` (null ids last), or earlier in the same document without overlapping it.
    An adjacent run of non-content lines on either side is also removed if the entire run repeats too.
    Everything else is preserved byte for byte, including single repeated lines.

    Every row is returned. A null text stays null and has zero lines; a text with all its lines removed
    becomes empty. Rows with the same id and text count as one document and get the same result. Input
    columns that share a name with an output column are overwritten. Texts of any length are processed
    in full, and empty input produces empty output.
    """
    removals = _group_by_document(repeated_chunks(docs, window), "chunk-removals")
    joined = prefiltered_join(pack_rows(docs, *doc_key()), removals, DOC_KEY)
    removed = "flatten(transform(chunks, c -> sequence(c.first_line, c.first_line + c.n_lines - 1)))"
    remaining = f"transform(array_except(sequence(0, size(lines) - 1), {removed}), i -> lines[i])"
    cleaned = joined.select(
        "row", "chunks", F.split("row.text", "\n").alias("lines")
    ).select(
        "row",
        F.expr(f"if(chunks IS NULL, row.text, array_join({remaining}, '\\n')) AS text"),
        F.expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        F.expr(
            f"bigint(coalesce(array_size(array_distinct({removed})), 0)) AS n_removed_lines"
        ),
    )
    return unpack_rows(cleaned, "text", "n_lines", "n_removed_lines")


def repeated_chunks(docs: DataFrame, window: int = 2) -> DataFrame:
    """Return the ``DOC_KEY``, zero-based ``first_line`` and ``n_lines`` of duplicate chunks and windows."""
    if window < 1:
        raise ValueError(f"a chunk needs at least one line, but window is {window}")
    keyed_docs = docs.select(*doc_key(), "text")
    outlines = materialize_step(line_hashes(keyed_docs), "line-hashes")
    chunks = _group_by_document(
        _verify_duplicates(keyed_docs, content_chunks(outlines, window)),
        "chunk-repeats",
    )
    duplicate_windows = _verify_duplicates(
        keyed_docs, edge_windows(join_doc_results(outlines, chunks), window)
    )
    return chunks.select(*DOC_KEY, F.inline("chunks")).unionByName(duplicate_windows)


def line_hashes(keyed_docs: DataFrame) -> DataFrame:
    """Return each document's outline: its line ``hashes`` and its content line indices (``worded``)."""
    content_indices = F.transform("lines", lambda line, i: F.when(line.rlike(WORD), i))
    return keyed_docs.select(*DOC_KEY, F.split("text", "\n").alias("lines")).select(
        *DOC_KEY,
        F.expr("transform(lines, line -> xxhash64(line)) AS hashes"),
        F.array_compact(content_indices).alias("worded"),
    )


def content_chunks(outlines: DataFrame, window: int = 2) -> DataFrame:
    """Return the position, ``n_lines`` and ``chunk_hash`` of chunks with at least ``window`` content lines.

    A boundary between two content lines depends only on those two lines. Every chunk starts and ends
    with a content line.
    """
    rolling_hash = "shiftright(hashes[worded[i - 1]], 1) ^ hashes[worded[i]]"
    is_boundary = (
        f"if(i IN (0, size(worded)), true, pmod({rolling_hash}, {CHUNK_LINES}) = 0)"
    )
    with_boundaries = outlines.selectExpr(
        "*", f"filter(sequence(0, size(worded)), i -> {is_boundary}) AS cuts"
    )
    eligible_indices = (
        f"filter(sequence(1, size(cuts) - 1), j -> cuts[j] - cuts[j - 1] >= {window})"
    )
    span = _span_sql("worded[cuts[j - 1]]", "worded[cuts[j] - 1] + 1")
    return _hashed(
        with_boundaries, f"transform({eligible_indices}, j -> {span})", window
    )


def edge_windows(outlines: DataFrame, window: int = 2) -> DataFrame:
    """Return the position, ``n_lines`` and ``chunk_hash`` of sliding windows of ``window`` content lines.

    A window includes the non-content lines between its content lines. If non-content lines precede or
    follow it, an extra variant that includes them is emitted for that side. Windows fully contained in
    one of the document's duplicate ``chunks`` are skipped: they are removed anyway and cannot be a
    first occurrence.
    """
    first = "worded[i]"
    last = f"worded[i + {window - 1}]"
    before = "coalesce(get(worded, i - 1), -1)"
    after = f"coalesce(get(worded, i + {window}), size(hashes))"
    bounds = [(first, f"{last} + 1"), (f"{before} + 1", f"{last} + 1"), (first, after)]
    variants = ", ".join(_span_sql(start, end) for start, end in bounds)
    spans = f"flatten(transform(sequence(0, size(worded) - {window}), i -> array_distinct(array({variants}))))"

    # For each line, find the exclusive end of the last chunk that starts at or before it.
    next_start = "coalesce(get(chunks, j + 1).first_line, size(hashes))"
    runs = f"transform(chunks, (c, j) -> array_repeat(c.first_line + c.n_lines, {next_start} - c.first_line))"
    with_chunk_ends = outlines.withColumn("chunks", F.sort_array("chunks")).selectExpr(
        "*", f"concat(array_repeat(0, chunks[0].first_line), flatten({runs})) AS reach"
    )
    is_not_contained = "s.first_line + s.n_lines > coalesce(reach[s.first_line], 0)"
    return _hashed(with_chunk_ends, f"filter({spans}, s -> {is_not_contained})", window)


def _span_sql(start: str, end: str) -> str:
    return f"struct({start} AS first_line, {end} - ({start}) AS n_lines)"


def _hashed(outlines: DataFrame, spans: str, window: int) -> DataFrame:
    # Avoid slice: inside a lambda it would copy all of the document's hashes for every span.
    span_hashes = "transform(sequence(s.first_line, s.first_line + s.n_lines - 1), n -> hashes[n])"
    chunk_hash = f"xxhash64({span_hashes}) AS chunk_hash"
    chunks = f"transform({spans}, s -> struct(s.first_line, s.n_lines, {chunk_hash}))"
    return outlines.selectExpr(
        *DOC_KEY, f"inline(if(size(worded) < {window}, NULL, {chunks}))"
    )


def _verify_duplicates(keyed_docs: DataFrame, hashed_chunks: DataFrame) -> DataFrame:
    """Return the chunks in ``hashed_chunks`` that match an earlier chunk byte for byte."""
    hashed_chunks = materialize_step(hashed_chunks, "chunk-hashes")
    repeated_hashes = (
        hashed_chunks.groupBy("chunk_hash")
        .count()
        .filter("count > 1")
        .select("chunk_hash")
    )
    candidates = _group_by_document(
        _join_summary(hashed_chunks, repeated_hashes, "chunk_hash"), "chunk-suspects"
    )
    chunks = materialize_step(
        prefiltered_join(keyed_docs, candidates, DOC_KEY, "inner")
        .select(*DOC_KEY, F.split("text", "\n").alias("lines"), "chunks")
        .select(*DOC_KEY, "lines", F.inline("chunks"))
        .selectExpr(
            *_PLACE,
            "n_lines",
            "array_join(slice(lines, first_line + 1, n_lines), '\\n') AS chunk",
        ),
        "chunk-bytes",
    )
    first_occurrences = chunks.groupBy("chunk").agg(
        F.min(F.struct(*_PLACE)).alias("first_place")
    )
    # A chunk that overlaps its own first occurrence does not count as a duplicate.
    max_first_position = F.struct(
        *DOC_KEY, F.expr("first_line - n_lines AS first_line")
    )
    return (
        _join_summary(chunks, first_occurrences, "chunk")
        .filter(F.col("first_place") <= max_first_position)
        .select(*_PLACE, "n_lines")
    )


def _join_summary(chunks: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Join ``chunks`` to ``summary`` on ``key``, salting the most skewed keys.

    Materializing ``summary`` first lets adaptive query execution split the remaining skewed partitions.
    """
    return salted_join(
        chunks, materialize_step(summary, "chunk-summary"), [key], _PLACE
    )


def _group_by_document(chunks: DataFrame, name: str) -> DataFrame:
    """Materialize one row per document with its ``chunks`` array (at most three entries per content line)."""
    spans = F.collect_set(F.struct("first_line", "n_lines")).alias("chunks")
    return materialize_step(chunks.groupBy(*DOC_KEY).agg(spans), name)
