"""Repair conversations with minimum-cost edits so that user and assistant turns alternate.

A conversation is well formed if it is empty, or has an optional system turn followed by user/assistant
pairs. Spark detects the faults, so the search needs only two characters per row. Long conversations
are split into segments (the ``stretch`` column), which are searched independently for each pair of
entry and exit states. The same shortest-path search then picks the best chain of these edit paths,
giving the same result as searching the whole conversation.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from marketframe.llm.conversations import number_turns
from marketframe.llm.edit_lattice import (
    ENDED,
    START,
    EditCosts,
    Edge,
    Graph,
    Lattice,
    find_shortest_path,
)
from marketframe.llm.frames import text_or_empty, materialize_step

# Maximum number of rows per search segment. Does not affect results.
STRETCH_TURNS = 1024
FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_TURN = ["conv_id", "place"]
_STRETCH = ["conv_id", "stretch"]
_SHAPE = ["initials", "faults", "is_first", "is_last"]
_ROUTE = "entry int, audit string, exit int, cost long, sources array<int>, roles array<string>"
_REMEMBERED_SHAPES = 4096


class RepairResult(NamedTuple):
    """The repaired ``turns`` and a ``report`` with one row per conversation.

    Each turn has ``conv_id``, a new zero-based ``turn`` number, ``role``, ``text`` and the ``edit`` that
    produced it: keep, rerole or insert. The report counts the ``gaps`` in the input turn numbers, the rows
    with each of the ``FAULTS``, and the ``illegal`` role transitions between adjacent turns. It also has
    the total edit ``cost`` and an ``audit`` string with the first letter of each edit, in order.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame, conv_ids: DataFrame | None = None, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Repair the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A row is flagged with the first fault that applies: blank (no words), duplicate (same role and text
    as an earlier row) or truncated (does not end in one of ``.!?``). Blank and duplicate rows are deleted.
    Others may be kept, deleted or assigned the expected role, and turns with empty text may be inserted.
    Roles are matched by first letter. Ties in cost go to the lexicographically smallest audit string.

    Rows are ordered by ``turn``, nulls first, then by role and text. A null role or text is treated as
    empty, and texts are compared in full. Rows with a null ``conv_id`` and extra columns are ignored.
    ``conv_ids`` may list additional conversations; those without rows are reported with zeros. ``gaps``
    is null if it overflows a long. If there are no conversations, no rows are returned.
    """
    normalized = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text_or_empty()
    )
    numbered = number_turns(normalized, "role", "text")
    segments = materialize_step(_build_segments(numbered), "stretches")
    paths = materialize_step(_best_edit_paths(segments, costs), "repairs")
    report = (
        _aggregate_gaps(numbered)
        .join(_fault_counts(segments), "conv_id")
        .join(_aggregate_audits(paths), "conv_id")
    )
    if conv_ids is not None:
        empty_conversations = (
            conv_ids.select("conv_id")
            .dropna()
            .distinct()
            .join(paths, "conv_id", "left_anti")
        )
        zeros = dict.fromkeys(["gaps", *FAULTS, "illegal", "cost"], F.lit(0))
        report = report.unionByName(
            empty_conversations.withColumns({**zeros, "audit": F.lit("")})
        )
    return RepairResult(_apply_edits(numbered, paths), report)


def _build_segments(numbered: DataFrame) -> DataFrame:
    """Return each segment's role ``initials``, one-letter ``faults`` codes and first/last flags."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1)).alias(
        "last_sign"
    )
    content_hash = F.expr(
        "unhex(sha2(concat_ws(':', length(role), role, text), 256)) AS content"
    )
    initial = F.expr(
        "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    )
    rows = materialize_step(
        numbered.select(
            "conv_id", "place", "n_turns", initial, last_char, content_hash
        ),
        "marks",
    )
    first_occurrences = rows.groupBy("conv_id", "content").agg(
        F.min("place").alias("place")
    )
    fault = """CASE
        WHEN last_sign = '' THEN 'b'
        WHEN is_original IS NULL THEN 'd'
        WHEN last_sign NOT IN ('.', '!', '?') THEN 't'
        ELSE '-' END"""
    return (
        rows.join(
            first_occurrences.selectExpr(*_TURN, "true AS is_original"), _TURN, "left"
        )
        .groupBy("conv_id", F.expr(f"(place - 1) div {STRETCH_TURNS} AS stretch"))
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(place, initial, {fault} AS fault))) AS marks"
            ),
            F.expr("bool_or(place = n_turns) AS is_last"),
        )
        .selectExpr(
            *_STRETCH,
            "array_join(marks.initial, '') AS initials",
            "array_join(marks.fault, '') AS faults",
            "stretch = 0 AS is_first",
            "is_last",
        )
    )


def _best_edit_paths(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each segment's edit path in the minimum-cost repair of its conversation."""
    paths_type = ArrayType(StructType.fromDDL(_ROUTE))
    schema = StructType(list(segments.schema)).add("routes", paths_type)
    # Segments are small but CPU-intensive, so set the partition count explicitly instead of by data size.
    repartitioned = segments.repartition(
        segments.sparkSession.sparkContext.defaultParallelism, *_STRETCH
    )
    with_paths = repartitioned.mapInArrow(
        partial(_search_edit_paths, costs, to_arrow_type(paths_type)), schema
    )
    candidates = with_paths.selectExpr("*", "posexplode(routes) AS (rank, route)")
    paths = materialize_step(
        candidates.selectExpr(
            *_STRETCH, "is_first AND is_last AS is_whole", "rank", "route.*"
        ),
        "routes",
    )
    partial_paths = paths.where("NOT is_whole")
    links = partial_paths.select(*_STRETCH, "rank", "entry", "exit", "cost")
    chains = links.groupBy("conv_id").applyInArrow(_best_chain, links.schema)
    return paths.where("is_whole").unionByName(
        partial_paths.join(chains, [*_STRETCH, "rank"], "left_semi")
    )


def _search_edit_paths(
    costs: EditCosts, kind: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Cache the search, since most conversations are short and share a few role and fault patterns.
    @lru_cache(_REMEMBERED_SHAPES)
    def find_paths(*pattern) -> pa.Array:
        return pa.array([Lattice(*pattern, costs).routes()], kind)

    for batch in batches:
        for offset in range(0, batch.num_rows, STRETCH_TURNS):
            rows = batch.slice(offset, STRETCH_TURNS)
            paths = map(find_paths, *(rows[name].to_pylist() for name in _SHAPE))
            yield rows.append_column("routes", pa.concat_arrays(list(paths)))


def _best_chain(links: pa.Table) -> pa.Table:
    """Select the minimum-cost chain of segment paths for one conversation.

    For a given segment and entry state, no audit string is a prefix of another, so comparing ranks is
    equivalent to comparing the concatenated audit strings.
    """
    edges = [
        Edge(rank, cost, (segment, entry_state), (segment + 1, exit_state))
        for _, segment, rank, entry_state, exit_state, cost in zip(
            *links.to_pydict().values(), strict=True
        )
    ]
    goal = next(edge.head for edge in edges if edge.head[1] == ENDED)
    chain = set(find_shortest_path(Graph(edges), (0, START), goal))
    return links.filter([edge in chain for edge in edges])


def _apply_edits(numbered: DataFrame, paths: DataFrame) -> DataFrame:
    cumulative_turns = F.sum(F.size("roles")).over(
        Window.partitionBy("conv_id").orderBy("stretch")
    )
    output_turns = (
        paths.withColumn("first_turn", cumulative_turns - F.size("roles"))
        .repartition(*_STRETCH)
        .selectExpr("*", "posexplode(arrays_zip(sources, roles)) AS (offset, step)")
        .selectExpr(
            "conv_id",
            "first_turn + offset AS turn",
            f"stretch * {STRETCH_TURNS} + step.sources + 1 AS place",
            "step.roles AS new_role",
        )
    )
    inserted = output_turns.where("place IS NULL").selectExpr(
        "conv_id", "turn", "new_role", "''", "'insert'"
    )
    edit = "if(new_role IS NULL, 'keep', 'rerole') AS edit"
    return (
        numbered.drop("turn")
        .join(output_turns, _TURN)
        .selectExpr("conv_id", "turn", "coalesce(new_role, role) AS role", "text", edit)
        .union(inserted)
    )


def _aggregate_gaps(numbered: DataFrame) -> DataFrame:
    span = "CAST(max(turn) AS DECIMAL(20, 0)) - min(turn) + 1"
    gaps = f"try_cast(coalesce({span} - count(DISTINCT turn), 0) AS BIGINT) AS gaps"
    return numbered.groupBy("conv_id").agg(F.expr(gaps))


def _fault_counts(segments: DataFrame) -> DataFrame:
    previous_initial = (
        "lag(right(initials, 1), 1, '') OVER (PARTITION BY conv_id ORDER BY stretch)"
    )
    counts = {fault: f"regexp_count(faults, '{fault[0]}')" for fault in FAULTS}
    counts["illegal"] = "length(roles) - 1 - regexp_count(roles, '[sa](?=u)|u(?=a)')"
    return (
        segments.withColumn("roles", F.expr(f"{previous_initial} || initials"))
        .groupBy("conv_id")
        .agg(*(F.sum(F.expr(count)).alias(name) for name, count in counts.items()))
    )


def _aggregate_audits(paths: DataFrame) -> DataFrame:
    audit = "array_join(sort_array(collect_list(struct(stretch, audit))).audit, '') AS audit"
    return paths.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.expr(audit))
