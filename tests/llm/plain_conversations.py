"""Pure-Python reference implementations of the conversation operators, and synthetic test data."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product

from pyspark.sql import DataFrame, SparkSession

from tests.llm.support import EDGE_CASE_TEXTS, generate_text, split_words, table

WELL_FORMED = re.compile("(s?(ua)+)?")


def make_turns_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    columns = ("conv_id", "turn", "role", "text")
    return table(
        spark, "conversations", [dict(zip(columns, row, strict=True)) for row in rows]
    )


def generate_conversations(
    seed: int, n_conversations: int, max_turns: int, texts: list[str]
) -> list[tuple]:
    """Generate conversations with mostly alternating roles, in shuffled row order."""
    rng = random.Random(seed)
    roles = ("user", "assistant", "system")
    rows = [
        (conv_id, turn, rng.choice([*roles, *[roles[turn % 2]] * 5]), rng.choice(texts))
        for conv_id in range(n_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]
    return rng.sample(rows, len(rows))


def make_edge_case_turns() -> list[tuple]:
    """Build turns with nulls in every column, duplicate rows, boundary values and a very long text."""
    long_text = generate_text(1, 300_000)
    return [
        *((-5, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
        *[(-4, 0, "user", "Again.")] * 3,
        (-3, None, None, None),
        (-3, -7, "assistant", "Late? \n"),
        (-2, 3, "", ""),
        (-1, None, "tool", "No number."),
        (None, 0, "user", "Nobody's."),
        (-(2**63), 0, "use", "r:x."),
        (-(2**63) + 1, 0, "use:r", "x."),
        (2**63 - 2, 2**63 - 1, "user", long_text + "."),
        (2**63 - 1, 0, "user", long_text + "!"),
    ]


def in_order(rows: list[tuple]) -> dict[int, list[tuple]]:
    """Group rows by conversation id into sorted lists of ``(turn, role, text)``."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return dict(conversations)


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the node's minimum conversation id, its depth, its parent's minimum id, the counts of
    conversations, children, leaves and words saved by prefix sharing, and the ids that end at the node.
    """
    ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[tuple(row[1:] for row in turns[:depth])].append(conv_id)
    child_counts, leaf_counts, words_saved = (
        dict.fromkeys(ids_by_node, 0) for _ in range(3)
    )
    for node in filter(None, ids_by_node):
        child_counts[node[:-1]] += 1
    for node, ids in ids_by_node.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not child_counts[node]
            words_saved[node[:depth]] += (
                (len(ids) - 1) * len(split_words(node[-1][1])) if node else 0
            )
    return sorted(
        (
            *(ids[0], len(node), ids_by_node[node[:-1]][0] if node else None, len(ids)),
            *(child_counts[node], leaf_counts[node], words_saved[node]),
            [conv_id for conv_id in ids if len(conversations[conv_id]) == len(node)],
        )
        for node, ids in ids_by_node.items()
    )


def reference_faults(turns: list[tuple]) -> str:
    faults = ""
    for index, (_, role, text) in enumerate(turns):
        if not split_words(text):
            faults += "b"
        elif (role, text) in [row[1:] for row in turns[:index]]:
            faults += "d"
        else:
            faults += "-" if split_words(text)[-1][-1] in ".!?" else "t"
    return faults


def brute_force_repair(role_initials: str, faults: str) -> tuple[int, str]:
    """Return the minimum repair cost and its edit script, found by exhaustive search.

    Two consecutive insertions can only be optimal at the end, so they are only tried there.
    """
    insertions = [(0, "", ""), (3, "I", "u"), (3, "I", "a")]
    edit_options = []
    for initial, fault in zip(role_initials, faults, strict=True):
        penalty = 3 * (fault == "t")
        keep_edits = (
            []
            if fault in "bd"
            else [
                (penalty, "K", initial),
                (3 + penalty, "R", "u"),
                (3 + penalty, "R", "a"),
            ]
        )
        edit_options += [insertions, [(4, "D", ""), *keep_edits]]
    candidates = (
        tuple(zip(*edits, strict=True))
        for edits in product(*edit_options, [*insertions, (6, "II", "ua")])
    )
    return min(
        (sum(costs), "".join(script))
        for costs, script, roles in candidates
        if WELL_FORMED.fullmatch("".join(roles))
    )


def reference_repair(turns: list[tuple]) -> tuple[tuple, list[tuple]]:
    """Return a conversation's repair report and repaired turns.

    Uses dynamic programming, keeping the cheapest edit script for each possible last output role.
    """
    faults, best = reference_faults(turns), {"": (0, "", [])}

    def apply_edits(edits: list[tuple]) -> dict:
        candidates = defaultdict(list)
        for (last_role, (cost, script, repaired)), (edit_cost, op, row) in product(
            best.items(), edits
        ):
            if row is None:
                candidates[last_role].append((cost + edit_cost, script + op, repaired))
            elif row[0] and last_role + row[0][0] in ("s", "u", "su", "ua", "au"):
                candidates[row[0][0]].append(
                    (cost + edit_cost, script + op, [*repaired, row])
                )
        return {last_role: min(options) for last_role, options in candidates.items()}

    for row, fault in [*zip(turns, faults, strict=True), (None, None)]:
        for _ in range(2):
            best = apply_edits(
                [(0, "", None), (3, "I", ("user", "")), (3, "I", ("assistant", ""))]
            )
        if row:
            penalty = 3 * (fault == "t")
            role_changes = [
                (3 + penalty, "R", (new_role, row[2]))
                for new_role in ("user", "assistant")
            ]
            keep_edits = [(penalty, "K", row[1:]), *role_changes]
            best = apply_edits(
                [(4, "D", None), *(keep_edits if fault not in "bd" else [])]
            )
    cost, script, repaired = min(
        candidate for last_role, candidate in best.items() if last_role in ("", "a")
    )
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    n_missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_bad_transitions = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in pairwise(turns)
    )
    return (
        n_missing_turns,
        *map(faults.count, "bdt"),
        n_bad_transitions,
        cost,
        script,
    ), repaired
