"""Test conversation repair against brute-force and dynamic programming references. All turns are synthetic."""

from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from marketframe.llm import conversations, structure_repair
from marketframe.llm.edit_lattice import (
    EditCosts,
    Edge,
    Graph,
    Lattice,
    find_shortest_path,
)
from marketframe.llm.structure_repair import FAULTS, repair_conversations
from tests.llm.plain_conversations import (
    generate_conversations,
    brute_force_repair,
    in_order,
    make_edge_case_turns,
    reference_faults,
    reference_repair,
    make_turns_df,
)
from tests.llm.support import with_clashing_columns
from tests.support import values

REPORT_COLUMNS = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit"]
TEXTS = ["", " \n", "cut off", "and then", *(f"Sentence {n}." for n in range(40))]


def assert_repair_matches_reference(repair, rows):
    expected = {
        conv_id: reference_repair(turns)
        for conv_id, turns in sorted(in_order(rows).items())
    }
    assert values(repair.report, *REPORT_COLUMNS) == [
        (conv_id, *report) for conv_id, (report, _) in expected.items()
    ]
    assert values(repair.turns, "conv_id", "turn", "role", "text") == [
        (conv_id, turn, *row)
        for conv_id, (_, repaired_turns) in expected.items()
        for turn, row in enumerate(repaired_turns)
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 2, 3])
def test_search_finds_lexicographically_smallest_min_cost_edit_script(n_rows):
    for rows in product(
        ["s-", "u-", "a-", "?-", "st", "ut", "at", "ub"], repeat=n_rows
    ):
        role_codes = "".join(rows)[::2]
        faults = "".join(rows)[1::2]
        (path,) = Lattice(role_codes, faults).routes()
        assert (path.cost, path.audit) == brute_force_repair(role_codes, faults)


@example_settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none(), st.sampled_from("suat"), st.sampled_from(TEXTS)),
        max_size=40,
    )
)
def test_search_matches_dynamic_programming_on_longer_conversations(turns):
    (path,) = Lattice(
        "".join(role for _, role, _ in turns), reference_faults(turns)
    ).routes()
    assert (path.cost, path.audit) == reference_repair(turns)[0][-2:]


def test_equal_cost_path_found_later_can_win_tie_break():
    multi_hop_path = [
        Edge("a", 1, 0, 1),
        Edge("a", 0, 1, 2),
        Edge("a", 0, 2, 3),
        Edge("a", 1, 3, 4),
    ]
    assert (
        find_shortest_path(Graph([Edge("b", 2, 0, 4), *multi_hop_path]), 0, 4)
        == multi_hop_path
    )
    assert find_shortest_path(Graph(multi_hop_path), 4, 0) is None


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "assistant", "Hi."),
        (1, 1, "user", " "),
        (1, 4, "user", "Why"),
        (1, 5, "user", "Well?"),
    ]
    repair = repair_conversations(
        make_turns_df(spark, rows), spark.range(2).toDF("conv_id")
    )
    assert values(repair.report, *REPORT_COLUMNS) == [
        (0, 0, 0, 0, 0, 0, 0, ""),
        (1, 2, 1, 0, 1, 2, 13, "IKDKR"),
    ]
    assert values(repair.turns, "turn", "role", "text", "edit") == [
        (0, "user", "", "insert"),
        (1, "assistant", "Hi.", "keep"),
        (2, "user", "Why", "keep"),
        (3, "assistant", "Well?", "rerole"),
    ]


def test_custom_edit_costs_change_repair():
    assert Lattice("u", "-").routes()[0].audit == "KI"
    assert Lattice("u", "-", costs=EditCosts(delete=1)).routes()[0].audit == "D"
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("stretch_turns", [1, 4, 1024])
def test_repair_is_independent_of_segment_size(
    spark, as_on_a_large_cluster, monkeypatch, stretch_turns
):
    monkeypatch.setattr(structure_repair, "STRETCH_TURNS", stretch_turns)
    monkeypatch.setattr(conversations, "MAX_WINDOW_TURNS", 20)
    rows = generate_conversations(stretch_turns, 150, 30, TEXTS)[200:]
    assert_repair_matches_reference(
        repair_conversations(make_turns_df(spark, rows)), rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_turns(),
        (1, 0, "user", "B."),
        (1, 0, "assistant", "C."),
        (1, 0, "user", "A."),
    ]
    turns = with_clashing_columns(make_turns_df(spark, rows))
    assert_repair_matches_reference(repair_conversations(turns, turns), rows)


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    assert values(
        repair_conversations(make_turns_df(spark, rows)).report, "gaps", "audit"
    ) == [(None, "KK")]


def test_handles_empty_input(spark):
    assert_repair_matches_reference(repair_conversations(make_turns_df(spark, [])), [])
