"""Test conversation repair against a brute-force reference search. All turns are synthetic."""

import tracemalloc
from itertools import product
from random import Random

import pytest

from growthmill.llm import conversations
from growthmill.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from growthmill.llm.edit_paths import END, EditCosts, Repairer
from growthmill.llm.tables import read_table
from growthmill.runtime import materialize
from tests.llm.chats import (
    VALID_ROLE_SEQUENCE,
    find_min_cost_repair,
    expected_repair,
    group_and_sort_turns,
    edge_case_turns,
    random_turns,
    create_turns_df,
)
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def assert_repaired(repairs, rows):
    expected = [
        expected_repair(*conversation)
        for conversation in group_and_sort_turns(rows).items()
    ]
    assert_same_rows(repair_report(repairs).collect(), expected)


def make_turns(kinds):
    def make_text(position, kind):
        return "" if kind == "x" else f"{position}{'' if kind.isupper() else '.'}"

    return [
        (position, kind.lower(), make_text(position, kind))
        for position, kind in enumerate(kinds)
    ]


def test_edit_script_matches_brute_force():
    repairer, rng = Repairer(EditCosts()), Random(0)
    short_cases = [
        kinds for length in range(5) for kinds in product("suaoUAx", repeat=length)
    ]
    long_cases = [
        rng.choices("suuuaaaoSUAOx", k=rng.randint(5, 80)) for _ in range(200)
    ]
    for kinds in map("".join, short_cases + long_cases):
        cost, edits = repairer.script(kinds + END)
        audit = "".join(edit.edit for edit in edits)
        assert (cost, audit) == find_min_cost_repair(make_turns(kinds))[:2], kinds


def test_peak_memory_is_linear_in_turn_count():
    kinds = "".join(Random(0).choices("uaUx", k=3000)) + END
    repairer = Repairer(EditCosts())
    tracemalloc.start()
    repairer.script(kinds)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 300 * len(kinds)


def test_custom_edit_costs_change_repair():
    def get_audit(costs):
        return "".join(edit.edit for edit in Repairer(costs).script(f"uau{END}")[1])

    assert (get_audit(EditCosts()), get_audit(EditCosts(insert=1))) == ("KKD", "KKKI")
    with pytest.raises(ValueError, match="insertion"):
        Repairer(EditCosts(insert=0))


def test_repairs_sample_conversations_with_one_shuffle(spark, data_dir):
    turns = read_table(spark, data_dir, "conversations")
    repairs = repair_conversations(turns)
    plan = get_physical_plan(repair_report(repairs))
    assert plan.count("Exchange") == plan.count("ArrowEvalPython") == 1
    assert_repaired(
        repairs, collect_sorted_rows(turns, "conv_id", "turn", "role", "text")
    )


@pytest.mark.parametrize("segment_turns", [3, 1000])
def test_repairs_edge_case_rows_across_segment_sizes(spark, segment_turns):
    turns = add_conflicting_columns(
        create_turns_df(spark, edge_case_turns()), "turns", "segment", "size", "audit"
    )
    repairs = materialize(repair_conversations(turns, segment_turns=segment_turns))
    assert_repaired(repairs, edge_case_turns())
    expected = [
        (conv_id, position, *turn)
        for conv_id, input_turns in group_and_sort_turns(edge_case_turns()).items()
        for position, turn in enumerate(find_min_cost_repair(input_turns)[2])
    ]
    repaired = collect_sorted_rows(
        repaired_turns(repairs), "conv_id", "turn", "role", "text"
    )
    assert_same_rows(repaired, expected)
    for result in group_and_sort_turns(repaired).values():
        assert VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for _, role, _ in result))


def test_splits_skewed_conversation_into_bounded_segments(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 1000)
    rows = [*random_turns(3, 1, 1500), *[(2, 0, "user", "Copy.")] * 1500]
    repairs = materialize(
        repair_conversations(create_turns_df(spark, rows), segment_turns=100)
    )
    assert (
        max(
            len(audit.replace("I", ""))
            for (audit,) in collect_sorted_rows(repairs, "audit")
        )
        <= 100
    )
    assert_repaired(repairs, rows)


def test_handles_empty_input_and_gap_count_overflow(spark):
    assert (
        repair_report(repair_conversations(create_turns_df(spark, []))).collect() == []
    )
    rows = [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")]
    repairs = repair_conversations(create_turns_df(spark, rows))
    assert collect_sorted_rows(repairs, "gaps", "audit") == [(None, "KK")]
