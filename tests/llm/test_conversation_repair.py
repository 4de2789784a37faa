"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
import tracemalloc
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, size

from boxwright.llm.conversation_repair import repair_conversations
from boxwright.llm.documents import SCHEMAS
from boxwright.llm.edit_path import END, EditCosts, EditPlanner
from boxwright.llm.jobs import mend_conversations
from tests.llm import plain_repair
from tests.llm.support import CONFLICTING_COLUMNS, write_corpus
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    new_session_with_limits,
    collect_tuples,
)

ROLES = ["user"] * 4 + ["assistant"] * 4 + ["system", "agent", "tool", "User", "", None]
TEXTS = ["Hi.", "Why?", "Go!\n\v", "so then", "Fine.\xa0", "é.", "v", "", " \t\f", None]
TEXTS += [f"No. {n}." for n in range(20)]


@pytest.fixture(scope="module")
def chats():
    rng = random.Random(0)
    conversations = {
        conv_id: [
            (rng.choice([None, -3, *range(12)]), rng.choice(ROLES), rng.choice(TEXTS))
            for _ in range(rng.randint(1, 11))
        ]
        for conv_id in [None, *range(120)]
    }
    long_text = "word " * 50_000
    conversations[120] = [
        (0, "user", long_text + "a."),
        (1, "user", long_text + "b."),
        (2, "user", long_text + "a."),
    ]
    return conversations | {
        121: [(None, None, None)] * 3,
        122: [(4, "user", "Again.")] * 9,
    }


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return make_df(spark, SCHEMAS["conversations"], rows).repartition(3)


def test_planner_picks_first_min_cost_repair_for_all_short_conversations():
    planner = EditPlanner()
    defect_by_code = {"x": "blank", "U": "truncated", "A": "truncated"}
    for codes in (codes for n in range(5) for codes in product("suaoxUA", repeat=n)):
        edits = list(planner.cheapest_edits("".join(codes) + END))
        cost, audit, _ = plain_repair.find_min_cost_repair(
            [(code.lower(), "", defect_by_code.get(code)) for code in codes]
        )
        assert (
            sum(edit.cost for edit in edits),
            "".join(edit.letter for edit in edits),
        ) == (cost, audit)


def test_planner_memory_scales_with_sqrt_of_length():
    codes = "".join(random.Random(0).choices("suaoxUA", k=40_000)) + END
    planner = EditPlanner()
    tracemalloc.start()
    cost = sum(edit.cost for edit in planner.cheapest_edits(codes))
    edit_iter = planner.cheapest_edits(codes)
    next(edit_iter)
    snapshot = tracemalloc.take_snapshot().filter_traces(
        [tracemalloc.Filter(True, "*/edit_path.py")]
    )
    tracemalloc.stop()
    assert cost == planner.costs_before(codes)[0]
    assert 0 < sum(trace.size for trace in snapshot.traces) < 2 * 200 * 300


@pytest.mark.parametrize(
    "piece_bytes", [2**22, 400, 1], ids=["whole", "in pieces", "row by row"]
)
def test_repairs_match_reference_implementation(spark, chats, piece_bytes):
    session = (
        spark if piece_bytes > 1 else new_session_with_limits(spark, window_rows=6)
    )
    repairs = repair_conversations(
        make_conversations_df(session, chats), piece_bytes=piece_bytes
    )
    expected = [
        {"conv_id": conv_id, **plain_repair.report(turns)}
        for conv_id, turns in chats.items()
    ]
    assert_same_rows(repairs.report(), expected)
    assert_same_rows(
        repairs.turns().drop("edit"),
        [
            row | dict(turn=n, role=role, text=text)
            for row in expected
            for n, (role, text) in enumerate(row["lines"])
        ],
    )
    assert_same_rows(
        repairs.edit_log().select("conv_id", "step", "edit"),
        [
            row | {"step": n, "edit": edit}
            for row in expected
            for n, edit in enumerate(row["audit"])
        ],
    )


def test_oversized_conversation_is_repaired_in_chunks(spark):
    turns_df = (
        new_session_with_limits(spark, window_rows=2000)
        .range(20_000)
        .selectExpr(
            "7L AS conv_id",
            "id AS turn",
            "IF(hash(id) > 0, 'user', 'assistant') AS role",
            "concat(id % 9000, '.') AS text",
        )
    )
    chunked, unchunked = (
        repair_conversations(turns_df, piece_bytes=limit) for limit in (100_000, 2**30)
    )
    assert (
        chunked.whole.isEmpty()
        and chunked.divided.agg(F.max(size("edits"))).first()[0] < 1500
    )
    assert collect_tuples(chunked.report()) == collect_tuples(unchunked.report())


def test_repairs_example_conversation_and_preserves_conflicting_columns(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hi."),
        (1, "user", "Hi."),
        (3, "user", "Hey"),
        (4, "user", "Oh?"),
    ]
    conflicting_columns = [
        *CONFLICTING_COLUMNS,
        "conversation",
        "piece",
        "position",
        "fault",
        "given",
    ]
    turns_df = make_conversations_df(spark, {1: rows}).withColumns(
        dict.fromkeys(conflicting_columns, expr("map('from', turn)"))
    )
    repairs = repair_conversations(turns_df)
    assert collect_tuples(repairs.report().drop("repaired_sha256")) == [
        (1, 1, 0, 1, 1, 3, 8, "KKDDR")
    ]
    repaired = sorted(
        collect_rows(repair_conversations(turns_df, EditCosts(delete=9)).turns()),
        key=lambda row: row["turn"],
    )
    assert [(row["role"], row["text"], row["edit"]) for row in repaired] == [
        ("system", "Be brief.", "K"),
        ("user", "Hi.", "K"),
        ("assistant", "", "I"),
        ("user", "Hey", "K"),
        ("assistant", "Oh?", "R"),
    ]
    for name in conflicting_columns:
        assert [row[name] for row in repaired] == [
            [("from", 0)],
            [("from", 1)],
            None,
            [("from", 3)],
            [("from", 4)],
        ]


def test_job_produces_valid_role_sequences_on_sample_corpus(spark, small):
    role_sequences = {}
    for conv_id, _, role in collect_tuples(
        mend_conversations(spark, small), "conv_id", "turn", "role"
    ):
        role_sequences[conv_id] = role_sequences.get(conv_id, "") + role[0]
    assert len(role_sequences) > 50 and all(
        re.fullmatch("s?(ua)+", roles) for roles in role_sequences.values()
    )


def test_handles_empty_input_and_rejects_invalid_costs(spark, tmp_path):
    assert mend_conversations(spark, write_corpus(tmp_path)).isEmpty()
    assert repair_conversations(make_conversations_df(spark, {})).report().isEmpty()
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)
