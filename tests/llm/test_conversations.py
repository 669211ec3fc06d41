"""Conversation repair against a search through all edits. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from carbonbook.llm import conversations
from . import brute_force as plain

SCHEMA = "conv_id long, turn long, role string, text string, cost string, kind int"  # the last two clash with result names


def made_up_turns() -> list[tuple]:
    draw = random.Random(9)
    rows = []
    for conv_id in range(300):
        for turn in range(draw.randint(1, 9)):
            if draw.random() < 0.9:
                role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
                text = draw.choice(["Yes.", "No!", "Well", "Why? ", " \n", "", None, f"Number {turn}.", f"Number {turn}"])
                rows.append((conv_id, draw.choice([turn, turn, turn, None]), role, text))
    rows += [(1000, 10_000 * k, ("user", "assistant")[k % 2], f"Line {k}.") for k in range(500)]  # over many blocks
    rows += [(1001, 1, "user", "Same.")] * 40 + [(None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    return [(*row, "x", 1) for row in rows]


@pytest.fixture(scope="module")
def expected():
    found = defaultdict(list)
    for conv_id, turn, role, text, *_ in made_up_turns():
        found[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    return {k: sorted(v, key=lambda t: (t[0] is not None, t[0] or 0, *t[1:])) for k, v in found.items()}


def test_repairs_equal_a_search_through_all_edits(spark, expected):
    turns = spark.createDataFrame(made_up_turns(), SCHEMA).repartition(4)
    repairs = conversations.conversation_repairs(turns)
    rows = {r.conv_id: r for r in repairs.collect()}
    repaired = conversations.repaired_turns(turns, repairs)
    texts = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert rows.keys() == expected.keys()
    for conv_id, given in expected.items():
        cost, audit, want = plain.cheapest_repair(given)
        assert (rows[conv_id].cost, rows[conv_id].audit, texts[conv_id]) == (cost, audit, want)
        if want:
            assert digests[conv_id] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in want).encode()).hexdigest()


def test_counts_of_faults(spark):
    turns = [(1, 3, "user", "Hi."), (1, 4, "user", "Hi."), (1, 6, "assistant", " "), (1, 9, "assistant", "So"), (1, None, "system", "Be kind.")]
    row = conversations.conversation_repairs(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == (3, 1, 1, 1, 2)
    assert (row.cost, row.audit) == (7, "KKDDK")


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    repairs = conversations.conversation_repairs(none)
    assert repairs.count() == conversations.repaired_turns(none, repairs).count() == 0
