"""Test the auction algorithm and conversation repair against brute force, using synthetic chats."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadledger.llm import auction
from leadledger.llm.conversation_repair import (
    COUNT_COLUMNS,
    conversation_report,
    repair_conversations,
)
from tests.compare import assert_rows_equal, physical_plan

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_edits(rows):
    """Return the cost, audit string and messages of the cheapest repair of (role, text, fault) rows."""
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, initials, messages = heapq.heappop(queue)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(messages)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        visited.add((position, initials[-1:]))
        edits = [("I", 5, 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in rows[position : position + 1]:
            edits.append(("D", 2, 1, []))
            if fault in (None, "truncated"):
                penalty = 5 * bool(fault)
                edits.append(("K", penalty, 1, [(role, text)]))
                edits += [
                    ("R", 1 + penalty, 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, consumed, added in edits:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            next_state = (
                cost + edit_cost,
                audit + edit,
                position + consumed,
                next_initials,
                (*messages, *added),
            )
            heapq.heappush(queue, next_state)


def reference_repair(rows):
    """Return the expected counts, audit string and messages for one conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    classified, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        fault_flags = {"blank": not last_char, "duplicate": (role, text) in seen}
        fault_flags["truncated"] = last_char not in ".!?"
        classified.append(
            (role, text, next(filter(fault_flags.get, fault_flags), None))
        )
        seen.add((role, text))
    turns = {turn for turn, _, _ in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    fault_counts = [
        [row[2] for row in classified].count(name) for name in COUNT_COLUMNS[1:4]
    ]
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    return gaps, *fault_counts, illegal_transitions, *brute_force_edits(classified)


def make_rows_from_kinds(kinds):
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
    faults = [
        ("blank" if kind == "x" else "truncated" * kind.isupper()) or None
        for kind in kinds
    ]
    return [(roles[kind.lower()], "", fault) for kind, fault in zip(kinds, faults)]


def make_malformed_conversations():
    rng, rows = random.Random(5), []
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "agent", "", None]
    texts = [
        "Same.",
        "cut sho",
        " \t\n",
        "",
        None,
        "Why? \r\n",
        "é ",
        "Long " * 9000 + "!",
    ]
    for conv_id, size in [(None, 7), *enumerate([*range(1, 12)] * 5 + [40, 41, 130])]:
        for i in range(size):
            turn = rng.choice([i, i, i, 3 * i, None])
            text = rng.choice(texts) if rng.random() < 0.4 else f"Sentence {i}."
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [2]
            )
    return (
        rows
        + [(900, None, "user", "Hello?")] * 30
        + [(901, n, "system", "") for n in range(20)]
    )


def merge_repaired_parts(repaired_df):
    merged = defaultdict(lambda: [0] * len(COUNT_COLUMNS) + ["", []])
    for part in repaired_df.orderBy("part").collect():
        values = [
            *(part[name] for name in COUNT_COLUMNS),
            part.audit,
            list(map(tuple, part.messages)),
        ]
        merged[part.conv_id] = [a + b for a, b in zip(merged[part.conv_id], values)]
    return {conv_id: tuple(values) for conv_id, values in merged.items()}


@given(st.text("uauasoxUASO", max_size=40))
@settings(deadline=None, max_examples=400)
def test_auction_finds_cheapest_path_with_lexicographic_tie_break(kinds):
    path = auction.find_cheapest_path(kinds + auction.CLOSE)
    actual = sum(arc.cost for arc in path), "".join(arc.edit for arc in path)
    assert actual == brute_force_edits(make_rows_from_kinds(kinds))[:2]


@given(st.lists(st.text("uasxUS", min_size=1, max_size=5), min_size=1, max_size=6))
@settings(deadline=None, max_examples=200)
def test_chained_segment_paths_match_full_path(segments):
    segments[-1] += auction.CLOSE
    chained = auction.chain([auction.summarize_paths(kinds) for kinds in segments])
    (steps,) = (
        steps
        for summary, steps in chained.items()
        if summary.entry == summary.exit == auction.OPENING
    )
    paths = [
        auction.find_cheapest_path(kinds, *summary[:2])
        for kinds, summary in zip(segments, steps)
    ]
    assert sum(paths, []) == auction.find_cheapest_path("".join(segments))


@pytest.mark.parametrize("part_rows", [6, 1024])
def test_repair_matches_reference_regardless_of_part_size(spark, part_rows):
    rows = make_malformed_conversations()
    by_conversation = defaultdict(list)
    for conv_id, *row in rows:
        by_conversation[conv_id].append(row)
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
        "*", "1 part", "2 cost", "3 seen"
    )
    repaired_df = repair_conversations(turns_df, part_rows).cache()
    expected = {
        conv_id: reference_repair(conv_rows)
        for conv_id, conv_rows in by_conversation.items()
    }
    assert merge_repaired_parts(repaired_df) == expected
    assert_rows_equal(
        conversation_report(repaired_df),
        [(n, *values[:6]) for n, values in expected.items()],
    )
    assert (
        max(len(part.audit.replace("I", "")) for part in repaired_df.collect())
        <= part_rows
    )
    repaired_df.unpersist()


def test_repairs_example_in_one_shuffle_and_handles_empty_input(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi?"),
        (1, 1, "user", "Hi?"),
        (1, 2, "user", "Hello."),
        (1, 6, "user", "And then"),
    ]
    repaired_df = repair_conversations(spark.createDataFrame(rows, TURNS_SCHEMA))
    assert physical_plan(repaired_df).count("Exchange") == 1
    messages = [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Hello.")]
    assert merge_repaired_parts(repaired_df) == {
        1: (3, 0, 1, 1, 3, 5, "KKDRD", messages)
    }
    assert repair_conversations(spark.createDataFrame([], TURNS_SCHEMA)).isEmpty()
