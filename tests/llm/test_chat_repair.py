"""Test conversation repair against a brute-force search of edit scripts, using synthetic, deliberately corrupted turns."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from barsift.llm import chat_repair, jobs
from barsift.llm.chat_repair import EditCosts, repair_conversations
from barsift.llm.grammar import Grammar
from barsift.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted_rows,
    sha256,
    turns,
    with_conflicting_columns,
)


def detect_turn_fault(
    turn: tuple[str, str], previous_turns: list[tuple[str, str]]
) -> str | None:
    stripped = turn[1].strip(" \t\n\v\f\r")
    if not stripped:
        return "blank"
    return (
        "duplicate"
        if turn in previous_turns
        else None if stripped[-1] in ".!?" else "truncated"
    )


def find_min_cost_edit_script(
    messages: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Search edit scripts by cost, then alphabetically, and return the first that yields a valid role sequence."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, result = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in result)
        if (
            not re.fullmatch("s?(ua)*u?", initials)
            or (position, initials[-1:]) in visited
        ):
            continue
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, result
        visited.add((position, initials[-1:]))
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            edits.append((3, "D", 1, []))
            if faults[position] in (None, "truncated"):
                penalty = faults[position] == "truncated"
                edits.append((penalty, "K", 1, [messages[position]]))
                edits += [
                    (2 + penalty, "R", 1, [(role, messages[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, n_consumed, added in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + opcode,
                    position + n_consumed,
                    (*result, *added),
                ),
            )


def brute_force_repair(rows: list[tuple], ids: tuple = ()) -> list[tuple]:
    conversations = defaultdict(list, {conv_id: [] for conv_id in ids})
    for conv_id, *turn in sort_rows(
        (conv_id, turn_no, role or "", text or "")
        for conv_id, turn_no, role, text in rows
    ):
        conversations[conv_id].append(turn)
    results = []
    for conv_id, conv_turns in conversations.items():
        messages, turn_numbers = [(role, text) for _, role, text in conv_turns], {
            turn_no for turn_no, _, _ in conv_turns
        } - {None}
        faults = [
            detect_turn_fault(turn, messages[:position])
            for position, turn in enumerate(messages)
        ]
        n_illegal_transitions = sum(
            first[:1] + second[:1] not in ("su", "ua", "au")
            for (first, _), (second, _) in pairwise(messages)
        )
        n_gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        cost, audit, repaired = find_min_cost_edit_script(messages, faults)
        digest = sha256("\n".join(f"{role}:{text}" for role, text in repaired))
        results.append(
            (
                conv_id,
                n_gaps,
                *map(faults.count, chat_repair.FAULTS),
                n_illegal_transitions,
                cost,
                audit,
                digest,
            )
        )
    return sort_rows(results)


def make_random_turns(
    conv_id: int | None, n_turns: int, rng: random.Random
) -> list[tuple]:
    roles = ("user", "assistant", "system", "tool")
    rows = []
    for turn_no in range(n_turns):
        role = roles[turn_no % 2] if rng.random() < 0.6 else rng.choice(roles)
        text = rng.choices(
            [
                f"Turn {turn_no}.",
                f"Turn {turn_no}? \n",
                f"Turn {turn_no}",
                " \t",
                "Again!",
            ],
            [6, 1, 2, 1, 2],
        )[0]
        rows.append((conv_id, turn_no + rng.choice([0, 0, 0, 1, 3]), role, text))
    return rows


def test_repairs_example_conversation(spark):
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", "Why"),
        ("user", "Why"),
        ("user", "Because."),
    ]
    df = turns(
        spark, [(1, 2 * turn_no, *turn) for turn_no, turn in enumerate(messages)]
    )
    (repair,) = repair_conversations(df).collect()
    assert list(map(tuple, repair.turns)) == [
        messages[0],
        ("user", ""),
        *messages[1:3],
        ("assistant", "Because."),
    ]
    assert (repair.audit, *(repair[name] for name in chat_repair.COUNT_COLUMNS)) == (
        "KIKKDR",
        4,
        0,
        1,
        1,
        3,
        8,
    )
    # KIKKDIKI also costs 10, but ties are broken alphabetically.
    assert repair_conversations(df, EditCosts(rerole=9)).select(
        "audit", "cost"
    ).first() == ("KIKDDKI", 10)


def test_all_short_conversations_match_brute_force(spark):
    turn_templates = list(
        product(("system", "user", "assistant", "tool"), ("{}.", "{}"))
    ) + [("user", "")]
    conversations = [
        conv_turns
        for n in range(1, 5)
        for conv_turns in product(turn_templates, repeat=n)
    ]
    rows = [
        (conv_id, turn_no, role, text.format(turn_no))
        for conv_id, conv_turns in enumerate(conversations)
        for turn_no, (role, text) in enumerate(conv_turns)
    ]
    assert collect_sorted_rows(
        jobs.audit_repairs(turns(spark, rows))
    ) == brute_force_repair(rows)


@pytest.mark.parametrize("part_turns", [1024, 7])
def test_long_conversation_repair_is_independent_of_chunk_size(
    spark, setting, monkeypatch, part_turns
):
    if part_turns < 1024:
        setting(BLOCK_ROWS_SETTING, 40)
        setting(BROADCAST_BYTES_SETTING, 0)
    monkeypatch.setitem(repair_conversations.__kwdefaults__, "part_turns", part_turns)
    rng = random.Random(2)
    sizes = {None: 300, -1: 200} | {conv_id: conv_id for conv_id in range(1, 30)}
    rows = [
        row
        for conv_id, n in sizes.items()
        for row in make_random_turns(conv_id, n, rng)
    ]
    rows += [(99, turn_no, "user", " ") for turn_no in range(20)]
    assert collect_sorted_rows(
        jobs.audit_repairs(turns(spark, rows))
    ) == brute_force_repair(rows)


def test_handles_nulls_ties_duplicates_edge_case_texts_and_conflicting_columns(spark):
    rows = [
        (conv_id, None, None, text)
        for conv_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000 + "."])
    ]
    rows += [
        (3, None, "user", "b."),
        (3, 4, "", "c."),
        (3, 4, "", "c."),
        (3, 9, "agent", "d. "),
    ]
    df = with_conflicting_columns(
        turns(spark, rows), "key", "place", "rows", "part", "cost", "block"
    )
    assert collect_sorted_rows(
        jobs.audit_repairs(df, turns(spark, [(3,), (77,)]))
    ) == brute_force_repair(rows, (77,))


def test_empty_input_returns_no_repairs(spark):
    assert jobs.audit_repairs(turns(spark, [])).count() == 0


def test_conversations_share_grammar_rules_for_repeated_sequences():
    _, terminals = chat_repair._build_terminals(EditCosts())
    lengths = np.full(100, 512)
    symbols = np.tile([13, 14], lengths.sum() // 2)
    grammar = Grammar(terminals)
    roots = grammar.compress(symbols, lengths)
    assert grammar.n_rules == 9
    assert (
        grammar.unfold(roots, np.zeros(100, int), np.full(100, 3))[0].tolist()
        == symbols.tolist()
    )
