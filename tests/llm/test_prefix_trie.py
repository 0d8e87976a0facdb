"""Test the prefix trie against a brute-force enumeration of prefixes. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from barsift.llm import jobs, prefix_trie
from barsift.llm.prefix_trie import build_trie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    collect_sorted_rows,
    sha256,
    turns,
    with_conflicting_columns,
)


def reference_prefix_audit(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    for conv_id, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            ids_by_prefix[tuple(messages[:depth])].append(conv_id)
    parents = [path[:-1] for path in ids_by_prefix if path]
    nodes = []
    for path, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(path)] == path]
        saved_tokens = sum(
            (len(ids_by_prefix[other]) - 1) * len(other[-1][1])
            for other in subtree
            if other
        )
        ended_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        )
        n_leaves = len(set(subtree) - set(parents))
        parent_conv_id = ids_by_prefix[path[:-1]][0] if path else None
        nodes.append(
            (
                ids[0],
                len(path),
                parent_conv_id,
                len(ids),
                parents.count(path),
                n_leaves,
                saved_tokens,
                sha256(ended_ids),
            )
        )
    return sort_rows(nodes)


def run_prefix_audit(
    spark, conversations: dict[int, list[tuple[str, str]]]
) -> list[tuple]:
    rows = [
        (conv_id, 2 * turn_no, *turn)
        for conv_id, messages in conversations.items()
        for turn_no, turn in enumerate(messages)
    ]
    ids_df = turns(spark, [(conv_id,) for conv_id in conversations])
    return collect_sorted_rows(jobs.audit_shared_prefixes(turns(spark, rows), ids_df))


def test_builds_trie_for_example_conversations(spark):
    rows = [
        (7, 0, "user", "hi"),
        (7, 1, "assistant", "yes"),
        (3, 0, "user", "hi"),
        (5, 0, "user", "hi"),
    ]
    rows += [(5, 1, "assistant", "yes"), (5, 2, "user", "ok"), (9, 0, "system", "hi")]
    trie = build_trie(turns(spark, rows))
    columns = "conv_id depth parent_conv_id n_tokens n_convs n_ended n_children n_leaves saved_tokens".split()
    assert collect_sorted_rows(trie.nodes, *columns) == [
        (3, 0, None, 0, 4, 0, 2, 2, 7),
        (3, 1, 3, 2, 3, 1, 1, 1, 7),
        (5, 2, 3, 3, 2, 1, 1, 1, 3),
        (5, 3, 5, 2, 1, 1, 0, 1, 0),
        (9, 1, 3, 2, 1, 1, 0, 1, 0),
    ]
    assert collect_sorted_rows(trie.endings) == [
        (3, 1, [3]),
        (5, 2, [7]),
        (5, 3, [5]),
        (9, 1, [9]),
    ]
    unit_weight_nodes_df = build_trie(turns(spark, rows), n_tokens=lit(1)).nodes
    assert collect_sorted_rows(
        unit_weight_nodes_df.filter("depth = 0"), "saved_tokens"
    ) == [(3,)]


@pytest.mark.parametrize("slice_rows", [10_000, 9])
def test_nodes_match_reference_regardless_of_slice_size(
    spark, setting, monkeypatch, slice_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", slice_rows)
    monkeypatch.setattr(prefix_trie, "SLICE_BYTES", 150 * slice_rows)
    rng = random.Random(1)
    messages = [("user", "a"), ("user", "😀b"), ("assistant", "a"), ("usera", "")]
    conversations = {
        conv_id: rng.choices(messages, [6, 2, 1, 1], k=rng.randrange(9))
        for conv_id in range(-9, 300)
    }
    conversations |= {conv_id: messages[:3] for conv_id in range(900, 1050)}
    assert run_prefix_audit(spark, conversations) == reference_prefix_audit(
        conversations
    )


def test_scales_to_long_conversations_without_per_turn_iteration(spark):
    turns_df = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        "if(id = 40001, 'other', 'same') AS text",
    )
    nodes_df = build_trie(turns_df).nodes
    assert nodes_df.count() == 1 + 20_000 + 2 * 10_000
    assert collect_sorted_rows(
        nodes_df.filter("depth = 0 OR n_children = 2"),
        "depth",
        "n_leaves",
        "saved_tokens",
    ) == [
        (0, 2, 80_000),
        (20_000, 2, 4),
    ]


def test_handles_nulls_duplicates_edge_case_texts_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 400_000]
    rows = [(conv_id, 5, None, text) for conv_id, text in enumerate(texts)] + [
        (0, None, "user", None),
        (1, None, "user", ""),
    ]
    rows += [(2, 5, None, texts[2]), (None, 0, "user", "nobody's")]
    conversations = {conv_id: [("", text or "")] for conv_id, text in enumerate(texts)}
    conversations |= {
        0: [("user", ""), ("", "")],
        1: [("user", ""), ("", "")],
        2: 2 * conversations[2],
    }
    df = with_conflicting_columns(
        turns(spark, rows), "path", "depth", "step", "members"
    )
    assert collect_sorted_rows(
        jobs.audit_shared_prefixes(df)
    ) == reference_prefix_audit(conversations)


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert collect_sorted_rows(
        build_trie(turns(spark, rows, 1)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize("conversations", [{}, {4: [], 2: []}])
def test_no_turns_yields_at_most_a_root_node(spark, conversations):
    assert run_prefix_audit(spark, conversations) == reference_prefix_audit(
        conversations
    )
