"""Tests for SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from barsift.llm import jobs
from barsift.llm.components import connected_components
from barsift.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from barsift.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_BYTES_SETTING
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sort_rows,
    make_prose,
    collect_sorted_rows,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    group_ids = {
        simhash: doc_id
        for doc_id, simhash in sorted(
            (row for row in fingerprints if row[0] is not None), reverse=True
        )
    }
    similar_pairs = [
        pair
        for pair in combinations(group_ids, 2)
        if (pair[0] ^ pair[1]).bit_count() <= 4
    ]
    while unmerged_pairs := [
        (a, b) for a, b in similar_pairs if group_ids[a] != group_ids[b]
    ]:
        for a, b in unmerged_pairs:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    return sort_rows(
        (doc_id, simhash, None if doc_id is None else group_ids[simhash])
        for doc_id, simhash in fingerprints
    )


def run_simhash_grouping(df, **options) -> list[tuple]:
    groups = find_near_duplicate_groups(df, **options).collect()
    return sort_rows(
        (doc_id, simhash % 2**64, group_id) for doc_id, simhash, group_id in groups
    )


def make_near_duplicates(n_copies: int) -> list[str]:
    rng = random.Random(5)
    words = make_prose(1, 300).split()
    edit_positions = [rng.randrange(len(words)) for _ in range(n_copies)]
    return [
        " ".join([*words[:pos], f"edit{i}", *words[pos + 1 :]])
        for i, pos in enumerate(edit_positions)
    ]


@pytest.mark.parametrize(("radius", "seed"), [(0, 0), (2, 1), (4, 0), (4, 1)])
def test_masks_cover_all_differences_within_hamming_radius(radius, seed):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    for mask in build_covering_masks(radius, seed):
        differences = differences[differences & np.uint64(mask % 2**64) != 0]
    assert not len(differences)


def test_simhash_job_matches_pairwise_reference(spark, tables):
    expected = [
        (doc_id, f"{simhash:016x}", group_id)
        for doc_id, simhash, group_id in reference_groups(
            load_sample_texts(tables.folder)
        )
    ]
    assert collect_sorted_rows(jobs.simhash_groups(spark, tables.folder)) == expected


def test_splits_oversized_buckets_without_losing_matches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rows = list(
        enumerate(
            [
                *make_near_duplicates(700),
                *(make_prose(seed, 40) for seed in range(2, 40)),
            ]
        )
    )
    expected = reference_groups(rows)
    assert len({simhash for _, simhash, group_id in expected if group_id == 0}) > 200
    assert (
        run_simhash_grouping(make_documents_df(spark, rows), bucket_size=20) == expected
    )


def test_handles_edge_cases_and_skewed_duplicates_without_broadcast(spark, setting):
    setting(BROADCAST_BYTES_SETTING, 0)
    setting(BLOCK_ROWS_SETTING, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 70_000),
        "x " * 70_000,
        *["Same old text"] * 200,
        "SAME old\ttext",
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (4, "another text"),
        (None, "one"),
        (None, "alone"),
        (-7, ""),
    ]
    assert run_simhash_grouping(
        with_conflicting_columns(make_documents_df(spark, rows), "bits", "fingerprint")
    ) == reference_groups(rows)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_prose(1, 50)
    rows = [
        (5, text),
        (2, text),
        (2, text),
        (9, text.upper()),
        (7, None),
        (8, ""),
        (None, text),
        (1, "other"),
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "component_id", "stays"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (1, "other"),
        (2, text),
        (7, None),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_finds_connected_components_in_chain_and_star_graphs(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    edges_df = (
        spark.range(1, 900)
        .filter("id != 300 AND id != 600")
        .selectExpr("id AS a", "if(id < 600, id - 1, 899) AS b")
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("root")
        .agg({"node": "min", "*": "count"})
    )
    assert collect_sorted_rows(components_df, "min(node)", "count(1)") == [
        (0, 300),
        (300, 300),
        (601, 299),
    ]
