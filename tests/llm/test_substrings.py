"""Tests for substring deduplication against a reference that compares unhashed word windows."""

import random

import pytest

from barsift.llm import expected_sql, jobs, substrings
from barsift.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_sql,
    make_documents_df,
    sort_rows,
    make_prose,
    collect_sorted_rows,
    load_sample_texts,
    sha256,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_tables_equal


def reference_substring_removal(rows: list[tuple], width: int) -> list[tuple]:
    def get_windows(doc_id: int | None, words: list[str]) -> list[tuple]:
        return (
            []
            if doc_id is None
            else [
                tuple(words[start : start + width])
                for start in range(len(words) - width + 1)
            ]
        )

    first_doc_ids, results = {}, []
    for doc_id, text in sort_rows(rows):
        words = split_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(doc_id, words))
            if first_doc_ids.setdefault(window, doc_id) < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                [
                    word
                    for pos, word in enumerate(words)
                    if pos not in removed_positions
                ],
            )
        )
    return sort_rows(results)


def run_substring_removal(df, width: int) -> list[tuple]:
    rows = remove_repeated_passages(df, window_words=width).collect()
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text)) for row in rows
    )


def test_substring_dedup_job_matches_reference_sql(spark, tables):
    expected = run_sql(tables.folder, expected_sql.SUBSTRING_DEDUP_SQL)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_tables_equal(jobs.substring_dedup(spark, tables.folder), expected)


def test_two_stage_partitioning_with_saturated_bitmap_matches_reference(
    spark, tables, monkeypatch
):
    for name, value in {
        "BUCKET_BYTES": 50_000,
        "MAX_FAN_OUT": 7,
        "BITMAP_BITS": 256,
    }.items():
        monkeypatch.setattr(substrings, name, value)
    expected = [
        (*fields, sha256(" ".join(remaining_words)))
        for *fields, remaining_words in reference_substring_removal(
            load_sample_texts(tables.folder), 50
        )
    ]
    assert collect_sorted_rows(jobs.substring_dedup(spark, tables.folder)) == expected


def test_merges_windows_into_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, "a b c d . e f g"),
        (2, " x\ta b\nc d e f g  y\n\nz a b c\n"),
        (3, "d e f"),
        (4, None),
    ]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, rows), window_words=3
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "removed_spans") == [
        (1, "a b c d . e f g", []),
        (2, " x\ty\n\nz ", [(1, 8), (10, 13)]),
        (3, "", [(0, 3)]),
        (4, None, []),
    ]


@pytest.mark.parametrize("width", [1, 7])
def test_handles_random_texts_with_duplicate_and_null_ids(spark, setting, width):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    rng = random.Random(width)
    doc_ids = [None, -(2**63), 2**63 - 1, *range(150)]
    rows = [
        (rng.choice(doc_ids), " ".join(rng.choices("aAé", k=rng.randrange(30))))
        for _ in range(300)
    ]
    rows += [
        *rows[:10],
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, start=20),
    ]
    assert run_substring_removal(
        make_documents_df(spark, rows), width
    ) == reference_substring_removal(rows, width)


def test_handles_frequent_passage_long_texts_and_conflicting_columns(spark):
    passage = make_prose(1, 50)
    long_text = make_prose(2, 60_000)
    rows = [
        (doc_id, f"{make_prose(doc_id, 5)} {passage} {make_prose(-doc_id - 999, 5)}")
        for doc_id in range(10, 400)
    ]
    rows += [
        (1, long_text),
        (2, f"{long_text} end"),
        (3, "x " * 30_000),
        (4, "x " * 50),
    ]
    rows += [(500, passage.split(" ", 1)[1])]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, rows), "hashes", "n_words", "partition"
    )
    assert run_substring_removal(documents_df, 50) == reference_substring_removal(
        rows, 50
    )


def test_empty_input_preserves_columns(spark):
    documents_df = with_conflicting_columns(make_documents_df(spark, []))
    cleaned_df = remove_repeated_passages(documents_df)
    assert cleaned_df.isEmpty() and set(cleaned_df.columns) == {
        *documents_df.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    }
