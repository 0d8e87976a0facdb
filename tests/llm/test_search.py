"""Test BM25 search with pruning against exhaustive scoring of every document."""

import random
from collections import Counter
from math import log1p

import numpy as np
import pyarrow as pa
import pytest
import regex

from barsift.llm import jobs, search, wand
from barsift.runtime import stage_as_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_sorted_rows,
    load_sample_texts,
    with_conflicting_columns,
)


def count_terms(text: str | None) -> Counter:
    return Counter(
        regex.findall(
            r"[\p{L}\p{M}\p{N}]+",
            "".join(character.lower()[0] for character in text or ""),
        )
    )


def reference_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    corpus = [
        (doc_id, count_terms(text)) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(term for _, counts in corpus for term in counts)
    mean_length = sum(counts.total() for _, counts in corpus) / len(corpus)
    idf = {
        term: log1p((len(corpus) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    results = []
    for query_id, text in sorted(queries):
        query_terms, hits = count_terms(text).keys(), []
        for doc_id, counts in corpus:
            length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
            matched_terms = sorted(query_terms & counts.keys())
            hits.append(
                (
                    -sum(
                        idf[term] * counts[term] * 2.2 / (counts[term] + length_norm)
                        for term in matched_terms
                    ),
                    doc_id,
                )
            )
        top_hits = sorted((round(score, 7), doc_id) for score, doc_id in hits if score)[
            :k
        ]
        results += [
            (query_id, rank, doc_id, pytest.approx(-score, abs=1e-6))
            for rank, (score, doc_id) in enumerate(top_hits, 1)
        ]
    return results


def test_job_ranking_matches_exhaustive_search(spark, tables):
    rows = load_sample_texts(tables.folder)
    expected = reference_search(rows, [row for row in rows if row[0] % 50 == 0], k=10)
    assert collect_sorted_rows(jobs.similar_documents(spark, tables.folder)) == expected


def test_results_merge_exactly_across_shards_waves_and_query_blocks_with_ties_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "QUERY_BLOCK_BYTES", 4_000)
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_prose(seed, rng.randint(1, 90)) for seed in range(900)),
        make_prose(1, 30_000),
    ]
    texts += [make_prose(3, 40)] * 300
    rng.shuffle(texts)
    rows = [*enumerate(texts), (5, texts[5]), (None, "the kalo")]
    queries = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_prose(3, 40),
                "the",
                "of the",
                "unheard",
                *texts[:20],
            ]
        )
    )
    index_df = stage_as_parquet(
        search.build_index(
            with_conflicting_columns(make_documents_df(spark, rows), "terms", "draw"),
            shard_bytes=15_000,
        )
    )
    queries_df = with_conflicting_columns(
        make_documents_df(spark, [*queries, queries[-1], (None, "the")]),
        "score",
        "query_id",
    )
    assert index_df.count() > 2 * search.WAVE_GROWTH
    assert collect_sorted_rows(
        search.search(index_df, queries_df, k=5, id_col="doc_id")
    ) == reference_search(rows, queries, k=5)


def search_one_shard(
    rows: list[tuple], queries: list[str], k: int, floor: float = 0.0
) -> tuple:
    """Search a single shard and return the hits in ``reference_search`` format, plus the searcher with its scan counters."""
    shard = wand.build_shard(*map(pa.array, zip(*rows))).to_struct_array()[0]
    terms = shard["terms"].values
    doc_freqs = shard["doc_counts"].values.to_numpy()
    bm25 = wand.Bm25(len(rows), shard["lengths"].values.to_numpy().mean(), 1.2, 0.75)
    searcher = wand.ShardSearcher(shard, terms, doc_freqs, bm25)
    query_term_ids = [
        np.flatnonzero(np.isin(terms.to_pylist(), list(count_terms(query))))
        for query in queries
    ]
    query_ids, doc_ids, scores = searcher.top(
        query_term_ids, k, np.full(len(queries), floor)
    )
    ranks = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) + 1
    return list(zip(query_ids, ranks, doc_ids, scores)), searcher


@pytest.mark.parametrize("seed", range(12))
def test_wand_returns_exact_top_k_across_block_sizes(seed, monkeypatch):
    monkeypatch.setattr(wand, "QUERIES_AT_ONCE", 3)
    monkeypatch.setattr(wand, "CURSORS_AT_ONCE", 200)
    rng = random.Random(seed)
    texts = [
        make_prose(text_seed, rng.choice([1, 3, 40, 150, 400, 1500]))
        for text_seed in range(rng.choice([2, 30, 300]))
    ]
    rows = [
        (doc_id, rng.choice(texts))
        for doc_id in rng.sample(range(-1000, 1000), rng.choice([1, 9, 400]))
    ]
    queries = ["", "unheard", "the", *rng.choices(texts, k=5)]
    k = rng.choice([1, 4, 25])
    assert search_one_shard(rows, queries, k)[0] == reference_search(
        rows, list(enumerate(queries)), k
    )


def test_prunes_blocks_and_shards_below_score_threshold():
    rows = [(doc_id, make_prose(doc_id, 60)) for doc_id in range(3000)]
    query = "the of and to a kalo velnor"
    hits, searcher = search_one_shard(rows, [query], k=10)
    assert hits == reference_search(rows, [(0, query)], k=10)
    assert searcher.n_blocks_walked < len(rows) / wand.BLOCK_DOCS / 2
    assert (
        searcher.n_postings_read
        < sum(len(count_terms(text).keys() & query.split()) for _, text in rows) / 10
    )
    assert search_one_shard(rows, [query], k=10, floor=hits[-1][-1])[0] == hits
    hits, searcher = search_one_shard(rows, [query], k=10, floor=1000.0)
    assert (hits, searcher.n_blocks_walked) == ([], 0)


def test_cursors_advance_to_pivot_without_reading_skipped_postings():
    rows = list(
        enumerate(
            [
                "red x",
                "blue x",
                "red x",
                "blue x",
                "red x",
                "red blue",
                "blue x",
                "red x",
            ]
        )
    )
    (top_hit,) = reference_search(rows, [(0, "red blue")], k=1)
    hits, searcher = search_one_shard(
        rows, ["red blue"], k=1, floor=top_hit[-1].expected - 0.01
    )
    assert (hits, searcher.n_blocks_walked, searcher.n_postings_read) == (
        [top_hit],
        1,
        2,
    )


def test_skips_duplicates_that_can_only_tie_with_top_k():
    hits, searcher = search_one_shard(
        [(doc_id, "red blue") for doc_id in range(4000, 0, -1)], ["red blue"], k=3
    )
    assert [hit[2] for hit in hits] == [1, 2, 3]
    assert searcher.n_postings_read == 2 * wand.BLOCK_DOCS


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_corpus_or_queries_return_no_results(spark, rows, queries):
    index_df = search.build_index(make_documents_df(spark, rows))
    assert search.search(
        index_df, make_documents_df(spark, queries), id_col="doc_id"
    ).isEmpty()


def test_long_query_of_rare_terms_gets_score_bounds_from_lookup_table_only(monkeypatch):
    rng = random.Random(3)
    words = [f"w{number}" for number in range(4000)]
    rows = [(doc_id, " ".join(rng.sample(words, 40))) for doc_id in range(2000)]
    query = " ".join(words[:600])
    original_bincount, scatter_sizes = np.bincount, []

    def bincount_spy(indices, *args):
        scatter_sizes.append(
            len(indices) if indices.dtype == wand.SEGMENT_TYPE["block"] else 0
        )
        return original_bincount(indices, *args)

    monkeypatch.setattr(np, "bincount", bincount_spy)
    assert search_one_shard(rows, [query], k=10)[0] == reference_search(
        rows, [(0, query)], k=10
    )
    assert sum(scatter_sizes) == 0
