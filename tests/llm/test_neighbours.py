"""Test approximate nearest neighbour search against exact brute-force search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from barsift.llm import jobs, neighbours
from barsift.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
)
from barsift.llm.neighbours import (
    IndexSettings,
    add_vectors,
    build_index,
    load_index,
    find_nearest_neighbours,
    save_index,
    search,
)
from barsift.runtime import staging
from barsift.sources.tables import create_local_table, table_path
from tests.llm.support import collect_sorted_rows, with_conflicting_columns


def make_embeddings_df(spark, rows):
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return create_local_table(
        spark, records, "vec_id bigint, embedding array<float>"
    ).repartition(3)


def make_clustered_vectors(n: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(40, 16))[rng.integers(40, size=n)]
        + 0.3 * rng.normal(size=(n, 16))
    ).astype("f4")


def brute_force_neighbours(
    vectors: np.ndarray, query_ids: range, k: int = 10
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        neighbour_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(neighbour_ids[:k], 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple], vectors: np.ndarray) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in actual:
        assert vec_id != query_id
        assert score == pytest.approx(
            np.linalg.norm(vectors[query_id].astype(float) - vectors[vec_id]), 1e-14
        )
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_job_meets_recall_target_on_sample_table(spark, tables):
    table = pq.read_table(table_path(tables.folder, "embeddings")).sort_by("vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 100))
    assert (
        recall(
            collect_sorted_rows(jobs.similar_vectors(spark, tables.folder)),
            expected,
            vectors,
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_index_fitted_on_sample_contains_all_rows_and_meets_recall_target(spark, shape):
    vectors = (
        make_clustered_vectors(6000)
        if shape == "clustered"
        else np.random.default_rng(1).normal(size=(6000, 16)).astype("f4")
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, settings=IndexSettings(sample_bytes=2000 * 16 * 8))
    assert (
        index.rows.count() == 6000 < index.list_sizes.sum() <= 4 * 6000
        and index.recall >= 0.98
    )
    actual = collect_sorted_rows(search(index, df.filter("vec_id % 20 = 0")))
    assert (
        recall(actual, brute_force_neighbours(vectors, range(0, 6000, 20)), vectors)
        >= 0.95
    )
    rows_scanned = [
        index.list_sizes[index.graph.probe(query, index.ratio, 11)].sum()
        for query in vectors[::100]
    ]
    assert (
        np.mean(rows_scanned)
        < (0.1 if shape == "clustered" else 0.4) * index.list_sizes.sum()
    )


def test_saved_index_survives_staging_cleanup_and_accepts_out_of_distribution_vectors(
    spark, out_dir
):
    vectors = np.concatenate(
        [make_clustered_vectors(1500), make_clustered_vectors(1500, seed=1)]
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 20 = 0")
    with pytest.raises(FileNotFoundError):
        load_index(spark, out_dir)
    with staging(spark):
        original_index = build_index(df.filter("vec_id < 1500"))
        expected = collect_sorted_rows(search(original_index, queries_df))
        save_index(original_index, out_dir)
    loaded_index = load_index(spark, out_dir)
    assert collect_sorted_rows(search(loaded_index, queries_df)) == expected

    invalid_df = make_embeddings_df(
        spark, [(None, [1.0] * 16), (-1, None), (-2, [1.0])]
    )
    assert (
        add_vectors(loaded_index, invalid_df).list_sizes.tolist()
        == original_index.list_sizes.tolist()
    )
    updated_index = add_vectors(loaded_index, df.filter("vec_id >= 1500"))
    assert updated_index.rows.count() == 3000 and updated_index.recall >= 0.98
    assert (
        recall(
            collect_sorted_rows(search(updated_index, queries_df)),
            brute_force_neighbours(vectors, range(0, 3000, 20)),
            vectors,
        )
        >= 0.95
    )


def test_skewed_duplicate_vectors_are_sharded_and_ties_break_by_lowest_id(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_BYTES", 200 * 16 * 8)
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert collect_sorted_rows(
        find_nearest_neighbours(df, df.filter("vec_id % 30 = 0"))
    ) == brute_force_neighbours(vectors, range(0, 3000, 30))


def test_handles_invalid_rows_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, [1, 0]),
        (2, [4, 4]),
        (2, [4, 4]),
        (3, [-2, -4]),
        (3, [1, 9]),
        (4, [1, 1]),
        (None, [1, 0]),
    ]
    rows += enumerate(
        [
            None,
            [],
            [0, -0.0],
            [1, None],
            [1, float("nan")],
            [-float("inf"), 1],
            [1, 0, 0],
        ],
        10,
    )
    df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "vector", "lists", "shard", "score", "rank"
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id NOT IN (2, 3, 4)"))
    assert collect_sorted_rows(result_df) == [
        (1, 1, 4, 1.0),
        (1, 2, 2, 5.0),
        (1, 3, 3, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    result_df = find_nearest_neighbours(
        make_embeddings_df(spark, rows), make_embeddings_df(spark, rows)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == 0


def test_inverted_lists_are_balanced_and_graph_finds_nearest_centroids():
    sample = make_clustered_vectors(8000).astype(float)
    centroids = fit_balanced_centroids(sample, 400, np.random.default_rng(0))
    nearest, _ = find_nearest_centroids(sample, centroids, 3)
    assert np.bincount(nearest[:, 0]).max() <= 3 * 8000 / 400
    graph = CentroidGraph.of(centroids)
    assert (
        np.mean(
            [
                graph.probe(query, 1.0, 3) == expected
                for query, expected in zip(sample[:300], nearest)
            ]
        )
        >= 0.99
    )
