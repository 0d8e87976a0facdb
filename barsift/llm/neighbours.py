"""Approximate nearest neighbours by Euclidean distance, using balanced posting lists (SPANN; Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid and replicated to a few more if it lies near their
boundary. A query searches the centroid graph and probes the lists whose centroids are within a ratio of the distance
to its nearest few. The ratio is calibrated as the smallest that reaches the target recall against a brute-force search
of all rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    desc,
    exists,
    explode,
    greatest,
    lit,
    xxhash64,
)

from barsift.functions.numbers import HASH_RANGE, uniform_hash
from barsift.llm.arrays import (
    flatten_list_array,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from barsift.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    squared_distances,
)
from barsift.operators.ordering import get_top_n_per_key
from barsift.runtime import share, stage_as_parquet, run_concurrently
from barsift.sources import files
from barsift.sources.tables import create_empty_table
from barsift.vocabulary import SEED

NEIGHBOURS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
# Approximate maximum size of a shard of posting lists. Each task holds one shard in memory.
SHARD_BYTES = 32 * 2**20

_CANDIDATES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CALIBRATION_FIELDS = ("k", "ratio", "recall")
_QUERIES_AT_ONCE, _PAIRS_AT_ONCE = 256, 2**13
# Upper bound on the rounding error of the fast squared distances, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class IndexSettings:
    # Maximum size of the uniform sample used to fit centroids. There is at most one centroid per eight sampled vectors.
    sample_bytes: int = 64 * 2**20
    # A vector goes to at most this many lists, whose centroids are within this ratio of the nearest one's distance.
    max_replicas: int = 4
    boundary_ratio: float = 1.1
    # Number of sampled vectors searched by brute force during calibration, and the target recall for them.
    trial_queries: int = 256
    recall: float = 0.98


@dataclass(frozen=True)
class VectorIndex:
    # Materialized rows with ``id``, ``vector`` and ``lists`` (the assigned posting list ids).
    rows: DataFrame
    graph: CentroidGraph
    list_sizes: np.ndarray
    k: int
    ratio: float
    # Fraction of the trial queries' true ``k`` nearest neighbours that are in the probed lists.
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Build an index over ``vectors`` and ``search`` it. Return an empty DataFrame if no vector is valid."""
    index = build_index(vectors, k, settings, id_col=id_col, vector_col=vector_col)
    if index is None:
        return create_empty_table(vectors.sparkSession, NEIGHBOURS_SCHEMA)
    return search(index, queries, id_col=id_col, vector_col=vector_col)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    settings: IndexSettings = IndexSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex | None:
    """Assign each valid row to its posting lists and calibrate the probe ratio for ``k`` neighbours.

    A row is invalid if its id or vector is null, or if the vector is zero, has a null or non-finite component, or
    does not have the most common dimension. Return None if there are no valid rows. Other columns are ignored.
    """
    rows = _filter_valid_vectors(vectors, id_col, vector_col)
    most_common_dim = (
        rows.groupBy(F.size("vector").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common_dim is None:
        return None
    dim, n_rows = most_common_dim
    rows = rows.filter(F.size("vector") == dim)
    # Sample the trial queries independently, because training vectors are closer to their centroids than others are.
    training_sample, trial_queries = run_concurrently(
        rows.sparkSession,
        partial(
            _sample_rows,
            rows,
            n_rows,
            max(1, settings.sample_bytes // (8 * dim)),
            "centroids",
        ),
        partial(_sample_rows, rows, n_rows, settings.trial_queries, "trials"),
    )
    n_lists = max(1, min(8 * isqrt(n_rows), len(training_sample) // 8))
    graph = CentroidGraph.of(
        fit_balanced_centroids(
            _to_matrix(training_sample), n_lists, np.random.default_rng(SEED)
        )
    )
    return _build_calibrated_index(
        _assign_to_lists(rows, graph, settings), graph, trial_queries, k, settings
    )


def add_vectors(
    index: VectorIndex,
    vectors: DataFrame,
    settings: IndexSettings = IndexSettings(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Return the index with the valid rows of ``vectors`` appended, without rewriting existing rows.

    The centroids are unchanged, but the probe ratio is recalibrated on all rows, so data drift widens searches
    instead of lowering recall. An id that is already indexed keeps both vectors and is scored by the nearer one.
    """
    new_rows = _filter_valid_vectors(vectors, id_col, vector_col).filter(
        F.size("vector") == index.graph.centroids.shape[1]
    )
    indexed_rows = index.rows.unionByName(
        _assign_to_lists(new_rows, index.graph, settings)
    )
    trial_queries = _sample_rows(
        indexed_rows.drop("lists"),
        indexed_rows.count(),
        settings.trial_queries,
        "trials",
    )
    return _build_calibrated_index(
        indexed_rows, index.graph, trial_queries, index.k, settings
    )


def save_index(index: VectorIndex, folder: str) -> None:
    """Write the index to a new folder as two Parquet tables: first ``rows``, then ``lists``."""
    graph, (n_lists, dim) = index.graph, index.graph.centroids.shape
    lists = {
        "list": np.arange(n_lists),
        "centroid": build_list_array(
            graph.centroids.ravel(), np.arange(n_lists + 1) * dim
        ),
        "links": build_list_array(graph.links, graph.offsets),
        "size": index.list_sizes,
    }
    lists |= {
        name: np.full(n_lists, getattr(index, name)) for name in _CALIBRATION_FIELDS
    }
    files.write_parquet(index.rows, f"{folder}/rows")
    files.write_parquet(
        index.rows.sparkSession.createDataFrame(pa.table(lists)), f"{folder}/lists"
    )


def load_index(spark: SparkSession, folder: str) -> VectorIndex:
    """Load an index written by ``save_index`` in any session. The centroid graph is read eagerly, the rows lazily."""
    if not files.is_complete(spark, f"{folder}/lists"):
        raise FileNotFoundError(f"{folder} holds no completely saved index.")
    lists = (
        spark.read.parquet(f"{folder}/lists")
        .toArrow()
        .sort_by("list")
        .combine_chunks()
        .to_batches()[0]
    )
    graph = CentroidGraph(
        flatten_list_array(lists["centroid"])[0].reshape(len(lists), -1),
        *flatten_list_array(lists["links"]),
    )
    calibration = {name: lists[name][0].as_py() for name in _CALIBRATION_FIELDS}
    return VectorIndex(
        spark.read.parquet(f"{folder}/rows"),
        graph,
        lists["size"].to_numpy(),
        **calibration,
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision distance between the original vectors, with ties broken by the smaller id. A
    query never matches its own id. Matches are deduplicated by id, keeping the minimum distance. Invalid queries
    produce no rows.

    The posting lists are concatenated and split into equal-sized shards, so even a list skewed by duplicates is split
    and scanned in full. Rows and queries are shuffled once, to the shards of their lists; neither side is broadcast.
    """
    spark = queries.sparkSession
    dim = index.graph.centroids.shape[1]
    n_postings = int(index.list_sizes.sum())
    n_shards = max(
        2 * spark.sparkContext.defaultParallelism,
        ceil(n_postings * 8 * dim / SHARD_BYTES),
    )
    shard_size = ceil(n_postings / n_shards)
    k = index.k
    ratio = index.ratio
    get_routing_data = share(spark, (index.graph, lengths_to_offsets(index.list_sizes)))

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, list_offsets = get_routing_data()
        for batch in batches:
            rows, lists = _get_list_assignments(batch)
            positions = (
                list_offsets[lists]
                + batch["salt"].to_numpy()[rows] % np.diff(list_offsets)[lists]
            )
            yield _route_to_shards(batch, rows, lists, positions // shard_size)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph, list_offsets = get_routing_data()
        for batch in _slice_batches(batches, _QUERIES_AT_ONCE):
            probed = [
                np.sort(graph.probe(query, ratio, k + 1)) for query in _to_matrix(batch)
            ]
            rows = lengths_to_parent_indices([len(list_ids) for list_ids in probed])
            lists = np.concatenate(probed)
            first_shards = list_offsets[lists] // shard_size
            spans = (list_offsets[lists + 1] - 1) // shard_size + 1 - first_shards
            yield _route_to_shards(
                batch,
                rows.repeat(spans),
                lists.repeat(spans),
                concat_ranges(first_shards, spans),
            )

    def assign_shards(rows: DataFrame, route_fn: Callable, is_query: bool) -> DataFrame:
        schema = (
            f"{rows.select('id', 'vector').schema.toDDL()}, lists array<int>, shard int"
        )
        return rows.mapInArrow(route_fn, schema).withColumn("is_query", lit(is_query))

    valid_queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == dim
    )
    candidates = (
        assign_shards(index.rows.withColumn("salt", xxhash64("id")), route_rows, False)
        .unionByName(assign_shards(valid_queries, route_queries, True))
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions("shard", "is_query")
        .mapInArrow(partial(_search_shards, k=k), _CANDIDATES_SCHEMA)
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return _top_k_per_query(deduplicated, k).select(
        "query_id", col("rank_no").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    # Spark sorts NaN above infinity.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_null = exists("vector", lambda component: component.isNull())
    return rows.filter(
        col("id").isNotNull() & (max_abs > 0) & (max_abs < float("inf")) & ~has_null
    )


def _sample_rows(
    rows: DataFrame, n_rows: int, size: int, purpose: str
) -> pa.RecordBatch:
    """Sample up to ``size`` rows in pseudorandom order. The result does not depend on partitioning."""
    hashed = rows.withColumn("draw", uniform_hash(purpose, "id", "vector"))
    oversampled = hashed.filter(
        col("draw") < HASH_RANGE * min(1.0, (size + 100) / n_rows)
    )
    sample = oversampled.orderBy("draw", "id").limit(size).toArrow()
    return (
        (sample if len(sample) else hashed.limit(1).toArrow())
        .combine_chunks()
        .to_batches()[0]
    )


def _assign_to_lists(
    rows: DataFrame, graph: CentroidGraph, settings: IndexSettings
) -> DataFrame:
    """Stage ``rows`` with the ``lists`` of their nearest centroid and of others within the boundary ratio."""
    get_centroids = share(rows.sparkSession, graph.centroids)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, distances = find_nearest_centroids(
                _to_matrix(batch), get_centroids(), settings.max_replicas
            )
            is_near = ~(distances > settings.boundary_ratio * distances[:, :1])
            yield batch.append_column(
                "lists",
                build_list_array(
                    lists[is_near], lengths_to_offsets(is_near.sum(axis=1))
                ),
            )

    return stage_as_parquet(
        rows.mapInArrow(assign_lists, f"{rows.schema.toDDL()}, lists array<int>")
    )


def _build_calibrated_index(
    indexed_rows: DataFrame,
    graph: CentroidGraph,
    trial_queries: pa.RecordBatch,
    k: int,
    settings: IndexSettings,
) -> VectorIndex:
    list_counts = (
        indexed_rows.select(explode("lists").alias("list"))
        .groupBy("list")
        .count()
        .toArrow()
    )
    list_sizes = np.bincount(
        list_counts["list"], list_counts["count"], len(graph.centroids)
    ).astype(np.int64)
    return VectorIndex(
        indexed_rows,
        graph,
        list_sizes,
        k,
        *_calibrate(indexed_rows, graph, trial_queries, k, settings),
    )


def _calibrate(
    indexed_rows: DataFrame,
    graph: CentroidGraph,
    trial_queries: pa.RecordBatch,
    k: int,
    settings: IndexSettings,
) -> tuple[float, float]:
    """Return the smallest probe ratio that reaches the target recall on ``trial_queries``, and the measured recall."""
    query_ids = trial_queries["id"].to_numpy()
    queries = _to_matrix(trial_queries)
    get_queries = share(indexed_rows.sparkSession, queries)

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (_drop_excess_duplicates(batch, k) for batch in batches):
            ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch)
            pairs = _select_candidates(
                get_queries(),
                vectors,
                _get_search_depth(ids, k),
                np.full(len(query_ids), np.inf),
            )
            query_rows, rows, scores = _rerank_candidates(
                query_ids, get_queries(), ids, vectors, *pairs, k
            )
            lists = batch["lists"].take(rows)
            yield pa.record_batch(
                {
                    "query_id": query_rows,
                    "vec_id": ids[rows],
                    "score": scores,
                    "lists": lists,
                }
            )

    ground_truth = (
        _top_k_per_query(
            indexed_rows.mapInArrow(
                search_exact, f"{_CANDIDATES_SCHEMA}, lists array<int>"
            ),
            k,
        )
        .toArrow()
        .combine_chunks()
    )
    if not len(ground_truth):
        return 1.0, 1.0
    pair_indices, lists = _get_list_assignments(ground_truth.to_batches()[0])
    query_rows = ground_truth["query_id"].to_numpy()[pair_indices]
    pair_starts = find_runs(pair_indices)[0]
    reference_distances = np.linalg.norm(
        queries
        - graph.centroids[
            find_nearest_centroids(queries, graph.centroids, k + 1)[0][:, -1]
        ],
        axis=1,
    )
    centroid_distances = np.linalg.norm(
        queries[query_rows] - graph.centroids[lists], axis=1
    )
    required_ratios = np.minimum.reduceat(
        centroid_distances / np.maximum(reference_distances[query_rows], 1e-100),
        pair_starts,
    )
    ratio = (
        max(1.0, np.quantile(required_ratios, settings.recall, method="higher")) + 1e-9
    )
    # Graph search may miss a centroid within the ratio, so measure recall on the lists that are actually probed.
    for ratio in [*(ratio * (1 + 0.002 * (2**step - 1)) for step in range(12)), np.inf]:
        is_probed = np.zeros((len(queries), len(graph.centroids)), bool)
        for probe_mask, query in zip(is_probed, queries):
            probe_mask[graph.probe(query, ratio, k + 1)] = True
        if (
            recall := np.logical_or.reduceat(
                is_probed[query_rows, lists], pair_starts
            ).mean()
        ) >= settings.recall:
            break
    return float(ratio), float(recall)


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    return get_top_n_per_key(candidates, ["query_id"], ["score", "vec_id"], k)


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["vector"].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1)
    )


def _get_list_assignments(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Explode the ``lists`` column into parallel arrays of row indices and posting list ids."""
    lists, offsets = flatten_list_array(batch["lists"])
    return lengths_to_parent_indices(np.diff(offsets)), lists


def _group_rows_by_list(batch: pa.RecordBatch) -> dict[int, np.ndarray]:
    rows, lists = _get_list_assignments(batch)
    order = np.argsort(lists, kind="stable")
    starts, _ = find_runs(lists[order])
    return dict(zip(lists[order[starts]].tolist(), np.split(rows[order], starts[1:])))


def _slice_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _route_to_shards(
    batch: pa.RecordBatch, rows: np.ndarray, lists: np.ndarray, shards: np.ndarray
) -> pa.RecordBatch:
    """Replicate each row once per target shard, with its posting lists in that shard."""
    order = np.argsort(rows << 32 | shards, kind="stable")
    starts, lengths = find_runs((rows << 32 | shards)[order])
    replicas = batch.select(["id", "vector"]).take(rows[order[starts]])
    replicas = replicas.append_column(
        "lists", build_list_array(lists[order], lengths_to_offsets(lengths))
    )
    return replicas.append_column("shard", pa.array(shards[order[starts]], pa.int32()))


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer each shard's index rows, which must come first, then stream its queries against them in small batches."""

    def split_by_group() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            group_keys = 2 * batch["shard"].to_numpy() + batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            yield from (
                (group_keys[start], batch.slice(start, length))
                for start, length in zip(*find_runs(group_keys))
            )

    buffered_shard = None
    for group_key, group in groupby(
        split_by_group(), key=lambda keyed_chunk: keyed_chunk[0]
    ):
        (shard, is_query), chunks = divmod(group_key, 2), (chunk for _, chunk in group)
        if not is_query:
            buffered_shard = shard
            rows = _drop_excess_duplicates(pa.concat_batches(list(chunks)), k)
            ids = rows["id"].to_numpy()
            vectors = _to_matrix(rows)
            members = _group_rows_by_list(rows)
            depth = _get_search_depth(ids, k)
        elif shard == buffered_shard:
            for query_batch in _slice_batches(chunks, _QUERIES_AT_ONCE):
                query_ids = query_batch["id"].to_numpy()
                queries = _to_matrix(query_batch)
                pairs = _probe_lists(
                    queries, _group_rows_by_list(query_batch), vectors, members, depth
                )
                query_rows, matched_rows, scores = _rerank_candidates(
                    query_ids, queries, ids, vectors, *pairs, k
                )
                yield pa.record_batch(
                    {
                        "query_id": query_ids[query_rows],
                        "vec_id": ids[matched_rows],
                        "score": scores,
                    }
                )


def _drop_excess_duplicates(rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the ``k`` + 1 smallest ids per distinct vector: a result needs ``k``, and one may be the query's own."""
    vectors = _to_matrix(rows)
    _, group_ids = np.unique(
        vectors.view(f"V{8 * vectors.shape[1]}").ravel(), return_inverse=True
    )
    unique_pairs, first_rows = np.unique(
        np.column_stack([group_ids, rows["id"]]), axis=0, return_index=True
    )
    return rows.take(first_rows[_positions_in_runs(unique_pairs[:, 0]) <= k])


def _get_search_depth(ids: np.ndarray, k: int) -> int:
    """Return the number of nearest rows needed to guarantee ``k`` distinct ids other than the query's own."""
    return int(np.sort(np.unique(ids, return_counts=True)[1])[-k - 1 :].sum())


def _probe_lists(
    queries: np.ndarray,
    queries_by_list: dict[int, np.ndarray],
    vectors: np.ndarray,
    members: dict[int, np.ndarray],
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Scan each posting list for the queries that probe it and return the deduplicated candidate pairs."""
    bounds = np.full(len(queries), np.inf)
    pairs = [np.empty(0, np.int64)]
    for list_id in queries_by_list.keys() & members.keys():
        query_bounds = bounds[queries_by_list[list_id]]
        query_rows, rows = _select_candidates(
            queries[queries_by_list[list_id]],
            vectors[members[list_id]],
            depth,
            query_bounds,
        )
        bounds[queries_by_list[list_id]] = query_bounds
        pairs.append(
            queries_by_list[list_id][query_rows] * len(vectors) + members[list_id][rows]
        )
    return np.divmod(np.unique(np.concatenate(pairs)), len(vectors))


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, depth: int, bounds: np.ndarray
) -> np.ndarray:
    """Return the (query, vector) index pairs that may be among a query's ``depth`` nearest.

    Tightens the squared-distance ``bounds`` in place.
    """
    pairs = []
    max_sq_norm = np.einsum("ij,ij->i", vectors, vectors).max()
    for chunk, sq_distances in squared_distances(queries, vectors):
        error = _ROUNDING_TOLERANCE * (
            np.einsum("ij,ij->i", queries[chunk], queries[chunk]) + max_sq_norm
        )
        if len(vectors) > depth:
            bounds[chunk] = np.fmin(
                bounds[chunk],
                np.partition(sq_distances, depth - 1, axis=1)[:, depth - 1] + error,
            )
        pairs.append(
            np.argwhere(~(sq_distances > (bounds[chunk] + error)[:, None]))
            + [chunk.start, 0]
        )
    return np.concatenate(pairs).T


def _rerank_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    query_rows: np.ndarray,
    rows: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rerank candidate pairs by exact distance and return each query's top ``k`` with their distances."""
    scores = np.empty(len(rows))
    for chunk in (
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, len(rows), _PAIRS_AT_ONCE)
    ):
        scores[chunk] = np.linalg.norm(
            queries[query_rows[chunk]] - vectors[rows[chunk]], axis=1
        )
    order = np.lexsort((scores, ids[rows], query_rows))
    is_duplicate = np.append(
        False, (np.diff(query_rows[order]) == 0) & (np.diff(ids[rows[order]]) == 0)
    )[: len(order)]
    order = order[~is_duplicate & (ids[rows[order]] != query_ids[query_rows[order]])]
    order = order[np.lexsort((scores[order], query_rows[order]))]
    top_k = order[_positions_in_runs(query_rows[order]) < k]
    return query_rows[top_k], rows[top_k], scores[top_k]


def _positions_in_runs(values: np.ndarray) -> np.ndarray:
    starts, lengths = find_runs(values)
    return np.arange(len(values)) - starts.repeat(lengths)
