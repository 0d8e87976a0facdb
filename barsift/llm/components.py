"""Connected components of a graph of any size, by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    min_by,
    when,
    xxhash64,
)

from barsift.llm.frames import build_struct
from barsift.operators.skew import join_lookup
from barsift.runtime import Scratch, stage_as_parquet

EDGE_SCHEMA = "a bigint, b bigint"
ROW_BYTES = 48


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the endpoint columns ``a`` and ``b`` of ``edges`` to the ``root`` of its component.

    Each iteration merges every node into its lowest-priority neighbour, until no edges remain. Priorities are hashes,
    so even a long chain takes a logarithmic number of iterations. Adjacency lists are never collected: the minimum
    is pre-aggregated and joins are salted. Each iteration is written to the shared directory. Nodes that have only
    self-loops are omitted.
    """
    with Scratch(edges.sparkSession) as scratch:
        iterations = []
        while True:
            edges = scratch.table(
                f"links-{len(iterations)}", lambda: _simplify_edges(edges)
            )
            if iterations and edges.isEmpty():
                break
            merges = scratch.table(
                f"merges-{len(iterations)}", lambda: _find_min_hash_neighbours(edges)
            )
            iterations.append((merges, merges.count()))
            edges = _relabel_nodes(
                _relabel_nodes(edges, "a", *iterations[-1]), "b", *iterations[-1]
            )
        roots, n_roots = iterations.pop()
        for merges, n_merges in reversed(iterations):
            roots, n_roots = _relabel_nodes(merges, "root", roots, n_roots), n_merges
        return stage_as_parquet(roots)


def merge_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Vectorised union-find: union ``left`` with ``right`` and return the smallest member of each element's set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge list for the sets from ``merge_sets``: one edge from each non-root node to its root."""
    is_leaf = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_leaf], "b": nodes[roots[is_leaf]]})


def _simplify_edges(edges: DataFrame) -> DataFrame:
    deduped = (
        edges.filter("a != b")
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .distinct()
    )
    return deduped.select("a", "b", xxhash64("a"), xxhash64("b")).mapInArrow(
        _contract_batches, EDGE_SCHEMA
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each component within a batch of edges as a star graph, which the next step merges in one pass."""
    for batch in batches:
        a, b, *priorities = (column.to_numpy() for column in batch.columns)
        _, indices, inverse = np.unique(
            np.concatenate(priorities), return_index=True, return_inverse=True
        )
        yield build_star_edges(
            np.concatenate([a, b])[indices],
            merge_sets(np.arange(len(indices)), *np.split(inverse, 2)),
        )


def _find_min_hash_neighbours(edges: DataFrame) -> DataFrame:
    min_endpoint = when(xxhash64("a") < xxhash64("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        inline(array(*(build_struct(node=col(end), root=min_endpoint) for end in "ab")))
    )
    return candidates.groupBy("node").agg(
        min_by("root", xxhash64("root")).alias("root")
    )


def _relabel_nodes(
    df: DataFrame, column: str, merges: DataFrame, n_merges: int
) -> DataFrame:
    label_lookup = merges.select(
        col("node").alias(column), col("root").alias("new_name")
    )
    joined = join_lookup(df, label_lookup, [column], ROW_BYTES, n_merges)
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")
