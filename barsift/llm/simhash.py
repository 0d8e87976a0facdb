"""Near-duplicate detection with SimHash (Charikar, 2002), using covering LSH (Pagh, 2016) to avoid false negatives.

Fingerprints are bucketed by a family of bit masks, built so that any ``max_distance`` bit positions are all excluded by
at least one mask. Two fingerprints within that Hamming distance are therefore guaranteed to share a bucket.
"""

import itertools
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from barsift.llm.arrays import (
    byte_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    split_words,
    iter_text_slices,
)
from barsift.llm.components import (
    EDGE_SCHEMA,
    ROW_BYTES,
    connected_components,
    merge_sets,
    build_star_edges,
)
from barsift.llm.frames import to_text
from barsift.operators.skew import broadcast_if_small, join_lookup
from barsift.runtime import Scratch, stage_as_parquet

FINGERPRINT_BITS = 64
HASH_SEED = 42


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    bucket_size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical fingerprints are
    deduplicated before comparison. ``bucket_size`` only controls how work is partitioned and never affects the result.

    Null texts and texts without words have fingerprint 0 and are matched normally. Duplicate rows are all returned.
    Rows with a null id are never matched and have a null ``component_id``. Other columns are ignored. Empty input
    returns no rows. A very long text is hashed in its own batch, without truncation.
    """
    fingerprints = stage_as_parquet(
        documents.select(
            col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("bits")
        )
    )
    with Scratch(documents.sparkSession) as scratch:
        fingerprint_counts = (
            fingerprints.filter("id IS NOT NULL")
            .groupBy("bits")
            .agg(F.min("id").alias("id"), count("*").alias("n"))
        )
        distinct = scratch.table("distinct", lambda: fingerprint_counts)
        roots = connected_components(
            _find_near_duplicate_edges(
                distinct.select("bits"), max_distance, bucket_size, scratch
            )
        )
        with_roots = distinct.join(
            roots.withColumnRenamed("node", "bits"), "bits", "left"
        )
        duplicates = with_roots.filter("n > 1 OR root IS NOT NULL").withColumn(
            "root", coalesce("root", "bits")
        )
        members = scratch.table("members", lambda: duplicates)
        min_ids = members.groupBy("root").agg(F.min("id").alias("first_id"))
        components = stage_as_parquet(
            join_lookup(members, min_ids, ["root"], ROW_BYTES).select(
                "bits", "first_id"
            )
        )
    return join_lookup(
        fingerprints, components, ["bits"], ROW_BYTES, components.count()
    ).select(
        col("id").alias(id_col),
        col("bits").alias("fingerprint"),
        when(col("id").isNotNull(), coalesce("first_id", "id")).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options: int,
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all its columns.

    If several rows share that id, keep one with the lexicographically smallest text. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(
        documents, id_col=id_col, text_col=text_col, **options
    )
    affected_ids = stage_as_parquet(
        groups.groupBy(col(id_col).alias("id"))
        .agg(
            bool_or(col(id_col) == col("component_id")).alias("stays"),
            count("*").alias("n_rows"),
        )
        .filter("NOT stays OR n_rows > 1")
    )
    n_affected_ids, n_repeated_ids = affected_ids.agg(
        count("*"), count_if("stays")
    ).first()

    def filter_by_ids(ids: DataFrame, n_ids: int, how: str) -> DataFrame:
        return documents.join(
            broadcast_if_small(ids, n_ids), documents[id_col] == ids["id"], how
        )

    unaffected_rows = filter_by_ids(affected_ids, n_affected_ids, "left_anti")
    if not n_repeated_ids:
        return unaffected_rows
    repeated_rows = filter_by_ids(
        affected_ids.filter("stays"), n_repeated_ids, "left_semi"
    )
    deduplicated = repeated_rows.groupBy(col(id_col).alias("id")).agg(
        min_by(struct("*"), to_text(text_col)).alias("row")
    )
    return unaffected_rows.union(deduplicated.select("row.*"))


def fingerprint(text_col: str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash: the bits set in over half of the text's XXH64 shingle hashes, duplicates included.

    A shingle is ``shingle_words`` words (all words for shorter texts), joined by spaces, with ASCII letters lowercased.
    """

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            yield pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))

    return simhash(to_text(text_col))


def build_covering_masks(max_distance: int, seed: int = 0) -> list[int]:
    """Build ``2 ** (max_distance + 1) - 1`` signed masks such that any ``max_distance`` bits are unset in some mask.

    Each bit position is assigned a non-zero binary vector of length ``max_distance + 1``. The mask for a vector v sets
    the roughly 32 bits whose dot product with v is odd. Given fewer vectors than dimensions, some v is orthogonal to
    all of them.
    """
    vectors = np.arange(1, 2 ** (max_distance + 1))
    rng = np.random.default_rng(seed)
    bit_vectors = rng.permutation(np.resize(rng.permutation(vectors), FINGERPRINT_BITS))
    return _pack_bits(np.bitwise_count(vectors[:, None] & bit_vectors) % 2).tolist()


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count per text."""
    words = split_words(pc.ascii_lower(texts))
    all_words = build_list_array(words.values, [0, len(words.values)])
    joined = (
        pc.binary_join(all_words, pa.scalar(" ", pa.large_string()))[0]
        .as_buffer()
        .to_pybytes()
    )
    byte_offsets = lengths_to_offsets(byte_lengths(words.values) + 1)
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    bounds = zip(
        byte_offsets[starts].data,
        (byte_offsets[starts + np.repeat(widths, counts)] - 1).data,
    )
    digest = xxhash.xxh64_intdigest
    return (
        np.fromiter(
            (digest(joined[start:end], HASH_SEED) for start, end in bounds),
            "<u8",
            len(starts),
        ),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Eight bit positions are counted at once, one per byte of the sum. Chunks of 255 hashes prevent byte overflow.
    """
    n_chunks = -(-counts // 255)
    chunk_starts = np.repeat(
        lengths_to_offsets(counts)[:-1], n_chunks
    ) + 255 * concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_bit_counts = np.zeros((len(chunk_starts) + 1, FINGERPRINT_BITS), np.int64)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> shift) & 0x0101010101010101, chunk_starts)
        chunk_bit_counts[1:, shift::8] = sums.view(np.uint8).reshape(-1, 8)
    text_bit_counts = np.diff(
        chunk_bit_counts.cumsum(axis=0)[lengths_to_offsets(n_chunks)], axis=0
    )
    return _pack_bits(2 * text_bit_counts > counts[:, None])


def _find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as an all-pairs comparison.

    Oversized buckets are split with a new covering family, so every near-duplicate pair still shares a bucket.
    They are detected by sampling, before the shuffle that would send each to a single task.
    """
    sample_stride = max(1, bucket_size // 64)
    pending = fingerprints.withColumn("bucket", lit(0))
    final_entries = []
    for level in itertools.count():
        masked = pending.withColumn(
            "mask", explode(lit(build_covering_masks(max_distance, level)))
        )
        entries = masked.select(
            xxhash64("bucket", "mask", expr("bits & mask")).alias("bucket"), "bits"
        )
        sample_counts = (
            entries.filter(xxhash64("bits") % sample_stride == 0)
            .groupBy("bucket")
            .count()
        )
        # Fingerprints that differ only within the same max_distance bits may share a bucket at every level.
        is_oversized = col("count") * sample_stride > max(
            bucket_size, 2**max_distance * sample_stride
        )
        oversized_buckets = scratch.table(
            f"crowded-{level}", lambda: sample_counts.filter(is_oversized)
        )
        if not (n_oversized := oversized_buckets.count()):
            break
        flagged = join_lookup(
            entries, oversized_buckets, ["bucket"], ROW_BYTES, n_oversized
        )
        final_entries.append(flagged.filter("count IS NULL").drop("count"))
        pending = scratch.table(
            f"pending-{level}",
            lambda: flagged.filter("count IS NOT NULL").drop("count"),
        )
    buckets = (
        reduce(DataFrame.unionByName, final_entries, entries)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return buckets.mapInArrow(
        partial(_find_bucket_edges, max_distance=max_distance), EDGE_SCHEMA
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges within each bucket. A batch's last bucket is buffered because it may continue in the next."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["bits"].to_numpy()])
        last_start = np.searchsorted(buckets, buckets[-1])
        yield _find_spanning_edges(
            buckets[:last_start], fingerprints[:last_start], max_distance
        )
        buckets = buckets[last_start:]
        fingerprints = fingerprints[last_start:]
    yield _find_spanning_edges(buckets, fingerprints, max_distance)


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare the fingerprints within each bucket and return at most one edge per fingerprint."""
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    starts, lengths = find_runs(buckets)
    ends = np.repeat(starts + lengths, lengths)
    bits = fingerprints.view(np.uint64)
    rows = np.arange(len(fingerprints))
    for offset in range(1, lengths.max(initial=0)):
        rows = rows[rows + offset < ends[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        roots = merge_sets(roots, node_indices[matches], node_indices[matches + offset])
    return build_star_edges(nodes, roots)
