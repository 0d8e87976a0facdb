"""Exact BM25 top-k search over a sharded inverted index, running block-max WAND per shard and merging the results.

All shards are scored with corpus-wide statistics, so the merged ranking matches that of an unsharded index.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barsift.llm import arrays, wand
from barsift.llm.frames import to_text
from barsift.operators.ordering import get_top_n_per_key
from barsift.runtime import Scratch, stage_as_parquet

QUERY_BLOCK_BYTES = 16 * 2**20
# Growth factor for the number of shards searched. Each wave prunes with the top-k scores from earlier waves.
WAVE_GROWTH = 8

_HITS_SCHEMA = "query_id bigint, doc_id bigint, score double"


def build_index(
    documents: DataFrame,
    *,
    shard_bytes: int = 32 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index of documents with integer ids, one row per shard. Write it to Parquet before searching.

    Terms are lowercased runs of letters, combining marks and digits. Each partition builds its own shards of up to
    ``shard_bytes`` of text, so there is no shuffle and posting lists do not grow with the corpus.

    Null text is treated as empty: it counts as a document but matches nothing. Duplicate rows are indexed separately,
    and rows with a null id are dropped. Long texts are not truncated and get their own shard if necessary. Other
    columns are ignored. Empty input returns an empty index.
    """
    texts = _select_texts_with_ids(documents, id_col, text_col)
    shards = texts.mapInArrow(
        partial(_build_shards, shard_bytes=shard_bytes), wand.SHARD_SCHEMA
    )
    return shards.withColumn("draw", pmod(xxhash64("ids"), lit(2**30)) / 2**30)


def search(
    index: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    id_col: str = "query_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the top ``k`` matches per query as ``query_id``, ``rank_no`` (1-based), ``doc_id`` and ``score``.

    Each distinct query term contributes its BM25 weight, rounded to ``2 ** -30``. Ties are broken by ascending
    ``doc_id``. A match must share at least one term, so a null or empty query returns no rows. Queries are
    deduplicated by integer id, keeping the lexicographically greatest text, and those with a null id are dropped. Long
    queries are not truncated. Other columns are ignored. An empty index or query table returns no rows.
    """
    shard_stats = index.select(
        size("ids").alias("n"),
        expr("aggregate(lengths, 0L, (a, b) -> a + b)").alias("total"),
    )
    n_shards, n_docs, n_terms = shard_stats.agg(
        count("*"), F.sum("n"), F.sum("total")
    ).first()
    bm25 = wand.Bm25(n_docs or 0, n_terms / n_docs if n_terms else 1.0, k1, b)
    sort_order = [desc("score"), "doc_id"]
    with Scratch(index.sparkSession) as scratch:
        blocks = _build_query_blocks(
            _select_texts_with_ids(queries, id_col, text_col), index, scratch
        )
        top_hits = None
        for wave, (low, high) in enumerate(_iter_wave_ranges(n_shards)):
            wave_blocks = blocks.withColumn(
                "floors", array_repeat(lit(0.0), size("ids"))
            )
            if top_hits is not None:
                thresholds = top_hits.filter(col("rank_no") == k).select(
                    "query_id", "score"
                )
                wave_blocks = scratch.table(
                    f"asking-{wave}",
                    lambda: _lookup_array_values(blocks, "ids", thresholds, "floors"),
                )
            shards = index.filter((col("draw") >= low) & (col("draw") < high)).select(
                struct("*").alias("shard")
            )
            # Cross join every query block with every shard. Both sides are read from files, without a shuffle.
            shard_block_pairs = shards.join(
                wave_blocks.select(struct("*").alias("block")).hint(
                    "shuffle_replicate_nl"
                )
            )
            hits = shard_block_pairs.mapInArrow(
                partial(_search_shards, k=k, bm25=bm25), _HITS_SCHEMA
            )
            hits = (
                hits if top_hits is None else hits.unionByName(top_hits.drop("rank_no"))
            )
            top_hits = scratch.table(
                f"best-{wave}",
                lambda: get_top_n_per_key(hits, ["query_id"], sort_order, k),
            )
        return stage_as_parquet(
            top_hits.select("query_id", "rank_no", "doc_id", "score")
        )


def _select_texts_with_ids(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = rows.select(
        col(id_col).cast("bigint").alias("id"), to_text(text_col).alias("text")
    )
    return texts.filter("id IS NOT NULL")


def _iter_wave_ranges(n_shards: int) -> Iterator[tuple[float, float]]:
    """Yield the shard ``draw`` range of each wave. A wave of any size gives about ``WAVE_GROWTH * k`` hits per query."""
    low, high = 0.0, WAVE_GROWTH / max(n_shards, 1)
    while low < 1:
        yield low, high
        low, high = high, high * WAVE_GROWTH


def _build_query_blocks(
    queries: DataFrame, index: DataFrame, scratch: Scratch
) -> DataFrame:
    """Index the queries in shard format and add each term's corpus-wide document frequency as ``corpus_counts``."""
    texts = scratch.table(
        "queries", lambda: queries.groupBy("id").agg(F.max("text").alias("text"))
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    repartitioned = texts.repartition(-(-n_bytes // QUERY_BLOCK_BYTES))
    blocks = scratch.table(
        "blocks",
        lambda: build_index(
            repartitioned, shard_bytes=2 * QUERY_BLOCK_BYTES, id_col="id"
        ),
    )
    doc_freqs = (
        index.select(inline(arrays_zip("terms", "doc_counts")))
        .groupBy("terms")
        .sum("doc_counts")
    )
    return scratch.table(
        "counted",
        lambda: _lookup_array_values(blocks, "terms", doc_freqs, "corpus_counts"),
    )


def _lookup_array_values(
    blocks: DataFrame, keys_col: str, lookup: DataFrame, name: str
) -> DataFrame:
    """Add an array column with the value of each ``keys_col`` element in the two-column ``lookup``, defaulting to 0."""
    blocks = blocks.withColumn("block_id", col("ids")[0])
    keys = blocks.select("block_id", posexplode(keys_col).alias("place", "key"))
    key_values = keys.join(lookup.toDF("key", "value"), "key", "left").fillna(
        0, ["value"]
    )
    block_values = key_values.groupBy("block_id").agg(
        sort_array(collect_list(struct("place", "value"))).alias("found")
    )
    joined = blocks.join(block_values.hint("merge"), "block_id", "left")
    return joined.withColumn(name, coalesce("found.value", array())).drop(
        "block_id", "found"
    )


def _build_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Build shards from record batches, carrying rows that do not fill a shard over to the next batch."""
    min_doc_bytes = -(-shard_bytes // wand.MAX_SHARD_DOCS)
    buffered = None
    for batch in batches:
        rows = batch if buffered is None else pa.concat_batches([buffered, batch])
        *full_slices, remainder = arrays.slices_by_size(
            np.maximum(arrays.byte_lengths(rows["text"]), min_doc_bytes), shard_bytes
        )
        yield from (
            wand.build_shard(*rows[row_slice].columns) for row_slice in full_slices
        )
        buffered = rows[remainder]
    if buffered is not None:
        yield wand.build_shard(*buffered.columns)


def _search_shards(
    batches: Iterator[pa.RecordBatch], k: int, bm25: wand.Bm25
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, block in zip(batch["shard"], batch["block"]):
            arrays.release_free_memory()
            yield _search_shard(shard, block, k, bm25)


def _search_shard(
    shard: pa.StructScalar, block: pa.StructScalar, k: int, bm25: wand.Bm25
) -> pa.RecordBatch:
    query_terms = wand.terms_per_document(block)
    searcher = wand.ShardSearcher(
        shard, block["terms"].values, block["corpus_counts"].values.to_numpy(), bm25
    )
    query_indices, doc_ids, scores = searcher.top(
        query_terms, k, block["floors"].values.to_numpy()
    )
    return pa.record_batch(
        {
            "query_id": block["ids"].values.take(query_indices),
            "doc_id": doc_ids,
            "score": scores,
        }
    )
