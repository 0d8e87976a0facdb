"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

Each window has two independent 64-bit hashes: one selects its bucket, and the other identifies it within the bucket.
The bucket count grows with the corpus, so the false positive probability stays near 1e-13 at any scale, and there are
no false negatives. Windows are shuffled as arrays, at about ten bytes each.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from barsift.llm import arrays
from barsift.llm.arrays import (
    Words,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
    split_words,
)
from barsift.llm.frames import nest, to_text, unnest
from barsift.runtime import get_shuffle_partitions, stage_as_parquet

# Odd bases for the two polynomial hashes modulo 2 ** 64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Bytes of input text per pre-aggregation batch, per bucket and per shuffle partition.
BATCH_BYTES = 6 * 2**20
BUCKET_BYTES = 6 * 2**20
PARTITION_BYTES = 96 * 2**20
# Maximum destinations per batch, to avoid fragmenting its arrays. Larger bucket counts use a two-stage shuffle.
MAX_FAN_OUT = 4096
# Size of the bitmap filter for ids with duplicate windows. A false positive only sends an extra row through the join.
BITMAP_BITS = 2**26

_BLOCKS_SCHEMA = "bucket bigint, is_later boolean, hashes array<bigint>, ids array<bigint>, steps array<int>"


def remove_repeated_passages(
    documents: DataFrame,
    *,
    window_words: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller integer id.

    Windows are matched on the original input, and the remaining text keeps its whitespace. Adds ``n_words`` (before
    removal), ``n_removed`` and ``removed_spans``, the maximal ``[start, end)`` intervals of removed words.

    All rows are returned, even if all their text is removed. Null text has no words and stays null. Repeats within a
    text or between rows with the same id are not removed. Rows with a null id are excluded from matching. A very long
    text is hashed in its own batch without truncation, using about 100 bytes of memory per word. Existing columns with
    the output names are overwritten. Empty input returns an empty DataFrame.
    """
    ids = col(id_col).cast("bigint")
    texts = documents.select(ids.alias("id"), to_text(text_col).alias("text")).filter(
        "id IS NOT NULL"
    )
    duplicates = stage_as_parquet(_find_duplicate_windows(texts, window_words))
    result_schema = f"`{text_col}` string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"

    @arrow_udf(result_schema)
    def remove_passages(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, hashes, is_null in batches:
            for row_slice in arrays.slices_by_size(
                arrays.byte_lengths(texts), arrays.SLICE_BYTES
            ):
                cleaned, *stats = _remove_windows(
                    texts[row_slice], hashes[row_slice], window_words
                )
                cleaned = pc.if_else(is_null[row_slice], None, cleaned.cast(texts.type))
                yield pa.StructArray.from_arrays(
                    [cleaned, *stats],
                    [text_col, "n_words", "n_removed", "removed_spans"],
                )

    with_hashes = _join_duplicate_hashes(nest(documents, id=ids), duplicates)
    original_text = col("row")[text_col]
    return unnest(
        with_hashes,
        remove_passages(
            to_text(original_text), coalesce("hashes", array()), original_text.isNull()
        ),
    )


def _join_duplicate_hashes(rows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Left-join the duplicate hashes, using a broadcast bitmap filter to shuffle only rows that may match."""
    slot = f"pmod(xxhash64(id), {BITMAP_BITS})"
    word_index = expr(f"{slot} DIV 64 AS word")
    bit_mask = expr(f"shiftleft(1L, int({slot} % 64))")
    bitmap = broadcast(
        duplicates.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    )
    indexed_rows = rows.select("*", word_index)
    is_bit_set = col("bits").bitwiseAND(bit_mask) != 0
    candidates, unmatched = (
        indexed_rows.join(
            bitmap.toDF("marks", "bits"),
            (col("word") == col("marks")) & is_bit_set,
            how,
        )
        for how in ("left_semi", "left_anti")
    )
    return candidates.join(duplicates.hint("merge"), "id", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def _find_duplicate_windows(texts: DataFrame, width: int) -> DataFrame:
    """Return, for each ``id``, the distinct ``hashes`` of its windows that also occur under a smaller id."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_partitions = max(
        get_shuffle_partitions(texts.sparkSession), -(-n_bytes // PARTITION_BYTES)
    )
    n_buckets = n_partitions * -(-n_bytes // (n_partitions * BUCKET_BYTES))
    span = -(-n_buckets // MAX_FAN_OUT)
    blocks = texts.mapInArrow(
        partial(_partition_windows, width=width, n_buckets=n_buckets, span=span),
        _BLOCKS_SCHEMA,
    )
    if span > 1:
        # Each group covers ``span`` adjacent buckets. Salting keeps it to about the size of a single bucket.
        salted = blocks.withColumn("salt", pmod(xxhash64(col("ids")[0]), lit(span)))
        group_cols = ["bucket", "is_later", "salt"]
        blocks = (
            salted.repartition(n_partitions, *group_cols)
            .groupBy(*group_cols)
            .applyInArrow(_repartition_blocks, _BLOCKS_SCHEMA)
        )
    with_partition_id = blocks.withColumn(
        "partition", (col("bucket") % n_partitions).cast("int")
    )
    buckets = with_partition_id.repartitionById(n_partitions, "partition").groupBy(
        "partition", "bucket"
    )
    duplicates = buckets.applyInArrow(_find_bucket_duplicates, "id bigint, hash bigint")
    return duplicates.groupBy("id").agg(collect_set("hash").alias("hashes"))


def _window_hashes(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the text index, starting word index and two rolling hashes of every window.

    With prefix sums of ``word * base ** position``, each hash takes one subtraction and one multiplication.
    """
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(zero_copy_only=False))
    )
    counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = []
    for base, word_hashes in zip(
        HASH_BASES, np.frombuffer(digests, "<u8").reshape(-1, 2).T
    ):
        powers, inverse_powers = (
            np.full(len(encoded), pow(base, exponent, 2**64), np.uint64).cumprod()
            for exponent in (1, -1)
        )
        prefix_sums = np.zeros(len(encoded) + 1, np.uint64)
        np.cumsum(word_hashes[encoded.indices.to_numpy()] * powers, out=prefix_sums[1:])
        hashes.append(
            (
                (prefix_sums[starts + width] - prefix_sums[starts])
                * inverse_powers[starts]
            ).view(np.int64)
        )
    return lengths_to_parent_indices(counts), starts, hashes


def _mark_occurrences(
    hashes: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each hash under its smallest id, and all occurrences under larger ids."""
    order = np.argsort(hashes)
    starts, counts = find_runs(hashes[order])
    repeated_indices = order[concat_ranges(starts[counts > 1], counts[counts > 1])]
    counts = counts[counts > 1]
    is_later = ids[repeated_indices] > np.repeat(
        np.minimum.reduceat(ids[repeated_indices], lengths_to_offsets(counts)[:-1]),
        counts,
    )
    min_id_indices = repeated_indices[~is_later]
    first_mask = np.ones(len(hashes), bool)
    later_mask = np.zeros(len(hashes), bool)
    first_mask[repeated_indices] = False
    first_mask[min_id_indices[find_runs(hashes[min_id_indices])[0]]] = True
    later_mask[repeated_indices[is_later]] = True
    return first_mask, later_mask


def _partition_windows(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int, span: int
) -> Iterator[pa.RecordBatch]:
    """Bucket the windows, sending each hash to its bucket once per batch to avoid skew from common passages.

    Occurrences under larger ids are already known to be duplicates, so they are bucketed by id and passed through.
    """
    for batch in batches:
        for row_slice in arrays.slices_by_size(
            arrays.byte_lengths(batch["text"]), BATCH_BYTES
        ):
            text_indices, _, (hashes, bucket_hashes) = _window_hashes(
                split_words(batch["text"][row_slice]), width
            )
            ids = batch["id"][row_slice].to_numpy()[text_indices]
            for is_later, mask in enumerate(_mark_occurrences(hashes, ids)):
                bucket_keys = (
                    ids[mask].view(np.uint64) * HASH_BASES[0]
                    if is_later
                    else bucket_hashes[mask].view(np.uint64)
                )
                yield _blocks(
                    ((bucket_keys >> 24) % n_buckets).view(np.int64),
                    span,
                    bool(is_later),
                    hashes[mask],
                    ids[mask],
                )


def _repartition_blocks(blocks: pa.Table) -> pa.Table:
    hashes, ids, bucket_offsets = (
        arrays.flatten_list_array(blocks[name].combine_chunks())[0]
        for name in ("hashes", "ids", "steps")
    )
    buckets = blocks["bucket"][0].as_py() + bucket_offsets.astype(np.int64)
    return pa.table(_blocks(buckets, 1, blocks["is_later"][0].as_py(), hashes, ids))


def _blocks(
    buckets: np.ndarray, span: int, is_later: bool, hashes: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Pack windows into one row per ``span`` buckets.

    If ``span > 1``, ``steps`` holds each window's offset from the row's first bucket. Document order is preserved so
    that the ids compress well.
    """
    sort_keys = np.sort(
        (buckets if span == 1 else buckets // span) << 32 | np.arange(len(buckets))
    )
    span_indices = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    starts, counts = find_runs(span_indices)
    columns = {
        "bucket": span_indices[starts] * span,
        "is_later": np.full(len(starts), is_later),
    }
    columns["hashes"], columns["ids"] = (
        build_list_array(values[order], lengths_to_offsets(counts))
        for values in (hashes, ids)
    )
    columns["steps"] = pa.nulls(len(starts), pa.list_(pa.int32()))
    if span > 1:
        columns["steps"] = build_list_array(
            np.int32(buckets[order] % span), lengths_to_offsets(counts)
        )
    return pa.record_batch(columns)


def _find_bucket_duplicates(blocks: pa.Table) -> pa.Table:
    (hashes, offsets), (ids, _) = (
        arrays.flatten_list_array(blocks[name].combine_chunks())
        for name in ("hashes", "ids")
    )
    is_duplicate = np.repeat(blocks["is_later"].to_numpy(), np.diff(offsets))
    needs_check = ~is_duplicate
    is_duplicate[needs_check] = _mark_occurrences(
        hashes[needs_check], ids[needs_check]
    )[1]
    return pa.table({"id": ids[is_duplicate], "hash": hashes[is_duplicate]})


def _remove_windows(
    texts: pa.Array, duplicate_hashes: pa.ListArray, width: int
) -> list[pa.Array]:
    """Remove duplicate windows. Return the cleaned texts, original and removed word counts, and removed intervals."""
    words = split_words(texts)
    text_indices, starts, ends = _removal_intervals(texts, duplicate_hashes, width)
    data, offsets = arrays.get_string_buffers(texts)
    positions = np.append(words.positions, len(data))
    byte_starts = positions[words.offsets[text_indices] + starts]
    n_bytes = (
        np.minimum(
            positions[words.offsets[text_indices] + ends], offsets[text_indices + 1]
        )
        - byte_starts
    )
    interval_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return [
        arrays.build_string_array(
            np.delete(data, concat_ranges(byte_starts, n_bytes)),
            offsets - lengths_to_offsets(n_bytes)[interval_offsets],
        ),
        pa.array(np.diff(words.offsets)),
        pa.array(np.diff(lengths_to_offsets(ends - starts)[interval_offsets])),
        build_list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
            interval_offsets,
        ),
    ]


def _removal_intervals(
    texts: pa.Array, duplicate_hashes: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent duplicate windows. Return each interval's text index, start and exclusive end."""
    target_hashes, offsets = arrays.flatten_list_array(duplicate_hashes)
    affected_indices = np.flatnonzero(np.diff(offsets))
    words = split_words(texts.take(affected_indices))
    local_indices, starts, (hashes, _) = _window_hashes(words, width)
    text_indices = affected_indices[local_indices]
    starts = starts - words.offsets[local_indices]
    # Salt each hash with its text index to prevent matches across texts.
    is_match = np.isin(
        hashes + text_indices,
        target_hashes + lengths_to_parent_indices(np.diff(offsets)),
    )
    text_indices = text_indices[is_match]
    starts = starts[is_match]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (text_indices[1:] != text_indices[:-1]) | (
        starts[1:] > starts[:-1] + width
    )
    return (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + width,
    )
