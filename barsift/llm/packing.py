"""Pack documents into training sequences by concatenating their tokens and splitting at fixed intervals.

The first pass tokenizes each partition and stages it with partition-local offsets. Prefix sums over the per-partition
token counts convert these to global offsets, and the second pass splits at sequence boundaries. No tokens are shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    substring,
    when,
)

from barsift.llm import arrays
from barsift.llm.frames import to_text
from barsift.llm.tokenizing import LibraryEncoder, WordwiseEncoder, read_tokenizer_file
from barsift.operators.skew import broadcast_if_small
from barsift.runtime import cache_per_worker, stage_as_parquet

ID_TYPE = np.dtype("<u4")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    sequence_length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it at sequence boundaries, returning one row per segment.

    Each segment has its document's id and ``doc_tokens``, its ``start`` in the document, its ``length``, its
    ``sequence_id``, its ``offset`` in that sequence, and ``token_bytes`` (token ids as little-endian uint32). Only the
    last sequence can be partial. Documents are packed in partition order. Once staged, that order is stable across
    task retries.

    Null text is treated as empty and yields only ``end_id``. Duplicate rows and rows with a null id are packed like
    any other. Very long texts are tokenized in chunks aligned to the tokenizer's word boundaries and span as many
    sequences as needed. Other columns are ignored; empty input produces no rows.
    """
    encoder_of_worker = cache_per_worker(
        documents.sparkSession, text_encoder, read_tokenizer_file(tokenizer_file)
    )
    texts = documents.select(col(id_col).alias("id"), to_text(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, partition int, local_start long, n long, tokens binary"
    tokenized = stage_as_parquet(
        texts.mapInArrow(
            partial(_tokenize, encoder_of_worker=encoder_of_worker, end_id=end_id),
            schema,
        )
    )

    # This global window processes only one row per partition, not one per document.
    preceding_window = Window.orderBy("partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = tokenized.groupBy("partition").agg(F.sum("n").alias("total"))
    partition_offsets = partition_totals.select(
        "partition",
        coalesce(F.sum("total").over(preceding_window), lit(0)).alias("base"),
    )
    with_offsets = tokenized.join(
        broadcast_if_small(partition_offsets), "partition"
    ).withColumn("first", expr("base + local_start"))

    sequence_ids = expr(
        f"sequence(first DIV {sequence_length}, (first + n - 1) DIV {sequence_length})"
    )
    sequence_start = col("sequence_id") * sequence_length
    global_start = greatest("first", sequence_start)
    start = global_start - col("first")
    length = least(expr("first + n"), sequence_start + sequence_length) - global_start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        col("id").alias(id_col),
        start.alias("start"),
        length.alias("length"),
        col("n").alias("doc_tokens"),
        "sequence_id",
        (global_start - sequence_start).alias("offset"),
        substring(
            "tokens", start * ID_TYPE.itemsize + 1, length * ID_TYPE.itemsize
        ).alias("token_bytes"),
    )


def assemble_sequences(
    segments: DataFrame,
    *,
    sequence_length: int = 1024,
    pad_id: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Aggregate segments to one row per sequence: ``sequence_id``, ``n_tokens``, ``input_ids`` and ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two. Other columns are ignored;
    empty input produces no rows.
    """

    @arrow_udf("array<int>")
    def unpack_token_ids(token_bytes: pa.Array) -> pa.Array:
        data, offsets = arrays.get_string_buffers(token_bytes)
        return arrays.build_list_array(
            data.view(ID_TYPE).astype(np.int32), offsets // ID_TYPE.itemsize
        )

    boundary = struct("offset", "length", "start", id_col).alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").cast("int").alias("n_tokens"),
        sort_array(collect_list(struct(boundary, "token_bytes"))).alias("pieces"),
    )
    sequence_bytes = aggregate(
        "pieces.token_bytes", lit(b""), lambda acc, x: concat(acc, x)
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(
            unpack_token_ids(sequence_bytes), array_repeat(lit(pad_id), pad_length)
        ).alias("input_ids"),
        col("pieces.boundary").alias("boundaries"),
    )


def text_encoder(definition: bytes) -> WordwiseEncoder:
    return WordwiseEncoder(definition, LibraryEncoder(definition).encode)


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder_of_worker: Callable[[], WordwiseEncoder],
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = encoder_of_worker()
    partition_id = TaskContext.get().partitionId()
    local_offset = 0
    for batch in batches:
        arrays.release_free_memory()
        for chunk in arrays.slices_by_size(
            arrays.byte_lengths(batch["text"]), arrays.SLICE_BYTES // 2
        ):
            token_ids, offsets = arrays.flatten_list_array(
                encoder.encode(batch["text"][chunk])
            )
            token_ids = np.insert(token_ids.astype(ID_TYPE), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "id": batch["id"][chunk],
                    "partition": np.full(len(offsets) - 1, partition_id, np.int32),
                    "local_start": local_offset + offsets[:-1],
                    "n": np.diff(offsets),
                    "tokens": arrays.build_string_array(
                        token_ids, ID_TYPE.itemsize * offsets, pa.large_binary()
                    ).cast(pa.binary()),
                }
            )
            local_offset += offsets[-1]
    arrays.release_free_memory()
