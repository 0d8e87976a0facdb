"""Compute digests of texts that are too large to concatenate in a single row."""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_schema

_KEYS_PER_BATCH = 10_000


def sha256_of_parts(
    parts: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    text: Column,
    separator: str,
) -> DataFrame:
    """Return the hex ``sha256`` of each key's texts, sorted by ``order_by`` and joined with ``separator``.

    SHA-256 cannot be parallelised, so a single task streams all of a key's parts, holding one batch at a time.
    """
    keyed_df = parts.select(
        struct(*keys).alias("key"),
        order_by.alias("place"),
        text.cast("binary").alias("text"),
    )
    schema = keyed_df.select("key", lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            key=itemgetter("key"),
        ):
            digest = hashlib.sha256()
            for index, row in enumerate(group):
                digest.update(separator.encode() if index else b"")
                digest.update(row["text"])
            yield {"key": key, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(rows, arrow_schema)
            for rows in batched(iter_digests(batches), _KEYS_PER_BATCH)
        )

    sorted_df = keyed_df.repartition("key").sortWithinPartitions("key", "place")
    return sorted_df.mapInArrow(hash_partition, schema).select("key.*", "sha256")
