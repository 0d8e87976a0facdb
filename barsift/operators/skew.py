"""Skewed key detection and skew-tolerant joins."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from barsift.runtime import (
    checkpoint,
    get_file_bytes,
    estimate_input_bytes,
    stage_as_parquet,
)
from barsift.vocabulary import SEED

BLOCK_ROWS_SETTING = "spark.barsift.blockRows"
BROADCAST_BYTES_SETTING = "spark.barsift.broadcastBytes"

# Any key outside the top 100,000 holds less than 1/100,000 of the rows, so leaving it unsplit costs little.
MAX_SKEWED_KEYS = 100_000
# Approximate size of a row in Parquet. Skew detection is skipped for inputs under two blocks by this estimate.
STORED_ROW_BYTES = 24
# Rows sampled per block to estimate key sizes, which is accurate to within a few percent.
SAMPLE_ROWS_PER_BLOCK = 2_000
MIN_SLICE_ROWS = 1_000


def block_rows(spark: SparkSession) -> int:
    """Return the block size, in rows, used to split skewed keys."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, "250000"))


def repartition_by_block_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into one partition per block of input file data, but only if blocks outnumber cores.

    Spark uses a fixed shuffle partition count and coalesces by compressed size, so a task may sort millions of rows.
    """
    spark = df.sparkSession
    n_blocks = get_file_bytes(df) // (STORED_ROW_BYTES * block_rows(spark))
    return (
        df.repartition(n_blocks, *keys)
        if n_blocks > spark.sparkContext.defaultParallelism
        else df
    )


def fits_broadcast(spark: SparkSession, n_rows: int, row_bytes: int = 128) -> bool:
    return n_rows * row_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(64 * 2**20))
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table if it fits. Without ``n_rows``, it is checkpointed and counted first."""
    if n_rows is None:
        df = checkpoint(df)
        n_rows = df.count()
    return broadcast(df) if fits_broadcast(df.sparkSession, n_rows) else df


def map_broadcast_slices(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    n_rows: int | None = None,
) -> DataFrame:
    """Split a narrow table into broadcast-sized slices, apply ``transform`` to each and union the results.

    For an inner join on a low-cardinality key, scanning the large side once per slice is cheaper than shuffling it.
    """
    if n_rows is None:
        df = checkpoint(df)
        n_rows = df.count()
    n_slices = 1
    while n_rows > n_slices * MIN_SLICE_ROWS and not fits_broadcast(
        df.sparkSession, n_rows // n_slices
    ):
        n_slices *= 2
    slices = (
        df.filter(pmod(xxhash64(*df.columns), lit(n_slices)) == slice_id)
        for slice_id in range(n_slices)
    )
    return reduce(DataFrame.unionByName, map(transform, slices))


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return keys larger than two blocks and their ``key_rows``, with a broadcast hint, or None if there are none.

    Counts are estimated from a sample. They only affect how work is partitioned, never the results.
    """
    spark = df.sparkSession
    threshold = 2 * block_rows(spark)
    if estimate_input_bytes(df) < threshold * STORED_ROW_BYTES:
        return None
    fraction = min(1.0, SAMPLE_ROWS_PER_BLOCK / block_rows(spark))
    sizes = (
        df.select(*keys)
        .sample(fraction, SEED)
        .groupBy(*keys)
        .agg(ceil(count("*") / fraction).alias("key_rows"))
    )
    skewed_keys = (
        sizes.filter(col("key_rows") > threshold)
        .orderBy(desc("key_rows"))
        .limit(MAX_SKEWED_KEYS)
    )
    arrow_table = skewed_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(arrow_table, skewed_keys.schema))
        if arrow_table.num_rows
        else None
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` (one row per key), salting each skewed key of ``df`` in proportion to its size.

    The salt is a hash of the ``identity`` columns. Without them, rows may be exact duplicates, so salts are assigned
    round-robin and staged to Parquet to keep them stable across task retries.
    """
    skewed_keys = find_skewed_keys(df, keys)
    if skewed_keys is None:
        return df.join(lookup_df, list(keys), how)
    n_salts = expr(f"coalesce(key_rows DIV {block_rows(df.sparkSession)}, 1L)")

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        sizes = skewed_keys.select(struct(*keys).alias("heavy_key"), "key_rows")
        return side.join(sizes, struct(*keys) == col("heavy_key"), "left").select(
            *side.columns, salt.alias("salt")
        )

    if identity:
        salted = with_salt(df, pmod(xxhash64(*identity), n_salts))
    else:
        salted = stage_as_parquet(
            with_salt(df, monotonically_increasing_id() % n_salts)
        )
    replicated_lookup = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_bytes: int,
    n_rows: int | None = None,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join a lookup table, using a broadcast join if it fits and a salted join otherwise.

    ``lookup_df`` has one row of about ``row_bytes`` per key. Without ``n_rows``, it is checkpointed and counted first.
    Salts are hashed from the ``identity`` columns (all by default), or assigned round-robin if ``identity`` is empty.
    """
    if n_rows is None:
        lookup_df = checkpoint(lookup_df)
        n_rows = lookup_df.count()
    if fits_broadcast(df.sparkSession, n_rows, row_bytes):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return salted_join(
        df,
        lookup_df.hint("merge"),
        keys,
        identity=df.columns if identity is None else identity,
    )
