"""Per-key row numbers, ranks and running totals that spread skewed keys across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    desc,
    greatest,
    isnull,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from barsift.operators.skew import block_rows, broadcast_if_small, find_skewed_keys
from barsift.runtime import stage_as_parquet

UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class Blocks:
    """Rows whose skewed keys are range-partitioned by ``order`` into blocks, numbered from 0 in the ``block`` column.

    Every other key has a single block, ``UNSPLIT_BLOCK``. A running total combines a window over each block with
    the carry-over from the key's preceding blocks.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    any_cut: bool
    null_cut: bool = False
    # If true, all keys are split, and each block ID identifies a partition that holds one time range.
    by_period: bool = False

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Blocks":
        """Split skewed keys at sampled quantiles of ``order_by``. Null is treated as a regular key."""
        skewed_keys = find_skewed_keys(df, keys)
        if skewed_keys is None:
            return cls(
                df.withColumn("block", lit(UNSPLIT_BLOCK)),
                keys,
                order_by,
                any_cut=False,
            )
        has_null = array_contains(array(*map(isnull, keys)), True)
        n_rows, null_safe = skewed_keys.agg(
            F.sum("key_rows"), bool_or(has_null)
        ).first()
        n_blocks = n_rows // block_rows(df.sparkSession)
        partitioned = _join_on_keys(
            df, skewed_keys, keys, "left_semi", null_safe
        ).repartitionByRange(n_blocks, *keys, *order_by)
        # Every query resamples the range bounds, so materialise the block IDs before using them.
        split_df = stage_as_parquet(
            partitioned.withColumn("block", spark_partition_id())
        )
        unsplit_df = _join_on_keys(
            df, skewed_keys, keys, "left_anti", null_safe
        ).withColumn("block", lit(UNSPLIT_BLOCK))
        return cls(
            unsplit_df.unionByName(split_df),
            keys,
            order_by,
            any_cut=True,
            null_cut=null_safe,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Blocks":
        """Apply a projection or filter, preserving the block assignments."""
        return replace(self, rows=func(self.rows))

    def running_counts(self, conditions: Mapping[str, Column]) -> DataFrame:
        """For each condition, add a per-key running count of matching rows, and their total as ``<name>_total``."""
        counts = {
            name: F.count(when(condition, 1)) for name, condition in conditions.items()
        }
        running_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols, carry_cols = {}, {}
        for name, count in counts.items():
            window_cols |= {
                name: count.over(running_window),
                f"{name}_total": count.over(total_window),
            }
            carry_cols[name] = F.sum(name).over(self._earlier_blocks())
            carry_cols[f"{name}_total"] = F.sum(name).over(
                Window.partitionBy(*self.keys)
            ) - col(name)
        return self._carry(
            window_cols,
            counts,
            carry_cols,
            lambda value, carry: value + coalesce(carry, lit(0)),
        )

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running_counts({name: lit(True)}).drop(f"{name}_total")

    def earlier_maxima(self, columns: Mapping[str, str]) -> DataFrame:
        """For each output name and source column, add the maximum over the key's preceding rows."""
        maxima = {name: F.max(column) for name, column in columns.items()}
        preceding_window = self._in_block().rowsBetween(Window.unboundedPreceding, -1)
        window_cols = {
            name: maximum.over(preceding_window) for name, maximum in maxima.items()
        }
        carry_cols = {name: F.max(name).over(self._earlier_blocks()) for name in maxima}
        return self._carry(window_cols, maxima, carry_cols, greatest)

    def last(self, n: int) -> DataFrame:
        """Return the last ``n`` rows for each key."""
        descending = [desc(column) for column in self.order]
        tails = get_top_n_per_key(self.rows, [*self.keys, "block"], descending, n)
        return (
            get_top_n_per_key(tails, self.keys, descending, n)
            if self.any_cut
            else tails
        ).drop("block", "rank_no")

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "block").orderBy(*self.order)

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _carry(
        self,
        window_cols: dict[str, Column],
        block_aggs: Mapping[str, Column],
        carry_cols: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Add ``window_cols``, combining each with the carry-over that ``carry_cols`` derives from ``block_aggs``."""
        df = self.rows.withColumns(window_cols)
        if not self.any_cut:
            return df.drop("block")
        block_key = [*self.keys, "block"]
        carry_df = (
            self.rows.filter(col("block") != UNSPLIT_BLOCK)
            .groupBy(*block_key)
            .agg(*(expr.alias(name) for name, expr in block_aggs.items()))
            .select(
                *block_key,
                struct(*(expr.alias(name) for name, expr in carry_cols.items())).alias(
                    "carried"
                ),
            )
        )
        return (
            _join_on_keys(
                df, broadcast_if_small(carry_df), block_key, "left", self.null_cut
            )
            .withColumns(
                {
                    name: combine(col(name), col(f"carried.{name}"))
                    for name in window_cols
                }
            )
            .drop("block", "carried")
        )


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on ``keys``, optionally null-safe. A null-safe join cannot reuse an existing partitioning by ``keys``."""
    if not null_safe:
        return left.join(right, list(keys), how)
    keyed_right = right.withColumn("whole_key", struct(*keys)).drop(*keys)
    return left.join(keyed_right, struct(*keys) == col("whole_key"), how).drop(
        "whole_key"
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based global row number, and the total row count as ``<name>_total``."""
    blocks = Blocks.cut(
        df.withColumn("everything", lit(True)), ["everything"], order_by
    )
    return blocks.running_counts({name: lit(True)}).drop("everything")


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank_no``. Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], *version_cols: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_cols``."""
    return get_top_n_per_key(
        df, keys, [desc(column) for column in version_cols], 1
    ).drop("rank_no")


def get_global_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows with ``rank_no`` as the first column. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )
