"""Pairwise rank correlations over the full dataset, without sorting or shuffling its rows."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsift.operators.splits import is_sampled
from barsift.runtime import share
from barsift.sources.tables import create_local_table

# Quantile cut points per column, and the approximate sample size for them. A value equal to a cut gets its own bin.
CUTS, CUT_ROWS = 4096, 32_768
DECIMALS = 9

_CORRELATIONS_SCHEMA = (
    "column_a string, column_b string, n_rows bigint, rank_correlation double"
)
_N_BINS = 2 * CUTS + 1
# A slot index comes from the sign, the exponent and the top eight mantissa bits of a float32.
_SLOT_BITS = 17


class _CutPoints:
    """A column's sorted, distinct cut points, with a guide table (Chen and Asau, 1974) to avoid most binary searches.

    A value's offset from the median cut determines its slot, and the table stores the number of cuts in lower slots.
    """

    def __init__(self, cuts: np.ndarray):
        self._cuts = cuts[~np.isnan(cuts)]
        finite = cuts[np.isfinite(cuts)]
        self._middle = finite[len(finite) // 2] if len(finite) else 0.0

    def bins_of(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index: twice the number of cuts below it, plus one if it equals a cut."""
        padded_cuts = np.append(self._cuts, np.nan)
        n_below = (
            self._guide.take(self._slots(values))
            if len(self._cuts) > 2
            else np.zeros(len(values), np.intp)
        )
        n_below = n_below.astype(np.intp, copy=False)
        for _ in range(2):
            n_below += padded_cuts.take(n_below) < values
        unresolved = np.flatnonzero(~(values <= padded_cuts.take(n_below)))
        n_below[unresolved] = np.searchsorted(self._cuts, values[unresolved])
        return 2 * n_below + (padded_cuts.take(n_below) == values)

    @cached_property
    def _guide(self) -> np.ndarray:
        slot_counts = np.bincount(self._slots(self._cuts), minlength=2**_SLOT_BITS)
        return (slot_counts.cumsum() - slot_counts).astype(
            np.min_scalar_type(len(self._cuts))
        )

    def _slots(self, values: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            # Adding zero turns -0.0 into 0.0.
            bits = ((values - self._middle).astype(np.float32) + 0).view(np.int32)
        sortable_bits = bits ^ (bits >> 31 & 2**31 - 1)
        return (sortable_bits >> 32 - _SLOT_BITS) + 2 ** (_SLOT_BITS - 1)


def compute_rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's correlation for each pair of null-free ``columns`` of stored bars; null if either is constant.

    Values are rounded to nine decimals, and ties get their average rank. The first pass builds a histogram per
    column, which gives each bin's average rank, and the second sums the rank products. Only values between adjacent
    cuts are incorrectly treated as ties, which changes a coefficient by well under 0.001 regardless of the row count.
    """
    spark = df.sparkSession
    names = sorted(columns)
    n_rows = df.count()
    if not n_rows:
        return create_local_table(spark, [], _CORRELATIONS_SCHEMA)
    sample_table = df.filter(is_sampled(CUT_ROWS, n_rows)).select(*names).toArrow()
    sorted_sample = np.sort(list(map(_round_values, sample_table.columns)))
    quantiles = sorted_sample[
        :, np.arange(CUTS) * (sorted_sample.shape[1] - 1) // (CUTS - 1)
    ]
    get_cut_points = share(
        spark, [_CutPoints(np.unique(column)) for column in quantiles]
    )

    def bin_columns(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            cut_points.bins_of(_round_values(column))
            for column, cut_points in zip(batch.columns, get_cut_points())
        )

    def accumulate_bin_counts(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for histogram, bins in zip(totals, bin_columns(batch)):
            batch_counts = np.bincount(bins)
            histogram[: len(batch_counts)] += batch_counts

    values_df = df.select(*names)
    counts = _accumulate_batches(
        values_df, (len(names), _N_BINS), accumulate_bin_counts
    )
    centred_ranks = (counts.cumsum(axis=1) - counts / 2) / n_rows - 0.5
    get_ranks = share(spark, centred_ranks)

    def accumulate_rank_products(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        batch_ranks = np.empty((len(names), len(batch)))
        for column_idx, bins in enumerate(bin_columns(batch)):
            batch_ranks[column_idx] = get_ranks()[column_idx].take(bins)
        totals += batch_ranks @ batch_ranks.T

    sums = _accumulate_batches(
        values_df, (len(names), len(names)), accumulate_rank_products
    )
    has_variance = counts.max(axis=1) < n_rows
    norms = np.sqrt(np.where(has_variance, sums.diagonal(), 1))
    coefficients = (sums / np.outer(norms, norms)).clip(-1, 1).round(DECIMALS)
    pairs = [
        {"column_a": names[a], "column_b": names[b], "n_rows": n_rows}
        | {
            "rank_correlation": (
                coefficients[a, b] if has_variance[a] and has_variance[b] else None
            )
        }
        for a, b in combinations(range(len(names)), 2)
    ]
    return create_local_table(spark, pairs, _CORRELATIONS_SCHEMA)


def _round_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Round to ``DECIMALS`` places, skipping very large values, which have no fractional part and could overflow."""
    values = column.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(
        np.abs(values) < 2**52, values.clip(-(2**52), 2**52).round(DECIMALS), values
    )


def _accumulate_batches(
    df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[pa.RecordBatch, np.ndarray], None],
) -> np.ndarray:
    """Sum all batches into an array of the given ``shape``. ``accumulate`` adds one batch to the totals in place."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            accumulate(batch, totals)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals.take(nonzero_indices)}
        )

    sparse_totals = (
        df.mapInArrow(aggregate_partition, "cell bigint, total double")
        .groupBy("cell")
        .agg(F.sum("total"))
        .toArrow()
    )
    return np.bincount(
        *map(np.asarray, sparse_totals.columns), shape[0] * shape[1]
    ).reshape(shape)
