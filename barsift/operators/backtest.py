"""Backtest trading rules, with at most one open position per rule, target and instrument.

Whether a signal opens a trade depends on all earlier trades, but the only state a block of a long series needs is
how many more bars the current position stays open. Each block therefore computes an outcome for every signal that
could be its first trade, and these compact summaries are chained in order.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, explode, expr, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from barsift.operators.ordering import UNSPLIT_BLOCK, Blocks
from barsift.operators.skew import map_broadcast_slices
from barsift.vocabulary import HORIZONS

# A block's outcome if its first trade opens at bar ``first``. ``free`` is the earliest bar for the next entry.
_OUTCOME_TYPE = pa.struct(
    dict.fromkeys(("first", "free", "n_trades", "n_wins"), pa.int64())
    | dict.fromkeys(("total", "peak", "trough", "drawdown"), pa.float64())
    | {"last_entry": pa.timestamp("us")}
)
_SUMMARY_SCHEMA = pa.schema(
    {"symbol": pa.string(), "block": pa.int32(), "target": pa.string()}
    | dict.fromkeys(("mask", "numeric_mask", "n_bars", "n_signals"), pa.int64())
    | {"outcomes": pa.list_(_OUTCOME_TYPE)}
)

_INITIAL_STATE_SQL = """struct(0L AS free, 0L AS n_trades, 0L AS n_wins, 0D AS total_return, 0D AS peak, 0D AS max_drawdown,
    cast(NULL AS timestamp_ntz) AS last_entry)"""
_CHAIN_BLOCKS_SQL = f"""aggregate(blocks, {_INITIAL_STATE_SQL}, (state, block) -> transform(
    array(get(filter(block.outcomes, outcome -> outcome.first >= state.free), 0)),
    taken -> struct(
        coalesce(taken.free, state.free) - block.n_bars AS free,
        state.n_trades + coalesce(taken.n_trades, 0) AS n_trades,
        state.n_wins + coalesce(taken.n_wins, 0) AS n_wins,
        state.total_return + coalesce(taken.total, 0) AS total_return,
        greatest(state.peak, state.total_return + taken.peak) AS peak,
        greatest(state.max_drawdown, taken.drawdown, state.peak - state.total_return - taken.trough) AS max_drawdown,
        coalesce(taken.last_entry, state.last_entry) AS last_entry
    )
)[0])"""


def backtest(series: Blocks, rules: DataFrame) -> DataFrame:
    """Compute trade counts, return and drawdown for each rule (``combo`` and masks), target and symbol with a signal.

    The bars must include ``pattern``, ``nonzero`` and all targets. A trade earns its entry bar's target return, and
    the next can open once the target's horizon has elapsed. To avoid a cross join of bars and rules, each block is
    evaluated against the rule masks in batches small enough to broadcast.
    """

    def summarise_blocks(masks: DataFrame) -> DataFrame:
        rule_masks = [tuple(row) for row in masks.collect()]
        return series.rows.groupBy("symbol", "block").applyInArrow(
            lambda bars: _summarise_block(rule_masks, bars),
            from_arrow_schema(_SUMMARY_SCHEMA, prefer_timestamp_ntz=True),
        )

    summaries = map_broadcast_slices(
        rules.select("mask", "numeric_mask").distinct(), summarise_blocks
    )
    sorted_blocks = sort_array(
        collect_list(struct("block", "n_bars", "outcomes"))
    ).alias("blocks")
    result_columns = [
        f"traded.{name}"
        for name in ("n_trades", "n_wins", "total_return", "max_drawdown", "last_entry")
    ]
    return (
        summaries.groupBy("mask", "numeric_mask", "target", "symbol")
        .agg(F.sum("n_signals").alias("n_signals"), sorted_blocks)
        .where("n_signals > 0")
        .withColumn("traded", explode(array(expr(_CHAIN_BLOCKS_SQL))))
        .join(rules, ["mask", "numeric_mask"])
        .select("combo", "target", "symbol", "n_signals", *result_columns)
    )


def _summarise_block(rule_masks: Sequence[tuple[int, int]], bars: pa.Table) -> pa.Table:
    bars = bars.sort_by("bar_time")
    block_fields = {
        "symbol": bars["symbol"][0].as_py(),
        "block": bars["block"][0].as_py(),
        "n_bars": len(bars),
    }
    pattern, nonzero, times = (
        bars[name].cast(pa.int64()).to_numpy()
        for name in ("pattern", "nonzero", "bar_time")
    )
    returns = {target: bars[target].to_numpy() for target in HORIZONS}
    is_unsplit = block_fields["block"] == UNSPLIT_BLOCK
    summaries = []
    for mask, numeric_mask in rule_masks:
        matches = np.flatnonzero(
            (pattern & mask == mask) & (nonzero & numeric_mask == numeric_mask)
        )
        for target, horizon in HORIZONS.items():
            signals = matches[~np.isnan(returns[target][matches])]
            n_starts = min(
                len(signals),
                1 if is_unsplit else np.searchsorted(signals, horizon - 1) + 1,
            )
            outcomes = (
                _simulate_trade_chains(
                    signals, returns[target][signals], times, horizon, n_starts
                )
                if n_starts
                else []
            )
            rule_fields = {
                "mask": mask,
                "numeric_mask": numeric_mask,
                "target": target,
                "n_signals": len(signals),
            }
            summaries.append(block_fields | rule_fields | {"outcomes": outcomes})
    return pa.Table.from_pylist(summaries, _SUMMARY_SCHEMA)


def _simulate_trade_chains(
    signals: np.ndarray,
    returns: np.ndarray,
    times: np.ndarray,
    horizon: int,
    n_starts: int,
) -> list[tuple]:
    """Simulate the trade sequence from each of the first ``n_starts`` signals, using pointer doubling."""
    sentinel = len(signals)
    chains = np.arange(n_starts)[None]
    jump = np.append(np.searchsorted(signals, signals + horizon), sentinel)
    while chains[-1, 0] < sentinel:
        chains = np.vstack([chains, jump[chains]])
        jump = jump[jump]
    trade_returns = np.append(returns, 0.0)[chains]
    cum_returns = trade_returns.cumsum(axis=0)
    n_trades = (chains < sentinel).sum(axis=0)
    peaks = np.maximum.accumulate(np.maximum(cum_returns, 0))
    last_entries = signals[chains[n_trades - 1, np.arange(n_starts)]]
    counts = (
        signals[:n_starts],
        last_entries + horizon,
        n_trades,
        (trade_returns > 0).sum(axis=0),
    )
    return_stats = (
        cum_returns[-1],
        peaks[-1],
        cum_returns.min(axis=0),
        (peaks - cum_returns).max(axis=0),
    )
    return list(
        zip(
            *(
                column.tolist()
                for column in (*counts, *return_stats, times[last_entries])
            )
        )
    )
