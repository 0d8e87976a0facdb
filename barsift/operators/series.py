"""Partition bars into per-symbol time series for row-based window functions.

Partitioning a window by symbol alone would send the busiest instrument to a single task. Long series are therefore
split into blocks of whole time buckets, and each block also gets a copy of the neighbouring buckets its windows
need. The overlap is derived from the bar count per bucket, so results are exact across gaps of any length.
Incremental jobs use the same counts to find the buckets affected by a late-arriving bar.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, lit, max_by

from barsift.operators.ordering import UNSPLIT_BLOCK, Blocks, get_latest_per_key
from barsift.operators.skew import (
    block_rows,
    broadcast_if_small,
    find_skewed_keys,
    repartition_by_block_size,
)
from barsift.runtime import checkpoint
from barsift.vocabulary import SESSIONS

SERIES_WINDOW = "PARTITION BY symbol, block ORDER BY bar_time"
SESSION_WINDOW = "PARTITION BY symbol, block, session_no ORDER BY bar_time"

SESSION_NO = "CASE {} END".format(
    " ".join(
        f"WHEN bar_hour BETWEEN {first_hour} AND {last_hour} THEN {session_no}"
        for session_no, (first_hour, last_hour) in enumerate(SESSIONS.values())
    )
)
SESSION_COUNTS = tuple(f"n_{session}" for session in SESSIONS)
DAY_MICROS = 86_400_000_000
# Trade-off: each block duplicates a few days on both sides of its period, and each task writes one file per week.
PERIOD_WEEKS = 8

# The timestamp comes first because Spark sorts fastest when the leading column has high cardinality.
_TIME_FIRST_BAR_KEY = ["bar_time", "symbol"]
# The Unix epoch was a Thursday; offset by 3 days so that periods start on Mondays.
_PERIOD = f"floor((bucket + 3) / {7 * PERIOD_WEEKS})"


@dataclass(frozen=True)
class Reach:
    """A computation's lookback and lookahead in bars, over the whole series and within the bar's own session."""

    behind: int = 0
    ahead: int = 0
    session_behind: int = 0
    session_ahead: int = 0

    @property
    def uses_sessions(self) -> bool:
        """Whether per-session windows are used, which requires a ``session_no`` column."""
        return bool(self.session_behind or self.session_ahead)

    def mirrored(self) -> "Reach":
        """Swap lookback and lookahead, giving the range of bars that depend on a given bar."""
        return Reach(self.ahead, self.behind, self.session_ahead, self.session_behind)

    def per_count(self) -> dict[str, tuple[int, int]]:
        """Map each required bucket count column to its (lookback, lookahead)."""
        spans = {"n_bars": (self.behind, self.ahead)}
        if self.uses_sessions:
            spans |= dict.fromkeys(
                SESSION_COUNTS, (self.session_behind, self.session_ahead)
            )
        return spans


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the most recently received row per symbol and timestamp. Bars with a null timestamp are dropped."""
    return get_latest_per_key(
        _repartition_by_bar_key(bars.filter("bar_time IS NOT NULL")),
        _TIME_FIRST_BAR_KEY,
        "bar_id",
    )


def time_bucket(width: str | None = None) -> Column:
    """Return the bucket index of ``bar_time`` since the epoch, in days or in intervals of ``width`` microseconds."""
    if width is None:
        return expr("bigint(unix_date(date(bar_time)))")
    return expr(
        f"(bar_time - TIMESTAMP_NTZ '1970-01-01 00:00:00') DIV INTERVAL 1 MICROSECOND DIV {width}"
    )


def count_bars_per_bucket(
    deduped: DataFrame, reach: Reach, *extra_aggs: Column, width: str | None = None
) -> DataFrame:
    """Count deduplicated bars per symbol and ``bucket``, adding per-session counts if ``reach`` uses sessions."""
    counts = {"n_bars": "count(*)"} | {
        name: f"count_if(session_no = {i})" for i, name in enumerate(SESSION_COUNTS)
    }
    return deduped.groupBy("symbol", time_bucket(width).alias("bucket")).agg(
        *(expr(f"{counts[name]} AS {name}") for name in reach.per_count()), *extra_aggs
    )


def as_series(bars: DataFrame, reach: Reach) -> Blocks:
    """Deduplicate bars and split them into blocks in which windows up to ``reach`` are exact for ``own`` rows.

    Rows where ``own`` is false are overlap copied from a neighbouring block; drop them after applying the windows.
    Deduplication shares its shuffle and sort with those windows.
    """
    valid_bars = bars.filter("bar_time IS NOT NULL")
    unsplit_cols = {"block": lit(UNSPLIT_BLOCK), "own": lit(True)}
    if reach == Reach():
        return Blocks(
            deduplicate_bars(bars).withColumns(unsplit_cols),
            ["symbol"],
            ["bar_time"],
            any_cut=False,
        )
    skewed_symbols = find_skewed_keys(bars, ["symbol"])
    df = (
        valid_bars.withColumns(unsplit_cols)
        if skewed_symbols is None
        else _split_into_overlapping_blocks(valid_bars, skewed_symbols, reach)
    )
    df = repartition_by_block_size(
        df, ["symbol"] if skewed_symbols is None else ["symbol", "block"]
    )
    return Blocks(
        _drop_superseded_versions(df),
        ["symbol"],
        ["bar_time"],
        any_cut=skewed_symbols is not None,
    )


def partition_by_period(bars: DataFrame, reach: Reach) -> Blocks:
    """Like ``as_series``, but co-locate the same few weeks of many series, so writing by week needs no shuffle.

    Falls back to ``as_series`` if the input is small or a single day of one series exceeds the block size.
    """
    spark = bars.sparkSession
    bucketed = bars.filter("bar_time IS NOT NULL").withColumn("bucket", time_bucket())
    repartitioned = repartition_by_block_size(bucketed, ["symbol", "bucket"])
    if repartitioned is bucketed:
        return as_series(bars, reach)
    session_aggs = (
        [max_by("session_no", "bar_id").alias("session_no")]
        if reach.uses_sessions
        else []
    )
    deduped = repartitioned.groupBy("symbol", "bucket", "bar_time").agg(
        expr("count(*) AS n_rows"), *session_aggs
    )
    daily_counts = checkpoint(
        count_bars_per_bucket(
            deduped, reach, F.sum("n_rows").alias("n_rows")
        ).withColumn("period", expr(_PERIOD))
    )
    n_rows, max_daily_rows = daily_counts.selectExpr(
        "sum(n_rows)", "max(n_rows)"
    ).first()
    if not n_rows or max_daily_rows > block_rows(spark):
        return as_series(bars, reach)
    n_blocks = max(
        spark.sparkContext.defaultParallelism, ceil(n_rows / block_rows(spark))
    )
    block_ranges = broadcast_if_small(
        _assign_days_to_blocks(daily_counts, reach, ceil(n_rows / n_blocks))
    )
    join_cond = expr(
        f"symbol <=> of_symbol AND {_PERIOD} = period AND bucket BETWEEN first_bucket AND last_bucket"
    )
    df = bucketed.join(block_ranges, join_cond).select(*bars.columns, "block", "own")
    latest = _drop_superseded_versions(df.repartitionById(n_blocks, "block"))
    return Blocks(latest, ["symbol"], ["bar_time"], any_cut=True, by_period=True)


def find_days_to_recompute(bucket_counts: DataFrame, reach: Reach) -> DataFrame:
    """Return the buckets that depend on a ``touched`` bucket (flagged ``affected``), plus all buckets they read."""
    time_window = "OVER (PARTITION BY symbol ORDER BY bucket)"

    def build_dependency_predicate(flag_col: str, reach: Reach) -> str:
        conditions = [flag_col]
        for count_col, (lookback, lookahead) in reach.per_count().items():
            start = f"({count_col}_so_far - {count_col})"
            end = f"{count_col}_so_far"
            gap_to_next = f"lead(if({flag_col}, {start}, NULL)) IGNORE NULLS {time_window} - {end}"
            gap_from_previous = (
                f"{start} - lag(if({flag_col}, {end}, NULL)) IGNORE NULLS {time_window}"
            )
            gap_limits = {gap_to_next: lookback, gap_from_previous: lookahead}
            conditions += [
                f"{count_col} > 0 AND {gap} < {limit}"
                for gap, limit in gap_limits.items()
                if limit
            ]
        return f"({' OR '.join(conditions)}) IS TRUE"

    return (
        bucket_counts.selectExpr(
            "*",
            *(
                f"sum({name}) {time_window} AS {name}_so_far"
                for name in reach.per_count()
            ),
        )
        .selectExpr(
            "*",
            f"{build_dependency_predicate('touched', reach.mirrored())} AS affected",
        )
        .selectExpr(
            *bucket_counts.columns,
            "affected",
            f"{build_dependency_predicate('affected', reach)} AS needed",
        )
        .filter("needed")
        .drop("needed")
    )


def _repartition_by_bar_key(df: DataFrame) -> DataFrame:
    """Repartition by bar key into roughly block-sized partitions, unless the input is small or a key is skewed."""
    repartitioned = repartition_by_block_size(df, _TIME_FIRST_BAR_KEY)
    # Without repartitioning, each file split is buffered in full and deduplicated map-side. Only skewed keys need that.
    is_skewed = (
        repartitioned is not df
        and find_skewed_keys(df, _TIME_FIRST_BAR_KEY) is not None
    )
    return df if is_skewed else repartitioned


def _drop_superseded_versions(df: DataFrame) -> DataFrame:
    flagged = df.selectExpr(
        "*", f"lead(bar_time) OVER ({SERIES_WINDOW}, bar_id) <=> bar_time AS superseded"
    )
    return flagged.filter("NOT superseded")


def _assign_days_to_blocks(
    daily_counts: DataFrame, reach: Reach, block_size: int
) -> DataFrame:
    """Return each block's own and overlap days per symbol and period. Blocks fill in (period, symbol, day) order."""
    period_counts = daily_counts.groupBy("period").agg(F.sum("n_rows").alias("n_rows"))
    period_offsets = period_counts.selectExpr(
        "period", "sum(n_rows) OVER (ORDER BY period) - n_rows AS n_earlier"
    )
    row_offset = "n_earlier + sum(n_rows) OVER (PARTITION BY period ORDER BY symbol, bucket) - n_rows"
    assigned = (
        daily_counts.join(broadcast(period_offsets), "period")
        .selectExpr("*", f"int(({row_offset}) DIV {block_size}) AS owner")
        .selectExpr(
            "*", "dense_rank() OVER (PARTITION BY symbol ORDER BY owner) AS position"
        )
    )
    block_expr = "max(if(own, owner, NULL)) OVER (PARTITION BY symbol, reader) AS block"
    return (
        _with_dependent_range(assigned, reach)
        .selectExpr("*", "explode(sequence(first_reader, last_reader)) AS reader")
        .groupBy(
            "symbol", "period", "owner", "reader", expr("reader = position AS own")
        )
        .agg(
            F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket")
        )
        .selectExpr(
            "symbol AS of_symbol",
            "period",
            "first_bucket",
            "last_bucket",
            "own",
            block_expr,
        )
    )


def _with_dependent_range(bucket_counts: DataFrame, reach: Reach) -> DataFrame:
    """Add ``first_reader`` and ``last_reader``, the ``position`` range of the buckets that depend on each bucket.

    One bucket depends on another if fewer bars than its lookback or lookahead lie between them. ``position`` must be
    non-decreasing over time.
    """
    time_window = "OVER (PARTITION BY symbol ORDER BY bucket)"
    exprs = [
        f"lag(position) {time_window} AS previous_position",
        f"lead(position) {time_window} AS next_position",
    ]
    first_exprs = ["position"]
    last_exprs = ["position"]
    for count_col, (lookback, lookahead) in reach.per_count().items():
        exprs.append(f"sum({count_col}) {time_window} AS {count_col}_so_far")
        if lookback:
            frame = f"ORDER BY {count_col}_so_far RANGE BETWEEN CURRENT ROW AND {lookback - 1} FOLLOWING"
            last_exprs.append(
                f"if({count_col} > 0, max(next_position) OVER (PARTITION BY symbol {frame}), NULL)"
            )
        if lookahead:
            frame = f"ORDER BY {count_col}_so_far - {count_col} RANGE BETWEEN {lookahead - 1} PRECEDING AND CURRENT ROW"
            first_exprs.append(
                f"if({count_col} > 0, min(previous_position) OVER (PARTITION BY symbol {frame}), NULL)"
            )
    return bucket_counts.selectExpr("*", *exprs).selectExpr(
        *bucket_counts.columns,
        f"array_min(array({', '.join(first_exprs)})) AS first_reader",
        f"array_max(array({', '.join(last_exprs)})) AS last_reader",
    )


def _merge_adjacent_buckets(layout: DataFrame, block_size: int) -> DataFrame:
    """Merge adjacent buckets with the same ``position`` and dependents into ranges, leaving a few rows per block.

    Each range stays within one ``page`` of ``page_buckets`` buckets, so the page can serve as a join key. However
    unevenly bars are distributed, the average bar's page has at most ``block_size`` bars, and hence only a few ranges.
    """
    symbol_window = "OVER (PARTITION BY symbol)"
    time_window = "OVER (PARTITION BY symbol ORDER BY bucket)"
    weighted_avg_bucket_size = (
        f"sum(double(n_bars) * n_bars) {symbol_window} / sum(n_bars) {symbol_window}"
    )
    block_assignment = "struct(position, first_reader, last_reader)"
    return (
        layout.selectExpr(
            "*",
            f"greatest(floor({block_size} / ({weighted_avg_bucket_size})), 1) AS page_buckets",
            f"{block_assignment} IS DISTINCT FROM lag({block_assignment}) {time_window} AS opens",
        )
        .selectExpr(
            "*",
            "bucket DIV page_buckets AS page",
            f"count_if(opens) {time_window} AS stretch",
        )
        .groupBy(
            "symbol",
            "page_buckets",
            "page",
            "stretch",
            "position",
            "first_reader",
            "last_reader",
        )
        .agg(
            *map(
                expr,
                (
                    "min(bucket) AS first_bucket",
                    "max(bucket) AS last_bucket",
                    "sum(n_older) AS n_older",
                ),
            )
        )
        .drop("stretch")
    )


def _estimate_bucket_widths(
    bars: DataFrame, skewed_symbols: DataFrame, block_size: int
) -> DataFrame:
    """Find a ``width`` per skewed symbol, up to a day, that caps buckets at about ``block_size`` distinct timestamps.

    Uses approximate distinct counts so that trying narrower widths never shuffles the bars.
    """
    widths = skewed_symbols.select(
        "symbol", lit(DAY_MICROS).alias("width"), lit(True).alias("too_wide")
    )
    while True:
        refined_widths = (
            bars.join(broadcast(widths.filter("too_wide")), "symbol")
            .groupBy("symbol", "width", time_bucket("width"))
            .agg(approx_count_distinct("bar_time", rsd=0.1).alias("n_bars"))
            .groupBy("symbol", "width")
            .agg(
                expr(f"max(n_bars) > {block_size} AS too_wide"),
                expr(f"{block_size} / (8 * max(n_bars)) AS factor"),
            )
            .selectExpr(
                "symbol",
                "if(too_wide, ceil(width * factor), width) AS width",
                "too_wide",
            )
        )
        widths = checkpoint(refined_widths.unionByName(widths.filter("NOT too_wide")))
        if widths.filter("too_wide").isEmpty():
            return broadcast(widths.drop("too_wide"))


def _split_into_overlapping_blocks(
    bars: DataFrame, skewed_symbols: DataFrame, reach: Reach
) -> DataFrame:
    """Assign each bar of a skewed symbol to its block and replicate it to every other block that depends on it."""
    block_size = block_rows(bars.sparkSession)
    widths = _estimate_bucket_widths(bars, skewed_symbols, block_size)
    session_aggs = (
        [max_by("session_no", "bar_id").alias("session_no")]
        if reach.uses_sessions
        else []
    )
    deduped = (
        _repartition_by_bar_key(bars.join(widths, "symbol"))
        .groupBy("symbol", "width", "bar_time")
        .agg(expr("count(*) - 1 AS n_older"), *session_aggs)
    )
    bucket_counts = count_bars_per_bucket(
        deduped, reach, F.sum("n_older").alias("n_older"), width="width"
    ).selectExpr(
        "*",
        f"int((sum(n_bars) OVER (PARTITION BY symbol ORDER BY bucket) - n_bars) DIV {block_size}) AS position",
    )
    layout = checkpoint(
        _merge_adjacent_buckets(_with_dependent_range(bucket_counts, reach), block_size)
    )
    n_ranges, max_duplicates = (
        layout.selectExpr(
            "sum(n_older) OVER (PARTITION BY symbol, position) AS n_older"
        )
        .selectExpr("count(*)", "coalesce(max(n_older), 0)")
        .first()
    )
    if max_duplicates > block_size:
        # This many superseded versions would overload a block, so deduplicate before the shuffle.
        bars = deduplicate_bars(bars)
    bucket_specs = broadcast(
        layout.select("symbol", "page_buckets").distinct().join(widths, "symbol")
    )
    ranges = layout.drop("page_buckets", "n_older").withColumnsRenamed(
        {"symbol": "of_symbol", "page": "on_page"}
    )
    join_cond = expr(
        "symbol = of_symbol AND page = on_page AND bucket BETWEEN first_bucket AND last_bucket"
    )
    dependent_blocks = f"sequence(coalesce(first_reader, {UNSPLIT_BLOCK}), coalesce(last_reader, {UNSPLIT_BLOCK}))"
    return (
        bars.join(bucket_specs, "symbol", "left")
        # Non-skewed symbols have a null width, so their bars skip the expensive timestamp arithmetic.
        .withColumn("bucket", time_bucket("width"))
        .withColumn("page", expr("bucket DIV page_buckets"))
        .join(broadcast_if_small(ranges, n_ranges), join_cond, "left")
        .selectExpr(*bars.columns, "position", f"explode({dependent_blocks}) AS block")
        .selectExpr(
            *bars.columns,
            "block",
            f"block = coalesce(position, {UNSPLIT_BLOCK}) AS own",
        )
    )
