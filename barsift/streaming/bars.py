"""Streaming jobs that process incoming bars.

Bars and corrections can arrive arbitrarily late, so no watermark is used. History is kept in stored tables
rather than in executor state, and each micro-batch updates only the affected rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dense_rank,
    desc,
    expr,
    inline,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from barsift.functions.numbers import logistic
from barsift.models.store import compute_cell_scores, with_scores
from barsift.operators.features import (
    PATTERN,
    PREVIOUS_PATTERN,
    compute_features_in_blocks,
    get_window_bounds,
)
from barsift.operators.matching import find_rule_activations
from barsift.operators.rules import get_valid_rule_masks
from barsift.operators.series import deduplicate_bars, time_bucket
from barsift.runtime import Scratch, checkpoint, run_concurrently
from barsift.sources.bar_files import accepted_lines, parse_bar_files, rejected_lines
from barsift.storage.feature_store import DAY_KEY, Days
from barsift.storage.workspace import Workspace
from barsift.streaming.feed import StreamingJobContext
from barsift.vocabulary import BAR_KEY, BAR_VALUES, CLASSIFICATION

LOOKBACK_FEATURES = (
    "close_lag_1",
    "close_lag_2",
    "close_lag_3",
    "rolling_vol_5",
    "momentum_3",
    "ema_slope",
    "vol_spike",
    "narrow_range",
    "bullish_engulfing",
    "bearish_engulfing",
    "session_return",
    "session_volatility",
)
_LOOKBACK_INPUTS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "volume",
    "ema_21",
    "bar_hour",
)


def stream_bar_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Ingest bar files as they arrive, upserting the latest version of each bar and quarantining malformed lines."""
    ctx = StreamingJobContext(Workspace(spark, data_dir, out_dir), "bar_upsert", follow)
    bars_table = ctx.dated_table("bars", BAR_KEY)
    quarantine_table = ctx.table("quarantine")

    def upsert(updates_df: DataFrame, tag: str) -> None:
        if bars_table.is_written(before=tag):
            days = Days(updates_df.select(*DAY_KEY).distinct())
            keys_df = updates_df.select(*BAR_KEY).distinct()
            pruned_table = bars_table.during(days.weeks)
            existing_df = pruned_table.read(
                tag,
                only=lambda df: days.select(df).join(
                    keys_df, list(BAR_KEY), "left_semi"
                ),
            )
            updates_df = updates_df.unionByName(existing_df)
        bars_table.append(_merge_versions(updates_df), tag)

    def process_batch(bar_files_df: DataFrame, tag: str) -> None:
        with Scratch(spark) as scratch:
            parsed_df = scratch.table("parsed", lambda: parse_bar_files(bar_files_df))
            valid_df = accepted_lines(parsed_df).withColumns(
                {"bucket": time_bucket(), "n_versions": lit(1)}
            )
            run_concurrently(
                spark,
                partial(upsert, valid_df, tag),
                partial(quarantine_table.append, rejected_lines(parsed_df), tag),
            )

    ctx.run(ctx.stream("bar_files"), process_batch)
    return bars_table.read().select(
        *BAR_KEY, "file_id", "line_no", "n_versions", *BAR_VALUES
    )


def _merge_versions(versions_df: DataFrame) -> DataFrame:
    """Return each bar's version count and its latest version by file id and line number, not by arrival order."""
    latest = max_by(
        struct("file_id", "line_no", *BAR_VALUES), struct("file_id", "line_no")
    )
    merged_df = versions_df.groupBy(*BAR_KEY, "bucket").agg(
        latest.alias("latest"), F.sum("n_versions").alias("n_versions")
    )
    return merged_df.select(*BAR_KEY, "bucket", "n_versions", "latest.*")


def stream_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Incrementally compute lookback features. A late or corrected bar also updates the features of later bars."""
    ctx = StreamingJobContext(Workspace(spark, data_dir, out_dir), "features", follow)
    store = ctx.feature_store("features", LOOKBACK_FEATURES, _LOOKBACK_INPUTS)
    ctx.run(ctx.stream("bars", [*BAR_KEY, "bar_id", *_LOOKBACK_INPUTS]), store.apply)
    return store.read().select(*BAR_KEY, "bar_id", *LOOKBACK_FEATURES)


def stream_rule_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Alert on every bar where a flag rule starts to fire. Alerts invalidated by late data are retracted."""
    ctx = StreamingJobContext(
        Workspace(spark, data_dir, out_dir), "rule_alerts", follow
    )
    rules_df = get_valid_rule_masks(ctx.workspace.rule_entries()).filter(
        "numeric_mask = 0"
    )
    store = ctx.feature_store("patterns", [PATTERN, PREVIOUS_PATTERN])
    alerts_table = ctx.dated_table("alerts")

    def write_alerts(updated_df: DataFrame, tag: str) -> None:
        alerts_table.append(
            find_rule_activations(updated_df, rules_df).select(
                *BAR_KEY, "started", "close_price", "bucket", "revision"
            ),
            tag,
        )

    ctx.run(
        ctx.stream("bars"),
        lambda bars, tag: store.apply(bars, tag, partial(write_alerts, tag=tag)),
    )
    return store.current(alerts_table.read()).select(*BAR_KEY, "started", "close_price")


def stream_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Maintain a table of every usable classifier's recommendation for each symbol's latest bar.

    A bar's flags depend on the nine preceding bars, so the state holds the latest ten bars per symbol.
    """
    ctx = StreamingJobContext(
        Workspace(spark, data_dir, out_dir), "recommendations", follow
    )
    scores_df = checkpoint(
        compute_cell_scores(
            ctx.workspace.savings().filter(col("task") == CLASSIFICATION)
        )
    )
    n_scores = scores_df.count()
    lookback_table = ctx.keyed_table("newest_bars", ["symbol"])
    recommendations_table = ctx.keyed_table("board", ["symbol", "model_id"])

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Pre-filter per input partition to avoid skew from heavily duplicated bars.
        bars = _get_lookback_bars(
            batch_df.filter("bar_time IS NOT NULL").withColumn(
                "task", spark_partition_id()
            ),
            "task",
        )
        if lookback_table.is_written(before=tag):
            symbols_df = batch_df.select("symbol").distinct()
            existing_df = lookback_table.read(
                before=tag, only=lambda df: df.join(symbols_df, "symbol", "left_semi")
            )
            bars = existing_df.select(inline("bars")).unionByName(bars)
        lookback_df = (
            _get_lookback_bars(deduplicate_bars(bars))
            .groupBy("symbol")
            .agg(collect_list(struct("*")).alias("bars"))
        )
        stored_df = lookback_table.append(lookback_df, tag)
        latest_df = compute_features_in_blocks(
            stored_df.select(inline("bars")), [PATTERN]
        ).last(1)
        recommendations_df = with_scores(latest_df, scores_df, n_scores).select(
            "symbol",
            "model_id",
            "target",
            "bar_time",
            expr("int(score > 0) AS prediction"),
            logistic("score").alias("confidence"),
        )
        recommendations_table.append(recommendations_df, tag)

    ctx.run(ctx.stream("bars"), process_batch)
    return recommendations_table.read()


def _get_lookback_bars(bars: DataFrame, *within: str) -> DataFrame:
    """Return all versions of the bars needed for each symbol's latest pattern. Spark prunes before the shuffle."""
    recency_rank = dense_rank().over(
        Window.partitionBy("symbol", *within).orderBy(desc("bar_time"))
    )
    return (
        bars.withColumn("age", recency_rank)
        .filter(col("age") <= get_window_bounds([PATTERN]).behind + 1)
        .drop("age", *within)
    )
