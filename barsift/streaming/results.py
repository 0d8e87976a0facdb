"""Streaming jobs that process incoming predictions and training results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date, when

from barsift.operators.feedback import (
    JOURNAL_KEY,
    TARGET_RETURN_SQL,
    SIGNAL_TOTAL_COLUMNS,
    signal_score_exprs,
    signal_total_exprs,
    summarise_daily_predictions,
)
from barsift.operators.results import (
    StrengthThresholds,
    get_top_keys_by_mean_score,
    is_consistently_strong,
    compute_key_stats,
)
from barsift.operators.series import time_bucket
from barsift.runtime import run_concurrently
from barsift.storage.feature_store import DAY_KEY, Days
from barsift.storage.stored_table import StoredTable, bucket_to_week
from barsift.storage.workspace import Workspace
from barsift.streaming.feed import StreamingJobContext
from barsift.vocabulary import BAR_KEY, LOG_KEY, TARGETS

_RETURN_INPUTS = ("close_price", "return_15m")


def stream_daily_journal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Maintain daily signal counts and confidence per run, rule and target as predictions arrive."""
    ctx = StreamingJobContext(
        Workspace(spark, data_dir, out_dir), "daily_journal", follow
    )
    journal_table = ctx.dated_table("journal", JOURNAL_KEY)
    daily_df = summarise_daily_predictions(ctx.stream("predictions")).withColumn(
        "bucket", unix_date("trade_date")
    )
    ctx.run(
        daily_df, lambda batch_df, tag: _write_aggregates(journal_table, batch_df, tag)
    )
    return journal_table.read().drop("bucket")


def stream_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    follow: bool = False,
    strength: StrengthThresholds = StrengthThresholds(),
) -> DataFrame:
    """Maintain a ranking of the three most consistent rules per target as results are logged.

    Each micro-batch reads only the keys it changed and the keys that already qualified.
    """
    ctx = StreamingJobContext(
        Workspace(spark, data_dir, out_dir), "leaderboard", follow
    )
    changes_table, candidates_table, ranking_table = (
        ctx.table(name) for name in ("changes", "contenders", "ranking")
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        changed_df = _write_aggregates(changes_table, batch_df, tag, whole=True)
        qualified_df = changed_df.filter(is_consistently_strong(strength))
        if candidates_table.is_written(before=tag):
            qualified_df = qualified_df.unionByName(
                candidates_table.read(before=tag).join(
                    changed_df, list(LOG_KEY), "left_anti"
                )
            )
        ranking_table.replace(
            get_top_keys_by_mean_score(candidates_table.replace(qualified_df, tag)), tag
        )

    ctx.run(compute_key_stats(ctx.stream("meta")), process_batch)
    return ranking_table.read()


def _write_aggregates(
    table: StoredTable, aggregates_df: DataFrame, tag: str, whole: bool = False
) -> DataFrame:
    """Write a streaming aggregation's updated rows. Retried batches are still evaluated so Spark commits its state."""
    if table.written(tag) is not None:
        aggregates_df.write.format("noop").mode("append").save()
    return (
        table.replace(aggregates_df, tag) if whole else table.append(aggregates_df, tag)
    )


def stream_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, follow: bool = False
) -> DataFrame:
    """Score each key's signals against realised returns as bars arrive. Signals and bars may arrive in any order.

    Signals are aggregated per symbol and day, then rolled up by week. Each micro-batch recomputes the affected days
    and weeks instead of subtracting old values, so an outlier return leaves no residual error once corrected.
    """
    ctx = StreamingJobContext(Workspace(spark, data_dir, out_dir), "feedback", follow)
    returns_store = ctx.feature_store("returns", TARGETS, _RETURN_INPUTS)
    signals_table = ctx.dated_table("signals")
    scores_table = ctx.table("scores")
    daily_table = ctx.dated_table("daily", [*LOG_KEY, *DAY_KEY])
    weekly_table = ctx.keyed_table("weekly", [*LOG_KEY, "week"])

    def sum_totals(df: DataFrame, group_keys: list, *extra_columns: str) -> DataFrame:
        sum_exprs = (
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in (*extra_columns, *SIGNAL_TOTAL_COLUMNS)
        )
        return df.groupBy(*group_keys).agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        signals_df = (
            batch_df.filter("combo IS NOT NULL")
            .groupBy(
                *LOG_KEY,
                *(
                    when(col("prediction") == 1, col(column)).alias(column)
                    for column in BAR_KEY
                ),
            )
            .agg(expr("count_if(prediction = 1) AS n_signals"))
            .withColumn("bucket", time_bucket())
        )
        new_signals_df, updated_returns_df = run_concurrently(
            spark,
            lambda: signals_table.append(signals_df, tag),
            lambda: returns_store.apply(batch_df.filter("combo IS NULL"), tag),
        )
        days = Days(
            new_signals_df.select(*DAY_KEY)
            .unionByName(updated_returns_df.select(*DAY_KEY))
            .distinct()
        )
        signal_returns_df = (
            days.select(signals_table.during(days.weeks).read())
            .join(
                returns_store.read(days=days).select(*BAR_KEY, *TARGETS), list(BAR_KEY)
            )
            .withColumn("realised_return", expr(TARGET_RETURN_SQL))
        )
        daily_table.append(
            signal_returns_df.groupBy(*LOG_KEY, *DAY_KEY).agg(
                *signal_total_exprs("n_signals")
            ),
            tag,
        )
        weekly_table.append(
            sum_totals(
                daily_table.during(days.weeks).read(), [*LOG_KEY, bucket_to_week()]
            ),
            tag,
        )
        counts_df = new_signals_df.select(*LOG_KEY, "n_signals")
        if scores_table.is_written(before=tag):
            counts_df = counts_df.unionByName(
                scores_table.read(before=tag).select(*counts_df.columns)
            )
        totals_df = sum_totals(
            counts_df.unionByName(weekly_table.read(), allowMissingColumns=True),
            list(LOG_KEY),
            "n_signals",
        )
        pending_signals = expr("n_signals - total_signals AS pending_signals")
        scores_table.replace(
            totals_df.select("*", pending_signals, *signal_score_exprs()), tag
        )

    bars_df = ctx.stream("bars", [*BAR_KEY, "bar_id", *_RETURN_INPUTS])
    predictions_df = ctx.stream("predictions", [*BAR_KEY, *LOG_KEY, "prediction"])
    ctx.run(
        bars_df.unionByName(predictions_df, allowMissingColumns=True), process_batch
    )
    return scores_table.read().select(
        *LOG_KEY, "total_signals", "pending_signals", "success_rate", "avg_return"
    )
