"""Evaluate predictions against realised returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from barsift.operators.skew import salted_join
from barsift.vocabulary import BAR_KEY, LOG_KEY, SUCCESS_RETURN_THRESHOLD, TARGETS

JOURNAL_KEY = ("run_at", "strategy", "target", "trade_date")
SIGNAL_TOTAL_COLUMNS = ("total_signals", "successful_signals", "signal_return_sum")

# Selects the return named by the ``target`` column. Requires all six target columns.
TARGET_RETURN_SQL = f"CASE target {' '.join(f'WHEN {target!r} THEN {target}' for target in TARGETS)} END"


def with_realised_returns(predictions: DataFrame, returns: DataFrame) -> DataFrame:
    """Join each prediction to its exact bar, adding its target's ``realised_return`` and a ``bar_found`` flag."""
    bar_returns = returns.select(*BAR_KEY, *TARGETS, lit(True).alias("found"))
    return salted_join(predictions, bar_returns, BAR_KEY).selectExpr(
        *predictions.columns,
        f"{TARGET_RETURN_SQL} AS realised_return",
        "found IS NOT NULL AS bar_found",
    )


def signal_total_exprs(
    n_signals: str, success_threshold: float = SUCCESS_RETURN_THRESHOLD
) -> list[Column]:
    """Build signal aggregates with each row weighted by ``n_signals``. Partial totals can be merged by summing."""
    return [
        expr(f"sum(if(realised_return IS NULL, 0, {n_signals})) AS total_signals"),
        expr(
            f"sum(if(realised_return > {success_threshold}D, {n_signals}, 0)) AS successful_signals"
        ),
        expr(f"sum(coalesce(realised_return, 0) * {n_signals}) AS signal_return_sum"),
    ]


def signal_score_exprs() -> list[Column]:
    """Build expressions for the success rate (0 without signals) and mean return from the signal totals."""
    return [
        expr(
            "coalesce(try_divide(successful_signals, total_signals), 0) AS success_rate"
        ),
        expr("try_divide(double(signal_return_sum), total_signals) AS avg_return"),
    ]


def summarise_daily_predictions(
    predictions: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, signal count and mean confidence per run, rule, target and trading day. Supports streaming.

    Pass ``by`` to group by other columns that already identify the model and the day.
    """
    group_keys = by or [
        "run_at",
        col("combo").alias("strategy"),
        "target",
        expr("date(bar_time) AS trade_date"),
    ]
    return (
        predictions.filter("bar_time IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(prediction = 1) AS signals_triggered"),
            avg("confidence").alias("avg_confidence"),
            *extra_aggs,
        )
    )


def compute_calibration(labelled_predictions: DataFrame) -> DataFrame:
    """Compute the observed up-move rate per model in each of ten equal-width confidence bins."""
    return (
        labelled_predictions.filter(
            "realised_return IS NOT NULL AND confidence BETWEEN 0 AND 1"
        )
        .groupBy(*LOG_KEY, expr("int(least(floor(confidence * 10), 9)) AS band"))
        .agg(
            count("*").alias("n_rows"),
            avg("confidence").alias("avg_confidence"),
            expr("avg(int(realised_return > 0)) AS up_share"),
            expr("avg(int((prediction = 1) = (realised_return > 0))) AS accuracy"),
            avg("realised_return").alias("avg_return"),
        )
    )
