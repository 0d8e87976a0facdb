"""Data quality checks for ingested bars and profiling of derived features."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, get, inline

from barsift.operators.features import (
    CONTINUOUS_FEATURES,
    Feature,
    compute_features,
    offset_column,
    forward_return_sql,
)
from barsift.operators.ordering import Blocks
from barsift.vocabulary import HORIZONS

# The supplied return is rounded, so it may differ from the return computed from prices by this much.
LABEL_TOLERANCE = 0.0001

_PREVIOUS_TIME = offset_column("bar_time", 1)
_HAS_PRICES = "isnotnull(open_price) AND isnotnull(high_price) AND isnotnull(low_price) AND isnotnull(close_price)"
_OUT_OF_RANGE = "least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price"
_LABEL_ERROR = f"abs(return_15m - {forward_return_sql(HORIZONS['return_15m'])})"
_QUALITY_CHECKS = {
    "n_missing_price": f"NOT ({_HAS_PRICES})",
    "n_bad_range": f"{_HAS_PRICES} AND ({_OUT_OF_RANGE})",
    "n_gaps": f"bar_time - {_PREVIOUS_TIME} > INTERVAL 5 MINUTES AND date(bar_time) = date({_PREVIOUS_TIME})",
    "n_label_mismatch": f"{_LABEL_ERROR} > {LABEL_TOLERANCE}D",
}


def audit_bars(bars: DataFrame) -> DataFrame:
    """Count null-timestamp, late and superseded records per symbol, plus quality check failures in the cleaned bars."""
    ingestion_counts = (
        Blocks.cut(bars.select("symbol", "bar_id", "bar_time"), ["symbol"], ["bar_id"])
        .earlier_maxima({"newest_before": "bar_time"})
        .groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            expr("count_if(bar_time IS NULL) AS n_no_time"),
            expr("count_if(bar_time < newest_before) AS n_late"),
        )
    )
    failure_counts = (
        compute_features(
            bars,
            [Feature(name, sql, "boolean") for name, sql in _QUALITY_CHECKS.items()],
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n_clean"),
            *(count_if(name).alias(name) for name in _QUALITY_CHECKS),
        )
    )
    return (
        ingestion_counts.join(failure_counts, "symbol", "left")
        .fillna(0)
        .selectExpr(
            *ingestion_counts.columns,
            "n_rows - n_no_time - n_clean AS n_superseded",
            *failure_counts.columns[1:],
        )
    )


def approx_quantiles_sql(
    column: str, probabilities: Mapping[str, float], rank_error: float
) -> str:
    """Build a SQL aggregate returning the array of quantiles at ``probabilities``, or null if there are no values.

    A mergeable KLL sketch of size k has a rank error of about 1.1 / k, so ``rank_error`` is seven standard errors.
    """
    sketch = f"kll_sketch_agg_double({column}, {round(8 / rank_error)})"
    ranks = ", ".join(f"{probability}D" for probability in probabilities.values())
    return f"if(count({column}) > 0, kll_sketch_get_quantile_double({sketch}, array({ranks})), NULL)"


def unpack_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    """Unpack the ``quantiles`` array into one named column per probability."""
    return [
        get("quantiles", index).alias(name) for index, name in enumerate(probabilities)
    ]


def month_start() -> Column:
    return expr("trunc(date(bar_time), 'month') AS month_start")


def profile_features_by_month(features: DataFrame) -> DataFrame:
    """Compute non-null and null counts and the 1st, 50th and 99th percentiles per month and continuous feature."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    profiles_sql = ", ".join(f"""named_struct(
            'feature', '{name}',
            'n_values', count({name}),
            'n_missing', count(*) - count({name}),
            'quantiles', {approx_quantiles_sql(name, probabilities, rank_error=0.002)}
        )""" for name in CONTINUOUS_FEATURES)
    return (
        features.groupBy(month_start())
        .agg(expr(f"array({profiles_sql}) AS profiles"))
        .select("month_start", inline("profiles"))
        .select(
            "month_start",
            "feature",
            "n_values",
            "n_missing",
            *unpack_quantiles(probabilities),
        )
    )
