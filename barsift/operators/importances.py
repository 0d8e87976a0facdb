"""Views over the feature importance log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by

from barsift.operators.ordering import get_top_n_per_key
from barsift.operators.results import round_mean
from barsift.operators.skew import salted_join
from barsift.vocabulary import (
    FEATURE_CATEGORIES,
    FLAGS,
    LOG_KEY,
    WEAK_QUALITY_THRESHOLD,
)

# Number of features logged per model, and number used in its label.
LOGGED_FEATURES, LABEL_FEATURES = 5, 3
LABEL_SEPARATOR = " + "
# Minimum importance a feature must have reached at least once to enter the mutation pool.
MIN_POOL_IMPORTANCE = 0.01


def get_feature_category(feature_column: str) -> Column:
    """Map a column of feature names to their categories; null for uncategorised features."""
    cases = " ".join(
        f"WHEN {feature_column} IN {names} THEN {category!r}"
        for category, names in FEATURE_CATEGORIES.items()
    )
    return expr(f"CASE {cases} END")


def is_weak(
    quality_column: str, quality_threshold: float = WEAK_QUALITY_THRESHOLD
) -> Column:
    """Check whether a mean importance is below the pruning threshold."""
    return round_mean(quality_column) < quality_threshold


def get_latest_importances(importance_log: DataFrame) -> DataFrame:
    """Return the latest logged importance for each key and feature, even if it is null."""
    return importance_log.groupBy(*LOG_KEY, "feature").agg(
        max_by("importance", "id").alias("importance")
    )


def get_top_features(importance_log: DataFrame) -> DataFrame:
    """Return each key's top five features by latest importance, with ``rank_no`` and a label from the top three."""
    top_features = get_top_n_per_key(
        get_latest_importances(importance_log),
        LOG_KEY,
        [desc("importance"), "feature"],
        LOGGED_FEATURES,
    )
    importances_agg = expr("collect_list(struct(feature, importance)) AS importances")
    return get_top_features_from_models(
        top_features.groupBy(*LOG_KEY).agg(importances_agg)
    )


def get_top_features_from_models(
    models: DataFrame, n: int = LOGGED_FEATURES
) -> DataFrame:
    """Like ``get_top_features``, but for input with one row per model and an ``importances`` array."""
    sort_key_sql = "struct(isnull(each.importance), 0 - each.importance, each.feature, each.importance)"
    ranked_sql = (
        f"slice(sort_array(transform(importances, each -> {sort_key_sql})), 1, {n})"
    )
    return (
        models.selectExpr(*LOG_KEY, f"{ranked_sql} AS ranked")
        .selectExpr(
            "*",
            f"array_join(slice(ranked.feature, 1, {LABEL_FEATURES}), '{LABEL_SEPARATOR}') AS top_label",
        )
        .selectExpr(*LOG_KEY, "top_label", "posexplode_outer(ranked) AS (place, each)")
        .selectExpr(
            *LOG_KEY,
            "place + 1 AS rank_no",
            "each.feature",
            "each.importance",
            "top_label",
        )
    )


def filter_label_features(top_features: DataFrame) -> DataFrame:
    """Keep only the top features used in the label."""
    return top_features.filter(col("rank_no") <= LABEL_FEATURES)


def compute_quality_per_key(
    importance_log: DataFrame,
    result_log: DataFrame,
    quality_threshold: float = WEAK_QUALITY_THRESHOLD,
) -> DataFrame:
    """Average the latest importances for every key in either log. Keys with no importances are not pruned."""
    importances = get_latest_importances(importance_log).unionByName(
        result_log.select(*LOG_KEY), allowMissingColumns=True
    )
    return (
        importances.groupBy(*LOG_KEY)
        .agg(
            count("importance").alias("n_features"),
            expr("coalesce(avg(importance), 0) AS shap_quality"),
        )
        .withColumn(
            "pruned",
            (col("n_features") > 0) & is_weak("shap_quality", quality_threshold),
        )
    )


def pivot_flag_importances(importance_log: DataFrame) -> DataFrame:
    """Pivot to one row per key, with a column for each flag's latest importance."""
    agg_exprs = (
        expr(f"max_by(importance, id) FILTER (WHERE feature = '{flag}') AS {flag}")
        for flag in FLAGS
    )
    return importance_log.groupBy(*LOG_KEY).agg(*agg_exprs)


def get_mutation_pool(
    importance_log: DataFrame, min_importance: float = MIN_POOL_IMPORTANCE
) -> DataFrame:
    """Return the features that have ever reached ``min_importance``, including unrecognised ones."""
    return (
        importance_log.filter(col("importance") >= min_importance)
        .groupBy("feature")
        .agg(count("*").alias("n_rows"), F.max("importance").alias("max_importance"))
        .select(
            "feature",
            get_feature_category("feature").alias("feature_type"),
            "n_rows",
            "max_importance",
        )
    )


def drop_orphan_importances(
    importance_log: DataFrame, result_log: DataFrame
) -> DataFrame:
    """Drop importance rows whose key has no logged result."""
    logged_keys = result_log.select(*LOG_KEY).distinct()
    return salted_join(
        importance_log, logged_keys, LOG_KEY, identity=["id"], how="left_semi"
    ).select(*importance_log.columns)
