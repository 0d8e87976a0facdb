"""Rank, promote and prune rules based on their logged results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, left, lit, when

from barsift.functions.patterns import parse_combo_flags, features_to_mask
from barsift.operators.ordering import Blocks, get_global_top_n, get_top_n_per_key
from barsift.operators.skew import salted_join
from barsift.vocabulary import (
    MIN_CONSISTENT_USES,
    LOG_KEY,
    STRONG_ACCURACY_THRESHOLD,
    STRONG_QUALITY_THRESHOLD,
    TARGETS,
)

# Minimum accuracy for a rule to be selected as a parent for evolution.
MIN_PARENT_ACCURACY = 0.65
TREND_LABEL_LENGTH = 30


@dataclass(frozen=True)
class StrengthThresholds:
    """Minimum mean scores for a key to count as strong, and minimum uses to count as consistently strong."""

    min_accuracy: float = STRONG_ACCURACY_THRESHOLD
    min_quality: float = STRONG_QUALITY_THRESHOLD
    min_uses: int = MIN_CONSISTENT_USES


@dataclass(frozen=True)
class TuningThresholds:
    """Minimum scores for a key to be eligible for tuning, and the logged result count at which eligibility ends."""

    min_accuracy: float = 0.6
    min_quality: float = 0.01
    max_attempts: int = 2


@dataclass(frozen=True)
class ImprovementMargins:
    """Margins over the baseline scores. A tuned model must exceed both to be kept."""

    accuracy_margin: float = 0.01
    quality_margin: float = 0.005


def round_mean(column: str) -> Column:
    """Round a mean to nine decimals so that summation order cannot affect threshold comparisons."""
    return F.round(column, 9)


def filter_kept_results(results: DataFrame) -> DataFrame:
    return results.filter("kept = 1")


def compute_key_stats(results: DataFrame) -> DataFrame:
    """Compute the count and mean scores of kept results per key. Also supports streaming DataFrames."""
    return (
        filter_kept_results(results)
        .groupBy(*LOG_KEY)
        .agg(
            count("*").alias("uses"),
            avg("accuracy").alias("avg_accuracy"),
            avg("shap_quality").alias("avg_shap"),
        )
    )


def is_consistently_strong(thresholds: StrengthThresholds) -> Column:
    """Return a predicate that is true when a key's mean scores and use count meet the thresholds."""
    is_strong = (round_mean("avg_accuracy") >= thresholds.min_accuracy) & (
        round_mean("avg_shap") >= thresholds.min_quality
    )
    return is_strong & (col("uses") >= thresholds.min_uses)


def get_top_keys_by_mean_score(stats: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` keys with the highest mean scores for each target."""
    order_by = [
        round_mean("avg_accuracy").desc(),
        round_mean("avg_shap").desc(),
        "combo",
    ]
    ranked = get_top_n_per_key(stats, ["target"], order_by, n)
    return ranked.select(
        "target", "rank_no", "combo", "uses", "avg_accuracy", "avg_shap"
    )


def get_top_results(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` kept results across all targets."""
    order_by = [desc("accuracy"), desc("shap_quality"), *LOG_KEY, "id"]
    return get_global_top_n(
        filter_kept_results(results).select("id", *LOG_KEY, "accuracy", "shap_quality"),
        order_by,
        n,
    )


def get_top_results_per_target(results: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` results per target, kept or not. Ties go to the most recent result."""
    ranked = get_top_n_per_key(
        results,
        ["target"],
        [desc("accuracy"), desc("shap_quality"), desc("logged_at"), "id"],
        n,
    )
    return ranked.select(
        "target",
        "rank_no",
        "id",
        "combo",
        "accuracy",
        "shap_quality",
        "kept",
        "logged_at",
    )


def get_max_accuracy_per_key(results: DataFrame) -> DataFrame:
    """Return the maximum accuracy among each key's kept results."""
    return (
        filter_kept_results(results)
        .groupBy(*LOG_KEY)
        .agg(F.max("accuracy").alias("best_accuracy"))
    )


def get_top_keys_by_accuracy(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` distinct keys, ranked by the maximum accuracy of their kept results."""
    return get_global_top_n(
        get_max_accuracy_per_key(results), [desc("best_accuracy"), *LOG_KEY], n
    )


def select_parent_combos(
    results: DataFrame, n: int = 10, min_accuracy: float = MIN_PARENT_ACCURACY
) -> DataFrame:
    """Select the top ``n`` kept combos that meet ``min_accuracy``, with their flags if the combo can be parsed."""
    eligible = filter_kept_results(results).filter(col("accuracy") >= min_accuracy)
    combo_scores = eligible.groupBy("combo").agg(
        F.max("accuracy").alias("best_accuracy")
    )
    return get_global_top_n(
        combo_scores, [desc("best_accuracy"), "combo"], n
    ).withColumn("features", parse_combo_flags("combo"))


def parse_keys_as_rules(keys: DataFrame) -> DataFrame:
    """Add ``features`` and ``mask`` to logged keys, plus a ``skip_reason`` for keys that cannot be retrained."""
    reason_sql = f"""CASE
        WHEN features IS NULL THEN 'the combo is not made of flags'
        WHEN target NOT IN {TARGETS} THEN 'unknown target'
    END"""
    parsed = keys.withColumn("features", parse_combo_flags("combo"))
    return parsed.withColumns(
        {"mask": features_to_mask("features"), "skip_reason": expr(reason_sql)}
    )


def compute_baselines(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each key's best kept scores, which a tuned model must beat, along with any ``extra_aggs``."""
    return results.groupBy(*LOG_KEY).agg(
        *extra_aggs,
        expr("coalesce(max(accuracy) FILTER (WHERE kept = 1), 0) AS score_before"),
        expr("coalesce(max(shap_quality) FILTER (WHERE kept = 1), 0) AS shap_before"),
    )


def get_tuning_candidates(
    results: DataFrame, thresholds: TuningThresholds = TuningThresholds()
) -> DataFrame:
    """Return the untuned keys that meet the thresholds, with the baseline that each must beat."""
    is_eligible = (col("accuracy") >= thresholds.min_accuracy) & (
        col("shap_quality") >= thresholds.min_quality
    )
    best_accuracy = F.max(when(is_eligible, col("accuracy"))).alias("best_acc")
    baselines = compute_baselines(results, count("*").alias("attempts"), best_accuracy)
    return baselines.filter(
        f"attempts < {thresholds.max_attempts} AND best_acc IS NOT NULL"
    ).drop("attempts")


def beats_baseline(margins: ImprovementMargins) -> Column:
    """Return a column that is 1 if a tuned model beats both baseline scores by more than the margins, else 0."""
    accuracy_improved = (
        col("score_after") > col("score_before") + margins.accuracy_margin
    )
    quality_improved = col("shap_after") > col("shap_before") + margins.quality_margin
    return when(accuracy_improved & quality_improved, 1).otherwise(0)


def compare_searches_to_baseline(
    searches: DataFrame,
    results: DataFrame,
    margins: ImprovementMargins = ImprovementMargins(),
) -> DataFrame:
    """Compare each hyperparameter search with the best kept scores logged for its key strictly before it.

    Searches and results are unioned into one timeline per key, so the baseline is a running maximum. This avoids
    joining each search to every result.
    """
    kept_results = filter_kept_results(results).drop("kept")
    timeline = searches.withColumn("is_result", lit(False)).unionByName(
        kept_results.withColumn("is_result", lit(True)), allowMissingColumns=True
    )
    baseline_cols = {"score_before": "accuracy", "shap_before": "shap_quality"}
    return (
        Blocks.cut(timeline, LOG_KEY, ["logged_at", "is_result", "id"])
        .earlier_maxima(baseline_cols)
        .filter("NOT is_result")
        .fillna(0.0, list(baseline_cols))
        .select(
            *searches.columns, *baseline_cols, beats_baseline(margins).alias("kept")
        )
    )


def upsert_combo_history(
    history: DataFrame,
    results: DataFrame,
    thresholds: StrengthThresholds = StrengthThresholds(),
) -> DataFrame:
    """Upsert keys into the history. New rows have no id yet; ``pruned`` and ``promoted`` are set but never cleared."""
    is_weak = (round_mean("avg_accuracy") < thresholds.min_accuracy) | (
        round_mean("avg_shap") < thresholds.min_quality
    )
    stats = compute_key_stats(results).withColumns(
        {
            "pruned": when(is_weak, 1).otherwise(0),
            "promoted": when(is_consistently_strong(thresholds), 1).otherwise(0),
        }
    )
    updates = stats.selectExpr(*LOG_KEY, "pruned AS prune", "promoted AS promote")
    existing = salted_join(history, updates, LOG_KEY, identity=["id"]).withColumns(
        {
            "pruned": expr("if(prune = 1, 1, pruned)"),
            "promoted": expr("if(promote = 1, 1, promoted)"),
        }
    )
    inserts = stats.join(
        history.select(*LOG_KEY).distinct(), list(LOG_KEY), "left_anti"
    )
    return existing.select(*history.columns).unionByName(
        inserts, allowMissingColumns=True
    )


def build_trend_points(results: DataFrame) -> DataFrame:
    """Number each combo's results chronologically and add a short chart label."""
    numbered = Blocks.cut(results, ["combo"], ["logged_at", "id"]).numbered("point_no")
    label = left("combo", lit(TREND_LABEL_LENGTH)).alias("label")
    return numbered.select(
        "id",
        "combo",
        label,
        "target",
        "point_no",
        "logged_at",
        "accuracy",
        "shap_quality",
    )


def normalise_legacy_keys(results: DataFrame) -> DataFrame:
    """Convert legacy keys, such as ('rsi_low_return_15m', '15m'), to the standard format and mark them ``repaired``."""
    full_target = "('return_' || target)"
    is_legacy = (
        f"{full_target} IN {TARGETS} AND endswith('_' || combo, '_' || {full_target})"
    )
    return results.withColumn("repaired", expr(is_legacy)).withColumns(
        {
            "combo": expr(
                f"if(repaired, left(combo, length(combo) - length({full_target}) - 1), combo)"
            ),
            "target": expr(f"if(repaired, {full_target}, target)"),
        }
    )
