"""Reporting and maintenance jobs for the run logs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from barsift.functions.numbers import nullify_non_finite
from barsift.functions.patterns import parse_combo_flags
from barsift.models.tuning import setting_effects
from barsift.operators import importances, results
from barsift.operators.features import build_training_rows
from barsift.operators.ordering import Blocks
from barsift.operators.results import (
    ImprovementMargins,
    TuningThresholds,
    StrengthThresholds,
)
from barsift.plans.journals import all_journals
from barsift.runtime import checkpoint, run_concurrently
from barsift.sources.tables import create_local_table
from barsift.storage.workspace import Run, Workspace, generate_new_ids
from barsift.vocabulary import LOG_KEY, WEAK_QUALITY_THRESHOLD


def _read_log(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    return Workspace(spark, data_dir, out_dir).read(name)


def rule_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count and average the kept results for each rule and target."""
    return results.compute_key_stats(_read_log(spark, data_dir, out_dir, "meta"))


def suggest_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_n: int = 10
) -> DataFrame:
    """Return the top kept results across all targets, ranked by accuracy and then by importance quality."""
    return results.get_top_results(_read_log(spark, data_dir, out_dir, "meta"), top_n)


def leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, top_n: int = 3
) -> DataFrame:
    """Return the top logged results per target, kept or not, and export them unless the log is empty."""
    workspace = Workspace(spark, data_dir, out_dir)
    top_results = checkpoint(
        results.get_top_results_per_target(workspace.read("meta"), top_n)
    )
    workspace.report("leaderboard", top_results, unless_empty=True)
    return top_results


def metric_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each rule's accuracy and importance quality over time, for a trend chart."""
    return results.build_trend_points(_read_log(spark, data_dir, out_dir, "meta"))


def validation_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the ten distinct keys with the highest kept accuracy, for walk-forward validation."""
    return results.get_top_keys_by_accuracy(_read_log(spark, data_dir, out_dir, "meta"))


def tuning_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    promise: TuningThresholds = TuningThresholds(),
) -> DataFrame:
    """Return the untuned keys that meet the tuning thresholds, with the baseline each must beat."""
    return results.get_tuning_candidates(
        _read_log(spark, data_dir, out_dir, "meta"), promise
    )


def tuning_verdict(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    margins: ImprovementMargins = ImprovementMargins(),
) -> DataFrame:
    """Compare each completed hyperparameter search with its key's baseline at that time, and log the outcome."""
    workspace = Workspace(spark, data_dir, out_dir)
    with workspace.run("tuning_verdict") as run:
        searches = workspace.read("tuning_runs")
        meta = workspace.read("meta")
        outcomes = run.step(
            "verdicts",
            lambda: results.compare_searches_to_baseline(searches, meta, margins),
        )
        entries = outcomes.selectExpr(
            "*", "score_after AS accuracy", "shap_after AS shap_quality"
        )
        run_concurrently(
            spark,
            *(
                partial(run.log, name, "verdicts", entries)
                for name in ("tuning_results", "meta")
            )
        )
        return outcomes.select(
            "id",
            *LOG_KEY,
            "score_before",
            "score_after",
            "shap_before",
            "shap_after",
            "kept"
        )


def tuning_param_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which booster hyperparameters the searches select, and how well those models score."""
    return setting_effects(Workspace(spark, data_dir).read("tuning_runs"))


def top_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the five most important features per logged key, and export the top three, which form its label."""
    workspace = Workspace(spark, data_dir, out_dir)
    ranked_features = checkpoint(
        importances.get_top_features(workspace.read("shap_features"))
    )
    workspace.report("top_features", importances.filter_label_features(ranked_features))
    return ranked_features


def prune_weak_rules(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weak_quality: float = WEAK_QUALITY_THRESHOLD,
) -> DataFrame:
    """Mark the logged keys whose features have almost no importance."""
    workspace = Workspace(spark, data_dir, out_dir)
    return importances.compute_quality_per_key(
        workspace.read("shap_features"), workspace.read("meta"), weak_quality
    )


def importance_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pivot the logged importances to one column per flag, for a heatmap."""
    return importances.pivot_flag_importances(
        _read_log(spark, data_dir, out_dir, "shap_features")
    )


def feature_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every logged importance with its feature category."""
    log = _read_log(spark, data_dir, out_dir, "shap_features")
    return log.drop("logged_at").withColumn(
        "feature_type", importances.get_feature_category("feature")
    )


def run_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a one-row summary: counts of training rows, models, rules and scored journals, plus the best scores."""
    workspace = Workspace(spark, data_dir, out_dir)
    with workspace.run("run_summary") as run:
        return summarise_research(run, build_training_rows(workspace.bars(), []))


def summarise_research(run: Run, rows: DataFrame) -> DataFrame:
    """Build and export the ``run_summary`` report within an existing run, using the given training rows."""
    workspace = run.workspace
    log_stats = workspace.read("meta").selectExpr(
        "count(*) AS models",
        "count(DISTINCT combo) AS combos",
        "max(accuracy) AS top_accuracy",
        "max(shap_quality) AS top_shap",
    )
    n_rows, n_journals, stats_row = run_concurrently(
        run.spark,
        rows.count,
        all_journals(workspace).filter("status = 'ok'").count,
        log_stats.first,
    )
    summary = create_local_table(
        run.spark,
        [{"dataset_rows": n_rows, "feedback_scores": n_journals, **stats_row.asDict()}],
        """dataset_rows bigint, models bigint, combos bigint, feedback_scores bigint,
        top_accuracy double, top_shap double""",
    )
    workspace.report("run_summary", summary.withColumn("run_at", run.time))
    return summary


def promote_prune(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strength: StrengthThresholds = StrengthThresholds(),
) -> DataFrame:
    """Upsert the rule history: insert new keys, promote consistently strong ones and mark weak ones as pruned."""
    with Workspace(spark, data_dir, out_dir).run("promote_prune") as run:
        return update_history(run, strength)


def update_history(
    run: Run, strength: StrengthThresholds = StrengthThresholds()
) -> DataFrame:
    """Upsert the rule history within an existing run. See ``promote_prune``."""
    history = run.workspace.table("combo_history")
    tag = run.tag("promotion")
    existing = history.read(before=tag)
    updated = results.upsert_combo_history(
        existing, run.workspace.read("meta"), strength
    ).withColumns(
        {
            "id": coalesce("id", generate_new_ids(existing, "id")),
            "logged_at": coalesce("logged_at", run.time),
        }
    )
    stored = nullify_non_finite(history.replace(updated, tag))
    old_id = when(col("id") <= existing.agg(F.max("id")).scalar(), col("id"))
    return (
        Blocks.cut(stored, LOG_KEY, ["id"])
        .numbered("entry_no")
        .select(
            *LOG_KEY,
            "entry_no",
            old_id.alias("old_id"),
            "avg_accuracy",
            "avg_shap",
            "uses",
            "pruned",
            "promoted"
        )
    )


def repair_log_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rewrite the result log with legacy keys normalised, and parse each rule's flags from its combo."""
    workspace = Workspace(spark, data_dir, out_dir)
    meta = workspace.table("meta")
    with workspace.run("repair_log_keys") as run:
        repaired = results.normalise_legacy_keys(meta.read(before=run.stamp))
        meta.replace(repaired.drop("repaired"), run.stamp)
        return repaired.select(
            "id", *LOG_KEY, "repaired", parse_combo_flags("combo").alias("features")
        )


def clean_run_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the three logs and drop orphan importances that match no logged model."""
    with Workspace(spark, data_dir, out_dir).run("clean_run_logs") as run:
        return clean_logs(run)


def clean_logs(run: Run) -> DataFrame:
    """Compact and clean the logs within an existing run. See ``clean_run_logs``."""
    tag = run.tag("cleaning")
    meta = run.workspace.table("meta").read(before=tag)

    def compact(name: str) -> DataFrame:
        log = run.workspace.table(name)
        existing = log.read(before=tag)
        cleaned = (
            importances.drop_orphan_importances(existing, meta)
            if name == "shap_features"
            else existing
        )
        stored = log.replace(cleaned.hint("rebalance"), tag)
        input_markers = existing.selectExpr("target", "1 AS given")
        combined = input_markers.unionByName(
            stored.select("target", "id"), allowMissingColumns=True
        )
        return combined.withColumn("log_name", lit(name))

    logs = run_concurrently(
        run.spark,
        *(partial(compact, name) for name in ("meta", "shap_features", "combo_history"))
    )
    return (
        reduce(DataFrame.unionByName, logs)
        .groupBy("log_name", "target")
        .agg(
            count("id").alias("rows_kept"),
            expr("count(given) - count(id) AS rows_removed"),
            F.max("id").alias("max_id"),
        )
    )
