"""Jobs that store, compare and explain saved flag-rule models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline_outer

from barsift.functions.patterns import cell_label
from barsift.models import shapley, store
from barsift.operators.features import compute_features, build_training_rows
from barsift.operators.importances import is_weak
from barsift.operators.splits import sample_rows
from barsift.storage.workspace import Workspace
from barsift.vocabulary import BAR_KEY, CLASSIFICATION, DEFAULT_TARGET


def _load_cell_scores(workspace: Workspace, condition: str = "true") -> DataFrame:
    return store.compute_cell_scores(workspace.savings().filter(condition))


def store_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the latest version for each model key, report unusable models, and list the models as read back."""
    workspace = Workspace(spark, data_dir, out_dir)
    with workspace.run("store_models") as run:
        latest = store.get_latest_models(workspace.table("saved_models").read())
        stored = store.with_usable_flag(
            workspace.table("model_store").replace(latest, run.stamp)
        )
        listing = stored.selectExpr(
            "model_id",
            *store.MODEL_KEY_COLUMNS,
            "n_versions",
            "array_size(terms) AS n_terms",
            "usable",
        )
        workspace.report("unusable_models", listing.filter("NOT usable"))
        return listing


def model_consensus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Score every bar with all usable classifiers for a target and measure their agreement."""
    workspace = Workspace(spark, data_dir, out_dir)
    scores = _load_cell_scores(workspace, f"task = '{CLASSIFICATION}'").filter(
        col("target") == target
    )
    votes = store.with_consensus(
        compute_features(workspace.bars(), ["pattern"]), scores
    )
    return votes.select(*BAR_KEY, "n_models", "n_up", "avg_confidence", "top_model_id")


def model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate every usable model on the current training rows: accuracy for classifiers, R squared for regressors."""
    workspace = Workspace(spark, data_dir, out_dir)
    return store.compute_metrics(
        build_training_rows(workspace.bars()), _load_cell_scores(workspace)
    )


def shapley_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute each usable model's prediction to its flags, for every cell that occurs in the training rows."""
    workspace = Workspace(spark, data_dir, out_dir)
    models = store.weight_cells_by_row_count(
        build_training_rows(workspace.bars()), _load_cell_scores(workspace)
    )
    total_output = f"aggregate(cells, 0D, (total, each) -> total + each.weight * {shapley.output_sql('each.score')})"
    return shapley.values_per_cell(
        models.selectExpr("*", f"{total_output} / n_rows AS base_value")
    ).select(
        "model_id",
        cell_label("cell", "features").alias("cell"),
        "feature",
        col("weight").alias("n_rows"),
        expr(f"{shapley.output_sql('score')} AS prediction"),
        "base_value",
        "shap_value",
    )


def shapley_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each flag's mean absolute Shapley value per usable model over all training rows, and mark weak models."""
    workspace = Workspace(spark, data_dir, out_dir)
    models = shapley.with_importances(
        store.weight_cells_by_row_count(
            build_training_rows(workspace.bars()), _load_cell_scores(workspace)
        )
    )
    pruned = is_weak("shap_quality").alias("pruned")
    return models.select(
        "model_id", inline_outer("importances"), "shap_quality", pruned
    )


def sampled_shapley_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute flag importances per usable model, using 500 sampled rows as both explained and background data."""
    workspace = Workspace(spark, data_dir, out_dir)
    sample = sample_rows(build_training_rows(workspace.bars(), ["pattern"]))
    models = shapley.with_importances(
        store.weight_cells_by_row_count(sample, _load_cell_scores(workspace))
    )
    importances = models.select("model_id", "n_rows", inline_outer("importances"))
    return importances.selectExpr(
        "model_id", "feature", "n_rows AS n_sample", "importance"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """For each usable classifier and flag, compute the share of training predictions that shuffling the flag flips."""
    workspace = Workspace(spark, data_dir, out_dir)
    scores = _load_cell_scores(workspace, f"task = '{CLASSIFICATION}'")
    return store.compute_flip_rates(
        store.weight_cells_by_row_count(build_training_rows(workspace.bars()), scores)
    )
