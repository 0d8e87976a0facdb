"""Validation, scoring and evaluation of saved rule models.

A bar's score is the model's intercept plus the weight of every term whose ``all_of`` flags are all true and whose
``none_of`` flags are all false. Terms are summed once per cell rather than per bar.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    max_by,
    size,
    struct,
)

from barsift.functions.numbers import finite_or_null_sql, logistic
from barsift.functions.patterns import (
    FAMILIES,
    OPPOSED_FAMILIES,
    flags_to_mask,
    features_to_mask,
    mask_sql,
    bit_position_sql,
)
from barsift.models.rule_models import accuracy_sql, r_squared_sql
from barsift.operators.cells import (
    aggregate_cell_totals,
    unpivot_targets,
    aggregate_totals,
)
from barsift.operators.rules import MAX_RULE_FLAGS
from barsift.operators.skew import map_broadcast_slices, join_lookup
from barsift.vocabulary import CLASSIFICATION, FLAGS, REGRESSION, TARGETS

MODEL_KEY_COLUMNS = ("family", "task", "features", "target")


def _is_subset_sql(subset: str, superset: str) -> str:
    return f"array_size(array_except({subset}, {superset})) = 0"


_VALID_MODEL_SQL = f"""
    task IN ('{CLASSIFICATION}', '{REGRESSION}')
    AND target IN {TARGETS}
    AND size(features) > 0
    AND size(array_intersect(features, array{FLAGS})) = size(features)
    AND {finite_or_null_sql("intercept")} IS NOT NULL
    AND forall(terms, term ->
        {finite_or_null_sql("term.weight")} IS NOT NULL
        AND {_is_subset_sql("term.all_of", "features")}
        AND {_is_subset_sql("term.none_of", "features")}
    )
"""
_PACKED_TERMS_SQL = f"""transform(terms, term ->
    struct({mask_sql("term.all_of")} AS all_of, {mask_sql("term.none_of")} AS none_of, term.weight AS weight)
)"""
_SCORE_SQL = """aggregate(terms, intercept, (score, term) ->
    if(cell & term.all_of = term.all_of AND cell & term.none_of = 0, score + term.weight, score)
)"""


def get_latest_models(versions_df: DataFrame) -> DataFrame:
    """Return the latest version for each model key, even if it is invalid, along with the version count."""
    latest_version = max_by(
        struct("model_id", "intercept", "terms", "saved_at"), "model_id"
    )
    latest_df = versions_df.groupBy(*MODEL_KEY_COLUMNS).agg(
        latest_version.alias("last"), count("*").alias("n_versions")
    )
    return latest_df.select(*MODEL_KEY_COLUMNS, "last.*", "n_versions")


def is_valid_model() -> Column:
    """Check that a model has a known task and target, distinct flags, and finite terms that use only those flags."""
    return expr(f"coalesce({_VALID_MODEL_SQL}, false)")


def with_usable_flag(models_df: DataFrame) -> DataFrame:
    """Add ``usable``, true for valid models with at most five flags, whose cells can all be enumerated."""
    return models_df.withColumn(
        "usable", is_valid_model() & (size("features") <= MAX_RULE_FLAGS)
    )


def compute_cell_scores(versions_df: DataFrame) -> DataFrame:
    """Return one row with a ``score`` for each cell (up to 32) of each model whose latest version is usable."""
    set_flag_sql = (
        f"transform(cells, cell -> cell | shiftleft(1L, {bit_position_sql('name')}))"
    )
    return (
        with_usable_flag(get_latest_models(versions_df))
        .filter("usable")
        .withColumns(
            {"mask": features_to_mask("features"), "terms": expr(_PACKED_TERMS_SQL)}
        )
        .selectExpr(
            "*",
            f"explode(aggregate(features, array(0L), (cells, name) -> cells || {set_flag_sql})) AS cell",
        )
        .selectExpr(
            "model_id",
            *MODEL_KEY_COLUMNS,
            "mask",
            "intercept",
            "cell",
            f"{_SCORE_SQL} AS score",
        )
    )


def with_single_model_scores(
    df: DataFrame, models_df: DataFrame, mask: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the ``score`` from a single model, or from one model per group; null if there is no valid model.

    All cells are enumerated for models with up to five flags. For wider models, only the cells present in ``df``
    are scored, so it should be materialized.
    """
    keyed_df = df.withColumns({"mask": lit(mask), "cell": expr(f"pattern & {mask}")})
    valid_models_df = models_df.filter(is_valid_model()).withColumns(
        {"mask": features_to_mask("features"), "terms": expr(_PACKED_TERMS_SQL)}
    )
    if mask.bit_count() <= MAX_RULE_FLAGS:
        bit_values = (
            (0, 1 << bit) for bit in range(mask.bit_length()) if mask >> bit & 1
        )
        all_cells = lit(list(map(sum, product(*bit_values))))
        cells_df = valid_models_df.filter(col("mask") == mask).withColumn(
            "cell", explode(all_cells)
        )
    else:
        cells_df = (
            keyed_df.select(*group_cols, "mask", "cell")
            .distinct()
            .join(valid_models_df, [*group_cols, "mask"])
        )
    scores_df = cells_df.selectExpr(*group_cols, "cell", f"{_SCORE_SQL} AS score")
    return join_lookup(keyed_df, scores_df, [*group_cols, "cell"], row_bytes=64).select(
        *df.columns, "score"
    )


def with_scores(
    df: DataFrame, scores_df: DataFrame, n_scores: int | None = None
) -> DataFrame:
    """Return each row once per model, joined to that model's cell in ``scores_df`` for the row's ``pattern``.

    Uses broadcast joins, so ``df`` is never shuffled.
    """

    def join_slice(slice_df: DataFrame) -> DataFrame:
        masked_df = df.withColumn(
            "mask", explode(slice_df.agg(collect_set("mask")).scalar())
        )
        return masked_df.withColumn("cell", expr("pattern & mask")).join(
            broadcast(slice_df), ["mask", "cell"]
        )

    return map_broadcast_slices(scores_df, join_slice, n_scores)


def with_consensus(df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Add consensus statistics from the classifiers in ``scores_df`` for each row's ``pattern``.

    Votes are precomputed for every possible pattern of the models' flags. This lookup table has at most 314,928 rows
    regardless of the number of models and bars, so it is broadcast and the bars are scanned once.
    """
    used_flags_df = scores_df.agg(coalesce(bit_or("mask"), lit(0)).alias("used"))
    patterns_df = used_flags_df.withColumn("pattern", lit(0))
    for family in FAMILIES:
        states = [
            0,
            *(flags_to_mask([flag]) for flag in family),
            *([] if family in OPPOSED_FAMILIES else [flags_to_mask(family)]),
        ]
        patterns_sql = f"array_distinct(array({', '.join(f'pattern + (used & {state})' for state in states)}))"
        patterns_df = patterns_df.selectExpr(
            "used", f"explode({patterns_sql}) AS pattern"
        )
    votes_df = (
        with_scores(patterns_df, scores_df)
        .groupBy(col("pattern").alias("seen"))
        .agg(
            expr("int(count(*)) AS n_models"),
            expr("int(count_if(score > 0)) AS n_up"),
            avg(logistic("score")).alias("avg_confidence"),
            expr("min_by(model_id, struct(0 - score, model_id)) AS top_model_id"),
        )
    )
    return (
        df.withColumn("seen", col("pattern").bitwiseAND(used_flags_df.scalar()))
        .join(broadcast(votes_df), "seen", "left")
        .fillna(0, ["n_models", "n_up"])
        .drop("seen")
    )


def compute_metrics(training_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute each model's accuracy (R squared for regressors) on the training rows."""
    totals_df = unpivot_targets(
        aggregate_cell_totals(
            aggregate_totals(
                training_df, ["pattern"], ["n_up", "return_sum", "square_sum"]
            ),
            scores_df,
        )
    )
    metric_exprs = accuracy_sql("n_rows", "n_up"), r_squared_sql(
        "n_rows", "return_sum", "square_sum"
    )
    return (
        scores_df.join(totals_df, ["mask", "cell", "target"], "left")
        .groupBy("model_id", "task", "target")
        .agg(
            expr("coalesce(sum(n_rows), 0) AS n_rows"),
            expr(
                f"if(task = '{CLASSIFICATION}', {', '.join(metric_exprs)}) AS accuracy"
            ),
        )
    )


def weight_cells_by_row_count(df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return one row per model with its ``cells`` weighted by row count in ``df``; empty if ``df`` is empty."""
    counts_df = aggregate_cell_totals(
        df.groupBy("pattern").agg(count("*").alias("weight")), scores_df
    )
    return (
        scores_df.join(counts_df, ["mask", "cell"], "left")
        .groupBy("model_id", "task", "features", "mask", "intercept")
        .agg(
            expr(
                "sort_array(collect_list(struct(cell, score, coalesce(weight, 0) AS weight))) AS cells"
            ),
            F.sum("weight").alias("n_rows"),
        )
        .filter("n_rows > 0")
    )


def compute_flip_rates(models_df: DataFrame) -> DataFrame:
    """Compute the probability that permuting a flag flips the predicted class, per weighted classifier and ``feature``.

    This is the expected value over random permutations: each row whose class depends on the flag is weighted by
    the fraction of rows in which the flag has the opposite value.
    """
    cells_df = (
        models_df.selectExpr(
            "*",
            "map_from_arrays(cells.cell, cells.score) AS score_of",
            "explode(features) AS feature",
        )
        .selectExpr(
            "*",
            f"shiftleft(1L, {bit_position_sql('feature')}) AS flag",
            "inline(cells)",
        )
        .selectExpr(
            "*",
            "cell & flag != 0 AS is_set",
            "(score > 0) != (score_of[cell ^ flag] > 0) AS hinges",
        )
    )

    def fraction_sql(condition: str) -> str:
        return f"sum(if({condition}, weight, 0)) / n_rows"

    flip_rate_sql = " + ".join(
        f"{fraction_sql(f'hinges AND {flag_state}')} * {fraction_sql(f'NOT ({flag_state})')}"
        for flag_state in ("is_set", "NOT is_set")
    )
    return cells_df.groupBy("model_id", "feature", "n_rows").agg(
        expr(f"{flip_rate_sql} AS importance")
    )


def filter_by_model_key(
    versions_df: DataFrame, family: str, task: str, features: Sequence[str], target: str
) -> DataFrame:
    """Return all saved versions of the model with the given key."""
    for column, value in zip(MODEL_KEY_COLUMNS, (family, task, list(features), target)):
        versions_df = versions_df.filter(col(column) == lit(value))
    return versions_df
