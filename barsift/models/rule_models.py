"""Fitting a model for every flag rule and target in one job.

A rule's model sees only the rule's flags, so all it can learn is one score per cell. Bars are reduced to totals
per cell, a learner gives every cell its score, and accuracies follow from the same totals without another pass.

The table that passes between these steps has one row per model and ``cell``. Its ``n_train`` and ``n_valid`` count
rows, and ``y_train`` and ``y_valid`` sum their labels or returns.
"""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, expr, inline, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsift.functions.numbers import logistic
from barsift.functions.patterns import bit_position_sql
from barsift.models.shapley import with_importances
from barsift.models.trees import (
    FOREST_TREES,
    BoostingSettings,
    fit_boosted_classifiers,
    fit_boosted_returns,
    cell_indices,
    flag_bins,
    fit_forest_probabilities,
    log_odds,
)
from barsift.operators.cells import (
    aggregate_cell_totals,
    unpivot_targets,
    aggregate_totals,
)
from barsift.operators.ordering import Blocks
from barsift.operators.splits import (
    UNSTRATIFIED,
    build_stratified_splits,
    explode_chunks_by_target,
    build_walk_forward_folds,
    sample_rows,
    with_holdout,
)
from barsift.runtime import repartition_for_parallelism
from barsift.vocabulary import (
    CLASSIFICATION,
    MIN_SUPPORT,
    REGRESSION,
    SEED,
    TARGETS,
    WEAK_QUALITY_THRESHOLD,
)

# 'lookup' gives each cell its own majority or mean, which is where a deep enough tree ensemble ends up.
LOOKUP = "lookup"
BOOSTED = "boosted"
FOREST = "forest"
FAMILIES = (LOOKUP, BOOSTED, FOREST)

DIRECTION_TOTALS = {
    "n_valid": "count_if(held_{target})",
    "y_train": "count_if(NOT held_{target} AND {target} > 0)",
    "y_valid": "count_if(held_{target} AND {target} > 0)",
}
_RETURN_TOTALS = {
    "n_valid": "count_if(held_out)",
    "y_train": "sum(if(held_out, 0, {target}))",
    "y_valid": "sum(if(held_out, {target}, 0))",
    "squares_train": "sum(if(held_out, 0, {target} * {target}))",
    "squares_valid": "sum(if(held_out, {target} * {target}, 0))",
}

# The score of n rows whose labels or returns sum to y. Half a row on each side keeps the log-odds finite.
_ESTIMATE_SQL = {
    CLASSIFICATION: "ln(({y} + 0.5D) / ({n} - {y} + 0.5D))",
    REGRESSION: "coalesce(try_divide({y}, {n}), 0)",
}

# Tree models of equal width are fitted together, in up to this many batches.
_TREE_BATCHES = 64

# Returns whose squared deviations are a smaller share of their squares than this differ only by rounding.
_EQUAL_RETURNS_TOLERANCE = 1e-12


def fit_rules(
    rows: DataFrame,
    rules: DataFrame,
    task: str = CLASSIFICATION,
    family: str = LOOKUP,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit and validate a model per rule, target and group ``by``, where the rule fires on enough rows.

    ``rows`` is a stored table of training rows, and ``rules`` has distinct combos with their features and mask.
    Without groups the models are also explained, on a sample of the rows, and weak ones are marked ``pruned``.
    """
    if task == CLASSIFICATION:
        patterns = aggregate_totals(
            with_holdout(rows, build_stratified_splits(TARGETS), by),
            [*by, "pattern"],
            DIRECTION_TOTALS,
        )
    else:
        patterns = aggregate_totals(
            with_holdout(rows, UNSTRATIFIED, by), [*by, "pattern"], _RETURN_TOTALS
        )
    if not by:
        explained = sample_rows(
            rows.select("symbol", "bar_time", "pattern")
        ).selectExpr("pattern", "1L AS weight")
        patterns = patterns.unionByName(explained, allowMissingColumns=True)
    cells = aggregate_cell_totals(patterns, rules, by)
    keys = [*by, "mask", "target"]
    scored = score_cells(
        unpivot_targets(cells).selectExpr("*", "n_rows - n_valid AS n_train"),
        keys,
        task,
        family,
    )
    models = summarise_models(scored, keys, task).where(col("support") >= MIN_SUPPORT)
    if not by:
        models = with_importances(models).withColumn(
            "pruned", col("shap_quality") < WEAK_QUALITY_THRESHOLD
        )
    return models.join(rules.select("mask", "combo", "features"), "mask").withColumn(
        "family", lit(family)
    )


def aggregate_chunk_totals(series: Blocks, targets: Sequence[str]) -> DataFrame:
    """Per target, walk-forward chunk and pattern, the numbers of bars ``n`` and of up moves ``y``; symbols pooled."""
    bars = explode_chunks_by_target(series, targets, ["pattern"])
    return bars.groupBy("target", "chunk", "pattern").agg(
        expr("count(*) AS n"), expr("count_if(outcome > 0) AS y")
    )


def walk_forward(chunks: DataFrame, rules: DataFrame, family: str) -> DataFrame:
    """For rules with a ``target`` each, fit a classifier per fold on one chunk's totals and test it on the next."""
    patterns = build_walk_forward_folds(chunks).selectExpr(
        "target",
        "fold",
        "pattern",
        *(f"if(held_out, 0, {total}) AS {total}_train" for total in "ny"),
        *(f"if(held_out, {total}, 0) AS {total}_valid" for total in "ny"),
    )
    keys = ["mask", "target", "fold"]
    cells = aggregate_cell_totals(patterns, rules, ["target", "fold"]).join(
        rules, ["mask", "target"], "left_semi"
    )
    models = summarise_models(
        score_cells(cells, keys, CLASSIFICATION, family), keys, CLASSIFICATION
    )
    return rules.join(models, ["mask", "target"]).selectExpr(
        *rules.columns, "fold", "n_valid AS n_test", "y_valid AS n_test_up", "accuracy"
    )


def score_cells(
    cells: DataFrame, keys: Sequence[str], task: str, family: str
) -> DataFrame:
    """Learn from the training totals: add each cell's ``score`` and its model's ``intercept``, for unseen cells."""
    if family not in FAMILIES or (family == FOREST and task != CLASSIFICATION):
        raise ValueError(f"There is no {family} learner for the {task} of flag rules.")
    estimate = _ESTIMATE_SQL[task]
    of_model = f"OVER (PARTITION BY {', '.join(keys)})"
    with_intercept = cells.selectExpr(
        "*",
        estimate.format(y=f"sum(y_train) {of_model}", n=f"sum(n_train) {of_model}")
        + " AS intercept",
    )
    if family == LOOKUP:
        own = estimate.format(y="y_train", n="n_train")
        return with_intercept.selectExpr(
            "*", f"if(n_train > 0, {own}, intercept) AS score"
        )
    batches = with_intercept.selectExpr(
        "*", "bit_count(mask) AS width", f"pmod(hash(mask), {_TREE_BATCHES}) AS batch"
    )
    batch_keys = [
        *(key for key in keys if key not in ("mask", "target")),
        "width",
        "batch",
    ]
    schema = StructType(batches.schema.toNullable().fields).add("score", "double")
    fit = partial(_compute_tree_scores, task=task, family=family)
    return (
        repartition_for_parallelism(batches, *batch_keys)
        .groupBy(*batch_keys)
        .applyInArrow(
            lambda batch: batch.append_column("score", pa.array(fit(batch))), schema
        )
        .drop("width", "batch")
    )


def fit_groups(
    cells: DataFrame, keys: Sequence[str], fit: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """One row per model: what ``fit`` makes of the model's cells, in a task."""
    fitted = StructType.fromDDL(schema)
    as_arrow = to_arrow_schema(fitted)
    groups = repartition_for_parallelism(cells, *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda model: pa.Table.from_pylist([fit(model)], as_arrow), fitted
    )


def summarise_models(scored: DataFrame, keys: Sequence[str], task: str) -> DataFrame:
    """One row per model: its support, sizes, scores and ``cells``. A regressor's ``accuracy`` is its R squared."""
    if task == CLASSIFICATION:
        metrics = [f"{accuracy_sql('n_train', 'y_train')} AS train_accuracy"]
        metrics.append(f"{accuracy_sql('n_valid', 'y_valid')} AS accuracy")
    else:
        metrics = [
            f"{r_squared_sql('n_valid', 'y_valid', 'squares_valid')} AS accuracy"
        ]
        overall = r_squared_sql(
            "(n_train + n_valid)",
            "(y_train + y_valid)",
            "(squares_train + squares_valid)",
        )
        metrics.append(f"{overall} AS overall_r2")
    weight = "coalesce(weight, 0)" if "weight" in scored.columns else "0L"
    columns = [
        f"'{task}' AS task",
        "sum(if(cell = mask, n_train + n_valid, 0)) AS support",
        *metrics,
        *(f"sum({total}) AS {total}" for total in ("n_train", "n_valid", "y_valid")),
        "max(intercept) AS intercept",
        f"sort_array(collect_list(struct(cell, score, {weight} AS weight))) AS cells",
    ]
    return scored.groupBy(*keys).agg(*map(expr, columns))


def accuracy_sql(n: str, n_up: str) -> str:
    """An aggregate over scored cells: the share of rows that are predicted rightly."""
    return f"try_divide(sum(if(score > 0, {n_up}, {n} - {n_up})), sum({n}))"


def r_squared_sql(n: str, total: str, squares: str) -> str:
    """An aggregate over scored cells: the share of the returns' variance that is explained; null if they are equal."""
    errors = f"sum({squares} - 2 * score * {total} + {n} * score * score)"
    deviations = f"(sum({squares}) - try_divide(sum({total}) * sum({total}), sum({n})))"
    return f"if({deviations} > {_EQUAL_RETURNS_TOLERANCE} * sum({squares}), 1 - try_divide({errors}, {deviations}), NULL)"


def as_saved(models: DataFrame, *extra: str) -> DataFrame:
    """Fitted models in the form of the model store, with one term per cell."""
    holds = "getbit(each.cell, places[place]) = 1"
    term = f"""named_struct(
        'all_of', filter(features, (name, place) -> {holds}),
        'none_of', filter(features, (name, place) -> NOT {holds}),
        'weight', each.score - intercept
    )"""
    return (
        models.withColumn("features", array_distinct("features"))
        .selectExpr(
            "*", f"transform(features, name -> {bit_position_sql('name')}) AS places"
        )
        .withColumn("terms", expr(f"transform(cells, each -> {term})"))
        .select(*extra, "family", "task", "features", "target", "intercept", "terms")
    )


def predict_per_cell(models: DataFrame) -> DataFrame:
    """What each fitted model predicts in each of its cells: up or not, and for a classifier how confidently."""
    return models.select("combo", "target", "task", "mask", inline("cells")).select(
        "combo",
        "target",
        "mask",
        "cell",
        expr("int(score > 0) AS prediction"),
        when(col("task") == CLASSIFICATION, logistic("score")).alias("confidence"),
    )


def _compute_tree_scores(cells: pa.Table, task: str, family: str) -> np.ndarray:
    """The scores of the cells of several models of equal width."""
    masks = cells["mask"].to_numpy()
    model_keys = masks * len(TARGETS) + [
        TARGETS.index(target) for target in cells["target"].to_pylist()
    ]
    seeds, model = np.unique(model_keys, return_inverse=True)
    indices, place = np.unique(
        cell_indices(cells["cell"].to_numpy(), masks), return_inverse=True
    )
    bins = flag_bins(indices, mask=2 ** cells["width"][0].as_py() - 1)
    counts, sums = np.zeros((2, len(seeds), len(indices)))
    counts[model, place], sums[model, place] = (
        cells["n_train"].to_numpy(),
        cells["y_train"].to_numpy(),
    )
    if task == REGRESSION:
        return fit_boosted_returns(bins, counts, sums)[model, place]
    ups, downs = np.int64([sums, counts - sums])
    if family == BOOSTED:
        scores = fit_boosted_classifiers(
            bins,
            ups,
            downs,
            [BoostingSettings()] * len(seeds),
            np.random.default_rng(SEED),
        ).scores
    else:
        randoms = (np.random.default_rng([SEED, seed]) for seed in seeds)
        votes = FOREST_TREES * np.array(
            [fit_forest_probabilities(bins, *each) for each in zip(ups, downs, randoms)]
        )
        scores = log_odds(votes, FOREST_TREES - votes)
    return scores[model, place]
