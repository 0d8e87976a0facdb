"""Serialization, scoring and Shapley explanations for models with continuous features.

A model's score is the sum of its intercept, weighted inputs and tree outputs. Models are stored as one row per tree.
Their size is bounded by their hyperparameters regardless of the number of bars, so they are broadcast for scoring.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    expr,
    posexplode_outer,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barsift.models.binned_trees import CellOutputs, Tree, outputs_along_walks
from barsift.models.rule_models import FOREST
from barsift.operators.splits import sample_rows
from barsift.runtime import share
from barsift.sources.tables import create_local_table
from barsift.vocabulary import BAR_KEY, CLASSIFICATION, SEED

MODEL_KEY_COLUMNS = ("family", "task", "combo", "target")
# Placeholder combo for a model trained on all features rather than on a rule.
ALL_FEATURES = "all_features"

_MODEL_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(MODEL_KEY_COLUMNS, pa.string())
    | {
        "inputs": pa.list_(pa.string()),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
    | {
        "tree_no": pa.int32(),
        "input": pa.list_(pa.int8()),
        "value": pa.list_(pa.float64()),
    }
    | {"left": pa.list_(pa.int32())}
)
SAVED_MODEL_SCHEMA = from_arrow_schema(_MODEL_ARROW_SCHEMA)

_EMPTY_TREE = Tree(np.full(1, -1), np.zeros(1), np.zeros(1, int))
_PERMUTATIONS_PER_BATCH = 2**12


@dataclass(frozen=True)
class ModelSpec:
    """A model's key and input columns."""

    family: str
    task: str
    combo: str
    target: str
    inputs: tuple[str, ...]

    @property
    def identity(self) -> dict[str, str]:
        return {name: getattr(self, name) for name in MODEL_KEY_COLUMNS}

    @property
    def held_out(self) -> str:
        """The name of the column that flags holdout rows, which must be excluded from training."""
        return f"held_{self.target}" if self.task == CLASSIFICATION else "held_out"


@dataclass(frozen=True)
class Model:
    spec: ModelSpec
    intercept: float
    trees: Sequence[Tree] = ()
    weights: Sequence[float] = ()

    @cached_property
    def _of_trees(self) -> CellOutputs:
        return CellOutputs(self.trees)

    def outputs(self, features: np.ndarray) -> np.ndarray:
        """Predict the up-move probability (classifier) or return (regressor). Forest scores need no link function."""
        scores = self.intercept + (
            self._of_trees.of(features) if self.trees else np.zeros(len(features))
        )
        for feature_idx, weight in enumerate(self.weights):
            scores += weight * features[:, feature_idx]
        return self._linked(scores)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict the class or return for each row."""
        outputs = self.outputs(features)
        return (
            (outputs > 0.5).astype(float)
            if self.spec.task == CLASSIFICATION
            else outputs
        )

    def predictions_along_walks(
        self, start: np.ndarray, end: np.ndarray, switch_steps: np.ndarray
    ) -> np.ndarray:
        """Predict the class or return at each step of each feature permutation; see ``outputs_along_walks``."""
        scores = self.intercept + outputs_along_walks(
            self.trees, start, end, switch_steps
        )
        if self.weights:
            deltas = np.take_along_axis(
                (end - start) * self.weights, switch_steps.argsort(axis=1), axis=1
            )
            scores += np.column_stack([start @ self.weights, deltas]).cumsum(axis=1)
        return (
            (self._linked(scores) > 0.5).astype(float)
            if self.spec.task == CLASSIFICATION
            else scores
        )

    def _linked(self, scores: np.ndarray) -> np.ndarray:
        """Apply the inverse link function. Forest scores are rounded so that a tied vote is exactly 0.5."""
        if self.spec.task != CLASSIFICATION:
            return scores
        return (
            scores.round(12)
            if self.spec.family == FOREST
            else 0.5 + 0.5 * np.tanh(scores / 2)
        )

    def as_saved(self, first_tree_no: int = 0) -> pa.RecordBatch:
        model_fields = self.spec.identity | {
            "inputs": self.spec.inputs,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        trees = enumerate(self.trees or [_EMPTY_TREE], first_tree_no)
        rows = [
            model_fields
            | {
                "tree_no": tree_no,
                "input": np.int8(tree.input),
                "value": tree.value,
                "left": np.int32(tree.left),
            }
            for tree_no, tree in trees
        ]
        return pa.RecordBatch.from_pylist(rows, _MODEL_ARROW_SCHEMA)


class ScoredBars(NamedTuple):
    """Bars with their targets and an ``outputs`` array holding one value per model, in ``specs`` order."""

    rows: DataFrame
    specs: Sequence[ModelSpec]


def as_saved(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_batches(
            [model.as_saved() for model in models], _MODEL_ARROW_SCHEMA
        ),
        SAVED_MODEL_SCHEMA,
    )


def matches_model_key(spec: ModelSpec) -> Column:
    family, task, combo, target = (
        col(name) == value for name, value in spec.identity.items()
    )
    return family & task & combo & target


def deserialize_models(saved_df: DataFrame) -> list[Model]:
    """Collect saved rows to the driver and rebuild the models. Intended for a small number of models."""
    table = saved_df.toArrow().sort_by(
        [(name, "ascending") for name in (*MODEL_KEY_COLUMNS, "tree_no")]
    )
    offsets = np.flatnonzero(table["tree_no"].to_numpy() == 0)
    models = []
    for start, stop in zip(offsets, [*offsets[1:], len(table)]):
        first_row = (
            table.select([*MODEL_KEY_COLUMNS, "inputs", "intercept", "weights"])
            .slice(start, 1)
            .to_pylist()[0]
        )
        spec = ModelSpec(
            *(first_row[name] for name in MODEL_KEY_COLUMNS), tuple(first_row["inputs"])
        )
        trees = [
            Tree(*(table[name][i].values.to_numpy() for name in Tree._fields))
            for i in range(start, stop)
        ]
        models.append(
            Model(spec, first_row["intercept"], trees, tuple(first_row["weights"]))
        )
    return models


def get_input_columns(specs: Sequence[ModelSpec]) -> list[str]:
    return list(dict.fromkeys(name for spec in specs for name in spec.inputs))


def to_feature_matrix(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Convert ``columns`` to a float matrix with NaN for null. The layout is column-major, as trees read by column."""
    return np.stack(
        [
            batch[name].cast(pa.float64()).to_numpy(zero_copy_only=False)
            for name in columns
        ]
    ).T


def with_outputs(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return each row once per model, with the model key and ``output`` (null if any of the model's inputs is null)."""
    return explode_by_model(
        df.withColumn("outputs", build_outputs_column(df.sparkSession, models)), models
    ).drop("outputs")


def build_outputs_column(spark: SparkSession, models: Sequence[Model]) -> Column:
    """Build an array column with one output per model, in ``models`` order."""
    get_models = share(spark, models)
    input_cols = get_input_columns([model.spec for model in models])

    @arrow_udf("array<double>")
    def score_batch(values: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_struct_array(values)
        outputs = []
        for model in get_models():
            matrix = to_feature_matrix(batch, model.spec.inputs)
            outputs.append(
                np.where(np.isnan(matrix).any(axis=1), np.nan, model.outputs(matrix))
            )
        flat_outputs = pa.array(np.column_stack(outputs).ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(
            np.arange(0, len(flat_outputs) + 1, len(outputs), dtype=np.int32),
            flat_outputs,
        )

    return score_batch(struct(*input_cols))


def explode_by_model(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Explode ``outputs`` into one row per model, with the model key and its ``output``."""
    return _with_model_keys(_explode_outputs(df), models)


def with_outcomes(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Like ``explode_by_model``, but also add the ``realised_return`` and ``held_out`` flag for each model's target."""
    return _with_model_keys(_explode_outcomes(df, models), models)


def compute_holdout_scores(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute accuracy or R squared from the ``outputs``, target and holdout columns. All models must share a task."""

    def metric_sql(condition: str) -> str:
        if models[0].spec.task == CLASSIFICATION:
            return f"avg(int((output > 0.5) = (realised_return > 0))) FILTER (WHERE {condition})"
        mse = f"avg((realised_return - output) * (realised_return - output)) FILTER (WHERE {condition})"
        return f"1 - try_divide({mse}, var_pop(realised_return) FILTER (WHERE {condition}))"

    # Group by model number to avoid copying, hashing and comparing the four string key columns for every row.
    metrics_df = (
        _explode_outcomes(df, models)
        .groupBy("model_no")
        .agg(
            expr("count_if(NOT held_out) AS n_train"),
            expr("count_if(held_out) AS n_valid"),
            expr("count_if(output > 0.5) AS n_signals"),
            expr(
                "greatest(count_if(realised_return > 0), count_if(realised_return <= 0)) / count(*) AS majority_share"
            ),
            expr(f"{metric_sql('NOT held_out')} AS train_accuracy"),
            expr(f"{metric_sql('held_out')} AS accuracy"),
            expr(f"{metric_sql('true')} AS overall_accuracy"),
        )
    )
    return _with_model_keys(metrics_df, models)


def estimate_shapley_values(
    df: DataFrame, models: Sequence[Model], n_permutations: int
) -> DataFrame:
    """Estimate per-feature Shapley values of each model's ``prediction`` on a sample that is also the background set.

    Each permutation replaces a background row's features with those of the explained row, one at a time in random
    order. The change in prediction is that feature's marginal contribution (Strumbelj and Kononenko, 2014).
    Permutations are drawn in antithetic (reversed) pairs.

    Sampling noise biases the absolute mean contribution upward, while multiplying each pair's contribution by the
    sign of the other pairs' mean biases it downward. ``magnitude`` averages the two estimates, so it needs far fewer
    permutations than either.
    """
    spark, n_models = df.sparkSession, len(models)
    sample = sample_rows(
        df.select(*BAR_KEY, *get_input_columns([model.spec for model in models]))
    ).toArrow()
    get_shared = share(spark, (models, sample))
    rows_per_chunk = max(1, _PERMUTATIONS_PER_BATCH // n_permutations)

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shared_models, bars = get_shared()
        for chunk_no, model_no in (
            divmod(chunk_id, n_models)
            for batch in batches
            for chunk_id in batch["id"].to_pylist()
        ):
            model, explained_indices = (
                shared_models[model_no],
                np.arange(len(bars))[chunk_no * rows_per_chunk :][:rows_per_chunk],
            )
            contributions, predictions = _compute_marginal_contributions(
                model,
                to_feature_matrix(bars, model.spec.inputs),
                explained_indices,
                max(2, n_permutations // 2),
            )
            shap_values = contributions.mean(axis=0)
            lower_estimate = (
                np.sign(contributions.sum(axis=0) - contributions) * contributions
            ).mean(axis=0)
            row_idx, feature_idx = np.divmod(
                np.arange(shap_values.size), len(model.spec.inputs)
            )
            yield pa.record_batch(
                {
                    name: bars[name].take(explained_indices[row_idx]).combine_chunks()
                    for name in BAR_KEY
                }
                | {
                    "model_no": np.full(len(row_idx), model_no, np.int32),
                    "feature": pc.take(model.spec.inputs, feature_idx),
                }
                | {
                    "prediction": predictions[row_idx],
                    "shap_value": shap_values.ravel(),
                }
                | {"magnitude": (np.abs(shap_values) + lower_estimate).ravel() / 2}
            )

    n_chunks = n_models * -(-len(sample) // rows_per_chunk)
    chunks_df = spark.range(
        0, n_chunks, numPartitions=min(n_chunks, spark.sparkContext.defaultParallelism)
    )
    schema = """symbol string, bar_time timestamp_ntz, model_no int, feature string, prediction double,
        shap_value double, magnitude double"""
    return _with_model_keys(chunks_df.mapInArrow(explain_partition, schema), models)


def compute_feature_importances(shap_df: DataFrame) -> DataFrame:
    """Compute the mean absolute Shapley value per model and feature, rounded to remove summation-order noise."""
    return shap_df.groupBy(*MODEL_KEY_COLUMNS, "feature").agg(
        count("*").alias("n_sample"),
        expr("round(greatest(avg(magnitude), 0), 12) AS importance"),
        avg("shap_value").alias("mean_value"),
        avg("prediction").alias("base_value"),
    )


def _explode_outputs(df: DataFrame) -> DataFrame:
    # With a non-outer explode, Spark would add an empty-array filter that scores every row a second time.
    return df.select("*", posexplode_outer("outputs").alias("model_no", "output"))


def _explode_outcomes(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    def select_for_model(columns: Sequence[str]) -> Column:
        distinct_cols = list(dict.fromkeys(columns))
        index_sql = f"array({', '.join(str(distinct_cols.index(name)) for name in columns)})[model_no]"
        return expr(
            f"CASE {index_sql} {' '.join(f'WHEN {i} THEN {name}' for i, name in enumerate(distinct_cols))} END"
        )

    target_cols, holdout_cols = zip(
        *((model.spec.target, model.spec.held_out) for model in models)
    )
    return _explode_outputs(df).withColumns(
        {
            "realised_return": select_for_model(target_cols),
            "held_out": select_for_model(holdout_cols),
        }
    )


def _with_model_keys(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    model_keys = [
        model.spec.identity | {"model_no": model_no}
        for model_no, model in enumerate(models)
    ]
    schema = ", ".join(
        ["model_no int", *(f"{name} string" for name in MODEL_KEY_COLUMNS)]
    )
    return df.join(
        broadcast(create_local_table(df.sparkSession, model_keys, schema)), "model_no"
    ).drop("model_no")


def _compute_marginal_contributions(
    model: Model, sample: np.ndarray, explained_indices: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return contributions indexed by (permutation pair, explained row, feature), and the rows' predictions.

    Across the full sample, each row serves as the background once per pair.
    """
    n_rows, n_inputs = sample.shape
    background_indices = (
        np.random.default_rng(SEED)
        .random((n_pairs, n_rows))
        .argsort(axis=1)[:, explained_indices]
        .ravel()
    )
    switch_steps = 1 + np.random.default_rng([SEED, 1, explained_indices[0]]).random(
        (len(background_indices), n_inputs)
    ).argsort(axis=1)
    switch_steps = np.vstack([switch_steps, n_inputs + 1 - switch_steps])
    start = sample[np.tile(background_indices, 2)]
    end = sample[np.tile(explained_indices, 2 * n_pairs)]
    predictions = model.predictions_along_walks(start, end, switch_steps)
    contributions = np.take_along_axis(np.diff(predictions), switch_steps - 1, axis=1)
    return (
        contributions.reshape(2, n_pairs, len(explained_indices), n_inputs).mean(
            axis=0
        ),
        predictions[: len(explained_indices), -1],
    )
