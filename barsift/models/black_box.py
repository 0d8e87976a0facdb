"""Model-agnostic wrappers that access fitted models only through their inputs and predictions."""

import json
import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    forall,
    from_json,
    get,
    inline,
    isnan,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from barsift.runtime import share
from barsift.vocabulary import CLASSIFICATION, REGRESSION

# Default confidence for models that do not output probabilities.
NEUTRAL_CONFIDENCE = 0.5


@dataclass(frozen=True)
class BlackBoxModel(ABC):
    """Base wrapper for a ``model`` that predicts a class or return from ``inputs`` cast to double (flags as 0 or 1)."""

    model: object
    inputs: tuple[str, ...]
    task: str = CLASSIFICATION

    def __post_init__(self) -> None:
        if self.task not in (CLASSIFICATION, REGRESSION):
            raise ValueError(f"There is no task {self.task}.")
        if not self.inputs or len(set(self.inputs)) < len(self.inputs):
            raise ValueError("A model needs inputs with different names.")

    @property
    def values(self) -> Column:
        """The input columns as an array of doubles."""
        return array(*(col(name).cast("double") for name in self.inputs))

    @property
    def is_scorable(self) -> Column:
        return forall(self.values, lambda value: value.isNotNull() & ~isnan(value))

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``confidence`` (the probability of class 1) to a materialized DataFrame.

        Rows with a missing input are never passed to the model and get null in both columns.
        """

    @abstractmethod
    def predict_mixtures(
        self, pairs_df: DataFrame, mixture_masks: np.ndarray, n_per_pair: int
    ) -> DataFrame:
        """Compute the ``prediction`` for mixtures of each pair's ``own`` and ``other`` feature values.

        Each row of ``mixture_masks`` selects the inputs taken from ``other``. A pair yields ``n_per_pair`` rows, one
        per mixture starting at ``first_mixture``, with the ``mixture`` index and the pair's remaining columns.
        """


@dataclass(frozen=True)
class TransformerModel(BlackBoxModel):
    """Wrapper for an MLlib ``Transformer``, such as a fitted pipeline, which must preserve all input rows and columns.

    The optional probability column holds a vector or array indexed by class, or a scalar probability of class 1.
    """

    prediction_col: str = "prediction"
    probability_col: str = "probability"

    def predict(self, df: DataFrame) -> DataFrame:
        input_df = df.drop("prediction", "confidence")
        inputs = [col(name).cast("double") for name in self.inputs]
        scored_df = self._transform(
            input_df.where(self.is_scorable), inputs, struct("*")
        )
        return scored_df.unionByName(
            input_df.where(~self.is_scorable), allowMissingColumns=True
        )

    def predict_mixtures(
        self, pairs_df: DataFrame, mixture_masks: np.ndarray, n_per_pair: int
    ) -> DataFrame:
        mask = from_json(
            lit(json.dumps(mixture_masks.tolist())), "array<array<boolean>>"
        )[col("mixture")]
        inputs = [
            when(mask[i], col("other")[i]).otherwise(col("own")[i])
            for i in range(len(self.inputs))
        ]
        mixtures_df = pairs_df.withColumn(
            "mixture",
            expr(f"explode(sequence(first_mixture, first_mixture + {n_per_pair - 1}))"),
        )
        passthrough = struct(*mixtures_df.drop("own", "other", "first_mixture").columns)
        return self._transform(mixtures_df, inputs, passthrough).drop("confidence")

    def _transform(
        self, df: DataFrame, inputs: list[Column], passthrough: Column
    ) -> DataFrame:
        """Apply the model, nesting passthrough columns in one struct to avoid name collisions with its outputs."""
        passthrough_col = f"row_{uuid.uuid4().hex}"
        input_df = df.select(
            passthrough.alias(passthrough_col),
            *(value.alias(name) for value, name in zip(inputs, self.inputs)),
        )
        scored_df = self.model.transform(input_df)
        confidence = lit(NEUTRAL_CONFIDENCE)
        if self.task == CLASSIFICATION and self.probability_col in scored_df.columns:
            confidence = col(self.probability_col)
            data_type = scored_df.schema[self.probability_col].dataType
            if isinstance(data_type, VectorUDT | ArrayType):
                class_probabilities = (
                    vector_to_array(confidence)
                    if isinstance(data_type, VectorUDT)
                    else confidence
                )
                confidence = coalesce(get(class_probabilities, 1), lit(0.0))
        outputs = {"prediction": col(self.prediction_col), "confidence": confidence}
        return scored_df.select(
            f"{passthrough_col}.*",
            *(value.cast("double").alias(name) for name, value in outputs.items()),
        )


@dataclass(frozen=True)
class ArrayModel(BlackBoxModel):
    """Wrapper for a model whose ``predict`` and optional ``predict_proba`` take a matrix with one column per input."""

    def predict(self, df: DataFrame) -> DataFrame:
        get_model = share(df.sparkSession, self.model)
        n_inputs = len(self.inputs)
        has_probabilities = self.task == CLASSIFICATION and hasattr(
            self.model, "predict_proba"
        )

        @arrow_udf("prediction double, confidence double")
        def predict_batch(values: pa.Array) -> pa.Array:
            matrix = _to_matrix(values, n_inputs)
            outputs = np.full((2, len(values)), np.nan)
            if (is_complete := ~np.isnan(matrix).any(axis=1)).any():
                outputs[0, is_complete], outputs[1, is_complete] = (
                    get_model().predict(matrix[is_complete]),
                    NEUTRAL_CONFIDENCE,
                )
                if has_probabilities:
                    outputs[1, is_complete] = np.asarray(
                        get_model().predict_proba(matrix[is_complete])
                    )[:, 1]
            columns = [pa.array(output, from_pandas=True) for output in outputs]
            return pa.StructArray.from_arrays(columns, ["prediction", "confidence"])

        return df.drop("prediction", "confidence").select(
            "*", inline(array(predict_batch(self.values)))
        )

    def predict_mixtures(
        self, pairs_df: DataFrame, mixture_masks: np.ndarray, n_per_pair: int
    ) -> DataFrame:
        """Build and score the mixtures inside the UDF, so each pair is serialized to Python only once."""
        get_shared = share(pairs_df.sparkSession, (self.model, mixture_masks))
        n_inputs = len(self.inputs)

        @arrow_udf("array<double>")
        def predict_batch(
            own: pa.Array, other: pa.Array, first_mixture: pa.Array
        ) -> pa.Array:
            (model, masks), offsets, predictions = (
                get_shared(),
                first_mixture.to_numpy(),
                np.empty((len(own), n_per_pair)),
            )
            for start in np.unique(offsets):
                row_indices = np.flatnonzero(offsets == start)
                sources = [
                    np.asfortranarray(_to_matrix(source.take(row_indices), n_inputs))
                    for source in (own, other)
                ]
                mixture = sources[0].copy("F")
                previous_mask = np.zeros(n_inputs, bool)
                readonly_view = mixture.view()
                readonly_view.flags.writeable = False
                for step, mask in enumerate(masks[start : start + n_per_pair]):
                    for feature_idx in np.flatnonzero(mask != previous_mask):
                        mixture[:, feature_idx] = sources[int(mask[feature_idx])][
                            :, feature_idx
                        ]
                    predictions[row_indices, step], previous_mask = (
                        model.predict(readonly_view),
                        mask,
                    )
            return pa.ListArray.from_arrays(
                np.arange(0, predictions.size + 1, n_per_pair, dtype=np.int32),
                predictions.ravel(),
            )

        scored_df = pairs_df.select(
            "*",
            posexplode(predict_batch("own", "other", "first_mixture")).alias(
                "no", "prediction"
            ),
        )
        return scored_df.withColumn("mixture", expr("first_mixture + no")).drop(
            "own", "other", "first_mixture", "no"
        )


def wrap_model(
    model: object,
    inputs: tuple[str, ...],
    task: str = CLASSIFICATION,
    **output_cols: str,
) -> BlackBoxModel:
    """Wrap a fitted model. ``output_cols`` overrides the output column names expected from a ``Transformer``."""
    if isinstance(model, Transformer):
        return TransformerModel(model, tuple(inputs), task, **output_cols)
    if not callable(getattr(model, "predict", None)):
        raise TypeError(
            f"{type(model).__name__} is no MLlib Transformer and has no method predict."
        )
    return ArrayModel(model, tuple(inputs), task, **output_cols)


def _to_matrix(values: pa.Array, n_inputs: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_inputs)
