"""Tests for trees on binned inputs against an exhaustive split search."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from barsift.models.continuous import (
    Model,
    ModelSpec,
    compute_holdout_scores,
    with_outputs,
)

SPEC = ModelSpec("boosted", "regression", "a_b", "return_5m", ("a", "b"))


def squared_error(labels: np.ndarray, weights: np.ndarray) -> float:
    return weights @ (labels - np.average(labels, weights=weights)) ** 2


def test_scoring_udf_is_evaluated_once_per_input_row(spark):
    scored_df = with_outputs(
        spark.range(3).selectExpr("id AS a", "id AS b"),
        [Model(SPEC, 1.0, weights=[1.0, 2.0])],
    )
    assert (
        scored_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(row.output for row in scored_df.collect()) == [1, 4, 7]


def test_aggregates_scores_before_joining_model_metadata(spark):
    models = [
        Model(ModelSpec("boosted", "regression", "a", target, ("a",)), 0.0)
        for target in ("return_5m", "return_15m")
    ]
    column_exprs = [
        "double(id) AS return_5m",
        "2D * id AS return_15m",
        "array(id + 0.5D, 2D * id) AS outputs",
    ]
    scores_df = compute_holdout_scores(
        spark.range(5).selectExpr("id >= 3 AS held_out", *column_exprs), models
    )
    plan = scores_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")
    actual = {
        row.target: (row.n_train, row.n_valid, row.train_accuracy, row.accuracy)
        for row in scores_df.collect()
    }
    assert actual == {
        "return_5m": (3, 2, pytest.approx(0.625), 0),
        "return_15m": (3, 2, 1, 1),
    }
