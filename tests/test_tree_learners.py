"""Tests comparing the distributed boosters and forests with brute-force reference implementations."""

import pickle
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from barsift.models.trees import BoostingSettings
from barsift.operators.splits import with_folds, with_folds_per_target
from barsift.runtime import stage_as_parquet
from tests.support import frame

N_ROWS = 3001


@pytest.fixture(scope="module")
def rows(spark):
    """Build rows whose return depends on ``a * b``, ``c`` and noise, with every fifth row held out."""
    uniform_exprs = (
        f"xxhash64(id, '{name}') / pow(2, 63) AS {name}"
        for name in ("a", "b", "c", "d", "noise")
    )
    time_expr = (
        "TIMESTAMP_NTZ '2024-03-04 07:00:00' + id * INTERVAL 5 MINUTES AS bar_time"
    )
    df = spark.range(0, N_ROWS, numPartitions=3).selectExpr(
        "id", "'AAA' AS symbol", time_expr, *uniform_exprs
    )
    holdout_exprs = (f"id % 5 = 0 AS {name}" for name in ("held_out", "held_return_5m"))
    return stage_as_parquet(
        df.selectExpr(
            "*", "(2 * a * b + c / 2 + noise / 2) / 100 AS return_5m", *holdout_exprs
        )
    )


def predict_with_reference_booster(
    train_pdf: pd.DataFrame,
    test_pdf: pd.DataFrame,
    bin_edges: dict,
    settings: BoostingSettings,
) -> np.ndarray:
    """Fit a booster on ``train_pdf`` by exhaustive split search and return the log-odds for ``test_pdf``."""
    combined_pdf = pd.concat([train_pdf, test_pdf])
    labels = (train_pdf.return_5m > 0).to_numpy()
    left_masks = np.array(
        [
            combined_pdf[feature] <= threshold
            for feature, thresholds in bin_edges.items()
            for threshold in thresholds
        ]
    )
    log_odds = np.full(
        len(combined_pdf), np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))
    )
    for _ in range(settings.n_estimators):
        probs = 1 / (1 + np.exp(-log_odds[: len(train_pdf)]))
        grad_hess = np.zeros((len(combined_pdf), 2))
        grad_hess[: len(train_pdf)] = (
            np.rint(np.column_stack([labels - probs, probs * (1 - probs)]) * 2**16)
            / 2**16
        )
        node_queue = [(np.arange(len(combined_pdf)), 0)]
        for row_indices, depth in node_queue:
            node_sums, left_sums = (
                grad_hess[row_indices].sum(axis=0),
                left_masks[:, row_indices] @ grad_hess[row_indices],
            )
            split_scores = sum(
                child_sums[:, 0] ** 2 / (child_sums[:, 1] + 1)
                for child_sums in (left_sums, node_sums - left_sums)
            )
            split_scores[
                np.minimum(left_sums[:, 1], node_sums[1] - left_sums[:, 1]) < 1
            ] = -np.inf
            if (
                depth < settings.max_depth
                and split_scores.max() - node_sums[0] ** 2 / (node_sums[1] + 1) > 1e-6
            ):
                goes_left = left_masks[split_scores.argmax(), row_indices]
                node_queue += [
                    (row_indices[goes_left], depth + 1),
                    (row_indices[~goes_left], depth + 1),
                ]
            else:
                log_odds[row_indices] += (
                    settings.learning_rate * node_sums[0] / (node_sums[1] + 1)
                )
    return log_odds[len(train_pdf) :]


def get_saved_model_rows(fit_result) -> list[dict]:
    return fit_result.model.as_saved().to_pylist()


def test_assigns_per_target_folds_with_only_two_repartitions(rows):
    targets = ["a", "b", "return_5m"]
    folds_df = with_folds_per_target(rows, N_ROWS, targets, 3)
    assert (
        folds_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("RepartitionByExpression")
        == 2
    )
    actual_pdf = frame(folds_df, "id")
    for target in targets:
        assert (
            actual_pdf[f"fold_{target}"].tolist()
            == frame(with_folds(rows, N_ROWS, target, 3), "id").fold.tolist()
        )
