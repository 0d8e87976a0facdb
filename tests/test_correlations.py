"""Tests for approximate rank correlations against correlations of exact ranks."""

import numpy as np
import pandas as pd

from barsift.operators import correlations
from barsift.operators.correlations import compute_rank_correlations
from barsift.operators.features import MODEL_INPUTS
from barsift.plans.bars import feature_correlations
from tests.support import frame


def assert_close(actual: pd.DataFrame, input_pdf: pd.DataFrame) -> None:
    exact_corr = input_pdf.astype(float).round(9).rank().corr()
    assert (
        len(actual) == len(exact_corr) * (len(exact_corr) - 1) // 2
        and (actual.column_a < actual.column_b).all()
    )
    assert set(actual.n_rows) == {len(input_pdf)}
    expected = [exact_corr.at[pair] for pair in zip(actual.column_a, actual.column_b)]
    np.testing.assert_allclose(actual.rank_correlation, expected, atol=2e-4)


def test_handles_ties_outliers_and_unsampled_values(spark):
    columns = {
        "plain": "double(id)",
        "wild": "if(id = 5, 1e200, -exp(id / 1000))",
        "tied": "id DIV 70000 + id % 2 * 1e-12",
        "rare": "if(id % 50000 = 77, id, 0)",
        "rarer": "id = 77",
        "constant": "1 + id % 2 * 1e-12",
    }
    column_exprs = (f"{sql} AS {name}" for name, sql in columns.items())
    input_df = spark.range(200_000).selectExpr(
        "'A' AS symbol", "id AS bar_time", *column_exprs
    )
    assert_close(
        frame(compute_rank_correlations(input_df, list(columns))),
        frame(input_df.select(*columns)),
    )


def test_binning_matches_searchsorted_with_few_binary_searches(monkeypatch):
    rng = np.random.default_rng(0)
    original_searchsorted = np.searchsorted
    search_sizes = []
    edge_cases = [0.0, -0.0, 5e-324, -5e-324, 1e300, -1e300, np.inf, -np.inf, np.nan]

    def searchsorted_spy(cut_points, values, **kwargs):
        search_sizes.append(np.size(values))
        return original_searchsorted(cut_points, values, **kwargs)

    monkeypatch.setattr(np, "searchsorted", searchsorted_spy)
    for sample in (
        rng.standard_cauchy(40_000),
        100 + rng.normal(size=40_000),
        rng.integers(0, 2, 40_000),
    ):
        values = np.append(sample, edge_cases)
        for cut_points in (
            np.unique(values[:4096]),
            np.unique(values[-4096:]),
            np.array([-1.0, -0.0, 1.0]),
        ):
            insertion_indices = original_searchsorted(cut_points, values)
            expected = 2 * insertion_indices + (
                cut_points.take(insertion_indices, mode="clip") == values
            )
            assert (
                correlations._CutPoints(cut_points).bins_of(values).tolist()
                == expected.tolist()
            )
            assert len(cut_points) == 3 or search_sizes[-1] < len(values) / 5
