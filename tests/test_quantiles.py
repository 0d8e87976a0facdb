"""Tests that approximate quantiles stay within a rank error bound of the exact values."""

from barsift.plans.bars import feature_quantiles
from barsift.plans.signals import rule_return_quantiles


def assert_quantiles_within_rank_error(
    values, actual, probabilities: dict[str, float], error: float
) -> None:
    for name, probability in probabilities.items():
        assert (values < actual[name] - 1e-9).mean() <= probability + error
        assert (values <= actual[name] + 1e-9).mean() >= probability - error


def test_feature_quantiles(spark, tables):
    features_pdf = tables.frame("feature_table")
    features_by_month = dict(
        list(features_pdf.groupby(features_pdf.bar_time.dt.strftime("%Y-%m-01")))
    )
    profiles = feature_quantiles(spark, tables.folder).collect()
    assert len(profiles) == 37 * len(features_by_month)
    for profile in profiles:
        values = features_by_month[str(profile.month_start)][profile.feature]
        assert (profile.n_values, profile.n_missing) == (
            values.count(),
            values.isna().sum(),
        )
        assert_quantiles_within_rank_error(
            values.dropna(),
            profile,
            {"p01": 0.01, "p50": 0.5, "p99": 0.99},
            error=0.002,
        )
