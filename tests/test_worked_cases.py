"""Tests comparing job output with hand-computed results for a small bar history and small logs."""

from datetime import date

import pytest

from barsift.cli import get_jobs
from barsift.operators.results import (
    ImprovementMargins,
    TuningThresholds,
    StrengthThresholds,
)
from barsift.operators.skew import BROADCAST_BYTES_SETTING, map_broadcast_slices
from tests.support import (
    START_TIME,
    Tables,
    make_bar,
    collect_column,
    make_rule_entries,
    make_timestamps,
    make_log_rows,
    read_report,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Tables:
    """Build input tables with 332 AAA bars, of which bars 4 to 43 have enough lookback and lookahead for training.

    Every second bar is ``rsi_low``, every fourth ``below_ema8``, and the first 34 are ``below_vwap``. The supplied
    return is positive where both ``rsi_low`` and ``below_vwap`` are true, although the close price is constant.
    """
    bars = [
        make_bar(
            step,
            bar_hour=8,
            volume=1000 + step,
            return_15m=0.02 * (step % 2 == 0 and step < 34),
        )
        | {
            "rsi": 50.0 if step % 2 else 20.0,
            "ema_8": 100.0 + (step % 4 == 0),
            "vwap": 100.0 + (step < 34),
        }
        for step in range(332)
    ]
    bars += [
        make_bar(400, 0, "BBB"),
        make_bar(401, 3, "BBB", open_price=None),
        make_bar(402, 0, "BBB", low_price=100.5),
    ]
    features = ["rsi_low", "below_vwap"]
    model = {
        "model_id": 1,
        "family": "boosted",
        "task": "classification",
        "features": features,
        "target": "return_15m",
    }
    base_prediction = {
        "run_at": START_TIME,
        "combo": "a",
        "target": "return_15m",
        "symbol": "AAA",
    }
    key = ("rsi_low_below_vwap", "return_5m")
    return Tables.build(
        tmp_path_factory.mktemp("worked"),
        bars=[*bars, make_bar(403, symbol="BBB", bar_time=None)],
        rule_catalog=make_rule_entries({"dip": ["rsi_low"], "cheap": ["below_vwap"]}),
        saved_models=[
            model
            | {
                "intercept": -1.0,
                "terms": [{"all_of": features, "none_of": [], "weight": 2.0}],
            }
        ],
        predictions=[
            base_prediction
            | {
                "bar_time": bar_time,
                "prediction": int(confidence > 0.5),
                "confidence": confidence,
            }
            for bar_time, confidence in zip(make_timestamps(5, 3), (0.9375, 1.0, 0.25))
        ],
        meta=make_log_rows(
            "combo target accuracy shap_quality kept", (*key, 0.5, 0.1, 1)
        ),
        shap_features=make_log_rows(
            "combo target feature importance",
            *((*key, feature, index / 1000) for index, feature in enumerate("abcd")),
        ),
        tuning_runs=make_log_rows(
            "combo target score_after shap_after best_params", (*key, 0.5, 0.004, "{}")
        ),
        journal_files=[
            {
                "file_path": "a_return_5m.csv",
                "csv_text": "prediction,return_5m\n1,0.005\n1,-0.01",
            }
        ],
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        (
            "bar_quality_report",
            [
                ("AAA", 332, 0, 0, 0, 332, 0, 0, 0, 17),
                ("BBB", 4, 1, 1, 1, 2, 1, 1, 1, 0),
            ],
        ),
        ("rule_reach", [("cheap", 34, 1, 1), ("dip", 166, 1, 2)]),
        ("rule_overlap", [("cheap", "dip", 34, 166, 17, 17 / 183)]),
        ("irredundant_rules", [("below_vwap_rsi_low", 2, 15)]),
        (
            "best_rules_per_symbol",
            [
                ("AAA", 1, "below_vwap_rsi_low", 15, 15, 1.0),
                ("AAA", 2, "below_ema8_rsi_low", 10, 8, 0.8),
            ],
        ),
        (
            "permutation_importance",
            [(1, "below_vwap", 40, 0.1875), (1, "rsi_low", 40, 0.375)],
        ),
    ],
)
def test_job_returns_expected_rows(spark, data, name, rows):
    assert sorted(map(tuple, get_jobs()[name](spark, data.folder).collect())) == rows


@pytest.mark.parametrize(
    ("name", "target", "rows"),
    [
        (
            "label_balance",
            "return_15m",
            [("AAA", 332, 0, 17, 315, 315 / 332), ("BBB", 2, 0, 0, 2, 1.0)],
        ),
        (
            "label_balance",
            "return_1440m",
            [("AAA", 44, 288, 0, 44, 1.0), ("BBB", 0, 2, 0, 0, None)],
        ),
        (
            "rule_performance_by_period",
            "return_15m",
            [
                ("below_vwap", date(2024, 3, 1), "open", 34, 0.5, 0.5, 0.01),
                (
                    "rsi_low",
                    date(2024, 3, 1),
                    "open",
                    166,
                    17 / 166,
                    17 / 166,
                    0.34 / 166,
                ),
            ],
        ),
        (
            "rule_edge_scan",
            "return_15m",
            [
                ("below_ema8_rsi_low", 10, 0.8, 0.8, 0.016, 0.0085),
                ("below_vwap_rsi_low", 15, 1, 1, 0.02, 0.0125),
            ],
        ),
    ],
)
def test_return_aggregates_match_expected_values_per_horizon(
    spark, data, name, target, rows
):
    actual_df = (
        get_jobs()[name](spark, data.folder)
        .filter(f"target = '{target}'")
        .drop("target")
    )
    assert sorted(map(tuple, actual_df.collect())) == list(map(pytest.approx, rows))


def test_first_training_row_has_expected_features(spark, data):
    first_row = (
        get_jobs()["feature_matrix"](spark, data.folder)
        .orderBy("bar_time")
        .first()
        .asDict()
    )
    expected = {
        "close_price": 100,
        "vwap": 101,
        "distance_vwap": -0.01,
        "true_range": 2,
        "wick_to_body": 1e5,
    }
    expected |= {
        "volume_lag_3": 1001,
        "rsi_lag_1": 50,
        "rsi_lag_2": 20,
        "hour_cos": -0.5,
        "momentum_3": 0,
    }
    assert {name: first_row[name] for name in expected} == pytest.approx(expected)
    assert {name for name, value in first_row.items() if value is True} == {
        "below_ema8",
        "below_vwap",
        "rsi_low",
    }
    assert len(first_row) == 2 + 72 and not {
        "volume",
        "minute_bin",
        "session",
        "return_15m",
        "return_lag_1",
    } & set(first_row)


def test_log_summaries_match_expected_values(spark, tmp_path):
    key, nan = ("a", "return_5m"), float("nan")
    results = (
        (*key, 0.5, 0.25, 1),
        (*key, 1.0, nan, 1),
        (*key, 0.0, 0.0, 0),
        ("b", "return_5m", 0.9, 0.9, 0),
    )
    importances = (
        (*key, "rsi_low", 0.125),
        (*key, "rsi_low", 0.5),
        (*key, "vol_spike", 0.25),
        (*key, "Body", 1.0),
    )
    tuning_runs = (
        (0.5, 0.25, '{"max_depth": 3, "subsample": 1}'),
        (1.0, None, '{"max_depth": 3.0}'),
        (0, 0, '{"max_d'),
    )
    logs = Tables.build(
        tmp_path,
        meta=make_log_rows("combo target accuracy shap_quality kept", *results),
        shap_features=make_log_rows("combo target feature importance", *importances),
        tuning_runs=make_log_rows(
            "combo target score_after shap_after best_params",
            *((*key, *run) for run in tuning_runs),
        ),
    )

    def collect_job_rows(job_name: str) -> list:
        return sorted(get_jobs()[job_name](spark, logs.folder).collect())

    assert collect_job_rows("rule_stats") == [(*key, 2, 0.75, 0.25)]
    assert [row.feature_type for row in collect_job_rows("feature_types")] == [
        "indicator",
        "indicator",
        "volume",
        None,
    ]
    assert collect_job_rows("tuning_param_effects") == [
        ("max_depth", 3, 2, 0.75, 0.25),
        ("subsample", 1, 1, 0.5, 0.25),
    ]
    (matrix_row,) = collect_job_rows("importance_matrix")
    non_null_importances = {
        name: value
        for name, value in matrix_row.asDict().items()
        if isinstance(value, float)
    }
    assert (
        non_null_importances == {"rsi_low": 0.5, "vol_spike": 0.25}
        and len(matrix_row) == 2 + 22
    )


def test_training_rows_require_4_preceding_and_288_following_bars(spark, data):
    assert collect_column(
        get_jobs()["training_table"](spark, data.folder), "volume"
    ) == list(range(1004, 1044))


def test_lag_features_start_null_and_are_partitioned_by_symbol(spark, data):
    lags_df = get_jobs()["lag_features"](spark, data.folder)
    assert (
        collect_column(lags_df, "volume_lag_3", "symbol", "bar_time")
        == [None] * 3 + list(range(1000, 1329)) + [None] * 2
    )
    assert collect_column(lags_df, "rsi_lag_1", "symbol", "bar_time")[:3] == [
        None,
        20,
        50,
    ]


def test_exports_top_three_features_with_combined_label(spark, data, out_dir):
    get_jobs()["top_features"](spark, data.folder, out_dir)
    report_pdf = read_report(out_dir, "top_features").sort_values("rank_no")
    assert (report_pdf.feature.tolist(), set(report_pdf.top_label)) == (
        ["d", "c", "b"],
        {"d + c + b"},
    )


@pytest.mark.parametrize(
    ("name", "options", "outcome"),
    [
        (
            "promote_prune",
            {"strength": StrengthThresholds(0.5, 0.1, 1)},
            "promoted = 1 AND pruned = 0",
        ),
        ("tuning_candidates", {"promise": TuningThresholds(min_accuracy=0.5)}, "true"),
        (
            "tuning_verdict",
            {"margins": ImprovementMargins(quality_margin=0.001)},
            "kept = 1",
        ),
        ("prune_weak_rules", {"weak_quality": 0.001}, "NOT pruned"),
    ],
)
def test_job_thresholds_are_configurable(spark, data, name, options, outcome):
    assert get_jobs()[name](spark, data.folder).filter(outcome).isEmpty()
    assert not get_jobs()[name](spark, data.folder, **options).filter(outcome).isEmpty()


def test_table_exceeding_broadcast_limit_is_processed_in_slices(spark, setting):
    setting(BROADCAST_BYTES_SETTING, 0)
    slice_sizes = collect_column(
        map_broadcast_slices(
            spark.range(3000), lambda slice_df: slice_df.groupBy().count()
        ),
        "count",
        "count",
    )
    assert len(slice_sizes) == 4 and sum(slice_sizes) == 3000
