"""Tests for tuning, promotion, pruning and log maintenance on a small result log with hand-calculated outcomes."""

import math
from datetime import timedelta
from pathlib import Path

import pytest

from barsift.plans import logs
from barsift.storage.workspace import Workspace
from tests.support import (
    START_TIME,
    Tables,
    assert_tables_equal,
    collect_column,
    frame,
    make_log_rows,
)

A = "rsi_low_below_vwap"
B = "rsi_low_below_orb"
C = "rsi_high_above_vwap"
D = "rsi_high_above_orb"
RESULT_COLUMNS = "combo target accuracy shap_quality kept"


@pytest.fixture(scope="module")
def small_log(spark, tmp_path_factory) -> Tables:
    meta = make_log_rows(
        RESULT_COLUMNS,
        (A, "return_15m", 0.60, 0.20, 1),
        (A, "return_15m", 0.70, 0.16, 1),
        (A, "return_15m", 0.56, 0.18, 1),
        (B, "return_15m", 0.66, 0.02, 1),
        (C, "return_15m", 0.90, 0.30, 0),
        (C, "return_5m", 0.55, 0.25, 1),
        (D, "return_5m", 0.50, 0.40, 1),
        (f"{D}_return_5m", "5m", math.nan, None, 1),
    )
    tuning_runs = make_log_rows(
        "combo target score_after shap_after best_params logged_at",
        (A, "return_15m", 0.65, 0.30, "{}", meta[1]["logged_at"]),
        (A, "return_15m", 0.65, 0.30, "{}", meta[2]["logged_at"]),
        (C, "return_15m", 0.02, None, "{}", START_TIME + timedelta(days=1)),
    )
    importances = make_log_rows(
        "combo target feature importance",
        (A, "return_15m", "rsi_low", 0.9),
        (A, "return_15m", "rsi_low", 0.004),
        (B, "return_15m", "rsi_low", 0.005),
        (B, "return_60m", "rsi_low", None),
    )
    return Tables.build(
        tmp_path_factory.mktemp("logs"),
        meta=meta,
        tuning_runs=tuning_runs,
        shap_features=importances,
    )


def test_empty_log_writes_no_leaderboard(spark, tmp_path, out_dir):
    assert logs.leaderboard(spark, str(tmp_path), out_dir).isEmpty()
    assert not Path(out_dir, "reports").exists()


def test_rejected_result_is_tuning_candidate_with_zero_baseline(spark, small_log):
    candidates = (
        logs.tuning_candidates(spark, small_log.folder).orderBy("best_acc").collect()
    )
    assert [(row.combo, row.score_before) for row in candidates] == [(B, 0.66), (C, 0)]


def test_tuning_verdict_uses_only_strictly_earlier_results(spark, small_log, out_dir):
    verdicts_pdf = frame(logs.tuning_verdict(spark, small_log.folder, out_dir), "id")
    assert verdicts_pdf.score_before.tolist() == [0.6, 0.7, 0]
    assert verdicts_pdf.kept.tolist() == [1, 0, 0]
    workspace = Workspace(spark, small_log.folder, out_dir)
    assert (
        workspace.read("tuning_results").count(),
        workspace.read("meta").count(),
    ) == (3, 11)


def test_prunes_rules_with_latest_importance_strictly_below_threshold(spark, small_log):
    assert collect_column(
        logs.prune_weak_rules(spark, small_log.folder).filter("pruned"),
        "combo",
        "combo",
    ) == [A]


def test_promote_prune_is_idempotent(spark, small_log, out_dir):
    history_pdf = frame(logs.promote_prune(spark, small_log.folder, out_dir))
    assert set(history_pdf.query("promoted == 1").combo) == {A}
    assert set(history_pdf.query("pruned == 1").combo) == {B, D}
    workspace = Workspace(spark, small_log.folder, out_dir)
    snapshot = workspace.read("combo_history").toArrow()
    assert len(set(snapshot["id"].to_pylist())) == len(history_pdf)
    logs.promote_prune(spark, small_log.folder, out_dir)
    assert_tables_equal(workspace.read("combo_history"), snapshot)


def test_key_repair_preserves_other_columns_and_is_idempotent(
    spark, small_log, out_dir
):
    assert collect_column(
        logs.repair_log_keys(spark, small_log.folder, out_dir).filter("repaired"),
        "combo",
        "id",
    ) == [D]
    repaired_row = (
        Workspace(spark, small_log.folder, out_dir)
        .table("meta")
        .read()
        .filter("id = 8")
        .first()
    )
    assert repaired_row.target == "return_5m"
    assert math.isnan(repaired_row.accuracy)
    assert (
        logs.repair_log_keys(spark, small_log.folder, out_dir)
        .filter("repaired")
        .isEmpty()
    )


def test_cleanup_removes_orphaned_rows_and_is_idempotent(spark, small_log, out_dir):
    assert (
        frame(logs.clean_run_logs(spark, small_log.folder, out_dir)).rows_removed.sum()
        == 1
    )
    assert (
        frame(logs.clean_run_logs(spark, small_log.folder, out_dir)).rows_removed.sum()
        == 0
    )
