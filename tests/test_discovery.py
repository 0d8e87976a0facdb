"""End-to-end tests for the discovery run."""

from pathlib import Path

import pytest
from barsift.plans import discovery
from barsift.plans.signals import merge_rules
from tests.support import frame


def test_records_failed_phase_and_continues(spark, tmp_path, monkeypatch):
    phases = {
        "broken": lambda run: run.workspace.bars(),
        "sound": lambda run: run.spark.range(3),
    }
    monkeypatch.setattr(discovery, "PHASES", phases)
    outcomes = sorted(
        map(tuple, discovery.discovery_run(spark, str(tmp_path)).collect())
    )
    assert outcomes == [(1, "broken", "failed", None), (2, "sound", "ok", 3)]
