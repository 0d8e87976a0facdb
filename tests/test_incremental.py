"""Tests that streams and incremental refreshes match a full rebuild, regardless of arrival order or interruptions."""

import random
from pathlib import Path

import pytest

from barsift.cli import get_jobs
from barsift.streaming.bars import stream_bar_upsert
from barsift.streaming.results import stream_daily_journal, stream_feedback
from tests.support import (
    START_TIME,
    Tables,
    assert_tables_equal,
    make_bar,
    write_input_file,
)

STREAMING_JOBS = [name for name in get_jobs() if name.startswith("stream_")]


def test_stream_matches_batch_before_and_after_outlier_return_is_corrected(
    spark, tmp_path, out_dir
):
    bars = [make_bar(0, close_price=1e-19), make_bar(1), make_bar(2, close_price=103.0)]
    signal = {
        "run_at": START_TIME,
        "combo": "a",
        "target": "return_5m",
        "symbol": "AAA",
        "prediction": 1,
    }
    write_input_file(
        tmp_path,
        "predictions",
        [signal | {"bar_time": row["bar_time"]} for row in bars],
    )
    for new_bars, expected_mean in ((bars, 5e20), ([make_bar(3, 0)], 0.015)):
        write_input_file(tmp_path, "bars", new_bars)
        scores_df = stream_feedback(spark, str(tmp_path), out_dir)
        assert scores_df.first().avg_return == pytest.approx(expected_mean)
        assert_tables_equal(scores_df, Tables(tmp_path).expected("stream_feedback"))
