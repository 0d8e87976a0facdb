"""Tests for bar features and targets against hand-calculated values."""

import math
from datetime import timedelta

import pytest

from barsift.operators.features import CONTINUOUS_FEATURES, FEATURE_NAMES, MODEL_INPUTS
from barsift.plans import bars as jobs
from barsift.vocabulary import FLAGS
from tests.support import START_TIME, Tables, make_bar, collect_column, frame


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, bars: job(
        spark, Tables.build(tmp_path, bars=bars).folder
    ).cache()


def test_feature_counts():
    assert (len(set(FEATURE_NAMES)), len(CONTINUOUS_FEATURES), len(MODEL_INPUTS)) == (
        66,
        37,
        72,
    )
    assert not [name for name in MODEL_INPUTS if name.startswith("return")]


def test_deduplication_keeps_latest_bar_version_including_nulls(run):
    bars = [
        make_bar(1, step=0, close_price=1.0),
        make_bar(3, step=0, close_price=math.inf, rsi=None),
        make_bar(2, step=0, close_price=2.0),
        make_bar(4, step=0, symbol="AAA "),
        make_bar(5, bar_time=None),
    ]
    cleaned_rows = (
        run(jobs.clean_bars, bars)
        .orderBy("bar_id")
        .select("bar_id", "close_price", "rsi")
        .collect()
    )
    assert [tuple(row) for row in cleaned_rows] == [(3, None, None), (4, 100.0, 50.0)]


def test_boundary_and_missing_values_set_no_flags(run):
    bars = [
        make_bar(bar_id, rsi=rsi)
        for bar_id, rsi in enumerate([30.0, 70.0, None, math.nan])
    ]
    bars.append(make_bar(4, close_price=math.nan))
    assert not frame(run(jobs.bar_flags, bars))[list(FLAGS)].to_numpy().any()


def test_volume_spike_requires_ten_non_null_volumes(run):
    last_volumes = {"ABOVE": 160, "BELOW": 158, "HOLE": 900}
    bars = [
        make_bar(10 * i + step, step, symbol, volume=100 if step < 9 else last_volume)
        for i, (symbol, last_volume) in enumerate(last_volumes.items())
        for step in range(10)
    ]
    bars[20]["volume"] = None
    assert collect_column(run(jobs.bar_flags, bars).filter("vol_spike"), "symbol") == [
        "ABOVE"
    ]


def test_distance_to_opening_range_high_has_inverted_sign(run):
    distances_df = run(
        jobs.level_distances,
        [make_bar(0, orb_high=102.0, orb_low=99.0), make_bar(1, close_price=0.0)],
    )
    assert collect_column(distances_df, "distance_orbHigh") == [0.02, None]
    assert collect_column(distances_df, "distance_orbLow") == [0.01, None]


def test_candle_anatomy(run):
    prices = [(10, 13, 9, 12), (10, 11, 10, 10), (10, 11, 10, 11), (10.5, 11, 10, 10.8)]
    columns = ["open_price", "high_price", "low_price", "close_price"]
    candles_pdf = frame(
        run(
            jobs.candle_anatomy,
            [make_bar(i, **dict(zip(columns, ohlc))) for i, ohlc in enumerate(prices)],
        ),
        "bar_time",
    )
    assert candles_pdf.loc[
        0, ["body", "wick", "tail", "body_pct"]
    ].tolist() == pytest.approx([2, 1, 1, 0.49999875])
    assert candles_pdf.wick_to_body[1] == pytest.approx(100_000)
    assert candles_pdf.bullish_engulfing.tolist() == [0, 0, 0, 1]


def test_rolling_volatility_requires_five_bars(run):
    bars = [
        make_bar(step, high_price=100.0 + step, low_price=100.0) for step in range(1, 6)
    ]
    assert collect_column(run(jobs.volatility_momentum, bars), "rolling_vol_5") == [
        *[None] * 4,
        pytest.approx(1.581139),
    ]


def test_session_is_derived_from_bar_hour(run):
    bars = [
        make_bar(step, bar_hour=hour)
        for step, hour in enumerate([0, 6, 7, 12, 14, 15, None])
    ]
    sessions = collect_column(run(jobs.session_features, bars), "session")
    assert sessions == [None, "premarket", "open", "mid", "close", None, None]


def test_session_return_spans_days(run):
    closes = {timedelta(0): 100.0, timedelta(hours=3): 200.0, timedelta(days=1): 110.0}
    bars = [
        make_bar(i, bar_time=START_TIME + offset, close_price=close)
        for i, (offset, close) in enumerate(closes.items())
    ]
    assert collect_column(run(jobs.session_features, bars), "session_return") == [
        None,
        None,
        pytest.approx(0.1),
    ]


def test_forward_returns_use_row_offsets_and_preserve_supplied_target(run):
    closes = {0: 100.0, 1: 110.0, 500: 99.0, 501: 0.0, 502: 50.0}
    bars = [
        make_bar(step, close_price=close, return_15m=None)
        for step, close in closes.items()
    ]
    returns_df = run(jobs.forward_returns, bars)
    assert collect_column(returns_df, "return_5m") == [
        pytest.approx(0.1),
        pytest.approx(-0.1),
        -1,
        None,
        None,
    ]
    assert collect_column(returns_df, "return_15m") == [None] * 5
