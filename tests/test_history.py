"""Tests for stateful indicators and backtests against sequential references, with and without block splitting."""

from datetime import time, timedelta

import numpy as np
import pandas as pd
import pytest

from barsift.operators.skew import BLOCK_ROWS_SETTING
from barsift.plans.bars import rebuild_indicators
from barsift.plans.signals import backtest_rules
from barsift.vocabulary import HORIZONS
from tests.support import (
    START_TIME,
    Tables,
    make_bar,
    make_rule_entries,
    make_timestamps,
    frame,
    make_random_bars,
)

RULES = {
    "dip": ["rsi_low"],
    "same dip": ["rsi_low"],
    "rare": ["is_opening_bar", "below_vwap"],
    "broken": ["nothing"],
}


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> Tables:
    """Build three series: a long, dirty one with a time gap and a run of null closes, a flat one, and a single bar."""
    bars = make_random_bars(
        [
            *make_timestamps(5, 9000),
            *make_timestamps(7, 500, START_TIME + timedelta(days=90)),
        ],
        "LONG",
        dirt=0.03,
    )
    for row in bars[8000:8600]:
        row["close_price"] = None
    bars += [make_bar(20_000 + step, step, "FLAT") for step in range(20)] + [
        make_bar(30_000, 0, "ONE", volume=0)
    ]
    return Tables.build(
        tmp_path_factory.mktemp("history"),
        bars=bars,
        rule_catalog=make_rule_entries(RULES),
    )


def reference_indicators(bars_pdf: pd.DataFrame) -> list[dict]:
    ema_state = {}
    state_by_date = {}
    rows = []
    closes = []

    def update_ema(name: str, value: float, alpha: float) -> float:
        ema_state[name] = ema_state.get(name, value) + alpha * (
            value - ema_state.get(name, value)
        )
        return ema_state[name]

    for bar in bars_pdf.itertuples():
        row = {}
        day_state = state_by_date.setdefault(bar.bar_time.date(), {})
        if not np.isnan(bar.close_price):
            closes.append(bar.close_price)
            row = {
                f"ema_{span}": update_ema(f"ema_{span}", closes[-1], 2 / (span + 1))
                for span in (8, 12, 21, 26, 90, 200)
            }
            row["macd"] = row["ema_12"] - row["ema_26"]
            row["macd_signal"] = update_ema("signal", row["macd"], 0.2)
            if len(closes) > 1:
                avg_gain, avg_loss = (
                    update_ema(sign, max(sign * (closes[-1] - closes[-2]), 0), 1 / 14)
                    for sign in (1, -1)
                )
                row |= (
                    {"rsi": 100 * avg_gain / (avg_gain + avg_loss)}
                    if len(closes) >= 15 and avg_gain + avg_loss >= 1e-9
                    else {}
                )
        typical_price = (bar.high_price + bar.low_price + bar.close_price) / 3
        if bar.volume > 0 and not np.isnan(typical_price):
            day_state["value"] = day_state.get("value", 0) + typical_price * bar.volume
            day_state["volume"] = day_state.get("volume", 0) + bar.volume
            day_state["vwap"] = day_state["value"] / day_state["volume"]
        if bar.bar_time.time() < time(6, 45):
            prefix = "premarket" if bar.bar_time.time() < time(6, 30) else "orb"
            day_state[f"{prefix}_high"] = np.fmax(
                day_state.get(f"{prefix}_high", np.nan), bar.high_price
            )
            day_state[f"{prefix}_low"] = np.fmin(
                day_state.get(f"{prefix}_low", np.nan), bar.low_price
            )
        rows.append(row | day_state)
    return rows


def reference_backtest(bars_pdf: pd.DataFrame, rule: str, target: str) -> tuple:
    next_entry_index = n_signals = n_trades = n_wins = balance = peak = max_drawdown = (
        last_entry_time
    ) = 0
    for i, (fired_rules, trade_return, bar_time) in enumerate(
        zip(bars_pdf.fired, bars_pdf[target], bars_pdf.bar_time)
    ):
        if rule in fired_rules and not np.isnan(trade_return):
            n_signals += 1
            if i >= next_entry_index:
                next_entry_index = i + HORIZONS[target]
                n_trades = n_trades + 1
                n_wins = n_wins + (trade_return > 0)
                last_entry_time = bar_time
                balance += trade_return
                peak = max(peak, balance)
                max_drawdown = max(max_drawdown, peak - balance)
    return (
        n_signals,
        n_trades,
        n_wins,
        pytest.approx(balance, abs=1e-9),
        pytest.approx(max_drawdown, abs=1e-9),
        last_entry_time,
    )


@pytest.mark.parametrize("block_rows", [250_000, 500])
def test_indicators_match_reference(spark, history, setting, block_rows):
    setting(BLOCK_ROWS_SETTING, block_rows)
    actual = frame(
        rebuild_indicators(spark, history.folder), "symbol", "bar_time"
    ).iloc[:, 2:]
    bars_by_symbol = (
        history.frame("clean_bars").sort_values("bar_time").groupby("symbol")
    )
    expected = pd.DataFrame(
        [
            row
            for _, bars_pdf in bars_by_symbol
            for row in reference_indicators(bars_pdf)
        ]
    )
    assert actual.shape[1] == 12
    np.testing.assert_allclose(actual, expected[actual.columns], rtol=0, atol=1e-9)
