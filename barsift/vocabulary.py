"""The names and thresholds that every part of the library shares."""

SEED = 42

BAR_KEY = ("symbol", "bar_time")

# A combo is a rule's feature names joined by underscores; with a target it keys every run log.
LOG_KEY = ("combo", "target")

# The values that the feed supplies with each bar, and their types.
BAR_VALUES = {
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "bigint",
    "ema_8": "double",
    "ema_21": "double",
    "ema_90": "double",
    "ema_200": "double",
    "vwap": "double",
    "rsi": "double",
    "macd": "double",
    "macd_signal": "double",
    "orb_high": "double",
    "orb_low": "double",
    "premarket_high": "double",
    "premarket_low": "double",
    "bar_hour": "int",
    "bar_minute": "int",
    "return_15m": "double",
}

# The forward returns that models predict, and how many bars each looks ahead.
HORIZONS = {
    "return_5m": 1,
    "return_15m": 3,
    "return_30m": 6,
    "return_60m": 12,
    "return_240m": 48,
    "return_1440m": 288,
}
TARGETS = tuple(HORIZONS)
DEFAULT_TARGET = "return_15m"

# The true-or-false conditions that rules are made of. A flag's place here is its bit in a pattern.
FLAGS = (
    "below_ema8",
    "below_ema21",
    "below_ema200",
    "above_ema8",
    "above_ema21",
    "above_ema200",
    "below_vwap",
    "above_vwap",
    "below_orbLow",
    "above_orbLow",
    "below_orbHigh",
    "above_orbHigh",
    "below_prevLow",
    "above_prevHigh",
    "rsi_low",
    "rsi_high",
    "macd_cross_down",
    "macd_cross_up",
    "vol_spike",
    "narrow_range",
    "below_orb",
    "above_orb",
)

# Trading sessions with their first and last hour on the exchange's clock.
SESSIONS = {"premarket": (1, 6), "open": (7, 9), "mid": (10, 12), "close": (13, 14)}

# The categories by which logged importances are grouped. Logs may name features that are no longer built.
FEATURE_CATEGORIES = {
    "time": ("hour_sin", "hour_cos", "session", "minute_bin", "is_opening_bar"),
    "level": (
        "distance_orbLow",
        "distance_orbHigh",
        "dist_to_prevClose",
        "below_orbLow",
        "above_orbHigh",
        "below_prevLow",
    ),
    "indicator": (
        "rsi_low",
        "rsi_high",
        "macd_cross_up",
        "macd_cross_down",
        "ema8_cross_ema21",
        "ema21_cross_ema90",
    ),
    "trend": ("ema8_gt_ema21", "ema21_gt_ema90"),
    "volume": ("vol_spike", "volume_change"),
    "structure": ("body", "body_pct", "wick", "tail", "wick_to_body", "tail_to_body"),
}

CLASSIFICATION = "classification"
REGRESSION = "regression"

# A rule must fire on this many rows before it is trained or ranked.
MIN_SUPPORT = 10
# A signal succeeds when its return is strictly above this.
SUCCESS_RETURN_THRESHOLD = 0.01
# A model whose mean feature importance is below this is pruned.
WEAK_QUALITY_THRESHOLD = 0.005
# A result is strong from this accuracy and this mean importance on, and consistent after this many uses.
STRONG_ACCURACY_THRESHOLD = 0.52
STRONG_QUALITY_THRESHOLD = 0.15
MIN_CONSISTENT_USES = 3
# Models are explained on a sample of this many rows.
SHAP_SAMPLE_SIZE = 500
