"""Definitions of the 66 features and six targets of a bar.

Each column is declared once, as SQL over the current bar and its lag and lead values. ``compute_features`` computes
any subset in a single shuffle of the bars. Offsets are counted in rows within a symbol, across days and gaps.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barsift.functions.patterns import FLAG_BITS
from barsift.operators.ordering import Blocks
from barsift.operators.series import (
    SERIES_WINDOW,
    SESSION_WINDOW,
    SESSION_NO,
    Reach,
    as_series,
)
from barsift.vocabulary import BAR_KEY, BAR_VALUES, FLAGS, HORIZONS, SESSIONS, TARGETS

RSI_LOW, RSI_HIGH = 30, 70
SPIKE_FACTOR = "1.5D"
# Added to the denominators of candle ratios to avoid division by zero on flat candles.
CANDLE_EPSILON = "1e-5"
# Magnitudes and differences below this are treated as floating-point noise.
FLOAT_TOLERANCE = "1e-9"

# Source columns for the lag features (previous three bars), keyed by feature name prefix.
LAGGED_VALUES = {
    "close": "close_price",
    "open": "open_price",
    "return": "return_15m",
    "rsi": "rsi",
    "macd": "macd",
    "volume": "volume",
}
LAG_STEPS = (1, 2, 3)

# Lag and lead values are columns named like ``close_price__behind_3``. Each is computed once for all features that
# use it, and the names referenced by a selection determine its window bounds.
_OFFSET_SQL_TEMPLATES = {
    "behind": f"lag({{value}}, {{bars}}) OVER ({SERIES_WINDOW})",
    "ahead": f"lead({{value}}, {{bars}}) OVER ({SERIES_WINDOW})",
    "session_behind": f"lag({{value}}, {{bars}}) OVER ({SESSION_WINDOW})",
}
_OFFSET_COLUMN_REGEX = re.compile(
    rf"\b(\w+)__({'|'.join(_OFFSET_SQL_TEMPLATES)})_(\d+)\b"
)


@dataclass(frozen=True)
class Feature:
    """A column derived from a bar and its lag and lead values."""

    name: str
    sql: str
    kind: str = "double"


def offset_column(column: str, offset: int, direction: str = "behind") -> str:
    """Return the name of ``column`` shifted by ``offset`` bars in the given ``direction``."""
    return f"{column}__{direction}_{offset}" if offset else column


def forward_return_sql(horizon: int) -> str:
    """Build SQL for the close-to-close return over the next ``horizon`` bars."""
    return f"(try_divide(close_price__ahead_{horizon}, close_price) - 1)"


def _trailing_columns(
    column: str, window_size: int, back: int = 0, direction: str = "behind"
) -> list[str]:
    """Return the column names for a trailing window ending ``back`` bars ago, oldest first."""
    return [
        offset_column(column, back + step, direction)
        for step in reversed(range(window_size))
    ]


def _mean_sql(columns: Sequence[str]) -> str:
    """Build SQL for the mean of ``columns``, summed in a fixed order. The mean is null if any input is null."""
    return f"((0D + {' + '.join(columns)}) / {len(columns)})"


def _stddev_sql(columns: Sequence[str]) -> str:
    """Build SQL for the sample standard deviation, shifted by the last value for precision on nearly equal inputs."""
    deltas = [f"({column} - {columns[-1]})" for column in columns[:-1]]
    square_sum = " + ".join(f"pow({delta}, 2)" for delta in deltas)
    return f"sqrt(({square_sum} - pow({' + '.join(deltas)}, 2) / {len(columns)}) / {len(columns) - 1})"


def _all_not_null_sql(columns: Iterable[str]) -> str:
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)


def _build_indicator_feature(name: str, condition: str) -> Feature:
    return Feature(name, f"if({condition}, 1, 0)", "int")


def _bitmask_sql(conditions: dict[str, str]) -> str:
    return " | ".join(
        f"if({condition}, {FLAG_BITS[flag]}, 0)"
        for flag, condition in conditions.items()
    )


def _build_rolling_flags(back: int) -> dict[str, str]:
    """Build the SQL conditions for the rolling-window flags as of ``back`` bars ago."""
    return {
        "vol_spike": f"{offset_column('volume', back)} > {SPIKE_FACTOR} * {_mean_sql(_trailing_columns('volume', 10, back))}",
        "narrow_range": f"{_mean_sql(_trailing_columns('bar_range', 5, back))} - {offset_column('bar_range', back)} > {FLOAT_TOLERANCE}",
    }


_PRICE_LEVELS = {
    "ema8": "ema_8",
    "ema21": "ema_21",
    "ema200": "ema_200",
    "vwap": "vwap",
    "orbLow": "orb_low",
    "orbHigh": "orb_high",
    "orb": "(orb_high + orb_low) / 2",
}
_SINGLE_BAR_FLAGS = {
    **{
        f"below_{name}": f"close_price < {level}"
        for name, level in _PRICE_LEVELS.items()
    },
    **{
        f"above_{name}": f"close_price > {level}"
        for name, level in _PRICE_LEVELS.items()
    },
    "below_prevLow": "close_price < premarket_low",
    "above_prevHigh": "close_price > premarket_high",
    "rsi_low": f"rsi < {RSI_LOW}",
    "rsi_high": f"rsi > {RSI_HIGH}",
    "macd_cross_down": "macd < macd_signal",
    "macd_cross_up": "macd > macd_signal",
}
_ROLLING_FLAGS = _build_rolling_flags(back=0)
_BODY = "abs(close_price - open_price)"
_WICK = "high_price - greatest(open_price, close_price)"
_TAIL = "least(open_price, close_price) - low_price"
_PADDED_RANGE = f"high_price - low_price + {CANDLE_EPSILON}"
_BULLISH = f"open_price < {offset_column('close_price', 1)} AND close_price > {offset_column('open_price', 1)}"
_BEARISH = f"open_price > {offset_column('close_price', 1)} AND close_price < {offset_column('open_price', 1)}"
_SESSION_CLOSES = _trailing_columns("session_close", 5, direction="session_behind")

FLAG_FEATURES = tuple(
    Feature(
        flag,
        f"({_ROLLING_FLAGS.get(flag, f'own_flags & {FLAG_BITS[flag]} != 0')}) IS TRUE",
        "boolean",
    )
    for flag in FLAGS
)
LEVEL_FEATURES = (
    Feature("distance_vwap", "try_divide(close_price - vwap, close_price)"),
    Feature("distance_orbLow", "try_divide(close_price - orb_low, close_price)"),
    Feature("distance_orbHigh", "try_divide(orb_high - close_price, close_price)"),
    Feature("distance_ema8", "try_divide(close_price - ema_8, close_price)"),
    Feature("distance_ema21", "try_divide(close_price - ema_21, close_price)"),
    _build_indicator_feature("ema8_cross_ema21", "ema_8 > ema_21"),
    _build_indicator_feature("ema21_cross_ema90", "ema_21 > ema_90"),
)
CANDLE_FEATURES = (
    Feature("true_range", "high_price - low_price"),
    Feature("body", _BODY),
    Feature("wick", _WICK),
    Feature("tail", _TAIL),
    Feature("body_pct", f"try_divide({_BODY}, {_PADDED_RANGE})"),
    Feature("wick_to_body", f"try_divide({_WICK}, {_BODY} + {CANDLE_EPSILON})"),
    Feature("tail_to_body", f"try_divide({_TAIL}, {_BODY} + {CANDLE_EPSILON})"),
    _build_indicator_feature(
        "bullish_engulfing", f"open_price < close_price AND {_BULLISH}"
    ),
    _build_indicator_feature(
        "bearish_engulfing", f"open_price > close_price AND {_BEARISH}"
    ),
)
LAG_FEATURES = tuple(
    Feature(f"{prefix}_lag_{step}", f"double({offset_column(column, step)})")
    for step in LAG_STEPS
    for prefix, column in LAGGED_VALUES.items()
)
MOMENTUM_FEATURES = (
    Feature("rolling_vol_5", _stddev_sql(_trailing_columns("bar_range", 5))),
    Feature("momentum_3", f"close_price - {offset_column('close_price', 3)}"),
    Feature("ema_slope", f"ema_21 - {offset_column('ema_21', 3)}"),
)
SESSION_FEATURES = (
    Feature("session", f"get(array{tuple(SESSIONS)}, session_no)", "string"),
    Feature("hour_sin", "sin(2 * pi() * bar_hour / 24)"),
    Feature("hour_cos", "cos(2 * pi() * bar_hour / 24)"),
    Feature("minute_bin", "int(floor(bar_minute / 5))", "int"),
    _build_indicator_feature("is_opening_bar", "bar_hour = 6 AND bar_minute = 30"),
    Feature("session_return", f"try_divide(session_close, {_SESSION_CLOSES[-2]}) - 1"),
    Feature("session_volatility", _stddev_sql(_SESSION_CLOSES)),
)
FEATURES = (
    *FLAG_FEATURES,
    *LEVEL_FEATURES,
    *CANDLE_FEATURES,
    *LAG_FEATURES,
    *MOMENTUM_FEATURES,
    *SESSION_FEATURES,
)

# Targets supplied by the feed are passed through unchanged.
_COMPUTED_HORIZONS = {
    target: horizon for target, horizon in HORIZONS.items() if target not in BAR_VALUES
}
TARGET_FEATURES = tuple(
    Feature(target, forward_return_sql(horizon))
    for target, horizon in _COMPUTED_HORIZONS.items()
)

FEATURE_NAMES = tuple(feature.name for feature in FEATURES)
CONTINUOUS_FEATURES = tuple(
    feature.name for feature in FEATURES if feature.kind == "double"
)
NUMERIC_FEATURES = tuple(
    feature.name for feature in FEATURES if feature.kind in ("double", "int")
)
# Columns available to user-defined models.
NUMERIC_COLUMNS = (*BAR_VALUES, *FLAGS, *NUMERIC_FEATURES)

# The 72 inputs of all-feature models. Forward returns and their lags are excluded to avoid look-ahead bias.
MODEL_INPUTS = tuple(
    name
    for name, dtype in (
        BAR_VALUES | {feature.name: feature.kind for feature in FEATURES}
    ).items()
    if dtype in ("double", "boolean") and not name.startswith("return")
)

PATTERN = Feature("pattern", f"own_flags | {_bitmask_sql(_ROLLING_FLAGS)}", "int")
PREVIOUS_PATTERN = Feature(
    "previous_pattern",
    f"coalesce({offset_column('own_flags', 1)}, 0) | {_bitmask_sql(_build_rolling_flags(back=1))}",
    "int",
)

# Cumulative completeness levels: a bar is usable as a lag, then also as a slope base, then also as a training row.
_AS_LAG, _AS_SLOPE_BASE, _AS_ROW = 1, 2, 3
_OTHER_VALUES = [
    column for column in BAR_VALUES if column not in (*LAGGED_VALUES.values(), "ema_21")
]
_COMPLETENESS_LEVEL_SQL = f"""CASE
    WHEN NOT ({_all_not_null_sql(LAGGED_VALUES.values())}) THEN 0
    WHEN ema_21 IS NULL THEN {_AS_LAG}
    WHEN {_all_not_null_sql(_OTHER_VALUES)} AND close_price != 0 AND {_PADDED_RANGE} != 0 THEN {_AS_ROW}
    ELSE {_AS_SLOPE_BASE}
END"""

# True when no source column, feature or target is null. Using completeness levels avoids computing the features
# or shuffling their inputs.
COMPLETE = Feature(
    "complete",
    " AND ".join(
        [
            f"grade = {_AS_ROW}",
            *(f"{offset_column('grade', step)} >= {_AS_LAG}" for step in LAG_STEPS),
            f"{offset_column('grade', 3)} >= {_AS_SLOPE_BASE}",
            _all_not_null_sql(
                ["session_no", *_SESSION_CLOSES, *_trailing_columns("bar_range", 5)]
            ),
            _all_not_null_sql(
                f"close_price__ahead_{horizon}"
                for horizon in _COMPUTED_HORIZONS.values()
            ),
            f"{_SESSION_CLOSES[-2]} != 0",
        ]
    ),
    "boolean",
)

# Computed before the shuffle, so that each can replace several source columns in the shuffled data.
_INTERMEDIATE_EXPRS = {
    "own_flags": _bitmask_sql(_SINGLE_BAR_FLAGS),
    "bar_range": "high_price - low_price",
    "session_no": SESSION_NO,
    "grade": _COMPLETENESS_LEVEL_SQL,
}
_FEATURES_BY_NAME = {
    feature.name: feature
    for feature in (*FEATURES, *TARGET_FEATURES, PATTERN, COMPLETE)
}

# Wider projections generate code too large for the JVM to compile, so they are split before and after the windows.
_MAX_COLUMNS_PER_PROJECTION = 48

ColumnSelection = Sequence[str | Feature]


def build_nonzero_mask(names: Sequence[str]) -> Feature:
    """Build the ``nonzero`` bitmask column, with a bit set for each named numeric feature that is nonzero."""
    bit_exprs = (
        f"if(abs({_FEATURES_BY_NAME[name].sql}) >= {FLOAT_TOLERANCE}, {1 << NUMERIC_FEATURES.index(name)}L, 0L)"
        for name in names
    )
    return Feature("nonzero", " | ".join(["0L", *bit_exprs]), "bigint")


def get_window_bounds(columns: ColumnSelection) -> Reach:
    """Return the maximum lookback and lookahead required by the given columns."""
    offsets = _neighbours(_resolve_features(columns))
    return Reach(
        **{
            bound: max(
                (offset for _, direction, offset in offsets if direction == bound),
                default=0,
            )
            for bound in _OFFSET_SQL_TEMPLATES
        }
    )


def compute_features(bars: DataFrame, columns: ColumnSelection) -> DataFrame:
    """Compute the requested features, targets and source columns from ingested bars, one row per symbol and time."""
    return compute_features_in_blocks(bars, columns).rows.drop("block")


def compute_features_in_blocks(
    bars: DataFrame,
    columns: ColumnSelection,
    partitioner: Callable[[DataFrame, Reach], Blocks] = as_series,
) -> Blocks:
    """Like ``compute_features``, but keep the blocks so callers can reuse them to number or trim the series."""
    features = _resolve_features(columns)
    bounds = get_window_bounds(columns)
    combined_sql = " ".join(
        [
            *(feature.sql for feature in features),
            "session_no" if bounds.uses_sessions else "",
        ]
    )
    intermediate_exprs = [
        f"{sql} AS {name}"
        for name, sql in _INTERMEDIATE_EXPRS.items()
        if name in combined_sql
    ]
    session_exprs = (
        ["if(session_no IS NULL, NULL, close_price) AS session_close"]
        if bounds.uses_sessions
        else []
    )
    window_exprs = [
        f"{_OFFSET_SQL_TEMPLATES[direction].format(value=column, bars=offset)} AS {offset_column(column, offset, direction)}"
        for column, direction, offset in _neighbours(features)
    ]
    # Don't alias source columns: each alias would double the constraints the optimizer infers from an intermediate.
    post_window_exprs = {
        feature.name: f"{feature.sql} AS {feature.name}"
        for feature in features
        if feature.sql != feature.name
    }
    pre_window_exprs = []
    if len(post_window_exprs) > _MAX_COLUMNS_PER_PROJECTION:
        pre_window_exprs = [
            post_window_exprs.pop(name)
            for name, sql in list(post_window_exprs.items())
            if not _OFFSET_COLUMN_REGEX.search(sql)
        ]
    return partitioner(bars.selectExpr("*", *intermediate_exprs), bounds).transform(
        lambda df: df.selectExpr("*", *session_exprs, *pre_window_exprs)
        .selectExpr("*", *window_exprs)
        .filter("own")
        .selectExpr(
            *BAR_KEY,
            "block",
            *(
                post_window_exprs.get(feature.name, feature.name)
                for feature in features
            ),
        )
    )


def build_training_rows(
    bars: DataFrame, columns: ColumnSelection = ("pattern", *TARGETS)
) -> DataFrame:
    """Like ``compute_features``, but drop bars where any source column, feature or target is null."""
    return build_training_blocks(bars, columns).rows.drop("block")


def build_training_blocks(bars: DataFrame, columns: ColumnSelection) -> Blocks:
    """Like ``build_training_rows``, but keep the result partitioned into blocks."""
    return compute_features_in_blocks(bars, [*columns, COMPLETE]).transform(
        lambda df: df.filter("complete").drop("complete")
    )


def _resolve_features(columns: ColumnSelection) -> list[Feature]:
    """Resolve column names to features, treating unknown names as pass-through source columns."""
    return [
        (
            column
            if isinstance(column, Feature)
            else _FEATURES_BY_NAME.get(column, Feature(column, column))
        )
        for column in columns
    ]


def _neighbours(features: Sequence[Feature]) -> list[tuple[str, str, int]]:
    """Return the column, direction and offset of every lag or lead referenced by the features."""
    matches = {
        match
        for feature in features
        for match in _OFFSET_COLUMN_REGEX.findall(feature.sql)
    }
    return sorted(
        ((column, direction, int(offset)) for column, direction, offset in matches),
        key=lambda ref: ref[1:] + ref,
    )
