"""Build features, targets and training rows from raw bars, including any delivered to ``out_dir`` if it is given."""

from pyspark.sql import DataFrame, SparkSession

from barsift.operators import features, quality
from barsift.operators.cells import unpivot_targets, aggregate_totals
from barsift.operators.correlations import compute_rank_correlations
from barsift.operators.indicators import with_indicators
from barsift.operators.series import deduplicate_bars
from barsift.runtime import Scratch
from barsift.storage.workspace import read_received_bars
from barsift.vocabulary import BAR_KEY, BAR_VALUES, TARGETS


def clean_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean each instrument's series: apply corrections, drop duplicates and null timestamps, convert NaN to null."""
    return deduplicate_bars(read_received_bars(spark, data_dir, out_dir)).select(
        *BAR_KEY, "bar_id", *BAR_VALUES
    )


def rebuild_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the twelve source indicators from prices and volume, for feeds without them or after corrections."""
    return with_indicators(read_received_bars(spark, data_dir, out_dir))


def bar_flags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the 22 boolean flags used in rules. Ties, nulls and insufficient history evaluate to false."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), features.FLAG_FEATURES
    )


def level_distances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each close's distance from its price levels, and whether the moving averages are in bullish order."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), features.LEVEL_FEATURES
    )


def candle_anatomy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each candle's range, body, wick and tail, their ratios, and whether it engulfs the previous candle."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), features.CANDLE_FEATURES
    )


def lag_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute one- to three-bar lags of the prices, source return, oscillators and volume."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), features.LAG_FEATURES
    )


def volatility_momentum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute five-bar range volatility, and the three-bar change in the close and in its 21-bar moving average."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), features.MOMENTUM_FEATURES
    )


def session_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each bar's trading session, encoded time of day, and within-session return and volatility."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), features.SESSION_FEATURES
    )


def forward_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the six forward-return targets for every bar. Horizons are measured in bars, not minutes."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), TARGETS
    )


def feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every cleaned bar with its source values and all 66 features."""
    return features.compute_features(
        read_received_bars(spark, data_dir, out_dir), [*BAR_VALUES, *features.FEATURES]
    )


def training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the training set of source values, features and targets, keeping only bars where none is missing."""
    columns = [*BAR_VALUES, *features.FEATURES, *features.TARGET_FEATURES]
    return features.build_training_rows(
        read_received_bars(spark, data_dir, out_dir), columns
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the training rows with only the 72 inputs of all-feature models, none of which uses future data."""
    return features.build_training_rows(
        read_received_bars(spark, data_dir, out_dir), features.MODEL_INPUTS
    )


def feature_correlations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute rank correlations to show which model inputs correlate with the targets and which are redundant."""
    columns = [*features.MODEL_INPUTS, *TARGETS]
    with Scratch(spark) as scratch:
        training_df = scratch.add(
            features.build_training_rows(
                read_received_bars(spark, data_dir, out_dir), columns
            )
        )
        return compute_rank_correlations(training_df, columns)


def label_balance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report class balance and majority-class baseline accuracy per instrument and target."""
    returns = forward_returns(spark, data_dir, out_dir)
    counts = unpivot_targets(
        aggregate_totals(returns, ["symbol"], ["n_labelled", "n_up", "n_flat"])
    )
    return counts.selectExpr(
        "symbol",
        "target",
        "n_labelled",
        "n_rows - n_labelled AS n_missing",
        "n_up",
        "n_flat",
        "try_divide(greatest(n_up, n_labelled - n_up), n_labelled) AS majority_share",
    )


def bar_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count duplicates, late arrivals, gaps, invalid prices and labels inconsistent with prices, per instrument."""
    return quality.audit_bars(read_received_bars(spark, data_dir, out_dir))


def feature_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile every continuous feature by month to detect drift and outliers before training."""
    bars = read_received_bars(spark, data_dir, out_dir)
    return quality.profile_features_by_month(
        features.compute_features(bars, features.CONTINUOUS_FEATURES)
    )
