"""Jobs that build the rule catalogue and measure each rule's signal coverage and performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    explode,
    expr,
    shiftright,
    when,
)

from barsift.functions.patterns import cell_label
from barsift.operators.backtest import backtest
from barsift.operators.cells import (
    aggregate_cell_totals,
    unpivot_targets,
    aggregate_signal_totals,
    squared_deviation_sql,
    aggregate_totals,
)
from barsift.operators.features import (
    compute_features,
    compute_features_in_blocks,
    build_nonzero_mask,
    build_training_blocks,
    build_training_rows,
)
from barsift.operators.matching import (
    rule_fires,
    build_nonzero_mask_for_rules,
    cross_join_rules,
    with_fired_rule_names,
)
from barsift.operators.quality import (
    month_start,
    approx_quantiles_sql,
    unpack_quantiles,
)
from barsift.operators.rules import (
    build_catalogue,
    get_distinct_combos,
    merge_rule_entries,
    build_rule_pairs,
    get_valid_rule_masks,
)
from barsift.operators.series import time_bucket
from barsift.runtime import checkpoint, run_concurrently
from barsift.storage.workspace import Workspace
from barsift.vocabulary import BAR_KEY, LOG_KEY, MIN_SUPPORT, TARGETS

CANDLE_VALUES = ("open_price", "high_price", "low_price", "close_price", "volume")
CHART_VALUES = (*CANDLE_VALUES, "ema_8", "ema_21", "orb_high", "orb_low")


def merge_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the static, generated and evolved rules into one catalogue. Later sources override earlier ones."""
    return merge_rule_entries(Workspace(spark, data_dir, out_dir).rule_entries())


def valid_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate every catalogue rule against the known features, and derive the combo of each valid rule."""
    rules = build_catalogue(Workspace(spark, data_dir, out_dir).rule_entries())
    return rules.select("rule_name", "features", "status", "n_unknown", "combo")


def rule_signal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the sorted names of the catalogue rules that fire on each bar."""
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_valid_rule_masks(workspace.rule_entries())
    bars = compute_features(
        workspace.bars(), ["pattern", build_nonzero_mask_for_rules(rules)]
    )
    return with_fired_rule_names(bars, rules).selectExpr(
        *BAR_KEY, "fired", "size(fired) AS n_fired"
    )


def rule_support(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the training rows and symbols on which each valid rule fires, and mark rules that meet minimum support."""
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_valid_rule_masks(workspace.rule_entries())
    training_rows = build_training_rows(
        workspace.bars(), ["pattern", build_nonzero_mask_for_rules(rules)]
    )
    pattern_totals = aggregate_totals(
        training_rows, ["symbol", "pattern", "nonzero"], []
    )
    signal_counts = (
        aggregate_signal_totals(pattern_totals, rules, ["rule_name", "symbol"])
        .groupBy("rule_name")
        .agg(F.sum("n_rows").alias("support"), count("*").alias("n_symbols"))
    )
    support = rules.join(signal_counts, "rule_name", "left").fillna(0)
    return support.selectExpr(
        "rule_name",
        "combo",
        "support",
        "n_symbols",
        f"support >= {MIN_SUPPORT} AS trainable",
    )


def rule_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the bars, symbols and symbol-days on which each valid rule fires, to separate broad and clustered signals.

    Days are stored as one bitmap per 64-day bucket, so the distinct counts are exact and as cheap as a sketch.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_valid_rule_masks(workspace.rule_entries())
    bars = compute_features(
        workspace.bars(), ["pattern", build_nonzero_mask_for_rules(rules)]
    ).withColumn("day", time_bucket())
    pattern_totals = bars.groupBy(
        "symbol", shiftright("day", 6).alias("stretch"), "pattern", "nonzero"
    ).agg(
        count("*").alias("n_rows"),
        expr("bit_or(shiftleft(1L, int(day & 63))) AS union_of_days"),
    )
    signal_counts = (
        aggregate_signal_totals(
            pattern_totals, rules, ["rule_name", "symbol", "stretch"]
        )
        .groupBy("rule_name")
        .agg(
            F.sum("n_rows").alias("n_signals"),
            count_distinct("symbol").alias("n_symbols"),
            F.sum(bit_count("union_of_days")).alias("n_symbol_days"),
        )
    )
    return rules.select("rule_name").join(signal_counts, "rule_name", "left").fillna(0)


def rule_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the Jaccard similarity of the signals of every pair of valid rules, to identify redundant rules.

    Two rules fire together where the union of their features does, so each pair is counted as an additional rule.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_valid_rule_masks(workspace.rule_entries())
    bars = compute_features(
        workspace.bars(), ["pattern", build_nonzero_mask_for_rules(rules)]
    )
    mask_cols = ["mask", "numeric_mask"]
    pairs = build_rule_pairs(rules)
    masks = pairs.select(*mask_cols).unionByName(rules.select(*mask_cols)).distinct()
    counts = checkpoint(
        aggregate_signal_totals(
            aggregate_totals(bars, ["pattern", "nonzero"], []), masks, mask_cols
        )
    )
    rule_counts = rules.join(counts, mask_cols)
    return (
        pairs.join(counts.withColumnRenamed("n_rows", "n_both"), mask_cols, "left")
        .join(
            rule_counts.selectExpr("rule_name AS rule_a", "n_rows AS n_a"),
            "rule_a",
            "left",
        )
        .join(
            rule_counts.selectExpr("rule_name AS rule_b", "n_rows AS n_b"),
            "rule_b",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "rule_a",
            "rule_b",
            "n_a",
            "n_b",
            "n_both",
            "try_divide(n_both, n_a + n_b - n_both) AS jaccard",
        )
    )


def rule_target_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate training outcomes by flag rule, target and cell (a combination of the rule's flag values)."""
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_distinct_combos(build_catalogue(workspace.rule_entries()))
    aggs = ["n_up", "return_sum", "square_sum", "lowest", "highest"]
    cells = aggregate_cell_totals(
        aggregate_totals(build_training_rows(workspace.bars()), ["pattern"], aggs),
        rules,
    )
    deviations = squared_deviation_sql(
        "n_rows", "return_sum", "square_sum", "highest - lowest"
    )
    return unpivot_targets(cells.join(rules, "mask")).select(
        *LOG_KEY,
        cell_label("cell", "features").alias("cell"),
        "n_rows",
        "n_up",
        expr("return_sum / n_rows AS mean_return"),
        expr(f"sqrt(try_divide({deviations}, n_rows - 1)) AS stddev_return"),
    )


def rule_performance_by_period(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each flag rule's signal outcomes by month and session, to show whether its performance is stable."""
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_distinct_combos(build_catalogue(workspace.rule_entries())).select(
        "combo", "mask"
    )
    bars = compute_features(workspace.bars(), ["pattern", "session", *TARGETS]).select(
        "*", month_start()
    )
    period_cols = ["month_start", "session"]
    pattern_totals = aggregate_totals(
        bars.fillna("none", ["session"]),
        [*period_cols, "pattern"],
        ["n_labelled", "n_up", "n_successful", "return_sum"],
    )
    return (
        unpivot_targets(
            aggregate_signal_totals(pattern_totals, rules, ["combo", *period_cols])
        )
        .filter("n_labelled > 0")
        .selectExpr(
            *LOG_KEY,
            *period_cols,
            "n_labelled AS total_signals",
            "n_up / n_labelled AS up_share",
            "n_successful / n_labelled AS success_rate",
            "return_sum / n_labelled AS avg_return",
        )
    )


def rule_return_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate forward-return quantiles for each flag rule's signals, to show the downside and the typical outcome."""
    workspace = Workspace(spark, data_dir, out_dir)
    rules = checkpoint(
        get_distinct_combos(
            build_catalogue(workspace.rule_entries())
        ).withColumnRenamed("combo", "rule_name")
    )
    quantiles = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    bars = with_fired_rule_names(
        compute_features(
            workspace.bars(), ["pattern", build_nonzero_mask([]), *TARGETS]
        ),
        rules,
    )
    aggs = {
        "total_signals": "count({target})",
        "quantiles": approx_quantiles_sql("{target}", quantiles, rank_error=0.01),
    }
    return (
        unpivot_targets(
            aggregate_totals(
                bars.withColumn("combo", explode("fired")), ["combo"], aggs
            )
        )
        .filter("total_signals > 0")
        .select(*LOG_KEY, "total_signals", *unpack_quantiles(quantiles))
    )


def backtest_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest every valid rule, holding one position at a time per symbol, without costs or compounding."""
    workspace = Workspace(spark, data_dir, out_dir)
    rules = get_valid_rule_masks(workspace.rule_entries()).drop("rule_name").distinct()
    return backtest(
        compute_features_in_blocks(
            workspace.bars(), ["pattern", build_nonzero_mask_for_rules(rules), *TARGETS]
        ),
        rules,
    )


def recent_signals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_bars: int = 300
) -> DataFrame:
    """Return chart data for every valid rule: each symbol's last ``n_bars`` complete bars, with the rule's signals."""
    workspace = Workspace(spark, data_dir, out_dir)
    invalid = (
        valid_rules(spark, data_dir, workspace.out_dir)
        .filter("combo IS NULL")
        .drop("combo")
    )
    rules, _ = run_concurrently(
        spark,
        lambda: get_valid_rule_masks(workspace.rule_entries()),
        lambda: workspace.report("invalid_rules", invalid),
    )
    recent_bars = build_training_blocks(
        workspace.bars(),
        [*CHART_VALUES, "pattern", build_nonzero_mask_for_rules(rules)],
    ).last(n_bars)
    return cross_join_rules(recent_bars, rules).select(
        "rule_name",
        *BAR_KEY,
        *CHART_VALUES,
        rule_fires().cast("int").alias("signal"),
        when(rule_fires(), col("close_price")).alias("signal_price"),
    )
