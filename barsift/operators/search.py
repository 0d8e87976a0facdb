"""Search the space of flag rules without training a model."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
)

from barsift.functions.patterns import FLAG_BITS, flags_to_mask
from barsift.operators.cells import (
    aggregate_cell_totals,
    unpivot_targets,
    aggregate_signal_totals,
    aggregate_totals,
)
from barsift.operators.matching import join_firing_rules
from barsift.operators.rules import (
    MAX_RULE_FLAGS,
    MAX_SEARCHED_FLAGS,
    MIN_RULE_FLAGS,
    generate_flag_sets,
    with_set_names,
)
from barsift.runtime import checkpoint, repartition_for_parallelism
from barsift.sources.tables import create_local_table
from barsift.vocabulary import DEFAULT_TARGET, FLAGS, MIN_SUPPORT, TARGETS

# Patterns per matrix multiplication. Batching limits each task's matrices to a few megabytes.
_PATTERN_BATCH_SIZE = 2048


def compute_support(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``support`` to the flag sets in ``rules``: the number of rows on which each fires."""
    signal_totals = aggregate_signal_totals(
        repartition_for_parallelism(aggregate_totals(df, ["pattern"], [])),
        rules.select("mask"),
        ["mask"],
    )
    return rules.join(signal_totals, "mask", "left").selectExpr(
        *rules.columns, "coalesce(n_rows, 0) AS support"
    )


def find_non_redundant_rules(df: DataFrame) -> DataFrame:
    """Find sets of two to five flags that meet ``MIN_SUPPORT`` and have lower support than every immediate subset."""
    frequent_sets = compute_support(
        df, generate_flag_sets(df.sparkSession, 1, MAX_RULE_FLAGS)
    ).filter(col("support") >= MIN_SUPPORT)
    subsets = frequent_sets.selectExpr("mask AS subset", "support AS subset_support")
    return (
        frequent_sets.filter(col("n_flags") >= MIN_RULE_FLAGS)
        .select("*", explode(lit(list(FLAG_BITS.values()))).alias("dropped"))
        .filter("mask & dropped != 0")
        .join(broadcast(subsets), expr("subset = mask - dropped"))
        .groupBy("combo", "n_flags", "support")
        .agg(F.min("subset_support").alias("tightest"))
        .filter("support < tightest")
        .drop("tightest")
    )


def compute_rule_edges(df: DataFrame) -> DataFrame:
    """Compute forward return statistics for sets of two to four flags, and their edge over the overall mean return."""
    rules = broadcast(generate_flag_sets(df.sparkSession))
    patterns = checkpoint(
        repartition_for_parallelism(
            aggregate_totals(df, ["pattern"], ["n_up", "n_successful", "return_sum"])
        )
    )
    means_sql = ", ".join(
        f"{target!r}, try_divide(sum(return_sum_{target}), sum(n_rows))"
        for target in TARGETS
    )
    signal_totals = aggregate_signal_totals(
        patterns, rules.select("mask"), ["mask"]
    ).filter(col("n_rows") >= MIN_SUPPORT)
    return (
        unpivot_targets(signal_totals.join(rules, "mask"))
        .withColumn("overall", patterns.agg(expr(f"map({means_sql})")).scalar())
        .selectExpr(
            "combo",
            "target",
            "n_rows AS total_signals",
            "n_up / n_rows AS up_share",
            "n_successful / n_rows AS success_rate",
            "return_sum / n_rows AS avg_return",
            "avg_return - overall[target] AS edge",
        )
    )


def compute_best_flag_accuracy(df: DataFrame) -> DataFrame:
    """Compute the directional accuracy of the most predictive single flag for each target."""
    cells = aggregate_cell_totals(
        aggregate_totals(df, ["pattern"], ["n_up"]),
        broadcast(generate_flag_sets(df.sparkSession, 1, 1)),
    )
    return (
        unpivot_targets(cells)
        .groupBy("target", "mask")
        .agg(expr("sum(greatest(n_up, n_rows - n_up)) / sum(n_rows) AS share"))
        .groupBy("target")
        .agg(F.max("share").alias("flag_accuracy"))
    )


def find_greedy_cover(
    df: DataFrame, max_rules: int = 10, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Greedily select rules, each maximising correct minus incorrect up signals on the rows not yet covered."""
    spark = df.sparkSession
    patterns = unpivot_targets(
        repartition_for_parallelism(
            aggregate_totals(df, ["pattern"], ["n_up"], [target])
        )
    )
    masks = generate_flag_sets(spark).select("mask")
    # Partition by rule once so that each iteration is a single stage returning one row.
    matches = repartition_for_parallelism(
        join_firing_rules(patterns, masks).drop("target"), "mask"
    ).persist()
    uncovered, selected = matches, []
    try:
        while len(selected) < max_rules:
            best_rule = (
                uncovered.groupBy("mask")
                .agg(
                    F.sum("n_rows").alias("new_signals"), F.sum("n_up").alias("new_up")
                )
                .selectExpr("*", "2 * new_up - new_signals AS gain")
                .filter(f"new_signals >= {MIN_SUPPORT} AND gain > 0")
                .transform(with_set_names)
                .orderBy(desc("gain"), "n_flags", "combo")
                .first()
            )
            if best_rule is None:
                break
            selected.append({"round_no": len(selected) + 1, **best_rule.asDict()})
            uncovered = uncovered.filter(
                f"pattern & {best_rule.mask} != {best_rule.mask}"
            )
    finally:
        matches.unpersist()
    return create_local_table(
        spark,
        selected,
        "round_no int, combo string, new_signals bigint, new_up bigint, gain bigint",
    )


def find_top_rules_per_symbol(
    df: DataFrame, n: int = 3, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Return each symbol's top ``n`` sets of two to four flags, ranked by their share of up moves.

    Tasks receive a symbol's aggregated patterns rather than its bars. Every set is the union of two flag pairs, so
    multiplying the pattern-by-pair matrix by its weighted transpose counts the signals of all 9,086 sets at once.
    """
    pair_index = {pair: index for index, pair in enumerate(combinations(FLAGS, 2))}
    pair_masks = np.array([flags_to_mask(pair) for pair in pair_index])
    sizes = range(MIN_RULE_FLAGS, MAX_SEARCHED_FLAGS + 1)
    rules = [
        rule
        for size in sizes
        for rule in sorted(combinations(FLAGS, size), key="_".join)
    ]
    first_pair, last_pair = np.array(
        [(pair_index[rule[:2]], pair_index[rule[-2:]]) for rule in rules]
    ).T

    def select_top_rules(patterns: pa.Table) -> pa.Table:
        n_signals, n_up = np.zeros((2, len(rules)), dtype=np.int64)
        for offset in range(0, len(patterns), _PATTERN_BATCH_SIZE):
            batch = patterns.slice(offset, _PATTERN_BATCH_SIZE)
            matches = (
                batch["pattern"].to_numpy()[:, None] & pair_masks == pair_masks
            ).astype(float)
            for total, weight_col in ((n_signals, "n_rows"), (n_up, f"n_up_{target}")):
                total += ((matches.T * batch[weight_col].to_numpy()) @ matches)[
                    first_pair, last_pair
                ].astype(np.int64)
        candidates = np.flatnonzero(n_signals >= MIN_SUPPORT)
        top_indices = candidates[
            np.lexsort(
                (-n_signals[candidates], -n_up[candidates] / n_signals[candidates])
            )[:n]
        ]
        return pa.table(
            {
                "symbol": pa.repeat(patterns["symbol"][0], len(top_indices)),
                "rank_no": np.arange(1, len(top_indices) + 1, dtype=np.int32),
                "combo": pa.array(
                    ["_".join(rules[index]) for index in top_indices], pa.string()
                ),
                "total_signals": n_signals[top_indices],
                "n_up": n_up[top_indices],
                "up_share": n_up[top_indices] / n_signals[top_indices],
            }
        )

    patterns = repartition_for_parallelism(
        aggregate_totals(df, ["symbol", "pattern"], ["n_up"], [target]), "symbol"
    )
    schema = "symbol string, rank_no int, combo string, total_signals bigint, n_up bigint, up_share double"
    return patterns.groupBy("symbol").applyInArrow(select_top_rules, schema)


def hill_climb(df: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule and target, apply the best flag addition, removal or swap until the score stops improving.

    A set's score is the number of rows that match their cell's majority label. One job scores all 35,420 sets of
    two to five flags, and that fixed-size table is broadcast for neighbour lookups.
    """
    spark = df.sparkSession
    flag_sets = generate_flag_sets(spark, MIN_RULE_FLAGS, MAX_RULE_FLAGS)
    score_aggs = (
        expr(f"sum(greatest(n_up_{target}, n_rows - n_up_{target})) AS {target}")
        for target in TARGETS
    )
    scores_df = (
        aggregate_cell_totals(
            aggregate_totals(df, ["pattern"], ["n_up"]), broadcast(flag_sets)
        )
        .groupBy("mask")
        .agg(*score_aggs)
    )
    score_table = (
        flag_sets.drop("features").join(scores_df, "mask", "left").fillna(0).toArrow()
    )
    sorted_scores_bc = spark.sparkContext.broadcast(
        score_table.sort_by([("n_flags", "ascending"), ("combo", "ascending")])
    )

    @arrow_udf(
        "final_combo string, n_moves int, start_score bigint, final_score bigint"
    )
    def find_local_optimum(masks: pa.Array, targets: pa.Array) -> pa.Array:
        lookup = sorted_scores_bc.value
        set_masks = lookup["mask"].to_numpy()
        results = []
        for mask, target in zip(masks.to_pylist(), targets.to_pylist()):
            scores = lookup[target].to_numpy()
            path = _find_steepest_ascent_path(mask, set_masks, scores)
            results.append(
                (
                    lookup["combo"][path[-1]].as_py(),
                    len(path) - 1,
                    scores[path[0]],
                    scores[path[-1]],
                )
            )
        fields = {
            "final_combo": "string",
            "n_moves": "int32",
            "start_score": "int64",
            "final_score": "int64",
        }
        return pa.array(results, pa.struct(fields.items()))

    seed_rules = rules.filter(bit_count("mask").between(MIN_RULE_FLAGS, MAX_RULE_FLAGS))
    return (
        repartition_for_parallelism(
            seed_rules.select(
                "rule_name", "mask", explode(lit(list(TARGETS))).alias("target")
            )
        )
        .select(
            "rule_name", "target", find_local_optimum("mask", "target").alias("summit")
        )
        .select("rule_name", "target", "summit.*")
    )


def _find_steepest_ascent_path(
    start_mask: int, masks: np.ndarray, scores: np.ndarray
) -> list[int]:
    """Return the indices of the sets visited by steepest ascent. Ties between neighbours go to the lowest index."""
    path = [int(np.argmax(masks == start_mask))]
    while True:
        added = masks & ~masks[path[-1]]
        removed = masks[path[-1]] & ~masks
        neighbours = np.flatnonzero(
            (added & (added - 1) == 0) & (removed & (removed - 1) == 0)
        )
        best_index = int(neighbours[np.argmax(scores[neighbours])])
        if scores[best_index] <= scores[path[-1]]:
            return path
        path.append(best_index)
