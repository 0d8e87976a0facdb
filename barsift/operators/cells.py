"""Aggregate totals per rule and cell, for any number of rules at once.

A flag rule depends only on a bar's pattern, so bars are pre-aggregated by pattern. The size of that table is
bounded regardless of the number of bars, and it is the input to all per-rule computation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, xxhash64

from barsift.functions.patterns import expand_mask_to_families
from barsift.operators.matching import explode_rule_covers, join_firing_rules
from barsift.runtime import repartition_for_parallelism
from barsift.vocabulary import SUCCESS_RETURN_THRESHOLD, TARGETS

# SQL templates for aggregating a target over a set of bars.
TARGET_TOTALS = {
    "n_labelled": "count({target})",
    "n_up": "count_if({target} > 0)",
    "n_flat": "count_if({target} = 0)",
    "n_successful": f"count_if({{target}} > {SUCCESS_RETURN_THRESHOLD}D)",
    "return_sum": "sum({target})",
    "square_sum": "sum({target} * {target})",
    "lowest": "min({target})",
    "highest": "max({target})",
}

# Functions for merging partial aggregates, keyed by column name prefix. The default is sum.
_MERGE_FUNCTIONS = {"lowest": "min", "highest": "max", "union": "bit_or"}


def aggregate_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Sequence[str] | Mapping[str, str],
    targets: Sequence[str] = TARGETS,
) -> DataFrame:
    """Group by ``keys`` and compute ``n_rows`` and ``<total>_<target>`` columns, with totals given by name or as SQL.

    Targets stay in wide format, so downstream joins and shuffles process one row instead of six.
    """
    templates = (
        totals
        if isinstance(totals, Mapping)
        else {name: TARGET_TOTALS[name] for name in totals}
    )
    agg_exprs = (
        f"{sql.format(target=target)} AS {name}_{target}"
        for target in targets
        for name, sql in templates.items()
    )
    return df.groupBy(*keys).agg(count("*").alias("n_rows"), *map(expr, agg_exprs))


def unpivot_targets(df: DataFrame) -> DataFrame:
    """Unpivot ``<total>_<target>`` columns into one row per ``target`` with ``<total>`` columns."""
    columns = df.columns
    targets = [
        target
        for target in TARGETS
        if any(column.endswith(f"_{target}") for column in columns)
    ]
    total_names = [
        column.removesuffix(f"_{targets[0]}")
        for column in columns
        if column.endswith(f"_{targets[0]}")
    ]
    id_columns = [column for column in columns if not column.endswith(tuple(targets))]
    stack_args = ", ".join(
        ", ".join([repr(target), *(f"{name}_{target}" for name in total_names)])
        for target in targets
    )
    return df.selectExpr(
        *id_columns,
        f"stack({len(targets)}, {stack_args}) AS (target, {', '.join(total_names)})",
    )


def aggregate_cell_totals(
    patterns: DataFrame, rules: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the totals in ``patterns`` by ``group_keys``, distinct rule ``mask`` and ``cell``.

    Patterns are first rolled up to a few dozen rows per cover, and each rule joins only to the rows of its cover.
    Thousands of rules therefore cost little more than their few hundred covers. All cells for a given group
    and mask are co-located in one partition.
    """
    agg_exprs = _build_merge_aggregates(patterns, group_keys)
    per_cover = (
        repartition_for_parallelism(patterns, xxhash64(*group_keys, "pattern"))
        .select("*", explode_rule_covers(rules))
        .groupBy(*group_keys, "cover", expr("pattern & cover AS pattern"))
        .agg(*agg_exprs)
    )
    per_rule = per_cover.join(
        rules.select("mask", expand_mask_to_families("mask").alias("cover")).distinct(),
        "cover",
    )
    return (
        per_rule.repartition(*group_keys, "mask")
        .groupBy(*group_keys, "mask", expr("pattern & mask AS cell"))
        .agg(*agg_exprs)
    )


def aggregate_signal_totals(
    patterns: DataFrame, rules: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join patterns to the rules they trigger and aggregate their totals by ``keys`` from either side."""
    return (
        join_firing_rules(patterns, rules)
        .groupBy(*keys)
        .agg(*_build_merge_aggregates(patterns, keys))
    )


def squared_deviation_sql(n: str, total: str, square_sum: str, value_range: str) -> str:
    """Build SQL for the sum of squared deviations from the mean, capped using the range so equal values give 0."""
    return f"greatest(0, least({square_sum} - try_divide({total} * {total}, {n}), {n} * pow({value_range}, 2)))"


def _build_merge_aggregates(patterns: DataFrame, keys: Sequence[str]) -> list[Column]:
    total_columns = (
        column
        for column in patterns.columns
        if column not in (*keys, "pattern", "nonzero")
    )
    return [
        expr(
            f"{_MERGE_FUNCTIONS.get(column.split('_')[0], 'sum')}({column}) AS {column}"
        )
        for column in total_columns
    ]
