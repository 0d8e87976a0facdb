"""Build the rule catalogue and enumerate the search space of flag rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    bit_count,
    col,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from barsift.functions.patterns import format_combo, flags_sql, mask_sql
from barsift.operators.features import NUMERIC_FEATURES
from barsift.operators.ordering import with_global_row_number
from barsift.runtime import checkpoint
from barsift.vocabulary import FLAGS

# Catalogue sources. When entries share a name, the source listed later takes precedence.
ORIGINS = ("static", "autogen", "evolved")

KNOWN_FEATURES = (*FLAGS, *NUMERIC_FEATURES)

MIN_RULE_FLAGS = 2
MAX_SEARCHED_FLAGS = 4
MAX_RULE_FLAGS = 5


def merge_rule_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by rule name, keeping the last entry from the highest-precedence origin."""
    precedence = struct(array_position(lit(list(ORIGINS)), col("origin")), "entry_id")
    return (
        entries.filter(col("origin").isin(*ORIGINS))
        .groupBy("rule_name")
        .agg(
            max_by(struct("entry_id", "origin", "features"), precedence).alias(
                "winner"
            ),
            expr("count(*) - 1 AS n_replaced"),
        )
        .select("rule_name", "winner.*", "n_replaced")
    )


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``status`` and its flag and numeric feature masks, plus a ``combo`` for valid rules.

    The status is 'empty' if there are no features, 'unknown' if any is unrecognised, 'flags' if all are flags, and
    'numeric' otherwise. Only 'flags' and 'numeric' rules are valid.
    """
    unknown_sql = (
        f"filter(features, name -> name IS NULL OR name NOT IN {KNOWN_FEATURES})"
    )
    return rules.selectExpr(
        "rule_name",
        "features",
        f"{mask_sql('features')} AS mask",
        f"{mask_sql('features', NUMERIC_FEATURES)} AS numeric_mask",
        f"coalesce(array_size({unknown_sql}), 0) AS n_unknown",
        """CASE
            WHEN features IS NULL OR size(features) = 0 THEN 'empty'
            WHEN n_unknown > 0 THEN 'unknown'
            WHEN numeric_mask = 0 THEN 'flags'
            ELSE 'numeric'
        END AS status""",
    ).withColumn(
        "combo", when(col("status").isin("flags", "numeric"), format_combo("features"))
    )


def build_catalogue(entries: DataFrame) -> DataFrame:
    """Merge catalogue entries into rules and validate them."""
    return validate_rules(merge_rule_entries(entries))


def get_valid_rule_masks(entries: DataFrame) -> DataFrame:
    """Return the name, combo and masks of every valid rule, checkpointed to avoid recomputation."""
    valid_rules = build_catalogue(entries).filter("combo IS NOT NULL")
    return checkpoint(valid_rules.select("rule_name", "combo", "mask", "numeric_mask"))


def build_rule_pairs(rules: DataFrame) -> DataFrame:
    """Return each pair of rules once, with its two names in sorted order and the union of their feature masks."""
    numbered = with_global_row_number(rules, ["rule_name"], "place")
    left = numbered.filter("place < place_total").selectExpr(
        "struct(*) AS a", "explode(sequence(place + 1, place_total)) AS place"
    )
    return left.join(
        numbered.selectExpr("place", "struct(*) AS b"), "place"
    ).selectExpr(
        "a.rule_name AS rule_a",
        "b.rule_name AS rule_b",
        "a.mask | b.mask AS mask",
        "a.numeric_mask | b.numeric_mask AS numeric_mask",
    )


def get_distinct_combos(rules: DataFrame, status: str = "flags") -> DataFrame:
    """Return the distinct combos of the validated rules with the given status."""
    matching_rules = rules.filter(col("status") == status)
    return matching_rules.select(
        "combo", "features", "mask", "numeric_mask"
    ).dropDuplicates(["combo"])


def get_untrained_rules(
    rules: DataFrame, trained: DataFrame, status: str = "flags"
) -> DataFrame:
    """Return validated rules whose combo was not ``trained`` by the job for ``status``, with a ``skip_reason``."""
    reason_sql = f"""CASE status
        WHEN '{status}' THEN 'fires on too few rows'
        WHEN 'numeric' THEN 'has numeric features'
        WHEN 'unknown' THEN 'has unknown features'
        ELSE 'has no features'
    END"""
    return rules.join(trained, "combo", "left_anti").selectExpr(
        "rule_name", "features", f"{reason_sql} AS skip_reason"
    )


def generate_flag_sets(
    spark: SparkSession,
    min_flags: int = MIN_RULE_FLAGS,
    max_flags: int = MAX_SEARCHED_FLAGS,
) -> DataFrame:
    """Generate every set of ``min_flags`` to ``max_flags`` flags, with each set's features in flag order.

    There are at most 35,443 sets of up to five flags, so the result is small enough to broadcast.
    """
    if max_flags > MAX_RULE_FLAGS:
        raise ValueError(
            f"Rules are searched up to {MAX_RULE_FLAGS} flags, not {max_flags}."
        )
    masks = (
        spark.range(1 << len(FLAGS))
        .toDF("mask")
        .filter(bit_count("mask").between(min_flags, max_flags))
    )
    return with_set_names(masks)


def with_set_names(masks: DataFrame) -> DataFrame:
    """Add the flag count, flag names (in flag order) and combo for each ``mask``."""
    decoded = masks.selectExpr(
        "*", "bit_count(mask) AS n_flags", f"{flags_sql('mask')} AS features"
    )
    return decoded.withColumn("combo", format_combo("features"))
