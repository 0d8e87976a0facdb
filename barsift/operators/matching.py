"""Match rules against bars or patterns using feature bitmasks."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    coalesce,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
)

from barsift.functions.patterns import expand_mask_to_families
from barsift.operators.features import NUMERIC_FEATURES, Feature, build_nonzero_mask
from barsift.operators.skew import map_broadcast_slices, join_lookup
from barsift.runtime import stage_as_parquet
from barsift.vocabulary import FLAGS

# Catalogues that fit in a signed bigint, at one bit per rule, are evaluated inline without a join.
MAX_INLINED_RULES = 63
_LOOKUP_BITS = 6
_LOOKUP_SIZE = 2**_LOOKUP_BITS


def build_nonzero_mask_for_rules(rules: DataFrame) -> Feature:
    """Build the ``nonzero`` mask needed alongside ``pattern``, limited to numeric features the valid rules use."""
    used_mask = rules.agg(bit_or("numeric_mask")).first()[0] or 0
    return build_nonzero_mask(
        [name for bit, name in enumerate(NUMERIC_FEATURES) if used_mask >> bit & 1]
    )


def rule_fires() -> Column:
    """Return a predicate that is true when a bar's ``pattern`` and ``nonzero`` contain all bits of a rule's masks."""
    return expr("pattern & mask = mask AND nonzero & numeric_mask = numeric_mask")


def explode_rule_covers(rules: DataFrame) -> Column:
    """Explode to one row per distinct cover (a rule mask expanded to its flag families), at most 2,048 in total."""
    return explode(
        rules.agg(collect_set(expand_mask_to_families("mask"))).scalar()
    ).alias("cover")


def cross_join_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Cross join rows with rules, for outputs that need a row per rule whether or not it fires."""

    def cross_join_slice(rule_slice: DataFrame) -> DataFrame:
        return df.select(
            "*", inline(rule_slice.agg(collect_list(struct("*"))).scalar())
        )

    return map_broadcast_slices(rules, cross_join_slice)


def join_firing_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules that fire on it. Requires ``nonzero`` if the rules have a ``numeric_mask``.

    The join key is a rule's first flag, so each row probes only its set flags and the rules with no flags. Intended
    for per-pattern totals; use ``with_fired_rule_names`` for bars. Shuffling on the 23 first flags would limit
    parallelism to 23 tasks, so the rules are broadcast instead, in as many slices as needed.
    """
    set_flags_sql = ", ".join(
        f"nullif(pattern & {1 << bit}L, 0L)" for bit in range(len(FLAGS))
    )
    probes = df.selectExpr("*", f"explode(array(0L, {set_flags_sql})) AS first_flag")
    indexed_rules = rules.selectExpr("*", "mask & -mask AS first_flag")
    candidates = map_broadcast_slices(
        indexed_rules,
        lambda rule_slice: probes.join(broadcast(rule_slice), "first_flag"),
    )
    is_match = (
        rule_fires()
        if "numeric_mask" in rules.columns
        else expr("pattern & mask = mask")
    )
    return candidates.filter(is_match).drop("first_flag")


def with_fired_rule_names(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``fired``: the sorted names of the rules that fire on each row."""
    return _with_rule_names(df, rules, only_starts=False).withColumnRenamed(
        "names", "fired"
    )


def find_rule_activations(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return stored rows where flag rules fire that did not on ``previous_pattern``, listing them in ``started``."""
    activations = _with_rule_names(
        df.withColumn("nonzero", lit(0)), rules, only_starts=True
    )
    return activations.drop("nonzero").withColumnRenamed("names", "started")


def _with_rule_names(df: DataFrame, rules: DataFrame, only_starts: bool) -> DataFrame:
    """Add the matching rules as ``names``.

    A small catalogue is inlined as one expression. A large one is matched once per distinct join key and joined back.
    """
    rules = rules.select("rule_name", "mask", "numeric_mask")
    local_rules = sorted(rules.limit(MAX_INLINED_RULES + 1).collect())
    if len(local_rules) <= MAX_INLINED_RULES:
        masks = [rule.mask for rule in local_rules]
        unmatched = _unmatched_rule_bits(masks, "pattern").bitwiseOR(
            _unmatched_rule_bits([rule.numeric_mask for rule in local_rules], "nonzero")
        )
        hits = bitwise_not(unmatched).bitwiseAND(
            _unmatched_rule_bits(masks, "previous_pattern") if only_starts else -1
        )
        hits_df = df.withColumn("hits", hits).filter(
            "hits != 0" if only_starts else "true"
        )
        return hits_df.select(
            *df.columns,
            _decode_rule_names([rule.rule_name for rule in local_rules]).alias("names"),
        )
    df = df if only_starts else stage_as_parquet(df)
    join_keys = ["pattern", "nonzero", *(["previous_pattern"] if only_starts else [])]
    names_lookup = (
        join_firing_rules(df.select(*join_keys).distinct(), rules)
        .filter("previous_pattern & mask != mask" if only_starts else "true")
        .groupBy(*join_keys)
        .agg(sort_array(collect_list("rule_name")).alias("names"))
    )
    max_row_bytes = rules.agg(F.sum(octet_length("rule_name") + 16)).first()[0]
    joined = join_lookup(df, names_lookup, join_keys, row_bytes=max_row_bytes)
    if only_starts:
        return joined.filter("names IS NOT NULL")
    return joined.withColumn("names", coalesce("names", array()))


def _unmatched_rule_bits(masks: Sequence[int], column: str) -> Column:
    """Return a bitmap with one bit per mask, set if the mask requires a feature missing from ``column``."""
    unmatched = lit(0).cast("bigint")
    for offset in range(0, max(masks, default=0).bit_length(), _LOOKUP_BITS):
        chunks = [(mask >> offset) % _LOOKUP_SIZE for mask in masks]
        if any(chunks):
            table = [
                sum(1 << i for i, chunk in enumerate(chunks) if chunk & ~bits)
                for bits in range(_LOOKUP_SIZE)
            ]
            unmatched = unmatched.bitwiseOR(
                _lookup_by_bits(column, offset, table, "bigint")
            )
    return unmatched


def _decode_rule_names(names: Sequence[str]) -> Column:
    """Decode the ``hits`` bitmap column into an array of rule names."""
    parts = [array().cast("array<string>")]
    for offset in range(0, len(names), _LOOKUP_BITS):
        chunk = names[offset : offset + _LOOKUP_BITS]
        table = [
            [name for bit, name in enumerate(chunk) if hits >> bit & 1]
            for hits in range(_LOOKUP_SIZE)
        ]
        parts.append(_lookup_by_bits("hits", offset, table, "array<string>"))
    return concat(*parts)


def _lookup_by_bits(
    column: str, offset: int, table: Sequence, element_type: str
) -> Column:
    """Index ``table`` by the bits of ``column`` at ``offset``. Generates far less code than a branch per bit."""
    entries = from_json(lit(json.dumps(table)), f"array<{element_type}>")
    return get(
        entries, expr(f"int(shiftright({column}, {offset}) & {_LOOKUP_SIZE - 1})")
    )
