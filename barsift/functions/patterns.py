"""Bitmask encoding of flags.

A bar's *pattern* has one bit set per true flag, and a rule's *mask* has one bit set per flag it uses. The bar's *cell*
for a rule is ``pattern & mask``, and the rule fires when the cell equals the mask.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, expr, lit, regexp_extract_all, when

from barsift.vocabulary import FLAGS

FLAG_BITS = {flag: 1 << i for i, flag in enumerate(FLAGS)}

# Flags are grouped into eleven families of two. The flags of an opposed family are mutually exclusive, so there are
# at most 3**9 * 4**2 = 314,928 distinct patterns regardless of the number of bars.
OPPOSED_FAMILIES = (
    ("below_ema8", "above_ema8"),
    ("below_ema21", "above_ema21"),
    ("below_ema200", "above_ema200"),
    ("below_vwap", "above_vwap"),
    ("below_orbLow", "above_orbLow"),
    ("below_orbHigh", "above_orbHigh"),
    ("below_orb", "above_orb"),
    ("rsi_low", "rsi_high"),
    ("macd_cross_down", "macd_cross_up"),
)
FAMILIES = (
    *OPPOSED_FAMILIES,
    ("below_prevLow", "above_prevHigh"),
    ("vol_spike", "narrow_range"),
)


def flags_to_mask(flags: Iterable[str]) -> int:
    """Return the bitmask for the given flag names."""
    return sum(FLAG_BITS[flag] for flag in set(flags))


def _array_literal_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, names))})"


def mask_sql(features_expr: str, names: Sequence[str] = FLAGS) -> str:
    """Return SQL that encodes the array ``features_expr`` as a bitmask over ``names``, ignoring other elements."""
    bit_lookup = (
        f"map({', '.join(f'{name!r}, {1 << i}L' for i, name in enumerate(names))})"
    )
    return f"aggregate({features_expr}, 0L, (found, name) -> found | coalesce(try_element_at({bit_lookup}, name), 0L))"


def bit_position_sql(flag_expr: str) -> str:
    """Return SQL for the bit position of a flag name."""
    return f"int(array_position({_array_literal_sql(FLAGS)}, {flag_expr})) - 1"


def flags_sql(mask_expr: str) -> str:
    """Return SQL that decodes a bitmask into flag names, in ``FLAGS`` order."""
    return f"filter({_array_literal_sql(FLAGS)}, (name, place) -> getbit({mask_expr}, place) = 1)"


def features_to_mask(features_col: str) -> Column:
    """Return the bitmask of the flags in the array column ``features_col``."""
    return expr(mask_sql(features_col))


def expand_mask_to_families(mask_col: str) -> Column:
    """Expand a mask to cover whole flag families. Only 2,048 such masks exist, and similar rules share one."""
    return expr(
        " + ".join(
            f"if({mask_col} & {flags_to_mask(family)} != 0, {flags_to_mask(family)}L, 0L)"
            for family in FAMILIES
        )
    )


def cell_label(cell_col: str, features_col: str) -> Column:
    """Format a cell as a bit string, with '1' or '0' for each element of ``features_col`` in array order."""
    return expr(
        f"array_join(transform({features_col}, name -> string(getbit({cell_col}, {bit_position_sql('name')}))), '')"
    )


def format_combo(features: Column | str) -> Column:
    """Join a rule's features with underscores to form the name used in the logs."""
    return array_join(features, "_")


def parse_combo_flags(combo_col: str) -> Column:
    """Parse a combo into flags, preserving order and duplicates. Return null unless it contains only flag names."""
    return parse_combo_names(combo_col, FLAGS)


def parse_combo_names(combo_col: str, names: Sequence[str]) -> Column:
    """Parse a combo into an array of ``names``, or return null if it cannot be parsed.

    One feature name may be a prefix of another, but the remainder never starts a name, so the longest match is correct.
    """
    name_regex = "|".join(sorted(names, key=len, reverse=True))
    matches = regexp_extract_all(combo_col, lit(name_regex), 0)
    return when(
        (col(combo_col) != "") & (format_combo(matches) == col(combo_col)), matches
    )
