"""Helpers for missing values, labels and deterministic pseudo-random numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, negative, shiftrightunsigned, xxhash64

from barsift.vocabulary import SEED

HASH_RANGE = 2**62


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that nulls the double ``expr`` if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"if(abs({expr}) < double('inf'), {expr}, NULL)"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.selectExpr(
        *(
            f"{finite_or_null_sql(name)} AS {name}" if dtype == "double" else name
            for name, dtype in df.dtypes
        )
    )


def direction_label(target_col: str) -> Column:
    """Convert a return to a binary label: 1 if positive, otherwise 0, or null if the return is null."""
    return F.expr(f"int({target_col} > 0)")


def uniform_hash(salt: str, *key_cols: Column | str) -> Column:
    """Hash the salt and key columns to a uniformly distributed integer in ``[0, HASH_RANGE)``.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(f"{SEED}:{salt}"), *key_cols), 2)


def logistic(log_odds: Column | str) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(negative(log_odds)))
