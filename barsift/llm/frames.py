"""Spark helpers shared by the operators for reading text columns and adding result columns."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    replace,
    split,
    struct,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def to_text(column: Column | str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def to_words(text: Column, separators: str = "") -> Column:
    """Return the ``WORD_PATTERN`` matches, also split on ``separators``. Replace-and-split is faster than matching."""
    for separator in f"\t\n\v\f\r{separators}":
        text = replace(text, lit(separator), lit(" "))
    return array_remove(split(text, " "), "")


def build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any existing columns of the same name.

    The struct goes through a generator (``explode``) because Spark would otherwise recompute it for a later filter.
    """
    temp_col = f"result_{uuid.uuid4().hex}"
    rows = rows.select("*", explode(array(result)).alias(temp_col))
    return (
        rows.drop(*rows.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def nest(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Pack all columns into the struct ``row`` so that ``temp_cols`` can be added without name collisions."""
    return rows.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unnest(nested: DataFrame, result: Column) -> DataFrame:
    """Undo ``nest`` and add the fields of ``result`` using ``with_struct_fields``."""
    temp_col = f"nested_{uuid.uuid4().hex}"
    return with_struct_fields(
        nested.select("row", result.alias(temp_col)).select("row.*", temp_col),
        col(temp_col),
    ).drop(temp_col)
