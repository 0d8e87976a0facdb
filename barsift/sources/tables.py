"""Schemas and readers for the input tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsift.functions.numbers import nullify_non_finite
from barsift.vocabulary import BAR_VALUES

BAR_VALUE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in BAR_VALUES.items())
FLAG_MODEL_FIELDS = (
    "family string, task string, features array<string>, target string, intercept double, "
    "terms array<struct<all_of: array<string>, none_of: array<string>, weight: double>>"
)


def build_log_schema(fields: str) -> str:
    """Build the DDL schema of a run log: the id and key columns, then ``fields``, then the logging timestamp."""
    return f"id bigint, combo string, target string, {fields}, logged_at timestamp_ntz"


SCHEMAS = {
    "bars": f"bar_id bigint, symbol string, bar_time timestamp_ntz, {BAR_VALUE_FIELDS}",
    "bar_files": "file_id bigint, symbol string, received_at timestamp_ntz, csv_text string",
    "rule_catalog": "entry_id bigint, origin string, rule_name string, features array<string>",
    "saved_models": f"model_id bigint, {FLAG_MODEL_FIELDS}, saved_at timestamp_ntz",
    "predictions": (
        "run_at timestamp_ntz, combo string, target string, symbol string, bar_time timestamp_ntz, "
        "prediction int, confidence double"
    ),
    "journal_files": "file_path string, csv_text string",
    "meta": build_log_schema("accuracy double, shap_quality double, kept int"),
    "shap_features": build_log_schema("feature string, importance double"),
    "combo_history": build_log_schema(
        "origin string, avg_accuracy double, avg_shap double, uses bigint, pruned int, promoted int"
    ),
    "tuning_runs": build_log_schema(
        "score_after double, shap_after double, best_params string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without changing any value."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, replacing NaN and infinite values with null."""
    return nullify_non_finite(read_raw_table(spark, data_dir, name))


def create_empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows to be empty."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(lit(None).cast(struct).alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_local_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    if not rows:
        return create_empty_table(spark, struct)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )
