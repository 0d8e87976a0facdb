"""Storage layout for job inputs, logs, models, journals and reports.

::

    <out_dir>/tables/<name>/     run logs, generated rules, model stores and delivered bars
    <out_dir>/models/            custom model artifacts
    <out_dir>/journals/          predictions and daily summaries, by run time
    <out_dir>/reports/<name>/    CSV exports
    <out_dir>/runs/<run>/        completed steps of each run, used to resume it
    <out_dir>/streams/<name>/    checkpoints and state of the streaming jobs
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id

from barsift.functions.numbers import nullify_non_finite
from barsift.runtime import Scratch, new_output_folder
from barsift.sources import files
from barsift.sources.tables import (
    FLAG_MODEL_FIELDS,
    SCHEMAS,
    create_empty_table,
    build_log_schema,
    read_raw_table,
    read_table,
    table_path,
)
from barsift.storage.stored_table import KeyedTable, StoredTable
from barsift.vocabulary import BAR_KEY, BAR_VALUES

T = TypeVar("T")

RUN_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S"
GENERATED_ORIGINS = ("autogen", "evolved")

# Schemas of the output-only logs. All other logs extend the input table of the same name.
OUTPUT_LOG_SCHEMAS = {
    "tuning_results": build_log_schema(
        "score_before double, score_after double, shap_before double, shap_after double, best_params string"
    ),
    "feedback_scores": build_log_schema(
        "total_signals bigint, success_rate double, avg_return double"
    ),
    "walk_forward_results": build_log_schema("mean_accuracy double"),
}

# Stores where saving a model is an upsert, as name -> (key columns, schema).
MODEL_STORES = {
    "symbol_models": (
        ("symbol", "combo", "target"),
        f"symbol string, combo string, {FLAG_MODEL_FIELDS}, write_no int",
    ),
    "continuous_models": (("family", "task", "combo", "target"), None),
}

_STARTED, _FINISHED = "_STARTED", "_FINISHED"


class Workspace:
    """Access to the read-only input tables in ``data_dir``, and to their working copies and all outputs in ``out_dir``.

    Jobs that share an ``out_dir`` see each other's writes. It defaults to a new folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_output_folder(spark)

    def path(self, *parts: str) -> str:
        return "/".join([self.out_dir, *parts])

    def bars(self) -> DataFrame:
        """Read the prepared bars, falling back to the input table, plus any deliveries, which have higher ids."""
        prepared_table = self.table("prepared_bars")
        deliveries_table = self.table("merged_deliveries")
        if prepared_table.is_written():
            base_df = prepared_table.read().select("bar_id", *BAR_KEY, *BAR_VALUES)
        else:
            base_df = read_table(self.spark, self.data_dir, "bars")
        return (
            base_df.unionByName(deliveries_table.read())
            if deliveries_table.is_written()
            else base_df
        )

    def given(self, name: str) -> DataFrame:
        """Read a raw input table. A missing table reads as empty, since a first run has no logs, models or journals."""
        if files.exists(
            self.spark, table_path(self.data_dir, name)
        ) or not files.exists(self.spark, self.data_dir):
            return read_raw_table(self.spark, self.data_dir, name)
        return create_empty_table(self.spark, SCHEMAS[name])

    def table(self, name: str) -> StoredTable:
        """Return a workspace table. If ``name`` is an input table, return a working copy seeded from it."""
        folder = self.path("tables", name)
        if name in SCHEMAS:
            return StoredTable(
                self.spark, folder, SCHEMAS[name], seed=lambda: self.given(name)
            )
        if name in MODEL_STORES:
            return KeyedTable(self.spark, folder, *MODEL_STORES[name])
        return StoredTable(self.spark, folder, OUTPUT_LOG_SCHEMAS.get(name))

    def read(self, name: str, **min_values: float) -> DataFrame:
        """Read a table's current snapshot, replacing NaN and infinities with null.

        The per-column ``min_values`` filters are applied first, since predicate pushdown only works on raw columns.
        """
        df = self.table(name).read()
        for column, min_value in min_values.items():
            df = df.filter(col(column) >= min_value)
        return nullify_non_finite(df)

    def savings(self) -> DataFrame:
        """Return the flag model versions that may still be active: the latest store snapshot and all later saves."""
        saved_models_df = self.read("saved_models")
        if not self.table("model_store").is_written():
            return saved_models_df
        snapshot_df = self.read("model_store").select(*saved_models_df.columns)
        max_id = snapshot_df.agg(F.max("model_id")).first()[0]
        return (
            saved_models_df
            if max_id is None
            else snapshot_df.unionByName(
                saved_models_df.filter(col("model_id") > max_id)
            )
        )

    def generated_rules(self, origin: str) -> StoredTable:
        """Return the table of catalogue entries for a job-maintained ``origin``."""
        return StoredTable(
            self.spark,
            self.path("tables", f"{origin}_rules"),
            SCHEMAS["rule_catalog"],
            seed=lambda: self.given("rule_catalog").filter(col("origin") == origin),
        )

    def rule_entries(self) -> DataFrame:
        """Return the input rule catalogue, with generated and evolved entries replaced by their latest snapshots."""
        entries_df = self.given("rule_catalog")
        for origin in GENERATED_ORIGINS:
            rules_table = self.generated_rules(origin)
            if rules_table.is_written():
                entries_df = entries_df.filter(col("origin") != origin).unionByName(
                    rules_table.read()
                )
        return entries_df

    def report(self, name: str, df: DataFrame, unless_empty: bool = False) -> None:
        """Overwrite the named CSV report."""
        if not (unless_empty and df.isEmpty()):
            files.export_csv(df, self.path("reports", name))

    @contextmanager
    def run(self, job: str, within: "Run | None" = None) -> Iterator["Run"]:
        """Start a run of ``job``, or resume its latest run if that did not finish.

        A run nested ``within`` another shares its parent's scratch tables.
        """
        scratch = within.scratch if within else Scratch(self.spark)
        run_keys = [
            name.split(".", 1)
            for name in files.list_names(self.spark, self.path("runs"))
        ]
        runs = [
            Run(self, name, datetime.strptime(timestamp, RUN_TIME_FORMAT), scratch)
            for timestamp, name in run_keys
        ]
        run = next((run for run in reversed(runs) if run.job == job), None)
        if run is None or files.exists(self.spark, run.path(_FINISHED)):
            now = datetime.now().replace(microsecond=0)
            run = Run(
                self,
                job,
                max(now, runs[-1].at + timedelta(seconds=1)) if runs else now,
                scratch,
            )
            files.write_text_file(self.spark, run.path(_STARTED))
        with nullcontext() if within else scratch:
            yield run
        files.write_text_file(self.spark, run.path(_FINISHED))


@dataclass(frozen=True)
class Run:
    """A single execution of a job. Its steps and log writes are idempotent across restarts.

    Its ``scratch`` tables are deleted when it ends, so a job's result must not depend on them.
    """

    workspace: Workspace
    job: str
    at: datetime
    scratch: Scratch

    @property
    def spark(self) -> SparkSession:
        return self.workspace.spark

    @property
    def stamp(self) -> str:
        """The run timestamp as formatted in folder names, unique within the workspace."""
        return self.at.strftime(RUN_TIME_FORMAT)

    @property
    def time(self) -> Column:
        return expr(f"TIMESTAMP_NTZ '{self.at}'")

    def path(self, name: str) -> str:
        return self.workspace.path("runs", f"{self.stamp}.{self.job}", name)

    def tag(self, step: str) -> str:
        return f"{self.stamp}.{step}"

    def step(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Compute and store a step's result, or reuse it if an earlier attempt of this run completed the step."""
        result_table = StoredTable(self.spark, self.path(name))
        return (
            result_table.read()
            if result_table.is_written()
            else result_table.replace(compute(), "result")
        )

    def once(self, name: str, action: Callable[[], T]) -> T:
        """Run ``action``, or reuse an earlier attempt's result. The result must be small and JSON-serialisable."""
        result_path = self.path(f"{name}.json")
        if cached_json := files.read_text_file(self.spark, result_path):
            return json.loads(cached_json)
        result = action()
        files.write_text_file(self.spark, result_path, json.dumps(result))
        return result

    def log(self, name: str, step: str, entries_df: DataFrame) -> None:
        """Append a step's entries to a log or the model store, adding new ids and the run timestamp."""
        log_table = self.workspace.table(name)
        existing_df = log_table.read()
        id_column, *value_columns, time_column = existing_df.columns
        new_ids = generate_new_ids(existing_df, id_column).alias(id_column)
        log_table.append(
            entries_df.select(new_ids, *value_columns, self.time.alias(time_column)),
            self.tag(step),
        )


def read_received_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read bars for a read-only job, which needs a workspace only to include its deliveries."""
    return (
        Workspace(spark, data_dir, out_dir).bars()
        if out_dir
        else read_table(spark, data_dir, "bars")
    )


def generate_new_ids(df: DataFrame, id_column: str) -> Column:
    """Generate unique ids above the maximum in ``df``. Gaps are allowed so that tasks need no coordination."""
    max_id = df.agg(coalesce(F.max(id_column), lit(0))).scalar()
    return max_id + 1 + monotonically_increasing_id()
