"""End-to-end research pipeline that turns bars and rules into models, logs, new rules and reports."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, lit

from barsift.models.fitting import DEFAULT_SIZES, Sizes
from barsift.operators import results
from barsift.operators.breeding import Admission
from barsift.operators.importances import MIN_POOL_IMPORTANCE
from barsift.operators.results import (
    MIN_PARENT_ACCURACY,
    ImprovementMargins,
    TuningThresholds,
    StrengthThresholds,
)
from barsift.plans import (
    breeding,
    continuous_models,
    journals,
    logs,
    numeric_rules,
    training,
    validation,
)
from barsift.sources.tables import create_local_table
from barsift.storage.stored_table import StoredTable
from barsift.storage.workspace import Run, Workspace
from barsift.vocabulary import SUCCESS_RETURN_THRESHOLD, WEAK_QUALITY_THRESHOLD

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the pipeline phases. Each has the same meaning and default as in the phase's standalone job."""

    weak_quality: float = WEAK_QUALITY_THRESHOLD
    promise: TuningThresholds = TuningThresholds()
    margins: ImprovementMargins = ImprovementMargins()
    success_return: float = SUCCESS_RETURN_THRESHOLD
    admission: Admission = Admission()
    strength: StrengthThresholds = StrengthThresholds()
    parent_accuracy: float = MIN_PARENT_ACCURACY
    pool_importance: float = MIN_POOL_IMPORTANCE

    def of_phase(self, phase: str) -> dict[str, object]:
        return {
            "baseline_training": {
                "sweep": replace(training.BASELINE, weak_quality=self.weak_quality)
            },
            "autotune_rules": {"promise": self.promise, "margins": self.margins},
            "feedback_scores": {"success_return": self.success_return},
            "autogen_rules": {"admission": self.admission},
            "promote_prune": {"strength": self.strength},
            "evolve_rules": {
                "min_accuracy": self.parent_accuracy,
                "min_importance": self.pool_importance,
            },
        }.get(phase, {})


def _run_suggestion_phase(run: Run) -> DataFrame:
    suggestions = results.get_top_results(run.workspace.read("meta"))
    run.workspace.report("suggestions", suggestions)
    return suggestions


def _run_leaderboard_phase(run: Run) -> DataFrame:
    return logs.leaderboard(run.spark, run.workspace.data_dir, run.workspace.out_dir)


def _run_summary_phase(run: Run) -> DataFrame:
    return logs.summarise_research(run, training.stored_training_rows(run))


def _run_trends_phase(run: Run) -> DataFrame:
    return run.workspace.table("metric_trends").replace(
        results.build_trend_points(run.workspace.read("meta")), run.stamp
    )


# Phases run in order, and each can read the output of the earlier ones.
PHASES: dict[str, Callable[..., DataFrame]] = {
    "training_table": training.stored_training_rows,
    "baseline_training": training.train_rules,
    "autotune_rules": training.tune_promising_keys,
    "feedback_scores": journals.score_journals,
    "autogen_rules": breeding.generate_rules,
    "promote_prune": logs.update_history,
    "suggest_rules": _run_suggestion_phase,
    "walk_forward_scores": validation.validate_best_keys,
    "evolve_rules": breeding.breed_rules,
    "leaderboard": _run_leaderboard_phase,
    "run_summary": _run_summary_phase,
    "metric_trends": _run_trends_phase,
    "clean_run_logs": logs.clean_logs,
}


def discovery_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Train, tune, score, generate, promote, validate, evolve and report; return each phase's status and row count.

    A failed phase is recorded and the run continues with the next. Rerunning after an interruption resumes the
    unfinished phases without duplicating log entries. The next run with the same ``out_dir`` trains the new rules.
    """
    with Workspace(spark, data_dir, out_dir).run("discovery_run") as run:
        return discover(run, thresholds)


def discover(
    run: Run, thresholds: Thresholds = Thresholds(), evolve_numeric: bool = False
) -> DataFrame:
    """Run all phases in order, then export and return their status report."""
    outcomes = []
    for phase_no, phase in enumerate(PHASES, start=1):
        extra_options = (
            {"numeric": True} if evolve_numeric and phase == "evolve_rules" else {}
        )
        row_count = _run_phase(run, phase, thresholds.of_phase(phase) | extra_options)
        status = "failed" if row_count is None else "ok"
        outcomes.append(
            {
                "phase_no": phase_no,
                "phase": phase,
                "status": status,
                "row_count": row_count,
            }
        )
    status_df = create_local_table(
        run.spark,
        outcomes,
        "phase_no int, phase string, status string, row_count bigint",
    )
    run.workspace.report(f"phases_{run.stamp}", status_df.coalesce(1))
    return status_df


def _run_phase(run: Run, phase: str, options: dict[str, object]) -> int | None:
    """Run a phase unless it has already completed. Return its row count, or None if it fails."""
    try:
        return run.once(phase, lambda: PHASES[phase](run, **options).count())
    except Exception:
        logger.exception("The phase %s failed; going on with the next.", phase)
        return None


def self_improving_cycles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_cycles: int = 2,
    sizes: Sizes = DEFAULT_SIZES,
    thresholds: Thresholds = Thresholds(),
    refine_numeric: bool = False,
) -> DataFrame:
    """Repeat the discovery run, with each cycle training the rules generated and evolved by the previous one.

    Each cycle first trains the rules that use numeric features, so that its phases rank and score those as well. With
    ``refine_numeric`` it also tunes and validates them, and evolves new rules from the best of either kind.

    Returns one row per cycle with the number of rules, new rules and models trained, model accuracy, and the number
    of failed phases. The bars do not change between cycles, so the training rows are computed only once.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    with workspace.run("self_improving_cycles") as parent_run:

        def train_numeric_rules() -> str:
            with workspace.run("numeric_cycle", within=parent_run) as run:
                continuous_models.research_numeric_rules(
                    run, sizes, thresholds.weak_quality
                )
                if refine_numeric:
                    numeric_rules.tune_numeric_keys(
                        run, thresholds.promise, thresholds.margins
                    )
                    numeric_rules.validate_numeric_keys(run, sizes=sizes)
                return run.path("rule_models")

        def run_cycle(cycle_no: int) -> dict:
            numeric_path = parent_run.once(
                f"numeric_rules_{cycle_no}", train_numeric_rules
            )
            with workspace.run("discovery_cycle", within=parent_run) as run:
                n_failed = (
                    discover(run, thresholds, refine_numeric)
                    .filter("status = 'failed'")
                    .count()
                )
                return {
                    "cycle_no": cycle_no,
                    "models": [numeric_path, run.path("rule_models")],
                    "n_failed": n_failed,
                }

        cycles = [
            parent_run.once(f"cycle_{i}", partial(run_cycle, i))
            for i in range(1, n_cycles + 1)
        ]
        return _summarise_cycle_progress(spark, cycles)


def _summarise_cycle_progress(spark: SparkSession, cycles: list[dict]) -> DataFrame:
    model_dfs = (
        StoredTable(spark, path, "combo string, accuracy double, pruned boolean")
        .read()
        .withColumn("cycle_no", lit(cycle["cycle_no"]))
        for cycle in cycles
        for path in cycle["models"]
    )
    metrics = (
        reduce(DataFrame.unionByName, model_dfs)
        .selectExpr("*", "cycle_no = min(cycle_no) OVER (PARTITION BY combo) AS is_new")
        .groupBy("cycle_no")
        .agg(
            expr("count(DISTINCT combo) AS n_rules"),
            expr("count(DISTINCT combo) FILTER (WHERE is_new) AS n_new_rules"),
            expr("count(*) AS n_models"),
            expr("count_if(NOT pruned) AS n_unpruned"),
            avg("accuracy").alias("mean_accuracy"),
            F.max("accuracy").alias("best_accuracy"),
        )
    )
    outcomes = create_local_table(
        spark, cycles, "cycle_no int, n_failed int"
    ).withColumnRenamed("n_failed", "failed_phases")
    return outcomes.join(metrics, "cycle_no", "left").fillna(
        0, ["n_rules", "n_new_rules", "n_models", "n_unpruned"]
    )
