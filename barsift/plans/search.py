"""Jobs that search flag combinations for candidate rules to train."""

from pyspark.sql import DataFrame, SparkSession

from barsift.operators import search
from barsift.operators.features import build_training_rows
from barsift.operators.rules import build_catalogue, generate_flag_sets
from barsift.sources.tables import read_table
from barsift.storage.workspace import Workspace
from barsift.vocabulary import MIN_SUPPORT


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_training_rows(read_table(spark, data_dir, "bars"))


def enumerate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all 9,086 sets of two to four flags with their support: the number of training rows on which each fires."""
    support = search.compute_support(
        _load_training_rows(spark, data_dir), generate_flag_sets(spark)
    )
    return support.selectExpr(
        "combo",
        "features",
        "n_flags",
        "support",
        f"support >= {MIN_SUPPORT} AS trainable",
    )


def irredundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of up to five flags that meet the minimum support and contain no redundant flag."""
    return search.find_non_redundant_rules(_load_training_rows(spark, data_dir))


def rule_edge_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the signal outcomes of every set of two to four flags with the all-bar average, at each horizon."""
    return search.compute_rule_edges(_load_training_rows(spark, data_dir))


def best_rules_per_symbol(
    spark: SparkSession, data_dir: str, n_rules: int = 3
) -> DataFrame:
    """Find the rules with the most reliable up signals for each symbol, using only its own training rows."""
    return search.find_top_rules_per_symbol(
        _load_training_rows(spark, data_dir), n_rules
    )


def greedy_rule_cover(
    spark: SparkSession, data_dir: str, n_rules: int = 10
) -> DataFrame:
    """Select rules by greedy set cover: each adds the most correct up signals on bars not yet covered."""
    return search.find_greedy_cover(_load_training_rows(spark, data_dir), n_rules)


def hill_climb_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hill-climb each flag rule per target, applying the best flag addition, removal or swap until none improves it."""
    rules = build_catalogue(Workspace(spark, data_dir, out_dir).rule_entries()).filter(
        "status = 'flags'"
    )
    return search.hill_climb(_load_training_rows(spark, data_dir), rules)
