"""The rule registry, which maps every combo referenced in the logs or the catalogue to its feature list."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsift.functions.patterns import parse_combo_names
from barsift.operators.results import normalise_legacy_keys
from barsift.operators.rules import KNOWN_FEATURES, build_catalogue
from barsift.storage.stored_table import StoredTable
from barsift.storage.workspace import Run, Workspace
from barsift.vocabulary import FLAGS

REGISTRY_SCHEMA = "combo string, features array<string>, status string"
_OTHER_LOGS = ("shap_features", "combo_history", "tuning_runs")
_STATUS = f"""CASE
    WHEN features IS NULL THEN 'unknown'
    WHEN forall(features, name -> name IN {FLAGS}) THEN 'flags'
    ELSE 'numeric'
END AS status"""


def with_registered_features(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``features`` and ``status`` to a table with few rows per combo. Unregistered combos get status 'unknown'."""
    return df.join(registry, "combo", "left").fillna("unknown", ["status"])
