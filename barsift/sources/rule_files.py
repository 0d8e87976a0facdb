"""Reader for user-maintained YAML rule files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from barsift.sources import files
from barsift.sources.tables import SCHEMAS, create_local_table

try:
    import yaml
except ImportError:
    yaml = None


def read_rule_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read catalogue entries from one small YAML file per origin, each mapping rule names to feature lists."""
    if yaml is None:
        raise ImportError("Reading rule files needs PyYAML.")
    entries = []
    for origin, path in paths.items():
        if not files.exists(spark, path):
            raise FileNotFoundError(path)
        for name, features in (
            yaml.safe_load(files.read_text_file(spark, path)) or {}
        ).items():
            if not isinstance(features, list | None):
                raise ValueError(
                    f"The rule {name} in {path} is not a list of features."
                )
            entry = {"origin": origin, "rule_name": str(name), "features": features}
            entries.append({"entry_id": len(entries) + 1, **entry})
    return create_local_table(spark, entries, SCHEMAS["rule_catalog"])
