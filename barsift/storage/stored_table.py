"""Parquet tables with atomic, idempotent appends and overwrites."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from copy import copy
from dataclasses import dataclass
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from barsift.operators.ordering import get_latest_per_key
from barsift.sources import files
from barsift.sources.tables import create_empty_table

_ADDED, _WHOLE = "added", "whole"


@dataclass(frozen=True)
class _Commit:
    folder: str
    number: str
    kind: str
    tag: str


class StoredTable:
    """A single-writer table stored as one numbered Parquet folder per commit.

    A commit becomes visible once Spark completes it and is never modified or deleted, so an interrupted write
    leaves the previous state readable. Writes are idempotent per tag, so a job can be restarted safely.
    Until its first overwrite, the table also includes the ``seed`` rows, which are read in place rather than copied.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType | None = None,
        seed: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._schema = schema
        self._seed = seed

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the commit tagged ``before``."""
        commits = self._current(before)
        if not commits:
            return (
                self._seed()
                if self._seed
                else create_empty_table(self.spark, self._known_schema())
            )
        rows = self._load(commits)
        return (
            rows.unionByName(self._seed())
            if self._seed and commits[0].kind == _ADDED
            else rows
        )

    def is_written(self, before: str | None = None) -> bool:
        return bool(self._current(before))

    def written(self, tag: str) -> DataFrame | None:
        """Return the rows committed under ``tag``, or None if no such commit has completed."""
        commits = [
            commit
            for commit in self._started()
            if commit.tag == tag and self._is_complete(commit)
        ]
        return self._load(commits) if commits else None

    def append(self, rows: DataFrame, tag: str) -> DataFrame:
        """Append ``rows`` and return them as read back from storage."""
        return self._write(rows, _ADDED, tag)

    def replace(self, rows: DataFrame, tag: str) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from it, and return the stored rows."""
        return self._write(rows, _WHOLE, tag)

    def compact(self, tag: str) -> DataFrame:
        """Rewrite the current snapshot into a small number of evenly sized files."""
        return self.replace(self.read().hint("rebalance"), tag)

    def _write(self, rows: DataFrame, kind: str, tag: str) -> DataFrame:
        stored_df = self.written(tag)
        if stored_df is None:
            commit_number = 1 + max(
                (int(commit.number) for commit in self._started()), default=0
            )
            stored_df = self._save(
                self._stamp(rows, commit_number),
                f"{self.folder}/{commit_number:08d}-{kind}-{tag}",
            )
            self._schema = self._schema or stored_df.schema
        return stored_df

    def _stamp(self, rows: DataFrame, commit_number: int) -> DataFrame:
        return rows

    def _save(self, rows: DataFrame, folder: str) -> DataFrame:
        return files.write_parquet(rows, folder)

    def _started(self) -> list[_Commit]:
        """List all commits in order, including incomplete ones."""
        names = (
            name
            for name in files.list_names(self.spark, self.folder)
            if name[0].isdigit()
        )
        return [_Commit(f"{self.folder}/{name}", *name.split("-", 2)) for name in names]

    def _is_complete(self, commit: _Commit) -> bool:
        return files.is_complete(self.spark, commit.folder)

    def _current(self, before: str | None) -> list[_Commit]:
        """List the completed commits in a snapshot: the latest overwrite, if any, and all later appends."""
        prior_commits = takewhile(
            lambda commit: commit.tag != before or not self._is_complete(commit),
            self._started(),
        )
        active_commits = []
        for commit in reversed(list(prior_commits)):
            if self._is_complete(commit):
                active_commits.insert(0, commit)
                if commit.kind == _WHOLE:
                    break
        return active_commits

    def _known_schema(self) -> str | StructType:
        if self._schema is None:
            commits = self._current(before=None)
            if not commits:
                raise FileNotFoundError(
                    f"Nothing has been written to {self.folder} yet."
                )
            self._schema = self.spark.read.parquet(commits[-1].folder).schema
        return self._schema

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        return self.spark.read.schema(self._known_schema()).parquet(
            *(commit.folder for commit in commits)
        )


class KeyedTable(StoredTable):
    """A stored table where appends are upserts: reads return the most recently committed row for each key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.keys = keys

    def read(
        self,
        before: str | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the latest row per key. ``only`` is an optional key filter applied before deduplication."""
        versions_df = self.versions(before)
        if only:
            versions_df = only(versions_df)
        if len(self._current(before)) > 1:
            versions_df = get_latest_per_key(versions_df, self.keys, "write_no")
        return versions_df.drop("write_no")

    def versions(self, before: str | None = None) -> DataFrame:
        """Return all row versions since the last compaction, including superseded ones."""
        return super().read(before)

    def _stamp(self, rows: DataFrame, commit_number: int) -> DataFrame:
        return rows.withColumn("write_no", lit(commit_number))


def bucket_to_week() -> Column:
    """Convert the epoch day in ``bucket`` to the start of its week (Monday), as a date string."""
    return expr("string(trunc(date_from_unix_date(int(bucket)), 'week')) AS week")


class WeekPartitionedTable(StoredTable):
    """A stored table with an epoch-day ``bucket`` column, partitioned by week within each commit.

    Readers prune partitions by week, and compaction rewrites only the weeks that span multiple commits.
    """

    _weeks: Collection[str] | None = None
    _is_dealt = False

    def during(self, weeks: Collection[str]) -> Self:
        """Return a view of the table that reads only the partitions for ``weeks``."""
        view = copy(self)
        view._weeks = set(weeks)
        return view

    def as_dealt(self) -> Self:
        """Return a view that skips the shuffle on write, for input that already has few weeks per task."""
        view = copy(self)
        view._is_dealt = True
        return view

    def compact(
        self, tag: str, row_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Rewrite the changed weeks, applying ``row_filter``. Other partitions stay in place, listed in a manifest."""
        if (compacted_df := self.written(tag)) is not None:
            return compacted_df
        partitions = self._parts(self._current(before=None))
        changed_weeks = {
            week
            for week, n_commits in Counter(
                map(_parse_partition_week, partitions)
            ).items()
            if n_commits > 1
        }
        unchanged_partitions = (
            part
            for part in partitions
            if _parse_partition_week(part) not in changed_weeks
        )
        files.write_text_file(
            self.spark,
            f"{self.folder}/_unchanged-{tag}",
            "\n".join(unchanged_partitions),
        )
        self.replace(row_filter(self.during(changed_weeks).read()), tag)
        return self.written(tag)

    def _save(self, rows: DataFrame, folder: str) -> DataFrame:
        if not self.is_written():
            # Save the schema separately, since an empty partitioned write leaves no file to infer it from.
            files.write_text_file(
                self.spark, f"{self.folder}/_columns", rows.schema.toNullable().toDDL()
            )
        with_week_df = rows.select("*", bucket_to_week())
        sorted_df = (
            with_week_df if self._is_dealt else with_week_df.hint("rebalance", "week")
        ).sortWithinPartitions("week", "bucket")
        return files.write_parquet(sorted_df, folder, "week").drop("week")

    def _known_schema(self) -> str:
        return (
            files.read_text_file(self.spark, f"{self.folder}/_columns")
            or super()._known_schema()
        )

    def _parts(self, commits: Sequence[_Commit]) -> list[str]:
        """List the week partition paths of ``commits``, relative to the table root."""
        partitions = []
        for commit in commits:
            if commit.kind == _WHOLE:
                partitions += files.read_text_file(
                    self.spark, f"{self.folder}/_unchanged-{commit.tag}"
                ).splitlines()
            week_folders = (
                name
                for name in files.list_names(self.spark, commit.folder)
                if name.startswith("week=")
            )
            partitions += [
                f"{commit.folder.rpartition('/')[2]}/{name}" for name in week_folders
            ]
        return partitions

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        partitions = [
            part
            for part in self._parts(commits)
            if self._weeks is None or _parse_partition_week(part) in self._weeks
        ]
        if not partitions:
            return create_empty_table(self.spark, self._known_schema())
        reader = self.spark.read.schema(self._known_schema())
        return reader.parquet(
            *(f"{self.folder}/{part}" for part in partitions), recursiveFileLookup=True
        )


class WeekPartitionedKeyedTable(WeekPartitionedTable, KeyedTable):
    """A keyed table partitioned by week. All versions of a key must have the same ``bucket``."""


def _parse_partition_week(part: str) -> str:
    return part.rpartition("=")[2]
