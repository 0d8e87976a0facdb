"""Read input tables as streams and write their micro-batches to stored tables."""

from collections.abc import Callable, Sequence
from math import ceil
from typing import TypeVar

from pyspark.sql import DataFrame

from barsift.functions.numbers import nullify_non_finite
from barsift.operators.features import ColumnSelection
from barsift.sources import files
from barsift.sources.tables import create_empty_table, read_raw_table, table_path
from barsift.storage.feature_store import FeatureStore
from barsift.storage.stored_table import (
    WeekPartitionedKeyedTable,
    WeekPartitionedTable,
    KeyedTable,
    StoredTable,
)
from barsift.storage.workspace import Workspace
from barsift.vocabulary import BAR_VALUES

# Minimum number of micro-batches to split the initial backlog into, provided it has enough files.
BACKLOG_BATCHES_SETTING = "spark.barsift.backlogBatches"
# Number of micro-batches between table compactions.
COMPACTION_BATCHES_SETTING = "spark.barsift.compactionBatches"
# With no watermark, aggregation state is never evicted. RocksDB keeps that state off the heap.
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

Table = TypeVar("Table", bound=StoredTable | FeatureStore)


class StreamingJobContext:
    """Manages the input streams, checkpoint and stored tables of one streaming job.

    The job stops after processing the available files, or runs indefinitely if ``follow`` is set. When restarted on
    the same workspace, it resumes with the unprocessed files. Spark retries an interrupted micro-batch; since
    every write carries the batch's tag, the retry performs only the writes that are still missing.
    """

    def __init__(self, workspace: Workspace, job: str, follow: bool = False):
        self.workspace = workspace
        self._spark = workspace.spark
        self._folder = workspace.path("streams", job)
        self._follow = follow
        self._tables: list[StoredTable | FeatureStore] = []

    def table(self, name: str) -> StoredTable:
        return self._keep(StoredTable(self._spark, f"{self._folder}/{name}"))

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return self._keep(KeyedTable(self._spark, f"{self._folder}/{name}", keys))

    def dated_table(self, name: str, keys: Sequence[str] = ()) -> WeekPartitionedTable:
        folder = f"{self._folder}/{name}"
        return self._keep(
            WeekPartitionedKeyedTable(self._spark, folder, keys)
            if keys
            else WeekPartitionedTable(self._spark, folder)
        )

    def feature_store(
        self,
        name: str,
        columns: ColumnSelection,
        value_columns: Sequence[str] = tuple(BAR_VALUES),
    ) -> FeatureStore:
        return self._keep(
            FeatureStore(self._spark, f"{self._folder}/{name}", columns, value_columns)
        )

    def stream(self, name: str, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Read an input table as a file stream. A single-file table is split and replayed in consecutive parts."""
        n_batches = int(self._spark.conf.get(BACKLOG_BATCHES_SETTING, "3"))
        source_df = read_raw_table(self._spark, self.workspace.data_dir, name).select(
            *columns
        )
        folder = table_path(self.workspace.data_dir, name)
        if not files.is_folder(self._spark, folder):
            folder = self._in_parts(
                source_df, f"{self._folder}/replay/{name}", n_parts=2 * n_batches
            )
        reader = self._spark.readStream.schema(source_df.schema)
        if not self._follow:
            n_files = files.count_input_files(
                self._spark.read.schema(source_df.schema).parquet(folder)
            )
            files_per_batch = min(
                ceil(n_files / n_batches), (n_files - 1) // max(1, n_batches - 1)
            )
            reader = reader.option("maxFilesPerTrigger", max(1, files_per_batch))
        return nullify_non_finite(reader.parquet(folder))

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, str], object]
    ) -> None:
        """Run the streaming query, calling ``process_batch`` with each micro-batch and its tag."""
        compaction_interval = int(
            self._spark.conf.get(COMPACTION_BATCHES_SETTING, "200")
        )

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id and batch_id % compaction_interval == 0:
                for table in self._tables:
                    table.compact(f"compaction{batch_id}")
            process_batch(batch_df, f"batch{batch_id}")

        if self._spark.conf.get(STATE_STORE_SETTING, None) is None:
            self._spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
        checkpoint_dir = f"{self._folder}/progress"
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(on_batch)
        )
        query = (writer if self._follow else writer.trigger(availableNow=True)).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not files.list_names(self._spark, f"{checkpoint_dir}/commits"):
            # No input files means no batch ran, so process an empty one to initialise the table schemas.
            process_batch(create_empty_table(self._spark, stream_df.schema), "start")

    def _in_parts(self, df: DataFrame, folder: str, n_parts: int) -> str:
        """Split ``df`` into files, targeting at least ``n_parts``, and return their folder. A restart reuses them."""
        version_path = files.get_latest_version_path(self._spark, folder)
        if version_path is None:
            version_path = files.get_next_version_path(self._spark, folder)
            df.write.option("maxRecordsPerFile", ceil(df.count() / n_parts)).parquet(
                version_path
            )
        return version_path

    def _keep(self, table: Table) -> Table:
        self._tables.append(table)
        return table
