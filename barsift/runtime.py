"""Runtime utilities for jobs: session setup, shared scratch space and concurrent Spark actions."""

import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from barsift.sources import files

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
SPLIT_BYTES = 32 * 2**20

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share most of their generated code. Caching it avoids recompilation and JIT warm-up at every step.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM does not JIT-compile methods above this size, so skip whole-stage codegen for such stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STAGING_CONTEXT: ContextVar["Scratch | None"] = ContextVar("staging", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("barsift").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="barsift-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, for a job that was given no output location."""
    return f"{get_shared_folder(spark)}/barsift-output-{uuid.uuid4().hex}"


class Scratch:
    """Temporary space in the shared folder for large intermediate tables, removed on exit from a ``with`` block."""

    def __init__(self, spark: SparkSession):
        self._spark, self._lock = spark, threading.Lock()
        self._folder: files.TemporaryFolder | None = None
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the named table, computing it and writing it as Parquet on first access."""
        with self._lock:
            self._folder = self._folder or files.TemporaryFolder(
                self._spark, get_shared_folder(self._spark)
            )
        if name not in self._tables:
            self._tables[name] = files.write_parquet(
                compute(), f"{self._folder.path}/{name}"
            )
        return self._tables[name]

    def add(self, df: DataFrame) -> DataFrame:
        """Write ``df`` under a generated name and return the stored table."""
        return self.table(uuid.uuid4().hex, lambda: df)

    def clear(self) -> None:
        if self._folder:
            self._folder.remove()
        self._folder, self._tables = None, {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        self.clear()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise a large table as Parquet, kept until the ``staging`` block (or, without one, the application) ends."""
    return (_STAGING_CONTEXT.get() or Scratch(df.sparkSession)).add(df)


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged by this thread on exit. Write the block's results elsewhere before it ends."""
    with Scratch(spark) as scratch:
        token = _STAGING_CONTEXT.set(scratch)
        try:
            yield
        finally:
            _STAGING_CONTEXT.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a summary DataFrame as a reliable checkpoint in the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_clean(df: DataFrame) -> DataFrame:
    """Checkpoint a summary DataFrame and immediately delete its shuffle files."""
    checkpointed = checkpoint(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed


def collect_and_clean(rdd: RDD) -> list:
    """Collect a summary RDD and delete its shuffle files, which Spark would keep until garbage collection."""
    records = rdd.collect()
    rdd.cleanShuffleDependencies(blocking=True)
    return records


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size of ``df`` from plan statistics, without a scan. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def get_file_bytes(df: DataFrame) -> int:
    """Return the size of the input files of ``df``. Other sources are ignored, as Spark only estimates their sizes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    return sum(
        int(str(node.stats().sizeInBytes()))
        for node in nodes
        if node.nodeName() == "LogicalRelation"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to at least one partition per core, with more partitions for larger inputs.

    Adaptive query execution would coalesce a small number of rows into one task, however expensive each row is.
    """
    spark = df.sparkSession
    partitions_by_size = min(
        estimate_input_bytes(df) // SPLIT_BYTES, get_shuffle_partitions(spark)
    )
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, partitions_by_size), *keys
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if its files are too small to give every core a split, as is usual for compressed text."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_parallelism(df)
        if estimate_input_bytes(df) < n_cores * SPLIT_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def cache_per_worker(
    spark: SparkSession, build: Callable[..., T], *data: object
) -> Callable[[], T]:
    """Broadcast plain ``data`` of bounded size and return a getter that caches ``build(*data)`` per process."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(*state["data"])
            del state["data"]
        return state["built"]

    return get_or_build


def share(spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size that may contain the library's own classes. Return a getter for tasks."""
    return cache_per_worker(spark, pickle.loads, cloudpickle.dumps(value))
