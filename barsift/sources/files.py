"""File-system operations that Spark's readers and writers do not offer, for any Hadoop file system."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_next_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path for the next version number in ``folder``."""
    return f"{folder}/{1 + max(map(int, list_names(spark, folder)), default=0):06d}"


def get_latest_version_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest fully written version in ``folder``, or None if there is none."""
    versions = (f"{folder}/{name}" for name in reversed(list_names(spark, folder)))
    return next((version for version in versions if is_complete(spark, version)), None)


def count_input_files(rows: DataFrame) -> int:
    """Like ``len(rows.inputFiles())``, without fetching every path from the JVM."""
    return len(rows._jdf.inputFiles())


def list_input_files(rows: DataFrame) -> list[str]:
    """Like ``rows.inputFiles()``, in one JVM call instead of two per path. Relies on URIs containing no newlines."""
    joined_paths = rows.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", rows._jdf.inputFiles()
    )
    return joined_paths.split("\n") if joined_paths else []


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file or an empty marker file, creating parent folders as needed."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class TemporaryFolder:
    """A new folder with a random name, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/barsift-scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)


def write_parquet(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and return a DataFrame that reads them back."""
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def export_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite a CSV export. Every part file has a header, whitespace is preserved and arrays are written as JSON."""
    exprs = (
        f"to_json({name}) AS {name}" if dtype.startswith("array") else name
        for name, dtype in rows.dtypes
    )
    rows.selectExpr(*exprs).write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
    ).csv(folder, mode="overwrite")
