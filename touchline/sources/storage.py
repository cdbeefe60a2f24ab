"""Shared storage: scratch folders, checkpoints and small files, on any Hadoop file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COMPLETE_MARKER = "_COMPLETE"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="touchline-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared folder, for output with no explicit location."""
    return f"{get_shared_folder(spark)}/touchline/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but use Parquet for compression, column pruning and filter pushdown."""
    return df.sparkSession.read.schema(df.schema).parquet(write_scratch_table(df))


def write_scratch_table(df: DataFrame) -> str:
    """Write ``df`` to a new path in the shared folder, to be deleted when the application exits."""
    path = new_output_path(df.sparkSession, "scratch")
    df.write.parquet(path, mode="errorifexists", compression="zstd")
    fs, hadoop_path = _get_filesystem_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_columns`` whose tables are deleted on context exit."""
    scratch_paths: list[str] = []

    def materialize_scratch(df: DataFrame) -> DataFrame:
        scratch_paths.append(path := write_scratch_table(df))
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_scratch
    finally:
        for path in scratch_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    # Use the fully qualified name: chained attribute access searches the classpath per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_local_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a local path that ``open`` accepts, for code that cannot use Hadoop."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() != "file":
        raise ValueError(f"{path} must lie on a mounted volume, not in a remote store")
    return uri.getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such file: {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting the file if it exists."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    return json.loads(read_bytes(spark, path))


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a folder as fully written. The marker file is empty, so it is never partly written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(hadoop_path, True).close()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the marker written by ``mark_complete``."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")
