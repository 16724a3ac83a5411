"""Shared storage utilities: intermediate tables that survive executor loss, and basic file operations."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_IN_SCOPE: ContextVar[list[str]] = ContextVar("scratch_in_scope")
_CACHED_IN_SCOPE: ContextVar[list[DataFrame]] = ContextVar("cached_in_scope")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new location, unique to this call, below the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = f"file:{_local_scratch().name}"
    path = f"{base_dir.rstrip('/')}/tripwright-{label}-{uuid.uuid4().hex}"
    _SCRATCH_IN_SCOPE.get([]).append(path)
    return path


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    """Return the fallback temporary folder for local sessions with no checkpoint folder. It lasts until process exit."""
    return tempfile.TemporaryDirectory(prefix="tripwright-", ignore_cleanup_errors=True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, clean up only the scratch folders and cached DataFrames created inside the `with` block.

    Those created outside any scope are kept, since a returned DataFrame may still read from them.
    """
    scratch_paths: list[str] = []
    cached_dfs: list[DataFrame] = []
    scratch_token = _SCRATCH_IN_SCOPE.set(scratch_paths)
    cache_token = _CACHED_IN_SCOPE.set(cached_dfs)
    try:
        yield
    finally:
        _SCRATCH_IN_SCOPE.reset(scratch_token)
        _CACHED_IN_SCOPE.reset(cache_token)
        for rows in cached_dfs:
            rows.unpersist()
        for path in scratch_paths:
            filesystem, hadoop_path = _get_fs_and_path(spark, path)
            filesystem.delete(hadoop_path, True)


def replace_table(
    rows: DataFrame, path: str, reader: SparkSession | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and return the stored table.

    The table is read back in the `reader` session, which defaults to the session of `rows`.
    """
    rows.write.mode("overwrite").parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that they are computed only once.

    This truncates the lineage and gives Spark accurate size statistics. In a join, Spark then broadcasts the
    table only if it is small, and can otherwise split a skewed key, which it cannot do next to an aggregation.
    """
    return replace_table(rows, scratch_path(rows.sparkSession, "table"), reader)


def cache_in_scope(rows: DataFrame) -> DataFrame:
    """Eagerly cache `rows` on the executors until the enclosing `scratch_scope` exits.

    Unlike writing a table, this preserves partitioning and ordering. Partitions on a lost executor are recomputed.
    """
    _CACHED_IN_SCOPE.get([]).append(rows.persist())
    rows.count()
    return rows


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI that resolves the same way on every node."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the immediate subfolders of `path`."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return sorted(
        status.getPath().getName()
        for status in filesystem.listStatus(hadoop_path)
        if status.isDirectory()
    )


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, relative to `folder`."""
    filesystem, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    paths = (
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )
    return ["/".join(path.split("/")[-len(pattern.split("/")) :]) for path in paths]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. `target` must not already exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, source)
    if not filesystem.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small text file, so that readers never see a partial write."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, so that readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text_atomic`."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`, which support every URI scheme that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
