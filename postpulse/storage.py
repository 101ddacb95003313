"""Shared storage: scratch tables and small JSON documents, on any file system Spark can access.

Intermediate results are written under the folder configured in ``spark.checkpoint.dir``,
so they survive executor loss. This module only deletes folders whose paths were generated by
``new_folder_path`` in this process.
"""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Dictionary encoding compresses any number of identical rows to almost nothing, which would
# mislead Spark into broadcasting them. Snappy alone is limited to a ratio of roughly 20x.
_SCRATCH_FORMAT = {"parquet.enable.dictionary": "false", "compression": "snappy"}

_own_folders: set[str] = set()
_scratch_in_scope: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions default to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
        folder = context.getCheckpointDir()
    return f"{folder.rstrip('/')}/postpulse"


def new_folder_path(parent: str) -> str:
    """Generate a unique folder path under ``parent`` and register it as owned by this process."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    _own_folders.add(folder)
    return folder


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new folder path on shared storage."""
    return output_dir or new_folder_path(f"{get_shared_folder(spark)}/output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a scan of that table.

    This truncates the lineage and gives Spark a measured size for choosing join strategies. The
    table is deleted when the enclosing ``scratch_scope`` exits; without one it is never deleted.
    """
    return _store(rows, _new_scratch_table(rows.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = _new_scratch_table(spark)
    with scratch_scope(spark):
        return _store(compute(), path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, invalidating any DataFrames that read them."""
    table_paths: list[str] = []
    token = _scratch_in_scope.set(table_paths)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for table_path in table_paths:
            delete_owned_folder(spark, table_path)


def delete_owned_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder registered by ``new_folder_path`` in this process; raise for any other."""
    if folder not in _own_folders:
        raise ValueError(f"{folder} was not made by this run")
    filesystem, path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(path, True)
    _own_folders.remove(folder)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path that includes the file system scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return len(filesystem.globStatus(path) or ())


def get_storage_usage(spark: SparkSession, location: str) -> dict[str, int] | None:
    """Return the number of ``bytes`` and ``files`` at ``location``, or None if it doesn't exist."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return None
    summary = filesystem.getContentSummary(path)
    return {"bytes": summary.getLength(), "files": summary.getFileCount()}


def fingerprint(spark: SparkSession, *locations: str) -> int | None:
    """Hash file metadata to detect added, removed or rewritten data files without opening them."""
    files = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    return files.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]


class Journal:
    """A single-writer log of sequentially numbered JSON entries in a folder.

    Each entry is written to a temporary file and then renamed, so the latest entry is always
    complete, even after a crash.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._number = 0
        self.latest: dict[str, Any] = {}
        filesystem, pattern = _resolve_hadoop_path(spark, f"{folder}/*.json")
        entries = filesystem.globStatus(pattern)
        if entries:
            latest_path = entries[len(entries) - 1].getPath()
            self._number = int(latest_path.getName().removesuffix(".json"))
            stream = filesystem.open(latest_path)
            try:
                self.latest = json.loads(bytes(stream.readAllBytes()))
            finally:
                stream.close()

    def append(self, entry: dict[str, Any]) -> None:
        """Make ``entry`` the newest one. Fails if another writer has appended in between."""
        filesystem, temp_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{uuid.uuid4().hex}.draft"
        )
        _, target_path = _resolve_hadoop_path(
            self._spark, f"{self._folder}/{self._number + 1:012d}.json"
        )
        payload = json.dumps(entry, indent=1)
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(payload.encode())
        finally:
            stream.close()
        if filesystem.exists(target_path) or not filesystem.rename(
            temp_path, target_path
        ):
            raise RuntimeError(f"another writer is using {self._folder}")
        self._number += 1
        self.latest = json.loads(payload)


def _new_scratch_table(spark: SparkSession) -> str:
    path = new_folder_path(f"{get_shared_folder(spark)}/scratch")
    _scratch_in_scope.get([]).append(path)
    return path


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.options(**_SCRATCH_FORMAT).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and path for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
