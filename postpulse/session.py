"""Small helpers around the caller's Spark session."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A job plans many similar queries. These settings stop PySpark from capturing the call site of
# every column, and let queries reuse generated code through the codegen cache.
_JOB_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 3000,
}

_cleanup_ref_counts: Counter[SparkSession] = Counter()
_cleanup_lock = threading.Lock()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder for a process that runs only this library's jobs."""
    return SparkSession.builder.appName(app_name).config(map=_JOB_SETTINGS)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small, possibly empty, typed DataFrame whose size is known to the optimizer."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int
) -> list[T]:
    """Run ``parallelism`` Spark actions at a time, so stragglers don't leave the cluster idle.

    Actions start in the order given. After a failure no further action starts, and the
    error is raised once the running ones have finished.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], T]) -> T | None:
        if failed.is_set():
            return None
        try:
            return action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def run_all_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run a few independent Spark actions concurrently and return their results."""
    return run_concurrently(spark, actions, len(actions))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they remain until the next garbage collection, and the disk must hold the shuffle data
    of a whole job at once. The session's setting is restored when the last such block exits.
    """
    with _cleanup_lock:
        needs_override = (
            _cleanup_ref_counts[spark] or spark.conf.get(_SHUFFLE_CLEANUP) == "false"
        )
        if needs_override:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        with _cleanup_lock:
            if needs_override:
                _cleanup_ref_counts[spark] -= 1
                spark.conf.set(_SHUFFLE_CLEANUP, _cleanup_ref_counts[spark] > 0)


def once[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe wrapper that calls ``compute`` on first use and caches the result."""
    lock = threading.Lock()
    cached = cache(compute)

    def wrapper() -> T:
        with lock:
            return cached()

    return wrapper
