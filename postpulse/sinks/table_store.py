"""Parquet tables with upserts by key and atomic multi-table commits.

A table is a list of Parquet folders, oldest first, in which a later row supersedes an earlier one
with the same key (merge-on-read). An upsert therefore writes only the changed rows. Files are
sorted by key, so lookups can skip data using Parquet statistics. Folders become visible only once
a journal entry references them, so the last commit stays readable after a crash at any point.
"""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from postpulse.operators.joins import filter_by_ids, build_id_range_filter
from postpulse.operators.ranking import latest_per_key
from postpulse.operators.skew import find_hot_keys
from postpulse.session import create_local_df
from postpulse.storage import (
    Journal,
    delete_owned_folder,
    get_storage_usage,
    materialize,
    new_folder_path,
    resolve_output_folder,
    scratch_scope,
)

DELETED_COLUMN = "deleted"

_GENERATION_COLUMN = "generation"
_MAX_FOLDERS = 8
_RETAINED_COMMITS = 10


@dataclass(frozen=True)
class Table:
    """A table definition. Rows are upserted by their integer ``key``, unless ``append_only``.

    Sorting by key is skipped when ``looked_up`` is false.
    """

    name: str
    schema: str
    key: str | None = None
    append_only: bool = False
    looked_up: bool = True

    @cached_property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return StructType.fromDDL(self.schema).names

    @property
    def is_updated(self) -> bool:
        """Whether the table supports row-level upserts."""
        return self.key is not None and not self.append_only


@dataclass(frozen=True)
class KeyVersionCache:
    """A temporary copy of all row ``versions`` for a set of keys in a table's ``folders``."""

    folders: list[str]
    versions: DataFrame

    def stands_in_for_oldest(self, folders: list[str]) -> bool:
        """Check whether ``folders`` starts with the cached ones, which compaction may rewrite."""
        return bool(self.folders) and folders[: len(self.folders)] == self.folders


class Snapshot:
    """The tables as of one commit, with the ``progress`` metadata recorded by its writer.

    ``folders`` are relative to ``root``, so a store can be moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        commit: Mapping[str, Any],
        cache: KeyVersionCache | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.progress: dict[str, Any] = dict(commit.get("progress", {}))
        self.folders: dict[str, list[str]] = dict(commit.get("tables", {}))
        self._excerpt = cache

    def __contains__(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        folders = self.folders.get(table.name, [])
        if not table.is_updated or len(folders) < 2:
            return _drop_tombstones(self._scan(table, folders))
        base = self._scan(table, folders[:1])
        updates = self._scan(table, folders[1:])
        unchanged = _filter_by_keys(table, base, updates, keep=False)
        return _drop_tombstones(
            unchanged.unionByName(_get_latest_versions(table, updates))
        )

    def search(
        self, table: Table, ids: DataFrame, column: str, *, skip: DataFrame
    ) -> DataFrame:
        """Return the current rows of an upsert table whose integer ``column`` is in ``ids``.

        Only matching rows are checked for a newer version, not the whole table. The same anti join
        excludes the keys in ``skip`` by treating them as superseded.
        """
        folders = self.folders.get(table.name, [])
        matches = filter_by_ids(self._scan(table, folders), ids, column)
        updates = self._scan(table, folders[1:]).select(table.key, _GENERATION_COLUMN)
        key_versions = updates.union(skip.select(table.key, lit(len(folders)))).toDF(
            "_key", "_since"
        )
        is_superseded = (col(table.key) == col("_key")) & (
            col(_GENERATION_COLUMN) < col("_since")
        )
        return _drop_tombstones(
            matches.join(key_versions.hint("merge"), is_superseded, "left_anti")
        )

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key is in ``keys``, which is evaluated more than once."""
        return _drop_tombstones(
            _get_latest_versions(table, self._versions(table, keys))
        )

    def history(self, table: Table, keys: DataFrame) -> DataFrame:
        """Like ``look_up``, but cheaper because it keeps superseded rows that are still stored."""
        return _drop_tombstones(self._versions(table, keys))

    def excerpt(self, table: Table, keys: DataFrame) -> KeyVersionCache:
        """Cache the row versions of ``keys`` for lookups across several transactions."""
        return KeyVersionCache(
            self.folders.get(table.name, []), materialize(self._versions(table, keys))
        )

    def _versions(self, table: Table, keys: DataFrame) -> DataFrame:
        if table not in self:
            return self._scan(table, [])
        folders = self.folders[table.name]
        cache = self._excerpt
        if cache and cache.stands_in_for_oldest(folders):
            df = cache.versions.union(self._scan(table, folders[len(cache.folders) :]))
        else:
            df = self._scan(table, folders)
        return _filter_by_keys(
            table, df.filter(build_id_range_filter(keys, table.key)), keys
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        schema = f"{table.schema}, {DELETED_COLUMN} boolean, {_GENERATION_COLUMN} int"
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{folder}" for folder in folders]
        )


class Transaction(Snapshot):
    """A writable snapshot with read-your-writes semantics."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        commit: Mapping[str, Any],
        cache: KeyVersionCache | None = None,
    ) -> None:
        super().__init__(spark, root, commit, cache)
        self.written: dict[str, Table] = {}

    def put(self, table: Table, df: DataFrame) -> DataFrame:
        """Append or upsert ``df`` and return a DataFrame that reads the written files.

        For an upsert table, ``df`` must have at most one row per key. Each row replaces the stored
        one, or deletes it if ``deleted`` is true. Extra columns appear only in the returned data.
        """
        existing_folders = self.folders.get(table.name, [])
        location = new_folder_path(f"{self.root}/{table.name}")
        output_df = (
            df.sortWithinPartitions(table.key) if table.key and table.looked_up else df
        )
        output_df.withColumn(
            _GENERATION_COLUMN, lit(len(existing_folders))
        ).write.parquet(location)
        folder = location.removeprefix(f"{self.root}/")
        self.written[folder], self.folders[table.name] = table, [
            *existing_folders,
            folder,
        ]
        return self.spark.read.schema(df.schema).parquet(location)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, range-partitioned for key lookups, and read it back."""
        self.folders[table.name] = []
        return self.put(table, _repartition_by_key_range(table, df))

    def fold(self, table: Table) -> None:
        """Compact the newest folders into one if there are too many, skipping much larger ones."""
        folders = self.folders[table.name]
        if len(folders) <= _MAX_FOLDERS:
            return
        sizes = [
            get_storage_usage(self.spark, f"{self.root}/{folder}")["bytes"]
            for folder in folders
        ]
        candidates = (
            i for i, size in enumerate(sizes[:-1]) if size <= 2 * sum(sizes[i + 1 :])
        )
        start = next(candidates, len(folders) - 2)
        df = _get_latest_versions(table, self._scan(table, folders[start:]))
        self.folders[table.name] = folders[:start]
        self.put(
            table,
            _repartition_by_key_range(table, df if start else _drop_tombstones(df)),
        )


class TableStore:
    """Tables under one root folder, supporting a single writer and multiple readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._journal = Journal(spark, f"{root}/_journal")
        self._own_folders: set[str] = set()
        self._recent_commits: deque[set[str]] = deque(maxlen=_RETAINED_COMMITS)

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest commit that this instance has read or written."""
        return Snapshot(self.spark, self.root, self._journal.latest)

    def start(self, initialize: Callable[[Transaction], object]) -> None:
        """Call ``initialize`` to write the first commit, unless the store already has one."""
        if not self._journal.latest:
            with self.transaction() as transaction:
                initialize(transaction)

    @contextmanager
    def transaction(
        self, cache: KeyVersionCache | None = None
    ) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, or none of them if it raises.

        Scratch tables created in the block are deleted on exit. With a ``cache``, lookups in its
        table read only the cache and newer folders, so they must be limited to the cached keys.
        """
        transaction = Transaction(self.spark, self.root, self._journal.latest, cache)
        with scratch_scope(self.spark):
            yield transaction
            for table in set(transaction.written.values()):
                transaction.fold(table)
        self._journal.append(
            {"tables": transaction.folders, "progress": transaction.progress}
        )
        self._discard_superseded(transaction)

    def _discard_superseded(self, committed: Transaction) -> None:
        """Delete folders written by this instance that no retained commit references."""
        self._own_folders.update(committed.written)
        self._recent_commits.append(set(chain(*committed.folders.values())))
        for path in self._own_folders.difference(*self._recent_commits):
            delete_owned_folder(self.spark, f"{self.root}/{path}")
            self._own_folders.remove(path)


def open_store(spark: SparkSession, output_dir: str | None, name: str) -> TableStore:
    """Open the store at ``output_dir/name``, including any commits from previous runs."""
    return TableStore(spark, f"{resolve_output_folder(spark, output_dir)}/{name}")


def _repartition_by_key_range(table: Table, df: DataFrame) -> DataFrame:
    return df.repartitionByRange(table.key) if table.key and table.looked_up else df


def _filter_by_keys(
    table: Table, versions: DataFrame, keys: DataFrame, *, keep: bool = True
) -> DataFrame:
    """Filter by key. Upsert tables skip hot key detection, as keys are unique per folder."""
    hot_key_finder = (lambda *_: None) if table.is_updated else find_hot_keys
    return filter_by_ids(versions, keys, table.key, keep=keep, hot_keys=hot_key_finder)


def _get_latest_versions(table: Table, versions: DataFrame) -> DataFrame:
    return (
        latest_per_key(versions, [table.key], [_GENERATION_COLUMN])
        if table.is_updated
        else versions
    )


def _drop_tombstones(versions: DataFrame) -> DataFrame:
    return versions.filter(~col(DELETED_COLUMN).eqNullSafe(True)).drop(
        DELETED_COLUMN, _GENERATION_COLUMN
    )
