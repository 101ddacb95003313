"""Tests for shared storage, the journal, and keyed table upserts."""

import os
import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.dataset as ds
import pytest

from postpulse.session import (
    freeing_shuffles,
    create_local_df,
    once,
    run_concurrently,
    run_all_concurrently,
)
from postpulse.sinks.table_store import Table, TableStore
from postpulse.storage import (
    CHECKPOINT_SETTING,
    Journal,
    delete_owned_folder,
    fingerprint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tests.support import (
    assert_rows_equal,
    plan_of,
    filter_by_input_folder,
    recorded_writes,
    settings,
)

SCORES_TABLE = Table("scores", "id bigint, score int", key="id")
EVENTS_TABLE = Table("events", "id bigint")


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_large_highly_compressible_table_is_not_broadcast(spark):
    duplicates_df = spark.range(15_000_000).selectExpr(
        "id * 0 AS user_id", "id * 0 AS post_id"
    )
    joined_df = (
        spark.range(10**12).toDF("user_id").join(materialize(duplicates_df), "user_id")
    )
    assert "Broadcast" not in plan_of(joined_df)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        return Path(urlsplit(file).path)

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with pytest.raises(InterruptedError), scratch_scope(spark):
            inner_files = run_all_concurrently(
                spark, write_scratch_file, write_scratch_file
            )
            raise InterruptedError
        assert outer_file.exists() and not any(file.exists() for file in inner_files)
    assert unscoped_file.exists() and not outer_file.exists()


def test_shuffle_cleanup_is_enabled_only_within_context(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(InterruptedError), freeing_shuffles(spark):
        with freeing_shuffles(spark):
            assert spark.conf.get(config_key) == "true"
        assert spark.conf.get(config_key) == "true"
        raise InterruptedError
    assert spark.conf.get(config_key) == "false"


def test_fingerprint_detects_same_size_rewrite(spark, tmp_path):
    file = tmp_path / "day=1" / "rows"
    file.parent.mkdir()
    file.write_text("before")
    os.utime(file, (1000, 1000))
    original_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == original_fingerprint
    file.write_text("behind")
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert get_shared_folder(mock_spark) == "hdfs:///shared/postpulse"
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_delete_owned_folder_rejects_unowned_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="not made by this run"):
        delete_owned_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_journal_ignores_drafts_and_detects_concurrent_writer(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    stale_journal = Journal(spark, str(tmp_path))
    for number in range(11):
        journal.append({"number": number})
    (tmp_path / "cut-off.draft").write_text('{"numb')
    assert Journal(spark, str(tmp_path)).latest == {"number": 10}
    with pytest.raises(RuntimeError, match="another writer"):
        stale_journal.append({})


def test_shared_task_runs_once_and_failure_cancels_pending_tasks(spark):
    calls = []
    shared_task = once(lambda: calls.append("shared") or 7)
    assert run_all_concurrently(spark, *[shared_task] * 8) == [7] * 8
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: calls.append("late")], parallelism=1
        )
    assert calls == ["shared"]


def test_failed_transaction_preserves_last_commit(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.start(
        lambda txn: txn.put(
            SCORES_TABLE, create_local_df(spark, [(1, 1)], SCORES_TABLE.schema)
        )
    )
    with pytest.raises(InterruptedError), store.transaction() as transaction:
        transaction.replace(
            SCORES_TABLE, create_local_df(spark, [(2, 2)], SCORES_TABLE.schema)
        )
        transaction.put(EVENTS_TABLE, spark.range(3))
        assert_rows_equal(transaction.read(SCORES_TABLE), [(2, 2)])
        raise InterruptedError
    reopened_snapshot = TableStore(spark, str(tmp_path)).snapshot()
    assert_rows_equal(reopened_snapshot.read(SCORES_TABLE), [(1, 1)])
    assert_rows_equal(reopened_snapshot.read(EVENTS_TABLE), [])


def test_repeated_upserts_match_reference_dict_and_are_compacted(spark, tmp_path):
    rng, expected, store = random.Random(2), {}, TableStore(spark, str(tmp_path))
    for commit in range(24):
        rows = [(key, commit, rng.random() < 0.3) for key in rng.sample(range(20), 6)]
        rows = rows if commit else [(key, 0, False) for key in range(20_000)]
        expected |= {key: None if deleted else score for key, score, deleted in rows}
        with store.transaction() as transaction:
            changes_df = create_local_df(
                spark, rows, f"{SCORES_TABLE.schema}, deleted boolean"
            )
            transaction.put(SCORES_TABLE, changes_df.coalesce(1))
            transaction.put(EVENTS_TABLE, spark.range(2, numPartitions=1))
        if not commit:
            (base_folder,) = transaction.folders[SCORES_TABLE.name]

    snapshot = TableStore(spark, str(tmp_path)).snapshot()
    live_rows = [(key, score) for key, score in expected.items() if score is not None]
    assert_rows_equal(snapshot.read(SCORES_TABLE), live_rows)
    assert_rows_equal(
        snapshot.look_up(SCORES_TABLE, spark.range(30)),
        [row for row in live_rows if row[0] < 30],
    )
    assert_rows_equal(snapshot.read(EVENTS_TABLE), [(0,), (1,)] * 24)
    assert all(len(folders) <= 8 for folders in snapshot.folders.values())
    assert snapshot.folders[SCORES_TABLE.name][0] == base_folder
    assert len(list(Path(tmp_path, SCORES_TABLE.name).iterdir())) < 24


def test_lookup_prunes_row_groups_by_key_range(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "it's here"))
    scores_df = spark.range(100_000).selectExpr("id", "0 AS score").repartition(8)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        store.start(lambda txn: txn.replace(SCORES_TABLE, scores_df))
    with store.transaction() as transaction:
        rows = [(1, 5, False), (2, None, True), (-1, 6, False)]
        transaction.put(
            SCORES_TABLE,
            create_local_df(spark, rows, f"{SCORES_TABLE.schema}, deleted boolean"),
        )

    snapshot = store.snapshot()
    full_df = snapshot.read(SCORES_TABLE)
    lookup_df = snapshot.look_up(SCORES_TABLE, spark.range(-2, 9))
    for result_df, end in ((full_df, 100_000), (lookup_df, 9)):
        assert_rows_equal(
            result_df, [(-1, 6), (0, 0), (1, 5), *((n, 0) for n in range(3, end))]
        )
    assert re.search(
        r"PushedFilters: .*OrEqual\(id,-2\), LessThanOrEqual\(id,8\)",
        plan_of(lookup_df),
    )
    files = ds.dataset(Path(store.root, SCORES_TABLE.name)).get_fragments()
    matching_row_groups = [
        group
        for file in files
        for group in file.split_by_row_group(ds.field("id") <= 8)
    ]
    assert sum(group.count_rows() for group in matching_row_groups) < 100_000 / 5


def upsert_scores(store, rows):
    with store.transaction() as transaction:
        changes_df = create_local_df(
            store.spark, rows, f"{SCORES_TABLE.schema}, deleted boolean"
        )
        transaction.put(SCORES_TABLE, changes_df.coalesce(1))


def test_hot_key_detection_is_skipped_for_unique_keys(spark, as_if_huge, tmp_path):
    store = TableStore(spark, str(tmp_path))
    upsert_scores(store, [(1, 0, False), (2, 0, False)])
    upsert_scores(store, [(2, 5, False)])
    snapshot = store.snapshot()
    with recorded_writes() as writes:
        assert_rows_equal(snapshot.read(SCORES_TABLE), [(1, 0), (2, 5)])
        assert_rows_equal(snapshot.look_up(SCORES_TABLE, spark.range(2, 9)), [(2, 5)])
    assert not filter_by_input_folder(snapshot.folders[SCORES_TABLE.name][0], writes)


def test_search_returns_only_current_rows(spark, at_any_size, tmp_path):
    store = TableStore(spark, str(tmp_path))
    search_values_df = create_local_df(spark, [(7,), (7,), (None,)], "score int")
    excluded_keys_df = spark.range(8, 10)
    assert_rows_equal(
        store.snapshot().search(
            SCORES_TABLE, search_values_df, "score", skip=excluded_keys_df
        ),
        [],
    )
    upsert_scores(
        store, [(key, 7, None) for key in (None, 1, 2, 3, 4, 8)] + [(5, 0, None)]
    )
    upsert_scores(store, [(2, 0, False), (3, 7, True), (4, 0, False), (5, 7, False)])
    upsert_scores(store, [(4, 7, False), (6, None, False), (9, 7, False)])
    result_df = store.snapshot().search(
        SCORES_TABLE, search_values_df, "score", skip=excluded_keys_df
    )
    assert_rows_equal(result_df, [(None, 7), (1, 7), (4, 7), (5, 7)])


def test_excerpt_lookups_reflect_later_writes_across_compaction(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for commit in range(7):
        upsert_scores(
            store, [(1, commit, False), (2, commit, commit == 6), (3, commit, False)]
        )
    keys_df = spark.range(1, 3)
    excerpt = store.snapshot().excerpt(SCORES_TABLE, keys_df)
    for commit in range(7, 11):
        with store.transaction(excerpt) as transaction:
            assert_rows_equal(
                transaction.look_up(SCORES_TABLE, keys_df), [(1, commit - 1)]
            )
        upsert_scores(store, [(1, commit, False)])
    assert len(store.snapshot().folders[SCORES_TABLE.name]) < 7


def test_folders_from_previous_runs_are_never_deleted(spark, tmp_path):
    TableStore(spark, str(tmp_path)).start(
        lambda txn: txn.put(EVENTS_TABLE, spark.range(1))
    )
    store = TableStore(spark, str(tmp_path))
    previous_snapshot = store.snapshot()
    for _ in range(12):
        with store.transaction() as transaction:
            transaction.replace(EVENTS_TABLE, spark.range(5, numPartitions=1))
    assert_rows_equal(previous_snapshot.read(EVENTS_TABLE), [(0,)])
