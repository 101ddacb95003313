"""Tests for hot key detection, skew handling and consistent results across join strategies."""

import re

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from postpulse.operators import joins, skew
from postpulse.operators.joins import (
    filter_by_ids,
    build_id_range_filter,
    build_id_bitmaps,
    skew_join,
    split_duplicate_candidates,
)
from postpulse.operators.skew import HOT_ROWS_SETTING, find_hot_keys, split_hot_groups
from postpulse.session import create_local_df
from tests.awkward import LONG_MAX
from tests.support import (
    assert_rows_equal,
    max_partition_size,
    plan_of,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    return spark.range(30_000).select(key.alias("key"), "id")


def test_find_hot_keys_detects_only_skewed_key(spark, skewed):
    with settings(spark, {HOT_ROWS_SETTING: 2000}):
        hot_keys = find_hot_keys(skewed, ["key"])
    assert_rows_equal(hot_keys.mark(skewed).dropna().select("key").distinct(), [(7,)])


def test_small_or_uniform_tables_have_no_hot_keys(spark, skewed):
    assert find_hot_keys(skewed, ["key"]) is None
    with settings(spark, {HOT_ROWS_SETTING: 2000}):
        assert find_hot_keys(skewed, ["id"]) is None


def count_rows_by_path(df):
    def tag_with_path(path):
        return lambda groups_df: groups_df.select(lit(path).alias("path"))

    tagged_df = split_hot_groups(
        df, ["key"], tag_with_path("one task"), tag_with_path("spread")
    )
    return dict(collect_rows(tagged_df.groupBy("path").count()))


def test_skew_handling_scales_to_thousands_of_hot_keys(spark, as_if_huge):
    df = spark.range(2500 * 6).withColumn("key", col("id") % 2500)
    assert count_rows_by_path(df) == {"spread": 2500 * 6}
    assert skew_join(df, spark.range(2500).toDF("key"), ["key"]).count() == 2500 * 6


def test_hot_group_is_detected_in_highly_compressed_file(spark, tmp_path):
    path = str(tmp_path / "copies")
    spark.range(3_000_001, numPartitions=1).selectExpr(
        "id DIV 3000000 AS key"
    ).write.parquet(path)
    assert count_rows_by_path(spark.read.parquet(path)) == {
        "spread": 3_000_000,
        "one task": 1,
    }


def test_skew_join_distributes_hot_key_across_partitions(spark, as_if_huge, skewed):
    lookup_df = spark.range(30_000).toDF("key")
    with settings(spark, NO_COALESCE_CONF):
        assert max_partition_size(skewed.join(lookup_df, "key")) > 10_000
        assert max_partition_size(skew_join(skewed, lookup_df, ["key"])) < 6_000


def test_skew_join_distributes_identical_rows_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(32_000, numPartitions=32).select(
        (col("id") * 0).alias("key")
    )
    with settings(spark, NO_COALESCE_CONF):
        joined_df = skew_join(duplicates_df, spark.range(9).toDF("key"), ["key"])
        assert max_partition_size(joined_df) < 32_000 / 3


def test_wide_lookup_rows_for_hot_key_are_not_broadcast(spark, as_if_huge, skewed):
    lookup_df = spark.range(50).selectExpr(
        "7 + id * 0 AS key", "repeat(string(id), 100000) AS body"
    )
    with settings(spark, {HOT_ROWS_SETTING: 2000}):
        plan = plan_of(skew_join(skewed, lookup_df, ["key"]))
    broadcasts = re.findall(r"\) BroadcastExchange\nInput.*", plan)
    assert broadcasts and not any("body" in columns for columns in broadcasts)


def test_skew_join_distributes_hot_key_with_high_fanout(spark, as_if_huge):
    df = spark.range(200).selectExpr("id * 0 AS key", "id")
    lookup_df = spark.range(10_001).selectExpr("id * 0 AS key", "id AS partner")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = skew_join(df, lookup_df, ["key"])
        assert "SortMergeJoin" in plan_of(joined_df)
        partition_sizes = [
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert (
        sum(partition_sizes) == 200 * 10_001
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(
    spark, as_if_huge, monkeypatch, how, broadcast_keys
):
    monkeypatch.setattr(skew, "_BROADCAST_KEYS", broadcast_keys)
    keys = [1] * 20 + [2] * 20 + [None] * 20 + [3, 4]
    df = create_local_df(
        spark, [(key, n % 9) for n, key in enumerate(keys)], "key long, n int"
    )
    lookup_df = create_local_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, tag string"
    )
    assert_rows_equal(
        skew_join(df, lookup_df, ["key"], how),
        collect_rows(df.join(lookup_df, "key", how)),
    )


def test_skew_join_supports_null_safe_equality(spark, at_any_size):
    df = create_local_df(spark, [(None, n) for n in range(20)], "key string, n int")
    lookup_df = create_local_df(spark, [(None, 1), ("", 2)], "key string, tag int")
    joined_df = skew_join(df, lookup_df, ["key"], nulls_match=True)
    assert_rows_equal(joined_df, [(None, n, 1) for n in range(20)])


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize("keep", [True, False])
def test_filter_by_ids_distinguishes_adjacent_ids(spark, at_any_size, keep):
    ids = [-LONG_MAX - 1, -65, -64, -1, 0, 63, 63, 64, LONG_MAX]
    candidates = [None, *ids, *range(-130, 130), LONG_MAX - 1, -LONG_MAX]
    df = create_local_df(
        spark, [("x", key) for key in candidates], "tag string, key long"
    )
    ids_df = create_local_df(spark, [(key,) for key in [*ids, None]], "key long")
    expected = [("x", key) for key in candidates if (key in ids) == keep]
    assert_rows_equal(filter_by_ids(df, ids_df, "key", keep=keep), expected)


@pytest.fixture(scope="module")
def compressed_ids(spark, tmp_path_factory):
    """Return two million IDs from files that compress below Spark's broadcast threshold."""
    path = str(tmp_path_factory.mktemp("compressed") / "ids")
    spark.range(2_000_000).toDF("key").write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


@pytest.mark.parametrize(("keep", "expected"), [(True, [0, 1]), (False, [-2, -1])])
def test_filter_by_ids_uses_bitmaps_for_highly_compressed_ids(
    spark, compressed_ids, keep, expected
):
    filtered_df = filter_by_ids(
        spark.range(-2, 2).toDF("key"), compressed_ids, "key", keep=keep
    )
    assert "id_bits" in plan_of(filtered_df)
    assert_rows_equal(filtered_df, zip(expected))


def test_skew_join_does_not_broadcast_highly_compressed_lookup(spark, compressed_ids):
    joined_df = skew_join(
        spark.range(-2, 2).toDF("key"), compressed_ids, ["key"], "left_semi"
    )
    assert "Broadcast" not in plan_of(joined_df)
    assert_rows_equal(joined_df, [(0,), (1,)])


def test_bitmaps_pack_64_consecutive_ids_per_row(spark):
    assert_rows_equal(
        build_id_bitmaps(spark.range(129), "id"), [(0, -1), (1, -1), (2, 1)]
    )


@pytest.mark.parametrize(
    "ids", [[], [None], [5], [3, 900, 901, 999], [-LONG_MAX - 1, 0, LONG_MAX]]
)
def test_id_range_filter_includes_ids_and_excludes_gaps(spark, ids):
    df = create_local_df(spark, zip({*range(1000), *ids}), "key long")
    range_filter = build_id_range_filter(
        create_local_df(spark, zip(ids), "key long"), "key"
    )
    assert_rows_equal(
        df.filter(range_filter), [(key,) for key in ids if key is not None]
    )


@pytest.mark.parametrize(("slots", "unique_rows"), [(2**27, 20_000 - 1), (1, 0)])
def test_duplicate_keys_are_never_classified_as_unique(
    skewed, monkeypatch, slots, unique_rows
):
    monkeypatch.setattr(joins, "_FILTER_SLOTS", slots)
    unique_df, candidates_df = split_duplicate_candidates(skewed, ["key"])
    assert unique_df.filter("key = 7").isEmpty()
    assert (unique_df.count(), candidates_df.count()) == (
        unique_rows,
        30_000 - unique_rows,
    )
