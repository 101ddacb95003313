"""Validate fitted models against NumPy, brute force, and unlabeled injected anomalies."""

import random
from datetime import timedelta
from itertools import product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from postpulse import storage
from postpulse.jobs.common_sql import TABLES
from postpulse.jobs.models import (
    learned_author_anomaly_scores,
    user_engagement_clusters,
)
from postpulse.operators.kmeans import cluster
from postpulse.plans.models import (
    cluster_authors,
    find_regression_outliers,
    find_multivariate_outliers,
)
from postpulse.session import create_local_df
from tests.awkward import INT_MAX, START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    append_parquet_file,
    plan_of,
    collect_rows,
)


def make_posts_df(spark, counters):
    schema = "post_id long, user_id long, views int, likes int, dislikes int"
    return create_local_df(
        spark, [(n, 1, *counts) for n, counts in enumerate(counters)], schema
    )


@pytest.mark.parametrize(
    "counters",
    [
        [(5, 1, 0)],
        [(7, n**4, n) for n in range(60)],
        [(n**4, 7, n) for n in range(60)],
        [(n, (n + 1) ** 2 - 1, n % 7) for n in range(900)],
    ],
    ids=["one post", "same views", "same likes", "exact fit"],
)
def test_degenerate_data_has_no_outliers(spark, counters):
    posts = make_posts_df(spark, counters)
    assert_rows_equal(find_regression_outliers(posts, threshold=0), [])
    assert_rows_equal(find_multivariate_outliers(posts, cutoff=0), [])


def test_regression_flags_single_deviation_from_exact_fit(spark):
    posts = make_posts_df(
        spark, [(10**8, 10**8 + 1, 0)] + [(n**2, n**2, 0) for n in range(9000)]
    )
    assert collect_rows(find_regression_outliers(posts).select("post_id")) == [(0,)]


def test_mahalanobis_distances_match_numpy_and_flag_multivariate_outlier(spark):
    rng = np.random.default_rng(1)
    baseline = (
        rng.lognormal(6, 1, (500, 1)) * [10, 1, 0.1] * rng.lognormal(0, 0.1, (500, 3))
    )
    counters = np.vstack([[1500, 1000, 40], baseline.astype(int)])
    centered = np.log1p(counters) - np.log1p(counters).mean(axis=0)
    distances = (centered @ np.linalg.inv(np.cov(centered.T)) * centered).sum(axis=1)
    assert (
        distances.argmax() == 0
        and (abs(centered[0]) < 1.5 * centered.std(axis=0)).all()
    )

    outliers = find_multivariate_outliers(
        make_posts_df(spark, [*counters.tolist(), (-1, 5, 5), (5, None, 5)])
    )
    expected = [
        (n, distance)
        for n, distance in enumerate(distances.tolist())
        if distance >= 14.16
    ]
    assert_rows_equal(outliers.select("post_id", "squared_distance"), expected)


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_wssse(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def compute_best_wssse(points, restarts=100):
    rng, costs = np.random.default_rng(9), []
    for _ in range(restarts):
        labels = (
            ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(30):
            labels = squared_distances_to_centroids(points, labels).argmin(axis=1)
        costs.append(compute_wssse(points, labels))
    return min(costs)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_converge_with_near_optimal_wssse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = user_engagement_clusters(spark, data_dir)
    profiles_query = f"""
        WITH {TABLES}
        SELECT user_id, count(*) AS post_count, avg(views) AS mean_views, avg(likes) AS mean_likes,
            avg(dislikes) AS mean_dislikes
        FROM merged WHERE views >= 0 AND likes >= 0 AND dislikes >= 0 GROUP BY user_id"""
    assert_matches_sql(result.drop("segment"), profiles_query, data_dir)

    profiles = np.array(collect_rows(result.drop("user_id")))
    log_features = np.log1p(profiles[:, :4])
    labels = profiles[:, 4].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0, ddof=1
    )
    assert set(labels) == set(range(5))
    assert (
        squared_distances_to_centroids(points, labels).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert compute_wssse(points, labels) <= 1.05 * compute_best_wssse(points)


def test_clustering_does_not_broadcast_large_users_table(spark, tmp_path):
    path = str(tmp_path / "many_users")
    spark.range(2_000_000).toDF("user_id").write.parquet(path, compression="zstd")
    posts = make_posts_df(spark, [(10, 2, 1), (30, 4, 1)])
    posts = posts.union(posts.withColumn("user_id", lit(-1)))
    with patch.object(storage, "_store", wraps=storage._store) as store_spy:
        segments = cluster_authors(spark.read.parquet(path), posts, k=1)
    plans = [plan_of(call.args[0]) for call in store_spy.call_args_list]
    (users_scan_plan,) = [plan for plan in plans if "many_users" in plan]
    assert "BroadcastExchange" not in users_scan_plan
    assert_rows_equal(segments, [(1, 2, 20.0, 3.0, 1.0, 0)])


def cluster_values(spark, values, k):
    df = create_local_df(spark, enumerate(values), "n int, x double")
    labeled_df = df.select("n", cluster(df, [col("x"), lit(0.0)], k))
    return np.array([label for _, label in sorted(collect_rows(labeled_df))])


def test_clustering_small_input_matches_brute_force_optimum(spark):
    values = [-2, -1.9, -0.4, 0, 0.5, 0.6, 1.1, 2.1]
    points = np.array(values)[:, None]
    best_wssse = min(
        compute_wssse(points, np.array(labels))
        for labels in product(range(3), repeat=8)
    )
    assert compute_wssse(points, cluster_values(spark, values, 3)) == pytest.approx(
        best_wssse
    )


@pytest.mark.parametrize(
    "distinct", [[0.1], [0.1, 0.7, -0.3], [0, 1e-9, 2e-9, 3e-9, 1]]
)
def test_assigns_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    values = distinct * 7
    labels = cluster_values(spark, values, 5)
    assert len(set(labels)) == len(set(zip(values, labels))) == len(distinct)


def test_injected_anomalies_rank_highest(spark, tmp_path):
    rng, posts, readings = random.Random(4), [], []
    injected_anomalies = {
        1: "like_rate",
        2: "like_rate",
        3: "largest_burst",
        4: "largest_purge",
    }
    for user_id in range(400):
        for _ in range(rng.randint(1, 12)):
            views = int(rng.lognormvariate(8, 1))
            boost = 30 if injected_anomalies.get(user_id) == "like_rate" else 1
            likes = int(views * rng.lognormvariate(-2.5, 0.3) * boost)
            reactions = {
                "likes": likes,
                "dislikes": int(likes * rng.uniform(0.05, 0.2)),
            }
            posts.append((len(posts), user_id, views, reactions))
        likes_factor = {"largest_burst": 9, "largest_purge": 0.1}.get(
            injected_anomalies.get(user_id), 1
        )
        for hour, growth in enumerate([1, rng.uniform(1, 5)]):
            new_reactions = reactions | {
                "likes": int(likes * growth * likes_factor**hour)
            }
            timestamp = START + timedelta(hours=hour)
            new_views = int(views * growth)
            readings.append(
                (
                    len(readings),
                    len(posts) - 1,
                    user_id,
                    new_views,
                    new_reactions,
                    timestamp,
                    timestamp,
                )
            )
    invalid_posts = [(-1, 5, 10, {"likes": INT_MAX, "dislikes": 0}), (-2, 6, -1, None)]
    append_parquet_file(
        tmp_path, "raw_users", [(user_id, *[None] * 5) for user_id in range(401)]
    )
    append_parquet_file(tmp_path, "raw_posts", posts + invalid_posts)
    append_parquet_file(tmp_path, "post_refetches", readings * 2)

    scores = learned_author_anomaly_scores(spark, str(tmp_path))
    assert_rows_equal(scores.select("suspicion_rank"), zip(range(1, 402)))
    top_authors = scores.filter("suspicion_rank <= 4")
    assert_rows_equal(
        top_authors.select("user_id", "main_signal"), injected_anomalies.items()
    )


def test_bursts_after_initial_load_and_on_new_posts_outrank_single_popular_post(
    spark, tmp_path
):
    def make_counters(views, likes):
        return views, {"likes": likes, "dislikes": 10}

    rng = random.Random(5)
    one_hour_later = START + timedelta(hours=1)
    posts = [
        (n, 10 + n % 90, *make_counters(1000, rng.randint(70, 130)))
        for n in range(10, 500)
    ]
    posts += [(1, 1, *make_counters(1000, 95)), (3, 3, *make_counters(1000, 900))]
    readings = [
        (1, 1, 1, *make_counters(1001, 900_000), START, START),
        (2, 2, 2, *make_counters(100, 10), START, START),
        (3, 2, 2, *make_counters(101, 900_000), one_hour_later, one_hour_later),
    ]
    append_parquet_file(
        tmp_path, "raw_users", [(user_id, *[None] * 5) for user_id in range(100)]
    )
    append_parquet_file(tmp_path, "raw_posts", posts)
    append_parquet_file(tmp_path, "post_refetches", readings)
    scores = learned_author_anomaly_scores(spark, str(tmp_path)).orderBy(
        "suspicion_rank"
    )
    ranking = [user_id for (user_id,) in collect_rows(scores.select("user_id"))]
    assert sorted(ranking) == list(range(100)) and set(ranking[:2]) == {1, 2}


def test_anomaly_scores_meet_auc_threshold_on_held_out_reviews(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.01")
    reviews = spark.read.parquet(str(data_dir / "account_reviews.parquet")).filter(
        "held_out"
    )
    scored_reviews = learned_author_anomaly_scores(spark, str(data_dir)).join(
        reviews, "user_id"
    )
    positive_scores, negative_scores = (
        np.array(collect_rows(scored_reviews.filter(condition).select("anomaly_score")))
        for condition in ("manipulated", "NOT manipulated")
    )
    assert (positive_scores > negative_scores.T).mean() > 0.8


def test_models_handle_edge_cases_and_empty_input(
    spark, as_if_huge, awkward_dir, empty_dir
):
    scores = collect_rows(
        learned_author_anomaly_scores(spark, awkward_dir).select("anomaly_score")
    )
    assert scores and np.isfinite(scores).all()
    assert_rows_equal(learned_author_anomaly_scores(spark, empty_dir), [])
    assert_rows_equal(user_engagement_clusters(spark, empty_dir), [])
