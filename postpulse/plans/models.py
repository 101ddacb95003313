"""Outlier detection, clustering and anomaly scoring with models fitted to the input data.

Counters are heavy-tailed, so every model works on log-transformed values.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from postpulse.functions.counters import are_non_negative, are_valid_counters
from postpulse.functions.outlier_rules import Z_THRESHOLD, z_score
from postpulse.operators.fitting import Gaussian, fit_gaussian, fit_linear_regression
from postpulse.operators.kmeans import cluster
from postpulse.operators.ordering import with_row_numbers, with_previous_value
from postpulse.operators.statistics import compute_moments
from postpulse.plans.merge import posts_of
from postpulse.schemas import COUNTER_COLUMNS, READING_ORDER
from postpulse.storage import materialize

# Squared Mahalanobis distance in three dimensions with the tail probability of three sigma in one.
DISTANCE_CUTOFF = 14.16

# Signals are log ratios. Each has a minimum standard deviation, below which differences are noise.
SIGNAL_NOISE_FLOORS = {
    "posting_volume": 0.1,
    "like_rate": 0.1,
    "approval": 0.1,
    "largest_excess": 0.1,
    "largest_burst": 0.2,
    "largest_purge": 0.4,
}

_NUM_REFITS = 2
# The 99th percentile of the chi-squared distribution, with one degree of freedom per signal.
_INLIER_DISTANCE_CUTOFF = 15.09
# Smoothing priors: average posts added to every author, and a pseudocount added to every counter.
_PRIOR_POSTS = 5
_PRIOR_COUNT = 3.0


def find_regression_outliers(
    posts: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return posts with large residuals in a log-log regression of likes on views."""
    valid_posts = posts.filter(are_non_negative("views", "likes")).drop("dislikes")
    x, y = _log_count("views"), _log_count("likes")
    model = fit_linear_regression(valid_posts, x, y)
    metrics = (
        (model.slope, model.intercept, model.residual_z_score(x, y))
        if model
        else (None,) * 3
    )
    names = ("slope", "intercept", "residual_z_score")
    scored = valid_posts.withColumns(
        {n: lit(m).cast("double") for n, m in zip(names, metrics)}
    )
    return scored.filter(F.abs("residual_z_score") >= threshold)


def find_multivariate_outliers(
    posts: DataFrame, cutoff: float = DISTANCE_CUTOFF
) -> DataFrame:
    """Return posts that are outliers by Mahalanobis distance over their three counters."""
    valid_posts = posts.filter(are_non_negative(*COUNTER_COLUMNS))
    features = [_log_count(counter) for counter in COUNTER_COLUMNS]
    model = fit_gaussian(valid_posts, features)
    if model is None or model.is_singular:
        distance = lit(None).cast("double")
    else:
        distance = model.squared_distance(model.offsets(features))
    return valid_posts.filter(distance >= cutoff).withColumn(
        "squared_distance", distance
    )


def cluster_authors(users: DataFrame, posts: DataFrame, k: int = 5) -> DataFrame:
    """Cluster known authors by their number of posts and their posts' mean counters."""
    profiles = materialize(
        posts_of(users, posts.filter(are_non_negative(*COUNTER_COLUMNS)))
        .groupBy("user_id")
        .agg(
            count("*").alias("post_count"),
            *[avg(counter).alias(f"mean_{counter}") for counter in COUNTER_COLUMNS],
        )
    )
    features = {name: _log_count(name) for name in profiles.columns[1:]}
    scaled_features = [
        zeroifnull(z_score(features[name], moments.mean, moments.stddev))
        for name, moments in compute_moments(profiles, features).items()
    ]
    return profiles.withColumn("segment", cluster(profiles, scaled_features, k))


def author_signals(
    users: DataFrame, posts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute every known user's anomaly signals from each post's initial load and refetches.

    The signals are the keys of ``SIGNAL_NOISE_FLOORS``. ``like_rate`` and ``approval`` measure how
    far the log ratios of likes to views and to dislikes exceed the means over all posts. They are
    shrunk toward 0 to limit the influence of a single post. ``largest_excess`` is the largest
    margin by which one post exceeds the author's baseline in both ratios. ``largest_burst`` and
    ``largest_purge`` are the largest increase and decrease in a post's likes between consecutive
    readings that view growth doesn't explain: purchased likes arrive without views and are removed
    once detected. Null, negative and saturated counters are source errors and are excluded.
    """
    ratios = {"like_rate": "views", "approval": "dislikes"}
    post_signals = materialize(
        _steps(posts, readings)
        .groupBy("post_id", "user_id")
        .agg(
            *[
                avg(_smoothed_log("likes") - _smoothed_log(denom)).alias(name)
                for name, denom in ratios.items()
            ],
            F.max("step").alias("largest_burst"),
            F.max(-col("step")).alias("largest_purge"),
        )
    )
    global_means = post_signals.agg(*[zeroifnull(avg(name)) for name in ratios]).first()
    deviations = {name: col(name) - mean for name, mean in zip(ratios, global_means)}
    min_deviation = least(*deviations.values())
    authors = post_signals.groupBy("user_id").agg(
        log1p(count("*")).alias("posting_volume"),
        *[
            _shrunk_mean(deviation).alias(name)
            for name, deviation in deviations.items()
        ],
        (F.max(min_deviation) - _shrunk_mean(min_deviation)).alias("largest_excess"),
        F.max("largest_burst").alias("largest_burst"),
        F.max("largest_purge").alias("largest_purge"),
    )
    peak_signals = [name for name in SIGNAL_NOISE_FLOORS if name.startswith("largest")]
    all_users = (
        users.select("user_id")
        .join(authors, "user_id", "left")
        .fillna(0.0, list(SIGNAL_NOISE_FLOORS))
    )
    return all_users.withColumns(
        {name: greatest(name, lit(0.0)) for name in peak_signals}
    )


def score_authors(signals: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_signal`` and ``suspicion_rank`` to ``author_signals``.

    The score is the Mahalanobis distance from the inlier distribution. Only positive deviations
    count, so low posting volume or few likes don't make an author anomalous.
    """
    signals = materialize(signals)
    features = [col(name) for name in SIGNAL_NOISE_FLOORS]
    model = _fit_robust_gaussian(signals, features)
    score = lit(0.0)
    main_signal = lit(None).cast("string")
    if model:
        positive_offsets = [
            greatest(offset, lit(0.0)) for offset in model.offsets(features)
        ]
        stddevs = np.sqrt(model.covariance.diagonal()).tolist()
        z_scores = [
            struct((offset / stddev).alias("strength"), lit(name).alias("signal"))
            for name, offset, stddev in zip(
                SIGNAL_NOISE_FLOORS, positive_offsets, stddevs
            )
        ]
        score = sqrt(model.squared_distance(positive_offsets))
        main_signal = when(score > 0, greatest(*z_scores)["signal"])
    scored = signals.withColumns({"anomaly_score": score, "main_signal": main_signal})
    ranked = with_row_numbers(scored, [desc("anomaly_score"), "user_id"])
    return ranked.withColumnRenamed("row_number", "suspicion_rank").drop("group_size")


def _fit_robust_gaussian(signals: DataFrame, features: list[Column]) -> Gaussian | None:
    """Fit a Gaussian to all authors, then refit on inliers so outliers can't mask each other."""
    model = None
    inliers = signals
    variance_floor = np.diag(list(SIGNAL_NOISE_FLOORS.values())) ** 2
    for _ in range(1 + _NUM_REFITS):
        gaussian = fit_gaussian(inliers, features)
        if gaussian is None:
            break
        model = replace(gaussian, covariance=gaussian.covariance + variance_floor)
        inliers = signals.filter(
            model.squared_distance(model.offsets(features)) <= _INLIER_DISTANCE_CUTOFF
        )
    return model


def _steps(posts: DataFrame, readings: DataFrame) -> DataFrame:
    """Return every valid reading, including the initial load, with its unexplained change in likes.

    ``step`` is the log ratio of the likes to the nearest value in the expected range, which runs
    from the previous like count to that count scaled by the growth in views.
    """
    versions = (
        posts.unionByName(readings, allowMissingColumns=True)
        .filter(are_valid_counters(*COUNTER_COLUMNS))
        .select(
            "post_id",
            "user_id",
            *READING_ORDER,
            struct(*COUNTER_COLUMNS).alias("counters"),
        )
    )
    order_by = [*READING_ORDER, "counters", "user_id"]
    lagged = with_previous_value(versions, "counters", order_by, ["post_id"])
    like_growth, view_growth = (
        _smoothed_log(f"counters.{c}") - _smoothed_log(f"previous.{c}")
        for c in ("likes", "views")
    )
    explained = greatest(least(like_growth, view_growth), lit(0.0))
    return lagged.select(
        "post_id", "user_id", "counters.*", (like_growth - explained).alias("step")
    )


def _shrunk_mean(value: Column) -> Column:
    return F.sum(value) / (count("*") + _PRIOR_POSTS)


def _smoothed_log(column: str) -> Column:
    return log(col(column) + _PRIOR_COUNT)


def _log_count(column: str) -> Column:
    return log(col(column) + 1.0)
