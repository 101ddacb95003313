"""The four engagement metrics, with their outlier reports and summary statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    zeroifnull,
)

from postpulse.functions import counters
from postpulse.functions.outlier_rules import (
    IQR_FACTOR,
    QUARTILE_RANK_ERROR,
    Z_THRESHOLD,
    iqr_bounds,
    is_iqr_outlier,
    is_z_outlier,
)
from postpulse.operators.ordering import sort_filtered_rows
from postpulse.operators.outliers import iqr_outliers, may_be_outlier, z_score_outliers
from postpulse.operators.statistics import Summary, stack_metrics, summarize
from postpulse.plans.merge import author_totals, posts_of
from postpulse.session import create_local_df
from postpulse.storage import materialize

METRIC_NAMES = (
    "likes_per_user",
    "likes_per_post",
    "likes_per_view",
    "likes_per_reaction",
)


@dataclass(frozen=True)
class Metric:
    """A metric held in ``column`` of the candidate ``rows``. Reports omit ``hidden`` columns."""

    name: str
    rows: DataFrame
    column: str
    hidden: tuple[str, ...] = ()

    def values(self) -> DataFrame:
        """Return the metric in long format: id columns, ``metric`` and ``metric_value``."""
        return stack_metrics(self.rows, {self.name: col(self.column)}, self._ids)

    def iqr_report(
        self,
        factor: float = IQR_FACTOR,
        *,
        relative_error: float = QUARTILE_RANK_ERROR,
        summary: Summary | None = None,
        ordered: bool = True,
    ) -> DataFrame:
        """Return the interquartile range (IQR) outliers, sorted by ``user_id`` if ``ordered``."""
        outliers = iqr_outliers(
            self.rows,
            self.column,
            factor,
            relative_error=relative_error,
            summary=summary,
        )
        return self._report(outliers, ordered)

    def z_score_report(
        self,
        threshold: float = Z_THRESHOLD,
        *,
        summary: Summary | None = None,
        ordered: bool = True,
    ) -> DataFrame:
        """Return the z-score outliers, sorted by ``user_id`` if ``ordered``."""
        outliers = z_score_outliers(self.rows, self.column, threshold, summary=summary)
        return self._report(outliers, ordered)

    def _report(self, outliers: DataFrame, ordered: bool) -> DataFrame:
        df = sort_filtered_rows(outliers, self._ids) if ordered else outliers
        return df.drop(*self.hidden)

    @property
    def _ids(self) -> list[str]:
        return [
            column for column in ("user_id", "post_id") if column in self.rows.columns
        ]


def likes_per_user(totals: DataFrame) -> Metric:
    """Build the likes-per-user metric. Materialize ``totals`` first; it is read at least twice."""
    return Metric(
        "likes_per_user", totals.select("user_id", "total_likes"), "total_likes"
    )


def likes_per_known_author(users: DataFrame, posts: DataFrame) -> Metric:
    """Build ``likes_per_user`` from the source tables, omitting users without a likes total."""
    totals = author_totals(posts_of(users, posts))
    return likes_per_user(materialize(totals.select("user_id", "total_likes").dropna()))


def likes_per_post(posts: DataFrame) -> Metric:
    """Build the likes-per-post metric. The standard reports pass only posts by known users."""
    return Metric(
        "likes_per_post", posts.select("user_id", "post_id", "likes"), "likes"
    )


def likes_per_view(posts: DataFrame) -> Metric:
    """Build the metric for each post's ratio of likes to views."""
    name = "likes_per_view"
    df = posts.select("user_id", "post_id", "likes", "views")
    return Metric(name, df.withColumn(name, counters.likes_per_view()), name)


def likes_per_reaction(posts: DataFrame) -> Metric:
    """Build the metric for each post's ratio of likes to reactions. Reports omit ``user_id``."""
    name = "likes_per_reaction"
    df = posts.select("user_id", "post_id", "likes", "dislikes")
    return Metric(
        name, df.withColumn(name, counters.likes_per_reaction()), name, ("user_id",)
    )


@dataclass(frozen=True)
class AllMetrics:
    """All four engagement metrics. Likes per post uses only the ``authored`` posts."""

    per_user: Metric
    authored: DataFrame
    posts: DataFrame

    @classmethod
    def of(cls, users: DataFrame, posts: DataFrame) -> Self:
        """Build all metrics from the users and posts tables."""
        return cls(likes_per_known_author(users, posts), posts_of(users, posts), posts)

    def values(self) -> DataFrame:
        """Union all metric values. Both ratios share one scan; user rows have null ``post_id``."""
        ratios = stack_metrics(
            self.posts, counters.like_ratios(), ["user_id", "post_id"]
        )
        per_post = ratios.unionByName(likes_per_post(self.authored).values())
        return per_post.unionByName(self.per_user.values(), allowMissingColumns=True)

    def summarize(self, relative_error: float = 0.0) -> dict[str, Summary]:
        """Compute summary statistics for every metric, including those with no values."""
        return summarize(self.values(), METRIC_NAMES, relative_error)

    def candidates(
        self,
        summaries: Mapping[str, Summary],
        factor: float,
        threshold: float = Z_THRESHOLD,
    ) -> DataFrame:
        """Return the ``values`` that may be outliers, joined with their metric's statistics."""
        likes_filter, view_filter, reaction_filter = (
            may_be_outlier(value, summaries[name], factor, threshold)
            for name, value in counters.post_metrics().items()
        )
        authored = self.authored.filter(likes_filter)
        posts = self.posts.filter(view_filter | reaction_filter)
        values = AllMetrics(self.per_user, authored, posts).values()
        return values.join(
            broadcast(build_statistics_table(values.sparkSession, summaries)), "metric"
        )


def build_statistics_table(
    spark: SparkSession, summaries: Mapping[str, Summary]
) -> DataFrame:
    """Convert ``summaries`` to a DataFrame with one row per metric."""
    return create_local_df(
        spark,
        [(name, *astuple(summary)) for name, summary in summaries.items()],
        "metric string, value_count bigint, mean double, stddev double, q1 double, q3 double",
    )


def exact_iqr_outliers(metrics: AllMetrics, factor: float = IQR_FACTOR) -> DataFrame:
    """Return the IQR outliers for all metrics, using exact quartiles."""
    q1, q3 = col("q1"), col("q3")
    return (
        metrics.candidates(metrics.summarize(), factor)
        .filter(is_iqr_outlier(col("metric_value"), q1, q3, factor))
        .withColumns(iqr_bounds(q1, q3, factor))
        .select(
            "metric", "user_id", "post_id", "metric_value", "upper_bound", "lower_bound"
        )
    )


def threshold_sweep(
    metrics: AllMetrics, factors: Sequence[float], thresholds: Sequence[float]
) -> DataFrame:
    """Count the outliers per metric for each IQR factor and z-score threshold.

    All settings are evaluated in one scan over the posts flagged by the most sensitive settings.
    """
    value, q1, q3, mean, stddev = map(
        col, ("metric_value", "q1", "q3", "mean", "stddev")
    )
    conditions = {("iqr", float(f)): is_iqr_outlier(value, q1, q3, f) for f in factors}
    conditions |= {
        ("z_score", float(t)): is_z_outlier(value, mean, stddev, t) for t in thresholds
    }
    summaries = metrics.summarize()
    counts = (
        metrics.candidates(summaries, min(factors), min(thresholds))
        .groupBy("metric")
        .agg(array(*map(count_if, conditions.values())).alias("counts"))
    )
    result_structs = [
        struct(
            lit(method).alias("method"),
            lit(setting).alias("setting"),
            "value_count",
            zeroifnull(col("counts")[index]).alias("outlier_count"),
        )
        for index, (method, setting) in enumerate(conditions)
    ]
    joined = build_statistics_table(counts.sparkSession, summaries).join(
        counts, "metric", "left"
    )
    return joined.select("metric", inline(array(result_structs)))
