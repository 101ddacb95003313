"""Compare top-k and outlier reports between two snapshots (editions) of the data."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, when

from postpulse.plans.datasets import get_dataset_builders
from postpulse.plans.metrics import METRIC_NAMES
from postpulse.session import run_all_concurrently

COMPARED_REPORTS = (
    "top_10_posts",
    "top_liked_users",
    *(f"{metric}_{rule}" for metric in METRIC_NAMES for rule in ("iqr", "z_score")),
)

type Edition = tuple[DataFrame, DataFrame]


def diff_reports(earlier: Edition, later: Edition) -> DataFrame:
    """Return the entries added to or removed from each report between two snapshots.

    Statistics are computed per snapshot. Quartiles are exact to avoid spurious differences.
    """
    spark = earlier[0].sparkSession
    before, after = run_all_concurrently(
        spark,
        partial(_build_report_entries, *earlier),
        partial(_build_report_entries, *later),
    )
    return (
        before.withColumn("is_later", lit(False))
        .union(after.withColumn("is_later", lit(True)))
        .groupBy("report", "entry_id")
        .agg(
            bool_and("is_later").alias("entered"),
            bool_and(~col("is_later")).alias("left"),
        )
        .filter(col("entered") | col("left"))
        .withColumn("change", when(col("entered"), "entered").otherwise("left"))
        .select("report", "entry_id", "change")
    )


def _build_report_entries(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each report's post ids, or its user ids if it has no ``post_id`` column."""
    builders = get_dataset_builders(
        users, posts, relative_error=0, ordered_outliers=False, top_from_suspects=True
    )

    def get_entries(report: str) -> DataFrame:
        df = builders[report]()
        entry_id = col("post_id" if "post_id" in df.columns else "user_id")
        return df.select(lit(report).alias("report"), entry_id.alias("entry_id"))

    return reduce(DataFrame.union, map(get_entries, COMPARED_REPORTS))
