"""Data quality checks: invalid counters, duplicates, unknown authors and control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    collate,
    count,
    count_if,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from postpulse.functions.counters import (
    SATURATED_COUNTER_VALUE,
    are_valid_counters,
    consistency_flags,
    is_inconsistent,
)
from postpulse.operators.joins import filter_by_ids, build_id_bitmaps, skew_join
from postpulse.operators.ordering import sort_filtered_rows
from postpulse.operators.ranking import latest_per_key
from postpulse.operators.skew import split_hot_groups, repartition_by_group
from postpulse.plans.merge import author_totals, find_orphan_posts
from postpulse.schemas import COUNTER_COLUMNS, POST_COLUMNS, READING_ORDER
from postpulse.session import run_all_concurrently
from postpulse.storage import materialize

_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def likes_over_views(posts: DataFrame) -> DataFrame:
    """Return posts with more likes than views, sorted by ``user_id``."""
    flagged_posts = posts.filter(consistency_flags()["likes_over_views"])
    report = flagged_posts.select("user_id", "post_id", "likes", "views")
    return sort_filtered_rows(report, ["user_id", "post_id"])


def reactions_over_views(posts: DataFrame) -> DataFrame:
    """Return posts whose likes plus dislikes exceed their views, sorted by ``user_id``."""
    flagged_posts = posts.filter(consistency_flags()["reactions_over_views"])
    report = flagged_posts.select("user_id", "post_id", "likes", "dislikes", "views")
    return sort_filtered_rows(report, ["user_id", "post_id"])


def posts_for_review(users: DataFrame, posts: DataFrame, texts: DataFrame) -> DataFrame:
    """Return inconsistent posts with their author's name and each distinct text, where available.

    Texts are filtered to these few posts first, to avoid deduplicating every post body.
    """
    flagged_posts = materialize(posts.filter(is_inconsistent()))
    names, texts = users.select("user_id", "first_name", "last_name"), texts.drop(
        "user_id"
    )
    posts_with_names, matched_texts = run_all_concurrently(
        posts.sparkSession,
        lambda: materialize(skew_join(flagged_posts, names, ["user_id"], "left")),
        lambda: materialize(filter_by_ids(texts, flagged_posts, "post_id").distinct()),
    )
    return skew_join(posts_with_names, matched_texts, ["post_id"], "left").select(
        *POST_COLUMNS, "first_name", "last_name", "title", "body"
    )


def recheck_inconsistent_posts(posts: DataFrame, readings: DataFrame) -> DataFrame:
    """Report whether each inconsistent post is still inconsistent in its latest reading, if any."""
    flagged_ids = posts.filter(is_inconsistent()).select("post_id").distinct()
    latest_readings = latest_per_key(readings, ["post_id"], READING_ORDER)
    outcome = (
        when(col("fetched_at").isNull(), "not_refetched")
        .when(is_inconsistent(), "persists")
        .otherwise("resolved")
    )
    return flagged_ids.join(latest_readings, "post_id", "left").select(
        "post_id", outcome.alias("outcome"), *COUNTER_COLUMNS, "fetched_at"
    )


def summarize_duplicate_posts(posts: DataFrame) -> DataFrame:
    """Return the row count, version count and overcounted likes of each duplicated post."""

    def summarize(df: DataFrame) -> DataFrame:
        versions = df.groupBy(*POST_COLUMNS).agg(count("*").alias("copies"))
        return versions.groupBy("post_id").agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("version_count"),
            (F.sum(col("likes") * col("copies")) - F.max("likes")).alias(
                "surplus_likes"
            ),
        )

    # Most ids occur once and gain nothing from pre-aggregation; both aggregations share a shuffle.
    summary = split_hot_groups(
        posts,
        ["post_id"],
        ordinary=lambda df: summarize(repartition_by_group(df, ["post_id"])),
        hot=summarize,
    )
    return summary.filter(col("row_count") > 1)


def summarize_counter_faults(posts: DataFrame) -> DataFrame:
    """Report each counter's null, negative and saturated rows, and its raw and valid-only means."""

    def profile_counter(counter: str) -> Column:
        value = col(counter)
        return struct(
            lit(counter).alias("counter"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("missing_rows"),
            count_if(value < 0).alias("negative_rows"),
            count_if(value == SATURATED_COUNTER_VALUE).alias("stuck_rows"),
            avg(value).alias("mean"),
            avg(when(are_valid_counters(counter), value)).alias("sound_mean"),
        )

    profiles = posts.agg(
        array(*map(profile_counter, COUNTER_COLUMNS)).alias("profiles")
    )
    return profiles.select(inline("profiles"))


def unknown_authors(
    users: DataFrame, posts: DataFrame, user_readings: DataFrame
) -> DataFrame:
    """Return totals for authors missing from ``users``, with their first refetch time, if any."""
    first_seen = user_readings.groupBy("user_id").agg(
        F.min("fetched_at").alias("found_at")
    )
    return author_totals(find_orphan_posts(users, posts)).join(
        first_seen, "user_id", "left"
    )


def stray_city_spellings(users: DataFrame) -> DataFrame:
    """Return city name variants that differ only in case, surrounding whitespace or Unicode form.

    The most frequent spelling is canonical and is not reported. Ties go to the first in code point
    order.
    """
    spellings = (
        users.groupBy("city")
        .agg(count("*").alias("user_count"))
        .withColumn(
            "name", collate(regexp_replace("city", _TRIM_PATTERN, ""), "UNICODE_CI")
        )
    )
    canonical_spellings = spellings.groupBy("name").agg(
        F.min(struct(-col("user_count"), "city"))["city"].alias("usual_spelling"),
        F.sum("user_count").alias("users_of_all_spellings"),
    )
    is_variant = col("city") != col("usual_spelling")
    return spellings.join(canonical_spellings, "name").filter(is_variant).drop("name")


def compute_control_totals(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row of totals reconciling the merged table to its inputs, without building it."""
    aggregates = count("*").alias("posts"), F.sum("likes").alias("likes")
    authors = posts.groupBy("user_id").agg(*aggregates)
    joined = users.select("user_id", lit(True).alias("known")).join(
        authors, "user_id", "full"
    )
    id_counts = build_id_bitmaps(posts, "post_id").select(
        bit_count("id_bits").alias("ids")
    )

    is_known = col("known").isNotNull()
    is_active = col("posts").isNotNull()
    inactive_count = count_if(is_known & ~is_active)
    matched_count = zeroifnull(F.sum(when(is_known, col("posts"))))
    metrics = {
        "user_rows": count_if(is_known),
        "active_users": count_if(is_known & is_active),
        "inactive_users": inactive_count,
        "post_rows": F.sum("posts"),
        "distinct_posts": F.sum("ids"),
        "matched_post_rows": matched_count,
        "orphan_post_rows": F.sum(when(~is_known, col("posts"))),
        "merged_rows": matched_count + inactive_count,
        "matched_likes": F.sum(when(is_known, col("likes"))),
        "orphan_likes": F.sum(when(~is_known, col("likes"))),
    }
    combined = joined.unionByName(id_counts, allowMissingColumns=True)
    return combined.agg(
        *[zeroifnull(metric).alias(name) for name, metric in metrics.items()]
    )
