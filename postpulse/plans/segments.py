"""Evaluate any number of saved user filters in a single pass over the users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    explode,
    least,
    lit,
    transform,
    when,
)

from postpulse.plans.merge import user_totals
from postpulse.plans.reports import ACTIVITY_COLUMNS, activity_aggregates

# Maps each supported filter field to its column name.
FILTER_FIELDS = {
    "first_name": "first_name",
    "last_name": "last_name",
    "gender": "gender",
    "status": "status",
    "address.city": "city",
    "address.state": "state",
}

_MAX_LITERAL_VALUES = 1000


def activity_by_filter(
    accounts: DataFrame, posts: DataFrame, conditions: DataFrame
) -> DataFrame:
    """Aggregate users, posts and likes for the segment matching each filter in ``conditions``.

    Each filter is encoded as a pattern: the required value for constrained fields, and null for
    the rest. Users are aggregated by each combination of fields in use (at most 63), and every
    filter is then matched to its group by an equi-join. This avoids a user-by-filter cross join.
    """
    patterns = _build_filter_patterns(conditions)
    field_mask = transform("pattern", lambda value: value.isNotNull())
    distinct_masks = (
        patterns.dropna(subset="pattern").select(field_mask).distinct().collect()
    )
    user_patterns = array(*[_build_user_pattern(mask) for (mask,) in distinct_masks])
    segments = (
        user_totals(_nullify_unmatched_values(accounts, conditions), posts)
        .groupBy(*FILTER_FIELDS.values())
        .agg(*activity_aggregates())
        .withColumn("pattern", explode(user_patterns.cast("array<array<string>>")))
        .filter(col("pattern").isNotNull())
        .groupBy("pattern")
        .agg(*[F.sum(metric).alias(metric) for metric in ACTIVITY_COLUMNS])
    )
    default_counts = {"user_count": 0, "inactive_users": 0, "total_posts": 0}
    return (
        patterns.join(segments, "pattern", "left")
        .drop("pattern")
        .fillna(default_counts)
    )


def _nullify_unmatched_values(accounts: DataFrame, conditions: DataFrame) -> DataFrame:
    """Set values that no filter references to null, to reduce grouping cardinality.

    This is only an optimization, and is skipped if there are too many values to inline in the plan.
    """
    filter_values = conditions.select("field_name", "field_value").dropna().distinct()
    pairs = filter_values.take(_MAX_LITERAL_VALUES + 1)
    if len(pairs) > _MAX_LITERAL_VALUES:
        return accounts
    for field, column in FILTER_FIELDS.items():
        is_referenced = col(column).isin(
            [value for name, value in pairs if name == field]
        )
        accounts = accounts.withColumn(column, when(is_referenced, col(column)))
    return accounts


def _build_filter_patterns(conditions: DataFrame) -> DataFrame:
    """Build each filter's ``pattern``; null for unknown fields, nulls or conflicting values."""
    name = col("field_name")
    value = col("field_value")
    field_values = [when(name == field, value) for field in FILTER_FIELDS]
    min_values = array(*map(F.min, field_values))
    max_values = array(*map(F.max, field_values))
    is_satisfiable = bool_and(name.isin(*FILTER_FIELDS) & value.isNotNull()) & (
        min_values == max_values
    )
    return conditions.groupBy("filter_id").agg(
        when(is_satisfiable, min_values).alias("pattern")
    )


def _build_user_pattern(field_mask: list[bool]) -> Column:
    """Build a user's pattern for the fields in ``field_mask``; null if any of them is null."""
    columns = [
        col(c) if used else None for c, used in zip(FILTER_FIELDS.values(), field_mask)
    ]
    all_non_null = least(lit(True), *[c.isNotNull() for c in columns if c is not None])
    return when(all_non_null, array(*map(lit, columns)))
