"""Row filtering and pagination."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from postpulse.operators.ordering import with_row_numbers

# Spark's built-in offset collects the skipped rows in one task, so it only suits small offsets.
_SHALLOW_PAGINATION_ROWS = 10_000


def filter_by_fields(df: DataFrame, conditions: Mapping[str, object]) -> DataFrame:
    """Return the rows that match all equality ``conditions``. Nested fields are supported.

    The predicates are pushed down to the file scan. Null never matches.
    """
    for field, value in conditions.items():
        df = df.filter(col(field) == lit(value))
    return df


def paginate(
    df: DataFrame, order_by: Sequence[str], skip: int, limit: int
) -> DataFrame:
    """Return up to ``limit`` rows after the first ``skip``, sorted ascending with nulls last."""
    if skip < 0 or limit < 0:
        raise ValueError("skip and limit must not be negative")
    sort_cols = [asc_nulls_last(column) for column in order_by]
    if skip + limit <= _SHALLOW_PAGINATION_ROWS:
        return df.orderBy(*sort_cols).offset(skip).limit(limit)
    in_page = col("row_number").between(skip + 1, skip + limit)
    return (
        with_row_numbers(df, sort_cols)
        .filter(in_page)
        .orderBy("row_number")
        .select(df.columns)
    )
