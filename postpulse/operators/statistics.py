"""Column summary statistics: count, mean, standard deviation and quartiles.

Quartiles are computed without sorting or shuffling the values. The first scan builds a histogram
to locate the bucket containing each quartile. Later scans subdivide only that bucket until it is
precise enough. Approximate quartiles usually take one scan and exact quartiles one to three. In
both cases the result is independent of partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    floor,
    lit,
    log,
    rint,
    shiftright,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)
from pyspark.sql.types import DataType, IntegralType

# These bound the histogram size regardless of row count. Values spanning the full 64-bit range
# fill 358,000 buckets; real counters fill about a tenth of that.
_BUCKETS_PER_LOG_UNIT = 4096
_BUCKETS_PER_SPLIT = 16384


@dataclass(frozen=True)
class Summary:
    """Statistics of a metric's non-null values. ``stddev`` is the sample standard deviation."""

    count: int = 0
    mean: float | None = None
    stddev: float | None = None
    q1: float | None = None
    q3: float | None = None


def stack_metrics(
    df: DataFrame, metrics: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot metrics into ``id_cols``, ``metric`` and ``metric_value``, dropping null values."""
    wide = df.select(
        *id_cols, *[v.cast("double").alias(name) for name, v in metrics.items()]
    )
    if len(metrics) == 1:
        # Unlike unpivot, a projection allows filters on the value to be pushed down through joins.
        (name,) = metrics
        stacked = wide.select(
            *id_cols, lit(name).alias("metric"), col(name).alias("metric_value")
        )
    else:
        stacked = wide.unpivot(list(id_cols), list(metrics), "metric", "metric_value")
    return stacked.dropna(subset="metric_value")


def sample_stddev(value: Column, data_type: DataType) -> Column:
    """Build a sample standard deviation aggregate, correcting rounding that could flip a check.

    Constant values give exactly 0. For integers, n(n-1) times the variance is also an integer,
    so rounding that product removes the floating-point error that depends on row order.
    """
    variance = var_samp(value)
    if isinstance(data_type, IntegralType):
        num_pairs = F.count(value).cast("double") * (F.count(value) - 1)
        variance = try_divide(rint(variance * num_pairs), num_pairs)
    return sqrt(variance) * (F.min(value) < F.max(value)).cast("int")


def compute_moments(df: DataFrame, metrics: Mapping[str, Column]) -> dict[str, Summary]:
    """Compute each metric's count, mean and standard deviation in one scan, without quartiles."""
    values = df.select(*[value.alias(name) for name, value in metrics.items()])
    aggs = [
        struct(F.count(name), avg(name), sample_stddev(col(name), field.dataType))
        for name, field in zip(metrics, values.schema)
    ]
    return {
        name: Summary(*row) for name, row in zip(metrics, values.agg(*aggs).first())
    }


def summarize(
    df: DataFrame, metric_names: Sequence[str], relative_error: float = 0.0
) -> dict[str, Summary]:
    """Compute summary statistics for ``metric_names`` from the output of ``stack_metrics``.

    For n values, the quartiles are at ascending ranks ceil(n/4) and ceil(3n/4), with a tolerance
    of ``relative_error`` times n ranks. Only bounded-size histograms are collected to the driver.
    """
    if not 0 <= relative_error < 0.25:
        raise ValueError("relative_error must be at least 0 and below 0.25")
    summaries = dict.fromkeys(metric_names, Summary())
    searches = {}
    for name, buckets in _log_histograms(df, metric_names).items():
        summaries[name] = _merge_bucket_moments(buckets)
        count = summaries[name].count
        full_range = _ValueRange(name, -math.inf, math.inf)
        for q in (1, 3):
            search = _RankSearch(
                full_range, (count * q + 3) // 4, relative_error * count
            )
            searches[name, f"q{q}"] = search.narrowed(buckets)

    while pending_ranges := {
        s.within for s in searches.values() if s.within.low < s.within.high
    }:
        histograms = _equal_width_histograms(df, sorted(pending_ranges))
        for quartile, search in searches.items():
            if search.within in pending_ranges:
                searches[quartile] = search.narrowed(histograms[search.within])

    for (name, quartile), search in searches.items():
        summaries[name] = replace(summaries[name], **{quartile: search.within.low})
    return summaries


def summarize_column(
    df: DataFrame, column: str, relative_error: float = 0.0
) -> Summary:
    """Compute summary statistics for a single column. See ``summarize``."""
    values = stack_metrics(df, {column: col(column)})
    return summarize(values, [column], relative_error)[column]


def quartile_rank(count: Column, quartile: int) -> Column:
    """Compute ceil(count * quartile / 4) using integer arithmetic."""
    return shiftright(count * quartile + 3, 2)


class _ValueRange(NamedTuple):
    """An inclusive range of ``metric`` values from ``low`` to ``high``."""

    metric: str
    low: float
    high: float


class _RankSearch(NamedTuple):
    """Search state for the value at ``rank`` in the range ``within``, with tolerance ``slack``."""

    within: _ValueRange
    rank: int
    slack: float

    def narrowed(self, buckets: pd.DataFrame) -> Self:
        """Narrow to the bucket containing the rank, or to its nearest bound if within tolerance."""
        cumulative_counts = buckets["size"].cumsum().to_numpy()
        index = cumulative_counts.searchsorted(self.rank)
        size, low, high = (
            buckets[name].iloc[index].item() for name in ("size", "low", "high")
        )
        rank = self.rank - cumulative_counts[index].item() + size
        distance, nearest_bound = min((rank - 1, low), (size - rank, high))
        if distance <= self.slack:
            low = high = nearest_bound
        return self._replace(
            within=_ValueRange(self.within.metric, low, high), rank=rank
        )


def _log_histograms(
    df: DataFrame, metric_names: Sequence[str]
) -> dict[str, pd.DataFrame]:
    """Build a log-scale histogram for each metric, including each bucket's sum and variance."""
    value = col("metric_value")
    scaled = signum(value) * log(F.abs(value) + 1) * _BUCKETS_PER_LOG_UNIT
    filters = {name: col("metric") == name for name in metric_names}
    aggs = F.sum(value).alias("sum"), var_pop(value).alias("variance")
    return _histograms(df, filters, scaled, *aggs)


def _equal_width_histograms(
    df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    """Build an equal-width histogram for each value range."""
    value = col("metric_value")
    filters = {
        r: (col("metric") == r.metric) & value.between(r.low, r.high) for r in ranges
    }
    normalized = [
        when(cond, (value - r.low) / (r.high - r.low)) for r, cond in filters.items()
    ]
    return _histograms(df, filters, coalesce(*normalized) * _BUCKETS_PER_SPLIT)


def _histograms[K](
    df: DataFrame, filters: Mapping[K, Column], bucket_expr: Column, *extra_aggs: Column
) -> dict[K, pd.DataFrame]:
    """Return buckets in ascending order for each of the disjoint ``filters`` that matches rows."""
    # Grouping by integer ids is much cheaper than grouping by names.
    filter_ids = [when(cond, index) for index, cond in enumerate(filters.values())]
    buckets = (
        df.where(reduce(or_, filters.values()))
        .groupBy(
            coalesce(*filter_ids).alias("part"), floor(bucket_expr).alias("bucket")
        )
        .agg(
            F.count("*").alias("size"),
            F.min("metric_value").alias("low"),
            F.max("metric_value").alias("high"),
            *extra_aggs,
        )
    )
    keys = list(filters)
    pdf = buckets.drop("bucket").toArrow().to_pandas().sort_values("low")
    return {keys[index]: histogram for index, histogram in pdf.groupby("part")}


def _merge_bucket_moments(buckets: pd.DataFrame) -> Summary:
    """Combine the counts, sums and variances of one metric's buckets."""
    sizes = buckets["size"]
    count = sizes.sum().item()
    mean = buckets["sum"].sum().item() / count
    sum_squares = (
        sizes * (buckets["variance"] + (buckets["sum"] / sizes - mean) ** 2)
    ).sum()
    has_variance = buckets["low"].min() < buckets["high"].max()
    return Summary(
        count,
        mean,
        math.sqrt(sum_squares * has_variance / (count - 1)) if count > 1 else None,
    )
