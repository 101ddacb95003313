"""IQR and z-score outlier rules as column expressions. Values on a boundary count as outliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

IQR_FACTOR = 1.5
Z_THRESHOLD = 3.0
QUARTILE_RANK_ERROR = 0.01

type Figure = Column | float | None


def iqr_bounds(q1: Figure, q3: Figure, factor: float = IQR_FACTOR) -> dict[str, Column]:
    """Return ``upper_bound`` (Q3 + factor * IQR) and ``lower_bound`` (Q1 - factor * IQR)."""
    margin = (lit(q3) - lit(q1)) * float(factor)
    return {"upper_bound": lit(q3) + margin, "lower_bound": lit(q1) - margin}


def is_iqr_outlier(
    value: Column, q1: Figure, q3: Figure, factor: float = IQR_FACTOR
) -> Column:
    """Return whether ``value`` is at or beyond an IQR bound. A zero IQR flags every value."""
    bounds = iqr_bounds(q1, q3, factor)
    return (value <= bounds["lower_bound"]) | (value >= bounds["upper_bound"])


def z_score(value: Column, mean: Figure, stddev: Figure) -> Column:
    """Return the signed z-score of ``value``, or null if the standard deviation is zero or null."""
    return try_divide(value - lit(mean).cast("double"), lit(stddev).cast("double"))


def is_z_outlier(
    value: Column, mean: Figure, stddev: Figure, threshold: float = Z_THRESHOLD
) -> Column:
    """Return whether ``value`` is at least ``threshold`` standard deviations from the mean."""
    return F.abs(z_score(value, mean, stddev)) >= threshold
