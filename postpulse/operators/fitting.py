"""Models fitted in a single aggregation and applied as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, covar_samp, var_samp

# Relative variation below these tolerances is treated as floating-point noise.
_RESIDUAL_TOLERANCE = 1e-12
_VARIANCE_TOLERANCE = 1e-12

# Below this fraction of unexplained variance, the sums of squares suffer catastrophic cancellation.
_CLOSE_FIT_THRESHOLD = 1e-4


@dataclass(frozen=True)
class LinearFit:
    """A least-squares line, with the sample standard deviation of its residuals."""

    slope: float
    intercept: float
    residual_stddev: float

    def residual_z_score(self, x: Column, y: Column) -> Column:
        """Return the signed residual of ``y``, divided by the residual standard deviation."""
        return (y - (self.intercept + self.slope * x)) / self.residual_stddev


def fit_linear_regression(df: DataFrame, x: Column, y: Column) -> LinearFit | None:
    """Regress ``y`` on ``x``, both non-null. Return None if ``x`` is constant or the fit is exact."""
    points = df.select(x.alias("x"), y.alias("y"))
    gaussian = fit_gaussian(points, [col("x"), col("y")])
    if gaussian is None or not gaussian.covariance.diagonal().all():
        return None
    (mean_x, mean_y), ((var_x, cov), (_, var_y)) = (
        gaussian.mean.tolist(),
        gaussian.covariance.tolist(),
    )
    slope = cov / var_x
    intercept = mean_y - slope * mean_x
    residual_var = var_y - slope * cov
    if residual_var < _CLOSE_FIT_THRESHOLD * var_y:
        residual_var = points.agg(var_samp(col("y") - slope * col("x"))).first()[0]
    if math.sqrt(residual_var) <= _RESIDUAL_TOLERANCE * math.sqrt(var_y + mean_y**2):
        return None
    return LinearFit(slope, intercept, math.sqrt(residual_var))


@dataclass(frozen=True)
class Gaussian:
    """The mean and the sample covariance matrix of ``count`` points."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def is_singular(self) -> bool:
        """Whether the covariance matrix is rank-deficient, independent of feature scale."""
        stddevs = np.sqrt(self.covariance.diagonal())
        if self.count <= len(stddevs) or not stddevs.all():
            return True
        correlation = self.covariance / np.outer(stddevs, stddevs)
        return bool(np.linalg.eigvalsh(correlation)[0] < _VARIANCE_TOLERANCE)

    def offsets(self, features: Sequence[Column]) -> list[Column]:
        """Subtract the mean from each feature."""
        return [
            feature - mean
            for feature, mean in zip(features, self.mean.tolist(), strict=True)
        ]

    def squared_distance(self, offsets: Sequence[Column]) -> Column:
        """Return the squared Mahalanobis distance for ``offsets``, as a sum of squares."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        whitened = [
            sum(offset * weight for offset, weight in zip(offsets, weights[: row + 1]))
            for row, weights in enumerate(whitening)
        ]
        return sum(component * component for component in whitened)


def fit_gaussian(df: DataFrame, features: Sequence[Column]) -> Gaussian | None:
    """Fit a Gaussian to non-null ``features`` in one scan. Return None for fewer than two rows.

    A constant feature gets a variance of exactly 0.
    """
    names = [f"x{axis}" for axis in range(len(features))]
    upper_indices = np.triu_indices(len(names))
    count, mean, has_variance, covariances = (
        df.select(*[feature.alias(name) for feature, name in zip(features, names)])
        .agg(
            F.count("*"),
            array([avg(name) for name in names]),
            array([F.min(name) < F.max(name) for name in names]),
            array([covar_samp(names[i], names[j]) for i, j in zip(*upper_indices)]),
        )
        .first()
    )
    if count < 2:
        return None
    covariance = np.zeros((len(names), len(names)))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    return Gaussian(
        count, np.array(mean), covariance * np.outer(has_variance, has_variance)
    )
