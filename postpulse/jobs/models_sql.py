"""Reference queries for the closed-form ``models`` jobs with default arguments."""

from postpulse.jobs.common_sql import TABLES

EXPECTED_LIKES_OUTLIERS = f"""
WITH {TABLES},
fitted AS (
    SELECT post_id, user_id, views, likes, ln(1 + views::DOUBLE) AS x, ln(1 + likes::DOUBLE) AS y,
        regr_slope(y, x) OVER () AS slope, regr_intercept(y, x) OVER () AS intercept
    FROM posts WHERE views >= 0 AND likes >= 0
),
residuals AS (
    SELECT *, y - (intercept + slope * x) AS residual, stddev_samp(residual) OVER () AS spread
    FROM fitted WHERE isfinite(slope)
)
SELECT post_id, user_id, views, likes, slope, intercept, residual / spread AS residual_z_score
FROM residuals WHERE spread > 1e-12 AND abs(residual_z_score) >= 3
"""

# Squared Mahalanobis distance, with the covariance matrix inverted using cofactors.
MULTIVARIATE_POST_OUTLIERS = f"""
WITH {TABLES},
points AS (
    SELECT *, ln(1 + views::DOUBLE) AS a, ln(1 + likes::DOUBLE) AS b, ln(1 + dislikes::DOUBLE) AS c
    FROM posts WHERE views >= 0 AND likes >= 0 AND dislikes >= 0
),
centred AS (
    SELECT *, a - avg(a) OVER () AS x, b - avg(b) OVER () AS y, c - avg(c) OVER () AS z,
        var_samp(a) OVER () AS xx, var_samp(b) OVER () AS yy, var_samp(c) OVER () AS zz,
        covar_samp(a, b) OVER () AS xy, covar_samp(a, c) OVER () AS xz,
        covar_samp(b, c) OVER () AS yz
    FROM points
),
solved AS (
    SELECT *,
        xx * (yy * zz - yz * yz) + xy * (xz * yz - xy * zz) + xz * (xy * yz - xz * yy) AS det
    FROM centred
)
SELECT post_id, user_id, views, likes, dislikes,
    (
        x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
        + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
        + 2 * y * z * (xy * xz - xx * yz)
    ) / det AS squared_distance
FROM solved WHERE det > 1e-12 * xx * yy * zz AND squared_distance >= 14.16
"""
