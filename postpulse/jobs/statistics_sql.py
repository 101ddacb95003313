"""Reference SQL for the exact jobs in ``statistics`` with their default arguments."""

from postpulse.jobs.common_sql import METRICS

METRIC_STATISTICS = f"WITH {METRICS} FROM metric_figures"

OUTLIER_THRESHOLD_SWEEP = f"""
WITH {METRICS},
settings AS (
    SELECT *, 'iqr' AS method, unnest([1, 1.5, 2, 3]::DOUBLE[]) AS setting FROM metric_figures
    UNION ALL SELECT *, 'z_score', unnest([2, 2.5, 3, 4]::DOUBLE[]) FROM metric_figures
)
SELECT metric, method, setting, value_count,
    count(*) FILTER (
        CASE method
            WHEN 'iqr' THEN metric_value <= q1 - setting * (q3 - q1)
                OR metric_value >= q3 + setting * (q3 - q1)
            ELSE abs((metric_value - mean) / nullif(stddev, 0)) >= setting
        END
    ) AS outlier_count
FROM settings LEFT JOIN metric_values USING (metric)
GROUP BY metric, method, setting, value_count
"""
