"""Tests that every job with a reference SQL query matches that query's schema and rows."""

from functools import partial
from importlib import import_module

import pytest

from postpulse.cli import TABLE_JOBS
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    run_checks_concurrently,
    settings,
)


def _collect_sql_cases():
    for name, job in TABLE_JOBS.items():
        queries = vars(import_module(f"{job.__module__}_sql"))
        if query := queries.get(name.upper()):
            yield name, (job, query)
        elif query := queries.get(f"EXACT_{name.upper()}"):
            yield name, (partial(job, relative_error=0), query)


SQL_CASES = dict(_collect_sql_cases())


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def outcomes(request, spark):
    """Compare jobs with their reference SQL on one dataset and return futures by job name.

    The edge-case dataset runs through the code paths for large, skewed tables.
    """
    data_dir = request.getfixturevalue(request.param)

    def check_job(name):
        job, query = SQL_CASES[name]
        assert_matches_sql(job(spark, data_dir), query, data_dir)

    with settings(spark, LARGE_DATA_CONF if request.param == "awkward_dir" else {}):
        return run_checks_concurrently(request, check_job)


@pytest.mark.parametrize("name", SQL_CASES)
def test_job_matches_reference_sql(outcomes, name):
    outcomes[name].result()


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    assert TABLE_JOBS.keys() - SQL_CASES.keys() == {
        "approx_metric_quartiles",
        "approx_city_bounds",
        "approx_rolling_bounds",
        "user_engagement_clusters",
        "learned_author_anomaly_scores",
    }
