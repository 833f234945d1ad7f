"""Compare each job with its reference SQL query, if it has one. The query constant is the job's name in upper case."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from hearthmap.plans.catalogue import JOBS
from tests.support import (
    TABLE_SETS,
    assert_same_rows,
    run_sql,
    run_concurrently,
    get_selected_cases,
)

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(module := f"{job.__module__}_sql")
    and (statement := getattr(import_module(module), name.upper(), None))
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    return run_concurrently(
        get_selected_cases(request, "job", "tables"),
        lambda job, tables: JOBS[job](spark, folders[tables]),
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", TABLE_SETS)
def test_job_matches_reference_sql(job, tables, results, folders):
    assert_same_rows(
        results[job, tables].result(), run_sql(folders[tables], SQL_BY_JOB[job])
    )


@pytest.fixture(scope="module")
def shuffled_results(request, spark, folders):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return run_concurrently(
        get_selected_cases(request, "shuffled_job"),
        lambda job: JOBS[job](session, folders["awkward"]),
    )


@pytest.mark.parametrize("shuffled_job", SQL_BY_JOB)
def test_job_matches_reference_sql_with_auto_broadcast_disabled(
    shuffled_job, shuffled_results, folders
):
    assert_same_rows(
        shuffled_results[shuffled_job,].result(),
        run_sql(folders["awkward"], SQL_BY_JOB[shuffled_job]),
    )
