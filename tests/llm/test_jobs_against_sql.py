import duckdb
import pytest

from hearthmap.llm import jobs, jobs_sql
from tests.support import assert_same_rows, run_concurrently, get_selected_cases

JOB_NAMES = [
    name.lower()
    for name in vars(jobs_sql)
    if name.isupper() and not name.startswith("_")
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    cases = get_selected_cases(request, "name", "tables")
    return run_concurrently(
        cases, lambda name, tables: getattr(jobs, name)(spark, folders[tables])
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOB_NAMES)
def test_job_matches_reference_sql(results, folders, name, tables):
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM read_parquet('{folders[tables]}/{view}.parquet')"
            )
        expected = connection.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert_same_rows(results[name, tables].result(), expected)
