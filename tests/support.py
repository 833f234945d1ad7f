"""Test helpers for running SQL, comparing tables and building geometries."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthmap.sources.dataset import SCHEMAS

# Datasets used for end-to-end job tests.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "sf0.01,awkward").split(",")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_concurrently(
    cases: Iterable[tuple], run_case: Callable[..., DataFrame]
) -> dict[tuple, Future]:
    """Return a future with each case's Arrow result. Small Spark jobs mostly wait, so they run in a thread pool."""
    with ThreadPoolExecutor(4) as pool:
        return {
            case: pool.submit(lambda case=case: run_case(*case).toArrow())
            for case in dict.fromkeys(cases)
        }


def get_selected_cases(request, *param_names: str) -> list[tuple]:
    """Return the values of the named parameters for the requesting module's tests that are selected to run."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    cases = [test.callspec.params for test in tests]
    return [
        tuple(case[name] for name in param_names)
        for case in cases
        if set(param_names) <= set(case)
    ]


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, relative: float = 1e-9, absolute: float = 1e-7
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls in {name}"
            values = actual[name].to_numpy(), expected[name].to_numpy()
            np.testing.assert_allclose(*values, relative, absolute, err_msg=name)
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{actual_row} != {expected_row}"
                    for actual_row, expected_row in row_pairs
                    if actual_row[name] != expected_row[name]
                )
            )


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Execute a single-table filter query and return the number of rows scanned after data skipping."""
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def stages_of(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the task metrics of each stage run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    jobs = [
        sc.statusTracker().getJobInfo(job_id).get()
        for job_id in sc.statusTracker().getJobIdsForTag(job_tag)
    ]
    stages += map(
        sc.statusStore().lastStageAttempt,
        {stage_id for job in jobs for stage_id in job.stageIds()},
    )


def geometry(kind: str, *pieces: list[list[tuple]]) -> dict:
    coordinates = [
        [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in piece]
        for piece in pieces
    ]
    return {"kind": kind, "pieces": coordinates}


def point(x: float, y: float) -> dict:
    return geometry("point", [[(x, y)]])


def line(*vertices: tuple) -> dict:
    return geometry("line", [list(vertices)])


def polygon(*rings: list[tuple]) -> dict:
    return geometry("polygon", list(rings))


def rectangle(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]
