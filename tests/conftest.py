import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from hearthmap.session import build_session
from hearthmap.sources import scratch
from tests import awkward
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: those in ``TEST_DATA_DIR``, plus the generated ``awkward`` and ``empty``."""
    dataset_dirs = {
        path.name: str(path) for path in Path(os.environ["TEST_DATA_DIR"]).iterdir()
    }
    for name, tables in (("awkward", awkward.tables()), ("empty", {})):
        dataset_dirs[name] = awkward.write_tables(tables, tmp_path_factory.mktemp(name))
    return dataset_dirs


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, settings):
    """Run a test twice: with automatic broadcast joins enabled, and with them disabled to force shuffle joins."""
    if request.param == "shuffle":
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def plans(spark, settings, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write and DataFrame action that the test triggers."""
    settings("spark.sql.maxMetadataStringLength", "2000")
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def patch_action(cls: type, name: str) -> None:
        action = getattr(cls, name)

        def capture_and_run(instance, *args):
            captured_plans.append(
                get_physical_plan(instance._df if cls is DataFrameWriter else instance)
            )
            return action(instance, *args)

        monkeypatch.setattr(cls, name, capture_and_run)

    patch_action(DataFrameWriter, "parquet")
    for action_name in ("count", "collect", "toArrow", "isEmpty"):
        patch_action(dataframe_cls, action_name)
    return captured_plans


@pytest.fixture
def stored_tables(monkeypatch) -> list[tuple]:
    """Capture the label and DataFrame of every intermediate table that the test materialises."""
    captured_tables = []
    original_store = scratch._stored

    def store_and_capture(df, path):
        captured_tables.append(
            (Path(path).name.rpartition("-")[0], original_store(df, path))
        )
        return captured_tables[-1][1]

    monkeypatch.setattr(scratch, "_stored", store_and_capture)
    return captured_tables
