"""Scratch storage for intermediate results, kept in the shared checkpoint directory to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hearthmap.sources.files import HadoopFileSystem

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_local_folder: str | None = None


def set_local_scratch_folder(folder: str | None) -> None:
    """Name the scratch folder of single-machine sessions that have no ``spark.checkpoint.dir``. Clusters ignore it."""
    global _local_folder
    _local_folder = folder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. What is written there lasts until the application ends."""
    return f"{_get_scratch_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written within the block on exit. Long-running applications need this to free space."""
    parent_folder = _get_scratch_folder(spark)
    with HadoopFileSystem(spark, parent_folder).temporary_folder(
        parent_folder
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the result back.

    This truncates the lineage like ``checkpoint()``, but writes Parquet, so downstream reads benefit from column
    pruning and the planner has an accurate size when choosing between a broadcast and a shuffle join.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, label))


def materialise_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of ``compute`` and delete any intermediate scratch data it wrote."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _stored(compute(), path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that write independent tables concurrently to avoid idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> str:
    root_folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root_folder and spark.sparkContext.master.partition("[")[0] == "local":
        root_folder = _local_folder
    if not root_folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    cache_key = spark.sparkContext.applicationId, root_folder
    if cache_key not in _application_folders:
        _application_folders[cache_key] = HadoopFileSystem(
            spark, root_folder
        ).make_transient_folder(root_folder)
    return _scope_folder.get() or _application_folders[cache_key]
