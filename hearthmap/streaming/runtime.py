"""Helpers for reading file streams and starting queries that checkpoint alongside their output tables."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthmap.sources.database import Database
from hearthmap.sources.dataset import SCHEMAS

# Use RocksDB for unbounded state, which would not fit in the default state store on the JVM heap.
LARGE_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Use few partitions for state of a few thousand rows: each one commits on every micro-batch, even when empty.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}

_query_start_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the schema of the named input table."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def start(
    stream_df: DataFrame,
    database: Database,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the named checkpoint in the database if it exists.

    The query triggers every ``interval``. Without an interval, it processes all available input and stops. Spark
    replays an interrupted micro-batch, so ``write_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    writer = writer.option(
        "checkpointLocation", f"{database.folder}/_streams/{checkpoint_name}"
    )
    # A query copies the session config when it starts, so the overrides are only needed during ``start()``.
    with _query_start_lock, _override_config(stream_df.sparkSession, settings or {}):
        return writer.start()


@contextmanager
def _override_config(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
