"""Helpers for running NumPy code inside Spark tasks with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmap.llm.arrays import lengths_to_offsets, find_run_starts

SLICE_BYTES = 1 << 20

# Fixed overhead added to each row's text size, so that slices of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 64

# Minimum size of the parts that an aggregated array is split into.
_MIN_PART_BYTES = 4096


class Shared:
    """A bounded-size value that is broadcast once per executor and cached by its Python workers across tasks."""

    def __init__(self, spark: SparkSession, value):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def slice_ranges(strings: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into contiguous row ranges of about ``size`` bytes. An oversized row is never split."""
    lengths = pc.binary_length(strings).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // size).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(strings)]))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain mappings of column names to values."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(iter(batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # The worker is reused by later tasks, whose NumPy arrays cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    by: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``size`` bytes of the column ``by``."""
    return map_batches(
        df,
        lambda batches: (
            func(batch[span])
            for batch in batches
            for span in slice_ranges(batch[by], size)
        ),
        schema,
    )


def aggregate_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, Iterator[pa.RecordBatch]], None],
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """``accumulate`` each partition into a zero-initialised array, then ``merge`` the arrays on the executors.

    The arrays are split along their last axis and each part is merged in a separate task, so the driver only collects
    the equivalent of one array. ``merge`` must be associative and commutative.
    """
    result = np.zeros(shape, dtype)
    n_parts = max(
        1,
        min(
            df.sparkSession.sparkContext.defaultParallelism,
            result.nbytes // _MIN_PART_BYTES,
        ),
    )
    schema = "part int, content binary"

    def serialise_parts(parts: Mapping[int, np.ndarray]) -> dict:
        return {
            "part": list(parts),
            "content": [
                zstandard.compress(part.tobytes(), 1) for part in parts.values()
            ],
        }

    def deserialise_part(content: bytes) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(content), dtype).reshape(
            *shape[:-1], -1
        )

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is not None:
            array = np.zeros(shape, dtype)
            accumulate(array, chain([first_batch], batches))
            yield serialise_parts(
                dict(enumerate(np.array_split(array, n_parts, axis=-1)))
            )

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        merged = {}
        for batch in batches:
            for part_id, content in zip(batch["part"].to_pylist(), batch["content"]):
                part = deserialise_part(content.as_py())
                merged[part_id] = (
                    merge(merged[part_id], part) if part_id in merged else part
                )
        yield serialise_parts(merged)

    result_views = np.array_split(result, n_parts, axis=-1)
    partials = map_batches(df, aggregate_partition, schema).repartitionById(
        n_parts, "part"
    )
    for part_id, content in map_batches(partials, merge_parts, schema).collect():
        result_views[part_id][...] = deserialise_part(content)
    return result
