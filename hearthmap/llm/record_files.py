"""Files of independent records on shared storage, written in full by tasks and read by byte range.

Each task attempt writes uniquely named files, and an index committed by Spark identifies the valid ones. Failed or
re-executed tasks therefore never corrupt or duplicate a record. The folder must be on a file system accessible to
both Spark and PyArrow, such as a shared mount, HDFS or S3.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from hearthmap.llm.tasks import map_batches
from hearthmap.sources.files import HadoopFileSystem

LOCATION_SCHEMA = "file string, offset bigint, length bigint"

# Reading through a gap of up to this many bytes between two records is cheaper than a second request.
MAX_GAP_BYTES = 64 << 10
MAX_READ_BYTES = 2 << 20

_BYTES_PER_TASK = 32 << 20


class RangeRead(NamedTuple):
    """A request for the byte range ``start:stop`` of a file, covering records ``first:end`` of a sorted list."""

    file: str
    start: int
    stop: int
    first: int
    end: int


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its URI. If the folder already exists, it must be empty."""
    fs = HadoopFileSystem(spark, folder)
    if fs.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.uri(folder)


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` only once the write succeeds."""
    fs, folder = _resolve_filesystem(folder_uri)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=1 << 20)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = _resolve_filesystem(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def coalesce_reads(
    locations: Sequence[tuple[str, int, int]],
    max_gap: int = MAX_GAP_BYTES,
    max_read: int = MAX_READ_BYTES,
) -> list[RangeRead]:
    """Coalesce sorted (file, offset, length) tuples into range reads. A record larger than ``max_read`` is read alone."""
    reads, read_size = [], 0
    for i, (file, offset, length) in enumerate(locations):
        previous = reads[-1] if reads and reads[-1].file == file else None
        gap = max(offset - previous.stop, 0) if previous else math.inf
        if gap <= max_gap and read_size + gap + length <= max_read:
            reads[-1] = RangeRead(
                file,
                previous.start,
                max(previous.stop, offset + length),
                previous.first,
                i + 1,
            )
            read_size += gap + length
        else:
            reads.append(RangeRead(file, offset, offset + length, i, i + 1))
            read_size = length
    return reads


def read_records(
    index: DataFrame,
    folder_uri: str,
    parse: Callable[[pa.RecordBatch, list[memoryview]], Mapping],
    schema: str,
    header: bytes = b"",
) -> DataFrame:
    """Read the record at each ``file``, ``offset`` and ``length`` in ``index``, and call ``parse`` on the rows and records.

    Locations are range-partitioned evenly and sorted, so each task reads its range of the files sequentially.
    Every file must begin with ``header``.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Mapping]:
        for batch in batches:
            locations = list(
                zip(
                    *(
                        batch[column].to_pylist()
                        for column in ("file", "offset", "length")
                    )
                )
            )
            for file_name, reads in groupby(
                coalesce_reads(locations), key=lambda read: read.file
            ):
                with open_file(folder_uri, file_name) as file:
                    if header and file.read_at(len(header), 0) != header:
                        raise ValueError(
                            f"{file_name} does not belong to this folder's other files"
                        )
                    for _, start, stop, first, end in reads:
                        data = memoryview(file.read_at(stop - start, start))
                        records = [
                            data[offset - start : offset - start + length]
                            for _, offset, length in locations[first:end]
                        ]
                        yield parse(batch[first:end], records)

    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / _BYTES_PER_TASK),
    )
    # Salt with a row hash so that requests for a hot record can be split across partitions.
    partitioned = index.repartitionByRange(
        num_partitions, "file", "offset", xxhash64(*index.columns)
    )
    return map_batches(
        partitioned.sortWithinPartitions("file", "offset"), fetch_records, schema
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        "s3:" + uri.removeprefix("s3a:") if uri.startswith("s3a:") else uri
    )
