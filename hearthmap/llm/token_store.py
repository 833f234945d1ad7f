"""On-disk storage for tokenized corpora, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, and a single compressed stream does not support random access. A
dictionary trained on typical token sequences solves both problems. A store is a folder containing:

* ``tokens-<shard>-*.bin``: ``HMTOKEN1``, the SHA-256 of the dictionary, then one Zstandard frame per document in
  ascending ``doc_id`` order. Each frame holds the token ids as little-endian unsigned integers of 2 or 4 bytes.
* ``dictionary.bin``, and the Parquet tables ``index`` (one row per document) and ``shards`` (each shard's token offset).
* ``manifest.json``, with the dictionary and tokenizer hashes. It is written last and marks the store as complete.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    percentile_approx,
    when,
)

from hearthmap.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    list_array,
)
from hearthmap.llm.documents import DOC_KEY_SCHEMA, sample_by_hash, select_keyed_texts
from hearthmap.llm.record_files import (
    LOCATION_SCHEMA,
    new_file,
    create_output_folder,
    open_file,
    read_records,
)
from hearthmap.llm.subwords import JsonTokenizer
from hearthmap.llm.tasks import Shared, map_batches, map_slices
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.files import HadoopFileSystem

_MAGIC = b"HMTOKEN1"
_INDEX_SCHEMA = f"doc_id bigint, shard int, start_in_shard bigint, n_tokens bigint, {LOCATION_SCHEMA}"
_MAX_DOC_ID = np.iinfo(np.int64).max
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Settings for a dictionary of ``dictionary_bytes``, trained on ``sample_documents`` of up to ``sample_text_bytes``.

    Longer documents are stored normally, but excluded from the sample because they gain little from a dictionary.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 3000
    sample_text_bytes: int = 8 << 10


@dataclass(frozen=True)
class TokenStore:
    """Reader for a folder written by ``write_tokens``."""

    spark: SparkSession
    folder: str

    @property
    def manifest(self) -> dict:
        return json.loads(
            HadoopFileSystem(self.spark, self.folder).read_text(
                f"{self.folder}/manifest.json"
            )
        )

    @property
    def index(self) -> DataFrame:
        """One row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and the frame location."""
        entries = self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")
        shards = self.spark.read.schema("shard int, start bigint").parquet(
            f"{self.folder}/shards"
        )
        return lookup_join(entries, shards, "shard", "left").selectExpr(
            "doc_id",
            "start + start_in_shard AS start",
            "n_tokens",
            "file",
            "offset",
            "length",
        )

    def read(self, where: Column | str = "true", packed: bool = False) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``ids`` for only the documents whose index rows match ``where``.

        ``ids`` is an array, or little-endian uint32 bytes if ``packed`` is set. Raises an error if the dictionary or
        a file does not match the manifest, or if a frame is corrupt.
        """
        manifest = self.manifest
        uri = HadoopFileSystem(self.spark, self.folder).uri(self.folder)
        with open_file(uri, "dictionary.bin") as file:
            dictionary = file.read()
        if sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"the dictionary in {self.folder} is not the one that the store was written with"
            )

        def decompress_frames(batch: pa.RecordBatch, frames: list[memoryview]) -> dict:
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
            token_arrays = [
                np.frombuffer(decompressor.decompress(frame), manifest["id_type"])
                for frame in frames
            ]
            ids = np.concatenate(token_arrays, dtype="<u4")
            offsets = lengths_to_offsets(list(map(len, token_arrays)))
            ids_column = (
                binary_array(ids, offsets)
                if packed
                else list_array(ids.view(np.int32), offsets)
            )
            return {
                "doc_id": batch["doc_id"],
                "start": batch["start"],
                "ids": ids_column,
            }

        schema = (
            f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
        )
        return read_records(
            self.index.filter(where),
            uri,
            decompress_frames,
            schema,
            _file_header(dictionary),
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    n_shards: int | None = None,
    compression: CompressionConfig = CompressionConfig(),
) -> TokenStore:
    """Tokenize each document with a ``tokenizers`` JSON file, append ``end_id``, and write the ids to a new ``folder``.

    Texts are tokenized and compressed map-side, so only the compressed frames are shuffled and sorted. Writes up to
    ``n_shards`` files, defaulting to the number of shuffle partitions. A null or empty text is stored as just
    ``end_id``, and invalid UTF-8 is replaced with U+FFFD. Rows with duplicate ids are all kept, ordered by text hash,
    and null ids sort last. If the corpus is too small to train a dictionary, an empty one is used.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer = JsonTokenizer(definition)
    id_type = "<u2" if max(tokenizer.size - 1, end_id) < 1 << 16 else "<u4"
    broadcast_tokenizer = Shared(spark, tokenizer)
    uri = create_output_folder(spark, folder)

    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        ids, offsets = broadcast_tokenizer.value.encode(texts)
        terminated_ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
        return np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(texts)))

    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    dictionary = _train_dictionary(texts, tokenize, compression)
    n_shards = n_shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _compute_shard_boundaries(docs, n_shards)

    def compress_batch(batch: pa.RecordBatch) -> dict:
        compressor = zstandard.ZstdCompressor(
            compression.level,
            zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        token_arrays = tokenize(batch["text"])
        frames = [compressor.compress(ids.tobytes()) for ids in token_arrays]
        shards = _assign_shards(batch["doc"], boundaries)
        return {
            "doc": batch["doc"],
            "shard": shards,
            "n_tokens": list(map(len, token_arrays)),
            "frame": frames,
        }

    frames = map_slices(
        texts,
        compress_batch,
        f"{DOC_KEY_SCHEMA}, shard int, n_tokens bigint, frame binary",
        size=_SLICE_BYTES,
    )
    sorted_frames = frames.repartitionById(n_shards, "shard").sortWithinPartitions(
        asc_nulls_last("doc.id"), "doc.hash"
    )
    header = _file_header(dictionary)
    map_batches(
        sorted_frames, lambda batches: _write_shard(batches, uri, header), _INDEX_SCHEMA
    ).write.parquet(f"{folder}/index")

    shard_sizes = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n"))
    )
    shard_sizes.selectExpr(
        "shard", "sum(n) OVER (ORDER BY shard) - n AS start"
    ).write.parquet(f"{folder}/shards")
    with new_file(uri, "dictionary.bin") as stream:
        stream.write(dictionary)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": sha256(dictionary).hexdigest(),
        "tokenizer_sha256": sha256(definition.encode()).hexdigest(),
    }
    HadoopFileSystem(spark, folder).publish_text(
        f"{folder}/manifest.json", json.dumps(manifest, indent=2)
    )
    return TokenStore(spark, folder)


def _file_header(dictionary: bytes) -> bytes:
    return _MAGIC + sha256(dictionary).digest()


def _train_dictionary(
    texts: DataFrame, tokenize, compression: CompressionConfig
) -> bytes:
    short_text = when(
        octet_length("text") <= compression.sample_text_bytes, col("text")
    )
    sample = sample_by_hash(
        texts.withColumn("text", short_text), compression.sample_documents, "doc.hash"
    ).dropna()
    tokenized = map_slices(
        sample,
        lambda batch: {"ids": list(map(bytes, tokenize(batch["text"])))},
        "ids binary",
    )
    samples = tokenized.toArrow()["ids"].to_pylist()
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compute_shard_boundaries(docs: DataFrame, n_shards: int) -> np.ndarray:
    """Return the ids that range-partition the documents into roughly equal shards. Reads only the id column."""
    quantiles = lit([shard / n_shards for shard in range(n_shards)])
    ids = coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID))
    (boundaries,) = docs.agg(
        percentile_approx(ids, quantiles, max(1000, 10 * n_shards))
    ).first()
    return np.array(boundaries or [0], np.int64)[1:]


def _assign_shards(keys: pa.StructArray, boundaries: np.ndarray) -> np.ndarray:
    """Return each key's shard. Rows of a skewed id that spans several shards are spread across them in hash order."""
    ids = keys.field("id").fill_null(_MAX_DOC_ID).to_numpy()
    first_shard = boundaries.searchsorted(ids, "left")
    last_shard = boundaries.searchsorted(ids, "right")
    return first_shard + (
        ((keys.field("hash").to_numpy() >> 32) + (1 << 31))
        * (last_shard - first_shard + 1)
        >> 32
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, header: bytes
) -> Iterator[Mapping]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"tokens-{first_batch['shard'][0].as_py():06}-{uuid.uuid4().hex}.bin"
    token_offset = 0
    with new_file(uri, file_name) as stream:
        byte_offset = stream.write(header)
        for batch in chain([first_batch], batches):
            (data, frame_offsets), doc_starts = get_bytes_and_offsets(
                batch["frame"]
            ), lengths_to_offsets(batch["n_tokens"].to_numpy())
            yield {
                "doc_id": batch["doc"].field("id"),
                "shard": batch["shard"],
                "start_in_shard": token_offset + doc_starts[:-1],
                "n_tokens": batch["n_tokens"],
                "file": [file_name] * len(batch),
                "offset": byte_offset + frame_offsets[:-1],
                "length": np.diff(frame_offsets),
            }
            byte_offset += stream.write(data)
            token_offset += doc_starts[-1]
