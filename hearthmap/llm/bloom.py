"""Size-bounded Bloom filters over columns of 64-bit hashes, built on the executors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from hearthmap.llm.arrays import mix64
from hearthmap.llm.tasks import Shared, aggregate_arrays

MAX_FILTER_BYTES = 64 << 20

_MIN_FILTER_BYTES = 32 << 10
_BYTES_PER_KEY = 2
_MAX_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives. Its size is a power of two."""

    bits: np.ndarray
    probes: int = _MAX_PROBES

    def positions(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        return (
            mix64(hashes.view(np.uint64) + (probe << 56)) & (8 * len(self.bits) - 1)
        ).view(np.int64)

    def are_set(self, positions: np.ndarray) -> np.ndarray:
        return (self.bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).view(
            bool
        )

    def set(self, positions: np.ndarray) -> None:
        np.bitwise_or.at(
            self.bits, positions >> 3, (1 << (positions & 7)).astype(np.uint8)
        )

    def add(self, hashes: np.ndarray) -> None:
        for probe in range(self.probes):
            self.set(self.positions(hashes, probe))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.flatnonzero(self.are_set(self.positions(hashes, 0)))
        for probe in range(1, self.probes):
            candidates = candidates[
                self.are_set(self.positions(hashes[candidates], probe))
            ]
        return candidates


def build_bloom_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing every value of a single-column DataFrame."""
    n_bytes, n_probes = _choose_filter_size(hashes_df.count(), max_bytes)

    def add_batches(bits: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            BloomFilter(bits, n_probes).add(batch[0].to_numpy())

    return BloomFilter(
        aggregate_arrays(hashes_df, add_batches, np.bitwise_or, (n_bytes,), np.uint8),
        n_probes,
    )


def build_duplicates_filter(
    hashes_df: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing every value that occurs more than once in a single-column DataFrame.

    Each task maintains two filters, for bits seen at least once and at least twice. When two tasks' results are merged,
    a bit that both have seen once counts as seen twice.
    """
    n_bytes, n_probes = _choose_filter_size(hashes_df.count(), max_bytes)

    def add_batches(bitmaps: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        seen_once, seen_twice = (BloomFilter(bits, n_probes) for bits in bitmaps)
        for batch in batches:
            for probe in range(n_probes):
                positions = np.sort(seen_once.positions(batch[0].to_numpy(), probe))
                is_duplicate = seen_once.are_set(positions)
                is_duplicate[1:] |= positions[1:] == positions[:-1]
                seen_twice.set(positions[is_duplicate])
                seen_once.set(positions[~is_duplicate])

    def merge_bitmaps(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = left | right
        merged[1] |= left[0] & right[0]
        return merged

    return BloomFilter(
        aggregate_arrays(hashes_df, add_batches, merge_bitmaps, (2, n_bytes), np.uint8)[
            1
        ],
        n_probes,
    )


def might_contain(
    spark: SparkSession, bloom_filter: BloomFilter, hash_col: str | Column
) -> Column:
    """Return a boolean column that is true where the hash may be in the filter."""
    shared_filter = Shared(spark, bloom_filter)

    @arrow_udf("boolean")
    def in_bloom_filter(values: pa.Array) -> pa.Array:
        mask = np.zeros(len(values), bool)
        mask[shared_filter.value.find(values.to_numpy())] = True
        return pa.array(mask)

    return in_bloom_filter(hash_col)


def _choose_filter_size(n_keys: int, max_bytes: int) -> tuple[int, int]:
    """Return the size in bytes and the number of probes for ``n_keys`` keys.

    Reaching the ``max_bytes`` cap only increases the false positive rate.
    """
    target_bytes = 1 << math.ceil(
        math.log2(max(n_keys * _BYTES_PER_KEY, _MIN_FILTER_BYTES))
    )
    n_bytes = min(target_bytes, 1 << math.floor(math.log2(max_bytes)))
    return n_bytes, max(
        1, min(_MAX_PROBES, round(math.log(2) * 8 * n_bytes / max(n_keys, 1)))
    )
