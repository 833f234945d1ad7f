"""Joins that handle data skew, where one key accounts for a large share of the rows."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    grouping_id,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from hearthmap.functions.hashing import partition_hash
from hearthmap.sources.scratch import materialise

# A row counts as at least this many bytes towards the broadcast threshold, however well it compresses on disk.
_MIN_ROW_BYTES = 10

# Tables estimated at this size or less are broadcast without first counting their rows.
_TINY_TABLE_BYTES = 256 << 10

# A skewed key is split into salt buckets of about this fraction of an average shuffle partition. Buckets are hash
# partitioned, so each partition needs many of them to balance the load.
_SALT_BUCKET_FRACTION = 1 / 16

# Skewed keys are detected by sampling this fraction of the rows. Each salt bucket needs a minimum number of samples.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLES_PER_SALT_BUCKET = 10
_KEYS_PER_TASK = 128

# Files of up to this many bytes may be a single Parquet row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20

# The Bloom filter uses one 64-bit word per this many keys, up to a cap. Beyond it, only the false positive rate rises.
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    *,
    totalled: bool = False,
    exploded: bool = False,
    broadcast_bytes: int = -1,
) -> DataFrame:
    """Perform ``rows.join(lookup, keys, how)`` with handling for skewed join keys.

    The lookup is broadcast if it passes ``fits_broadcast``. Otherwise a shuffle join is used and skewed keys are
    salted: their rows are spread over several tasks, and only the matching rows of the other side are replicated.

    Detecting skew costs a scan of the key columns. Set ``totalled`` to skip that scan for ``rows`` that are already
    aggregated to a few per key. ``exploded`` and ``broadcast_bytes`` are passed to ``fits_broadcast``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot split the keys of a {how} join")
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup, exploded, broadcast_bytes):
        return rows.join(broadcast(lookup), keys, how)

    would_auto_broadcast = (
        _estimated_bytes(lookup) <= _get_sql_conf(lookup).autoBroadcastJoinThreshold()
    )
    sides = ({} if totalled else {"_row_lot": rows}) | (
        {"_lookup_lot": lookup} if how == "inner" else {}
    )
    skewed_keys = _find_skewed_keys(sides, keys)
    if skewed_keys is not None:
        rows = _salt_join_side(rows, skewed_keys, keys, "_row_lot")
        lookup = _salt_join_side(lookup, skewed_keys, keys, "_lookup_lot")
        keys += sides
    if would_auto_broadcast:
        # Force a sort-merge join, or Spark would broadcast on an estimate that ignores compression and exploded arrays.
        lookup = lookup.hint("merge")
    return rows.join(lookup, keys, how).drop(*sides)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key, or a single row if there are no keys.

    Spark estimates an aggregate to be as large as its input. Materialising it first exposes its actual size, which
    usually avoids a shuffle of ``rows``.
    """
    if keys:
        return lookup_join(
            rows,
            summary if is_tiny(summary) else materialise(summary, "summary"),
            keys,
            how,
        )
    summary_struct = summary.select(struct("*")).scalar()
    return (
        rows.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


class KeyBloomFilter:
    """A Bloom filter over a table's join keys. Identifies rows of another table that cannot match, with no shuffle."""

    def __init__(self, lookup: DataFrame, key: str):
        num_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        hash_expr = f"xxhash64(`{key}`)"
        # The lowest 24 bits of the hash select four bits within a word, and the remaining bits select the word.
        self._mask = expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
                for shift in (0, 6, 12, 18)
            )
        )
        self._word = expr(f"pmod(shiftright({hash_expr}, 24), {num_words})")
        bits = lookup.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        self._bits = materialise(bits, "key-filter")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the boolean column ``name``: true for every row whose key is in the filter, and a few false positives."""
        probed = rows.join(broadcast(self._bits), self._word == col("_word"), "left")
        might_contain = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return probed.withColumn(name, might_contain).drop("_word", "_bits")


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before a fan-out step. Large inputs are returned unchanged."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    scanned_bytes = sum(
        int(scans.apply(i).stats().sizeInBytes()) for i in range(scans.size())
    )
    return rows.repartition(cores) if scanned_bytes <= _ROW_GROUP_BYTES else rows


def fits_broadcast(
    rows: DataFrame, exploded: bool = False, broadcast_bytes: int = -1
) -> bool:
    """Whether the estimated size of ``rows`` and their number both fit ``spark.sql.autoBroadcastJoinThreshold``.

    ``broadcast_bytes`` may raise that limit. A tiny table is not counted unless it was ``exploded``, which the estimate
    ignores.
    """
    size = _estimated_bytes(rows)
    threshold = max(_get_sql_conf(rows).autoBroadcastJoinThreshold(), broadcast_bytes)
    if size > threshold:
        return False
    return (size <= _TINY_TABLE_BYTES and not exploded) or rows.coalesce(
        1
    ).count() * _MIN_ROW_BYTES <= threshold


def is_tiny(rows: DataFrame) -> bool:
    """Check whether ``rows`` is small enough for ``lookup_join`` to broadcast it without further checks."""
    return _estimated_bytes(rows) <= min(
        _TINY_TABLE_BYTES, _get_sql_conf(rows).autoBroadcastJoinThreshold()
    )


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate for ``rows`` without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_sql_conf(rows: DataFrame):
    """Return the session's JVM ``SQLConf``, which resolves units and defaults."""
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _find_skewed_keys(sides: dict[str, DataFrame], keys: list[str]) -> DataFrame | None:
    """Return the keys that need multiple salt buckets, with a bucket count column per side, or None if there are none.

    Each side is sampled once. Each task reports only its most frequent keys, so the amount collected to the driver is
    bounded by the number of partitions, regardless of data size.
    """
    skewed_keys = {}
    for salt_column, side in sides.items():
        sample = side.select(keys).sample(_SAMPLE_FRACTION, seed=0)
        top_keys = (
            sample.groupingSets([keys, []], *keys)
            .agg(count("*").alias("_sampled"), grouping_id().alias("_all"))
            .where(col("_sampled") >= 2 * _MIN_SAMPLES_PER_SALT_BUCKET)
            .sortWithinPartitions(desc("_sampled"))
            .where(monotonically_increasing_id() % (1 << 33) < _KEYS_PER_TASK)
            .collect()
        )
        sample_size = max((row._sampled for row in top_keys), default=0)
        total_buckets = (
            _get_sql_conf(side).numShufflePartitions() / _SALT_BUCKET_FRACTION
        )
        for row in top_keys:
            num_buckets = min(
                math.ceil(row._sampled / sample_size * total_buckets),
                row._sampled // _MIN_SAMPLES_PER_SALT_BUCKET,
            )
            if num_buckets > 1 and not row._all:
                key = dict(zip(keys, row))
                skewed_keys.setdefault(repr(key), key)[f"{salt_column}s"] = num_buckets
    if not skewed_keys:
        return None
    # Using the collected keys keeps the sampling out of the join's query plan and gives both sides the same list.
    schema = side.select(
        *keys,
        *[lit(None).cast("bigint").alias(f"{salt_column}s") for salt_column in sides],
    ).schema.toNullable()
    arrow_table = pa.Table.from_pylist(
        list(skewed_keys.values()), to_arrow_schema(schema)
    )
    return side.sparkSession.createDataFrame(arrow_table, schema)


def _salt_join_side(
    side: DataFrame, skewed_keys: DataFrame, keys: list[str], own_salt_column: str
) -> DataFrame:
    """Assign each row to one of this side's salt buckets, and replicate it for every bucket of the other side."""
    salted = side.join(broadcast(skewed_keys), keys, "left")
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in keys))
    row_hash = partition_hash(side.drop(*keys))
    for count_column in skewed_keys.drop(*keys).columns:
        salt_column = count_column.removesuffix("s")
        num_buckets = coalesce(count_column, lit(1))
        if salt_column == own_salt_column:
            salt = when(has_null_key, row_hash).otherwise(pmod(row_hash, num_buckets))
        else:
            salt = explode(sequence(lit(0), num_buckets - 1))
        salted = salted.withColumn(salt_column, salt).drop(count_column)
    return salted
