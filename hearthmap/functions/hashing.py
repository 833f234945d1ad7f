"""Deterministic pseudo-random hashes and row fingerprints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    sha2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)


def salted_hash(salt: str, *columns: str | Column) -> Column:
    """Return a deterministic 64-bit hash of the given columns. Different salts give uncorrelated hashes."""
    return xxhash64(lit(salt), *columns)


def uniform_hash(salt: str, *columns: str | Column) -> Column:
    """Return ``salted_hash`` mapped to a uniform distribution over [0, 1)."""
    return shiftrightunsigned(salted_hash(salt, *columns), 11) / float(1 << 53)


def partition_hash(df: DataFrame) -> Column:
    """Return a hash for distributing rows across partitions. Unlike ``rand()``, it is stable across task retries.

    Only the first hashable column, usually an id, is used, so column pruning still applies to the others. Including
    the partition id spreads out duplicate rows.
    """
    hashable_cols = [
        f"`{name}`" for name, data_type in df.dtypes if "map<" not in data_type
    ]
    return xxhash64(spark_partition_id(), *hashable_cols[:1])


def fingerprint(*columns: str) -> Column:
    """Return a 32-byte SHA-256 digest of the columns, to use in place of wide rows in equality comparisons."""
    return unhex(sha2(to_json(struct(*columns)), 256))
