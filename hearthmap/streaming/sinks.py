"""Micro-batch table sinks that use compaction to limit file growth in long-running streams."""

from collections.abc import Callable
from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame

from hearthmap.sources.database import Commit, Table

# Number of writes that accumulate in a tier before they are compacted into the next tier.
COMPACTION_INTERVAL = 8


def append_batch(
    table: Table,
    df: DataFrame,
    source: str,
    batch_id: int,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
    base_commit: Commit | None = None,
) -> int:
    """Append a micro-batch unless it has already been committed, and return the resulting table version.

    Appends use tiered compaction, so the table's folder count and the number of times a row is rewritten grow only
    logarithmically with the number of batches.
    """
    base_commit = base_commit or table.head()
    if not base_commit.includes(source, batch_id):
        base_commit = table.commit(
            base_commit,
            table.stage(df, label="tier0-"),
            base_commit.folders,
            {**base_commit.progress, source: batch_id},
        )
    for tier in count():
        tier_folders = [
            folder
            for folder in base_commit.folders
            if folder.startswith(f"write=tier{tier}-")
        ]
        if (
            len({folder.partition("/")[0] for folder in tier_folders})
            < COMPACTION_INTERVAL
        ):
            break
        compacted = table.stage(
            apply_layout(table.read(replace(base_commit, folders=tier_folders))),
            label=f"tier{tier + 1}-",
        )
        base_commit = table.commit(
            base_commit,
            compacted,
            [folder for folder in base_commit.folders if folder not in tier_folders],
            base_commit.progress,
        )
    table.retire()
    return base_commit.version


class MergeOnReadTable:
    """A merge-on-read table for frequent small upserts.

    ``merge`` must reduce rows to one per key and be safe to reapply to its own output. An upsert only appends its
    merged rows, so its cost is independent of table size, and upserts are merged at read time. Once there are more
    than ``compact_every`` of them, they are compacted in a single rewrite.
    """

    def __init__(
        self,
        table: Table,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 32,
    ):
        self.table = table
        self.merge = merge
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        return self.merge(self.table.read())

    def upsert(self, df: DataFrame, source: str, batch_id: int) -> None:
        self.table.append_once(self.merge(df), source, batch_id)
        if len(self.table.head().folders) > self.compact_every:
            self.table.compact(self.merge)
        self.table.retire()
