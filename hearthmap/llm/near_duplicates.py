"""Near-duplicate document clustering with MinHash LSH.

1. Documents with identical shingle sets are deduplicated into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share an LSH bucket. Each is compared only with the bucket's hub, so a
   bucket of n nodes produces a star graph of n - 1 candidate pairs.
3. A star misses edges between two nodes that are both dissimilar to its hub. Nodes in buckets that still span several
   components therefore go through an exact prefix filter (Xiao, Wang, Lin and Yu, 2008). It prunes nodes that only
   share a common passage, and the rest are compared in further stars until every pair is resolved. An exact bitmap
   filter (Sandes, Teodoro and Melo, 2020) prunes pairs just below the threshold from those stars.

Every edge is verified against the full shingle sets. The only possible false negatives are pairs that share no bucket.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    monotonically_increasing_id,
)

from hearthmap.functions.hashing import uniform_hash
from hearthmap.llm.arrays import lengths_to_offsets, list_array
from hearthmap.llm.components import components
from hearthmap.llm.documents import (
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    join_doc_results,
    exclude_documents,
)
from hearthmap.llm.minhash import OnePermutation, compute_shingle_sets
from hearthmap.llm.tasks import map_slices
from hearthmap.operators.joins import lookup_join
from hearthmap.operators.ranking import get_top_n_rows
from hearthmap.sources.scratch import materialise

# Growth factor for the number of hubs per bucket on each pass over the unresolved buckets.
_HUB_GROWTH = 64

# Names of the 64-bit columns that make up a node's bitmap. Each shingle toggles one bit.
_BITMAP = [f"bits{i}" for i in range(8)]


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings that determine when two documents match as near-duplicates.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds the 64-bit hashes
    of its distinct ``shingle_words``-word n-grams; a shorter text is a single shingle. Documents match if the Jaccard
    similarity of their sets is at least ``similarity``. The number of bands, each of ``rows_per_band`` bins, is chosen
    so that a pair exactly at the threshold shares no bucket with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    rows_per_band: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("similarity must lie in (0, 1], and miss_rate in (0, 1)")
        if self.shingle_words < 1 or self.rows_per_band < 1:
            raise ValueError("shingles and bands must not be empty")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.similarity**self.rows_per_band
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def largest_partner(self, overlap: str, size: str) -> str:
        """Return SQL for the maximum size of a set that matches a set of ``size``, given ``overlap`` shared shingles."""
        threshold = Fraction(str(self.similarity))
        return f"(bigint({overlap}) * {threshold.numerator + threshold.denominator} DIV {threshold.numerator} - {size})"


def find_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and ``kept``.

    ``kept`` is true when ``doc_id`` equals ``component_id``. A text with no words matches nothing. A row with a null
    id is matched like any other; its ``component_id`` is null only if every id in its cluster is null.
    """
    return _group_duplicates(docs, rule).selectExpr(
        "doc.id AS doc_id",
        "n_shingles",
        "leader.id AS component_id",
        "doc.id <=> leader.id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, the one with the minimum id, plus every row with no words."""
    doc_counts = (
        _group_duplicates(docs, rule)
        .filter("n_shingles > 0")
        .groupBy("doc", "leader")
        .count()
    )
    duplicates = materialise(doc_counts.filter("doc != leader OR count > 1"), "surplus")
    unique_docs = exclude_documents(docs, duplicates)
    repeated_leaders = duplicates.filter("doc = leader").select("doc")
    if repeated_leaders.isEmpty():
        return unique_docs
    deduplicated_leaders = get_top_n_rows(
        join_doc_results(docs, repeated_leaders, "inner"), ["doc"], ["doc"], 1, "copy"
    )
    return unique_docs.union(deduplicated_leaders.select("row.*"))


def _group_duplicates(docs: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles`` and ``leader``, the key of its cluster's representative."""
    hasher = OnePermutation(rule.bands, rule.rows_per_band)
    shingle_words = rule.shingle_words
    schema = (
        f"{DOC_KEY_SCHEMA}, n_shingles bigint, digest binary, buckets array<bigint>"
    )
    sketches = map_slices(
        select_keyed_texts(docs),
        lambda batch: _sketch_batch(batch, shingle_words, hasher),
        schema,
    )
    sketches = materialise(sketches, "sketches")
    nodes = materialise(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            *map(
                expr,
                [
                    "min(struct(isnull(doc.id) last, doc)) rank",
                    "count(*) copies",
                    "first(buckets) buckets",
                ],
            )
        )
        .withColumn("node", monotonically_increasing_id()),
        "nodes",
    )
    labelled = _join_component_labels(
        nodes.drop("buckets"), _find_components(docs, nodes, rule)
    )
    labelled = materialise(labelled.filter("linked OR copies > 1"), "labelled")
    leaders = materialise(
        labelled.groupBy("component").agg(F.min("rank")["doc"].alias("leader")),
        "leaders",
    )
    leader_by_digest = materialise(
        lookup_join(labelled, leaders, "component", "left").select("digest", "leader"),
        "groups",
    )
    clustered = lookup_join(
        sketches.drop("buckets"), leader_by_digest, "digest", "left"
    )
    return clustered.selectExpr("doc", "n_shingles", "coalesce(leader, doc) AS leader")


def _find_components(
    docs: DataFrame, nodes: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return the connected ``component`` of every ``node`` that has at least one edge."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), count("*").alias("n_nodes")
    )
    hubs = materialise(hubs.filter("n_nodes > 1"), "hubs")
    spokes = materialise(
        lookup_join(members, hubs, "bucket", "left").filter("node != hub"), "spokes"
    )
    sets = _materialise_shingle_sets(
        docs,
        nodes.join(
            spokes.selectExpr("explode(array(node, hub)) AS node").distinct(), "node"
        ),
        rule,
    )
    edges = _confirmed(spokes, sets, rule)
    labels = components(edges)

    # Every spoke has been compared with its hub, so only spoke-to-spoke pairs can be unresolved.
    spokes = materialise(
        _join_component_labels(
            spokes.filter("n_nodes > 2").select("node", "bucket"), labels
        ),
        "spokes",
    )
    unresolved_buckets = (
        spokes.groupBy("bucket")
        .agg(expr("min(component) != max(component) AS divided"))
        .filter("divided")
    )
    unresolved_buckets = materialise(unresolved_buckets, "divided")
    if unresolved_buckets.isEmpty():
        return labels
    unresolved_nodes = (
        lookup_join(spokes, unresolved_buckets, "bucket", "left_semi")
        .select("node", "component")
        .distinct()
    )
    sets = materialise(sets.hint("merge").join(unresolved_nodes, "node"), "undecided")
    members = _assign_prefix_buckets(sets, rule)
    sets = sets.drop("component")

    # Start with the node that has the most slack (reach - size), as it tends to match most of its bucket in one pass.
    hubs = materialise(
        get_top_n_rows(members, ["bucket"], [expr("size - reach"), "node"], 1, "place"),
        "hubs",
    )
    hubs_per_bucket, is_last_pass = 1, False
    while True:
        new_edges = _confirmed(_generate_hub_pairs(members, hubs, rule), sets, rule)
        if has_new_edges := not new_edges.isEmpty():
            edges = edges.union(new_edges)
            labels = components(edges)
        if is_last_pass:
            return labels
        if has_new_edges:
            members = materialise(
                _join_component_labels(members.drop("component"), labels).drop(
                    "linked"
                ),
                "members",
            )
        hub_candidates = _find_outside_largest_component(members)
        hubs_per_bucket = hubs_per_bucket * _HUB_GROWTH
        if hub_candidates.isEmpty():
            return labels
        hubs = hub_candidates.filter(
            uniform_hash("hub", "node") * col("n_outside") < hubs_per_bucket
        )
        is_last_pass = hub_candidates.filter(
            col("n_outside") >= hubs_per_bucket
        ).isEmpty()


def _join_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels, "node", "left")
    return joined.withColumns(
        {"linked": isnotnull("component"), "component": coalesce("component", "node")}
    )


def _materialise_shingle_sets(
    docs: DataFrame, nodes: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Materialise ``shingles`` for the given nodes only, since shingle sets are larger than the source texts."""
    shingle_words = rule.shingle_words

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = compute_shingle_sets(batch["text"], shingle_words)
        offsets = lengths_to_offsets([len(shingles) for shingles in sets])
        return {
            "node": batch["node"],
            "shingles": list_array(np.concatenate(sets).view(np.int64), offsets),
        }

    texts = join_doc_results(
        docs.select("doc_id", "text"), nodes.select("rank.doc", "node"), "inner"
    )
    texts = get_top_n_rows(
        texts.select("node", text_or_empty("row.text").alias("text")),
        ["node"],
        ["node"],
        1,
        "copy",
    )
    return materialise(
        map_slices(texts, shingle_batch, "node bigint, shingles array<bigint>"), "sets"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Materialise the (``node``, ``hub``) pairs whose full shingle sets meet the similarity threshold."""
    pairs = materialise(pairs.select("node", "hub").distinct(), "pairs")
    if pairs.isEmpty():
        return pairs
    max_size_sql = rule.largest_partner(
        "size(array_intersect(shingles, hub_shingles))", "size(shingles)"
    )
    # Force a sort-merge join: similar sets compress so well on disk that Spark's size estimate is unsafe for broadcasting.
    sets = sets.hint("merge")
    joined = lookup_join(pairs, sets.toDF("hub", "hub_shingles"), "hub", "left").join(
        sets, "node"
    )
    return materialise(
        joined.filter(f"size(hub_shingles) <= {max_size_sql}").select("node", "hub"),
        "links",
    )


def _assign_prefix_buckets(sets: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Assign each ``node`` to a ``bucket`` for every shingle that could be the rarest one it shares with a match.

    The overlap with such a match is limited to that shingle and the more frequent ones, which gives ``reach``, an upper
    bound on the match's size. Two nodes can match only if, in some bucket, each one's ``size`` is at most the other's
    ``reach``. Each row also has the count and bitmap of its node's ``shared`` shingles: those that occur in another node.
    """
    shingles = sets.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shingle_counts = materialise(
        shingles.groupBy("shingle").count().filter("count > 1"), "counts"
    )
    bitmap_exprs = [
        f"bit_xor(if(pmod(shiftright(shingle, 6), {len(_BITMAP)}) = {i}, shiftleft(1L, int(shingle & 63)), 0)) "
        f"OVER (PARTITION BY node) AS {name}"
        for i, name in enumerate(_BITMAP)
    ]
    return materialise(
        lookup_join(shingles, shingle_counts, "shingle", "left")
        .filter("count > 1")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle) AS overlap",
        )
        .selectExpr("*", f"{rule.largest_partner('overlap', 'size')} AS reach")
        .selectExpr("*", "count(*) OVER (PARTITION BY node) AS shared", *bitmap_exprs)
        .filter("reach >= overlap")
        .drop("overlap", "count")
        .withColumnRenamed("shingle", "bucket"),
        "members",
    )


def _find_outside_largest_component(members: DataFrame) -> DataFrame:
    """Materialise the members outside each bucket's largest component that could still have a match in the bucket.

    Every unresolved pair includes one of them, so members of the largest component never need to be compared with each
    other. ``n_outside`` counts all of the bucket's members outside that component.
    """
    component_sizes = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = component_sizes.agg(
        expr("max_by(component, count) AS largest"),
        expr("sum(count) - max(count) AS n_outside"),
    )
    # Pareto frontier of (size, reach): in ascending size order, keep entries whose reach exceeds all earlier ones.
    frontier_sql = """aggregate(
        sort_array(collect_list(struct(size, reach))), cast(array() AS array<struct<size: int, reach: bigint>>),
        (best, next) -> if(next.reach <= try_element_at(best, -1).reach, best, array_append(best, next))) AS best"""
    frontiers = (
        members.groupBy("bucket", "size")
        .agg(F.max("reach").alias("reach"))
        .groupBy("bucket")
        .agg(expr(frontier_sql))
    )
    buckets = materialise(
        bucket_stats.filter("n_outside > 0").join(frontiers, "bucket"), "buckets"
    )
    candidates = lookup_join(members, buckets, "bucket", "left").filter(
        "component != largest AND exists(best, other -> other.size <= reach AND size <= other.reach)"
    )
    return materialise(candidates.drop("largest", "best"), "outsiders")


def _generate_hub_pairs(
    members: DataFrame, hubs: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Pair each hub with the members of its bucket that are in another component and pass the size and bitmap filters."""
    column_mapping = {name: f"hub_{name}" for name in hubs.drop("bucket").columns} | {
        "node": "hub"
    }
    # Each bit that differs between two bitmaps implies a shingle that only one of the nodes has.
    hamming_sql = " + ".join(f"bit_count({name} ^ hub_{name})" for name in _BITMAP)
    max_size_sql = rule.largest_partner(
        f"(shared + hub_shared - ({hamming_sql})) DIV 2", "size"
    )
    pairs = lookup_join(
        members, hubs.withColumnsRenamed(column_mapping), "bucket", "left"
    )
    return pairs.filter(
        f"component != hub_component AND size <= hub_reach AND hub_size <= least(reach, {max_size_sql})"
    )


def _sketch_batch(
    batch: pa.RecordBatch, shingle_words: int, hasher: OnePermutation
) -> dict:
    sets = compute_shingle_sets(batch["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    buckets = hasher.buckets([shingles for shingles in sets if len(shingles)])
    return {
        "doc": batch["doc"],
        "n_shingles": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in sets
        ],
        "buckets": list_array(
            buckets.ravel().view(np.int64),
            lengths_to_offsets((sizes > 0) * hasher.bands),
        ),
    }
