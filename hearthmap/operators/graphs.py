"""Connected components and shortest paths on undirected spatial graphs.

Paths across a street network are hundreds of edges long, and one join per hop would need as many shuffles. Instead, the
edges are sorted along a space-filling curve and split into patches (local subgraphs) of bounded size. Each task solves
a whole patch in memory, and shuffles only reconcile the few boundary nodes that patches share.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, conv, floor, isnotnull, least, pmod

from hearthmap.operators.joins import lookup_join
from hearthmap.shipping import register_pickle_by_value
from hearthmap.sources.scratch import materialise

register_pickle_by_value(__name__)

EDGES_PER_PATCH = 10_000


def z_order_index(latitude: str, longitude: str) -> Column:
    """Return a point's Z-order index at about 100 m resolution. Points with close indices tend to be close in space."""

    def spread_bits(column: str) -> Column:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return conv(
            F.bin(pmod(floor((col(column) + 180) * 1024), 1 << 20)), 4, 10
        ).cast("bigint")

    return spread_bits(latitude) * 2 + spread_bits(longitude)


def connected_components(
    edges: DataFrame, keys: Sequence[str] = (), edges_per_patch: int = EDGES_PER_PATCH
) -> DataFrame:
    """Label each ``node`` of each key's graph with its ``component``: the smallest node id it is connected to.

    ``edges`` has ``src``, ``dst`` and a ``position`` such as ``z_order_index``. Each patch is contracted to its local
    components. Components that share a node are linked, and the much smaller graph of links is solved recursively.
    """
    if edges_per_patch < 2:
        raise ValueError("a patch needs at least two edges")
    node_keys = [*keys, "node"]
    sort_columns = [*keys, "position", "src", "dst"]
    schema = edges.selectExpr(*keys, "src AS node", "position", "src AS root").schema
    label_patches = partial(
        _label_patch_components, keys=list(keys), size=edges_per_patch
    )
    local_labels = materialise(
        edges.select(sort_columns)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .mapInPandas(label_patches, schema),
        "patches",
    )
    labels = local_labels.groupBy(node_keys).agg(F.min("root").alias("component"))
    links = (
        local_labels.join(labels, node_keys)
        .where("root != component")
        .groupBy(*keys, col("root").alias("src"), col("component").alias("dst"))
        .agg(F.min("position").alias("position"))
    )
    links = materialise(links, "links")
    if links.isEmpty():
        return labels
    merged = connected_components(links, keys, edges_per_patch)
    merged = materialise(
        merged.selectExpr(*keys, "node AS component", "component AS merged"), "merged"
    )
    relabelled = lookup_join(labels, merged, [*keys, "component"], "left")
    return relabelled.select(
        *node_keys, coalesce("merged", "component").alias("component")
    )


def shortest_path_distances(
    edges: DataFrame,
    sources: DataFrame,
    limit: float = math.inf,
    edges_per_patch: int = EDGES_PER_PATCH,
) -> DataFrame:
    """Return the shortest-path ``distance`` from the nearest source to each ``node`` within ``limit`` of a source.

    ``edges`` has ``src``, ``dst``, ``length`` and ``position``. Each iteration runs Dijkstra's algorithm on the patches
    containing a node whose distance was improved by another patch, until the distances converge.
    """
    sort_columns = ["position", "src", "dst"]
    patches = materialise(
        edges.repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
        .selectExpr(
            f"monotonically_increasing_id() DIV {edges_per_patch} AS patch",
            "src",
            "dst",
            "length",
        ),
        "patches",
    )
    patch_nodes = patches.selectExpr(
        "patch", "explode(array(src, dst)) AS node"
    ).distinct()
    # One row per (patch, node). ``distance`` is the global best so far; ``is_news`` is true until the patch uses it.
    source_distances = sources.selectExpr("node", "0D AS distance").distinct()
    state = patch_nodes.join(source_distances, "node", "left").withColumn(
        "is_news", isnotnull("distance")
    )
    while True:
        state = materialise(state, "distances")
        frontier = state.where("is_news").select("patch", "node", "distance")
        if frontier.isEmpty():
            return state.dropna(subset="distance").select("node", "distance").distinct()
        patch_distances = (
            patches.join(frontier.select("patch").distinct(), "patch", "left_semi")
            .groupBy("patch")
            .cogroup(frontier.groupBy("patch"))
            .applyInPandas(
                lambda patch_edges, start_nodes: _run_patch_dijkstra(
                    patch_edges, start_nodes, limit
                ),
                "patch long, node long, found double",
            )
        )
        state = (
            state.join(patch_distances, ["patch", "node"], "left")
            .withColumn("own", least("distance", "found"))
            .withColumn("distance", F.min("own").over(Window.partitionBy("node")))
            .selectExpr(
                "patch", "node", "distance", "NOT (own <=> distance) AS is_news"
            )
        )


def _label_patch_components(
    batches: Iterator[pd.DataFrame], keys: list[str], size: int
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), size):
            patch = batch.iloc[start : start + size]
            endpoints = patch.melt(
                [*keys, "position"], ["src", "dst"], value_name="node"
            ).groupby([*keys, "node"])
            nodes = endpoints["position"].min().reset_index()
            roots = compute_component_labels(
                *endpoints.ngroup().to_numpy().reshape(2, -1), len(nodes)
            )
            yield nodes.assign(root=nodes["node"].to_numpy()[roots])


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest zero-based node index in each node's component, using tree hooking and pointer jumping."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _run_patch_dijkstra(
    edges: pd.DataFrame, start_nodes: pd.DataFrame, limit: float
) -> pd.DataFrame:
    adjacency = defaultdict(list)
    for src, dst, length in zip(
        edges["src"].tolist(), edges["dst"].tolist(), edges["length"].tolist()
    ):
        adjacency[src].append((dst, length))
        adjacency[dst].append((src, length))
    queue = sorted(zip(start_nodes["distance"].tolist(), start_nodes["node"].tolist()))
    settled = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = distance
            for neighbour, length in adjacency[node]:
                if neighbour not in settled and distance + length <= limit:
                    heapq.heappush(queue, (distance + length, neighbour))
    return pd.DataFrame(
        {
            "patch": start_nodes["patch"].iloc[0],
            "node": list(settled),
            "found": list(settled.values()),
        }
    )
