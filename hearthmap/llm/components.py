"""Connected components of an arbitrary graph, using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, when, xxhash64

from hearthmap.llm.tasks import map_batches
from hearthmap.operators.graphs import compute_component_labels
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.scratch import materialise

EDGES_PER_TASK = 500_000


def components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``node`` with its connected ``component``, identified by one of the component's nodes.

    ``edges_df`` is a materialised edge list with columns ``node`` and ``hub``. Each round assigns every node to the
    lowest-hashing node among itself and its neighbours, which shrinks the graph by a constant factor. This recurses on
    the contracted graph until the remaining edges fit in a single task.
    """
    if edges_df.count() <= links_per_task:
        return materialise(
            map_batches(edges_df.coalesce(1), _label, "node bigint, component bigint"),
            "components",
        )
    neighbours_df = edges_df.selectExpr(
        "stack(2, node, hub, hub, node) AS (node, other)"
    )
    lower_hash_neighbour = when(
        xxhash64(lit(seed), "other") < xxhash64(lit(seed), "node"), col("other")
    )
    candidates_df = neighbours_df.select(
        "node", lower_hash_neighbour.otherwise(col("node")).alias("parent")
    )
    parents_df = candidates_df.groupBy("node").agg(
        min_by("parent", xxhash64(lit(seed), "parent")).alias("parent")
    )
    parents_df = materialise(parents_df, "parents")
    for _ in range(2):
        edges_df = materialise(
            lookup_join(edges_df, parents_df, "node", "left")
            .selectExpr("hub AS node", "parent AS hub")
            .distinct(),
            "links",
        )
    parent_labels_df = components(
        edges_df.filter("node != hub"), links_per_task, seed + 1
    ).withColumnRenamed("node", "parent")
    labelled_df = lookup_join(parents_df, parent_labels_df, "parent", "left")
    return materialise(
        labelled_df.selectExpr("node", "coalesce(component, parent) AS component"),
        "components",
    )


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    if edge_arrays := [
        np.stack([batch["node"].to_numpy(), batch["hub"].to_numpy()])
        for batch in batches
    ]:
        nodes, node_idx = np.unique(
            np.concatenate(edge_arrays, axis=1), return_inverse=True
        )
        yield {
            "node": nodes,
            "component": nodes[
                compute_component_labels(*node_idx.reshape(2, -1), len(nodes))
            ],
        }
