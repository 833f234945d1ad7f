"""The last step of a nearest-neighbour join: comparing the queries of each grid cell with that cell's candidates."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from hearthmap.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NEIGHBOURS_TYPE = MapType(
    StringType(),
    StructType()
    .add("ids", ArrayType(LongType()))
    .add("distances", ArrayType(DoubleType())),
)

# Distances are computed in blocks of about this many query-candidate pairs, so that each block fits in the CPU cache.
_PAIRS_PER_BLOCK = 1 << 16


class _LayerCandidates(NamedTuple):
    """The candidates of one layer in one cell, sorted by ascending id. ``points`` has the rows x, y, reach and core."""

    k: int
    radius: float
    ids: np.ndarray
    points: np.ndarray


def search_cells(
    batches: Iterator[pa.RecordBatch], task: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Find each query's neighbours in batches sorted by the ``task`` columns, with candidates first in each task."""
    layers: dict[str, _LayerCandidates] = {}
    last_task_key = None
    for batch in filter(len, batches):
        points = np.stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("x", "y", "reach", "core")
            ]
        )
        ids, k_values, radii = (
            batch[name].fill_null(0).to_numpy() for name in ("target_id", "k", "radius")
        )
        layer_names = batch["layer"]
        is_query = layer_names.is_null()
        is_task_start = _group_start_mask([batch[name] for name in task])
        is_task_start[0] = [batch[name][0] for name in task] != last_task_key
        last_task_key = [batch[name][-1] for name in task]

        matches = []
        group_starts = np.flatnonzero(
            is_task_start | _group_start_mask([is_query, layer_names.fill_null("")])
        )
        for start, end in pairwise([*group_starts.tolist(), len(batch)]):
            if is_task_start[start]:
                layers = {}
            name = layer_names[start].as_py()
            if name is None:
                for name, layer in layers.items():
                    block_size = max(1, _PAIRS_PER_BLOCK // len(layer.ids))
                    for block_start in range(start, end, block_size):
                        query_idx, neighbour_ids, distances = _find_nearest_neighbours(
                            points[:, block_start : min(block_start + block_size, end)],
                            layer,
                        )
                        matches.append(
                            (name, query_idx + block_start, neighbour_ids, distances)
                        )
            else:
                layer = _LayerCandidates(
                    k_values[start], radii[start], ids[start:end], points[:, start:end]
                )
                layers[name] = (
                    _concat_layers(layers[name], layer) if name in layers else layer
                )
        result_batch = pa.record_batch(
            [batch["_query"], _to_map_array(matches, len(batch))],
            ["_query", "neighbours"],
        )
        yield result_batch.filter(is_query)


def _group_start_mask(columns: list[pa.Array]) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    changed = [
        pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        for column in columns
    ]
    return np.append(True, np.any(changed, axis=0))


def _concat_layers(head: _LayerCandidates, tail: _LayerCandidates) -> _LayerCandidates:
    return head._replace(
        ids=np.append(head.ids, tail.ids), points=np.hstack([head.points, tail.points])
    )


def _find_nearest_neighbours(
    queries: np.ndarray, layer: _LayerCandidates
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, neighbour ids and distances, ordered by query, distance and id."""
    (x, y, reach, core), (target_x, target_y, target_reach, target_core) = (
        queries[:, :, None],
        layer.points,
    )
    lower_bounds = distances = np.sqrt((x - target_x) ** 2 + (y - target_y) ** 2)
    has_geometries = reach.any() or target_reach.any()
    if has_geometries:
        lower_bounds = distances - reach - target_reach
        distances = np.maximum(distances - core - target_core, 0)
        # Once k targets are known to be at distance 0, prune those with higher ids: they would lose the tie-break.
        lower_bounds[
            np.cumsum(distances == 0, axis=1) - (distances == 0) >= layer.k
        ] = np.inf
    max_distance = layer.radius
    if len(layer.ids) > layer.k:
        kth_distance = (
            distances.min(axis=1)
            if layer.k == 1
            else np.partition(distances, layer.k - 1)[:, layer.k - 1]
        )
        max_distance = np.minimum(kth_distance, max_distance)[:, None]
    query_idx, target_idx = np.nonzero(lower_bounds <= max_distance)
    target_idx = target_idx[np.lexsort((distances[query_idx, target_idx], query_idx))]
    keep_mask = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < layer.k
    )
    if has_geometries:
        keep_mask |= reach[query_idx, 0] + target_reach[target_idx] > 0
    query_idx = query_idx[keep_mask]
    target_idx = target_idx[keep_mask]
    return query_idx, layer.ids[target_idx], distances[query_idx, target_idx]


def _to_map_array(
    matches: list[tuple[str, np.ndarray, np.ndarray, np.ndarray]], row_count: int
) -> pa.MapArray:
    """Group flat results into one map per row, from layer name to the lists of ids and distances."""
    empty = np.empty(0, np.int64)
    layer_names, row_idx, ids, distances = zip(
        *matches, ("", empty, empty, np.empty(0))
    )
    block_idx = np.repeat(
        np.arange(len(layer_names)), [len(block) for block in row_idx]
    )
    row_idx = np.concatenate(row_idx)
    order = np.argsort(row_idx, kind="stable")
    row_idx, block_idx = row_idx[order], block_idx[order]
    entry_starts = np.flatnonzero(
        np.diff(row_idx, prepend=-1) | np.diff(block_idx, prepend=-1)
    )
    offsets = np.append(entry_starts, len(row_idx)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, np.concatenate(values)[order])
        for values in (ids, distances)
    ]
    return pa.MapArray.from_arrays(
        np.searchsorted(row_idx[entry_starts], np.arange(row_count + 1)).astype(
            np.int32
        ),
        pa.array(layer_names).take(block_idx[entry_starts]),
        pa.StructArray.from_arrays(list_arrays, ["ids", "distances"]),
    )
