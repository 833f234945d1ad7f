"""Exact planar k-nearest-neighbour (kNN) joins for any point density and search distance.

A fixed grid compares too many pairs in town centres and finds no matches in rural areas, so the grid is adaptive.
Queries and targets are first aggregated to counts and extents per cell, which is enough to prune the target cells for
each query cell. Query cells that still have too many candidates are split recursively until the number is bounded.
Only then are the points themselves shuffled, once, and each query is compared with its cell's candidates.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    explode,
    expr,
    floor,
    lit,
    min_by,
    pmod,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hearthmap.functions.hashing import partition_hash
from hearthmap.operators.cell_search import NEIGHBOURS_TYPE, search_cells
from hearthmap.operators.joins import join_summary, lookup_join
from hearthmap.operators.ranking import get_top_n_rows
from hearthmap.sources.scratch import materialise

# Each split divides the cell size by this factor. Splitting stops at 1 mm, the precision of stored coordinates.
_CELL_SPLIT_FACTOR = 4
_MIN_CELL_SIZE_M = 0.001

# A search without a radius starts from a grid with about this many cells per axis across the targets' extent.
_INITIAL_CELLS_PER_AXIS = 8

_QUERY_CELL = ["q_col", "q_row"]
_TARGET_CELL = ["t_col", "t_row"]
_LAYER_COLUMNS = ["layer", "k", "radius"]
_CELL_AGGREGATES = dict(
    n="count(*)",
    west="min(x)",
    east="max(x)",
    south="min(y)",
    north="max(y)",
    reach="max(reach)",
)


@dataclass(frozen=True)
class KnnSearch:
    """Search parameters: find the ``k`` nearest targets of a layer within ``radius``."""

    k: int = 1
    radius: float = math.inf

    def __post_init__(self):
        if self.k < 1 or not self.radius > 0:
            raise ValueError(f"k and radius must be positive: {self}")


@dataclass(frozen=True)
class CellLimits:
    """Thresholds for partitioning the search. They affect its cost, never its result.

    A cell with more than ``candidates`` is split, unless all such cells together need fewer than ``negligible_pairs``
    comparisons and none exceeds the limit by more than a factor of ``_CELL_SPLIT_FACTOR`` squared. A cell with more
    than ``queries`` is salted across several tasks.
    """

    candidates: int = 4096
    queries: int = 4096
    negligible_pairs: int = 300_000_000


def nearest_neighbours(
    queries: DataFrame,
    targets: DataFrame,
    search: KnnSearch | Mapping[str, KnnSearch],
    keys: Sequence[str] = (),
    tolerance: float = 0.0,
    limits: CellLimits = CellLimits(),
) -> DataFrame:
    """Add ``neighbours`` to each query: a map from layer to the ``ids`` and ``distances`` of its nearest targets.

    ``queries`` has ``x`` and ``y``; ``targets`` also has ``layer`` and ``target_id``. Only rows with equal, non-null
    ``keys`` are compared. ``search`` either applies to every layer or maps the layers to search to their parameters.
    Neighbours are ordered by distance, then by id, and layers with no neighbours are omitted from the map.

    With a ``tolerance``, a neighbour may be that fraction further away than the true one, which reduces the cost.

    A row may represent a shape that lies within ``reach`` metres of its point and covers everything within ``core`` of
    it. Every target that could be among the nearest is then returned, with an upper bound on its distance. Splitting
    cannot separate a cluster of overlapping shapes, so the cluster is sharded across tasks, and a nearby query gets one
    output row per shard.
    """
    keys = list(keys)
    searches = (
        [search]
        if isinstance(search, KnnSearch)
        else list(search.values()) or [KnnSearch()]
    )
    radius = max(spec.radius for spec in searches)
    max_k = max(spec.k for spec in searches)
    targets_are_shapes = "reach" in targets.columns
    if math.isfinite(radius) and (targets_are_shapes or "reach" in queries.columns):
        raise ValueError("shapes can only be searched without a radius")
    pending_queries = queries.select(
        *keys, *_position_columns(queries), struct("*").alias("_query")
    )
    targets = _prepare_targets(targets, search, keys)
    cell_size, cell_ranges = _plan_initial_grid(targets, radius)

    task_inputs, oversized_pairs = [], None
    while True:
        pending_queries = _assign_cells(pending_queries, _QUERY_CELL, cell_size)
        targets = _assign_cells(targets, _TARGET_CELL, cell_size)
        query_cells = _aggregate_cells(pending_queries, keys, "q")
        target_cells = _aggregate_cells(targets, [*keys, *_LAYER_COLUMNS], "t")
        if oversized_pairs is None:
            pairs = _build_initial_cell_pairs(
                query_cells, target_cells, keys, cell_ranges
            )
        else:
            pairs = _build_child_cell_pairs(
                query_cells, target_cells, keys, oversized_pairs
            )
        plan = _CellPlan(
            _prune_cell_pairs(pairs, keys, tolerance),
            keys,
            cell_size,
            limits,
            targets_are_shapes,
        )
        task_inputs += [plan.settled_queries(pending_queries), plan.candidates(targets)]
        if not plan.needs_cutting:
            break
        oversized_pairs = plan.crowded_pairs
        pending_queries = materialise(
            _filter_to_paired_cells(
                pending_queries, oversized_pairs, [*keys, *_QUERY_CELL]
            ),
            "crowded-queries",
        )
        targets = _filter_to_paired_cells(
            targets, oversized_pairs, [*keys, "layer", *_TARGET_CELL]
        )
        targets = materialise(
            _limit_colocated_targets(targets, keys, max_k), "crowded-targets"
        )
        cell_size /= _CELL_SPLIT_FACTOR

    task_keys = [*keys, "_side", *_QUERY_CELL, "_share"]
    output_schema = StructType([pending_queries.schema["_query"]]).add(
        "neighbours", NEIGHBOURS_TYPE
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), task_inputs)
        .repartition(*task_keys)
        .sortWithinPartitions(*task_keys, asc_nulls_last("layer"), "target_id")
        .mapInArrow(partial(search_cells, task=task_keys), output_schema)
        .select("_query.*", "neighbours")
    )


def explode_neighbours(df: DataFrame) -> DataFrame:
    """Return one row per query and neighbour, with ``layer``, 1-based ``rank_no``, ``target_id`` and ``distance_m``."""
    query_columns = df.drop("neighbours").columns
    by_layer = df.select(*query_columns, explode("neighbours").alias("layer", "_found"))
    ranked = by_layer.select(
        "*", posexplode("_found.distances").alias("_index", "distance_m")
    )
    neighbour_exprs = [
        "_index + 1 AS rank_no",
        "_found.ids[_index] AS target_id",
        "distance_m",
    ]
    return ranked.selectExpr(*query_columns, "layer", *neighbour_exprs)


def nearly_nearest(
    queries: DataFrame, targets: DataFrame, tolerance: float = 0.1, slack_m: float = 50
) -> DataFrame:
    """Find an approximate nearest neighbour per query and layer, within ``(1 + tolerance) * nearest + slack_m``.

    Targets are downsampled to one representative per layer and small grid cell, which shrinks dense clusters before the
    search. The output has the schema of ``explode_neighbours``.
    """
    cell_size = slack_m / (1 + tolerance) / math.sqrt(2)
    representatives = targets.groupBy(
        "layer", floor(col("x") / cell_size), floor(col("y") / cell_size)
    ).agg(
        F.min("target_id").alias("target_id"),
        *[min_by(axis, "target_id").alias(axis) for axis in "xy"],
    )
    representatives = materialise(
        representatives.select("layer", "target_id", "x", "y"), "stand-ins"
    )
    return explode_neighbours(
        nearest_neighbours(queries, representatives, KnnSearch(), tolerance=tolerance)
    )


class _CellPlan:
    """Plan for one grid level: which query cells to split further, and which candidates to send to the rest."""

    def __init__(
        self,
        pairs: DataFrame,
        keys: list[str],
        cell_size: float,
        limits: CellLimits,
        targets_are_shapes: bool,
    ):
        self._keys, self._side = keys, cell_size
        over_limit = col("candidates") > limits.candidates
        materialised_pairs = materialise(pairs, "cell-pairs")
        stats = materialised_pairs.agg(
            F.sum(when(over_limit, expr("double(q_n) * t_n"))).alias("crowded_pairs"),
            F.max("candidates").alias("candidates"),
            F.max("q_n").alias("queries"),
        )
        stats = stats.fillna(0).first()
        exceeds_split_threshold = (
            stats.crowded_pairs > limits.negligible_pairs
            or stats.candidates > limits.candidates * _CELL_SPLIT_FACTOR**2
        )
        self.needs_cutting = exceeds_split_threshold and cell_size > _MIN_CELL_SIZE_M
        needs_target_sharding = (
            targets_are_shapes and stats.candidates > limits.candidates
        )
        self._needs_sharing = needs_target_sharding or stats.queries > limits.queries
        self._pairs = materialised_pairs.withColumns(
            {
                "_cut": over_limit & self.needs_cutting,
                "_shares": ceil(col("q_n") / limits.queries),
                "_heaps": (
                    ceil(col("candidates") / limits.candidates)
                    if needs_target_sharding
                    else lit(1)
                ),
            }
        )
        self.crowded_pairs = self._pairs.filter("_cut")

    def settled_queries(self, queries: DataFrame) -> DataFrame:
        cell_keys = [*self._keys, *_QUERY_CELL]
        salt = lit(0)
        if self.needs_cutting or self._needs_sharing:
            skewed_cells = self._pairs.filter("_cut OR _shares * _heaps > 1").select(
                *cell_keys, "_cut", "_shares", "_heaps"
            )
            queries = join_summary(queries, skewed_cells.distinct(), cell_keys).filter(
                "_cut IS NOT TRUE"
            )
            query_bucket = pmod(
                partition_hash(queries.select("_query")), col("_shares")
            )
            queries = queries.fillna(1, ["_shares", "_heaps"]).withColumn(
                "_first", query_bucket * col("_heaps")
            )
            salt = explode(expr("sequence(_first, _first + _heaps - 1)"))
        return self._as_work(queries, salt, "_query")

    def candidates(self, targets: DataFrame) -> DataFrame:
        cell_keys = [*self._keys, "layer", *_TARGET_CELL]
        leaf_pairs = self._pairs.filter("NOT _cut").drop(
            "_cut", "q_n", "t_n", "candidates"
        )
        min_distance = _max_diagonal_sql(
            "x - q_east, q_west - x, 0", "y - q_north, q_south - y, 0"
        )
        replicated_targets = lookup_join(targets, leaf_pairs, cell_keys).filter(
            f"{min_distance} - q_reach - reach <= least(bound, radius)"
        )
        salts = expr(
            "sequence(pmod(xxhash64(target_id), _heaps), _shares * _heaps - 1, _heaps)"
        )
        return self._as_work(
            replicated_targets, explode(salts), *_LAYER_COLUMNS, "target_id"
        )

    def _as_work(self, df: DataFrame, salt: Column, *columns: str) -> DataFrame:
        cell_size = lit(self._side).alias("_side")
        return df.select(
            *self._keys,
            cell_size,
            *_QUERY_CELL,
            salt.alias("_share"),
            *_position_columns(df),
            *columns,
        )


def _position_columns(df: DataFrame) -> list[Column]:
    """Return the ``x``, ``y``, ``reach`` and ``core`` columns. The last two default to zero for plain points."""
    extents = [
        col(name) if name in df.columns else lit(0.0).alias(name)
        for name in ("reach", "core")
    ]
    return [col("x"), col("y"), *extents]


def _prepare_targets(
    targets: DataFrame, search: KnnSearch | Mapping[str, KnnSearch], keys: list[str]
) -> DataFrame:
    def to_struct(spec: KnnSearch) -> Column:
        return struct(lit(spec.k).alias("k"), lit(float(spec.radius)).alias("radius"))

    if isinstance(search, KnnSearch):
        search_col = to_struct(search)
    else:
        search_col = lit(None).cast("struct<k: int, radius: double>")
        for layer, spec in search.items():
            search_col = when(col("layer") == layer, to_struct(spec)).otherwise(
                search_col
            )
        targets = targets.filter(col("layer").isin(list(search)))
    targets_with_search = targets.withColumn("_search", search_col)
    return targets_with_search.select(
        *keys,
        "layer",
        "_search.*",
        col("target_id").cast("bigint"),
        *_position_columns(targets),
    )


def _plan_initial_grid(targets: DataFrame, radius: float) -> tuple[float, list[str]]:
    """Return the initial cell size and, per axis, the index range of the target cells a query cell must search."""
    if math.isfinite(radius):
        return radius * 1.001, [f"{index} - 1, {index} + 1" for index in _QUERY_CELL]
    extent = targets.agg(*[array(F.min(axis), F.max(axis)) for axis in "xy"]).first()
    spans = [(low or 0.0, high or 0.0) for low, high in extent]
    cell_size = max(
        1000.0, *[(high - low) / _INITIAL_CELLS_PER_AXIS for low, high in spans]
    )
    return cell_size, [
        f"{math.floor(low / cell_size)}L, {math.floor(high / cell_size)}L"
        for low, high in spans
    ]


def _assign_cells(
    points: DataFrame, cell_columns: list[str], cell_size: float
) -> DataFrame:
    return points.withColumns(
        {index: floor(col(axis) / cell_size) for index, axis in zip(cell_columns, "xy")}
    )


def _aggregate_cells(points: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    cells = points.groupBy(*keys, f"{prefix}_col", f"{prefix}_row")
    return cells.agg(
        *[
            expr(f"{agg_expr} AS {prefix}_{name}")
            for name, agg_expr in _CELL_AGGREGATES.items()
        ]
    )


def _build_initial_cell_pairs(
    query_cells: DataFrame,
    target_cells: DataFrame,
    keys: list[str],
    cell_ranges: list[str],
) -> DataFrame:
    for index, bounds in zip(_TARGET_CELL, cell_ranges):
        query_cells = query_cells.withColumn(
            index, expr(f"explode(sequence({bounds}))")
        )
    # Spark's size estimate ignores the exploded rows, so hint a sort-merge join to prevent it from broadcasting them.
    return query_cells.hint("merge").join(target_cells, [*keys, *_TARGET_CELL])


def _build_child_cell_pairs(
    query_cells: DataFrame,
    target_cells: DataFrame,
    keys: list[str],
    parent_pairs: DataFrame,
) -> DataFrame:
    """Pair the query and target cells whose parent cells are paired in ``parent_pairs``."""

    def with_parent_cell(cells: DataFrame, cell_columns: list[str]) -> DataFrame:
        return cells.withColumns(
            {
                f"{index}_up": floor(col(index) / _CELL_SPLIT_FACTOR)
                for index in cell_columns
            }
        )

    parent_pairs = parent_pairs.selectExpr(
        *keys,
        "layer",
        *[f"{index} AS {index}_up" for index in _QUERY_CELL + _TARGET_CELL],
    )
    return (
        with_parent_cell(target_cells, _TARGET_CELL)
        .join(parent_pairs, [*keys, "layer", "t_col_up", "t_row_up"])
        .join(
            with_parent_cell(query_cells, _QUERY_CELL), [*keys, "q_col_up", "q_row_up"]
        )
    )


def _prune_cell_pairs(pairs: DataFrame, keys: list[str], tolerance: float) -> DataFrame:
    """Drop target cells beyond the search radius, or beyond the upper bound on the k-th nearest target's distance."""
    min_distance = _max_diagonal_sql(
        "t_west - q_east, q_west - t_east, 0", "t_south - q_north, q_south - t_north, 0"
    )
    max_distance = _max_diagonal_sql(
        "t_east - q_west, q_east - t_west", "t_north - q_south, q_north - t_south"
    )
    cell_keys = [*keys, *_QUERY_CELL]
    layer_window = Window.partitionBy(*cell_keys, "layer")
    return (
        pairs.withColumns(
            {
                "near": expr(f"{min_distance} - q_reach - t_reach"),
                "far": expr(max_distance),
            }
        )
        .filter("near <= radius")
        .repartition(*cell_keys)
        .withColumn("certain", F.sum("t_n").over(layer_window.orderBy("far")))
        .withColumn(
            "bound",
            expr("min(if(certain >= k, far, double('inf')))").over(layer_window),
        )
        .filter(f"far <= bound OR near * {1 + tolerance}D <= bound")
        .withColumn("candidates", F.sum("t_n").over(Window.partitionBy(*cell_keys)))
        .select(
            *cell_keys,
            "layer",
            *_TARGET_CELL,
            *[f"q_{name}" for name in _CELL_AGGREGATES],
            "t_n",
            "bound",
            "candidates",
        )
    )


def _max_diagonal_sql(widths: str, heights: str) -> str:
    """Build SQL for the diagonal of a rectangle with the greatest of ``widths`` and the greatest of ``heights``."""
    return f"sqrt(pow(greatest({widths}), 2) + pow(greatest({heights}), 2))"


def _filter_to_paired_cells(
    points: DataFrame, pairs: DataFrame, cell_keys: list[str]
) -> DataFrame:
    return join_summary(
        points, pairs.select(cell_keys).distinct(), cell_keys, "left_semi"
    )


def _limit_colocated_targets(targets: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Keep the ``k`` lowest ids among co-located points. Splitting cannot separate them, and the rest never match."""
    points = get_top_n_rows(
        targets.filter("reach = 0"),
        [*keys, "layer", "x", "y"],
        ["target_id"],
        k,
        "_copy",
    )
    return points.drop("_copy").unionByName(targets.filter("reach > 0"))
