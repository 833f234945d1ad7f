"""Spatial joins of points and geometries to bounding boxes, implemented as equi-joins on grid cells.

Boxes range in size from a street to a whole country, so the grid has several levels. Each box is indexed at the finest
level where it spans a bounded number of cells, and is compared only with the rows in those cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode, expr, lit

from hearthmap.functions.boxes import box_contains_point, box_within, boxes_overlap
from hearthmap.functions.geometry import envelope, intersects_box
from hearthmap.operators.columns import with_columns_evaluated_once
from hearthmap.operators.joins import is_tiny, lookup_join

# Cell size in degrees for each grid level, and the maximum number of cells a box may span along each axis.
_CELL_SIZES = (1 / 32, 1 / 2, 8.0, 128.0)
_MAX_CELLS_ACROSS = 16

# Coordinates beyond this limit are invalid and are clamped to the outermost cells.
_MAX_ABS_DEGREES = 1000


def join_points_to_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each row of ``points`` (``latitude``, ``longitude``) to every row of ``boxes`` whose ``box`` contains it."""
    boxes = _assign_grid_level(boxes, "box")
    probes = points.selectExpr(
        "*", "double(latitude) AS _lat", "double(longitude) AS _lon"
    )
    probes = probes.withColumn("_side", explode(lit(_get_used_cell_sizes(boxes))))
    probes = probes.withColumns(
        {"_row": expr(_cell_index("_lat")), "_col": expr(_cell_index("_lon"))}
    )
    cell_keys = ["_side", "_row", "_col"]
    pairs = lookup_join(
        probes,
        _explode_to_cells(boxes.withColumnRenamed("_own_side", "_side"), "box"),
        cell_keys,
        exploded=True,
    )
    return pairs.filter(box_contains_point("box", "_lat", "_lon")).drop(
        *cell_keys, "_lat", "_lon"
    )


def join_geometries_to_boxes(
    geometries: DataFrame, boxes: DataFrame, *join_keys: str
) -> DataFrame:
    """Join each row of ``geometries`` to every row of ``boxes`` whose ``box`` intersects its ``geometry``.

    Rows must also match on ``join_keys``. Adds ``wholly_inside``, which is true if the box contains the whole geometry.
    """
    boxes = _assign_grid_level(boxes, "box")
    geometries = _assign_grid_level(
        with_columns_evaluated_once(
            geometries, {"_envelope": expr(envelope("geometry"))}
        ),
        "_envelope",
    )

    # Each pair is joined at the coarser of its two grid levels. ``_host`` records which input that level belongs to.
    # It is part of the join key, so two rows that were both replicated from finer levels never match there.
    geometry_cell_sizes = (
        _CELL_SIZES if is_tiny(boxes) else _get_used_cell_sizes(geometries)
    )
    join_levels = [("box", cell_size) for cell_size in _get_used_cell_sizes(boxes)]
    join_levels += [
        ("shape", cell_size)
        for cell_size in geometry_cell_sizes
        if cell_size > _CELL_SIZES[0]
    ]
    levels_sql = ", ".join(
        f"struct('{owner}' AS _host, {cell_size}D AS _side)"
        for owner, cell_size in join_levels
    )
    geometries, boxes = (
        df.selectExpr("*", f"inline(array({levels_sql}))") for df in (geometries, boxes)
    )
    geometries = geometries.filter(
        "if(_host = 'shape', _side = _own_side, _side >= _own_side)"
    ).drop("_own_side")
    boxes = boxes.filter(
        "if(_host = 'box', _side = _own_side, _side > _own_side)"
    ).drop("_own_side")

    cell_keys = ["_host", "_side", "_row", "_col"]
    pairs = lookup_join(
        _explode_to_cells(geometries, "_envelope"),
        _explode_to_cells(boxes, "box"),
        [*join_keys, *cell_keys],
        exploded=True,
    )
    # A pair may match in many cells. Deduplicate by keeping the cell that contains the overlap's south-west corner.
    south, west = (
        _cell_index(f"greatest(box.{edge}, _envelope.{edge})")
        for edge in ("min_lat", "min_lon")
    )
    overlapping = pairs.filter(
        f"{boxes_overlap('box', '_envelope')} AND _row = {south} AND _col = {west}"
    )
    # Only the few geometries that cross a box edge need the slow exact test, which is kept out of the join's codegen.
    flagged = with_columns_evaluated_once(
        overlapping, {"wholly_inside": expr(box_within("_envelope", "box"))}
    )
    return flagged.filter(f"wholly_inside OR {intersects_box('geometry', 'box')}").drop(
        *cell_keys, "_envelope"
    )


def _assign_grid_level(df: DataFrame, box_col: str) -> DataFrame:
    """Drop rows with an inverted box (min > max) and add ``_own_side``, the cell size of the box's grid level."""
    height = f"{box_col}.max_lat - {box_col}.min_lat"
    width = f"{box_col}.max_lon - {box_col}.min_lon"
    when_clauses = " ".join(
        f"WHEN greatest({height}, {width}) <= {cell_size * _MAX_CELLS_ACROSS} THEN {cell_size}D"
        for cell_size in _CELL_SIZES[:-1]
    )
    cell_size = expr(f"CASE {when_clauses} ELSE {_CELL_SIZES[-1]}D END")
    return df.filter(f"{height} >= 0 AND {width} >= 0").withColumn(
        "_own_side", cell_size
    )


def _get_used_cell_sizes(df: DataFrame) -> list[float]:
    """Return the cell sizes to probe. Pruning one avoids shuffling its probes, but saves nothing if ``df`` is broadcast."""
    used_sizes = [] if is_tiny(df) else df.agg(collect_set("_own_side")).first()[0]
    return sorted(used_sizes or _CELL_SIZES)


def _cell_index(coordinate: str) -> str:
    return f"floor(greatest(least({coordinate}, {_MAX_ABS_DEGREES}), -{_MAX_ABS_DEGREES}) / _side)"


def _explode_to_cells(df: DataFrame, box_col: str) -> DataFrame:
    for name, axis in (("_row", "lat"), ("_col", "lon")):
        cells = f"sequence({_cell_index(f'{box_col}.min_{axis}')}, {_cell_index(f'{box_col}.max_{axis}')})"
        df = df.withColumn(name, explode(expr(cells)))
    return df
