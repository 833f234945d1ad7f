"""Spatial joins on full geometries: k-nearest-neighbour and point-in-polygon."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, posexplode

from hearthmap.functions import geometry as geo
from hearthmap.functions.boxes import box_contains_point
from hearthmap.functions.hashing import fingerprint
from hearthmap.functions.projection import EPSG_3310, Albers
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.columns import with_columns_evaluated_once
from hearthmap.operators.joins import lookup_join, repartition_if_small
from hearthmap.operators.neighbours import (
    KnnSearch,
    nearest_neighbours,
    explode_neighbours,
)
from hearthmap.operators.pois import with_centroid, limit_duplicate_pois
from hearthmap.operators.ranking import get_top_n_rows
from hearthmap.sources.scratch import materialise, run_concurrently

# Target number of vertices per horizontal band when bucketing a polygon's segments.
_VERTICES_PER_BAND = 4

# Widen distance bounds by this factor so rounding error never prunes a shape that ties with the k-th neighbour.
_SAFETY_FACTOR = 1.0001


def nearest_centroids(
    shapes: DataFrame, pois: DataFrame, k: int = 50, projection: Albers = EPSG_3310
) -> DataFrame:
    """Find the ``k`` nearest POIs to each row's ``geometry`` by centroid distance, with no distance limit.

    Returns the row's other columns with ``rank_no``, ``neighbour_id`` and ``distance_m``.
    """
    queries = with_centroid(shapes, projection).drop("geometry")
    targets = with_centroid(pois, projection).selectExpr(
        "'poi' AS layer", "poi_id AS target_id", "x", "y"
    )
    inputs = run_concurrently(
        pois.sparkSession,
        *[partial(materialise, df, "centroids") for df in (queries, targets)],
    )
    neighbours = explode_neighbours(nearest_neighbours(*inputs, KnnSearch(k)))
    return neighbours.withColumnRenamed("target_id", "neighbour_id").drop(
        "x", "y", "layer"
    )


def nearest_geometries(
    shapes: DataFrame,
    pois: DataFrame,
    id_col: str,
    k: int = 3,
    projection: Albers = EPSG_3310,
) -> DataFrame:
    """Find the ``k`` nearest POIs to each shape by geometry distance, which is 0 if they touch or one contains the other.

    Candidates are pruned using bounding and inscribed circles, then exact distances are computed segment by segment.
    Returns ``id_col``, ``rank_no``, ``neighbour_id`` and ``distance_m``. Ties are broken by the smaller ID.
    """
    # Deduplicate identical geometries so their distances are computed only once.
    fingerprinted = with_columns_evaluated_once(
        shapes.select(id_col, "geometry"), {"shape": fingerprint("geometry")}
    )
    queries = get_top_n_rows(fingerprinted, ["shape"], [id_col], 1, "_copy").select(
        "shape", "geometry"
    )
    targets = pois.selectExpr("'poi' AS layer", "poi_id AS target_id", "geometry")
    queries, targets = run_concurrently(
        pois.sparkSession,
        *[partial(_prepare_shapes, df, projection) for df in (queries, targets)],
    )
    targets = limit_duplicate_pois(targets, k, poi_id="target_id")

    neighbours = nearest_neighbours(
        queries.select("shape", "x", "y", "reach"), targets, KnnSearch(k)
    )
    candidates = neighbours.selectExpr(
        "shape", "explode(map_values(neighbours)) AS found"
    ).selectExpr(
        "shape",
        f"found.distances[least({k}, size(found.ids)) - 1] * {_SAFETY_FACTOR} AS bound",
        "explode(found.ids) AS target_id",
    )
    distances = _measure(materialise(candidates, "candidates"), queries, targets)
    nearest = materialise(
        get_top_n_rows(
            distances, ["shape"], ["distance_m", "neighbour_id"], k, "rank_no"
        ),
        "nearest",
    )
    joined = lookup_join(fingerprinted.drop("geometry"), nearest, "shape")
    return joined.select(id_col, "rank_no", "neighbour_id", "distance_m")


def join_points_to_polygons(
    points: DataFrame, geometries: DataFrame, id_col: str
) -> DataFrame:
    """Join distinct rows with ``latitude`` and ``longitude`` to the ID of each polygon that covers them.

    A polygon can have thousands of vertices, but ray casting only needs the segments at the point's latitude. Segments
    are therefore bucketed into horizontal bands, and each point in a polygon's bounding box is joined to a single band.
    """
    polygons = geometries.filter("geometry.kind = 'polygon'").selectExpr(
        id_col,
        "geometry",
        f"{geo.envelope('geometry')} AS box",
        f"ceil(size({geo.vertices('geometry')}) / {_VERTICES_PER_BAND}) AS _bands",
    )
    polygons = materialise(polygons, "polygons")

    def band_sql(latitude: str) -> str:
        return f"coalesce(floor(try_divide({latitude} - box.min_lat, box.max_lat - box.min_lat) * _bands), 0)"

    segments = (
        polygons.select("*", posexplode("geometry.pieces").alias("_piece_no", "_piece"))
        .select("*", posexplode("_piece").alias("_ring_no", "_ring"))
        .withColumn("_segment", explode(expr(geo.ring_segments("_ring"))))
        .withColumn(
            "_band",
            expr(
                f"explode(sequence({band_sql('_segment.ay')}, {band_sql('_segment.by')}))"
            ),
        )
        .select(id_col, "_band", "_piece_no", "_ring_no", "_segment")
    )
    pair_cols = [id_col, *points.columns]
    candidates = join_points_to_boxes(points, polygons.drop("geometry")).selectExpr(
        *pair_cols,
        "double(longitude) AS _x",
        "double(latitude) AS _y",
        f"{band_sql('double(latitude)')} AS _band",
    )
    rings = (
        lookup_join(candidates, segments, [id_col, "_band"], exploded=True)
        .groupBy(*pair_cols, "_piece_no", "_ring_no")
        .agg(
            expr(
                f"count_if({geo.crosses_ray('_segment', '_x', '_y')}) % 2 = 1 AS _inside"
            ),
            expr(
                f"bool_or({geo.point_on_segment('_segment', '_x', '_y')}) AS _on_border"
            ),
        )
    )
    in_shell = expr("bool_or(_ring_no = 0 AND (_inside OR _on_border))")
    in_hole = expr("bool_or(_ring_no > 0 AND _inside AND NOT _on_border)")
    parts = rings.groupBy(*pair_cols, "_piece_no").agg(
        (in_shell & ~in_hole).alias("_covered")
    )
    return parts.filter("_covered").select(pair_cols).distinct()


def _prepare_shapes(shapes: DataFrame, projection: Albers) -> DataFrame:
    """Materialise the projected shapes with their ``segments``, bounding ``box`` and a representative point.

    The point is the centre of the box if the shape contains it, and the middle vertex otherwise. ``reach`` and ``core``
    are the radii of the bounding and inscribed circles centred on that point.
    """
    vertices = geo.vertices("geometry")
    squared_distance = geo.squared_distance_to_segment(
        "(x - s.ax)", "(y - s.ay)", "(s.bx - s.ax)", "(s.by - s.ay)"
    )
    projected = with_columns_evaluated_once(
        repartition_if_small(shapes),
        {"geometry": expr(geo.project("geometry", projection))},
    )
    prepared = (
        projected.selectExpr(
            "*",
            f"{geo.segments('geometry')} AS segments",
            f"{geo.envelope('geometry')} AS box",
        )
        .selectExpr(
            "*",
            "struct((box.min_lon + box.max_lon) / 2 AS x, (box.min_lat + box.max_lat) / 2 AS y) AS middle",
        )
        .selectExpr(
            "*",
            f"{geo.polygon_contains_point('geometry', 'middle.x', 'middle.y')} AS solid",
        )
        .selectExpr(
            "*", f"inline(array(if(solid, middle, {vertices}[size({vertices}) DIV 2])))"
        )
        .selectExpr(
            "*",
            f"array_max(transform({vertices}, v -> hypot(v.x - x, v.y - y))) * {_SAFETY_FACTOR} AS reach",
            f"if(solid, sqrt(array_min(transform(segments, s -> {squared_distance}))) / {_SAFETY_FACTOR}, 0) AS core",
        )
    )
    return materialise(prepared.drop("middle", "solid"), "shapes")


def _measure(
    candidates: DataFrame, queries: DataFrame, targets: DataFrame
) -> DataFrame:
    """Compute ``distance_m`` for candidate pairs. Segments beyond ``bound`` are pruned, as the k nearest lie within it."""
    pairs = lookup_join(
        repartition_if_small(candidates),
        queries.selectExpr("shape", "struct(geometry, segments, box) AS own"),
        "shape",
    )
    pairs = lookup_join(
        pairs,
        targets.selectExpr("target_id", "struct(geometry, segments, box) AS other"),
        "target_id",
    )
    is_nested = f"{_contains_part_sql('own', 'other')} OR {_contains_part_sql('other', 'own')} AS nested"
    within_bound = """
        pow(greatest(least(s.ax, s.bx) - box.max_lon, box.min_lon - greatest(s.ax, s.bx), 0), 2)
        + pow(greatest(least(s.ay, s.by) - box.max_lat, box.min_lat - greatest(s.ay, s.by), 0), 2) <= bound * bound"""
    # The distance is 0 if one shape contains the other, so such pairs pass through as a single row with null segments.
    segment_pairs = (
        pairs.selectExpr(
            "shape",
            "target_id",
            "bound",
            is_nested,
            "own.box",
            "own.segments",
            "other.segments AS theirs",
        )
        .withColumn("s", expr("explode_outer(if(nested, NULL, theirs))"))
        .filter(f"nested OR {within_bound}")
        .selectExpr(
            "shape",
            "target_id AS neighbour_id",
            "nested",
            "s",
            "explode_outer(if(nested, NULL, segments)) t",
        )
        .filter("nested OR t IS NOT NULL")
    )
    min_distance = expr("sqrt(min(if(nested, 0, squared_gap))) AS distance_m")
    return (
        _with_squared_segment_distance(segment_pairs)
        .groupBy("shape", "neighbour_id")
        .agg(min_distance)
    )


def _with_squared_segment_distance(pairs: DataFrame) -> DataFrame:
    """Add ``squared_gap``: 0 if segments ``s`` and ``t`` cross, else the minimum squared endpoint-to-segment distance.

    Coordinate differences are computed in a separate select to keep the generated code small enough to compile.
    """
    differences = []
    straddle_checks = []
    distances = []
    for segment, other in ("st", "ts"):
        differences += [
            f"{segment}.b{axis} - {segment}.a{axis} AS {segment}_d{axis}"
            for axis in "xy"
        ]
        differences += [
            f"{other}.{end}{axis} - {segment}.a{axis} AS {segment}_{end}{axis}"
            for end in "ab"
            for axis in "xy"
        ]
        dx, dy = f"{segment}_dx", f"{segment}_dy"
        endpoints = [(f"{segment}_{end}x", f"{segment}_{end}y") for end in "ab"]
        straddle_checks.append(
            " * ".join(f"({dx} * {y} - {dy} * {x})" for x, y in endpoints) + " < 0"
        )
        distances += [
            geo.squared_distance_to_segment(x, y, dx, dy) for x, y in endpoints
        ]
    squared_distance = f"if({' AND '.join(straddle_checks)}, 0, least({', '.join(distances)})) AS squared_gap"
    return pairs.selectExpr("*", *differences).selectExpr(
        *pairs.columns, squared_distance
    )


def _contains_part_sql(outer: str, inner: str) -> str:
    """Build a SQL predicate for whether ``outer`` contains a part of ``inner``.

    Testing one vertex per part is sufficient when the part does not cross the polygon's boundary.
    """
    x, y = "part[0][0].x", "part[0][0].y"
    is_inside = f"{box_contains_point(f'{outer}.box', y, x)} AND {geo.polygon_contains_point(f'{outer}.geometry', x, y)}"
    return f"exists({inner}.geometry.pieces, part -> {is_inside})"
