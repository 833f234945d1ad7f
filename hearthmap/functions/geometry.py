"""Planar geometry on structs of ``kind`` (point, line or polygon) and ``pieces``, nested as piece, ring, vertex.

In each polygon piece, ring 0 is the shell and later rings are holes. A polygon covers its boundary and interior, but
not the interior of its holes. A segment is a struct of its endpoint coordinates: ``ax``, ``ay``, ``bx`` and ``by``.

Each function takes column names or Spark SQL expressions and returns an expression for ``selectExpr`` or ``expr``.
Evaluation cost is linear in the number of vertices of the input geometry.
"""

from hearthmap.functions.projection import Albers

# Polygons with a mean width below this, in metres, are degenerate: their area is only rounding error.
_WIDTH_EPSILON_M = 1e-8


def point(x: str, y: str) -> str:
    return _single_ring_geometry("point", (x, y))


def line(*coords: tuple[str, str]) -> str:
    return _single_ring_geometry("line", *coords)


def vertices(geometry: str) -> str:
    """Return all stored vertices, including the closing vertex of each ring."""
    return f"flatten(flatten({geometry}.pieces))"


def first_vertex(geometry: str) -> str:
    return f"{geometry}.pieces[0][0][0]"


def envelope(geometry: str) -> str:
    """Return the minimum bounding box of a geometry, with x as longitude and y as latitude."""
    box = """struct(array_min(corners.y) AS min_lat, array_max(corners.y) AS max_lat,
        array_min(corners.x) AS min_lon, array_max(corners.x) AS max_lon)"""
    return _let("corners", vertices(geometry), box)


def to_wkt(geometry: str) -> str:
    """Serialise a geometry as WKT for GIS tools. Lines and polygons always use their MULTI form."""

    def format_list(items: str, item_var: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({items}, {item_var} -> {item_expr}), ', '), ')')"

    ring_wkt = format_list("ring", "v", "concat(v.x, ' ', v.y)")
    return f"""CASE {geometry}.kind
        WHEN 'point' THEN concat('POINT (', {first_vertex(geometry)}.x, ' ', {first_vertex(geometry)}.y, ')')
        WHEN 'line' THEN concat('MULTILINESTRING ', {format_list(f"flatten({geometry}.pieces)", "ring", ring_wkt)})
        ELSE concat('MULTIPOLYGON ', {format_list(f"{geometry}.pieces", "piece", format_list("piece", "ring", ring_wkt))}) END"""


def project(geometry: str, projection: Albers) -> str:
    """Project every vertex of a geometry from degrees to planar coordinates in metres."""
    pieces = f"transform({geometry}.pieces, piece -> transform(piece, ring -> {projection.ring('ring')}))"
    return f"struct({geometry}.kind AS kind, {pieces} AS pieces)"


def ring_segments(ring: str) -> str:
    """Return the segments of a ring. A single vertex yields one zero-length segment."""
    num_segments = f"greatest(size({ring}) - 1, 1)"
    return f"""zip_with(slice({ring}, 1, {num_segments}), slice({ring}, -{num_segments}, {num_segments}),
        (a, b) -> named_struct('ax', a.x, 'ay', a.y, 'bx', b.x, 'by', b.y))"""


def segments(geometry: str) -> str:
    return f"flatten(transform(flatten({geometry}.pieces), ring -> {ring_segments('ring')}))"


def segment_orientation(seg: str, x: str, y: str) -> str:
    """Return a cross product: positive if the point is left of segment ``seg``, negative if right, 0 if collinear."""
    return f"(({seg}.bx - {seg}.ax) * ({y} - {seg}.ay) - ({seg}.by - {seg}.ay) * ({x} - {seg}.ax))"


def point_on_segment(seg: str, x: str, y: str) -> str:
    """Check whether the point lies on segment ``seg``."""
    within_bounds = f"({y} - {seg}.ay) * ({y} - {seg}.by) <= 0 AND ({x} - {seg}.ax) * ({x} - {seg}.bx) <= 0"
    return f"({within_bounds} AND {segment_orientation(seg, x, y)} = 0)"


def crosses_ray(seg: str, x: str, y: str) -> str:
    """Check whether ``seg`` crosses a ray cast east from the point. An odd crossing count means it is in the ring."""
    return f"(({seg}.ay > {y}) != ({seg}.by > {y}) AND ({segment_orientation(seg, x, y)} > 0) = ({seg}.by > {y}))"


def polygon_contains_point(geometry: str, x: str, y: str) -> str:
    """Check whether the point is inside a polygon. For points on the boundary, test the segments instead."""
    in_ring = (
        f"size(filter({ring_segments('ring')}, s -> {crosses_ray('s', x, y)})) % 2 = 1"
    )
    in_shell_only = (
        f"array_min(transform(piece, (ring, ring_no) -> ({in_ring}) = (ring_no = 0)))"
    )
    return f"({geometry}.kind = 'polygon' AND exists({geometry}.pieces, piece -> {in_shell_only}))"


def intersects_box(geometry: str, box: str) -> str:
    """Check whether a geometry in degrees intersects a box. The box's bounds must not be inverted."""
    west, east, south, north = (
        f"{box}.{bound}" for bound in ("min_lon", "max_lon", "min_lat", "max_lat")
    )
    lat_terms = f"(s.bx - s.ax) * ({south} - s.ay), (s.bx - s.ax) * ({north} - s.ay)"
    lon_terms = f"(s.by - s.ay) * ({west} - s.ax), (s.by - s.ay) * ({east} - s.ax)"
    # Separating axis test: they are disjoint only if separated along x or y, or the box is on one side of the segment.
    segment_intersects = f"""least(s.ax, s.bx) <= {east} AND greatest(s.ax, s.bx) >= {west}
        AND least(s.ay, s.by) <= {north} AND greatest(s.ay, s.by) >= {south}
        AND least({lat_terms}) <= greatest({lon_terms}) AND greatest({lat_terms}) >= least({lon_terms})"""
    return f"(exists({segments(geometry)}, s -> {segment_intersects}) OR {polygon_contains_point(geometry, west, south)})"


def squared_distance_to_segment(x: str, y: str, dx: str, dy: str) -> str:
    """Return the squared distance between a point and the segment from the origin to (``dx``, ``dy``)."""
    dot_product = f"({x} * {dx} + {y} * {dy})"
    squared_length = f"({dx} * {dx} + {dy} * {dy})"
    return f"""CASE WHEN {dot_product} <= 0 THEN {x} * {x} + {y} * {y}
        WHEN {dot_product} >= {squared_length} THEN pow({x} - {dx}, 2) + pow({y} - {dy}, 2)
        ELSE try_divide(pow({dx} * {y} - {dy} * {x}, 2), {squared_length}) END"""


def centroid(geometry: str) -> str:
    """Return the centroid of a projected geometry as a struct of ``x`` and ``y``.

    Polygons are weighted by area, excluding holes, and lines by length. A zero-area polygon falls back to the centroid
    of its rings as lines, and a zero-length line to the mean of its vertices.
    """
    # Sum relative to the first vertex, because products of absolute coordinates would lose most of their precision.
    ax, ay, bx, by = (
        f"(s.{end}{axis} - origin.{axis})" for end in "ab" for axis in "xy"
    )
    vertex_sums = _sum_weighted_moments(
        vertices("shape"), "v", "1D", "v.x - origin.x", "v.y - origin.y"
    )
    length = "sqrt(pow(s.bx - s.ax, 2) + pow(s.by - s.ay, 2))"
    line_sums = _sum_weighted_moments(
        segments("shape"), "s", length, f"({ax} + {bx}) / 2", f"({ay} + {by}) / 2"
    )
    signed_area = f"({ax} * {by} - {bx} * {ay}) / 2"
    ring_sums = _sum_weighted_moments(
        ring_segments("ring"),
        "s",
        signed_area,
        f"({ax} + {bx}) / 3",
        f"({ay} + {by}) / 3",
    )
    rings = f"""flatten(transform(shape.pieces, piece ->
        transform(piece, (ring, ring_no) -> struct(if(ring_no = 0, 1, -1) AS sign, {ring_sums} AS mass))))"""
    nonzero_rings = f"filter({rings}, r -> r.mass.w != 0)"
    area_sums = _sum_weighted_moments(
        nonzero_rings,
        "r",
        "r.sign * abs(r.mass.w)",
        "r.mass.x / r.mass.w",
        "r.mass.y / r.mass.w",
    )
    candidates = f"struct(if(shape.kind = 'polygon', {area_sums}, NULL) AS area, {line_sums} AS outline)"
    selected = f"""CASE WHEN m.area.w > m.outline.w * {_WIDTH_EPSILON_M}D THEN m.area
        WHEN m.outline.w > 0 THEN m.outline ELSE {vertex_sums} END"""
    centre = _let(
        "m",
        _let("m", candidates, selected),
        "struct(origin.x + m.x / m.w AS x, origin.y + m.y / m.w AS y)",
    )
    return _let(
        "shape",
        geometry,
        _let(
            "origin",
            first_vertex("shape"),
            f"if(shape.kind = 'point', origin, {centre})",
        ),
    )


def _sum_weighted_moments(
    items: str, item_var: str, weight: str, x: str, y: str
) -> str:
    """Aggregate an array into its total weight ``w`` and first moments ``x`` and ``y``."""
    weighted_points = (
        f"transform({items}, {item_var} -> struct({weight} AS w, {x} AS x, {y} AS y))"
    )
    return f"""aggregate({weighted_points}, struct(0D AS w, 0D AS x, 0D AS y),
        (t, m) -> struct(t.w + m.w AS w, t.x + m.w * m.x AS x, t.y + m.w * m.y AS y))"""


def _let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` in ``body``. Spark skips subexpression elimination in lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _single_ring_geometry(kind: str, *coords: tuple[str, str]) -> str:
    ring = ", ".join(f"struct(double({x}) AS x, double({y}) AS y)" for x, y in coords)
    return f"struct('{kind}' AS kind, array(array(array({ring}))) AS pieces)"
