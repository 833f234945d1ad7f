import random
from decimal import Decimal

import pytest

from hearthmap.domain import Box
from hearthmap.functions import geometry as geo
from hearthmap.functions.boxes import (
    ROW_BOX_EXPR,
    box_from_degrees,
    box_from_km,
    literal_box,
    box_pushdown_predicate,
)
from hearthmap.functions.projection import ENGLAND_AND_WALES, EPSG_3310
from hearthmap.operators.box_joins import join_geometries_to_boxes, join_points_to_boxes
from hearthmap.operators.shapes import nearest_geometries, join_points_to_polygons
from hearthmap.plans.proximity import knn_geometries
from hearthmap.plans.proximity_sql import KNN_GEOMETRIES
from hearthmap.sources.dataset import GEOMETRY_TYPE
from hearthmap.sources.scratch import materialise
from tests.awkward import write_tables
from tests.support import (
    to_sorted_tuples,
    assert_same_rows,
    geometry,
    line,
    point,
    polygon,
    rectangle,
    run_sql,
)

POLYGON_WITH_HOLE = polygon(rectangle(0, 0, 10, 10), rectangle(2, 2, 6, 6))


def evaluate_expressions(spark, *exprs) -> list:
    return list(spark.range(1).selectExpr(*exprs).first())


def create_shapes_df(spark, shapes: list[dict], id_column: str = "shape_id"):
    return spark.createDataFrame(
        list(enumerate(shapes)), f"{id_column} long, geometry {GEOMETRY_TYPE}"
    )


def evaluate_per_shape(spark, shapes: list[dict], expr) -> list:
    return [
        value
        for _, value in to_sorted_tuples(
            create_shapes_df(spark, shapes).selectExpr("shape_id", expr)
        )
    ]


def generate_random_boxes(rng: random.Random, count: int) -> list[Box]:
    corners = [
        (rng.randrange(-64, 64) / 32, rng.randrange(-64, 64) / 32) for _ in range(count)
    ]
    side_lengths = [-1, 0, 1 / 32, 0.25, 0.5, 1, 9, 300]
    return [
        Box(lat, lat + rng.choice(side_lengths), lon, lon + rng.choice(side_lengths))
        for lat, lon in corners
    ]


def create_boxes_df(spark, boxes: list[Box]):
    df = spark.createDataFrame(
        [(box_id, *box) for box_id, box in enumerate(boxes)], ["box_id", *Box._fields]
    )
    return materialise(df.selectExpr("box_id", f"{ROW_BOX_EXPR} AS box"), "boxes")


def test_builds_bounding_boxes_around_centre(spark):
    centre = "52.2011", "0.1056"
    degree_box, km_box = evaluate_expressions(
        spark, box_from_degrees(0.2, 0.1, *centre), box_from_km(11.119, 11.119, *centre)
    )
    assert tuple(degree_box) == pytest.approx(
        (52.1511, 52.2511, 0.0056, 0.2056), abs=1e-12
    )
    assert tuple(km_box) == pytest.approx(
        (52.151102285948, 52.251097714052, 0.024022626229, 0.187177373771), abs=1e-12
    )


def test_pushdown_predicate_compares_decimals_as_nearest_doubles(spark):
    values = [
        Decimal(text)
        for text in ("0.09999999", "0.1", "0.29999999", "0.3", "0.30000001")
    ]
    df = spark.createDataFrame([(value,) for value in values], "at decimal(11,8)")
    for low, high in [
        (0.1, 0.3),
        (0.099999994, 0.299999996),
        (0.100000001, float("inf")),
    ]:
        filtered_df = df.filter(
            box_pushdown_predicate(Box(low, high, low, high), "at", "at")
        )
        assert to_sorted_tuples(filtered_df) == [
            (value,) for value in values if low <= float(value) <= high
        ]


def test_projection_of_known_points(spark):
    origin, cambridge = evaluate_expressions(
        spark,
        *[EPSG_3310.point(x, y) for x, y in [("-120", "0"), ("0.1056", "52.2011")]],
    )
    assert tuple(origin) == pytest.approx((0, -4_000_000), abs=1e-6)
    assert tuple(cambridge) == pytest.approx((6_445_937.444, 6_290_637.442), abs=1e-3)


def test_local_projection_preserves_distances(spark):
    south, north = evaluate_expressions(
        spark, *[ENGLAND_AND_WALES.point("-2", lat) for lat in ("52.5", "53.5")]
    )
    assert north.y - south.y == pytest.approx(111_286, rel=1e-3)


def test_centroids(spark):
    cases = [
        (point(3, 4), (3, 4)),
        (line((0, 0), (6, 0), (6, 2)), (3.75, 0.25)),
        (geometry("line", [[(1, 1), (1, 1)]], [[(6, 1), (6, 1), (6, 1)]]), (4, 1)),
        (POLYGON_WITH_HOLE, (436 / 84, 436 / 84)),
        (
            geometry("polygon", [rectangle(0, 0, 1, 1)], [rectangle(4, 0, 7, 1)[::-1]]),
            (4.25, 0.5),
        ),
        (polygon([(0, 0), (4, 2), (4, 2), (0, 0)]), (2, 1)),
        (
            polygon(rectangle(6e6, 6e6, 6e6 + 0.5, 6e6 + 0.25)),
            (6e6 + 0.25, 6e6 + 0.125),
        ),
    ]
    centroids = evaluate_per_shape(
        spark, [shape for shape, _ in cases], geo.centroid("geometry")
    )
    assert [tuple(centroid) for centroid in centroids] == [
        pytest.approx(expected, abs=1e-9) for _, expected in cases
    ]


def test_to_wkt(spark):
    shapes = [
        point(-0.5, 52),
        geometry("line", [[(0, 0), (1, 1)]], [[(2, 2), (3, 3)]]),
        polygon([(0, 0)], [(1, 1)]),
    ]
    assert evaluate_per_shape(spark, shapes, geo.to_wkt("geometry")) == [
        "POINT (-0.5 52.0)",
        "MULTILINESTRING ((0.0 0.0, 1.0 1.0), (2.0 2.0, 3.0 3.0))",
        "MULTIPOLYGON (((0.0 0.0), (1.0 1.0)))",
    ]


def test_intersects_box(spark):
    cases = [
        (point(3, 5), True),
        (line((0, 4), (9, 4)), True),
        (line((2, 4), (4, 2)), True),
        (line((2, 3.5), (3.5, 2)), False),
        (polygon(rectangle(0, 0, 10, 10)), True),
        (line(*rectangle(0, 0, 10, 10)), False),
        (POLYGON_WITH_HOLE, False),
        (
            geometry(
                "polygon",
                [rectangle(0, 0, 10, 10), rectangle(1, 1, 9, 9)],
                [rectangle(2, 2, 6, 6)],
            ),
            True,
        ),
    ]
    intersects_expr = geo.intersects_box("geometry", literal_box(Box(3, 5, 3, 5)))
    assert evaluate_per_shape(
        spark, [shape for shape, _ in cases], intersects_expr
    ) == [expected for _, expected in cases]


def test_point_to_box_join_matches_brute_force_across_box_sizes(spark, either_join):
    rng = random.Random(1)
    boxes = generate_random_boxes(rng, 60)
    points = [
        (point_id, box.min_lat, box.max_lon)
        for point_id, box in enumerate(boxes + generate_random_boxes(rng, 100))
    ]
    points_df = spark.createDataFrame(points, ["point_id", "latitude", "longitude"])
    joined_df = join_points_to_boxes(points_df, create_boxes_df(spark, boxes))
    assert to_sorted_tuples(joined_df.select("point_id", "box_id")) == [
        (point_id, box_id)
        for point_id, lat, lon in points
        for box_id, box in enumerate(boxes)
        if box.min_lat <= lat <= box.max_lat and box.min_lon <= lon <= box.max_lon
    ]


def test_geometry_to_box_join_returns_each_intersecting_pair_once_across_sizes(
    spark, either_join
):
    rng = random.Random(2)
    boxes = generate_random_boxes(rng, 50)
    shape_bounds = [
        b
        for b in generate_random_boxes(rng, 80)
        if b.min_lat <= b.max_lat and b.min_lon <= b.max_lon
    ]
    shapes_df = create_shapes_df(
        spark,
        [
            polygon(rectangle(b.min_lon, b.min_lat, b.max_lon, b.max_lat))
            for b in shape_bounds
        ],
    )
    assert to_sorted_tuples(
        join_geometries_to_boxes(shapes_df, create_boxes_df(spark, boxes)).select(
            "shape_id", "box_id"
        )
    ) == [
        (shape_id, box_id)
        for shape_id, a in enumerate(shape_bounds)
        for box_id, b in enumerate(boxes)
        if max(a.min_lat, b.min_lat) <= min(a.max_lat, b.max_lat)
        and max(a.min_lon, b.min_lon) <= min(a.max_lon, b.max_lon)
    ]


def test_point_in_polygon_join_includes_boundaries_and_excludes_holes(spark):
    sawtooth_polygon = polygon(
        [(0, 0), *[(x, 8 if x % 2 else 4) for x in range(11)], (10, 0), (0, 0)]
    )
    grid = [(x / 2, y / 2) for x in range(-1, 22) for y in range(-1, 22)]
    points_df = spark.createDataFrame(grid, ["longitude", "latitude"])
    joined_df = join_points_to_polygons(
        points_df,
        create_shapes_df(spark, [POLYGON_WITH_HOLE, sawtooth_polygon]),
        "shape_id",
    )
    points_in_bounds = [(x, y) for x, y in grid if 0 <= x <= 10 and 0 <= y <= 10]
    expected_outside_hole = [
        (0, x, y) for x, y in points_in_bounds if not (2 < x < 6 and 2 < y < 6)
    ]
    assert to_sorted_tuples(joined_df) == expected_outside_hole + [
        (1, x, y) for x, y in points_in_bounds if y <= 8 - 4 * abs(x % 2 - 1)
    ]


def test_knn_geometries_matches_brute_force_in_dense_cluster(spark, tmp_path):
    rng = random.Random(4)

    def generate_random_shape() -> dict:
        x = rng.gauss(0, 0.004)
        y = rng.gauss(52, 0.004)
        side = rng.uniform(0, 0.005)
        shell = rectangle(x, y, x + side, y + side)
        hole = rectangle(x + side / 9, y + side / 9, x + side / 3, y + side / 3)
        triangle = polygon([*shell[:3], shell[0]])
        diagonal = line(shell[0], shell[2])
        return rng.choice(
            [point(x, y), diagonal, polygon(shell), polygon(shell, hole), triangle]
        )

    rules = [{"tagset": name, "tag_key": name} for name in ("school", "park")]
    pois = [
        {
            "poi_id": n,
            "tags": [("park" if n % 4 else "school", "")],
            "geometry": generate_random_shape(),
        }
        for n in range(800)
    ]
    data_dir = write_tables({"pois": pois, "tag_sets": rules}, tmp_path)
    assert_same_rows(
        knn_geometries(spark, data_dir).toArrow(), run_sql(data_dir, KNN_GEOMETRIES)
    )


def test_nearest_geometry_distance_is_zero_when_intersecting_and_nonzero_in_holes(
    spark,
):
    shapes = [
        point(1, 1),
        line((-1, 8), (11, 8)),
        polygon(rectangle(-1, -1, 11, 11)),
        point(10, 10),
        point(4, 4),
    ]
    neighbours_df = nearest_geometries(
        create_shapes_df(spark, shapes),
        create_shapes_df(spark, [POLYGON_WITH_HOLE] * 2, "poi_id"),
        "shape_id",
        k=3,
    )
    assert [
        (shape_id, rank, neighbour_id, distance == 0)
        for shape_id, rank, neighbour_id, distance in to_sorted_tuples(neighbours_df)
    ] == [
        (shape_id, rank, rank - 1, shape_id < 4)
        for shape_id in range(5)
        for rank in (1, 2)
    ]
