"""Street network operators: bounding box joins, largest connected components and shortest-path distances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from hearthmap.functions.boxes import box_contains_point
from hearthmap.functions.projection import EPSG_3310, Albers
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.features import MAX_DISTANCE_M, MIN_DISTANCE_M
from hearthmap.operators.graphs import (
    connected_components,
    z_order_index,
    shortest_path_distances,
)
from hearthmap.operators.joins import join_summary, lookup_join
from hearthmap.operators.neighbours import KnnSearch, nearest_neighbours
from hearthmap.operators.pois import with_centroid, with_projected_coordinates
from hearthmap.sources.scratch import materialise


def join_edges_to_boxes(edges: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each street edge to every bounding box that contains both of its endpoints."""
    start_points = edges.withColumns(
        {"latitude": col("from_lat"), "longitude": col("from_lon")}
    )
    end_in_box = box_contains_point("box", "to_lat", "to_lon")
    return (
        join_points_to_boxes(start_points, boxes)
        .filter(end_in_box)
        .drop("latitude", "longitude", "box")
    )


def largest_connected_components(edges: DataFrame, key: str) -> DataFrame:
    """Return the ``edge_id`` of every edge in each key's largest connected component, ignoring edge direction.

    Components are compared by node count, with ties broken by the smallest node ID. Rows also include the component's
    ``least_node`` and ``node_count``, and the number of components for the key as ``network_count``.
    """
    graph = materialise(_to_graph_edges(edges, key, "edge_id"), "streets")
    nodes = materialise(connected_components(graph, [key]), "components")
    largest_components = (
        nodes.groupBy(key, "component")
        .agg(count("*").alias("nodes"))
        .groupBy(key)
        .agg(
            expr("min_by(component, struct(-nodes, component)) AS component"),
            F.max("nodes").alias("node_count"),
            count("*").alias("network_count"),
        )
    )
    component_nodes = join_summary(
        nodes.withColumnRenamed("node", "src"),
        largest_components,
        [key, "component"],
        "inner",
    )
    component_edges = lookup_join(
        graph, materialise(component_nodes, "main-nodes"), [key, "src"]
    )
    return component_edges.selectExpr(
        key, "edge_id", "component AS least_node", "node_count", "network_count"
    )


def with_road_distances(
    points: DataFrame,
    pois: DataFrame,
    edges: DataFrame,
    max_distance: float = MAX_DISTANCE_M,
    snap_distance: float = 500.0,
    projection: Albers = EPSG_3310,
) -> DataFrame:
    """Add each point's nearest street ``node_id`` and ``road_m``, the clipped network distance to the nearest POI.

    Points and POI centroids are snapped to their nearest node within ``snap_distance`` metres. Both columns are null
    for points with no node in range. Edges are treated as undirected.
    """
    endpoints = "stack(2, from_node, from_lat, from_lon, to_node, to_lat, to_lon) AS (id, latitude, longitude)"
    nodes = with_projected_coordinates(
        edges.selectExpr(endpoints).distinct(), projection
    )
    nodes = materialise(
        nodes.selectExpr("'node' AS layer", "id AS target_id", "x", "y"), "nodes"
    )

    origins = with_projected_coordinates(points, projection).select(
        struct(*points.columns).alias("point"), "x", "y"
    )
    destinations = with_centroid(pois, projection).select("x", "y")
    locations = materialise(
        origins.unionByName(destinations, allowMissingColumns=True), "places"
    )
    neighbours = nearest_neighbours(locations, nodes, KnnSearch(1, snap_distance))
    snapped = materialise(
        neighbours.selectExpr(
            "point", "try_element_at(neighbours, 'node').ids[0] AS node"
        ),
        "attached",
    )

    sources = snapped.filter("point IS NULL AND node IS NOT NULL")
    distances = shortest_path_distances(
        _to_graph_edges(edges, "length_m AS length"), sources, max_distance
    )
    clipped = greatest(least("distance", lit(float(max_distance))), lit(MIN_DISTANCE_M))
    point_distances = join_summary(
        snapped.filter("point IS NOT NULL"), distances, ["node"]
    )
    road_m = when(isnotnull("node"), clipped)
    return point_distances.select(
        "point.*", col("node").alias("node_id"), road_m.alias("road_m")
    )


def _to_graph_edges(edges: DataFrame, *columns: str) -> DataFrame:
    indexed = edges.withColumn("position", z_order_index("from_lat", "from_lon"))
    return indexed.selectExpr(
        "from_node AS src", "to_node AS dst", "position", *columns
    )
