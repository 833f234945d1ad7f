"""Filter points of interest (POIs) by tag set and bounding box, and project them to planar coordinates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    posexplode,
    sort_array,
    try_element_at,
)

from hearthmap.functions.geometry import centroid, project
from hearthmap.functions.hashing import fingerprint
from hearthmap.functions.projection import EPSG_3310, Albers
from hearthmap.functions.tags import TagSets, matching_tag_set_names
from hearthmap.operators.box_joins import join_geometries_to_boxes
from hearthmap.operators.columns import with_columns_evaluated_once
from hearthmap.operators.joins import join_summary, lookup_join, repartition_if_small
from hearthmap.operators.ranking import with_row_number, get_top_n_rows
from hearthmap.sources.scratch import materialise


def filter_by_tagsets(pois: DataFrame, tag_sets: TagSets) -> DataFrame:
    """Return the POIs that match any tag set, replacing ``tags`` with the sorted array ``tagsets``."""
    if not isinstance(tag_sets, DataFrame):
        tagged_pois = with_columns_evaluated_once(
            pois, {"tagsets": sort_array(matching_tag_set_names(col("tags"), tag_sets))}
        )
        return tagged_pois.filter("size(tagsets) > 0").drop("tags")
    # Each tag gets two join keys: one for exact-value rules and one for wildcard rules that match any value.
    tags = pois.select("*", explode("tags").alias("_key", "_value")).drop("tags")
    tags = tags.withColumn(
        "_rule", explode(array(array("_key", "_value"), array("_key")))
    )
    rules = tag_sets.selectExpr(
        "if(tag_value IS NULL, array(tag_key), array(tag_key, tag_value)) AS _rule",
        "tagset",
    )
    passthrough_columns = [
        first(name).alias(name) for name in pois.drop("poi_id", "tags").columns
    ]
    matches_by_poi = lookup_join(tags, rules, "_rule").groupBy("poi_id")
    return matches_by_poi.agg(
        *passthrough_columns, sort_array(collect_set("tagset")).alias("tagsets")
    )


def pois_in_boxes(pois: DataFrame, tag_sets: TagSets, boxes: DataFrame) -> DataFrame:
    """Return one row per box, ``tagset`` and matching POI whose geometry intersects the box."""
    intersections = join_geometries_to_boxes(
        repartition_if_small(filter_by_tagsets(pois, tag_sets)), boxes
    )
    return intersections.withColumn("tagset", explode("tagsets")).drop("tagsets")


def filter_by_tag(pois: DataFrame, key: str) -> DataFrame:
    """Return the POIs that have the tag ``key``, replacing ``tags`` with its value as ``tag_value``."""
    return (
        pois.withColumn("tag_value", try_element_at("tags", lit(key)))
        .dropna(subset="tag_value")
        .drop("tags")
    )


def tag_frequency(
    pois: DataFrame, key: str, boxes: DataFrame, box_id: str
) -> DataFrame:
    """Compute ``poi_count`` per box and ``tag_value`` of the tag ``key``, with ``rank_no`` 1 for the most common."""
    intersections = join_geometries_to_boxes(
        repartition_if_small(filter_by_tag(pois, key)), boxes
    )
    counts = intersections.groupBy(box_id, "tag_value").agg(
        count("*").alias("poi_count")
    )
    return with_row_number(
        counts, [desc("poi_count"), "tag_value"], "rank_no", [box_id]
    )


def limit_duplicate_pois(
    pois: DataFrame,
    k: int,
    dedup_columns: Sequence[str] = ("geometry",),
    poi_id: str = "poi_id",
) -> DataFrame:
    """Keep the ``k`` lowest ids in each group of exact duplicates, since no others can be among the k nearest.

    ``pois`` should be materialised. Duplicates share their ``x`` and ``y``, so geometries are compared only at points
    with more than ``k`` POIs.
    """
    dense_points = (
        pois.groupBy("x", "y")
        .count()
        .filter(col("count") > k)
        .selectExpr("x", "y", "true AS _crowded")
    )
    if dense_points.isEmpty():
        return pois
    flagged_pois = join_summary(pois, dense_points, ["x", "y"])
    hashed_pois = flagged_pois.filter("_crowded").withColumn(
        "_digest", fingerprint(*dedup_columns)
    )
    top_k_pois = get_top_n_rows(hashed_pois, ["_digest"], [poi_id], k, "_copy").select(
        pois.columns
    )
    return materialise(
        flagged_pois.filter("_crowded IS NULL").select(pois.columns).union(top_k_pois),
        "thinned",
    )


def project_vertices(shapes: DataFrame, projection: Albers = EPSG_3310) -> DataFrame:
    """Return one row per stored vertex, with ``piece_no``, ``ring_no``, ``vertex_no`` and ``x``, ``y`` in metres."""
    vertices = (
        shapes.select("*", posexplode("geometry.pieces").alias("piece_no", "_piece"))
        .select("*", posexplode("_piece").alias("ring_no", "_ring"))
        .select("*", posexplode("_ring").alias("vertex_no", "_vertex"))
    )
    projected_vertices = vertices.withColumn(
        "_vertex", expr(projection.point("_vertex.x", "_vertex.y"))
    )
    return projected_vertices.select("*", "_vertex.*").drop(
        "geometry", "_piece", "_ring", "_vertex"
    )


def with_centroid(shapes: DataFrame, projection: Albers = EPSG_3310) -> DataFrame:
    """Add ``x`` and ``y``, the centroid of the projected ``geometry``."""
    return repartition_if_small(shapes).selectExpr(
        "*", f"inline(array({centroid(project('geometry', projection))}))"
    )


def with_projected_coordinates(
    points: DataFrame, projection: Albers = EPSG_3310
) -> DataFrame:
    """Add ``x`` and ``y``, the projected ``longitude`` and ``latitude``."""
    position = expr(projection.point("double(longitude)", "double(latitude)"))
    return points.withColumn("_position", position).select(
        *points.columns, "_position.*"
    )
