"""Jobs that measure the proximity of postcodes and schools to points of interest (POIs)."""

from pyspark.sql import DataFrame, SparkSession

from hearthmap.functions.geometry import point
from hearthmap.functions.tags import select_tag_sets
from hearthmap.operators.features import (
    ALL_TAG_SETS,
    Closest,
    Count,
    compute_features_by_tag_set,
)
from hearthmap.operators.neighbours import nearly_nearest
from hearthmap.operators.pois import (
    with_centroid,
    with_projected_coordinates,
    filter_by_tag,
    filter_by_tagsets,
)
from hearthmap.operators.shapes import nearest_centroids, nearest_geometries
from hearthmap.operators.streets import with_road_distances
from hearthmap.operators.transactions import usable_postcodes
from hearthmap.sources.dataset import Dataset


def knn_centroids(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the distances from each postcode to its ``k`` nearest amenity centroids, with no distance limit."""
    data = Dataset(spark, data_dir)
    postcodes = _load_postcodes(data).selectExpr(
        "postcode_id", f"{point('longitude', 'latitude')} AS geometry"
    )
    return nearest_centroids(postcodes, filter_by_tag(data.pois, "amenity"), k).drop(
        "neighbour_id"
    )


def knn_geometries(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest parks or water bodies to each school, by geometry-to-geometry distance."""
    data = Dataset(spark, data_dir)
    schools = filter_by_tagsets(data.pois, select_tag_sets(data.tag_rules, "school"))
    open_spaces = filter_by_tagsets(
        data.pois, select_tag_sets(data.tag_rules, "park", "water")
    )
    return nearest_geometries(schools, open_spaces, "poi_id", k)


def nearest_poi_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clipped distance from each postcode to the nearest POI in each tag set."""
    data = Dataset(spark, data_dir)
    distances = compute_features_by_tag_set(
        _load_postcodes(data), data.pois, data.tag_rules, [Closest(ALL_TAG_SETS)]
    )
    return distances.selectExpr("postcode_id", "tagset", "value AS closest_m")


def count_pois_within(
    spark: SparkSession, data_dir: str, radii: tuple[int, ...] = (500, 2000)
) -> DataFrame:
    """Count the POIs in each tag set within each radius of every postcode."""
    data = Dataset(spark, data_dir)
    counts = compute_features_by_tag_set(
        _load_postcodes(data),
        data.pois,
        data.tag_rules,
        [Count(ALL_TAG_SETS, radius) for radius in radii],
    )
    return counts.selectExpr(
        "postcode_id", "tagset", "int(radius_m)", "int(value) AS poi_count"
    )


def approx_nearest_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find an approximate nearest POI per postcode and tag set, at most 10% plus 50 m further than the true nearest."""
    data = Dataset(spark, data_dir)
    pois = with_centroid(filter_by_tagsets(data.pois, data.tag_rules))
    targets = pois.selectExpr(
        "explode(tagsets) AS layer", "poi_id AS target_id", "x", "y"
    )
    neighbours = nearly_nearest(
        with_projected_coordinates(_load_postcodes(data)),
        targets,
        tolerance=0.1,
        slack_m=50,
    )
    return neighbours.selectExpr(
        "postcode_id", "layer AS tagset", "target_id AS poi_id", "distance_m"
    )


def road_distance_to_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clipped road-network distance from each postcode to the nearest school."""
    data = Dataset(spark, data_dir)
    schools = filter_by_tagsets(data.pois, select_tag_sets(data.tag_rules, "school"))
    return with_road_distances(
        _load_postcodes(data), schools, data.street_edges
    ).select("postcode_id", "node_id", "road_m")


def _load_postcodes(data: Dataset) -> DataFrame:
    return usable_postcodes(data.gazetteer).select(
        "postcode_id", "latitude", "longitude"
    )
