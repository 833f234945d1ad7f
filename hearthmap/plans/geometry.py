"""Jobs that compute bounding boxes, projected coordinates and centroids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hearthmap.functions.boxes import box_from_degrees, box_from_km
from hearthmap.operators.pois import project_vertices, with_centroid
from hearthmap.operators.transactions import usable_postcodes
from hearthmap.sources.dataset import Dataset


def degree_boxes(
    spark: SparkSession, data_dir: str, width: float = 0.1, height: float = 0.05
) -> DataFrame:
    """Build a bounding box, sized in degrees, around each usable postcode."""
    postcodes = usable_postcodes(Dataset(spark, data_dir).gazetteer)
    return postcodes.withColumn("box", expr(box_from_degrees(width, height))).select(
        "postcode_id", "box.*"
    )


def km_boxes(
    spark: SparkSession, data_dir: str, width_km: float = 6, height_km: float = 4
) -> DataFrame:
    """Build a bounding box, sized in kilometres, around each usable postcode."""
    postcodes = usable_postcodes(Dataset(spark, data_dir).gazetteer)
    return postcodes.withColumn("box", expr(box_from_km(width_km, height_km))).select(
        "postcode_id", "box.*"
    )


def request_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two bounding boxes around each request with valid coordinates: 0.1 by 0.05 degrees, and 6 by 4 km."""
    requests = Dataset(spark, data_dir).requests.filter(
        "abs(latitude) < 90 AND longitude IS NOT NULL"
    )
    boxes_expr = f"stack(2, 'degree', {box_from_degrees(0.1, 0.05)}, 'km', {box_from_km(6, 4)}) AS (unit, box)"
    return requests.selectExpr("request_id", boxes_expr).select(
        "request_id", "unit", "box.*"
    )


def project_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every POI vertex to the planar coordinates, in metres, used for distance calculations."""
    vertices = project_vertices(Dataset(spark, data_dir).pois.drop("tags"))
    return vertices.withColumnsRenamed({"x": "x_m", "y": "y_m"})


def geometry_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each POI in projected coordinates, in metres."""
    return with_centroid(Dataset(spark, data_dir).pois).selectExpr(
        "poi_id", "geometry.kind", "x AS x_m", "y AS y_m"
    )
