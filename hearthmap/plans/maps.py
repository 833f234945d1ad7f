"""Jobs that extract map features for study areas and named places."""

from pyspark.sql import DataFrame, SparkSession

from hearthmap.functions.geometry import envelope, vertices
from hearthmap.functions.tags import select_tag_sets
from hearthmap.operators import places
from hearthmap.operators.areas import select_area_boxes
from hearthmap.operators.layers import build_area_layers
from hearthmap.operators.pois import pois_in_boxes, tag_frequency
from hearthmap.operators.shapes import join_points_to_polygons
from hearthmap.operators.streets import (
    join_edges_to_boxes,
    largest_connected_components,
)
from hearthmap.operators.transactions import (
    geocode_totals,
    roll_up_totals,
    price_totals,
)
from hearthmap.sources.database import Database
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.scratch import materialise, scratch_scope


def select_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of interest for each study area and tag set."""
    data = Dataset(spark, data_dir)
    area_pois = pois_in_boxes(
        data.pois, data.tag_rules, select_area_boxes(data.study_areas)
    )
    return area_pois.select(
        "area_id", "tagset", "poi_id", "geometry.kind", "wholly_inside"
    )


def amenity_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs by study area and amenity type, ranked by descending frequency."""
    data = Dataset(spark, data_dir)
    counts = tag_frequency(
        data.pois, "amenity", select_area_boxes(data.study_areas), "area_id"
    )
    return counts.selectExpr(
        "area_id", "tag_value AS amenity", "poi_count", "int(rank_no)"
    )


def select_street_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the street edges fully contained in each study area."""
    data = Dataset(spark, data_dir)
    edges = join_edges_to_boxes(data.street_edges, select_area_boxes(data.study_areas))
    return edges.select(
        "area_id",
        "edge_id",
        "from_node",
        "to_node",
        "highway",
        "street_name",
        "length_m",
    )


def main_street_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study area's largest connected street component, dropping fragments cut off by its bounding box."""
    data = Dataset(spark, data_dir)
    return largest_connected_components(
        join_edges_to_boxes(data.street_edges, select_area_boxes(data.study_areas)),
        "area_id",
    )


def select_boundaries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match study areas to boundaries by place name, and write names with no match to ``unmatched_names``."""
    data = Dataset(spark, data_dir)
    Database(spark, target).table("unmatched_names").replace(
        places.unmatched_names(data.study_areas, data.boundaries)
    )
    return _summarise_geometry(
        places.match_boundaries_by_name(data.study_areas, data.boundaries).drop(
            "place_level"
        )
    )


def geocode_free_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best boundary match for each study area's free-text name, tolerating typos and a country suffix."""
    data = Dataset(spark, data_dir)
    return _summarise_geometry(places.geocode(data.study_areas, data.boundaries))


def place_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sale count, total price and mean price within each named place's boundary."""
    data = Dataset(spark, data_dir)
    postcode_totals = geocode_totals(
        price_totals(data.sales, "postcode"), data.gazetteer
    )
    point_totals = materialise(
        roll_up_totals(postcode_totals, "latitude", "longitude").drop("mean_price"),
        "point-totals",
    )
    place_totals = roll_up_totals(
        join_points_to_polygons(point_totals, data.boundaries, "place_id"), "place_id"
    )
    polygons = data.boundaries.filter("geometry.kind = 'polygon'").select(
        "place_id", "place_name"
    )
    return polygons.join(place_totals, "place_id", "left").fillna(
        0, ["sale_count", "total_price"]
    )


def map_layers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each study area's sale, street, school, food, park and boundary layers, and return them without geometry."""
    data = Dataset(spark, data_dir)
    table = Database(spark, target).table("map_layers")
    tag_sets = select_tag_sets(data.tag_rules, "school", "food", "park")
    with scratch_scope(spark):
        layers = build_area_layers(
            data.study_areas,
            data.sales,
            data.gazetteer,
            data.street_edges,
            data.pois,
            tag_sets,
            data.boundaries,
        )
        return table.replace(layers).drop("geometry")


def _summarise_geometry(boundaries: DataFrame) -> DataFrame:
    """Replace ``geometry`` with its kind, vertex count and bounding box."""
    summary = boundaries.selectExpr(
        "*",
        "geometry.kind",
        f"array_size({vertices('geometry')}) AS vertex_count",
        f"{envelope('geometry')} AS extent",
    )
    return summary.select("*", "extent.*").drop("geometry", "extent")
