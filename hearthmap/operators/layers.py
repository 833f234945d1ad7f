"""Combine all map layers of a study area into a single table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hearthmap.functions.geometry import first_vertex, line, point, vertices, to_wkt
from hearthmap.functions.tags import TagSets
from hearthmap.operators.areas import (
    select_area_boxes,
    area_postcodes,
    join_sales_to_areas,
)
from hearthmap.operators.joins import repartition_if_small
from hearthmap.operators.places import match_boundaries_by_name
from hearthmap.operators.pois import pois_in_boxes
from hearthmap.operators.streets import join_edges_to_boxes

_DRAWING_COLUMNS = ("kind", "vertex_count", "lon", "lat", "geometry")


def build_area_layers(
    areas: DataFrame,
    sales: DataFrame,
    gazetteer: DataFrame,
    street_edges: DataFrame,
    pois: DataFrame,
    tag_sets: TagSets,
    boundaries: DataFrame,
) -> DataFrame:
    """Return one row per ``area_id``, ``layer`` and ``item_id``, clustered by area for storage.

    The layers are ``sale``, ``street``, ``outline`` and one per tag set. Every item has its full ``geometry`` as WKT,
    along with its ``kind``, ``vertex_count`` and first vertex (``lon``, ``lat``). Only sales have a ``price``.
    """
    boxes = select_area_boxes(areas)
    # Sales far outnumber the other items, so their point geometry is computed once per postcode.
    postcodes = _with_drawing_columns(
        area_postcodes(areas, gazetteer), point("longitude", "latitude")
    )
    area_sales = join_sales_to_areas(
        repartition_if_small(sales.select("db_id", "postcode", "price")), postcodes
    )
    streets = _with_drawing_columns(
        join_edges_to_boxes(street_edges, boxes),
        line(("from_lon", "from_lat"), ("to_lon", "to_lat")),
    )
    layers = [
        area_sales.selectExpr(
            "area_id",
            "'sale' AS layer",
            "sale_id AS item_id",
            *_DRAWING_COLUMNS,
            "price",
        ),
        _select_unpriced_layer(streets, "'street'", "edge_id"),
        _select_unpriced_layer(
            _with_drawing_columns(pois_in_boxes(pois, tag_sets, boxes)),
            "tagset",
            "poi_id",
        ),
        _select_unpriced_layer(
            _with_drawing_columns(match_boundaries_by_name(areas, boundaries)),
            "'outline'",
            "place_id",
        ),
    ]
    return (
        reduce(DataFrame.union, layers)
        .repartitionByRange("area_id", "item_id")
        .sortWithinPartitions("area_id")
    )


def _with_drawing_columns(rows: DataFrame, geometry: str = "geometry") -> DataFrame:
    start_vertex = first_vertex(geometry)
    drawing_exprs = (
        f"{geometry}.kind",
        f"size({vertices(geometry)})",
        f"{start_vertex}.x",
        f"{start_vertex}.y",
        to_wkt(geometry),
    )
    return rows.withColumns(dict(zip(_DRAWING_COLUMNS, map(expr, drawing_exprs))))


def _select_unpriced_layer(rows: DataFrame, layer: str, item_id: str) -> DataFrame:
    return rows.selectExpr("area_id", layer, item_id, *_DRAWING_COLUMNS, "NULL")
