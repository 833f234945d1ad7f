"""Joins between sales and a table of study areas.

All sales in a postcode share its coordinates, so the spatial join matches bounding boxes to postcodes rather than to
individual sales. Sales or their aggregates are then attached with an equi-join on postcode.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hearthmap.functions.boxes import ROW_BOX_EXPR
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.joins import fits_broadcast, lookup_join, repartition_if_small
from hearthmap.operators.ranking import get_top_n_rows
from hearthmap.operators.transactions import geocode_totals, usable_postcodes
from hearthmap.sources.scratch import materialise


def select_area_boxes(areas: DataFrame, *columns: str) -> DataFrame:
    return areas.selectExpr("area_id", f"{ROW_BOX_EXPR} AS box", *columns)


def area_postcodes(
    areas: DataFrame, gazetteer: DataFrame, with_filters: bool = False
) -> DataFrame:
    """Materialise one row per area and usable postcode in its box. ``with_filters`` adds the columns ``filter_area_sales`` needs."""
    filter_columns = (
        ["date_from", "date_to", "property_type AS wanted_type"] if with_filters else []
    )
    boxes = select_area_boxes(areas, *filter_columns)
    return materialise(
        join_points_to_boxes(usable_postcodes(gazetteer), boxes).drop("box", "country"),
        "area-postcodes",
    )


def join_sales_to_areas(sales: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Join sales to areas on postcode, returning one row per sale, area and matching gazetteer row."""
    return lookup_join(
        sales.withColumnRenamed("db_id", "sale_id"), area_lookup, "postcode"
    )


def join_totals_to_areas(totals: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Like ``join_sales_to_areas``, for input with only a few rows per postcode."""
    return lookup_join(totals, area_lookup, "postcode", totalled=True)


def filter_area_sales(sales: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Join sales to areas, keeping those that match the area's date range and property type. Null filters match all."""
    return join_sales_to_areas(repartition_if_small(sales), area_lookup).filter(
        "(date_from IS NULL OR date_of_transfer >= date_from) "
        "AND (date_to IS NULL OR date_of_transfer <= date_to) "
        "AND (wanted_type IS NULL OR property_type = wanted_type)"
    )


def preview_sales(
    sales: DataFrame, gazetteer: DataFrame, areas: DataFrame, n: int = 5
) -> DataFrame:
    """Return ``n`` geocoded sales per area, or all of them if there are fewer, numbered by ``row_no``.

    Sales come from the area's ``n`` postcodes with the fewest sales. One scan counts them and a second fetches them.
    """
    counts = materialise(
        geocode_totals(sales.groupBy("postcode").count(), gazetteer), "postcode-counts"
    )
    low_volume_postcodes = get_top_n_rows(
        join_points_to_boxes(counts, select_area_boxes(areas)),
        ["area_id"],
        ["count", "postcode_id"],
        n,
        "row_no",
    )
    selected_postcodes = materialise(
        low_volume_postcodes.select("area_id", "postcode", "postcode_id"), "previewed"
    )
    if fits_broadcast(selected_postcodes):
        sales = sales.join(broadcast(selected_postcodes), "postcode", "left_semi")
    first_sales = get_top_n_rows(
        sales, ["postcode"], ["db_id"], n, "_turn"
    ).withColumnRenamed("db_id", "sale_id")
    candidates = join_totals_to_areas(first_sales, selected_postcodes)
    return get_top_n_rows(
        candidates, ["area_id"], ["_turn", "postcode_id"], n, "row_no"
    ).drop("_turn")
