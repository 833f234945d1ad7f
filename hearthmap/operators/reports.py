"""Per-area reports of sale counts, price statistics, price trends and distances to amenities."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    year,
)

from hearthmap.functions.periods import period_start
from hearthmap.operators.areas import (
    select_area_boxes,
    area_postcodes,
    filter_area_sales,
)
from hearthmap.operators.box_joins import join_geometries_to_boxes
from hearthmap.operators.neighbours import (
    KnnSearch,
    nearest_neighbours,
    explode_neighbours,
)
from hearthmap.operators.pois import (
    with_centroid,
    with_projected_coordinates,
    filter_by_tag,
)
from hearthmap.operators.quantiles import order_statistics, floor_percentile
from hearthmap.operators.transactions import POINT
from hearthmap.sources.scratch import materialise


def build_area_report(
    sales: DataFrame,
    gazetteer: DataFrame,
    areas: DataFrame,
    pois: DataFrame,
    period: str = "Y",
    k: int = 50,
) -> DataFrame:
    """Materialise ``area_id``, ``section``, ``label`` and ``amount`` rows for the sales matching each area's filters.

    * ``total``: the sale ``count``. This is the only section for an area with no sales.
    * ``price``: ``min``, ``max``, ``avg``, the population ``stddev``, and the percentiles ``p1`` and ``p99``.
    * ``trend``: the mean price per period, labelled with the period's start date.
    * ``nearest``: the mean distance in metres from a sale to its n-th nearest amenity, labelled 1 to ``k``. Only
      amenities that intersect the area's bounding box are considered.

    Sales are scanned once. If the table is partitioned by year, partitions that no area needs are pruned.
    """
    sales = _filter_to_area_years(sales, areas).select(
        "postcode", "price", "date_of_transfer", "property_type"
    )
    area_sales = filter_area_sales(
        sales, area_postcodes(areas, gazetteer, with_filters=True)
    )
    area_sales = area_sales.withColumns(
        {
            "start": period_start("date_of_transfer", period),
            "paid": expr("double(price)"),
        }
    )
    grouping_sets = [
        ["area_id"],
        ["area_id", "price"],
        ["area_id", "start"],
        ["area_id", *POINT],
    ]
    totals = area_sales.groupingSets(
        grouping_sets, "area_id", "price", "start", *POINT
    ).agg(
        count("*").alias("weight"),
        avg("paid").alias("avg"),
        stddev_pop("paid").alias("stddev"),
    )
    totals = materialise(totals, "area-totals")

    area_totals = totals.filter("price IS NULL AND start IS NULL AND latitude IS NULL")
    price_counts = totals.dropna(subset="price").select("area_id", "price", "weight")
    price_stats = order_statistics(
        price_counts, "price", (1, 99), ["area_id"]
    ).withColumns(
        {
            "min": col("least"),
            "max": col("greatest"),
            "p1": floor_percentile("p1"),
            "p99": floor_percentile("p99"),
        }
    )
    area_counts = areas.select("area_id").join(area_totals, "area_id", "left")
    sections = [
        area_counts.selectExpr(
            "area_id",
            "'total' AS section",
            "'count' AS label",
            "double(zeroifnull(weight)) AS amount",
        ),
        area_totals.selectExpr(
            "area_id", "'price'", "stack(2, 'avg', avg, 'stddev', stddev)"
        ),
        price_stats.selectExpr(
            "area_id",
            "'price'",
            "stack(4, 'min', min, 'max', max, 'p1', p1, 'p99', p99)",
        ),
        totals.dropna(subset="start").selectExpr(
            "area_id", "'trend'", "string(start)", "avg"
        ),
        _mean_nearest_poi_distances(
            totals.dropna(subset="latitude").select("area_id", *POINT, "weight"),
            areas,
            pois,
            k,
        ),
    ]
    return materialise(reduce(DataFrame.union, sections), "report")


def _filter_to_area_years(sales: DataFrame, areas: DataFrame) -> DataFrame:
    if "sale_year" not in sales.columns:
        return sales
    start_year = coalesce(year("date_from"), lit(datetime.MINYEAR))
    end_year = coalesce(year("date_to"), lit(datetime.MAXYEAR))
    year_ranges = (
        areas.filter("(date_from <= date_to) IS NOT FALSE")
        .groupBy(start_year)
        .agg(F.max(end_year))
        .collect()
    )
    predicates = [col("sale_year").between(*year_range) for year_range in year_ranges]
    return sales.filter(array_contains(array(lit(False), *predicates), True))


def _mean_nearest_poi_distances(
    points: DataFrame, areas: DataFrame, pois: DataFrame, k: int
) -> DataFrame:
    amenities = materialise(with_centroid(filter_by_tag(pois, "amenity")), "amenities")
    targets = join_geometries_to_boxes(amenities, select_area_boxes(areas))
    targets = materialise(
        targets.selectExpr(
            "area_id", "'amenity' AS layer", "poi_id AS target_id", "x", "y"
        ),
        "pois",
    )
    neighbours = nearest_neighbours(
        materialise(with_projected_coordinates(points), "positions"),
        targets,
        KnnSearch(k),
        ["area_id"],
    )
    weighted_mean = expr("sum(weight * distance_m) / sum(weight) AS mean")
    mean_distances = (
        explode_neighbours(neighbours).groupBy("area_id", "rank_no").agg(weighted_mean)
    )
    return mean_distances.selectExpr("area_id", "'nearest'", "string(rank_no)", "mean")
