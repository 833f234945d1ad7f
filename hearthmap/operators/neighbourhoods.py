"""Expand a bounding box around a property until it contains enough sales to fit a model."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, struct

from hearthmap.functions.boxes import (
    EARTH_RADIUS_KM,
    box_contains_point,
    box_within,
    boxes_overlap,
    box_from_km,
)
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.columns import with_columns_evaluated_once
from hearthmap.operators.joins import lookup_join
from hearthmap.sources.scratch import materialise

# Approximate number of grid cells spanning the largest box. Sales are pre-aggregated per cell.
_CELLS_ACROSS = 16


@dataclass(frozen=True)
class Growth:
    """Box expansion settings: ascending ``scales`` of a base box, and the ``quota`` of sales at which to stop."""

    width_km: float = 2.0
    height_km: float = 2.0
    scales: Sequence[float] = (1, 1.5, 2, 3, 4.5)
    quota: int = 1000

    def __post_init__(self):
        if not self.scales or min(self.width_km, self.height_km, *self.scales) <= 0:
            raise ValueError("box sides and scales must be positive")
        if list(self.scales) != sorted(self.scales):
            raise ValueError("scales must rise")


def grow_neighbourhoods(
    centres: DataFrame, sale_counts: DataFrame, growth: Growth = Growth()
) -> DataFrame:
    """For each distinct centre, select the smallest box that meets the quota, falling back to the largest.

    Both inputs have ``latitude`` and ``longitude``. ``sale_counts`` also has the ``sale_count`` at each point and should
    be materialised. Each centre is joined only to the totals of a bounded number of grid cells, which give lower and
    upper bounds on each box's count. Individual points are tested only in cells that cross the edge of a candidate box.
    Returns a materialised table with a generated ``site_id``, the centre, ``width_km``, ``height_km``, ``box``,
    ``sale_count`` and ``quota_met``.
    """
    steps = range(len(growth.scales))
    last_step = len(growth.scales) - 1
    sizes = [
        (f"{growth.width_km * scale}D", f"{growth.height_km * scale}D")
        for scale in growth.scales
    ]
    boxes = [
        box_from_km(width, height, "site.latitude", "site.longitude")
        for width, height in sizes
    ]
    steps_sql = ", ".join(
        f"struct({w} AS width_km, {h} AS height_km, {box} AS box)"
        for (w, h), box in zip(sizes, boxes)
    )
    sites = centres.select(struct("latitude", "longitude").alias("site")).distinct()
    sites = with_columns_evaluated_once(sites, {"steps": expr(f"array({steps_sql})")})

    cell_scale = growth.scales[-1] / _CELLS_ACROSS / EARTH_RADIUS_KM
    cell_height_deg = math.degrees(growth.height_km * cell_scale)
    cell_width_deg = math.degrees(growth.width_km * cell_scale)
    points = sale_counts.selectExpr(
        "double(latitude)", "double(longitude)", "sale_count"
    ).withColumn(
        "cell",
        expr(
            f"shiftleft(floor(latitude / {cell_height_deg}D), 32) + floor(longitude / {cell_width_deg}D)"
        ),
    )
    extent = "struct(min(latitude) min_lat, max(latitude) max_lat, min(longitude) min_lon, max(longitude) max_lon)"
    cells = points.groupBy("cell").agg(
        F.sum("sale_count").alias("total"), expr(extent).alias("extent")
    )

    def first_step_meeting_quota(count_template: str) -> str:
        when_clauses = " ".join(
            f"WHEN {count_template.format(step)} >= {growth.quota} THEN {step}"
            for step in steps
        )
        return f"CASE {when_clauses} ELSE {last_step} END"

    site_bounds = _with_sale_count_bounds(
        sites, cells, boxes, cell_height_deg, cell_width_deg
    ).selectExpr(
        "monotonically_increasing_id() AS site_id",
        "site",
        "steps",
        "bounds.sure",
        f"""transform(sequence({first_step_meeting_quota("bounds[{}].possible")}, {first_step_meeting_quota("bounds[{}].sure")}),
            step -> struct(step AS step, bounds[step].border AS border)) AS undecided""",
    )
    site_bounds = materialise(site_bounds, "sites")
    border_cells = site_bounds.select(
        "site_id", "steps", inline("undecided")
    ).selectExpr("site_id", "step", "steps[step].box AS box", "explode(border) AS cell")
    counts_per_step = array(
        *[expr(f"sum(if(step = {step}, sale_count, 0))") for step in steps]
    ).alias("edge")
    border_counts = (
        lookup_join(border_cells, points, "cell")
        .filter(box_contains_point("box"))
        .groupBy("site_id")
        .agg(counts_per_step)
    )
    sale_count_template = "zeroifnull(sure[{0}]) + zeroifnull(edge[{0}])"
    neighbourhoods = (
        site_bounds.join(border_counts, "site_id", "left")
        .withColumn("step_no", expr(first_step_meeting_quota(sale_count_template)))
        .withColumns(
            {
                "step": expr("steps[step_no]"),
                "sale_count": expr(sale_count_template.format("step_no")),
            }
        )
        .withColumn("quota_met", col("sale_count") >= growth.quota)
        .select("site_id", "site.*", "step.*", "sale_count", "quota_met")
    )
    return materialise(neighbourhoods, "neighbourhoods")


def _with_sale_count_bounds(
    sites: DataFrame,
    cells: DataFrame,
    boxes: Sequence[str],
    cell_height_deg: float,
    cell_width_deg: float,
) -> DataFrame:
    """Add ``bounds`` per step: lower (``sure``) and upper (``possible``) sale counts, and the box's ``border`` cells."""
    largest_box = f"steps[{len(boxes) - 1}].box"
    # Cells are joined on the south-west corner of their extent, which can be up to one cell outside a box they overlap.
    padded_box = f"""struct({largest_box}.min_lat - {1.01 * cell_height_deg}D AS min_lat, {largest_box}.max_lat AS max_lat,
        {largest_box}.min_lon - {1.01 * cell_width_deg}D AS min_lon, {largest_box}.max_lon AS max_lon) AS box"""
    sites = materialise(sites.selectExpr("*", padded_box), "centres")
    cell_corners = cells.selectExpr(
        "*", "extent.min_lat AS latitude", "extent.min_lon AS longitude"
    )

    def bounds_sql(box: str) -> str:
        is_inside = box_within("extent", box)
        overlaps = boxes_overlap("extent", box)
        return f"""struct(sum(total) FILTER (WHERE {is_inside}) AS sure,
            sum(total) FILTER (WHERE {overlaps}) AS possible,
            collect_list(cell) FILTER (WHERE {overlaps} AND NOT {is_inside}) AS border)"""

    # The join replicates each site to many grid cells, so omit its steps and recompute their boxes from the centre.
    box_columns = {f"box{step}": expr(box) for step, box in enumerate(boxes)}
    pairs = join_points_to_boxes(cell_corners, sites.select("site", "box")).withColumns(
        box_columns
    )
    bounds_per_step = array(*[expr(bounds_sql(name)) for name in box_columns])
    return sites.join(
        pairs.groupBy("site").agg(bounds_per_step.alias("bounds")), "site", "left"
    )
