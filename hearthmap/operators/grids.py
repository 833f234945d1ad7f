"""Price maps: sales binned into grids that span the extent of the data.

The inputs are geocoded ``price_totals``, so the cost scales with the number of postcodes rather than sales. In every
grid, ``ix`` increases eastward and ``iy`` northward, starting from 0.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from hearthmap.functions.binning import (
    auto_bin_count,
    bin_centre_label,
    bin_edge_degrees,
    make_tick_axis,
    tick_bin_index,
    to_ticks,
)
from hearthmap.operators.joins import join_summary
from hearthmap.operators.quantiles import (
    interpolate_percentile,
    order_statistics,
    value_counts,
)
from hearthmap.operators.transactions import roll_up_totals
from hearthmap.sources.scratch import materialise


def build_price_grids(
    totals: DataFrame,
    bins: Mapping[str, int | None],
    keys: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-empty cells of several named grids, with ``sale_count``, ``total_price`` and ``mean_price``.

    ``bins`` maps each ``grid`` name to its number of bins per axis, or to None to infer that from the data. Each value
    of ``keys`` gets grids over its own extent, shared by all values of ``split_by``. The ``x_axis`` and ``y_axis``
    structs describe the grid for ``cell_edges``.
    """
    points = _convert_to_ticks(totals, [*keys, *split_by])
    return _aggregate_by_cell(
        points, _build_grid_axes(points, bins, keys), keys, split_by
    )


def cell_edges() -> list[Column]:
    """Return the bounding box columns, in degrees, for a cell from ``build_price_grids``."""
    return [
        bin_edge_degrees(col(f"{axis}_axis"), col(f"i{axis}") + offset).alias(
            f"{edge}_{name}"
        )
        for axis, name in (("y", "lat"), ("x", "lon"))
        for offset, edge in enumerate(("min", "max"))
    ]


def price_atlas(
    totals: DataFrame, keys: Sequence[str] = (), bins_across: int = 20
) -> DataFrame:
    """Build three maps per key, identified by ``panel``: ``average`` price, total ``value`` and sale ``count``.

    Per axis, ``average`` has ``bins_across`` bins, ``value`` has ``bins_across`` bin edges, and ``count`` infers its
    bins from the data.
    """
    grids = build_price_grids(
        totals, {"average": bins_across, "value": bins_across - 1, "count": None}, keys
    )
    return grids.select(
        *keys,
        col("grid").alias("panel"),
        "ix",
        "iy",
        col("x_axis.bins").alias("bins_x"),
        col("y_axis.bins").alias("bins_y"),
        expr(
            "CASE grid WHEN 'average' THEN mean_price WHEN 'value' THEN total_price ELSE sale_count END AS amount"
        ),
        *cell_edges(),
    )


def build_labelled_heat_map(
    totals: DataFrame, bins_across: int = 20, keys: Sequence[str] = ()
) -> DataFrame:
    """Return all mean-price grid cells, including empty ones, labelled by centre. ``row_no`` starts in the north."""
    points = _convert_to_ticks(totals, keys)
    grids = _build_grid_axes(points, {"average": bins_across}, keys)
    bin_indices = sequence(lit(0), lit(bins_across - 1))
    empty_cells = (
        grids.select(*keys, inline("grids"))
        .withColumn("ix", explode(bin_indices))
        .withColumn("iy", explode(bin_indices))
        .withColumn("sale_count", lit(0))
    )
    cells = empty_cells.unionByName(
        _aggregate_by_cell(points, grids, keys, ()), allowMissingColumns=True
    )
    return roll_up_totals(cells, *keys, "x_axis", "y_axis", "ix", "iy").select(
        *keys,
        (bins_across - 1 - col("iy")).cast("int").alias("row_no"),
        col("ix").cast("int").alias("col_no"),
        bin_centre_label(col("y_axis"), col("iy")).alias("lat_label"),
        bin_centre_label(col("x_axis"), col("ix")).alias("lon_label"),
        "sale_count",
        "mean_price",
    )


def _convert_to_ticks(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    x = to_ticks("longitude").alias("x")
    y = to_ticks("latitude").alias("y")
    return materialise(
        totals.select(*keys, x, y, "sale_count", "total_price"), "grid-points"
    )


def _build_grid_axes(
    points: DataFrame, bins: Mapping[str, int | None], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key that has points, with a ``grids`` array holding each grid's name and two axes."""
    if any(count is not None and count < 1 for count in bins.values()):
        raise ValueError("a grid needs at least one bin")
    unpivoted = points.unpivot([*keys, "sale_count"], ["x", "y"], "axis", "ticks")
    axis_keys = [*keys, "axis"]
    if None in bins.values():
        ranges = order_statistics(
            value_counts(unpivoted, "ticks", axis_keys, "sale_count"),
            "ticks",
            (25, 75),
            axis_keys,
        )
    else:
        ranges = unpivoted.groupBy(axis_keys).agg(
            F.min("ticks").alias("least"), F.max("ticks").alias("greatest")
        )
    auto_bins = auto_bin_count(
        col("n"),
        expr("greatest - least"),
        interpolate_percentile("p75") - interpolate_percentile("p25"),
    )

    def build_axis(name: str, count: int | None) -> Column:
        def get_axis_value(value: Column) -> Column:
            return F.max(when(col("axis") == name, value))

        return make_tick_axis(
            get_axis_value(col("least")),
            get_axis_value(col("greatest")),
            get_axis_value(auto_bins) if count is None else lit(count),
        )

    grids = [
        struct(
            lit(grid).alias("grid"),
            build_axis("x", count).alias("x_axis"),
            build_axis("y", count).alias("y_axis"),
        )
        for grid, count in bins.items()
    ]
    per_key = ranges.groupBy(*keys).agg(
        array(*grids).alias("grids"), F.count("*").alias("axes")
    )
    return per_key.filter("axes > 0").drop("axes")


def _aggregate_by_cell(
    points: DataFrame, grids: DataFrame, keys: Sequence[str], split_by: Sequence[str]
) -> DataFrame:
    points_with_grids = join_summary(points, grids, keys).select(
        *points.columns, inline("grids")
    )
    cell_indices = [
        tick_bin_index(col(axis), col(f"{axis}_axis")).alias(f"i{axis}")
        for axis in "xy"
    ]
    return roll_up_totals(
        points_with_grids, *keys, *split_by, "grid", "x_axis", "y_axis", *cell_indices
    )
