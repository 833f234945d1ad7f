"""Model features that describe the points of interest (POIs) around a location."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from hearthmap.functions.boxes import box_within
from hearthmap.functions.geometry import first_vertex
from hearthmap.functions.projection import EPSG_3310, Albers
from hearthmap.functions.tags import TagSets, select_tag_sets
from hearthmap.operators.box_joins import join_geometries_to_boxes
from hearthmap.operators.joins import join_summary, lookup_join, repartition_if_small
from hearthmap.operators.neighbours import KnnSearch, nearest_neighbours
from hearthmap.operators.pois import (
    with_centroid,
    with_projected_coordinates,
    filter_by_tagsets,
    limit_duplicate_pois,
)
from hearthmap.operators.transactions import POINT
from hearthmap.sources.scratch import materialise

# Distances are clipped to this range, and only this many of the nearest POIs are counted.
MIN_DISTANCE_M = 50.0
MAX_DISTANCE_M = 5000.0
MAX_COUNT = 50

# Wildcard tag set for features that ``compute_features_by_tag_set`` evaluates once per tag set.
ALL_TAG_SETS = "*"

# Tag sets with up to this many POIs are scanned by brute force. Larger ones justify a KNN search.
_FEW_POIS = 64

# Grid used to encode a POI's first vertex: its resolution (about 10 cm) and the number of cells on each side of 0.
_CELLS_PER_DEGREE = 1 << 20
_CELLS_PER_SIDE = 1 << 30


@dataclass(frozen=True)
class Closest:
    """The distance in metres to the nearest POI of a tag set, clipped to a range."""

    tagset: str
    max_distance: float = MAX_DISTANCE_M
    min_distance: float = MIN_DISTANCE_M

    @property
    def name(self) -> str:
        return f"closest_{self.tagset}"

    @property
    def search(self) -> KnnSearch:
        return KnnSearch(1, self.max_distance)

    def measure(self, distances: Column) -> Column:
        nearest = least(get(distances, 0), lit(float(self.max_distance)))
        return greatest(nearest, lit(float(self.min_distance)))

    def rests_on(self, distances: Column) -> Column:
        """Return the number of nearest POIs that the feature value depends on."""
        return lit(1)


@dataclass(frozen=True)
class Count:
    """The number of a tag set's POIs strictly closer than ``radius`` metres, capped at ``at_most``."""

    tagset: str
    radius: float
    at_most: int = MAX_COUNT

    @property
    def name(self) -> str:
        return f"count_{self.radius:g}_{self.tagset}".replace(".", "_")

    @property
    def search(self) -> KnnSearch:
        return KnnSearch(self.at_most, self.radius)

    def measure(self, distances: Column) -> Column:
        count_in_radius = array_size(
            F.filter(distances, lambda distance: distance < self.radius)
        )
        return least(coalesce(count_in_radius, lit(0)), lit(self.at_most))

    def rests_on(self, distances: Column) -> Column:
        """Return the number of nearest POIs that the feature value depends on."""
        return self.measure(distances)


Feature = Closest | Count
FeatureSpec = Feature | tuple

# Joins points to the boxes in which their features are computed, preserving any extra columns from both sides.
PairingFunction = Callable[[DataFrame, DataFrame], DataFrame]


def parse_features(specs: Sequence[FeatureSpec]) -> list[Feature]:
    """Parse feature instances or the shorthand tuples ``("closest", tagset)`` and ``(("count", radius), tagset)``."""
    features = []
    for spec in specs:
        match spec:
            case Closest() | Count():
                features.append(spec)
            case ("closest", str(tagset)):
                features.append(Closest(tagset))
            case (("count", int(radius) | float(radius)), str(tagset)):
                features.append(Count(tagset, radius))
            case _:
                raise ValueError(f"unknown feature {spec!r}")
    if len({feature.name for feature in features}) < len(features):
        raise ValueError("a feature is listed twice")
    return features


class PoiFeatures:
    """Computes POI features for arbitrary locations. The POIs are filtered and projected once, on construction."""

    def __init__(
        self,
        pois: DataFrame,
        tag_sets: TagSets,
        features: Sequence[FeatureSpec],
        projection: Albers = EPSG_3310,
    ):
        self.features = parse_features(features)
        self.names = [feature.name for feature in self.features]
        self._projection = projection
        self._searches: dict[str, KnnSearch] = {}
        for feature in self.features:
            if isinstance(tag_sets, Mapping) and feature.tagset not in tag_sets:
                raise ValueError(f"{feature.name} names an unknown tag set")
            new = feature.search
            old = self._searches.get(feature.tagset, feature.search)
            self._searches[feature.tagset] = KnnSearch(
                max(new.k, old.k), max(new.radius, old.radius)
            )
        selected_pois = materialise(
            with_centroid(
                filter_by_tagsets(pois, select_tag_sets(tag_sets, *self._searches)),
                projection,
            ),
            "pois",
        )
        max_k = max((search.k for search in self._searches.values()), default=1)
        self._pois = limit_duplicate_pois(selected_pois, max_k, ["tagsets", "geometry"])

    def everywhere(self, points: DataFrame) -> DataFrame:
        """Add one column per feature to rows with ``latitude`` and ``longitude``, using all POIs."""
        neighbours = nearest_neighbours(
            self._queries(points), self._targets(self._pois), self._searches
        )
        return neighbours.select(
            *points.columns,
            *[self._measure(feature).alias(feature.name) for feature in self.features],
        )

    def within_boxes(self, points: DataFrame, boxes: DataFrame, key: str) -> DataFrame:
        """Like ``everywhere``, but each point uses only the POIs that intersect the ``box`` with the same ``key``.

        A feature is null for every point of a box that intersects no POI of its tag set.
        """
        pois_in_boxes = join_geometries_to_boxes(
            repartition_if_small(self._pois), boxes.select(key, "box")
        )
        targets = materialise(self._targets(pois_in_boxes, key), "pois-in-boxes")
        present_layers = targets.groupBy(key).agg(
            collect_set("layer").alias("_present")
        )
        queries = self._queries(join_summary(points, present_layers, [key]))
        neighbours = nearest_neighbours(queries, targets, self._searches, [key])
        feature_columns = [
            when(
                array_contains("_present", feature.tagset), self._measure(feature)
            ).alias(feature.name)
            for feature in self.features
        ]
        return neighbours.select(*points.columns, *feature_columns)

    def within_wide_boxes(
        self,
        points: DataFrame,
        key: str,
        boxes: DataFrame | None = None,
        pair: PairingFunction | None = None,
    ) -> DataFrame:
        """Like ``within_boxes``, for rows that include their key's ``box``. Optimised for large, overlapping boxes.

        Features are computed once per distinct point, against all POIs. That result is valid for every box that
        intersects the POIs it depends on. POIs are replicated only for the remaining (box, tag set) pairs, and only
        unverified points are recomputed against them. Those tag sets are sparse, so dense areas add almost no cost.

        ``boxes`` may instead be a separate materialised table, with a ``pair`` function that joins the points to it.
        Point and box attributes are attached before that join, so the joined pairs are never shuffled.
        """
        if boxes is None:
            points, boxes = points.drop("box"), materialise(
                points.select(key, "box").distinct(), "boxes"
            )
        how, pair = (
            ("inner", pair)
            if pair
            else ("left", partial(lookup_join, keys=key, how="left"))
        )
        pairs = pair(points, boxes).drop("box")
        columns = list(dict.fromkeys([*points.columns, *pairs.columns]))
        if not self.features:
            return pairs.select(columns)
        nationwide_features = self._with_witnesses(pairs.select(*POINT).distinct())
        rows = self._settled(
            materialise(
                lookup_join(points, nationwide_features, POINT, how), "measured"
            ),
            boxes,
            pair,
            key,
        )
        values = [
            when(array_contains("_present", feature.tagset), col(feature.name))
            for feature in self.features
        ]
        return rows.select(
            *columns, *[value.alias(name) for value, name in zip(values, self.names)]
        )

    def _settled(
        self, points: DataFrame, boxes: DataFrame, pair: PairingFunction, key: str
    ) -> DataFrame:
        """Join points to boxes, recompute unverified features per box, and list each box's tag sets in ``_present``."""
        verified = {
            layer: expr(box_within(f"_witnesses[{i}]", "box"))
            for i, layer in enumerate(self._searches)
        }
        unverified = {
            layer: is_verified.eqNullSafe(False)
            for layer, is_verified in verified.items()
        }

        def collect_flagged_layers(flags: dict[str, Column]) -> Column:
            return array_compact(
                array(*[when(bool_or(flag), layer) for layer, flag in flags.items()])
            )

        status_aggs = collect_flagged_layers(verified).alias(
            "_met"
        ), collect_flagged_layers(unverified).alias("_doubted")
        box_status = materialise(
            pair(points, boxes).groupBy(key, "box").agg(*status_aggs), "judged-boxes"
        )
        targets = self._open_targets(box_status, key)
        layers = box_status.select(key, explode("_met").alias("layer")).unionByName(
            targets, allowMissingColumns=True
        )
        per_box = layers.groupBy(key).agg(
            collect_set("layer").alias("_present"),
            expr(
                "collect_list(struct(layer, x, y)) FILTER (WHERE x IS NOT NULL AND NOT many) AS _few"
            ),
            expr("collect_set(layer) FILTER (WHERE many) AS _many"),
        )
        rows = pair(
            points, materialise(boxes.join(per_box, key, "left"), "stocked-boxes")
        )
        has_many_pois = {
            layer: array_contains("_many", layer).eqNullSafe(True)
            for layer in self._searches
        }

        def override_if_flagged(
            feature: Feature, flags: dict[str, Column], value: Column
        ) -> Column:
            return when(flags[feature.tagset], value).otherwise(col(feature.name))

        def compute_brute_force(feature: Feature) -> Column:
            layer_pois = F.filter("_few", lambda poi: poi["layer"] == feature.tagset)
            distances = transform(
                layer_pois,
                lambda poi: sqrt(sum(F.pow(col(axis) - poi[axis], 2) for axis in "xy")),
            )
            return feature.measure(sort_array(distances))

        rows = rows.withColumns(
            {
                feature.name: override_if_flagged(
                    feature, unverified, compute_brute_force(feature)
                )
                for feature in self.features
            }
        )
        if not targets.filter("many").isEmpty():
            needs_knn = reduce(
                or_,
                [unverified[layer] & has_many_pois[layer] for layer in self._searches],
            )
            queries = materialise(rows.filter(needs_knn), "open-points")
            neighbours = nearest_neighbours(
                queries, targets.filter("many"), self._searches, [key]
            )
            knn_features = {
                feature.name: override_if_flagged(
                    feature, has_many_pois, self._measure(feature)
                )
                for feature in self.features
            }
            rows = rows.filter(~needs_knn).unionByName(
                neighbours.withColumns(knn_features).drop("neighbours")
            )
        return rows

    def _with_witnesses(self, points: DataFrame) -> DataFrame:
        """Materialise nationwide features and, per tag set, a box bounding one vertex of each POI they depend on.

        Features depend only on distances, so each POI's id is replaced by the grid cell id of its first vertex. The KNN
        result then encodes the POI locations, which avoids producing a row per (point, POI) pair.
        """
        pois_with_cell_ids = self._pois.withColumn(
            "poi_id", _packed_cell_id(expr(first_vertex("geometry")))
        )
        neighbours = nearest_neighbours(
            self._queries(points), self._targets(pois_with_cell_ids), self._searches
        )

        def build_bounding_box(layer: str) -> Column:
            nearest = try_element_at("neighbours", lit(layer))
            counts = [
                feature.rests_on(nearest["distances"])
                for feature in self.features
                if feature.tagset == layer
            ]
            return _cells_bounding_box(
                F.slice(nearest["ids"], 1, greatest(lit(0), *counts))
            )

        feature_columns = [
            self._measure(feature).alias(feature.name) for feature in self.features
        ]
        bounding_boxes = array(*map(build_bounding_box, self._searches)).alias(
            "_witnesses"
        )
        return materialise(
            neighbours.select(*POINT, "x", "y", *feature_columns, bounding_boxes),
            "nationwide",
        )

    def _open_targets(self, boxes: DataFrame, key: str) -> DataFrame:
        """Materialise the POIs of each box's unverified (``_doubted``) tag sets.

        Any other tag set that intersects the box and is not already in ``_met`` gets one placeholder row of nulls.
        ``many`` flags the tag sets that have too many POIs in a box for a brute-force scan.
        """
        unresolved_layers = array_union(
            "_doubted", array_except(lit(list(self._searches)), "_met")
        )
        boxes = boxes.select(
            key, "box", "_doubted", explode(unresolved_layers).alias("layer")
        )
        pois_in_boxes = join_geometries_to_boxes(
            self._pois.withColumn("layer", explode("tagsets")), boxes, "layer"
        )
        target = when(
            expr("array_contains(_doubted, layer)"),
            expr("struct(poi_id AS target_id, x, y)"),
        )
        targets = pois_in_boxes.withColumn("_target", target).select(
            key, "layer", "_target.*"
        )
        targets = materialise(targets.distinct(), "pois-in-boxes")
        large_layers = (
            targets.groupBy(key, "layer")
            .agg((count("*") > _FEW_POIS).alias("many"))
            .filter("many")
        )
        if large_layers.isEmpty():
            return targets.withColumn("many", lit(False))
        return join_summary(targets, large_layers, [key, "layer"]).fillna(False, "many")

    def _queries(self, points: DataFrame) -> DataFrame:
        return materialise(
            with_projected_coordinates(points, self._projection), "positions"
        )

    @staticmethod
    def _targets(pois: DataFrame, *keys: str) -> DataFrame:
        return pois.select(
            *keys,
            explode("tagsets").alias("layer"),
            col("poi_id").alias("target_id"),
            "x",
            "y",
        )

    @staticmethod
    def _measure(feature: Feature) -> Column:
        return feature.measure(
            try_element_at("neighbours", lit(feature.tagset))["distances"]
        )


def compute_features_by_tag_set(
    points: DataFrame,
    pois: DataFrame,
    tag_sets: TagSets,
    features: Sequence[Feature],
    projection: Albers = EPSG_3310,
) -> DataFrame:
    """Compute ``ALL_TAG_SETS`` features for each tag set with POIs, as rows of ``tagset``, ``radius_m``, ``value``."""
    search = KnnSearch(
        max(feature.search.k for feature in features),
        max(feature.search.radius for feature in features),
    )
    targets = with_centroid(filter_by_tagsets(pois, tag_sets), projection)
    targets = materialise(
        targets.selectExpr(
            "explode(tagsets) AS layer", "poi_id AS target_id", "x", "y"
        ),
        "pois",
    )
    neighbours = nearest_neighbours(
        materialise(with_projected_coordinates(points, projection), "positions"),
        targets,
        search,
    )
    neighbours = join_summary(
        neighbours, targets.agg(collect_set("layer").alias("_present"))
    )
    distances = try_element_at("neighbours", col("tagset"))["distances"]
    values = [
        struct(
            lit(float(feature.search.radius)), feature.measure(distances).cast("double")
        )
        for feature in features
    ]
    feature_array = array(*values).cast(
        "array<struct<radius_m: double, value: double>>"
    )
    return neighbours.withColumn("tagset", explode("_present")).select(
        *points.columns, "tagset", inline(feature_array)
    )


def _packed_cell_id(vertex: Column) -> Column:
    """Pack the grid cell of a vertex (in degrees) into a long: row in the upper 32 bits, column in the lower 32."""
    indices = (floor(vertex[axis] * _CELLS_PER_DEGREE) for axis in "yx")
    min_index = lit(-_CELLS_PER_SIDE)
    max_index = lit(_CELLS_PER_SIDE - 1)
    row, column = (
        greatest(least(index, max_index), min_index) + _CELLS_PER_SIDE
        for index in indices
    )
    return shiftleft(row, 32) + column


def _cells_bounding_box(cells: Column) -> Column:
    """Return the bounding box that fully contains an array of grid cells. Its edges are null if the array is empty."""
    rows = transform(cells, lambda cell: shiftright(cell, 32) - _CELLS_PER_SIDE)
    columns = transform(cells, lambda cell: cell % (1 << 32) - _CELLS_PER_SIDE)
    edges = {}
    for axis, indices in (("lat", rows), ("lon", columns)):
        edges |= {
            f"min_{axis}": array_min(indices),
            f"max_{axis}": array_max(indices) + 1,
        }
    return struct(
        *[(edge / _CELLS_PER_DEGREE).alias(name) for name, edge in edges.items()]
    )
