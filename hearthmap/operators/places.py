"""Look up place boundaries by exact or fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnull,
    length,
    levenshtein,
    when,
)

from hearthmap.functions.geometry import envelope
from hearthmap.functions.names import (
    normalise_case,
    segment_hash,
    normalise_name,
    strip_country_suffix,
)
from hearthmap.operators.areas import select_area_boxes
from hearthmap.operators.joins import lookup_join
from hearthmap.operators.neighbours import KnnSearch, nearest_neighbours
from hearthmap.operators.pois import with_projected_coordinates
from hearthmap.operators.ranking import get_top_n_rows
from hearthmap.sources.scratch import materialise

# Fuzzy matching allows one edit (substitution, deletion or insertion) per this many characters of the input name.
_CHARACTERS_PER_EDIT = 4


def match_boundaries_by_name(areas: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Join each ``area_id`` to all boundaries with its ``place_name``, ignoring case and surrounding spaces."""
    area_names = areas.select("area_id", normalise_case("place_name").alias("_name"))
    return lookup_join(
        area_names,
        boundaries.withColumn("_name", normalise_case("place_name")),
        "_name",
    ).drop("_name")


def unmatched_names(areas: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return the ``area_id`` and ``place_name`` of named areas that ``match_boundaries_by_name`` cannot match."""
    area_names = areas.select(
        "area_id", "place_name", normalise_case("place_name").alias("_name")
    ).dropna(subset="place_name")
    known_names = boundaries.select(
        normalise_case("place_name").alias("_name")
    ).distinct()
    return lookup_join(area_names, known_names, "_name", "left_anti").drop("_name")


def geocode(areas: DataFrame, boundaries: DataFrame, max_edits: int = 2) -> DataFrame:
    """Resolve each area's user-entered ``place_name`` to the single best-matching boundary.

    Matching ignores case, accents, punctuation and a trailing country name, and tolerates a few typos. The known name
    with the smallest edit distance is selected. Among boundaries with that name, polygons are preferred to points, and
    ties are broken by distance to the area's box.

    Returns one row per named area: ``area_id``, ``typed_name``, ``match`` (``exact``, ``normalised``, ``fuzzy`` or
    ``none``), ``edits``, and the boundary's ``place_id``, ``place_name`` and ``geometry``.
    """
    named_areas = select_area_boxes(
        areas.dropna(subset="place_name"), "place_name AS typed_name"
    )
    normalised_areas = named_areas.withColumn("typed", normalise_name("typed_name"))
    places = boundaries.select(
        col("place_id").alias("target_id"),
        normalise_name("place_name").alias("known"),
        expr("if(geometry.kind = 'polygon', 'polygon', 'other') AS layer"),
        expr(envelope("geometry")).alias("box"),
    )
    places = materialise(_with_box_centre_position(places), "places")
    name_matches = materialise(
        _fuzzy_match_names(
            normalised_areas.select("typed"), places.select("known"), max_edits
        ),
        "spellings",
    )
    matched_areas = lookup_join(
        _with_box_centre_position(normalised_areas), name_matches, "typed"
    )
    nearest_place_id = "coalesce(try_element_at(neighbours, 'polygon'), try_element_at(neighbours, 'other')).ids[0] AS place_id"
    best_matches = nearest_neighbours(
        matched_areas, places, KnnSearch(), ["known"]
    ).selectExpr("area_id", "edits", nearest_place_id)
    matched_boundaries = lookup_join(
        materialise(best_matches, "chosen"), boundaries, "place_id"
    )
    match_type = (
        when(isnull("place_id"), "none")
        .when(normalise_case("typed_name") == normalise_case("place_name"), "exact")
        .when(col("edits") == 0, "normalised")
        .otherwise("fuzzy")
    )
    geocoded_areas = normalised_areas.join(matched_boundaries, "area_id", "left")
    return geocoded_areas.select(
        "area_id",
        "typed_name",
        match_type.alias("match"),
        "edits",
        "place_id",
        "place_name",
        "geometry",
    )


def _with_box_centre_position(df: DataFrame) -> DataFrame:
    centre_columns = {
        "latitude": expr("(box.min_lat + box.max_lat) / 2"),
        "longitude": expr("(box.min_lon + box.max_lon) / 2"),
    }
    return with_projected_coordinates(df.withColumns(centre_columns)).drop(
        "box", *centre_columns
    )


def _fuzzy_match_names(
    input_names: DataFrame, known_names: DataFrame, max_edits: int
) -> DataFrame:
    """Match each distinct ``typed`` name to the ``known`` name with the fewest ``edits``, if any is within the limit.

    If a name is split into n + 1 segments, n edits leave at least one segment intact and shift it by at most n
    positions (Li, Deng, Wang and Feng, 2011). An equi-join on segments therefore finds every pair within the limit,
    using a fixed number of join keys per name.
    """
    input_segments = (
        input_names.withColumn(
            "reading", explode(array("typed", strip_country_suffix(col("typed"))))
        )
        .filter("reading != ''")
        .distinct()
        .selectExpr(
            "*",
            f"int(least({max_edits}, length(reading) DIV {_CHARACTERS_PER_EDIT})) AS allowed",
        )
        .selectExpr("*", "explode(sequence(-allowed, allowed)) AS longer_by")
        .selectExpr("*", "explode(sequence(0, allowed)) AS segment")
        .selectExpr("*", "explode(sequence(-segment, segment)) AS shift")
        .withColumn(
            "_key",
            segment_hash(
                "reading", "length(reading) + longer_by", "allowed", "segment", "shift"
            ),
        )
    )
    known_segments = (
        known_names.distinct()
        .selectExpr("*", f"explode(sequence(0, {max_edits})) AS allowed")
        .selectExpr("*", "explode(sequence(0, allowed)) AS segment")
        .select(
            "known",
            segment_hash("known", "length(known)", "allowed", "segment").alias("_key"),
        )
    )
    matches = (
        lookup_join(input_segments, known_segments, "_key", exploded=True)
        .withColumn("edits", levenshtein("reading", "known", max_edits))
        .filter("edits BETWEEN 0 AND allowed")
    )
    best_matches = get_top_n_rows(
        matches, ["typed"], ["edits", desc(length("reading")), "known"], 1, "_choice"
    )
    return best_matches.select("typed", "known", "edits")
