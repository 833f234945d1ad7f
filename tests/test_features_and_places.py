import pytest
from pyspark.sql.functions import col

from hearthmap.functions.tags import matching_tag_set_names
from hearthmap.operators.features import Closest, Count, PoiFeatures, parse_features
from hearthmap.operators.places import geocode, unmatched_names
from hearthmap.operators.pois import filter_by_tagsets, limit_duplicate_pois
from hearthmap.sources.dataset import SCHEMAS
from tests.support import to_sorted_tuples, point, polygon, rectangle


def test_tag_set_matching_rules(spark):
    tag_sets = {
        "any": {"amenity": True},
        "one": {"amenity": "pub"},
        "some": {"amenity": ["cafe", "pub"], "shop": True},
        "none": {},
    }
    tags = [{"amenity": "pub", "shop": "wine"}, {"amenity": "Pub"}, {"shop": ""}, {}]
    tags_df = spark.createDataFrame(
        list(enumerate(tags)), "n int, tags map<string, string>"
    )
    actual = to_sorted_tuples(
        tags_df.select("n", matching_tag_set_names(col("tags"), tag_sets))
    )
    assert [names for _, names in actual] == [
        ["any", "one", "some"],
        ["any"],
        ["some"],
        [],
    ]


def test_filter_by_tagsets_handles_large_rule_table_and_deduplicates_matches(spark):
    rules_df = spark.range(30_000).selectExpr(
        "concat('set', id) AS tagset", "'ref' AS tag_key", "string(id) AS tag_value"
    )
    overlapping_rules = [
        ("any", "ref", None),
        ("any", "ref", "7"),
        ("any", "ref", "7"),
        ("any", "shop", None),
    ]
    tags = [
        {"ref": "7", "shop": ""},
        {"ref": "29999"},
        {"ref": "x"},
        {"other": "7"},
        {},
    ]
    pois_df = spark.createDataFrame(
        list(enumerate(tags)), "poi_id bigint, tags map<string, string>"
    )
    matched_df = filter_by_tagsets(
        pois_df,
        rules_df.union(spark.createDataFrame(overlapping_rules, SCHEMAS["tag_sets"])),
    )
    assert to_sorted_tuples(matched_df) == [
        (0, ["any", "set7"]),
        (1, ["any", "set29999"]),
        (2, ["any"]),
    ]


def test_drops_only_exact_duplicates_beyond_k(spark):
    rows = [(n, "a" if n < 5 else "b", 0.0, 0.0) for n in range(6)] + [
        (6, "c", 1.0, 0.0)
    ]
    pois_df = spark.createDataFrame(
        rows, "poi_id bigint, geometry string, x double, y double"
    )
    assert to_sorted_tuples(limit_duplicate_pois(pois_df, 2).select("poi_id")) == [
        (0,),
        (1,),
        (5,),
        (6,),
    ]
    assert limit_duplicate_pois(pois_df, 6) is pois_df


def test_distances_are_clipped_and_counts_are_capped_with_exclusive_radius(spark):
    distances = [[10.0] * 60, [500.0, 700.0], [9000.0], None]
    distances_df = spark.createDataFrame(
        list(enumerate(distances)), "n int, d array<double>"
    )
    features_df = distances_df.select(
        "n", Closest("any").measure(col("d")), Count("any", 500).measure(col("d"))
    )
    assert to_sorted_tuples(features_df) == [
        (0, 50, 50),
        (1, 500, 0),
        (2, 5000, 0),
        (3, 5000, 0),
    ]


def test_parses_shorthand_feature_specs():
    features = parse_features(
        [("closest", "school"), (("count", 500), "food"), Count("food", 0.5)]
    )
    assert [feature.name for feature in features] == [
        "closest_school",
        "count_500_food",
        "count_0_5_food",
    ]


@pytest.mark.parametrize(
    "specs",
    [[("furthest", "school")], ["closest"], [Closest("school")] * 2, [Closest("zoo")]],
)
def test_rejects_invalid_feature_specs(spark, specs):
    with pytest.raises(ValueError):
        PoiFeatures(spark.createDataFrame([], SCHEMAS["pois"]), {"school": {}}, specs)


def test_geocodes_exact_normalised_and_fuzzy_matches(spark):
    long_name = "".join(f"llan{i:04}" for i in range(625))
    boundary_rows = [
        (1, "Newton", None, polygon(rectangle(-3, 54, -2.9, 54.1))),
        (2, "NEWTON", None, polygon(rectangle(0, 52.3, 0.1, 52.4))),
        (3, "Newton", None, point(0, 52)),
        (4, "St. Mary's-on-Sea", None, point(1, 51)),
        (5, "Tŷ Mawr", None, point(-4, 52)),
        (6, "New England", None, point(0, 53)),
        (7, "New", None, point(0, 52)),
        (8, long_name, None, point(-4, 53)),
        (9, long_name[:-4] + "gogo", None, point(0, 52)),
    ]
    expected_matches = {
        " newton ": ("exact", 2),
        "Newton, England, UK": ("normalised", 2),
        "Newtn": ("fuzzy", 2),
        "st marys on sea": ("normalised", 4),
        "St Mrays on Sea, England": ("fuzzy", 4),
        "Ty Mawr": ("normalised", 5),
        "New England": ("exact", 6),
        "x" + long_name[:2500] + long_name[2501:]: ("fuzzy", 8),
        "Now": ("none", None),
        "England": ("none", None),
        "": ("none", None),
    }
    boundaries_df = spark.createDataFrame(boundary_rows, SCHEMAS["boundaries"])
    area_rows = [
        (n, 52.0, 52.1, 0.0, 0.1, None, None, None, name)
        for n, name in enumerate([*expected_matches, None])
    ]
    areas_df = spark.createDataFrame(area_rows, SCHEMAS["study_areas"])
    geocoded_df = geocode(areas_df, boundaries_df).select(
        "typed_name", "match", "place_id"
    )
    assert to_sorted_tuples(geocoded_df) == sorted(
        (name, *expected) for name, expected in expected_matches.items()
    )
    inexact_names = sorted(
        (name,)
        for name, (match_type, _) in expected_matches.items()
        if match_type != "exact"
    )
    assert (
        to_sorted_tuples(unmatched_names(areas_df, boundaries_df).select("place_name"))
        == inexact_names
    )
