"""Tests for the valuation classes with settings that the built-in jobs do not use."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from hearthmap.functions.boxes import box_contains_point, box_from_km
from hearthmap.operators import evaluation
from hearthmap.operators.box_joins import join_points_to_boxes
from hearthmap.operators.evaluation import CrossValidation
from hearthmap.operators.features import Closest, Count, PoiFeatures
from hearthmap.operators.market import Market
from hearthmap.operators.neighbourhoods import Growth, grow_neighbourhoods
from hearthmap.operators.pricing import value_properties
from hearthmap.operators.valuation import Valuer
from hearthmap.sources.dataset import SCHEMAS, Dataset
from hearthmap.sources.scratch import materialise
from tests.support import to_sorted_tuples, line, point, stages_of

TAG_SETS = {"pubs & inns": {"amenity": "pub"}}


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


@pytest.fixture(scope="module")
def valuer(data):
    features = [("closest", "pubs & inns"), (("count", 1500), "pubs & inns")]
    return Valuer(Market(data.sales, data.gazetteer, data.pois, TAG_SETS, features))


def test_box_stops_growing_once_quota_is_met(spark):
    centres = spark.createDataFrame(
        [(52.0, 0.0), (52.0, 0.0), (53.0, 0.0), (54.0, 0.0)], ["latitude", "longitude"]
    )
    counts = [
        (52.0, 0.0, 9),
        (52.015, 0.0, 1),
        (52.03, 0.0, 50),
        (53.0, 0.0, 9),
        (53.0, 0.04, 50),
    ]
    sale_counts = spark.createDataFrame(counts, [*centres.columns, "sale_count"])
    neighbourhoods = grow_neighbourhoods(
        centres,
        sale_counts,
        Growth(width_km=1, height_km=2, scales=(1, 2, 4), quota=10),
    )
    assert to_sorted_tuples(
        neighbourhoods.select(
            "latitude", "width_km", "height_km", "sale_count", "quota_met"
        )
    ) == [
        (52, 2, 4, 10, True),
        (53, 4, 8, 9, False),
        (54, 4, 8, 0, False),
    ]


def generate_uniform_points(spark, n_points: int, seed: int, max_offset_deg: float):
    """Return uniformly distributed random points within ``max_offset_deg`` degrees of latitude 52, longitude 0."""
    offsets = np.random.default_rng(seed).uniform(
        -max_offset_deg, max_offset_deg, (n_points, 2)
    )
    return spark.createDataFrame(
        (offsets + [52, 0]).tolist(), "latitude double, longitude double"
    )


def test_counts_from_cell_aggregates_match_brute_force_counts(spark, either_join):
    centres = generate_uniform_points(spark, 60, 1, 0.06)
    points = generate_uniform_points(spark, 4000, 2, 0.04).withColumn(
        "sale_count", lit(2)
    )
    boxes = centres.selectExpr(
        "latitude AS centre",
        "explode(array(2, 3, 4, 6, 9)) AS side",
        "latitude",
        "longitude",
    )
    boxes = boxes.selectExpr("centre", "side", f"{box_from_km('side', 'side')} AS box")
    counts = (
        boxes.join(points, expr(box_contains_point("box")), "left")
        .groupBy("centre", "side")
        .sum("sale_count")
    )
    expected = {}
    for centre, side, count in to_sorted_tuples(counts.fillna(0)):
        if count >= 1000 or side == 9:
            expected.setdefault(centre, (centre, side, count))
    assert len({side for _, side, _ in expected.values()}) >= 4
    neighbourhoods = grow_neighbourhoods(centres, points)
    assert to_sorted_tuples(
        neighbourhoods.select("latitude", "width_km", "sale_count")
    ) == list(expected.values())


@pytest.mark.parametrize("few_pois", [64, 1])
def test_dense_pois_are_not_replicated_per_site(
    spark, stored_tables, monkeypatch, few_pois
):
    monkeypatch.setattr("hearthmap.operators.features._FEW_POIS", few_pois)
    shapes = [
        ("shop", point(longitude, latitude))
        for latitude, longitude in generate_uniform_points(
            spark, 3000, 3, 0.03
        ).collect()
    ]
    shapes += [
        ("halt", point(0.027, 52.0)),
        ("halt", point(0.0, 52.021)),
        ("river", line((-1, 52.02), (1.01, 52.02))),
    ]
    pois = spark.createDataFrame(
        [(n, {key: "yes"}, shape) for n, (key, shape) in enumerate(shapes)],
        SCHEMAS["pois"],
    )
    features = [
        Closest("shop"),
        Count("shop", 300),
        Closest("halt"),
        Closest("river"),
        Count("zoo", 900),
    ]
    poi_features = PoiFeatures(
        pois, {feature.tagset: {feature.tagset: True} for feature in features}, features
    )
    box_exprs = f"{box_from_km(2, 2)} AS box", f"{box_from_km(4, 4)} AS wide"
    sites = generate_uniform_points(spark, 100, 4, 0.008).selectExpr(
        "latitude AS site", *box_exprs
    )
    site_points = (
        join_points_to_boxes(generate_uniform_points(spark, 150, 5, 0.02), sites)
        .drop("box")
        .withColumnRenamed("wide", "box")
    )

    actual = to_sorted_tuples(poi_features.within_wide_boxes(site_points, "site"))
    expected = to_sorted_tuples(
        poi_features.within_boxes(
            site_points.drop("box"), sites.selectExpr("site", "wide AS box"), "site"
        )
    )
    assert actual == expected
    assert all(len({row[column] is None for row in actual}) == 2 for column in (5, 6))
    shared_count, replicated_count = (
        df.count() for label, df in stored_tables if label == "pois-in-boxes"
    )
    assert shared_count <= 3 * 100 and replicated_count > 1000 * 100


def test_folds_stay_balanced_when_skewed_point_is_split_into_chunks(
    data, valuer, monkeypatch
):
    monkeypatch.setattr(evaluation, "_PILE_SIZE", 7)
    cv = CrossValidation(valuer.models_for(data.requests.where("latitude = 52.215")))
    fold_sizes = to_sorted_tuples(
        cv.assignments().groupBy("request_id", "fold", "training_rows").count()
    )
    assert fold_sizes and all(
        size == n // 5 + (fold <= n % 5) for _, fold, n, size in fold_sizes
    )
    evaluated_sizes = cv.fold_errors().selectExpr(
        "request_id", "fold", "test_rows + train_rows", "test_rows"
    )
    assert to_sorted_tuples(evaluated_sizes) == fold_sizes


@pytest.fixture(scope="module")
def crowded_town(spark):
    """Return a valuer and 30 requests whose neighbourhoods all contain the same 40 points, with 7 sales per point."""
    sales = spark.range(280, numPartitions=1).selectExpr(
        "id AS db_id",
        "string(id % 40) AS postcode",
        "50000 + pmod(hash(id), 90000) AS price",
        "make_date(2020, 1 + id % 11, 1) AS date_of_transfer",
        "'F' AS property_type",
    )
    gazetteer = spark.range(40, numPartitions=1).selectExpr(
        "id AS db_id",
        "string(id) AS postcode",
        "'Wales' AS country",
        "51.998 + id / 1e4 AS lattitude",
        "1 longitude",
    )
    requests = spark.range(30, numPartitions=1).selectExpr(
        "id AS request_id",
        "52 + id / 1e4 AS latitude",
        "1.001D AS longitude",
        "date'2020-01-01' AS valuation_date",
        "'F' AS property_type",
    )
    pois = materialise(
        spark.createDataFrame(
            [(1, {"amenity": "pub"}, point(1.002, 52.003))], SCHEMAS["pois"]
        ),
        "pubs",
    )
    return (
        Valuer(Market(sales, gazetteer, pois, TAG_SETS, [Closest("pubs & inns")])),
        requests,
    )


@pytest.fixture(scope="module")
def crowded_models(crowded_town):
    """Return the ``crowded_town`` models and training rows, with NumPy's absolute out-of-fold error in ``miss``."""
    valuer, requests = crowded_town
    local_models = valuer.models_for(requests)
    pdf = (
        local_models.design_matrix()
        .toPandas()
        .merge(CrossValidation(local_models).assignments().toPandas())
    )
    terms = [*valuer.market.regressors, "const"]
    for (request_id, fold), test_pdf in pdf.groupby(["request_id", "fold"]):
        train_pdf = pdf[(pdf.request_id == request_id) & (pdf.fold != fold)]
        coefficients = np.linalg.lstsq(train_pdf[terms], train_pdf.log_price)[0]
        pdf.loc[test_pdf.index, "miss"] = (
            test_pdf.log_price - test_pdf[terms] @ coefficients
        ).abs()
    return local_models, pdf


def test_fold_errors_do_not_materialise_site_point_fold_rows(
    crowded_models, stored_tables
):
    local_models, pdf = crowded_models
    errors = to_sorted_tuples(
        CrossValidation(local_models).fold_errors().select("request_id", "fold", "mae")
    )
    assert [mae for *_, mae in errors] == pytest.approx(
        pdf.groupby(["request_id", "fold"]).miss.mean().tolist()
    )
    assert max(df.count() for _, df in stored_tables) <= 30 * 40


def test_compare_does_not_materialise_site_point_fold_rows(
    crowded_models, stored_tables
):
    local_models, pdf = crowded_models
    comparison = CrossValidation(local_models).compare(
        {"full": local_models.market.feature_names}
    )
    expected = (pdf.miss**2).groupby(pdf.request_id).mean().tolist()
    assert [
        mse for _, mse in to_sorted_tuples(comparison.select("request_id", "cv_mse"))
    ] == pytest.approx(expected)
    assert max(df.count() for _, df in stored_tables) <= 30 * 40


def test_compare_shuffles_site_point_pairs_once_without_materialising(
    spark, crowded_town, stored_tables
):
    valuer, requests = crowded_town
    with stages_of(spark) as stages:
        assert (
            CrossValidation(valuer.models_for(requests))
            .compare({"baseline": []})
            .count()
            == 30
        )
    assert [label for label, df in stored_tables if df.count() >= 30 * 40] == []
    assert sum(stage.shuffleWriteRecords() >= 30 * 40 for stage in stages) == 1


def test_folds_are_unchanged_when_skewed_tile_is_split_into_batches(
    crowded_models, stored_tables, monkeypatch
):
    monkeypatch.setattr(evaluation, "_SITES_PER_TASK", 4)
    local_models, pdf = crowded_models
    comparison = CrossValidation(local_models).compare(
        {"full": local_models.market.feature_names}
    )
    expected = (pdf.miss**2).groupby(pdf.request_id).mean().tolist()
    assert [
        mse for _, mse in to_sorted_tuples(comparison.select("request_id", "cv_mse"))
    ] == pytest.approx(expected)
    site_counts = [len(row.sites) for row in dict(stored_tables)["deals"].collect()]
    assert sum(site_counts) == 30 * 40 and max(site_counts) < 15


def test_keep_sales_aggregates_by_postcode_before_next_shuffle(spark, crowded_town):
    market = crowded_town[0].market
    repartitioned_market = Market(
        market.sales.repartition(7, "db_id"),
        market.gazetteer,
        market.pois,
        TAG_SETS,
        [],
    )
    valuer = Valuer(repartitioned_market, keep_sales=True)
    with stages_of(spark) as stages:
        cohorts = valuer.cohorts
    assert to_sorted_tuples(cohorts.select("weight")) == [(7,)] * 40
    assert max(stage.shuffleWriteRecords() for stage in stages) == 40


def test_site_point_pairs_are_materialised_once(crowded_town, stored_tables):
    valuer, requests = crowded_town
    assert valuer.models_for(requests).training_cohorts.count() == 30 * 40
    assert [label for label, df in stored_tables if df.count() >= 30 * 40] == [
        "featured"
    ]


def test_points_in_box_without_pois_are_retained_when_another_box_is_searched(
    spark, monkeypatch
):
    monkeypatch.setattr("hearthmap.operators.features._FEW_POIS", 1)
    halts = [point(0.011, 52.0), point(-0.008, 52.0), point(-0.009, 52.0)]
    pois = spark.createDataFrame(
        [(n, {"halt": "yes"}, shape) for n, shape in enumerate(halts)], SCHEMAS["pois"]
    )
    points = spark.createDataFrame(
        [(1, 52.0, 0.009), (2, 54.0, 0.0)],
        "site int, latitude double, longitude double",
    )
    box_expr = "struct(latitude - 0.01 AS min_lat, latitude + 0.01 AS max_lat, -0.01D AS min_lon, 0.01D AS max_lon) AS box"
    poi_features = PoiFeatures(pois, {"halt": {"halt": True}}, [Count("halt", 3000)])
    features_df = poi_features.within_wide_boxes(
        points.selectExpr("*", box_expr), "site"
    )
    assert to_sorted_tuples(features_df.select("site", "count_3000_halt")) == [
        (1, 2),
        (2, None),
    ]


def test_poi_count_does_not_shuffle_point_poi_pairs(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    shops = [
        point(longitude, latitude)
        for latitude, longitude in generate_uniform_points(
            spark, 60, 6, 0.001
        ).collect()
    ]
    pois = spark.createDataFrame(
        [(n, {"shop": "yes"}, shape) for n, shape in enumerate(shops)], SCHEMAS["pois"]
    )
    points = generate_uniform_points(spark, 1000, 7, 0.001).selectExpr(
        "*", "1 AS site", f"{box_from_km(4, 4, '52D', '0D')} AS box"
    )
    poi_features = PoiFeatures(pois, {"shop": {"shop": True}}, [Count("shop", 500)])
    with stages_of(spark) as stages:
        assert (
            to_sorted_tuples(
                poi_features.within_wide_boxes(points, "site").select("count_500_shop")
            )
            == [(50,)] * 1000
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 20 * 1000


def test_valuation_with_custom_baseline_and_no_poi_features(spark, data):
    def add_constant_baseline(df):
        return df.withColumn(
            "monthly_average", when(F.year("month_start") < 2040, 100_000.0)
        )

    rows = [
        (name, 51.0, -3.0, dt.date(year, 1, 1), "F")
        for name, year in (("soon", 2030), ("late", 2050))
    ]
    requests = spark.createDataFrame(
        rows, ["name", "latitude", "longitude", "valuation_date", "property_type"]
    )
    valuations = value_properties(
        requests, data.sales, data.gazetteer, data.pois, {}, [], add_constant_baseline
    )
    expected = [("late", "no_baseline", None), ("soon", "ok", pytest.approx(123_456))]
    assert to_sorted_tuples(valuations.select("name", "status", "mean")) == expected


def test_folds_do_not_depend_on_row_order_or_other_requests(data, valuer):
    def assign_folds(fold_valuer, requests):
        return CrossValidation(fold_valuer.models_for(requests), folds=3).assignments()

    request_subset = data.requests.where("latitude = 52.215")
    repartitioned_valuer = Valuer(
        Market(
            data.sales.repartition(5),
            data.gazetteer.repartition(3),
            data.pois,
            TAG_SETS,
            [],
        )
    )
    subset_folds = to_sorted_tuples(assign_folds(repartitioned_valuer, request_subset))
    assert subset_folds and subset_folds == to_sorted_tuples(
        assign_folds(valuer, data.requests).join(
            request_subset, "request_id", "left_semi"
        )
    )


def test_held_out_error_exceeds_in_sample_error(data, valuer):
    requests = data.requests.where("latitude = 52.215")
    agg_exprs = [expr("sum(mse * test_rows) / sum(test_rows)"), F.max("full_mse")]
    inputs = data.sales, data.gazetteer, data.pois, TAG_SETS, valuer.market.features
    held_out_mse, full_mse = (
        value_properties(requests, *inputs, result="fold_errors")
        .agg(*agg_exprs)
        .first()
    )
    in_sample_mse, _ = (
        CrossValidation(valuer.models_for(requests))
        .fold_errors(holdout=False)
        .agg(*agg_exprs)
        .first()
    )
    assert held_out_mse > full_mse == pytest.approx(in_sample_mse)


def test_invalid_settings_raise_value_error(data, valuer):
    local_models = valuer.models_for(data.requests)
    for invalid_call in (
        lambda: value_properties(
            data.requests,
            data.sales,
            data.gazetteer,
            data.pois,
            {},
            [],
            result="residuals",
        ),
        lambda: CrossValidation(local_models, folds=1),
        lambda: CrossValidation(local_models).compare({"typo": ["closest_pub"]}),
        lambda: Growth(scales=(2, 1)),
        lambda: Growth(width_km=0),
    ):
        with pytest.raises(ValueError):
            invalid_call()
