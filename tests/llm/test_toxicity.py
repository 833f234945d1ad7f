from collections import Counter

import numpy as np
import pytest

from hearthmap.llm.jobs import read_table
from hearthmap.llm.ordinal import CooMatrix, fit_ordinal
from hearthmap.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_severity,
    fit_severity_from_binary_labels,
    predict_severity,
)
from tests.llm.support import (
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
    table,
)

GRADES_SCHEMA = "doc_id bigint, grade int"

# Synthetic insults, keyed by severity grade.
INSULTS_BY_GRADE = {
    0: "",
    1: "grumblewort " * 3,
    2: "snarkface " * 3,
    5: "wretchgob " * 3,
}


def make_graded_rows(doc_ids):
    return [
        (doc_id, INSULTS_BY_GRADE[grade] + generate_text(40, doc_id), grade)
        for doc_id in doc_ids
        for grade in [list(INSULTS_BY_GRADE)[doc_id % 4]]
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_graded_rows(range(400))
    labels = [(doc_id, grade) for doc_id, _, grade in rows] + [
        (1, 0),
        (2, 2),
        (None, 1),
        (900, 0),
        (901, None),
        (5000, 5),
    ]
    docs_df = table(spark, [row[:2] for row in rows] + make_edge_case_rows("plain"))
    return fit_severity(
        docs_df, table(spark, labels, GRADES_SCHEMA), TrainingConfig(max_examples=300)
    )


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 3))
    weights = [2.0, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal(
        CooMatrix(*np.nonzero(features), features.ravel(), features.shape),
        grades,
        penalty=1.0,
    )
    np.testing.assert_allclose(
        np.concatenate(fitted_params), weights + thresholds, atol=0.1
    )


def test_predicts_correct_grades_for_unseen_documents(spark, model):
    rows = make_graded_rows(range(1000, 1100))
    predictions = {
        row.doc_id: row
        for row in predict_severity(
            table(spark, [row[:2] for row in rows]), model
        ).collect()
    }
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )
    for doc_id, _, grade in rows:
        row = predictions[doc_id]
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert sum(row.grade_probabilities) == pytest.approx(1)
        assert row.expected_severity == pytest.approx(
            np.dot(row.grade_probabilities, model.grades)
        )


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    toxic_text = INSULTS_BY_GRADE[5] + generate_text(30, 1)
    rows = make_edge_case_rows(toxic_text) + [
        (1, f"{generate_text(100_000, 1)} {INSULTS_BY_GRADE[5] * 3000}")
    ]
    non_toxic_rows = [
        (doc_id, text)
        for doc_id, text in rows
        if doc_id != 1 and (text or "").lower() != toxic_text.lower()
    ]
    docs_df = table(spark, rows)
    assert collect_retained_rows(drop_toxic(docs_df, model), docs_df) == Counter(
        non_toxic_rows
    )
    assert (
        predict_severity(docs_df, model).count() == len(rows)
        and predict_severity(table(spark, []), model).count() == 0
    )


def test_binary_labels_yield_three_toxic_grades_and_generalise_to_holdout(
    spark, folders
):
    docs_df, labels_df = (
        read_table(spark, folders["sf0.1"], name) for name in ("documents", "labels")
    )
    fitted_model = fit_severity_from_binary_labels(
        docs_df, labels_df.filter("doc_id % 4 != 0")
    )
    holdout_df = labels_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 AS truth"
    )
    confusion_matrix = Counter(
        map(
            tuple,
            predict_severity(docs_df, fitted_model)
            .join(holdout_df, "doc_id")
            .select("truth", "toxic")
            .collect(),
        )
    )
    assert fitted_model.grades.tolist() == [0, 1, 2, 3]
    assert confusion_matrix[True, True] >= 19 * max(
        confusion_matrix[True, False], confusion_matrix[False, True], 1
    )


@pytest.mark.parametrize(
    "flags, toxic", [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_single_class_or_empty_labels_yield_constant_model(spark, flags, toxic):
    docs_df = table(spark, [(1, "some words"), (2, None)])
    fitted_model = fit_severity_from_binary_labels(
        docs_df, spark.createDataFrame(flags, "doc_id bigint, toxic int")
    )
    assert {
        (row.toxic, row.expected_severity)
        for row in predict_severity(docs_df, fitted_model).collect()
    } == {(toxic, float(toxic))}
