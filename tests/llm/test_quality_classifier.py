"""Tests that ordinal regression recovers known parameters and the classifier generalizes to held-out documents."""

import numpy as np
import pytest

from tests.llm import support
from tripledger.llm import ordinal, queries
from tripledger.llm.quality_classifier import fit_quality_model, grade_documents
from tripledger.llm.tables import read_table

RATINGS_SCHEMA = "doc_id long, grade double"


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(5)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -0.7, 0.0])
    thresholds = np.array([-1.0, 0.2, 2.0])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    matrix = ordinal.CsrMatrix(
        np.arange(0, features.size + 1, 3),
        np.tile(np.arange(3), len(features)),
        features.ravel(),
    )
    fitted = ordinal.fit(matrix, levels, penalty=0.01, max_steps=200)
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.06)


def test_accuracy_on_held_out_documents(spark, large_sample_dir):
    docs = read_table(spark, large_sample_dir, "documents")
    ratings = queries.labels_to_grades(read_table(spark, large_sample_dir, "labels"))
    model = fit_quality_model(docs, ratings.where("doc_id % 4 != 0"))
    graded = grade_documents(
        docs.join(ratings.where("doc_id % 4 = 0"), "doc_id"), model, queries.GOOD
    ).toPandas()
    keep_rate, mean_prediction = (
        graded.groupby("grade")[name].mean() for name in ("kept", "expected_grade")
    )
    assert (
        np.all(np.diff(model.thresholds) > 0)
        and mean_prediction.is_monotonic_increasing
    )
    assert (
        keep_rate[queries.GOOD] > 0.98
        and keep_rate[queries.TOXIC] < 0.15
        and keep_rate[queries.JUNK] < 0.05
    ), keep_rate
    assert (graded.expected_grade.round() == graded.grade).mean() > 0.93


def test_grades_every_sample_document(spark, sample_dir):
    rows = queries.quality_grades(spark, sample_dir).collect()
    assert sorted((row.doc_id,) for row in rows) == sorted(
        support.read_rows(sample_dir, "documents", "doc_id")
    )
    assert all(
        2 * row.tail_probability <= row.expected_grade + 1e-9 <= 2.001 for row in rows
    )


def test_handles_edge_case_rows_and_unevenly_spaced_grades(spark):
    keywords_by_grade = {1: "dire awful dull", 2.5: "dull", 10: "fine lucid"}
    grades = [*keywords_by_grade] * 40
    doc_rows = [
        (i, f"{keywords_by_grade[grade]} {support.generate_text(i, 8)}")
        for i, grade in enumerate(grades)
    ]
    edge_cases = [
        (None, None),
        (200, None),
        (201, ""),
        doc_rows[0],
        (202, f"{support.generate_text(1, 10**5, 9)} dire awful dull"),
    ]
    ratings = [(i, float(grade)) for i, grade in enumerate(grades)]
    ratings += [
        (None, 7.0),
        (1, None),
        (2, float("nan")),
        (999, 8.0),
        (0, 1.0),
        (200, 2.5),
    ]
    docs = support.with_colliding_columns(
        support.documents(spark, doc_rows + edge_cases)
    )
    model = fit_quality_model(docs, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    result = grade_documents(docs, model, min_grade=3)
    rows = result.collect()
    assert model.grades.tolist() == [1, 2.5, 10]
    assert [row.kept for row in rows[:120]] == [grade == 10 for grade in grades]
    assert (
        len({row.expected_grade for row in rows[120:123]}) == 1
        and rows[123] == rows[0]
        and not rows[124].kept
    )
    support.assert_columns_preserved(result, ["kept"])
    assert {
        row.tail_probability
        for row in grade_documents(docs, model, min_grade=11).collect()
    } == {0}


def test_training_sample_respects_rating_and_feature_limits(spark):
    docs = support.documents(
        spark, [support.generate_text(seed, 1) for seed in range(30)]
    )
    ratings = docs.selectExpr("doc_id", "doc_id AS grade")
    assert len(fit_quality_model(docs, ratings, max_ratings=5).grades) == 5
    assert len(fit_quality_model(docs, ratings, max_features=13).grades) == 3


def test_handles_single_grade_and_empty_inputs(spark):
    docs = support.documents(spark, ["a", "b"])
    rating = spark.createDataFrame([(0, 4.0)], RATINGS_SCHEMA)
    assert grade_documents(docs, fit_quality_model(docs, rating), 4).first()[2:] == (
        4,
        1,
        True,
    )
    assert grade_documents(docs, fit_quality_model(docs, rating.limit(0)), 4).first()[
        2:
    ] == (None, None, True)
    assert (
        grade_documents(
            docs.limit(0), fit_quality_model(docs.limit(0), rating), 4
        ).collect()
        == []
    )
