"""Tests for toxicity scoring. Made-up words stand in for offensive terms."""

import random

import pytest
from pyspark.sql import functions as F

from flightmart.llm.corpus import read_corpus
from flightmart.llm.toxicity import (
    drop_toxic,
    fit_severity_model,
    grades_from_flags,
    score_toxicity,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    odd_texts,
    generate_text,
    add_dirty_data,
    with_conflicting_columns,
)

WORDS_BY_GRADE = {
    0: ["lovely"],
    1: ["blarg", "snorf"],
    2: ["grobnak", "zilch"],
    5: ["vorgrath", "skarn"],
}


def grades(spark, rows: list[tuple]):
    return with_conflicting_columns(
        make_df(spark, {"doc_id": "bigint", "grade": "int"}, rows)
    )


def make_graded_texts(doc_ids: range) -> tuple[dict, dict]:
    true_grades = {
        doc_id: random.Random(doc_id).choice([0, 0, 1, 2, 5]) for doc_id in doc_ids
    }
    marker_words = {
        doc_id: random.Random(doc_id + 0.5).choices(
            WORDS_BY_GRADE[true_grades[doc_id]], k=2
        )
        for doc_id in doc_ids
    }
    return {
        doc_id: f"{prefix.title()}! {generate_text(doc_id, 60)} {suffix}."
        for doc_id, (prefix, suffix) in marker_words.items()
    }, true_grades


@pytest.fixture(scope="module")
def model(spark):
    texts, true_grades = make_graded_texts(range(600))
    label_rows = [
        *true_grades.items(),
        (0, None),
        (None, 5),
        (10**9, 7),
        *((doc_id, 0) for doc_id in range(50)),
    ]
    return fit_severity_model(
        add_dirty_data(documents(spark, texts)),
        grades(spark, label_rows),
        max_documents=500,
    )


def test_expected_severity_approximates_true_grade_on_unseen_documents(spark, model):
    assert (
        model.grades.tolist() == [0, 1, 2, 5]
        and sorted(model.thresholds) == model.thresholds.tolist()
    )
    texts, true_grades = make_graded_texts(range(1000, 1200))
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, texts), model), "expected_severity", "toxic"
    )
    assert (
        sum(
            abs(severity - true_grades[doc_id])
            for doc_id, (severity, _) in predictions.items()
        )
        / len(true_grades)
        < 0.25
    )
    assert all(
        is_toxic == (true_grades[doc_id] > 0)
        for doc_id, (_, is_toxic) in predictions.items()
    )


def test_scores_edge_case_rows_independently_and_drops_only_toxic_rows(spark, model):
    docs_df = add_dirty_data(documents(spark, odd_texts() | {101: "skarn vorgrath"}))
    non_toxic_df = drop_toxic(docs_df, model)
    assert collect_sorted_rows(
        score_toxicity(docs_df, model).where("not toxic"), "doc_id"
    ) == collect_sorted_rows(non_toxic_df, "doc_id")
    assert collect_sorted_rows(non_toxic_df) == collect_sorted_rows(
        docs_df.where("not doc_id <=> 101")
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], (0, False)), ([(1, 0)], (0, False)), ([(1, 2), (2, 2)], (2, True))],
)
def test_prediction_is_constant_with_fewer_than_two_distinct_grades(
    spark, rows, expected
):
    docs_df = documents(spark, {1: "blarg", 2: None})
    scored_df = score_toxicity(
        docs_df, fit_severity_model(docs_df, grades(spark, rows))
    )
    assert collect_by_doc_id(scored_df, "expected_severity", "toxic") == {
        1: expected,
        2: expected,
    }


def test_converts_flags_to_grades(spark):
    rows = [(1, 0, 0), (2, 1, 1), (3, None, 1), (4, 0, 1), (5, 0, None)]
    labels_df = make_df(
        spark, {"doc_id": "bigint", "quality": "int", "toxic": "int"}, rows
    )
    assert collect_sorted_rows(grades_from_flags(labels_df)) == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, None),
    ]


def test_recall_and_precision_on_held_out_labels(spark, largest_data):
    docs_df = read_corpus(spark, largest_data)
    labels_df = grades_from_flags(read_corpus(spark, largest_data, "labels"))
    is_held_out = F.col("doc_id") % 4 == 0
    scored_df = score_toxicity(
        docs_df, fit_severity_model(docs_df, labels_df.where(~is_held_out))
    )
    prediction_label_pairs = collect_sorted_rows(
        scored_df.join(labels_df.where(is_held_out), "doc_id").selectExpr(
            "toxic", "grade > 0"
        )
    )
    true_positives = prediction_label_pairs.count((True, True))
    assert (
        true_positives / (true_positives + prediction_label_pairs.count((False, True)))
        > 0.85
    )
    assert (
        true_positives / (true_positives + prediction_label_pairs.count((True, False)))
        > 0.95
    )
