import math
import random

import numpy as np
import pytest

from boxwright.llm import jobs
from boxwright.llm.quality_model import (
    QualitySettings,
    fit_quality_model,
    grade_documents,
    extract_text_features,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    collect_and_check_extra_columns,
    generate_text,
    make_dirty_df,
    write_corpus,
)
from tests.support import make_df, read_table_rows, collect_tuples

GRADES = [1, 2, 3, 5]


def generate_text_for_grade(grade, seed):
    """Generate synthetic text with a marker word that is less frequent at higher grades."""
    words = generate_text(seed, 100).split() + ["spam"] * (12 - 4 * GRADES.index(grade))
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.mark.background
def test_model_recovers_ordinal_grades(spark):
    train_rows = [
        (generate_text_for_grade(GRADES[n % 4], n), GRADES[n % 4]) for n in range(400)
    ] + [("unrated", None), (None, 1)]
    model = fit_quality_model(
        make_df(spark, "text string, grade int", train_rows),
        QualitySettings(sample_documents=300),
    )
    assert model.grades == GRADES and model.thresholds == sorted(model.thresholds)

    docs_df = documents(
        spark,
        [generate_text_for_grade(grade, 1000 + grade) for grade in GRADES]
        + EDGE_CASE_TEXTS,
    )
    lenient, strict = (
        collect_sorted_by_id(grade_documents(docs_df, model, min_grade))
        for min_grade in (2, 2.5)
    )
    assert [row["expected_grade"] for row in strict[:4]] == pytest.approx(
        GRADES, abs=0.3
    )
    assert [row["kept"] for row in strict[:4]] == [False, False, True, True]
    assert all(
        0 <= b["tail_probability"] <= a["tail_probability"] <= 1
        for a, b in zip(lenient, strict)
    )
    assert all(1 <= row["expected_grade"] <= 5 for row in strict)
    assert (
        len(
            collect_and_check_extra_columns(
                grade_documents(make_dirty_df(spark), model, 2)
            )
        )
        == 6
    )
    assert grade_documents(docs_df.limit(0), model, 2).count() == 0


def reference_grade_probabilities(score, thresholds):
    """Compute each grade's probability directly from the definition of the cumulative logit model."""
    cdf = [0, *(1 / (1 + math.exp(score - threshold)) for threshold in thresholds), 1]
    return [high - low for low, high in zip(cdf, cdf[1:])]


@pytest.mark.background
def test_fit_maximizes_likelihood_and_predictions_match_reference(spark):
    rng = random.Random(0)
    # Add noise to the synthetic labels so the marker word cannot separate them perfectly and the MLE is finite.
    levels = [n % 4 for n in range(600)]
    texts = [
        " ".join(["spam"] * (4 - level) + ["fine"] * (1 + level) + [f"{n:04}"])
        for n, level in enumerate(levels)
    ]
    ranks = [min(3, max(0, round(rng.gauss(level, 1)))) for level in levels]
    train_df = make_df(
        spark,
        "text string, grade int",
        [(text, GRADES[rank]) for text, rank in zip(texts, ranks)],
    )
    model = fit_quality_model(train_df, QualitySettings(penalty=0, steps=1000))

    active_features = np.flatnonzero(model.weights).tolist()
    feature_rows = [{} for _ in texts]
    for text_idx, feature, value in zip(
        *extract_text_features([text.encode() for text in texts], 20)
    ):
        feature_rows[text_idx][feature] = value

    def predict_probabilities(params):
        scores = (
            sum(
                row.get(feature, 0) * weight
                for feature, weight in zip(active_features, params)
            )
            for row in feature_rows
        )
        return [
            reference_grade_probabilities(score, params[len(active_features) :])
            for score in scores
        ]

    def log_likelihood(params):
        return sum(
            math.log(probs[rank])
            for probs, rank in zip(predict_probabilities(params), ranks)
        )

    fitted_params = np.array(
        [*model.weights[active_features], *model.thresholds], float
    )
    perturbations = 0.02 * np.vstack(
        [np.eye(len(fitted_params)), -np.eye(len(fitted_params))]
    )
    assert active_features and max(
        log_likelihood(fitted_params + delta) for delta in perturbations
    ) < log_likelihood(fitted_params)
    for row, probs in zip(
        collect_sorted_by_id(grade_documents(documents(spark, texts), model, 3)),
        predict_probabilities(fitted_params),
        strict=True,
    ):
        assert row["expected_grade"] == pytest.approx(np.dot(GRADES, probs))
        assert row["tail_probability"] == pytest.approx(sum(probs[2:]))


@pytest.mark.background
def test_handles_empty_or_single_grade_training_data(spark):
    for train_rows, expected in [
        ([], (None, None, True)),
        ([("a", 1), ("b", 1)], (1, 0, False)),
    ]:
        graded_df = grade_documents(
            make_dirty_df(spark),
            fit_quality_model(make_df(spark, "text string, grade int", train_rows)),
            2,
        )
        assert set(
            collect_tuples(
                graded_df.filter("text IS NOT NULL"),
                "expected_grade",
                "tail_probability",
                "kept",
            )
        ) == {expected}
        assert collect_tuples(graded_df.filter("text IS NULL"), "kept") == [(False,)]


@pytest.mark.background
def test_held_out_accuracy(spark, medium, tmp_path):
    labels = read_table_rows(medium, "labels")
    train_labels = [row for n, row in enumerate(labels) if n % 3]
    corpus_dir = write_corpus(
        tmp_path, documents=read_table_rows(medium, "documents"), labels=train_labels
    )
    rows = collect_sorted_by_id(jobs.grade_quality(spark, corpus_dir))

    def compute_pass_rate(quality, toxic):
        doc_ids = [
            row["doc_id"]
            for row in labels[::3]
            if (row["quality"], row["toxic"]) == (quality, toxic)
        ]
        return sum(rows[doc_id]["kept"] for doc_id in doc_ids) / len(doc_ids)

    assert (
        compute_pass_rate(1, 0) > 0.98
        and compute_pass_rate(0, 0) < 0.03
        and compute_pass_rate(1, 1) < 0.03
    )
