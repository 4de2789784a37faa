"""Tests for the diagnostic reports, using one small hand-computed scenario."""

from datetime import date

import pytest

from boxwright.jobs import evaluation
from boxwright.operators.exposure import brand_exposure
from tests.support import NOON, make_df, collect_tuples, write_tables

pytestmark = pytest.mark.background

A = (0, 0, 9, 9)
B = (20, 0, 29, 9)
C = (40, 0, 49, 9)
ACROSS_A = (5, 0, 14, 9)
ELSEWHERE = (90, 90, 99, 99)


def two_epoch_scenario(folder):
    """Write tables for cats A and B and dog C. Epoch 1 detects A and has every error type; epoch 2 detects B and C."""
    detections = [
        (1, 0, 0.9, A),
        (1, 0, 0.8, A),
        (1, 0, 0.7, C),
        (1, 0, 0.6, ACROSS_A),
        (1, 0, 0.6, ELSEWHERE),
    ]
    detections += [(2, 0, 0.9, ELSEWHERE), (2, 0, 0.4, B), (2, 1, 0.8, C)]
    return write_tables(
        folder,
        class_map=[("cat", 0, 1, 1), ("dog", 1, 2, 2)],
        annotations=[(1, 1, 0, *A), (2, 1, 0, *B), (3, 1, 1, *C)],
        detections=[
            (n, 1, epoch, label, score, *box)
            for n, (epoch, label, score, box) in enumerate(detections)
        ],
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            evaluation.class_confusion,
            [
                (1, 0, -1, 1, 0.5),
                (1, 0, 0, 1, 0.5),
                (1, 1, 0, 1, 1),
                (2, 0, -1, 2, 1),
                (2, 1, 1, 1, 1),
            ],
        ),
        (
            evaluation.detection_error_breakdown,
            [
                (1, 0, 1, 1, 1, 1, 1, 1),
                (1, 1, 0, 0, 0, 0, 0, 1),
                (2, 0, 1, 0, 0, 0, 1, 1),
                (2, 1, 1, 0, 0, 0, 0, 0),
            ],
        ),
        (
            evaluation.compare_epochs,
            [(2, 0, 1, 0.25, 0.5, 1, 1, 0, 0), (2, 1, 1, 1, 0, 1, 0, 0, 0)],
        ),
        (
            evaluation.best_score_thresholds,
            [
                (1, 0, 0.9, 1, 1, 2, 1, 0.5, 2 / 3),
                (2, 0, 0.4, 2, 1, 2, 0.5, 0.5, 0.5),
                (2, 1, 0.8, 1, 1, 1, 1, 1, 1),
            ],
        ),
    ],
)
def test_report_matches_expected_rows(spark, tmp_path, job, expected):
    assert collect_tuples(job(spark, two_epoch_scenario(tmp_path))) == expected


def test_brand_exposure_groups_by_logo_brand(spark):
    schema = "image_id int, source string, class_name string, prob double, x1 double, y1 double, x2 double, y2 double"
    detections = [
        (1, "pair", "A_B_Logo", 1, 0, 0, 10, 10),
        (1, "logo", "A_B_Mention", 0.5, 0, 0, 10, 5),
    ]
    detections += [
        (1, "logo", "Solo", 0.75, 0, 0, 20, 10),
        (1, "ocr", None, 90, 0, 0, 1, 1),
    ]
    exposure_df = brand_exposure(
        make_df(spark, schema, detections),
        make_df(spark, "images", [(1, "p", None, 20, 10, NOON)]),
    )
    day = date(2024, 3, 1)
    assert collect_tuples(exposure_df) == [
        (day, "A_B", 2, 1, 1, 0.75, 0.375),
        (day, "Solo", 1, 0, 1, 0.75, 1),
    ]
