"""Test that COCO metrics are computed on whole Arrow batches, independent of batch and ranking slice boundaries."""

import pytest

from boxwright.operators import coco_metrics
from tests.support import NOON, make_df, new_session_with_limits, collect_tuples


def overlapping_detections(session):
    """Build 5 detections on 3 identical boxes in each of 6 images: by descending score, 18 true then 12 false positives."""
    bbox = (0, 0, 20, 20)
    detections = [
        (5 * image + n, image, 1, 0, 0.9 - n / 10, *bbox, NOON)
        for image in range(6)
        for n in range(5)
    ]
    ground_truth = [
        (3 * image + n, image, 0, *bbox) for image in range(8) for n in range(3)
    ]
    classes_df = make_df(session, "class_map", [("Acme", 0, 1, 1)])
    return (
        make_df(session, "detections", detections),
        make_df(session, "annotations", ground_truth),
        classes_df,
    )


def test_match_counts_are_computed_without_collect_set(spark):
    counts_df = coco_metrics.coco_match_counts(*overlapping_detections(spark))
    assert (
        "collect_set" not in counts_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert set(
        collect_tuples(counts_df.filter("size = 'all'"), "n_truth", "n_tp", "n_fp")
    ) == {(24, 18, 12)}


@pytest.mark.parametrize("window_rows", [8, 1000])
def test_metrics_are_independent_of_batch_and_slice_boundaries(spark, window_rows):
    session = new_session_with_limits(spark, window_rows=window_rows)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    metrics = dict(
        collect_tuples(
            coco_metrics.coco_metrics(*overlapping_detections(session)),
            "metric",
            "value",
        )
    )
    expected = {
        "ap": 76 / 101,
        "ap_small": 76 / 101,
        "ap_large": -1,
        "ar1": 0.25,
        "ar10": 0.75,
    }
    assert {name: metrics[name] for name in expected} == pytest.approx(expected)
