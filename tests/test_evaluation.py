"""Tests of evaluation metrics on hand-computed cases, and of the approximate reports' error bounds."""

import math

import pytest

from boxwright.jobs import (
    evaluation,
    evaluation_sql,
    inference,
    inference_sql,
    preparation,
    preparation_sql,
)
from boxwright.operators.coco_metrics import coco_metrics
from boxwright.operators.matching import MatchSettings, Trial
from boxwright.operators.precision import evaluate
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    sql_result,
    collect_tuples,
)

CLASSES = [("first", 0, 1, 1), ("second", 1, 2, 2), ("unseen", 5, 3, 3)]
HERE = (0, 0, 9, 9)
BESIDE = (2, 0, 11, 9)
THERE = (50, 50, 59, 59)


def tables(spark, detections, ground_truth):
    return (
        make_df(
            spark,
            "detections",
            [
                (n, 1, 1, label, score, *box)
                for n, (label, score, box) in enumerate(detections)
            ],
        ),
        make_df(
            spark,
            "annotations",
            [(n, 1, label, *box) for n, (label, box) in enumerate(ground_truth)],
        ),
        make_df(spark, "class_map", CLASSES),
    )


def test_matching_does_not_fall_back_to_next_best_annotation(spark):
    detections = [(0, 0.9, HERE), (0, 0.8, HERE), (0, 0.7, THERE), (1, 0.6, HERE)]
    matches_df = Trial.of_stored(
        *tables(spark, detections, [(0, HERE), (0, BESIDE)])
    ).explained_matches()
    expected = [
        (0, 0, 1.0, True),
        (1, 0, 1.0, False),
        (2, 0, 0.0, False),
        (3, None, None, False),
    ]
    assert collect_tuples(matches_df, "det_id", "ann_id", "iou", "is_tp") == expected


@pytest.mark.parametrize(
    ("settings", "first", "second"),
    [
        (MatchSettings(), 5 / 6, 1),
        (
            MatchSettings(iou_threshold=0.7, score_threshold=0.7, max_detections=3),
            1 / 2,
            0,
        ),
    ],
)
def test_per_class_mean_and_weighted_average_precision(spark, settings, first, second):
    detections = [
        (0, 0.9, HERE),
        (0, 0.8, HERE),
        (0, 0.7, THERE),
        (1, 0.95, BESIDE),
        (5, 0.6, HERE),
    ]
    report_df = evaluate(
        Trial.of_stored(
            *tables(spark, detections, [(0, HERE), (0, THERE), (1, HERE)]), settings
        )
    )
    means = {"mean_ap": (first + second) / 2, "weighted_ap": (2 * first + second) / 3}
    expected = [
        {"label": label, "ap": ap, **means}
        for label, ap in ((0, first), (1, second), (5, 0))
    ]
    assert_same_rows(report_df.select("label", "ap", *means), expected)


def test_coco_falls_back_to_next_best_annotation_and_flags_empty_area_ranges(spark):
    metrics_df = coco_metrics(
        *tables(spark, [(0, 0.9, HERE), (0, 0.8, HERE)], [(0, HERE), (0, BESIDE)])
    )
    values = dict(collect_tuples(metrics_df, "metric", "value"))
    assert (values["ap50"], values["ap75"], values["ar1"]) == pytest.approx(
        (1, 51 / 101, 0.5)
    )
    assert values["ap_large"] == values["ar_medium"] == -1


@pytest.mark.parametrize("data", ["awkward", "small", "medium"])
def test_approx_average_precision_bounds_contain_exact_value(request, spark, data):
    data_dir = request.getfixturevalue(data)
    exact_rows = sql_result(data_dir, evaluation_sql.AVERAGE_PRECISION_SQL).to_pylist()
    approx_by_key = {
        (row["epoch"], row["label"]): row
        for row in collect_rows(evaluation.approx_average_precision(spark, data_dir))
    }
    assert len(approx_by_key) == len(exact_rows)
    for exact in exact_rows:
        row = approx_by_key[exact["epoch"], exact["label"]]
        assert row["n_truth"] == exact["n_truth"]
        assert 0 <= row["ap_low"] <= row["ap_estimate"] <= row["ap_high"] <= 1
        assert row["ap_low"] - 1e-9 <= exact["ap"] <= row["ap_high"] + 1e-9
        if data != "awkward" and row["n_truth"]:
            assert abs(row["ap_estimate"] - exact["ap"]) <= 0.01 + 1 / row["n_truth"]
            assert row["ap_high"] - row["ap_low"] <= 0.03 + 2 / row["n_truth"]


def test_approx_class_reach_is_close_to_exact_counts(spark, medium):
    exact_sql = f"""
    WITH seen AS (SELECT DISTINCT label, image_id, make_timestamp(epoch_us(scored_at))::DATE AS day
                  FROM ({inference_sql.stored_logos_sql(inference_sql.FINITE_DETECTIONS_SQL)}))
    SELECT label, days.day, count(*) FILTER (seen.day = days.day) AS on_day, count(DISTINCT image_id) AS so_far
    FROM (SELECT DISTINCT label, day FROM seen) AS days JOIN seen USING (label)
    WHERE seen.day <= days.day GROUP BY ALL ORDER BY ALL"""
    estimates = collect_tuples(inference.approx_class_reach(spark, medium))
    for estimate, row in zip(
        estimates, sql_result(medium, exact_sql).to_pylist(), strict=True
    ):
        assert estimate[:2] == (row["label"], row["day"])
        assert estimate[2:] == pytest.approx(
            (row["on_day"], row["so_far"]), rel=0.05, abs=2
        )


def test_box_quantile_rank_error_is_within_half_a_percent(spark, medium):
    exact_sql = f"""SELECT label, list_sort(list(sqrt((x2 - x1) * (y2 - y1)))) AS side,
                       list_sort(list((y2 - y1) / (x2 - x1))) AS ratio
                FROM ({preparation_sql.TRAINING_BOXES_SQL}) GROUP BY label"""
    exact_by_label = {
        row["label"]: row for row in sql_result(medium, exact_sql).to_pylist()
    }
    quantiles = collect_rows(preparation.approx_box_quantiles(spark, medium))
    assert len(quantiles) == 10 * len(exact_by_label)
    for row in quantiles:
        values = exact_by_label[row["label"]][row["measure"]]
        n = row["n_boxes"]
        low = math.floor(n * (row["pct"] - 0.5) / 100)
        high = math.ceil(n * (row["pct"] + 0.5) / 100) + 1
        assert n == len(values)
        assert (
            values[max(low, 1) - 1] - 1e-9
            <= row["value"]
            <= values[min(high, n) - 1] + 1e-9
        )
