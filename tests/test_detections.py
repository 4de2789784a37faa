import random

import pytest
from pyspark.sql.functions import expr

from boxwright.operators.detections import (
    FilterSettings,
    filter_detections,
    filter_detections_with_skipped,
    skipped_predictions,
)
from boxwright.operators.suppression import suppress
from boxwright.sources.tables import Tables
from tests.support import (
    make_df,
    reference_iou,
    new_session_with_limits,
    collect_tuples,
)

CANDIDATE_SCHEMA = (
    "image_id int, id int, score double, x1 double, y1 double, x2 double, y2 double"
)


def test_suppressed_box_does_not_suppress_others(spark):
    overlap_chain = [
        (1, 1, 0.9, 0, 0, 10, 10),
        (1, 2, 0.8, 3, 0, 13, 10),
        (1, 3, 0.7, 6, 0, 16, 10),
    ]
    at_threshold = [(2, 4, 0.9, 0, 0, 10, 10), (2, 5, 0.8, 0, 0, 10, 5)]
    zero_area_duplicates = [(3, 6, 0.9, 0, 0, 0, 9)] * 2 + [(3, 7, 0.9, 0, 0, 0, 9)]
    selected_df = suppress(
        make_df(
            spark, CANDIDATE_SCHEMA, overlap_chain + at_threshold + zero_area_duplicates
        ),
        ["image_id"],
        "id",
    )
    assert [n for (n,) in collect_tuples(selected_df, "id")] == [1, 3, 4, 5, 6, 7]


@pytest.mark.parametrize(
    ("fold_rows", "limit"), [(2048, 300), (2048, 25), (40, 300), (20, 25)]
)
def test_single_pass_and_blockwise_nms_match_greedy_reference(spark, fold_rows, limit):
    rng, candidates = random.Random(3), []
    for n in range(400):
        x, y = rng.randrange(60), rng.randrange(60)
        candidates.append(
            (int(n < 10), n, rng.randrange(20) / 20, x, y, x + 30, y + 30)
        )
    expected = {0: [], 1: []}
    for row in sorted(candidates, key=lambda row: (-row[2], row[1])):
        if len(expected[row[0]]) < limit and all(
            reference_iou(row[3:], selected[3:], 0) <= 0.5
            for selected in expected[row[0]]
        ):
            expected[row[0]].append(row)

    candidates_df = make_df(
        new_session_with_limits(spark, fold_rows=fold_rows),
        CANDIDATE_SCHEMA,
        candidates + [expected[1][2]] * 200,
    )
    actual = collect_tuples(suppress(candidates_df, ["image_id"], "id", limit=limit))
    assert actual == sorted(expected[0] + expected[1])
    assert (
        collect_tuples(
            suppress(
                make_df(spark, CANDIDATE_SCHEMA, actual),
                ["image_id"],
                "id",
                limit=limit,
            )
        )
        == actual
    )


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (FilterSettings(), [(1, 2703, 0), (2, 2712, 1)]),
        (FilterSettings(per_class=False), [(1, 2703, 0)]),
        (
            FilterSettings(iou_threshold=None, max_detections=3),
            [(1, 2703, 0), (2, 2712, 1), (3, 2712, 0)],
        ),
        (FilterSettings(score_threshold=0.75, iou_threshold=0.9), [(1, 2703, 0)]),
    ],
)
@pytest.mark.parametrize("fold_rows", [2048, 2])
@pytest.mark.background
def test_filter_applies_settings_and_preserves_extra_columns(
    spark, settings, expected, fold_rows
):
    session = new_session_with_limits(spark, fold_rows=fold_rows)
    neighbours = [(1, 2703, 0, 0, 0, 0, [0.875, 0.25])] * 2 + [
        (1, 2712, 0, 0, 0, 0, [0.5, 0.75])
    ]
    predictions_df = make_df(session, "predictions", neighbours).withColumn(
        "extra", expr("map('anchor', anchor_idx)")
    )
    images_df = make_df(
        session, "images", [{"image_id": 1, "width": 800, "height": 800}]
    )
    filtered_df = filter_detections(predictions_df, images_df, settings)
    assert (
        collect_tuples(filtered_df.selectExpr("rank", "extra['anchor']", "label"))
        == expected
    )


@pytest.mark.background
@pytest.mark.parametrize(
    "settings", [FilterSettings(score_threshold=0.5), FilterSettings(per_class=False)]
)
def test_single_pass_returns_detections_and_skipped_predictions(
    spark, awkward, settings
):
    tables = Tables(spark, awkward)
    filtered_df, skipped_df = filter_detections_with_skipped(
        tables.predictions, tables.images, settings
    )
    expected_df = filter_detections(tables.predictions, tables.images, settings)
    assert collect_tuples(filtered_df) == collect_tuples(expected_df) != []
    assert collect_tuples(skipped_df) == collect_tuples(
        skipped_predictions(tables.predictions, tables.images)
    )
    assert not any(
        "predictions.parquet" in file
        for file in filtered_df.inputFiles() + skipped_df.inputFiles()
    )


def test_skipped_predictions_include_reason(spark, awkward):
    tables = Tables(spark, awkward)
    assert collect_tuples(skipped_predictions(tables.predictions, tables.images)) == [
        (1, 200_700, "no_such_anchor"),
        (2, -1, "no_such_anchor"),
        (2, 1, "not_finite"),
        (2, 2, "not_finite"),
        (2, 10**7, "no_such_anchor"),
        (4, 5, "no_image_size"),
        (99, 5, "no_image_size"),
    ]
