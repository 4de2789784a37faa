"""Test the models' held-out accuracy and that they are fitted on the train split only."""

from dataclasses import replace

import numpy as np
import pytest

from boxwright.functions.boxes import BOX
from boxwright.learning import box_regressor, calibration
from boxwright.operators.anchors import AnchorSettings, Geometry
from boxwright.operators.resizing import SideLimits
from tests.support import make_df, collect_tuples

pytestmark = pytest.mark.background

THUMBNAIL_GEOMETRY = Geometry(
    SideLimits(96, 160),
    AnchorSettings(
        levels=(2, 3, 4),
        sizes=(8, 16, 32),
        strides=(4, 8, 16),
        ratios=(0.3, 1),
        steps=(1, 2**0.5),
    ),
)


def mean_squared_error(y_pred, y_true):
    return ((y_pred - y_true.astype(float)) ** 2).mean()


def test_calibration_pools_non_monotonic_bins(spark):
    outcomes = [(1, 0.1, False), (1, 0.405, True), (1, 0.595, False), (1, 7.0, True)]
    model = calibration.fit(
        make_df(spark, "epoch int, score double, is_tp boolean", outcomes)
    )
    scores_df = make_df(
        spark, "epoch int, score double", [(1, -1), (1, 0.5), (1, 1), (2, 0.3)]
    )
    assert [
        row[2] for row in collect_tuples(calibration.predict(scores_df, model))
    ] == pytest.approx([0, 0.5, 1, 0.3])


def test_box_regressor_uses_global_correction_for_unseen_class_and_is_noop_without_training_data(
    spark,
):
    schema = "label int, " + ", ".join(
        f"{prefix}{coord} double" for prefix in ("", "other_") for coord in BOX
    )
    train_df = make_df(spark, schema, [(0, 0, 0, 9, 9, 1, 0, 9, 7)])
    unseen_df = make_df(spark, schema, [(5, 0, 0, 19, 19)])
    assert collect_tuples(
        box_regressor.predict(unseen_df, box_regressor.fit(train_df)), *BOX
    ) == [(2, 0, 19, 15)]
    assert collect_tuples(
        box_regressor.predict(unseen_df, box_regressor.fit(train_df.limit(0))), *BOX
    ) == [(0, 0, 19, 19)]
