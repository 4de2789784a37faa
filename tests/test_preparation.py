import math

import numpy as np
import pytest
from boxwright.operators.annotations import (
    FlagRules,
    filter_by_flags,
    group_annotations,
)
from boxwright.operators.classes import map_labels
from boxwright.operators.resizing import with_input_size
from tests.support import box, make_df, new_session_with_limits, collect_tuples


def make_images_df(spark, sizes):
    return make_df(
        spark,
        "images",
        [(n, f"{n}.png", "train", *size) for n, size in enumerate(sizes)],
    )


def test_input_sizes_round_half_to_even(spark):
    resized_df = with_input_size(
        make_images_df(
            spark,
            [(640, 480), (1600, 400), (1601, 1600), (1603, 1600), (0, 5), (None, 5)],
        )
    )
    assert collect_tuples(resized_df, "image_id", "scale", "resized_width") == [
        (0, 5 / 3, 1067),
        (1, 0.833125, 1333),
        (2, 0.5, 800),
        (3, 0.5, 802),
    ]


@pytest.mark.parametrize("rule", ["truncated", "difficult", "iscrowd", "subpixel"])
def test_each_flag_rule_filters_independently(spark, rule):
    violations = {
        flag: {flag: True} for flag in ("truncated", "difficult", "iscrowd")
    } | {"subpixel": {"y2": 0.5}}
    rules = list(violations)
    boxes = [
        {"ann_id": n, "label": 0, **box(0, 0, 1, 1), **violations[name]}
        for n, name in enumerate(rules)
    ]
    filtered_df = filter_by_flags(
        make_df(spark, "annotations", boxes),
        FlagRules(**{name: name == rule for name in rules}),
    )
    assert [rules[n] for (n,) in collect_tuples(filtered_df, "ann_id")] == [
        name for name in rules if name != rule
    ]


def test_map_labels_works_in_any_direction_without_duplicating_rows(spark):
    class_map_df = make_df(spark, "class_map", [("new", 4, 2, 12), ("old", 4, 1, 12)])
    by_name_df = map_labels(
        make_df(spark, "class_name string", [("old",), ("none",)]),
        class_map_df,
        "class_name",
        "label",
    )
    by_category_df = map_labels(
        make_df(spark, "category_id int", [(12,)]),
        class_map_df,
        "category_id",
        "class_name",
    )
    assert (collect_tuples(by_name_df), collect_tuples(by_category_df)) == (
        [("old", 4)],
        [(12, "new")],
    )


def test_group_annotations_splits_groups_exceeding_record_size(spark):
    session = new_session_with_limits(spark, window_rows=2)
    boxes_df = make_df(
        session, "annotations", [(n, 0, 0, 0, 0, 1, 1) for n in range(5)]
    )
    grouped_df = group_annotations(
        boxes_df, make_images_df(session, [(9, 9)] * 2), record_size=2
    )
    assert collect_tuples(grouped_df, "image_id", "part", "boxes.ann_id") == [
        (0, 0, [0, 1]),
        (0, 1, [2, 3]),
        (0, 2, [4]),
        (1, 0, []),
    ]
