import random

import numpy as np
import pytest

from boxwright.imaging import png
from boxwright.operators.assignment import batch_targets, match_anchors
from tests.support import (
    make_df,
    new_session_with_limits,
    collect_tuples,
    write_files,
    write_tables,
)

BOX_SCHEMA = "image_id int, ann_id int, x1 double, y1 double, x2 double, y2 double, resized_height int, resized_width int"


def make_random_boxes(count: int) -> list[tuple[float, ...]]:
    rng = random.Random(3)
    origins = [(rng.uniform(0, 150), rng.uniform(0, 100)) for _ in range(count)]
    return [
        (x, y, x + rng.uniform(15, 90), y + rng.uniform(15, 90)) for x, y in origins
    ]


@pytest.fixture(scope="module")
def project(spark, tmp_path_factory):
    images = [(n, f"{n}.png", "train", 250 + n, 200) for n in range(20)]
    annotations = [
        (n, n % 20, n % 3, *box) for n, box in enumerate(make_random_boxes(80))
    ]
    return write_tables(
        tmp_path_factory.mktemp("boxes"), images=images, annotations=annotations
    )


@pytest.mark.parametrize("min_iou", [0.1, 0.5])
def test_patch_matching_equals_per_anchor_ranking(spark, min_iou):
    boxes = make_random_boxes(150) * 2 + [
        (5, 5, 1, 1),
        (-1e308, 0, 1e308, 9),
        (1e15, 0, 1e15 + 40, 40),
    ]
    rows = [(n % 30, 1000 - n, *box, 200, 250) for n, box in enumerate(boxes)]
    sessions = small_batch_session, _ = spark.newSession(), new_session_with_limits(
        spark, join_partners=1
    )
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    patch_df, ranked_df = (
        match_anchors(make_df(session, BOX_SCHEMA, rows), ["image_id"], min_iou)
        for session in sessions
    )
    assert collect_tuples(patch_df) == collect_tuples(ranked_df) != []
