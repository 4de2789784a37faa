"""Small synthetic tables of edge-case rows, skewed so that one image has most of the boxes."""

import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np

from boxwright.operators.anchors import AnchorSettings
from tests.support import NOON, box, corners, write_tables

CLASSES = [
    ("Acme_Old", 0, 1, 7),
    ("Acme_Logo", 0, 4, 8),
    ("Äcme (x)+_Mention", 1, 2, 9),
    ("Plain", 3, 3, 20),
]
SIZES = {
    1: (1333, 800),
    2: (640, 480),
    3: (480, 640),
    4: (None, 100),
    5: (0, 0),
    6: (1600, 400),
    7: (640, 480),
    8: (9000, 1),
}
SPLITS = {
    1: "val",
    2: "train",
    3: "train",
    4: "val",
    5: "train",
    6: "train",
    7: None,
    8: "test",
}
CROWDED, UNLISTED = 1, 99
TEXTS = ("ÄCME", "", " ", "(", "acme", "(x)+", "sale", None)
EDGE_CASE_BOXES = [
    box(5, 5, 5, 30),
    box(50, 50, 10, 10),
    box(-3, 0, 40, 40),
    box(0, 0, 640, 480),
    box(0, 0, 4000, 4000),
]
NON_FINITE_BOXES = [box(math.nan, 0, 9, 9), box(0, 0, math.inf, 9)]


def write(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    annotations = _make_annotations(rng)
    finite_annotations = [
        row
        for row in annotations
        if all(c is not None and math.isfinite(c) for c in corners(row))
    ]
    return write_tables(
        folder,
        class_map=CLASSES,
        images=[
            (n, f"{n}.png", SPLITS[n], *size, NOON + timedelta(hours=4 * n))
            for n, size in SIZES.items()
        ],
        annotations=annotations,
        augmentations=[
            (2, 0.1, 0.05, -0.08, 0.07, 1.1, 0.9, True, False),
            (3, math.nan, 0, 0, 0, 1, 1, True, True),
            (5, 0, 0, 0, 0, 1, 1, True, False),
            (6, 0, 0, 0, 0, 0, 1, False, True),
        ],
        detections=_add_duplicates(_make_detections(finite_annotations, rng), rng),
        ocr_words=_add_duplicates(_make_ocr_words(finite_annotations, rng), rng),
        predictions=_add_duplicates(_make_predictions(finite_annotations, rng), rng),
    )


def _make_annotations(rng: random.Random) -> list[dict]:
    boxes = []
    for image_id in [CROWDED] * 45 + [2] * 12 + [3, 3, 4, 5, 6, 7, UNLISTED]:
        x = rng.randrange(280)
        y = rng.randrange(200)
        side = rng.choice([12, 32, 60, 96, 150])
        boxes.append((image_id, box(x, y, x + side, y + rng.choice([side, side // 2]))))
    boxes += [boxes[0]] * 9 + [
        (2, bbox) for bbox in [*EDGE_CASE_BOXES, *NON_FINITE_BOXES, box(None, 0, 9, 9)]
    ]
    flag_values = (False,) * 6 + (True, None)
    return [
        {
            "ann_id": 1000 - n,
            "image_id": image_id,
            "label": rng.choice([0, 0, 0, 0, 0, 1, 1, 2, None]),
            **bbox,
            **{
                flag: rng.choice(flag_values)
                for flag in ("truncated", "difficult", "iscrowd")
            },
            "area": rng.choice([None, None, 1024, 9216, 50]),
        }
        for n, (image_id, bbox) in enumerate(boxes)
    ]


def _jitter_box(row: dict, rng: random.Random) -> dict:
    max_offset = rng.choice([0, 1, 4, 12])
    return box(
        *(corner + max_offset * rng.randint(-4, 4) / 4 for corner in corners(row))
    )


def _make_detections(annotations: list[dict], rng: random.Random) -> list[dict]:
    detections = [
        {
            "image_id": row["image_id"],
            "epoch": rng.choice([1, 1, 4]),
            "label": rng.choice([row["label"] or 0] * 5 + [1, 2, 3]),
            "score": rng.choice(
                [0.05, 0.5, 0.75, 0.75, math.nan, *(rng.random() for _ in range(5))]
            ),
            **_jitter_box(row, rng),
        }
        for row in annotations * 5
    ]
    detections += [
        {"image_id": 2, "epoch": 1, "label": 0, "score": 0.9, **bbox}
        for bbox in NON_FINITE_BOXES
    ]
    detections.append(
        {"image_id": 3, "epoch": 7, "label": -1, "score": -1, **box(-1, -1, -1, -1)}
    )
    return [
        {"det_id": n, "scored_at": _random_timestamp(rng), **row}
        for n, row in enumerate(detections)
    ]


def _make_ocr_words(annotations: list[dict], rng: random.Random) -> list[dict]:
    word_boxes = [
        (row["image_id"], _jitter_box(row, rng))
        for row in annotations * 2
        if row["image_id"] != 3
    ]
    word_boxes += [(3, box(400, 600, 410, 610)), (2, box(None, 0, 9, 9))]
    return [
        {
            "word_id": n,
            "image_id": image_id,
            **bbox,
            "conf_ocr": rng.choice([None, 0, 55.5, 80, 80, 100]),
            "text": rng.choice(TEXTS),
            "read_at": _random_timestamp(rng),
        }
        for n, (image_id, bbox) in enumerate(word_boxes)
    ]


def _make_predictions(annotations: list[dict], rng: random.Random) -> list[dict]:
    anchor_keys = {
        (2, -1),
        (2, 10**7),
        (2, 0),
        (4, 5),
        (UNLISTED, 5),
        (CROWDED, 200_699),
        (CROWDED, 200_700),
    }
    for image_id in (CROWDED, 2, 3, 7):
        width, height = SIZES[image_id]
        scale = min(800 / min(width, height), 1333 / max(width, height))
        anchors = AnchorSettings().as_array(round(height * scale), round(width * scale))
        for row in (row for row in annotations if row["image_id"] == image_id):
            distances = abs(anchors - np.array(corners(row)) * scale).sum(axis=1)
            anchor_keys |= {
                (image_id, int(n)) for n in np.argpartition(distances, 4)[:4]
            }
    score_values = [0, 0, 0.05, 0.5, 0.75, 1]
    rows = [
        (
            *key,
            *(rng.uniform(-0.4, 0.4) for _ in range(4)),
            [rng.choice([*score_values, rng.random()]) for _ in range(4)],
        )
        for key in sorted(anchor_keys)
    ]
    return [
        *rows,
        (2, 1, math.nan, 0, 0, 0, [0.9]),
        (2, 2, 0, 0, 0, 0, [0.9, None]),
        (2, 3, 0, 0, 0, 0, []),
    ]


def _random_timestamp(rng: random.Random):
    return NOON + timedelta(minutes=rng.choice([0, 0, 30, 60, 61, -3 * 24 * 60]))


def _add_duplicates(rows: list, rng: random.Random) -> list:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[3]] * 30
    rng.shuffle(rows)
    return rows
