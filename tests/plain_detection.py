"""Brute-force reference implementations of detection post-processing, losses and average precision."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np

from tests.support import box, corners, is_finite, reference_iou


def compute_grid_shapes(
    height: int, width: int, rounding: str
) -> list[tuple[int, int]]:
    if rounding == "up":
        return [
            (math.ceil(height / 2**level), math.ceil(width / 2**level))
            for level in range(3, 8)
        ]
    grids = [(height // 2**level, width // 2**level) for level in (3, 4, 5)]
    for _ in range(2):
        grids.append(tuple((n_cells + 1) // 2 for n_cells in grids[-1]))
    return grids


def generate_anchors(grids: Sequence[tuple[int, int]], settings: Mapping) -> np.ndarray:
    anchors = []
    for (n_rows, n_columns), size, stride in zip(
        grids, settings["sizes"], settings["strides"]
    ):
        shapes = [
            (float(np.float32(r)), float(np.float32(s)))
            for r in settings["ratios"]
            for s in settings["steps"]
        ]
        half_sizes = [
            (size * scale / math.sqrt(r) / 2, size * scale / math.sqrt(r) * r / 2)
            for r, scale in shapes
        ]
        centres = (
            ((column + 0.5) * stride, (row + 0.5) * stride)
            for row, column in np.ndindex(n_rows, n_columns)
        )
        anchors += [
            (x - w, y - h, x + w, y + h) for x, y in centres for w, h in half_sizes
        ]
    return np.array(anchors)


def detections(
    anchors: np.ndarray,
    offsets: np.ndarray,
    scores: np.ndarray,
    shape: tuple,
    scale: float,
) -> list[dict]:
    anchor_sizes = np.tile(anchors[:, 2:] - anchors[:, :2], 2)
    boxes = (anchors + offsets.astype(float) * 0.2 * anchor_sizes).clip(
        0, (shape[1], shape[0]) * 2
    )
    selected = []
    for neg_score, label, n in sorted(
        (-float(scores[n, label]), label, n) for n, label in np.argwhere(scores > 0.05)
    ):
        if all(
            label != other_label or reference_iou(boxes[n], boxes[m], 0) <= 0.5
            for _, other_label, m in selected
        ):
            selected.append((-neg_score, label, n))
    return [
        {
            "rank": rank,
            "score": score,
            "label": label,
            "anchor_idx": n,
            **box(*(boxes[n] / scale).tolist()),
        }
        for rank, (score, label, n) in enumerate(selected[:300], 1)
    ]


def filter_valid_boxes(
    annotations: Iterable[Mapping], height: int, width: int
) -> list[Mapping]:
    complete = (
        row
        for row in annotations
        if row["label"] is not None and is_finite(*corners(row))
    )
    in_bounds = (
        row
        for row in complete
        if 0 <= row["x1"] < row["x2"] <= width and 0 <= row["y1"] < row["y2"] <= height
    )
    return sorted(in_bounds, key=lambda row: row["ann_id"])


def compute_losses(
    anchors: np.ndarray,
    offsets: np.ndarray,
    scores: np.ndarray,
    shape: tuple,
    scale: float,
    ground_truth: Sequence[Mapping],
) -> dict:
    boxes = (
        np.array([corners(row) for row in ground_truth] or [(-1e6, -1e6, -1e6, -1e6)])
        * scale
    )
    overlap_sizes = (
        np.minimum(anchors[:, None, 2:], boxes[:, 2:])
        - np.maximum(anchors[:, None, :2], boxes[:, :2])
        + 1
    )
    intersections = overlap_sizes.clip(0).prod(axis=2)
    anchor_areas, box_areas = (
        (coords[:, 2:] - coords[:, :2] + 1).prod(axis=1) for coords in (anchors, boxes)
    )
    ious = intersections / (anchor_areas[:, None] + box_areas - intersections)
    is_inside = (
        ((anchors[:, :2] + anchors[:, 2:]) / 2).round(6) < (shape[1], shape[0])
    ).all(axis=1)
    is_positive = is_inside & (ious.max(axis=1) >= 0.5)
    is_background = is_inside & (ious.max(axis=1) <= 0.4)

    p = scores.astype(float).clip(1e-7, 1 - 1e-7)
    focal_terms = -0.75 * p**2 * np.log(1 - p)
    smooth_l1 = 0.0
    for n in np.flatnonzero(is_positive):
        best_idx = ious[n].argmax()
        if 0 <= (label := ground_truth[best_idx]["label"]) < p.shape[1]:
            focal_terms[n, label] = (
                -0.25 * (1 - p[n, label]) ** 2 * math.log(p[n, label])
            )
        targets = (
            (boxes[best_idx] - anchors[n])
            / np.tile(anchors[n, 2:] - anchors[n, :2], 2)
            / 0.2
        )
        smooth_l1 += sum(
            4.5 * e**2 if e < 1 / 9 else e - 1 / 18 for e in abs(offsets[n] - targets)
        )
    n_positive = int(is_positive.sum())
    return {
        "n_positive": n_positive,
        "n_background": int(is_background.sum()),
        "classification_loss": focal_terms[is_positive | is_background].sum()
        / max(1, n_positive),
        "regression_loss": smooth_l1 / max(1, n_positive),
    }


def compute_mean_average_precisions(
    predictions: Iterable[Mapping],
    ground_truth: Iterable[Mapping],
    image_key: Callable[[Mapping], object],
) -> dict:
    """Return unweighted and box-count-weighted mAP over the classes that have ground-truth boxes."""
    predictions = sorted(
        (row for row in predictions if row["rank"] <= 100),
        key=lambda r: (-r["score"], image_key(r), r["rank"]),
    )
    ground_truth, class_aps, counts = (
        [row for row in ground_truth if is_finite(*corners(row))],
        [],
        [],
    )
    for label in {row["label"] for row in ground_truth}:
        class_boxes, matched, precisions = (
            [row for row in ground_truth if row["label"] == label],
            set(),
            [],
        )
        for rank, row in enumerate(
            (row for row in predictions if row["label"] == label), 1
        ):
            candidates = [
                (n, gt)
                for n, gt in enumerate(class_boxes)
                if image_key(gt) == image_key(row)
            ]
            iou, best_match = max(
                (
                    (reference_iou(corners(row), corners(gt), 1), -n)
                    for n, gt in candidates
                ),
                default=(0, 0),
            )
            if iou >= 0.5 and best_match not in matched:
                matched.add(best_match)
                precisions.append(len(matched) / rank)
        class_aps.append(
            sum(max(precisions[n:]) for n in range(len(precisions))) / len(class_boxes)
        )
        counts.append(len(class_boxes))
    return {
        "mean_ap": np.mean(class_aps),
        "weighted_ap": np.average(class_aps, weights=counts),
    }
