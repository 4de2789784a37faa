"""Post-processing of raw network output into final detections, and equivalent filters for stored detections."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import all_finite, double, exprs, finite, literal, named
from boxwright.operators.anchors import (
    ANCHOR,
    OFFSETS,
    AnchorSettings,
    Geometry,
    with_anchor_boxes,
    is_valid_anchor_index,
)
from boxwright.operators.suppression import find_oversized_groups, suppress
from boxwright.plans.crowds import Crowds
from boxwright.plans.ordered import over, top_per_group
from boxwright.plans.shaping import repartition_for_sort
from boxwright.plans.workspace import materialize

DETECTION_COLUMNS = ("det_id", "epoch", "image_id", "label", "score", *BOX)
IMAGE_EPOCH_KEYS = ("image_id", "epoch")
IS_FINITE_DETECTION = finite("score", *BOX)
IS_FINITE_PREDICTION = f"({finite(*OFFSETS)} AND {all_finite('scores')})"


@dataclass(frozen=True)
class FilterSettings:
    """Settings for score filtering and non-maximum suppression (NMS).

    Attributes:
        score_threshold: Exclusive lower bound on a candidate's score.
        iou_threshold: A candidate is suppressed if its IoU with a kept box exceeds this; ``None`` disables NMS.
        max_detections: Maximum number of detections per image.
        per_class: Whether each class of an anchor is a separate candidate. Otherwise each anchor takes its
            highest-scoring class and NMS is class-agnostic.
    """

    score_threshold: float = 0.05
    iou_threshold: float | None = 0.5
    max_detections: int = 300
    per_class: bool = True

    def __post_init__(self) -> None:
        if self.max_detections < 1:
            raise ValueError("max_detections must be at least 1")


def attach_anchors(
    predictions: DataFrame,
    images: DataFrame,
    geometry: Geometry = Geometry(),
    skewed_groups: Crowds | None = None,
) -> DataFrame:
    """Add the image's input size and the anchor box to each valid prediction. Does not deduplicate."""
    skewed_groups = (
        find_oversized_groups(predictions) if skewed_groups is None else skewed_groups
    )
    with_sizes = skewed_groups.join(
        predictions.filter(IS_FINITE_PREDICTION), geometry.of_images(images)
    )
    return with_anchor_boxes(with_sizes, geometry.anchors)


def skipped_predictions(
    predictions: DataFrame, images: DataFrame, geometry: Geometry = Geometry()
) -> DataFrame:
    """Return the predictions that cannot be decoded, each with a ``reason``."""
    flagged = predictions.select(
        "image_id", "anchor_idx", *named(_is_finite=IS_FINITE_PREDICTION)
    )
    with_sizes = find_oversized_groups(predictions).join(
        flagged, geometry.of_images(images), "left"
    )
    return _select_skipped(with_sizes, geometry.anchors)


def _skip_reason_expr(anchors: AnchorSettings) -> str:
    return f"""CASE WHEN scale IS NULL THEN 'no_image_size'
                    WHEN NOT {is_valid_anchor_index(anchors)} THEN 'no_such_anchor'
                    WHEN NOT _is_finite THEN 'not_finite' END"""


def _select_skipped(predictions: DataFrame, anchors: AnchorSettings) -> DataFrame:
    with_reason = predictions.select(
        "image_id", "anchor_idx", *named(reason=_skip_reason_expr(anchors))
    )
    return with_reason.filter("reason IS NOT NULL").distinct()


def decode_boxes(
    predictions: DataFrame, images: DataFrame, geometry: Geometry = Geometry()
) -> DataFrame:
    """Apply the predicted offsets to their anchors and clip the boxes to the resized image."""
    decoded = _apply_offsets(
        attach_anchors(predictions, images, geometry), geometry.anchors
    )
    return decoded.select("image_id", "anchor_idx", *BOX).distinct()


def _apply_offsets(predictions: DataFrame, anchors: AnchorSettings) -> DataFrame:
    box = anchors.decode(ANCHOR, OFFSETS).clipped("resized_width", "resized_height")
    return predictions.withColumns(box.columns()).drop(
        *OFFSETS, *ANCHOR, "is_outside", "resized_height", "resized_width"
    )


def select_best_class(predictions: DataFrame) -> DataFrame:
    """Return each anchor's highest ``score`` and its ``label``, breaking ties by lowest label."""
    scored = _with_best_class(predictions.filter(all_finite("scores")))
    return scored.select("image_id", "anchor_idx", "label", "score").distinct()


def _with_best_class(predictions: DataFrame) -> DataFrame:
    best_class_cols = exprs(
        label="array_position(scores, array_max(scores)) - 1",
        score="double(array_max(scores))",
    )
    return (
        predictions.filter("size(scores) > 0")
        .withColumns(best_class_cols)
        .drop("scores")
    )


def _explode_class_scores(predictions: DataFrame) -> DataFrame:
    scored = predictions.selectExpr("*", "posexplode(scores) AS (label, score)").drop(
        "scores"
    )
    return scored.withColumns(exprs(label="bigint(label)", score="double(score)"))


def _with_classes(predictions: DataFrame, settings: FilterSettings) -> DataFrame:
    return (
        _explode_class_scores(predictions)
        if settings.per_class
        else _with_best_class(predictions)
    )


def _candidates(
    predictions: DataFrame,
    images: DataFrame,
    skewed_groups: Crowds,
    settings: FilterSettings,
    geometry: Geometry,
) -> DataFrame:
    """Return decoded boxes above the score threshold. The score arrays are dropped before any shuffle."""
    scored = _with_classes(predictions.filter(IS_FINITE_PREDICTION), settings)
    above_threshold = scored.filter(f"score > {double(settings.score_threshold)}")
    with_sizes = skewed_groups.join(
        above_threshold, geometry.of_images(images), by="anchor_idx"
    )
    return _apply_offsets(
        with_anchor_boxes(with_sizes, geometry.anchors), geometry.anchors
    )


def filter_detections(
    predictions: DataFrame,
    images: DataFrame,
    settings: FilterSettings = FilterSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Decode, threshold, suppress and rank raw predictions.

    Returns ``image_id``, ``rank``, ``anchor_idx``, ``label``, ``score``, the box in resized-image coordinates, the
    image's ``scale``, and any additional columns of ``predictions``.
    """
    skewed_groups = find_oversized_groups(predictions)
    candidates = _candidates(predictions, images, skewed_groups, settings, geometry)
    return _suppress_and_rank(
        candidates, skewed_groups, ["image_id"], settings, settings.iou_threshold
    )


def filter_detections_with_skipped(
    predictions: DataFrame,
    images: DataFrame,
    settings: FilterSettings = FilterSettings(),
    geometry: Geometry = Geometry(),
) -> tuple[DataFrame, DataFrame]:
    """Compute ``filter_detections`` and ``skipped_predictions`` in a single pass over the score arrays."""
    skewed_groups = find_oversized_groups(predictions)
    anchors = geometry.anchors
    threshold = double(settings.score_threshold)
    # A prediction with no candidates may still need to be reported as skipped, so keep one row with a null score.
    pruned_scores = exprs(
        scores=f"IF(_is_finite AND array_max(scores) > {threshold}, scores, array(float(NULL)))"
    )
    flagged = predictions.withColumns(
        exprs(_is_finite=IS_FINITE_PREDICTION)
    ).withColumns(pruned_scores)
    scored = _with_classes(flagged, settings).filter(
        f"score IS NULL OR score > {threshold}"
    )
    with_sizes = skewed_groups.join(
        scored, geometry.of_images(images), "left", by="anchor_idx"
    )
    scored_or_skipped = materialize(
        with_sizes.filter(
            f"score IS NOT NULL OR {_skip_reason_expr(anchors)} IS NOT NULL"
        )
    )

    valid = scored_or_skipped.filter(f"{_skip_reason_expr(anchors)} IS NULL").drop(
        "_is_finite"
    )
    candidates = _apply_offsets(with_anchor_boxes(valid, anchors), anchors)
    return _suppress_and_rank(
        candidates, skewed_groups, ["image_id"], settings, settings.iou_threshold
    ), _select_skipped(scored_or_skipped, anchors)


def filter_at_thresholds(
    predictions: DataFrame,
    images: DataFrame,
    nms_percents: Sequence[int],
    settings: FilterSettings = FilterSettings(),
    geometry: Geometry = Geometry(),
) -> DataFrame:
    """Compute ``filter_detections`` for each NMS threshold ``nms_pct`` in a single pass over the predictions."""
    skewed_groups = find_oversized_groups(predictions)
    candidates = _candidates(predictions, images, skewed_groups, settings, geometry)
    per_threshold = candidates.withColumn(
        "nms_pct", expr(f"explode({literal(nms_percents)})")
    )
    return _suppress_and_rank(
        per_threshold, skewed_groups, ["image_id", "nms_pct"], settings, "nms_pct / 100"
    )


def _suppress_and_rank(
    candidates: DataFrame,
    skewed_groups: Crowds,
    image_keys: list[str],
    settings: FilterSettings,
    iou_threshold: float | str | None,
) -> DataFrame:
    class_keys = ["label"] if settings.per_class else []
    nms_keys = [*image_keys, *class_keys]
    if iou_threshold is None:
        detections = candidates.dropDuplicates([*nms_keys, "anchor_idx"])
    else:
        # An image's prediction count is an upper bound on each group's candidate count and is far cheaper to compute.
        detections = suppress(
            candidates,
            nms_keys,
            "anchor_idx",
            iou_threshold,
            settings.max_detections,
            skewed_groups,
        )
    return top_per_group(
        detections,
        image_keys,
        ["-score", *class_keys, "anchor_idx"],
        settings.max_detections,
        "rank",
    )


def filter_score_above(detections: DataFrame, threshold: float) -> DataFrame:
    """Keep stored detections with a finite box and a finite score above the threshold. Supports streaming."""
    return detections.filter(f"score > {double(threshold)} AND {IS_FINITE_DETECTION}")


def filter_score_at_least(detections: DataFrame, threshold: float) -> DataFrame:
    """Like ``filter_score_above``, but with an inclusive threshold to match the COCO tools."""
    return detections.filter(f"score >= {double(threshold)} AND {IS_FINITE_DETECTION}")


def non_max_suppression(
    detections: DataFrame,
    score_threshold: float = 0.05,
    iou_threshold: float = 0.5,
    limit: int = 300,
) -> DataFrame:
    """Remove overlapping duplicates from stored detections, per epoch, image and label."""
    candidates = filter_score_above(detections, score_threshold)
    skewed_groups = find_oversized_groups(detections, IMAGE_EPOCH_KEYS)
    return suppress(
        candidates,
        [*IMAGE_EPOCH_KEYS, "label"],
        "det_id",
        iou_threshold,
        limit,
        skewed_groups,
    )


def top_k_detections(
    detections: DataFrame, score_threshold: float = 0.05, k: int = 100
) -> DataFrame:
    """Return the top ``k`` distinct detections per epoch and image, across labels, with their ``rank``."""
    candidates = filter_score_above(detections, score_threshold)
    skewed_groups = find_oversized_groups(detections, IMAGE_EPOCH_KEYS)
    return top_k_distinct(
        candidates, IMAGE_EPOCH_KEYS, k, skewed_groups, detections.count()
    )


def top_k_distinct(
    detections: DataFrame,
    keys: Sequence[str],
    k: int,
    skewed_groups: Crowds,
    n_rows: int | None = None,
) -> DataFrame:
    """Return the top ``k`` distinct detections of each group within an image, with their ``rank``.

    A single shuffle by image covers deduplication, ranking and any downstream per-image step. Only ``skewed_groups``
    are first reduced to their top rows, using extra shuffles that distribute them across tasks. The partition count
    scales with the number of detections; pass ``n_rows`` if a cheaper table provides an upper bound on that number.
    """
    df = detections.select(*DETECTION_COLUMNS)
    order = ["-score", "det_id"]
    if skewed_groups:
        df = skewed_groups.outside(df).unionByName(
            top_per_group(skewed_groups.inside(df).distinct(), keys, order, k)
        )
    window_cols = exprs(
        rank=f"dense_rank() {over(keys, order)}",
        is_repeat=f"det_id <=> lag(det_id) {over(keys, order)}",
    )
    by_image = repartition_for_sort(
        df, detections.count() if n_rows is None else n_rows, "image_id"
    )
    return (
        by_image.withColumns(window_cols)
        .filter(f"rank <= {k} AND NOT is_repeat")
        .drop("is_repeat")
    )
