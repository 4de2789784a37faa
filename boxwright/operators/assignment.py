"""Assign anchors to ground-truth boxes.

Comparing every anchor with every box would take about 200,000 comparisons per box. Instead, candidates are generated
only for the grid cells that can reach the IoU threshold, about a hundred per box. Background anchors are implicit and
are never generated.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from boxwright.functions.boxes import BOX, iou
from boxwright.functions.sql import double, exprs, literal, named, inclusive_range
from boxwright.operators.anchor_patches import (
    with_single_anchor_patches,
    explode_patches,
    with_patches,
)
from boxwright.operators.anchors import (
    CELL_ANCHOR,
    IS_OUTSIDE,
    OFFSETS,
    AnchorSettings,
    Geometry,
    with_templates,
)
from boxwright.operators.annotations import IS_COMPLETE, valid_boxes
from boxwright.operators.overlap import find_dense_box_groups
from boxwright.operators.resizing import SideLimits, rescale_boxes, with_input_size
from boxwright.plans.crowds import Crowds
from boxwright.plans.ordered import top_per_group
from boxwright.plans.shaping import repartition_for_compute
from boxwright.plans.workspace import materialize

POSITIVE, BACKGROUND, IGNORED = 1, 0, -1

_PAD_COLUMNS = ("pad_height", "pad_width")
_RESIZED_BOX_COLUMNS = (
    "image_id",
    "ann_id",
    "label",
    *BOX,
    "resized_height",
    "resized_width",
    *_PAD_COLUMNS,
)


@dataclass(frozen=True)
class IouThresholds:
    """An anchor is positive if IoU >= ``positive``, background if IoU <= ``background``, and ignored in between."""

    background: float = 0.4
    positive: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < self.background <= self.positive <= 1:
            raise ValueError("overlaps must satisfy 0 < background <= positive <= 1")

    @property
    def state(self) -> str:
        """SQL expression for an anchor's state, given its highest IoU in the nullable ``iou`` column."""
        return f"""CASE WHEN iou >= {double(self.positive)} THEN {POSITIVE}
                        WHEN iou > {double(self.background)} THEN {IGNORED} ELSE {BACKGROUND} END"""


def match_anchors(
    boxes: DataFrame,
    keys: Sequence[str],
    min_iou: float,
    anchors: AnchorSettings = AnchorSettings(),
    grid_size_cols: tuple[str, str] = ("resized_height", "resized_width"),
    crowds: Crowds | None = None,
    overlaps_only: bool = False,
) -> DataFrame:
    """Match each anchor to its highest-IoU box at or above ``min_iou``, breaking ties by lowest ``ann_id``.

    Args:
        boxes: Finite, resized boxes with ``ann_id``. All columns are passed through.
        keys: The columns that identify one network input.
        min_iou: The minimum IoU for a match.
        anchors: The anchor settings.
        grid_size_cols: The columns with the height and width that the anchors cover.
        crowds: The skewed groups (inputs with very many boxes), if precomputed from a cheaper table than ``boxes``.
        overlaps_only: Return only the keys, ``anchor_idx`` and max ``iou`` of the anchors centred inside the image.

    Returns:
        The boxes with ``anchor_idx``, ``iou`` and the anchor's template and grid cell.
    """

    def compute_max_iou(df: DataFrame) -> DataFrame:
        candidates = _find_overlapping_anchors(df, min_iou, anchors, grid_size_cols)
        return (
            candidates.filter(f"NOT {IS_OUTSIDE}")
            .groupBy("anchor_idx", *keys)
            .agg(*named(iou="max(iou)"))
        )

    if not overlaps_only:
        patches = _match_anchor_patches(
            boxes, keys, min_iou, min_iou, anchors, grid_size_cols, crowds
        )
        return explode_patches(patches, anchors, grid_size_cols).drop("is_marked")
    if crowds is None:
        crowds = find_dense_box_groups(boxes, keys)
    matched = compute_max_iou(repartition_for_compute(crowds.outside(boxes), *keys))
    return (
        matched.unionByName(
            compute_max_iou(repartition_for_compute(crowds.inside(boxes), "ann_id"))
        )
        if crowds
        else matched
    )


def _match_anchor_patches(
    boxes: DataFrame,
    keys: Sequence[str],
    min_iou: float,
    mark_threshold: float,
    anchors: AnchorSettings,
    grid_size_cols: tuple[str, str],
    crowds: Crowds | None,
) -> DataFrame:
    """Apply ``with_patches`` with skew handling. Boxes in skewed groups produce one row per anchor."""
    if crowds is None:
        crowds = find_dense_box_groups(boxes, keys)
    # Shuffle boxes instead of their far more numerous anchors, except for images with too many boxes for one task.
    patches = with_patches(
        crowds.outside(boxes), keys, min_iou, mark_threshold, anchors, grid_size_cols
    )
    if not crowds:
        return patches
    candidates = _find_overlapping_anchors(
        repartition_for_compute(crowds.inside(boxes), "ann_id"),
        min_iou,
        anchors,
        grid_size_cols,
    )
    best_matches = top_per_group(candidates, ["anchor_idx", *keys], ["-iou", "ann_id"])
    return patches.unionByName(
        with_single_anchor_patches(best_matches, mark_threshold, anchors).select(
            *patches.columns
        )
    )


def _find_overlapping_anchors(
    boxes: DataFrame,
    min_iou: float,
    anchors: AnchorSettings,
    grid_size_cols: tuple[str, str],
) -> DataFrame:
    """Return all box-anchor pairs with an IoU of at least ``min_iou``.

    An IoU of t requires an intersection of t / (1 + t) times the sum of the two areas. The maximum intersection width
    gives a minimum height, which bounds the grid rows. Each row's actual intersection height then bounds its columns.
    """
    anchor_area = "(template_width + 1) * (template_height + 1)"
    min_intersection = f"({double(min_iou / (1 + min_iou) * (1 - 1e-9))} * ({BOX.area(inclusive=True)} + {anchor_area}))"
    max_width = f"(least({BOX.width}, template_width) + 1)"
    max_height = f"(least({BOX.height}, template_height) + 1)"
    overlap_height = (
        f"(least(y2, {CELL_ANCHOR.y2}) - greatest(y1, {CELL_ANCHOR.y1}) + 1)"
    )

    def explode_axis(
        df: DataFrame,
        output_col: str,
        centre: str,
        length_sum: str,
        cross_overlap: str,
        n_cells: str,
    ) -> DataFrame:
        max_offset = f"(({length_sum}) / 2 + 1 - try_divide({min_intersection}, {cross_overlap}))"
        first = f"greatest(0, ceil(({centre} - {max_offset}) / stride - 0.5D))"
        last = f"least({n_cells} - 1, floor(({centre} + {max_offset}) / stride - 0.5D))"
        bounded = df.withColumns(exprs(_first=first, _last=last))
        return bounded.withColumn(
            output_col, expr(f"explode({inclusive_range('_first', '_last')})")
        ).drop("_first", "_last")

    candidates = with_templates(boxes, *grid_size_cols, anchors).filter(
        f"{max_width} > 0 AND {max_height} > 0"
    )
    candidates = candidates.filter(f"{max_width} * {max_height} >= {min_intersection}")
    grid_rows = explode_axis(
        candidates,
        "grid_row",
        BOX.centre_y,
        f"{BOX.height} + template_height",
        max_width,
        "grid_rows",
    )
    grid_cells = explode_axis(
        grid_rows,
        "grid_col",
        BOX.centre_x,
        f"{BOX.width} + template_width",
        overlap_height,
        "grid_cols",
    )
    scored_pairs = grid_cells.withColumns(
        exprs(anchor_idx=anchors.index, iou=iou(CELL_ANCHOR, BOX, inclusive=True))
    )
    return scored_pairs.filter(f"iou >= {double(min_iou)}")


def training_boxes(
    annotations: DataFrame, images: DataFrame, sides: SideLimits = SideLimits()
) -> DataFrame:
    """Return the valid boxes, rescaled to their image's network input size."""
    valid = valid_boxes(annotations.select("image_id", "ann_id", "label", *BOX), images)
    return (
        with_input_size(valid, sides)
        .withColumns(BOX.times("scale").columns())
        .drop("width", "height", "scale")
    )


def assign_anchors(
    annotations: DataFrame,
    images: DataFrame,
    geometry: Geometry = Geometry(),
    overlaps: IouThresholds = IouThresholds(),
) -> DataFrame:
    """Return the positive and ignored anchors centred inside each image, with ``state``, ``iou`` and matched box."""
    assignments = _compute_assignments(annotations, images, geometry, overlaps)
    return assignments.select(
        "image_id", "anchor_idx", "state", "ann_id", "label", "iou", *BOX
    )


def anchor_targets(
    annotations: DataFrame,
    images: DataFrame,
    geometry: Geometry = Geometry(),
    overlaps: IouThresholds = IouThresholds(),
) -> DataFrame:
    """Return the anchors from ``assign_anchors`` with their ``state``, target ``label`` and box regression offsets."""
    offsets = named(**dict(zip(OFFSETS, geometry.anchors.encode(CELL_ANCHOR, BOX))))
    assignments = _compute_assignments(annotations, images, geometry, overlaps)
    return assignments.select("image_id", "anchor_idx", "state", "label", *offsets)


def _compute_assignments(
    annotations: DataFrame,
    images: DataFrame,
    geometry: Geometry,
    overlaps: IouThresholds,
) -> DataFrame:
    boxes = training_boxes(annotations, images, geometry.sides)
    skewed_groups = find_dense_box_groups(annotations)
    matched = match_anchors(
        boxes, ["image_id"], overlaps.background, geometry.anchors, crowds=skewed_groups
    )
    return _with_state(matched, overlaps)


def anchor_states(
    annotations: DataFrame,
    images: DataFrame,
    geometry: Geometry = Geometry(),
    overlaps: IouThresholds = IouThresholds(),
) -> DataFrame:
    """Return only ``image_id``, ``anchor_idx`` and ``state``, as a cheaper alternative to ``assign_anchors``."""
    boxes = training_boxes(annotations, images, geometry.sides)
    skewed_groups = find_dense_box_groups(annotations)
    max_ious = match_anchors(
        boxes,
        ["image_id"],
        overlaps.background,
        geometry.anchors,
        crowds=skewed_groups,
        overlaps_only=True,
    )
    return max_ious.select(
        "image_id", "anchor_idx", *named(state=overlaps.state)
    ).filter(f"state != {BACKGROUND}")


def _with_state(matched: DataFrame, overlaps: IouThresholds) -> DataFrame:
    return matched.withColumns(exprs(state=overlaps.state)).filter(
        f"state != {BACKGROUND} AND NOT {IS_OUTSIDE}"
    )


def anchor_balance(
    assignments: DataFrame, images: DataFrame, geometry: Geometry = Geometry()
) -> DataFrame:
    """Count each image's anchors by state, given the result of ``assign_anchors`` or ``anchor_states``."""
    anchors = geometry.anchors

    def count_centres_inside(side: str, level: int, stride: int) -> str:
        return f"least({anchors.cells(side, double(0.5**level))}, ceil({side} / {stride} - 0.5D))"

    n_cells_inside = " + ".join(
        f"{count_centres_inside('resized_height', *level)} * {count_centres_inside('resized_width', *level)}"
        for level in zip(anchors.levels, anchors.strides)
    )
    totals = named(
        n_anchors=anchors.count,
        n_outside=f"{anchors.count} - {anchors.per_cell} * ({n_cells_inside})",
    )
    state_counts = named(
        n_positive=f"count_if(state = {POSITIVE})",
        n_ignored=f"count_if(state = {IGNORED})",
    )
    return (
        geometry.of_images(images)
        .select("image_id", *totals)
        .join(assignments.groupBy("image_id").agg(*state_counts), "image_id", "left")
        .fillna(0, ["n_positive", "n_ignored"])
        .withColumns(
            exprs(n_background="n_anchors - n_outside - n_positive - n_ignored")
        )
    )


def anchor_coverage(
    annotations: DataFrame,
    images: DataFrame,
    geometry: Geometry = Geometry(),
    overlaps: IouThresholds = IouThresholds(),
) -> DataFrame:
    """Count the positive anchors assigned to each complete box. Boxes with none do not contribute to training."""
    boxes = rescale_boxes(annotations.filter(IS_COMPLETE), images, geometry.sides)
    positive_counts = _count_positives_per_box(
        boxes, geometry.anchors, overlaps, find_dense_box_groups(annotations)
    )
    coverage = boxes.join(
        positive_counts, ["image_id", "ann_id", "label"], "left"
    ).fillna(0, ["n_positive"])
    return coverage.selectExpr(
        "ann_id", "image_id", "label", "n_positive", "n_positive > 0 AS trains"
    )


def compare_anchor_settings(
    annotations: DataFrame,
    images: DataFrame,
    settings: Mapping[str, AnchorSettings],
    sides: SideLimits = SideLimits(),
    overlaps: IouThresholds = IouThresholds(),
) -> DataFrame:
    """Count the boxes, boxes with a positive anchor, and positive anchors per named setting and label."""
    complete = annotations.filter(IS_COMPLETE).select(
        "image_id", "ann_id", "label", *BOX
    )
    boxes = materialize(rescale_boxes(complete, images, sides))
    skewed_groups = find_dense_box_groups(boxes)
    agg_exprs = named(n_training="count(*)", n_positive="sum(n_positive)")
    per_setting = [
        _count_positives_per_box(boxes, anchors, overlaps, skewed_groups)
        .groupBy(*named(setting=literal(name)), "label")
        .agg(*agg_exprs)
        for name, anchors in settings.items()
    ]
    totals = boxes.groupBy("label").count()
    report_rows = totals.selectExpr(
        f"explode({literal(settings.keys())}) AS setting", "label", "count AS n_boxes"
    )
    return report_rows.join(
        reduce(DataFrame.unionByName, per_setting), ["setting", "label"], "left"
    ).fillna(0)


def _count_positives_per_box(
    boxes: DataFrame, anchors: AnchorSettings, overlaps: IouThresholds, crowds: Crowds
) -> DataFrame:
    positives = match_anchors(
        boxes, ["image_id"], overlaps.positive, anchors, crowds=crowds
    )
    return positives.groupBy("image_id", "ann_id", "label").agg(
        *named(n_positive="count(*)")
    )


def batch_targets(
    boxes: DataFrame,
    plan: DataFrame,
    anchors: AnchorSettings = AnchorSettings(),
    overlaps: IouThresholds = IouThresholds(),
    crowds: Crowds | None = None,
    runs: Sequence[str] = (),
    packed: bool = False,
) -> DataFrame:
    """Return the positive and ignored anchors for each slot in a batch plan, with targets for the positives.

    ``boxes`` are in original image coordinates. The anchors cover the batch's padded size; background anchors and those
    centred outside the slot's image are excluded. ``runs`` lists extra key columns that distinguish splits in the plan
    or epochs in the boxes. ``packed`` keeps each box's anchors in one row, to be exploded by ``unpack_targets``.
    """
    slots = plan.withColumnsRenamed(
        {"height": "resized_height", "width": "resized_width"}
    )
    box_run_cols = (name for name in runs if name not in plan.columns)
    slot_boxes = boxes.select("image_id", "ann_id", "label", *BOX, *box_run_cols).join(
        slots, "image_id"
    )
    resized = slot_boxes.withColumns(BOX.times("scale").columns())
    keys = [*runs, "batch_id", "slot"]
    min_iou = min(math.nextafter(overlaps.background, math.inf), overlaps.positive)
    projected = resized.select(*keys, *_RESIZED_BOX_COLUMNS)
    patches = _match_anchor_patches(
        projected, keys, min_iou, overlaps.positive, anchors, _PAD_COLUMNS, crowds
    )
    return patches if packed else unpack_targets(patches, anchors)


def unpack_targets(
    packed: DataFrame, anchors: AnchorSettings = AnchorSettings()
) -> DataFrame:
    """Explode packed ``batch_targets`` to one row per anchor. ``anchors`` must match the settings used to pack them."""
    keys = [
        name
        for name in packed.columns
        if name not in (*_RESIZED_BOX_COLUMNS, "patches")
    ]
    targets = {"label": "label", **dict(zip(OFFSETS, anchors.encode(CELL_ANCHOR, BOX)))}
    positive_targets = named(
        **{
            name: f"IF(state = {POSITIVE}, {target}, NULL)"
            for name, target in targets.items()
        }
    )
    in_bounds = explode_patches(packed, anchors, _PAD_COLUMNS).filter(
        f"NOT {IS_OUTSIDE}"
    )
    assignments = in_bounds.withColumns(
        exprs(state=f"IF(is_marked, {POSITIVE}, {IGNORED})")
    )
    image_cols = ["image_id"] if "image_id" in packed.columns else []
    return assignments.select(
        *keys, "anchor_idx", *image_cols, "state", "ann_id", "iou", *positive_targets
    )
