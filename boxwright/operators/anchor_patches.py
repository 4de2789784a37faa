"""Anchor-to-box assignments, encoded as bitmask patches of grid cells.

A box is assigned about a hundred anchors, which are adjacent on the grids of a few templates. A patch stores a template
index, the top-left cell of an 8x8 block, and one bit per cell in row-major order. Each box therefore remains a single
compact row until its anchors are needed, and individual anchors are never sorted or shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from boxwright.functions.boxes import BOX, iou
from boxwright.functions.sql import double, exprs
from boxwright.operators.anchors import CELL_ANCHOR, AnchorSettings, with_template
from boxwright.plans.ordered import over
from boxwright.plans.shaping import with_columns_once, repartition_for_compute

_PATCH_SIDE = 8
_PATCH_SCHEMA = "template_no int, top_row int, left_col int, won bigint, marked bigint"
# Small enough that the anchors for a batch of boxes fit in the CPU cache.
_BOX_BATCH_SIZE = 128


def with_patches(
    boxes: DataFrame,
    keys: Sequence[str],
    min_iou: float,
    mark_threshold: float,
    settings: AnchorSettings,
    grid: tuple[str, str],
) -> DataFrame:
    """Add ``patches``, assigning each anchor to the best-matching box in its input if the IoU is at least ``min_iou``.

    Ties go to the lowest ``ann_id``. Anchors with an IoU of at least ``mark_threshold`` are marked. All boxes of an
    input are processed in a single task, so exclude inputs with very many boxes.
    """
    cell_counts = (
        settings.cells(side, double(0.5**level))
        for side in grid
        for level in settings.levels
    )
    helper_cols = exprs(
        _opens=f"row_number() {over(keys, ['ann_id'])} = 1",
        _grids=f"array({', '.join(cell_counts)})",
    )
    input_cols = boxes.columns
    schema = StructType(
        [*boxes.schema, *StructType.fromDDL(f"patches array<struct<{_PATCH_SCHEMA}>>")]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_input(batches):
            yield batch.select(input_cols).append_column(
                "patches", _compute_patches(batch, min_iou, mark_threshold, settings)
            )

    return (
        repartition_for_compute(boxes, *keys)
        .withColumns(helper_cols)
        .sortWithinPartitions(*keys, "ann_id")
        .mapInArrow(process_partition, schema)
    )


def with_single_anchor_patches(
    matches: DataFrame, mark_threshold: float, settings: AnchorSettings
) -> DataFrame:
    """Add ``patches`` to rows that each hold a single anchor, with its template, grid cell and ``iou``."""
    fields = f"level_no * {settings.per_cell} + template, grid_row, grid_col, 1, iou >= {double(mark_threshold)}"
    return matches.withColumns(
        exprs(patches=f"array(cast(struct({fields}) AS struct<{_PATCH_SCHEMA}>))")
    )


def explode_patches(
    boxes: DataFrame, settings: AnchorSettings, grid: tuple[str, str]
) -> DataFrame:
    """Explode ``patches`` to one row per anchor, with ``anchor_idx``, ``iou``, ``is_marked``, template and grid cell."""
    patches = with_columns_once(
        boxes, level_starts=settings.level_starts(*grid)
    ).selectExpr("*", "inline(patches)")
    cells = with_template(patches, "template_no", *grid, settings)
    cells = cells.withColumns(
        exprs(_bit=f"explode(sequence(0, {_PATCH_SIDE**2 - 1}))")
    ).filter("getbit(won, _bit) = 1")
    return (
        cells.withColumns(
            exprs(
                grid_row=f"top_row + _bit DIV {_PATCH_SIDE}",
                grid_col=f"bigint(left_col + _bit % {_PATCH_SIDE})",
            )
        )
        .withColumns(
            exprs(anchor_idx=settings.index, iou=iou(CELL_ANCHOR, BOX, inclusive=True))
        )
        .withColumns(exprs(is_marked="getbit(marked, _bit) = 1"))
        .drop("patches", "_bit", *StructType.fromDDL(_PATCH_SCHEMA).names)
    )


def _rebatch_by_input(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into small batches, keeping all boxes of an input in the same batch."""
    remainder = None
    for batch in batches:
        buffer = (
            batch
            if remainder is None
            else pa.Table.from_batches([remainder, batch])
            .combine_chunks()
            .to_batches()[0]
        )
        starts = np.flatnonzero(buffer["_opens"].to_numpy(zero_copy_only=False))
        boundaries = starts[np.diff(starts // _BOX_BATCH_SIZE, prepend=-1) > 0]
        yield from (buffer[start:stop] for start, stop in pairwise(boundaries))
        remainder = buffer[boundaries[-1] :] if len(boundaries) else None
    if remainder is not None:
        yield remainder


def _compute_patches(
    boxes: pa.RecordBatch,
    min_iou: float,
    mark_threshold: float,
    settings: AnchorSettings,
) -> pa.ListArray:
    """Find candidate anchors for each feasible (box, template) pair, assign each to its best box, and encode as patches."""
    corners = np.array(
        [boxes[name].to_numpy(zero_copy_only=False) for name in BOX], float
    )
    fields = ("level_no", "stride", "template_width", "template_height")
    templates = np.array(
        [[entry[name] for name in fields] for entry in settings.templates()]
    ).T
    box_idx, template_no, min_intersection = _find_feasible_templates(
        corners, templates[2:], min_iou
    )
    (x1, y1, x2, y2), (level, stride, width, height) = (
        corners[:, box_idx],
        templates[:, template_no],
    )
    grids = boxes["_grids"].flatten().to_numpy().reshape(len(boxes), 2, -1)
    n_rows, n_cols = grids[box_idx, :, level.astype(int)].T

    top, row_counts = _candidate_cell_range(
        y1,
        y2,
        height,
        min_intersection / (np.minimum(x2 - x1, width) + 1),
        stride,
        n_rows,
    )
    left, col_counts = _candidate_cell_range(
        x1,
        x2,
        width,
        min_intersection / (np.minimum(y2 - y1, height) + 1),
        stride,
        n_cols,
    )
    row_pair, row = _expand_ranges(row_counts)
    col_pair, col = _expand_ranges(col_counts)
    overlap_height, anchor_height = _overlap_and_anchor_lengths(
        top[row_pair] + row, *(values[row_pair] for values in (stride, height, y1, y2))
    )
    overlap_width, anchor_width = _overlap_and_anchor_lengths(
        left[col_pair] + col, *(values[col_pair] for values in (stride, width, x1, x2))
    )

    row_idx, col_idx = _expand_ranges(
        col_counts[row_pair], _start_offsets(col_counts)[row_pair]
    )
    intersection = overlap_width[col_idx] * overlap_height[row_idx]
    box_area = ((x2 - x1 + 1) * (y2 - y1 + 1))[row_pair]
    ious = intersection / (
        anchor_width[col_idx] * anchor_height[row_idx]
        + box_area[row_idx]
        - intersection
    )
    match_idx = np.flatnonzero(ious >= min_iou)
    row_idx = row_idx[match_idx]
    col_idx = col_idx[match_idx]
    ious = ious[match_idx]

    grid_no = (
        np.cumsum(boxes["_opens"].to_numpy(zero_copy_only=False))[box_idx]
        * templates.shape[1]
        + template_no
    )
    row_no = (grid_no * n_rows.max(initial=0) + top)[row_pair] + row
    is_best = _is_best_match(
        (row_no * n_cols.max(initial=0) + left[row_pair])[row_idx] + col[col_idx], ious
    )

    patches_per_row = -(-col_counts // _PATCH_SIDE)
    patch_counts = patches_per_row * -(-row_counts // _PATCH_SIDE)
    patch_pair, patch_offset = _expand_ranges(patch_counts)
    patch_idx = (
        _start_offsets(patch_counts)[row_pair]
        + row // _PATCH_SIDE * patches_per_row[row_pair]
    )[row_idx] + (col // _PATCH_SIDE)[col_idx]
    bits = (
        is_best.astype(np.int64)
        << (row % _PATCH_SIDE * _PATCH_SIDE)[row_idx] + (col % _PATCH_SIDE)[col_idx]
    )
    assigned_bits, marked_bits = np.zeros((2, len(patch_pair)), np.int64)
    np.add.at(assigned_bits, patch_idx, bits)
    np.add.at(marked_bits, patch_idx, bits * (ious >= mark_threshold))

    patch_row, patch_col = np.divmod(patch_offset, patches_per_row[patch_pair])
    origins = np.int32(
        [
            template_no[patch_pair],
            top[patch_pair] + _PATCH_SIDE * patch_row,
            left[patch_pair] + _PATCH_SIDE * patch_col,
        ]
    )
    columns = [
        values[assigned_bits != 0] for values in (*origins, assigned_bits, marked_bits)
    ]
    patches = pa.StructArray.from_arrays(
        columns, [field.split()[0] for field in _PATCH_SCHEMA.split(",")]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(
            box_idx[patch_pair[assigned_bits != 0]], np.arange(len(boxes) + 1)
        ),
        patches,
    )


def _find_feasible_templates(
    corners: np.ndarray, template_sizes: np.ndarray, min_iou: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the box and template indices that can reach ``min_iou``, with the intersection area each pair requires.

    For an IoU threshold t, the intersection must be at least t / (1 + t) times the sum of the two areas.
    """
    with np.errstate(over="ignore", invalid="ignore"):
        width, height = (corners[2:] - corners[:2])[:, :, None]
        min_intersection = (
            min_iou
            / (1 + min_iou)
            * (1 - 1e-9)
            * ((width + 1) * (height + 1) + (template_sizes + 1).prod(axis=0))
        )
        max_overlap_x = np.minimum(width, template_sizes[0]) + 1
        max_overlap_y = np.minimum(height, template_sizes[1]) + 1
        is_feasible = (
            (max_overlap_x > 0)
            & (max_overlap_y > 0)
            & (max_overlap_x * max_overlap_y >= min_intersection)
        )
    return *np.nonzero(is_feasible), min_intersection[is_feasible]


def _candidate_cell_range(
    box_min: np.ndarray,
    box_max: np.ndarray,
    anchor_size: np.ndarray,
    min_overlap: np.ndarray,
    stride: np.ndarray,
    n_cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and count of cells on one axis whose anchor overlaps the box by at least ``min_overlap``."""
    centre = box_min / 2 + box_max / 2
    radius = (box_max - box_min + anchor_size) / 2 + 1 - min_overlap
    first = np.ceil((centre - radius) / stride - 0.5).clip(0, n_cells)
    last = np.floor((centre + radius) / stride - 0.5).clip(-1, n_cells - 1)
    return first.astype(int), np.maximum(last - first + 1, 0).astype(int)


def _overlap_and_anchor_lengths(
    cell: np.ndarray,
    stride: np.ndarray,
    anchor_size: np.ndarray,
    box_min: np.ndarray,
    box_max: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor-box overlap and the anchor length on one axis, with the same rounding as ``iou``."""
    centre = (cell + 0.5) * stride
    start = centre - anchor_size / 2
    end = centre + anchor_size / 2
    return (
        np.maximum(np.minimum(end, box_max) - np.maximum(start, box_min) + 1, 0),
        end - start + 1,
    )


def _start_offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _expand_ranges(
    counts: np.ndarray, starts: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges given by ``starts`` and ``counts``, returning each element's range index and value."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - _start_offsets(counts))[range_idx],
    )


def _is_best_match(anchor_ids: np.ndarray, ious: np.ndarray) -> np.ndarray:
    """Return a mask selecting the entry with the highest IoU for each anchor. Ties go to the first entry."""
    order = np.argsort(anchor_ids)
    is_best = np.ones(len(anchor_ids), bool)
    duplicates = np.flatnonzero(np.diff(anchor_ids[order]) == 0)
    is_best[order[duplicates]] = is_best[order[duplicates + 1]] = False
    conflicts = np.flatnonzero(~is_best)
    conflicts = conflicts[np.lexsort((-ious[conflicts], anchor_ids[conflicts]))]
    is_best[conflicts[np.diff(anchor_ids[conflicts], prepend=-1) != 0]] = True
    return is_best
