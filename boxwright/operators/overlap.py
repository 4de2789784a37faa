"""Spatial joins between two sets of boxes.

A typical image has few boxes, so the join is an equi-join on the image with the overlap as a residual condition.
A dense image, with more than ``Limits.join_partners`` boxes on the right, is partitioned into tiles, and tiles that
still exceed the limit are salted (``_lane``). Both tile and salt become part of the join key, which bounds the rows
per key. A skewed image, with very many rows on the left, is salted and its right side replicated. No pairs are lost.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from boxwright.functions.boxes import BOX, Box, iou
from boxwright.functions.sql import ceil_div, clamp, double, exprs, named
from boxwright.plans.crowds import Crowds
from boxwright.plans.limits import Limits
from boxwright.plans.lookups import materialize_lookup
from boxwright.plans.ordered import top_per_group

OTHER_BOX = Box.named("other_")
PAIR_IOU = iou(BOX, OTHER_BOX, inclusive=True)

DataFrameTransform = Callable[[DataFrame], DataFrame]

_BOXES_PER_TILE = 4
_MAX_TILES_PER_SIDE = 256
# Two boxes may share several tiles; emit the pair only from the first to avoid duplicates.
_IN_FIRST_SHARED_TILE = (
    "_tile_x = greatest(_left_x, _right_x) AND _tile_y = greatest(_left_y, _right_y)"
)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def find_dense_box_groups(
    boxes: DataFrame, keys: Sequence[str] = ("image_id",)
) -> Crowds:
    """Find the groups whose box count exceeds the join fan-out limit."""
    return Crowds.find(boxes, keys, Limits.of(boxes).join_partners)


def find_skewed_images(rows: DataFrame, keys: Sequence[str] = ("image_id",)) -> Crowds:
    """Find the groups large enough that a join should distribute them across several tasks."""
    return Crowds.find(rows, keys, Limits.of(rows).fold_rows)


def overlap_join(left: DataFrame, right: DataFrame, min_iou: float = 0.0) -> DataFrame:
    """Join boxes in the same image whose inclusive ``iou`` is positive and at least ``min_iou``.

    Both sides need ``image_id`` and finite coordinates. The right box is returned as ``other_x1`` to ``other_y2``.
    """
    return spatial_join(
        left, right, _meets_min_iou(min_iou), min_iou=min_iou
    ).withColumn("iou", expr(PAIR_IOU))


def match_best_overlap(
    left: DataFrame,
    ground_truth: DataFrame,
    row_key: Sequence[str],
    min_iou: float = 0.0,
    *,
    same_label: bool = False,
    crowds: Crowds | None = None,
    busy: Crowds | None = None,
    then: DataFrameTransform = _identity,
) -> DataFrame:
    """Match each left row to the ground-truth box with the highest IoU, breaking ties by lowest ``ann_id``.

    ``row_key`` identifies a left row within its image; duplicates collapse into one row. ``iou`` and the ground-truth
    columns are null if no overlapping box reaches ``min_iou``. See ``spatial_join`` for the other arguments.
    """

    def select_best_match(pairs: DataFrame) -> DataFrame:
        with_iou = pairs.withColumn(
            "iou", expr(f"IF(ann_id IS NULL, NULL, {PAIR_IOU})")
        )
        return then(
            top_per_group(
                with_iou, [*row_key, "image_id"], ["-coalesce(iou, 0D)", "ann_id"]
            )
        )

    def deduplicate_inputs(
        rows: DataFrame, boxes: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        # Among identical ground-truth boxes only the lowest ann_id can match, and duplicate rows get the same match.
        unique_boxes = top_per_group(
            boxes, [*OTHER_BOX, *_join_keys(same_label)], ["ann_id"]
        )
        return rows.dropDuplicates([*row_key, "image_id"]), unique_boxes

    options = {
        "min_iou": min_iou,
        "same_label": same_label,
        "crowds": crowds,
        "busy": busy,
    }
    return spatial_join(
        left,
        ground_truth,
        _meets_min_iou(min_iou),
        keep_unpaired=True,
        thin=deduplicate_inputs,
        then=select_best_match,
        **options,
    )


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    condition: str,
    *,
    min_iou: float = 0.0,
    same_label: bool = False,
    keep_unpaired: bool = False,
    crowds: Crowds | None = None,
    busy: Crowds | None = None,
    thin: Callable[
        [DataFrame, DataFrame], tuple[DataFrame, DataFrame]
    ] = lambda left, right: (left, right),
    then: DataFrameTransform = _identity,
) -> DataFrame:
    """Join the boxes of each image on a condition that only intersecting boxes can satisfy.

    Args:
        left: Rows with ``image_id`` and a finite box.
        right: Same requirements as ``left``. Its box is ``other_x1`` to ``other_y2`` in the condition and the result.
        condition: The SQL join predicate.
        min_iou: A known lower bound on the inclusive IoU of all pairs. Higher values mean fewer comparisons.
        same_label: Whether pairs must also have the same ``label``.
        keep_unpaired: Whether to keep unmatched left rows, with nulls for the right side. In a dense image a matched
            row may also produce null-padded rows, so ``then`` should reduce them.
        crowds: The dense images, if they can be computed from a cheaper table than ``right``.
        busy: The result of ``find_skewed_images`` for the left side. Omit if it is known to have few rows per image.
        thin: Prunes rows that cannot affect the result of ``then`` from both sides. Applied only to dense images.
        then: A per-image transform. Applied separately to regular and dense images, so the former need no extra shuffle.
    """
    keys = _join_keys(same_label)
    right = right.withColumnsRenamed(dict(zip(BOX, OTHER_BOX)))
    output_cols = [*left.columns, *(name for name in right.columns if name not in keys)]

    def join_and_transform(
        rows: DataFrame,
        right_rows: DataFrame,
        join_keys: list[str],
        predicates: list[str],
        hot_keys: Crowds | None = None,
    ) -> DataFrame:
        if hot_keys:
            rows, right_rows = hot_keys.salted(rows, right_rows)
            join_keys, predicates = [*join_keys, "_salt"], [
                *predicates,
                "_salt = _right__salt",
            ]
        right_rows = right_rows.withColumnsRenamed(
            {key: f"_right_{key}" for key in join_keys}
        )
        join_condition = expr(" AND ".join([*predicates, f"({condition})"]))
        return then(
            rows.join(
                right_rows, join_condition, "left" if keep_unpaired else "inner"
            ).select(*output_cols)
        )

    crowds = find_dense_box_groups(right) if crowds is None else crowds
    # A range predicate keeps the label out of the join key, so rows already partitioned by image are not reshuffled.
    key_predicates = [
        "image_id = _right_image_id",
        *(f"{key} BETWEEN _right_{key} AND _right_{key}" for key in keys[1:]),
    ]
    untiled_inputs = crowds.outside(left), crowds.outside(right)
    untiled_result = join_and_transform(
        *(map(busy.outside, untiled_inputs) if busy else untiled_inputs),
        keys,
        key_predicates,
    )
    if busy:
        untiled_result = untiled_result.unionByName(
            join_and_transform(
                *map(busy.inside, untiled_inputs), keys, key_predicates, busy
            )
        )
    if not crowds:
        return untiled_result

    tile_keys = [*keys, "_tile_x", "_tile_y"]
    left, right = thin(crowds.inside(left), crowds.inside(right))
    grids = _fit_grids(right, _core_box(OTHER_BOX, min_iou))
    tiled_left, tiled_right = _salt_hot_tiles(
        _explode_tiles(left, grids, _core_box(BOX, min_iou), "_left"),
        _explode_tiles(right, grids, _core_box(OTHER_BOX, min_iou), "_right"),
        tile_keys,
    )
    tile_predicates = [
        *(f"{key} = _right_{key}" for key in [*tile_keys, "_lane"]),
        _IN_FIRST_SHARED_TILE,
    ]
    skewed_tiles = busy and find_skewed_images(tiled_left, [*tile_keys, "_lane"])
    # Size estimates ignore the rows added by tiling, so force a sort-merge join to avoid an oversized broadcast.
    tiled_result = join_and_transform(
        tiled_left,
        tiled_right.hint("merge"),
        [*tile_keys, "_lane"],
        tile_predicates,
        skewed_tiles,
    )
    return untiled_result.unionByName(tiled_result)


def _join_keys(same_label: bool) -> list[str]:
    return ["image_id", "label"] if same_label else ["image_id"]


def _meets_min_iou(min_iou: float) -> str:
    return f"{PAIR_IOU} >= {double(min_iou)}" if min_iou > 0 else f"{PAIR_IOU} > 0"


def _core_box(box: Box, min_iou: float) -> Box:
    """Return a box's central region, sized so that the cores of two boxes with IoU >= ``min_iou`` always intersect.

    With t = ``min_iou``, such boxes overlap along each axis by at least t / (1 + t) of their summed lengths, so their
    centres are at most (1 - t) / (1 + t) times their mean length apart. The epsilon absorbs floating-point error.
    """
    half_ratio = double((1 - min_iou) / (1 + min_iou) / 2 + 1e-6)
    half_x, half_y = (
        f"greatest(0D, {length} + 1) * {half_ratio}"
        for length in (box.width, box.height)
    )
    x, y = box.centre_x, box.centre_y
    return Box(
        f"({x} - {half_x})",
        f"({y} - {half_y})",
        f"({x} + {half_x})",
        f"({y} + {half_y})",
    )


def _fit_grids(rows: DataFrame, core: Box) -> DataFrame:
    """Fit a grid to each image's box centres, ignoring outliers, with tiles no smaller than the median core box."""
    axes = {"x": (core.centre_x, core.width), "y": (core.centre_y, core.height)}
    grid_exprs = {
        "_tiles": f"least({_MAX_TILES_PER_SIDE}, ceil(sqrt(count(*) / {_BOXES_PER_TILE})))"
    }
    for axis, (centre, length) in axes.items():
        bounds = f"percentile_approx({centre}, array(0.01D, 0.99D), 200)"
        median_length = f"percentile_approx({length}, 0.5D, 200)"
        grid_exprs[f"_origin_{axis}"] = f"{bounds}[0]"
        grid_exprs[f"_step_{axis}"] = (
            f"greatest(({bounds}[1] - {bounds}[0]) / {grid_exprs['_tiles']}, {median_length}, 1e-6D)"
        )
    # Approximate percentiles are non-deterministic, so materialize to ensure both sides use the same grid.
    return materialize_lookup(rows.groupBy("image_id").agg(*named(**grid_exprs)))


def _explode_tiles(
    rows: DataFrame, grids: DataFrame, core: Box, prefix: str
) -> DataFrame:
    """Explode each row into one row per tile that its core box covers. An image without a grid is a single tile."""

    def tile_index_expr(position: str, axis: str) -> str:
        clamped_index = clamp(
            f"({position} - _origin_{axis}) / _step_{axis}", 0, "_tiles - 1"
        )
        return f"int({clamped_index})"

    rows = rows.join(grids, "image_id", "left")
    for axis, low, high in (("x", core.x1, core.x2), ("y", core.y1, core.y2)):
        rows = rows.withColumn(f"{prefix}_{axis}", expr(tile_index_expr(low, axis)))
        rows = rows.withColumn(
            f"_tile_{axis}",
            expr(f"explode(sequence({prefix}_{axis}, {tile_index_expr(high, axis)}))"),
        )
    return rows.drop(*grids.columns[1:])


def _salt_hot_tiles(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt tiles with too many boxes: hash each right row to one ``_lane`` and replicate left rows across all of them."""
    hot_tiles = find_dense_box_groups(right, keys)
    if not hot_tiles:
        return left.withColumns(exprs(_lane="0")), right.withColumns(exprs(_lane="0"))
    n_salts = f"coalesce({ceil_div('crowd_size', Limits.of(right).join_partners)}, 1)"
    all_salts = expr(f"explode(sequence(0, {n_salts} - 1))")
    hashed_salt = pmod(xxhash64(*right.columns), expr(n_salts))
    return tuple(
        df.join(hot_tiles.groups, keys, "left")
        .withColumn("_lane", salt)
        .drop("crowd_size")
        for df, salt in ((left, all_salts), (right, hashed_salt))
    )
