"""Anchor grids and the corner offsets between anchors and boxes.

Anchors are indexed by level, row, column and template. Because the index is computed arithmetically, no job needs
to join against the full anchor table, which has about 200,000 rows per image shape.
"""

import json
import math
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, struct

from boxwright.functions.boxes import BOX, CORNERS, Box
from boxwright.functions.sql import double, exprs, literal, named, inclusive_range
from boxwright.operators.resizing import INPUT_SIZE_COLUMNS, SideLimits, with_input_size
from boxwright.plans.shaping import with_columns_once, repartition_for_compute

ANCHOR = Box.named("anchor_")
OFFSETS = Box.named("d")

# SQL expressions for a template's anchor at (grid_row, grid_col), using the columns added by with_templates.
CENTRE_X = "((grid_col + 0.5D) * stride)"
CENTRE_Y = "((grid_row + 0.5D) * stride)"
CELL_ANCHOR = Box(
    f"({CENTRE_X} - template_width / 2)",
    f"({CENTRE_Y} - template_height / 2)",
    f"({CENTRE_X} + template_width / 2)",
    f"({CENTRE_Y} + template_height / 2)",
)
IS_OUTSIDE = f"({CENTRE_X} >= resized_width OR {CENTRE_Y} >= resized_height)"


@dataclass(frozen=True)
class AnchorSettings:
    """Anchor configuration for a detection network.

    Attributes:
        levels: Pyramid levels. Level n has one grid cell per 2**n pixels.
        sizes: Base anchor side length at each level.
        strides: Distance between anchor centres at each level.
        ratios: Anchor aspect ratios (height / width).
        steps: Scale factors applied to the base size. Each cell has one template per combination of ratio and step.
        partial_cells: Whether to include cells that the image only partly covers. Backbones that pool without padding
            drop them.
        grid_rule: For other backbones, a SQL expression for the number of cells along a side, with ``{side}`` and
            ``{level}`` placeholders. Overrides ``partial_cells``.
        offset_mean: Mean subtracted from each of the four corner offsets.
        offset_std: Standard deviation that each corner offset is then divided by.
        grid_table: Precomputed ``grid_rule`` values by side length and level. Populated by ``Geometry.for_tasks``.
    """

    levels: tuple[int, ...] = (3, 4, 5, 6, 7)
    sizes: tuple[float, ...] = (32, 64, 128, 256, 512)
    strides: tuple[int, ...] = (8, 16, 32, 64, 128)
    ratios: tuple[float, ...] = (0.5, 1, 2)
    steps: tuple[float, ...] = (1, 2 ** (1 / 3), 2 ** (2 / 3))
    partial_cells: bool = True
    grid_rule: str | None = None
    offset_mean: tuple[float, ...] = (0, 0, 0, 0)
    offset_std: tuple[float, ...] = (0.2, 0.2, 0.2, 0.2)
    grid_table: tuple[tuple[int, ...], ...] | None = field(
        default=None, compare=False, repr=False
    )

    def __post_init__(self) -> None:
        if not len(self.levels) == len(self.sizes) == len(self.strides):
            raise ValueError("every level needs one size and one stride")
        if not len(self.offset_mean) == len(self.offset_std) == len(CORNERS):
            raise ValueError(
                "every corner needs one offset mean and one offset deviation"
            )
        for name in ("sizes", "strides", "ratios", "steps", "offset_std"):
            if min(getattr(self, name), default=0) <= 0:
                raise ValueError(f"{name} must be positive and not empty")

    @property
    def per_cell(self) -> int:
        return len(self.ratios) * len(self.steps)

    def templates(self) -> list[dict[str, float]]:
        """Return one template per level, ratio and step, in anchor order.

        Ratios and steps are rounded to float32 to match how networks store them.
        """
        shapes = [
            (float(np.float32(ratio)), float(np.float32(step)))
            for ratio in self.ratios
            for step in self.steps
        ]
        return [
            {
                "level_no": level_no,
                "level": level,
                "cells_per_pixel": 0.5**level,
                "stride": stride,
                "template": template,
                "template_width": size * step / math.sqrt(ratio),
                "template_height": size * step / math.sqrt(ratio) * ratio,
            }
            for level_no, (level, size, stride) in enumerate(
                zip(self.levels, self.sizes, self.strides)
            )
            for template, (ratio, step) in enumerate(shapes)
        ]

    def grid_shapes(self, height: int, width: int) -> list[tuple[int, int]]:
        """Return the (rows, columns) of each level's grid for one image. For use inside tasks."""
        if self.grid_rule and self.grid_table:
            return list(zip(self.grid_table[height], self.grid_table[width]))
        if self.grid_rule:
            raise ValueError(
                "a grid_rule is SQL; have Geometry.for_tasks work it out before it is used inside a task"
            )
        round_func = math.ceil if self.partial_cells else math.floor
        return [
            (round_func(height / 2**level), round_func(width / 2**level))
            for level in self.levels
        ]

    def as_array(self, height: int, width: int) -> np.ndarray:
        """Return the corners of all anchors for one image, in anchor order. For use inside tasks."""
        template_sizes = np.array(
            [
                (entry["template_width"], entry["template_height"])
                for entry in self.templates()
            ]
        )
        shapes = self.grid_shapes(height, width)
        per_level = []
        for shape, stride, half_sizes in zip(
            shapes, self.strides, np.split(template_sizes / 2, len(self.levels))
        ):
            corner_offsets, is_x = np.hstack(
                [-half_sizes, half_sizes]
            ).ravel(), np.tile([True, False], 2 * len(half_sizes))
            ys, xs = (
                (np.arange(n_cells)[:, None] + 0.5) * stride + corner_offsets
                for n_cells in shape
            )
            per_level.append(((ys * ~is_x)[:, None] + xs * is_x).reshape(-1, 4))
        return np.concatenate(per_level)

    def centred_inside(self, height: int, width: int) -> np.ndarray:
        """Return a mask of the anchors whose centre is inside the image, in anchor order. For use inside tasks."""
        per_level = (
            np.outer(
                (np.arange(n_rows) + 0.5) * stride < height,
                (np.arange(n_cols) + 0.5) * stride < width,
            ).ravel()
            for (n_rows, n_cols), stride in zip(
                self.grid_shapes(height, width), self.strides
            )
        )
        return np.concatenate(list(per_level)).repeat(self.per_cell)

    def cells(self, side: str, cells_per_pixel: str = "cells_per_pixel") -> str:
        """Return a SQL expression for the number of grid cells along one side of the image."""
        if self.grid_rule:
            return f"bigint({self.grid_rule.format(side=side, level=f'int(rint(-log2({cells_per_pixel})))')})"
        return (
            f"{'ceil' if self.partial_cells else 'floor'}({side} * {cells_per_pixel})"
        )

    def level_starts(self, height: str, width: str) -> str:
        """Return a SQL array of each level's first anchor index, followed by the total anchor count."""
        scales = [double(0.5**level) for level in self.levels]
        cell_counts = [
            f"{self.cells(height, scale)} * {self.cells(width, scale)}"
            for scale in scales
        ]
        level_ends = (
            f"{self.per_cell} * ({total})"
            for total in accumulate(cell_counts, "{} + {}".format)
        )
        return f"array(0L, {', '.join(level_ends)})"

    @property
    def count(self) -> str:
        """SQL expression for the number of anchors in an image, given its ``level_starts``."""
        return f"level_starts[{len(self.levels)}]"

    @property
    def index(self) -> str:
        """SQL expression for the index of a template's anchor at ``grid_row`` and ``grid_col``."""
        return f"(level_start + (grid_row * grid_cols + grid_col) * {self.per_cell} + template)"

    def encode(self, anchor: Box, box: Box) -> Box:
        """Encode a box as corner offsets from the anchor, divided by the anchor size and then standardised."""
        corners = zip(
            anchor,
            box,
            (anchor.width, anchor.height) * 2,
            self.offset_mean,
            self.offset_std,
        )
        return Box(
            *(
                f"((({b} - {a}) / {side} - {double(mean)}) / {double(std)})"
                for a, b, side, mean, std in corners
            )
        )

    def decode(self, anchor: Box, offsets: Box) -> Box:
        """Decode corner offsets into a box. The inverse of ``encode``."""
        corners = zip(
            anchor,
            offsets,
            (anchor.width, anchor.height) * 2,
            self.offset_mean,
            self.offset_std,
        )
        return Box(
            *(
                f"({a} + ({d} * {double(std)} + {double(mean)}) * {side})"
                for a, d, side, mean, std in corners
            )
        )


@dataclass(frozen=True)
class Geometry:
    """Image resizing and anchor settings for a network. Must be the same for training and inference."""

    sides: SideLimits = SideLimits()
    anchors: AnchorSettings = AnchorSettings()

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "Geometry":
        config = json.loads(text)
        anchors = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config["anchors"].items()
        }
        return cls(SideLimits(**config["sides"]), AnchorSettings(**anchors))

    def for_tasks(self, spark: SparkSession) -> "Geometry":
        """Return this geometry with its ``grid_rule``, if any, precomputed for every possible resized side length."""
        if not self.anchors.grid_rule:
            return self
        cell_counts = (
            self.anchors.cells("int(id)", double(0.5**level))
            for level in self.anchors.levels
        )
        table = (
            spark.range(0, self.sides.max_side + 1, numPartitions=1)
            .selectExpr(*cell_counts)
            .collect()
        )
        return replace(
            self, anchors=replace(self.anchors, grid_table=tuple(map(tuple, table)))
        )

    def of_images(self, images: DataFrame) -> DataFrame:
        """Return the scale, resized dimensions and anchor ``level_starts`` for each image with a known size."""
        starts = named(
            level_starts=self.anchors.level_starts("resized_height", "resized_width")
        )
        return with_input_size(images, self.sides).select(
            "image_id", *INPUT_SIZE_COLUMNS, *starts
        )


def with_templates(
    df: DataFrame, height: str, width: str, settings: AnchorSettings
) -> DataFrame:
    """Explode each row to one row per template, adding its level's grid columns for the given image size."""
    with_starts = with_columns_once(
        df, level_starts=settings.level_starts(height, width)
    )
    exploded = with_starts.selectExpr(
        "*", f"inline({_template_array_literal(settings)})"
    )
    return exploded.withColumns(_grid(height, width, settings)).drop("level_starts")


def with_template(
    df: DataFrame, template_no: str, height: str, width: str, settings: AnchorSettings
) -> DataFrame:
    """Like ``with_templates``, but only for the template at ``template_no``. Requires the image's ``level_starts``."""
    template_df = df.selectExpr(
        "*", f"inline(array({_template_array_literal(settings)}[{template_no}]))"
    )
    grid = struct(
        *(column.alias(name) for name, column in _grid(height, width, settings).items())
    )
    return template_df.select("*", inline(array(grid))).drop("level_starts")


def _template_array_literal(settings: AnchorSettings) -> str:
    """Return the templates as a SQL constant. Spark plans one JSON literal much faster than hundreds of numeric ones."""
    fields = """level_no int, level int, cells_per_pixel double, stride double, template int,
                template_width double, template_height double"""
    return f"from_json({literal(json.dumps(settings.templates()))}, 'array<struct<{fields}>>')"


def _grid(height: str, width: str, settings: AnchorSettings) -> dict[str, Column]:
    n_rows = settings.cells(height)
    n_cols = settings.cells(width)
    return exprs(
        grid_rows=n_rows, grid_cols=n_cols, level_start="level_starts[level_no]"
    )


def generate_anchors(
    shapes: DataFrame, settings: AnchorSettings = AnchorSettings()
) -> DataFrame:
    """Generate the full anchor table for every distinct ``height`` and ``width`` in ``shapes``."""
    templates = with_templates(
        shapes.select("height", "width").distinct(), "height", "width", settings
    )
    return (
        repartition_for_compute(templates, "height", "width", "template")
        .withColumns(exprs(grid_row=f"explode({inclusive_range(0, 'grid_rows - 1')})"))
        .withColumns(exprs(grid_col=f"explode({inclusive_range(0, 'grid_cols - 1')})"))
        .withColumns({"anchor_idx": expr(settings.index), **CELL_ANCHOR.columns()})
        .select("height", "width", "anchor_idx", "level", "template", *BOX)
    )


def summarise_anchors(anchors: DataFrame) -> DataFrame:
    """Return the anchor count, index range and enclosing box per image shape, level and template."""
    return anchors.groupBy("height", "width", "level", "template").agg(
        *named(
            n_anchors="count(*)",
            first_idx="min(anchor_idx)",
            last_idx="max(anchor_idx)",
        ),
        *named(x1="min(x1)", y1="min(y1)", x2="max(x2)", y2="max(y2)"),
    )


def is_valid_anchor_index(settings: AnchorSettings) -> str:
    """Return a SQL predicate that checks ``anchor_idx`` is in range for the image's ``level_starts``."""
    return f"(anchor_idx >= 0 AND anchor_idx < {settings.count})"


def with_anchor_boxes(
    df: DataFrame, settings: AnchorSettings = AnchorSettings()
) -> DataFrame:
    """Add the box (``anchor_x1`` to ``anchor_y2``) for each row's ``anchor_idx``, dropping rows with an invalid index.

    Requires the image's ``level_starts``, ``resized_height`` and ``resized_width``. ``is_outside`` flags anchors whose
    centre is outside the image.
    """
    level_no = " + ".join(
        [
            "0",
            *(
                f"int(anchor_idx >= level_starts[{n}])"
                for n in range(1, len(settings.levels))
            ),
        ]
    )
    template_no = (
        f"int(({level_no}) * {settings.per_cell} + anchor_idx % {settings.per_cell})"
    )
    template = f"{_template_array_literal(settings)}[{template_no}]"
    cell = f"((anchor_idx - level_start) DIV {settings.per_cell})"
    return (
        df.filter(is_valid_anchor_index(settings))
        .selectExpr("*", f"inline(array({template}))")
        .withColumns(_grid("resized_height", "resized_width", settings))
        .withColumns(
            exprs(grid_row=f"{cell} DIV grid_cols", grid_col=f"{cell} % grid_cols")
        )
        .withColumns({**CELL_ANCHOR.columns("anchor_"), "is_outside": expr(IS_OUTSIDE)})
        .select(*df.columns, *ANCHOR, "is_outside")
        .drop("level_starts")
    )
