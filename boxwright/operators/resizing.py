"""Network input sizes and bounding box rescaling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import double, exprs

HAS_SIZE = "coalesce(width > 0 AND height > 0, false)"
INPUT_SIZE_COLUMNS = ("scale", "resized_height", "resized_width")


@dataclass(frozen=True)
class SideLimits:
    """Resize limits: scale the short side to ``min_side``, unless the long side reaches ``max_side`` first."""

    min_side: int = 800
    max_side: int = 1333

    def __post_init__(self) -> None:
        if self.min_side < 1 or self.max_side < 1:
            raise ValueError("side limits must be positive")

    def scale_for(self, height: int, width: int) -> float:
        """Return one image's scale factor, for use inside tasks. ``with_input_size`` is the DataFrame equivalent."""
        return min(
            self.min_side / min(height, width), self.max_side / max(height, width)
        )

    def shape_for(self, height: int, width: int) -> tuple[int, int]:
        """Return one image's resized height and width, for use inside tasks. Matches ``with_input_size``."""
        scale = self.scale_for(height, width)
        return round(height * scale), round(width * scale)


def with_input_size(
    images_df: DataFrame, sides: SideLimits = SideLimits()
) -> DataFrame:
    """Filter to images with a valid size and add ``scale``, ``resized_height`` and ``resized_width``."""
    short_side_scale = f"try_divide({double(sides.min_side)}, least(width, height))"
    long_side_scale = f"try_divide({double(sides.max_side)}, greatest(width, height))"
    scaled_df = images_df.filter(HAS_SIZE).withColumns(
        exprs(scale=f"least({short_side_scale}, {long_side_scale})")
    )
    resized_cols = exprs(
        resized_height="int(rint(height * scale))",
        resized_width="int(rint(width * scale))",
    )
    return scaled_df.withColumns(resized_cols)


def join_input_size(
    df: DataFrame,
    images_df: DataFrame,
    sides: SideLimits = SideLimits(),
    how: str = "inner",
) -> DataFrame:
    """Join each row to its image's scale factor and resized dimensions."""
    return df.join(
        with_input_size(images_df, sides).select("image_id", *INPUT_SIZE_COLUMNS),
        "image_id",
        how,
    )


def rescale_boxes(
    boxes_df: DataFrame, images_df: DataFrame, sides: SideLimits = SideLimits()
) -> DataFrame:
    """Scale finite boxes to their image's network input size, without rounding or clipping."""
    return join_input_size(
        boxes_df.filter(BOX.is_finite), images_df, sides
    ).withColumns(BOX.times("scale").columns())


def to_original_size(boxes_df: DataFrame) -> DataFrame:
    """Convert boxes back to original image coordinates using their ``scale`` column."""
    return boxes_df.withColumns(BOX.divided_by("scale").columns())
