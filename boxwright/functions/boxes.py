"""Bounding box geometry. A box is four corner coordinates in pixels, with the origin at the top left."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column

from boxwright.functions.sql import clamp, exprs, finite

CORNERS = ("x1", "y1", "x2", "y2")


class Box(NamedTuple):
    """The four coordinates of a bounding box, each a column name or a SQL expression."""

    x1: str
    y1: str
    x2: str
    y2: str

    @classmethod
    def named(cls, prefix: str = "") -> "Box":
        """Build a box from columns ``<prefix>x1`` to ``<prefix>y2``. A prefix like ``"b."`` selects struct fields."""
        return cls(*(prefix + coord for coord in CORNERS))

    @property
    def width(self) -> str:
        return f"({self.x2} - {self.x1})"

    @property
    def height(self) -> str:
        return f"({self.y2} - {self.y1})"

    @property
    def centre_x(self) -> str:
        return f"(({self.x1} + {self.x2}) / 2)"

    @property
    def centre_y(self) -> str:
        return f"(({self.y1} + {self.y2}) / 2)"

    @property
    def is_finite(self) -> str:
        return finite(*self)

    def area(self, inclusive: bool = False) -> str:
        """Return the box area. With ``inclusive``, both edge pixels count, adding 1 to the width and height."""
        offset = " + 1" if inclusive else ""
        return f"(({self.width}{offset}) * ({self.height}{offset}))"

    def map(self, func: Callable[[str], str]) -> "Box":
        """Apply ``func`` to each coordinate expression."""
        return Box(*(f"({func(coord)})" for coord in self))

    def cast(self, sql_type: str) -> "Box":
        return self.map(lambda coord: f"cast({coord} AS {sql_type})")

    def times(self, scale: str) -> "Box":
        return self.map(lambda coord: f"{coord} * {scale}")

    def divided_by(self, scale: str) -> "Box":
        return self.map(lambda coord: f"{coord} / {scale}")

    def clipped(self, width: str, height: str) -> "Box":
        return Box(
            *(
                clamp(coord, "0D", limit)
                for coord, limit in zip(self, (width, height) * 2)
            )
        )

    def columns(self, prefix: str = "") -> dict[str, Column]:
        """Return the coordinates as a column mapping for ``DataFrame.withColumns``."""
        return exprs(**dict(zip(Box.named(prefix), self)))


BOX = Box.named()


def intersection_area(a: Box, b: Box, inclusive: bool = False) -> str:
    """Return the intersection area of two boxes, or 0 if they do not overlap."""
    offset = " + 1" if inclusive else ""
    overlap_width = f"least({a.x2}, {b.x2}) - greatest({a.x1}, {b.x1}){offset}"
    overlap_height = f"least({a.y2}, {b.y2}) - greatest({a.y1}, {b.y1}){offset}"
    return f"(greatest(0D, {overlap_width}) * greatest(0D, {overlap_height}))"


def iou(a: Box, b: Box, *, inclusive: bool) -> str:
    """Return the intersection over union (IoU) of two finite boxes.

    Anchor assignment, average precision and OCR fusion count edge pixels (``inclusive``); non-maximum suppression and
    COCO evaluation do not.
    """
    intersection = intersection_area(a, b, inclusive)
    union = f"{a.area(inclusive)} + {b.area(inclusive)} - {intersection}"
    return f"IF({intersection} > 0, nanvl(try_divide({intersection}, {union}), 0D), 0D)"
