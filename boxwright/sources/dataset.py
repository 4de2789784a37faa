"""The common data model that all annotation formats are loaded into."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from boxwright.functions.boxes import BOX
from boxwright.functions.sql import exprs, named
from boxwright.sinks.store import Store

IMAGE_COLUMNS = ("split", "image_key", "path", "width", "height")
BOX_COLUMNS = ("split", "image_key", "file", "position", "label", *BOX)
REJECT_COLUMNS = ("file", "position", "reason", "raw")
UNKNOWN_SIZE = ("int(NULL) AS width", "int(NULL) AS height")


class BadInputError(ValueError):
    """Raised when a dataset loaded in strict mode contains invalid input."""


@dataclass(frozen=True)
class Dataset:
    """A loaded dataset. Tables may have format-specific columns in addition to those listed here.

    Attributes:
        images: ``IMAGE_COLUMNS``. Width and height are null if the format does not provide them.
        boxes: ``BOX_COLUMNS``. ``file`` and ``position`` (the 1-based line or entry) identify the source record.
        classes: ``label`` and ``class_name``.
        rejects: ``REJECT_COLUMNS`` for input that fails the format's validation.
        dropped: ``REJECT_COLUMNS`` for well-formed input that the format intentionally filters out, if applicable.
        declarations: Lines that declare an image without a box, if the format supports them.
    """

    images: DataFrame
    boxes: DataFrame
    classes: DataFrame
    rejects: DataFrame
    dropped: DataFrame | None = None
    declarations: DataFrame | None = None

    @classmethod
    def stored(
        cls,
        store: Store,
        load: Callable[[], "Dataset"],
        partition_cols: Sequence[str] = ("split",),
    ) -> "Dataset":
        """Read the dataset from ``store``, loading and writing it first if no published version exists."""
        version = store.build_once(lambda: load().tables(), partition_cols)

        def read_table(name: str) -> DataFrame:
            # Empty partition values are read back as null. Split names are never null, so restore the empty string.
            return version.read(name).fillna(
                "",
                [key for key in partition_cols if key in version.schemas[name].names],
            )

        return cls(**{name: read_table(name) for name in version.schemas})

    def tables(self) -> dict[str, DataFrame]:
        return {name: table for name, table in vars(self).items() if table is not None}

    def checked(self, strict: bool) -> "Dataset":
        """Return this dataset. In strict mode, raise ``BadInputError`` for the first rejected record, if any."""
        reject = self.rejects.orderBy("file", "position").first() if strict else None
        if reject:
            location = (
                reject.file
                if reject.position is None
                else f"{reject.file}:{reject.position}"
            )
            raise BadInputError(
                f"{location}: {reject.reason}"
                + (f": {reject.raw[:200]!r}" if reject.raw else "")
            )
        return self

    def with_sizes(self, sizes: DataFrame) -> "Dataset":
        """Fill in missing image sizes from ``sizes``, which has one row per ``path`` with ``width`` and ``height``."""
        measured = sizes.selectExpr(
            "path", "width AS file_width", "height AS file_height"
        )
        size_cols = exprs(
            width="coalesce(width, file_width)", height="coalesce(height, file_height)"
        )
        images = self.images.join(measured, "path", "left").withColumns(size_cols)
        return replace(self, images=images.select(*self.images.columns))

    def for_operators(self) -> tuple[DataFrame, DataFrame]:
        """Return ``images`` and ``annotations`` in the operators' input schema. An image gets one ID per split."""
        image_id = exprs(image_id="concat(split, '/', image_key)")
        ann_id = named(ann_id="struct(file, position, split)")
        annotations = self.boxes.select(*ann_id, "*").withColumns(
            {**image_id, **BOX.cast("double").columns()}
        )
        return self.images.withColumns(image_id).dropDuplicates(
            ["image_id"]
        ), annotations.dropDuplicates(["ann_id"])
