"""Jobs over tables of pictures.

A picture is a row with either the encoded file in ``content``, or ``pixels`` (8-bit BGR, row by row) with ``height``
and ``width``. Every operator takes both forms, from a table, a folder or a stream. Files are PNG, JPEG, BMP or GIF.

Pictures are by far the largest rows, so whatever else an operator needs is brought to them. Decoding comes last.
"""

import hashlib
import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from boxwright.functions.decoding import decode_image
from boxwright.functions.headers import is_decodable, jpeg_size, png_size
from boxwright.functions.sql import exprs, named
from boxwright.imaging import colour, resample
from boxwright.imaging.rows import (
    PIXELS_OUTPUT,
    OutputSpec,
    Row,
    ImageOperator,
    build_output_row,
    unreadable,
    with_pixels,
)
from boxwright.operators.augmentation import COLOURS, one_epoch, size_free_transforms
from boxwright.operators.resizing import SideLimits
from boxwright.plans.lookups import materialize_small_side
from boxwright.plans.shaping import (
    with_columns_once,
    has_enough_partitions,
    repartition_for_compute,
)
from boxwright.plans.tasks import map_partitions

Normalise = Callable[[np.ndarray], np.ndarray]

SHAPE_SCHEMA = "height int, width int"
FILE_STATUS_COLUMNS = ("readable", "problem")
FILE_SCHEMA = f"readable boolean, problem string, {SHAPE_SCHEMA}"
TRANSFORM_COLUMNS = ("m00", "m01", "m10", "m11", "move_x", "move_y")
DIGEST = OutputSpec(
    "pixels_sha256 string",
    lambda pixels: {"pixels_sha256": hashlib.sha256(pixels).hexdigest()},
    ["sha2(image.data, 256) AS pixels_sha256"],
)


def picture_columns(pictures: DataFrame) -> list[str]:
    """The columns of ``pictures`` that hold the picture itself."""
    decoded = ["pixels", "height", "width"] if "pixels" in pictures.columns else []
    return [name for name in ("content", *decoded) if name in pictures.columns]


def prepare_pixel_input(pictures: DataFrame, *columns: str) -> DataFrame:
    """The named columns and the picture, as ``with_pixels`` takes it. Call this last: all but PNG is decoded here."""
    chosen = pictures.select(*dict.fromkeys([*columns, *picture_columns(pictures)]))
    if "content" not in pictures.columns:
        return chosen
    decoded = decode_image(pictures.sparkSession, col("content"))
    return chosen.withColumn("decoded", when(expr(is_decodable("content")), decoded))


def map_pictures(
    pictures: DataFrame,
    work: ImageOperator,
    schema: str,
    keep: Sequence[str],
    uses: Sequence[str] = (),
) -> DataFrame:
    """Run ``work(pixels, row)`` on every picture, with ``None`` for an unreadable one, and collect the rows it yields.

    The result has the ``keep`` columns followed by those of ``schema``. The row also offers the ``uses`` columns.
    """
    return _map_pixels(prepare_pixel_input(pictures, *keep, *uses), work, schema, keep)


def _map_pixels(
    prepared: DataFrame, work: ImageOperator, schema: str, keep: Sequence[str]
) -> DataFrame:
    def on_partition(rows: Iterator[Row]) -> Iterator[tuple[Row, Row]]:
        return (
            (row, result)
            for pixels, row in with_pixels(rows)
            for result in work(pixels, row)
        )

    return map_partitions(prepared, on_partition, schema, keep)


def with_paths(rows: DataFrame, images: DataFrame) -> DataFrame:
    """Give rows about images their file's ``path``, so that the files take part in one join only."""
    return rows.join(images.select("image_id", "path"), "image_id")


def join_picture_metadata(pictures: DataFrame, details: DataFrame) -> DataFrame:
    """Join pictures with one row of details each, by ``image_id`` or else ``path``, leaving the pictures in place.

    Few details are broadcast, and many are shuffled to the buckets of a bucketed table; only without buckets do the
    pictures then have to move. Of a scan too small to keep the cluster busy, those that have details are dealt out.
    """
    joined = pictures.join(
        materialize_small_side(details),
        "image_id" if "image_id" in pictures.columns else "path",
    )
    return (
        joined if has_enough_partitions(pictures) else repartition_for_compute(joined)
    )


def read_images(
    files: DataFrame,
    outlet: OutputSpec | None = PIXELS_OUTPUT,
    keep: Sequence[str] = ("path",),
) -> DataFrame:
    """Decode every file; an unreadable one names its ``problem``. Without an outlet, only sizes come back."""

    def work(pixels: np.ndarray | None, row: Row) -> Iterator[Row]:
        if pixels is not None:
            made = outlet.emit(pixels) if outlet else {}
            yield {
                "readable": True,
                "height": pixels.shape[0],
                "width": pixels.shape[1],
                **made,
            }
        elif image := row.get("decoded"):
            yield {"readable": True, **image}
        else:
            yield unreadable(row)

    prepared = prepare_pixel_input(files, *keep)
    formulas = outlet.formulas if outlet else ()
    if formulas is not None and "decoded" in prepared.columns:
        prepared = prepared.withColumns(
            exprs(decoded=_summarise_image_expr("decoded", formulas))
        )
    return _map_pixels(
        prepared, work, FILE_SCHEMA + (f", {outlet.schema}" if outlet else ""), keep
    )


def _summarise_image_expr(decoded: str, formulas: Sequence[str]) -> str:
    """A decoded image with the formulas' values in place of its ``data``. Grey or alpha samples are left to Python."""
    is_bgr = "length(image.data) = 3L * image.height * image.width"
    sides = "image.height AS height", "image.width AS width"
    fields = ", ".join([*sides, f"IF({is_bgr}, NULL, image.data) AS data", *formulas])
    return f"transform(array({decoded}), image -> IF(image IS NULL, NULL, struct({fields})))[0]"


def read_actual_sizes(files: DataFrame, images: DataFrame, *keep: str) -> DataFrame:
    """``read_images`` without pixels for the files of these images, with their ``image_id``. No other is decoded."""
    wanted = images.select("path", "image_id", *keep)
    return read_images(
        join_picture_metadata(files.select("path", *picture_columns(files)), wanted),
        None,
        wanted.columns,
    )


def read_header_sizes(
    files: DataFrame, jpeg: bool = True, keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Each file's ``width``, ``height`` and ``aspect_ratio`` from its PNG or JPEG header, or nulls. Decodes nothing."""
    size = (
        f"coalesce({png_size('content')}, {jpeg_size('content')})"
        if jpeg
        else png_size("content")
    )
    return with_columns_once(files, size=size).selectExpr(
        *keep, "size.*", "size.width / size.height AS aspect_ratio"
    )


def sizes_by_path(images: DataFrame) -> DataFrame:
    """The catalogue's ``image_id``, ``width`` and ``height`` for each path. If a path repeats, the lowest id wins."""
    first = images.groupBy("path").agg(
        *named(image="min(struct(image_id, width, height))")
    )
    return first.select("path", "image.*")


def compare_with_catalogue(sizes: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``image_id`` and a ``status`` that says whether the catalogue declares the size that the file has."""
    declared = sizes_by_path(images).withColumnsRenamed(
        {"width": "declared_width", "height": "declared_height"}
    )
    status = """CASE WHEN width IS NULL THEN 'no_header'
                     WHEN image_id IS NULL THEN 'uncatalogued'
                     WHEN width = declared_width AND height = declared_height THEN 'agrees'
                     ELSE 'differs' END"""
    compared = sizes.join(declared, "path", "left")
    return compared.select(
        "path", "image_id", "width", "height", "aspect_ratio", *named(status=status)
    )


def to_network_input(
    pixels: np.ndarray, normalise: Normalise, sides: SideLimits
) -> tuple[np.ndarray, float]:
    """A picture normalised and then resized, and the scale that was applied."""
    scale = sides.scale_for(*pixels.shape[:2])
    return resample.resize(normalise(pixels), scale), scale


def preprocess_images(
    pictures: DataFrame,
    modes: Mapping[str, Normalise] = colour.NORMALISATIONS,
    sides: SideLimits = SideLimits(),
    outlet: OutputSpec = PIXELS_OUTPUT,
    keep: Sequence[str] = ("path",),
) -> DataFrame:
    """Each readable picture as 32-bit float network input, once for every named normalisation ``mode``."""

    def work(pixels: np.ndarray | None, _: Row) -> Iterator[Row]:
        for mode, normalise in modes.items() if pixels is not None else ():
            prepared, scale = to_network_input(pixels, normalise, sides)
            yield {"mode": mode, "scale": scale, **build_output_row(prepared, outlet)}

    return map_pictures(
        pictures,
        work,
        f"mode string, scale double, {SHAPE_SCHEMA}, {outlet.schema}",
        keep,
    )


def invertible_transforms(augmentations: DataFrame) -> DataFrame:
    """The transforms that can be applied to pixels, which are sampled through the inverse."""
    return size_free_transforms(one_epoch(augmentations)).filter(
        "m00 * m11 - m01 * m10 != 0"
    )


def warp_pixels(
    pixels: np.ndarray,
    row: Row,
    interpolation: str,
    border: str,
    fill: int = 0,
    relative_shift: bool = True,
) -> np.ndarray:
    """Warp pixels by the ``TRANSFORM`` columns of their row."""
    linear = np.array([[row["m00"], row["m01"]], [row["m10"], row["m11"]]])
    move = np.multiply(
        [row["move_x"], row["move_y"]], pixels.shape[1::-1] if relative_shift else 1
    )
    return resample.warp(pixels, linear, move, interpolation, border, fill)


def warp_images(
    pictures: DataFrame,
    augmentations: DataFrame,
    interpolations: Sequence[str] = ("linear",),
    borders: Sequence[str] = ("nearest",),
    fill: int = 0,
    relative_shift: bool = True,
    outlet: OutputSpec = PIXELS_OUTPUT,
) -> DataFrame:
    """Apply each picture's affine augmentation, once for every interpolation and border rule.

    Beyond the edge, ``"nearest"`` repeats it, ``"constant"`` gives ``fill``, ``"reflect"`` mirrors and ``"wrap"``
    tiles. Without ``relative_shift``, shifts are pixels.
    """
    if not (
        set(interpolations) <= set(resample.INTERPOLATIONS)
        and set(borders) <= set(resample.BORDERS)
    ):
        raise ValueError(
            f"interpolations must be among {resample.INTERPOLATIONS} and borders among {resample.BORDERS}"
        )
    variants = list(itertools.product(interpolations, borders))

    def work(pixels: np.ndarray | None, row: Row) -> Iterator[Row]:
        for interpolation, border in variants if pixels is not None else ():
            warped = warp_pixels(
                pixels, row, interpolation, border, fill, relative_shift
            )
            yield {
                "interpolation": interpolation,
                "border": border,
                **build_output_row(warped, outlet),
            }

    moved = join_picture_metadata(pictures, invertible_transforms(augmentations))
    schema = f"interpolation string, border string, {SHAPE_SCHEMA}, {outlet.schema}"
    return map_pictures(moved, work, schema, ["image_id"], TRANSFORM_COLUMNS)


def adjust_pixel_colors(pixels: np.ndarray, row: Row) -> np.ndarray:
    """Adjust pixels by the colour settings of their row."""
    return colour.adjust(pixels, *(row[name] for name in COLOURS))


def adjust_colors(
    pictures: DataFrame, augmentations: DataFrame, outlet: OutputSpec = PIXELS_OUTPUT
) -> DataFrame:
    """Apply each picture's contrast, brightness, hue and saturation settings."""

    def work(pixels: np.ndarray | None, row: Row) -> Iterator[Row]:
        if pixels is not None:
            yield build_output_row(adjust_pixel_colors(pixels, row), outlet)

    tinted = join_picture_metadata(pictures, one_epoch(augmentations))
    return map_pictures(
        tinted, work, f"{SHAPE_SCHEMA}, {outlet.schema}", ["image_id"], COLOURS
    )
