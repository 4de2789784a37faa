"""Conversions between image rows, pixel arrays and Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from boxwright.imaging import png

Row = Mapping[str, Any]
ImageOperator = Callable[[np.ndarray | None, Row], Iterable[Row]]

# Approximate size limit for each batch of decoded pixels or output rows.
_MAX_BATCH_BYTES = 4 << 20
# Rows use far more memory as Python objects than in Arrow, so limit how many are converted at a time.
_MAX_BATCH_ROWS = 128


class OutputSpec(NamedTuple):
    """An image operator's output schema and the function that computes those columns from its pixels.

    A resized image takes about 10 MB, so callers that only need statistics compute them in the same task.
    ``formulas`` optionally defines the same columns as SQL expressions over 8-bit BGR ``image.data``, which lets
    ``read_images`` keep Spark-decoded pixels in the JVM.
    """

    schema: str
    emit: Callable[[np.ndarray], Row]
    formulas: Sequence[str] | None = None


def with_pixels(rows: Iterable[Row]) -> Iterator[tuple[np.ndarray | None, Row]]:
    """Pair each row with a pixel array from its ``pixels``, ``decoded`` or PNG ``content``; ``None`` if unreadable."""
    for batch in _chunk_by_size(rows, _decoded_size):
        for pixels, row in zip(
            png.decode_all(row.get("content") or b"" for row in batch), batch
        ):
            if row.get("pixels") is not None:
                pixels = _pixels_from_bytes(row["pixels"], row)
            elif (image := row.get("decoded")) and image["data"] is not None:
                pixels = _pixels_from_bytes(image["data"], image)
            yield pixels, row


def unreadable(row: Row) -> Row:
    """Return the ``readable`` and ``problem`` columns for an image that failed to decode.

    ``problem`` is ``unsupported_format`` if the file looks like a BMP, GIF or complete JPEG, and ``damaged`` otherwise.
    """
    content = row.get("content") or b""
    is_jpeg = (
        content.startswith(b"\xff\xd8\xff")
        and content.rfind(b"\xff\xd9") > content.rfind(b"\xff\xda") > 0
    )
    is_known_format = is_jpeg or content.startswith((b"BM", b"GIF8"))
    return {
        "readable": False,
        "problem": "unsupported_format" if is_known_format else "damaged",
    }


def _pixels_from_bytes(data: bytes, size: Row) -> np.ndarray:
    samples = np.frombuffer(data, np.uint8).reshape(size["height"], size["width"], -1)
    # Spark's image data source can also return one channel (greyscale) or four (BGRA).
    return (
        samples.repeat(3, axis=2)
        if samples.shape[2] == 1
        else np.ascontiguousarray(samples[:, :, :3])
    )


def compute_pixel_stats(pixels: np.ndarray) -> tuple[float, float, float, float]:
    """Return the mean absolute value per channel, and an overall mean weighted towards the bottom right."""
    height, width, channels = pixels.shape
    if not pixels.size:
        return 0.0, 0.0, 0.0, 0.0
    row_weights = np.stack([np.ones(height), np.arange(1, height + 1) / height]).astype(
        np.float32
    )
    rows = pixels.reshape(height, -1)
    sums = np.zeros((2, width * channels))
    # Small row blocks fit in the CPU cache and limit rounding error in the float32 partial sums.
    for start in range(0, height, 32):
        sums += row_weights[:, start : start + 32] @ np.abs(
            rows[start : start + 32], dtype=np.float32
        )
    unweighted, weighted = sums.reshape(2, width, channels) / (height * width)
    return (
        *unweighted.sum(axis=0),
        weighted.mean(axis=1) @ np.arange(1, width + 1) / width,
    )


def _make_stats_output_spec(prefix: str) -> OutputSpec:
    names = [f"{prefix}_b", f"{prefix}_g", f"{prefix}_r", "moment"]
    return OutputSpec(
        ", ".join(f"{name} double" for name in names),
        lambda pixels: dict(zip(names, compute_pixel_stats(pixels))),
    )


PIXELS_OUTPUT = OutputSpec("pixels binary", lambda pixels: {"pixels": pixels.tobytes()})
MEANS_OUTPUT = _make_stats_output_spec("mean")
MAGNITUDES_OUTPUT = _make_stats_output_spec("abs")


def build_output_row(pixels: np.ndarray, output_spec: OutputSpec) -> Row:
    """Build a row with the image's ``height`` and ``width`` and the columns defined by ``output_spec``."""
    return {
        "height": pixels.shape[0],
        "width": pixels.shape[1],
        **output_spec.emit(pixels),
    }


def from_arrow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def to_arrow_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack rows into Arrow batches bounded by size in bytes rather than row count.

    An array column can be passed as one Arrow array per row, which avoids converting its elements to Python objects.
    """
    for batch in _chunk_by_size(rows, _row_size):
        columns = [
            _column([row.get(field.name) for row in batch], field.type)
            for field in schema
        ]
        yield pa.record_batch(columns, schema=schema)


def _column(values: list, arrow_type: pa.DataType) -> pa.Array:
    if not isinstance(values[0], pa.Array):
        return pa.array(values, arrow_type)
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, values)]), pa.concat_arrays(values), arrow_type
    )


def _chunk_by_size(
    rows: Iterable[Row], size_func: Callable[[Row], int]
) -> Iterator[list[Row]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += size_func(row)
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _decoded_size(row: Row) -> int:
    return _row_size(row) + 3 * png.pixel_count(row.get("content") or b"")


def _row_size(row: Row) -> int:
    return sum(map(_value_size, row.values()))


def _value_size(value: object) -> int:
    if isinstance(value, bytes):
        return len(value)
    if isinstance(value, pa.Array):
        return value.nbytes
    if isinstance(value, dict):
        return _row_size(value)
    return 256 * len(value) if isinstance(value, list) else 64
