"""PNG encoding and decoding. Spark's decoder applies gamma correction to some PNGs, which alters their samples."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# From the PNG specification: samples per pixel and allowed bit depths by colour type,
# and the first column, first row, column step and row step of the seven interlace passes.
_COLOUR_TYPES = {
    0: (1, (1, 2, 4, 8, 16)),
    2: (3, (8, 16)),
    3: (1, (1, 2, 4, 8)),
    4: (2, (8, 16)),
    6: (4, (8, 16)),
}
_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)
_INDEXED = 3
_SUB, _UP, _AVERAGE, _PAETH = 1, 2, 3, 4


class _Pass(NamedTuple):
    """An interlace pass: its image slices, filter type per scanline, and data indexed by (row, pixel, byte)."""

    place: tuple[slice, slice]
    filters: np.ndarray
    data: np.ndarray


class _InflatedImage(NamedTuple):
    shape: tuple[int, int, int]
    depth: int
    palette: np.ndarray | None
    passes: list[_Pass]


def decode_all(contents: Iterable[bytes]) -> list[np.ndarray | None]:
    """Decode each PNG to 8-bit BGR, without alpha or colour correction. Invalid or truncated files give ``None``."""
    images, passes_by_size = [], defaultdict(list)
    for content in contents:
        try:
            images.append(_inflate(content))
        except (ValueError, LookupError, OverflowError, struct.error, zlib.error):
            images.append(None)
    for pass_ in (pass_ for image in images if image for pass_ in image.passes):
        passes_by_size[pass_.data.shape[0] // 48, pass_.data.shape[1] // 48].append(
            pass_
        )
    for bucket in passes_by_size.values():
        _unfilter(bucket)
    return [image and _to_pixels(image) for image in images]


def pixel_count(content: bytes) -> int:
    """Return the pixel count declared in the header, or 0 if the content is not a PNG."""
    return (
        int.from_bytes(content[16:20]) * int.from_bytes(content[20:24])
        if content.startswith(SIGNATURE)
        else 0
    )


def encode(pixels: np.ndarray, smooth: bool = False) -> bytes:
    """Losslessly encode 8-bit BGR pixels as a PNG.

    ``smooth`` applies the Up filter, which stores row deltas. It suits interpolated images with similar adjacent rows.
    """
    height, width, _ = pixels.shape
    rows = np.zeros((height, 1 + 3 * width), np.uint8)
    for channel in range(3):
        rows[:, 1 + channel :: 3] = pixels[:, :, 2 - channel]
    if smooth:
        rows[1:, 1:], rows[:, 0] = rows[1:, 1:] - rows[:-1, 1:], _UP
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    chunks = (
        b"IHDR" + header,
        b"IDAT" + zlib.compress(rows, 6 if smooth else 3),
        b"IEND",
    )
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return SIGNATURE + b"".join(framed)


def _iter_chunks(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    if not content.startswith(SIGNATURE):
        raise ValueError("not a PNG file")
    offset, chunk_type = len(SIGNATURE), b""
    while chunk_type != b"IEND":
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        end = offset + 8 + length
        if struct.unpack_from(">I", content, end)[0] != zlib.crc32(
            content[offset + 4 : end]
        ):
            raise ValueError("damaged chunk")
        yield chunk_type, content[offset + 8 : end]
        offset = end + 4


def _inflate(content: bytes) -> _InflatedImage:
    chunks = list(_iter_chunks(content))
    by_type = dict(chunks)
    width, height, depth, colour_type, compression, filtering, interlace = (
        struct.unpack(">IIBBBBB", by_type[b"IHDR"])
    )
    channels, allowed_depths = _COLOUR_TYPES[colour_type]
    if (
        not width
        or not height
        or depth not in allowed_depths
        or compression
        or filtering
        or interlace > 1
    ):
        raise ValueError("invalid header")

    inflater, passes = zlib.decompressobj(), []
    compressed = b"".join(body for chunk_type, body in chunks if chunk_type == b"IDAT")
    for x, y, dx, dy in _ADAM7_PASSES if interlace else [(0, 0, 1, 1)]:
        n_rows = len(range(y, height, dy))
        row_bytes = (len(range(x, width, dx)) * channels * depth + 7) // 8
        if n_rows and row_bytes:
            raw = inflater.decompress(compressed, n_rows * (1 + row_bytes))
            rows = np.frombuffer(raw, np.uint8).reshape(n_rows, 1 + row_bytes)
            compressed = inflater.unconsumed_tail
            data = rows[:, 1:].reshape(n_rows, -1, max(1, channels * depth // 8)).copy()
            passes.append(_Pass(np.s_[y::dy, x::dx], rows[:, :1], data))
    if (
        inflater.decompress(compressed, 1)
        or not inflater.eof
        or any(pass_.filters.max() > _PAETH for pass_ in passes)
    ):
        raise ValueError("pixel data does not fit the header")
    palette = (
        np.frombuffer(by_type[b"PLTE"], np.uint8).reshape(-1, 3)
        if colour_type == _INDEXED
        else None
    )
    return _InflatedImage((height, width, channels), depth, palette, passes)


def _unfilter(passes: Sequence[_Pass]) -> None:
    """Reverse the scanline filters in place.

    Each pixel is predicted from its left, upper and upper-left neighbours, so pixels on the same anti-diagonal are
    independent. The passes are stacked and processed together, with one vectorised step per anti-diagonal.
    """
    height, width, _ = map(max, zip(*(pass_.data.shape for pass_ in passes)))
    ends = np.cumsum([pass_.data.shape[2] for pass_ in passes])
    padded = np.zeros((height + 1, width + 1, ends[-1]), np.int16)
    filters = np.zeros((height, ends[-1]), np.uint8)
    views = []
    for pass_, end in zip(passes, ends):
        rows, columns, bytes_per_pixel = pass_.data.shape
        views.append(padded[1 : rows + 1, 1 : columns + 1, end - bytes_per_pixel : end])
        views[-1][:], filters[:rows, end - bytes_per_pixel : end] = (
            pass_.data,
            pass_.filters,
        )

    # All filters except Paeth predict a weighted sum of the left and upper pixels. Weights are doubled to be integers.
    left_weight, up_weight = (
        (2 * (filters == code) + (filters == _AVERAGE)).astype(np.int16)
        for code in (_SUB, _UP)
    )
    flat = padded.reshape(-1, ends[-1])
    paeth_mask = (filters == _PAETH).astype(np.int16)
    for diagonal in range(height + width - 1 if filters.any() else 0):
        rows = slice(max(0, diagonal - width + 1), min(height, diagonal + 1))
        start, stop = (
            rows.start * width + diagonal,
            (rows.stop - 1) * width + diagonal + 1,
        )
        up_left, up, left, current = (
            flat[start + n : stop + n : width] for n in (0, 1, width + 1, width + 2)
        )
        up_delta = up - up_left
        left_delta = left - up_left
        left_dist = abs(up_delta)
        up_dist = abs(left_delta)
        up_left_dist = abs(up_delta + left_delta)
        left_is_nearest = left_dist <= np.minimum(up_dist, up_left_dist)
        paeth_delta = np.where(
            left_is_nearest, left_delta, up_delta * (up_dist <= up_left_dist)
        )
        linear_prediction = (left * left_weight[rows] + up * up_weight[rows]) >> 1
        current[:] = (
            current + (up_left + paeth_delta) * paeth_mask[rows] + linear_prediction
        ) & 255
    for pass_, view in zip(passes, views):
        pass_.data[:] = view


def _to_pixels(image: _InflatedImage) -> np.ndarray | None:
    samples = np.empty(image.shape, np.uint8)
    for slices, _, data in image.passes:
        # Unpack samples smaller than 8 bits, and keep only the high byte of 16-bit samples.
        if image.depth < 8:
            data = (
                data >> np.arange(8 - image.depth, -1, -image.depth, dtype=np.uint8)
            ) & (2**image.depth - 1)
        target = samples[slices]
        values = data.reshape(len(data), -1)[:, :: max(1, image.depth // 8)]
        target[:] = values[:, : target[0].size].reshape(target.shape)
    if image.palette is not None:
        return (
            image.palette[:, ::-1].take(samples[:, :, 0], axis=0)
            if samples.max() < len(image.palette)
            else None
        )
    if image.shape[2] < 3:
        return np.repeat(
            samples[:, :, :1] * np.uint8(255 // (2 ** min(image.depth, 8) - 1)),
            3,
            axis=2,
        )
    return np.ascontiguousarray(samples[:, :, 2::-1])
