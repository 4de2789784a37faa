"""Per-pixel reference implementations of image operations, used to verify the vectorized kernels."""

import colorsys
import itertools
import math
import struct
import zlib

import numpy as np

_ADAM7_PASSES = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)


def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def encode_png(
    samples, colour_type, bit_depth=8, filters=range(5), interlaced=False, palette=b""
) -> bytes:
    """Encode a (height, width, channels) array as a PNG, cycling through ``filters``, one per scanline."""
    height, width, channels = samples.shape
    pixel_bytes = max(1, channels * bit_depth // 8)
    stream = bytearray()
    filter_types = itertools.cycle(filters)
    for x, y, dx, dy in _ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]:
        previous = None
        for row in samples[y::dy, x::dx] if x < width else []:
            bits = "".join(format(value, f"0{bit_depth}b") for value in row.ravel())
            scanline = [
                int(bits[n : n + 8].ljust(8, "0"), 2) for n in range(0, len(bits), 8)
            ]
            previous = previous or [0] * len(scanline)
            filter_type = next(filter_types)
            stream.append(filter_type)
            for value, a, b, c in zip(
                scanline,
                [0] * pixel_bytes + scanline,
                previous,
                [0] * pixel_bytes + previous,
            ):
                paeth = min((a, b, c), key=lambda predictor: abs(a + b - c - predictor))
                stream.append(
                    (value - (0, a, b, (a + b) // 2, paeth, 0)[filter_type]) % 256
                )
            previous = scanline
    header = encode_chunk(
        b"IHDR",
        struct.pack(
            ">IIBBBBB", width, height, bit_depth, colour_type, 0, 0, interlaced
        ),
    )
    data = zlib.compress(stream)
    chunks = [
        encode_chunk(b"PLTE", palette) if palette else b"",
        encode_chunk(b"IDAT", data[:5]),
        encode_chunk(b"IDAT", data[5:]),
    ]
    return b"\x89PNG\r\n\x1a\n" + header + b"".join(chunks) + encode_chunk(b"IEND", b"")


def _get_pixel(pixels, row, column, border):
    indices = []
    for n, length in zip((row, column), pixels.shape):
        while not 0 <= n < length:
            if border == "constant":
                return np.zeros(3)
            reflected = 0 if length == 1 else -n if n < 0 else 2 * (length - 1) - n
            n = {
                "nearest": min(max(n, 0), length - 1),
                "wrap": n % length,
                "reflect": reflected,
            }[border]
        indices.append(n)
    return pixels[indices[0], indices[1]].astype(float)


def _interpolate_bilinear(pixels, x, y, border):
    neighbours = itertools.product(
        (math.floor(y), math.floor(y) + 1), (math.floor(x), math.floor(x) + 1)
    )
    return sum(
        (1 - abs(y - row))
        * (1 - abs(x - column))
        * _get_pixel(pixels, row, column, border)
        for row, column in neighbours
    )


def resize(pixels, scale):
    ys, xs = (
        [(n + 0.5) / scale - 0.5 for n in range(round(length * scale))]
        for length in pixels.shape[:2]
    )
    return np.array(
        [[_interpolate_bilinear(pixels, x, y, "nearest") for x in xs] for y in ys]
    )


def warp(pixels, matrix, interpolation, border):
    inverse = np.linalg.inv(matrix)
    warped = np.zeros_like(pixels)
    for row, column in np.ndindex(pixels.shape[:2]):
        x, y, _ = inverse @ (column, row, 1)
        nearest = _get_pixel(pixels, round(y), round(x), border)
        value = (
            _interpolate_bilinear(pixels, x, y, border)
            if interpolation == "linear"
            else nearest
        )
        warped[row, column] = value.round()
    return warped


def adjust(pixels, contrast, brightness, hue, saturation):
    def round_half_up(value):
        return math.floor(value + 0.5 + 1e-9)

    def clip_to_uint8(value):
        return int(min(max(value, 0), 255))

    means = pixels.mean(axis=(0, 1))
    adjusted = np.zeros_like(pixels)
    for index in np.ndindex(pixels.shape[:2]):
        values = pixels[index].tolist()
        if contrast:
            values = [
                clip_to_uint8((value - mean) * contrast + mean)
                for value, mean in zip(values, means)
            ]
        if brightness:
            values = [clip_to_uint8(value + 255 * brightness) for value in values]
        if hue or saturation:
            h, s, v = colorsys.rgb_to_hsv(*reversed(values))
            h, s = int(
                (round_half_up(180 * h) % 180 + 180 * (hue or 0)) % 180
            ), clip_to_uint8(round_half_up(255 * s) * (saturation or 1))
            values = [
                round_half_up(value)
                for value in reversed(colorsys.hsv_to_rgb(h / 180, s / 255, v))
            ]
        adjusted[index] = values
    return adjusted


def compute_pixel_stats(pixels, prefix):
    height, width, _ = pixels.shape
    values = abs(pixels.astype(float))
    weights = np.outer(np.arange(1, height + 1), np.arange(1, width + 1))[
        :, :, None
    ] / (height * width)
    return {
        **dict(zip((f"{prefix}_{c}" for c in "bgr"), values.mean(axis=(0, 1)))),
        "moment": (values * weights).mean(),
    }
