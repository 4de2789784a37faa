import itertools
import math
import zlib

import numpy as np
import pytest

from boxwright.imaging import png
from tests.plain_pixels import encode_chunk, encode_png

CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
LAYOUTS = [
    (colour_type, depth)
    for colour_type in CHANNELS
    for depth in (8, 16)
    if (colour_type, depth) != (3, 16)
]
LAYOUTS += [(colour_type, depth) for colour_type in (0, 3) for depth in (1, 2, 4)]


def make_random_pixels(height, width, seed=0):
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3), np.uint8)


def make_random_png(colour_type, depth, rng):
    """Return a PNG with random size, filters and interlacing, and its expected decoded pixels."""
    shape = *rng.integers(1, 12, 2), CHANNELS[colour_type]
    samples = rng.integers(0, rng.choice([min(4, 2**depth), 2**depth]), shape)
    palette = make_random_pixels(1, 256)[0]
    filters = rng.integers(0, 5, rng.integers(1, 6)).tolist()
    content = encode_png(
        samples, colour_type, depth, filters, rng.random() < 0.5, palette.tobytes()
    )
    if colour_type == 3:
        return content, palette[samples[:, :, 0], ::-1]
    samples_8bit = samples >> 8 if depth == 16 else samples * 255 // (2**depth - 1)
    return (
        content,
        samples_8bit[:, :, [0, 0, 0] if colour_type in (0, 4) else [2, 1, 0]],
    )


@pytest.mark.parametrize("decoded_together", [1, 7, 1000])
def test_decodes_all_png_colour_types_and_bit_depths(decoded_together):
    rng = np.random.default_rng(decoded_together)
    for batch in itertools.batched(
        [make_random_png(*layout, rng) for layout in LAYOUTS * 30], decoded_together
    ):
        contents, expected = zip(*batch)
        np.testing.assert_equal(png.decode_all(contents), list(expected))


def test_corrupt_files_decode_to_none_without_affecting_valid_files():
    # Synthetic files, corrupted on purpose.
    valid_png = png.encode(make_random_pixels(4, 5))
    bad_length_pngs = [
        valid_png[:33]
        + encode_chunk(b"IDAT", zlib.compress(bytes(n)))
        + encode_chunk(b"IEND", b"")
        for n in (63, 65)
    ]
    corrupt_files = [
        *(valid_png[:length] for length in range(len(valid_png))),
        *bad_length_pngs,
        b"<html>not found</html>",
        valid_png[:50] + b"?" + valid_png[51:],
        encode_png(make_random_pixels(2, 2), 2, filters=[5]),
        encode_png(np.full((2, 2, 1), 9), 3, palette=bytes(6)),
        encode_png(np.zeros((2, 2, 1), int), 3),
        valid_png[:8]
        + encode_chunk(b"IHDR", b"\x7f\xff\xff\xff" * 2 + valid_png[24:29])
        + valid_png[33:],
    ]
    *corrupt_results, valid_result = png.decode_all([*corrupt_files, valid_png])
    assert all(pixels is None for pixels in corrupt_results)
    np.testing.assert_array_equal(valid_result, make_random_pixels(4, 5))
