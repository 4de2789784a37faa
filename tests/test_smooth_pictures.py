import numpy as np
import pytest

from boxwright.imaging import png


@pytest.mark.parametrize("shape", [(1, 1, 3), (1, 9, 3), (9, 1, 3), (17, 23, 3)])
def test_png_row_delta_encoding_is_lossless(shape):
    pixels = np.random.default_rng(0).integers(0, 256, shape, np.uint8)
    assert np.array_equal(png.decode_all([png.encode(pixels, smooth=True)])[0], pixels)
