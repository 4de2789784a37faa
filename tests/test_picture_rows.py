import tracemalloc

import numpy as np
import pyarrow as pa

from boxwright.imaging import png
from boxwright.imaging.rows import from_arrow_batches, with_pixels


def test_peak_memory_is_bounded_when_decoding_large_arrow_batch():
    content = png.encode(np.zeros((90, 120, 3), np.uint8))
    boxes = [{"outline": [300, 400, 500, 600]}] * 20
    batch = pa.record_batch(
        {"number": range(3000), "content": [content] * 3000, "boxes": [boxes] * 3000}
    )
    tracemalloc.start()
    try:
        actual = [
            (row["number"], pixels.shape)
            for pixels, row in with_pixels(from_arrow_batches([batch]))
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == [(number, (90, 120, 3)) for number in range(3000)]
    assert peak_bytes < 35e6
