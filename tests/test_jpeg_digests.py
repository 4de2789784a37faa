"""Test that images decoded by Spark are hashed in the JVM, without copying their pixels to Python."""

import hashlib

import numpy as np

from boxwright.imaging import png
from boxwright.operators import pictures
from tests.support import encode_image, make_df, collect_tuples

PIXELS = np.random.default_rng(0).integers(0, 256, (31, 43, 3), np.uint8)
FILE_SCHEMA = "path string, content binary"


def test_jpeg_digest_and_size_do_not_transfer_pixels_to_python(spark):
    files_df = make_df(
        spark, FILE_SCHEMA, [("a.jpg", encode_image(spark, "jpg", PIXELS))]
    )
    digest = hashlib.sha256(pictures.read_images(files_df).first().pixels).hexdigest()
    digest_stub = pictures.DIGEST._replace(
        emit=lambda _: {"pixels_sha256": "the pixels reached Python"}
    )
    assert collect_tuples(pictures.read_images(files_df, digest_stub)) == [
        ("a.jpg", True, None, 31, 43, digest)
    ]
    assert collect_tuples(pictures.read_images(files_df, None)) == [
        ("a.jpg", True, None, 31, 43)
    ]


def test_digest_matches_pixel_sha256_for_every_format(spark):
    contents = {
        fmt: encode_image(spark, fmt, PIXELS) for fmt in ("jpg", "bmp", "gif")
    } | {"png": png.encode(PIXELS)}
    # Add two synthetic invalid files: one truncated and one empty.
    files_df = make_df(
        spark,
        FILE_SCHEMA,
        (contents | {"cut": contents["jpg"][:700], "empty": b""}).items(),
    )
    expected_df = pictures.read_images(files_df).selectExpr(
        "* EXCEPT (pixels)", "sha2(pixels, 256)"
    )
    assert collect_tuples(
        pictures.read_images(files_df, pictures.DIGEST)
    ) == collect_tuples(expected_df)
