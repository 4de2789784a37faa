"""Test the image jobs on synthetic files against per-pixel reference implementations."""

import hashlib
import itertools
import json
import math
import os

import numpy as np
import pytest
from boxwright.imaging import png
from boxwright.jobs import pictures as jobs
from boxwright.operators import pictures
from boxwright.operators.resizing import SideLimits
from boxwright.sources.files import read_files, read_pictures
from tests import plain_pixels
from tests.support import (
    make_df,
    read_table_rows,
    collect_tuples,
    write_files,
)

SIDE_LIMITS = SideLimits(15, 24)
RED = (20, 30, 230)


def make_speckled_image(height, width):
    pixels = np.random.default_rng(height).integers(
        60, 160, (height, width, 3), np.uint8
    )
    pixels[height // 2 :, width // 2 :] = RED
    return pixels


PIXELS = {
    1: make_speckled_image(10, 12),
    2: make_speckled_image(13, 9),
    3: make_speckled_image(8, 20),
    4: make_speckled_image(9, 9),
}
CONTENTS = {
    n: plain_pixels.encode_png(pixels[:, :, ::-1], 2) for n, pixels in PIXELS.items()
}
CONTENTS |= {5: CONTENTS[1][:60], 6: b""}
DECLARED_SIZES = {1: (12, 10), 2: (13, 9), 3: (None, 8), 5: (12, 10), 6: (5, 5)}
AUGMENTATIONS = {
    1: (0.31, 0.13, -0.21, 0.17, 1.13, 0.81, True, False, 1.2, -0.1, 0.3, 0.7),
    2: (0, 0, 0, 0, 0, 1, False, False, None, 0.2, 0, None),
    5: (0, 0, 0, 0, 1, 1, True, False, None, None, None, None),
}


def get_image_size(pixels):
    return {"height": pixels.shape[0], "width": pixels.shape[1]}


def test_decoded_sample_images_match_jvm_decoder(spark, small, tmp_path):
    folder = write_files(
        tmp_path,
        {
            f"{n}.png": row["content"]
            for n, row in enumerate(read_table_rows(small, "image_files"))
        },
    )
    # The JVM gamma-corrects greyscale images with alpha (colour type 4), so those cannot be compared.
    files_df = read_files(spark, folder).filter(
        "length(content) > 0 AND substring(content, 26, 1) != X'04'"
    )
    jvm_images_df = (
        spark.read.format("image")
        .load(folder)
        .selectExpr("substring_index(image.origin, '/', -1) AS path", "image.*")
    )
    jvm_decoded_df = jvm_images_df.selectExpr(
        "*", "IF(width > 0, data, NULL) AS pixels"
    ).join(files_df, "path", "left_semi")
    actual = collect_tuples(pictures.read_images(files_df, pictures.DIGEST))
    assert len(actual) > 80
    assert actual == collect_tuples(
        pictures.read_images(jvm_decoded_df, pictures.DIGEST)
    )


def test_reads_directory_with_mixed_png_and_jpeg_files(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {"deep/a b.png": CONTENTS[1], "empty.jpg": b"", "page.jpg": b"<html></html>"},
    )
    jvm = spark._jvm
    for name, image_type in (
        ("colour 1.jpg", "TYPE_3BYTE_BGR"),
        ("grey.jpg", "TYPE_BYTE_GRAY"),
    ):
        image = jvm.java.awt.image.BufferedImage(
            1, 2, getattr(jvm.java.awt.image.BufferedImage, image_type)
        )
        for row in range(2):
            image.getRaster().setSample(0, row, 0, 200)
        jvm.javax.imageio.ImageIO.write(
            image, "jpg", jvm.java.io.File(f"{folder}/{name}")
        )
    decoded = dict(
        collect_tuples(
            pictures.read_images(read_pictures(spark, folder)), "path", "pixels"
        )
    )
    assert list(decoded.pop("colour 1.jpg")) == pytest.approx([0, 0, 200] * 2, abs=3)
    assert decoded == {
        "deep/a b.png": PIXELS[1].tobytes(),
        "grey.jpg": bytes([200] * 6),
        "empty.jpg": None,
        "page.jpg": None,
    }


def test_format_is_detected_from_content_not_extension(spark, tmp_path):
    java = spark._jvm.java
    image = java.awt.image.BufferedImage(
        400, 300, java.awt.image.BufferedImage.TYPE_3BYTE_BGR
    )
    spark._jvm.javax.imageio.ImageIO.write(
        image, "jpg", java.io.File(str(tmp_path / "whole.jpg"))
    )
    jpeg = (tmp_path / "whole.jpg").read_bytes()
    # These files are deliberately misnamed or truncated.
    files = {
        "a.png": jpeg,
        "b.Jpg": jpeg,
        "c": jpeg,
        "cut.jpg": jpeg[: len(jpeg) // 2],
        "png.jpg": CONTENTS[1],
    }
    from_files_df = pictures.read_images(
        read_pictures(spark, write_files(tmp_path, files)), None
    )
    assert collect_tuples(from_files_df, "path", "width", "problem") == [
        *((name, 400, None) for name in ("a.png", "b.Jpg", "c")),
        ("cut.jpg", None, "damaged"),
        ("png.jpg", 12, None),
        ("whole.jpg", 400, None),
    ]
    from_column_df = pictures.read_images(
        make_df(spark, "path string, content binary", files.items()), None
    )
    assert [row[1] for row in collect_tuples(from_column_df, "path", "problem")] == [
        None
    ] * 3 + ["damaged", None]


def test_jpeg_size_parsing_skips_segments_before_frame_header(spark):
    # Synthetic headers: a comment containing a fake frame header, a Huffman table, a fill byte, then the real frame.
    frame_header = bytes.fromhex("ffc2 000b 08 01e0 0280 01 011100")
    header = (
        bytes.fromhex("ffd8 fffe 000b ffc0 0011 08 0001 0001 ffc4 0003 00 ff")
        + frame_header
    )
    padded_header = (
        header[:2] + bytes.fromhex("fffe 0002") * 2000 + b"\xff" * 3000 + frame_header
    )
    contents = {
        "whole": header,
        "cut": header[:20],
        "png": CONTENTS[1],
        "wordy": padded_header,
    }
    files_df = make_df(spark, "path string, content binary", contents.items())
    sizes = collect_tuples(
        pictures.read_header_sizes(files_df), "path", "width", "height"
    )
    assert sizes == [
        ("cut", None, None),
        ("png", 12, 10),
        ("whole", 640, 480),
        ("wordy", 640, 480),
    ]
