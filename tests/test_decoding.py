"""Test that JPEG decoding matches Spark's image data source and avoids unnecessary copies."""

import time

import numpy as np
from pyspark.sql.functions import lit

from boxwright.functions import decoding
from boxwright.operators import pictures
from tests.support import encode_image, make_df, collect_tuples, write_files

PIXELS = np.random.default_rng(0).integers(0, 256, (31, 43, 3), np.uint8)
FILE_SCHEMA = "path string, content binary"


def test_jpeg_decoding_matches_spark_image_source_without_per_pixel_copy(
    spark, tmp_path, monkeypatch
):
    files = {
        "a.jpg": encode_image(spark, "jpg", PIXELS),
        "b.jpg": encode_image(spark, "jpg", PIXELS[:1, :7]),
    }
    source_df = spark.read.format("image").load(write_files(tmp_path, files))
    expected = collect_tuples(
        source_df.selectExpr("image.height", "image.width", "sha2(image.data, 256)")
    )

    null_image = lit(None).cast(source_df.schema["image"].dataType)
    monkeypatch.setattr(decoding, "_as_spark_decodes", lambda *_: null_image)
    decoded_df = pictures.read_images(
        make_df(spark, FILE_SCHEMA, files.items()), pictures.DIGEST
    )
    assert collect_tuples(decoded_df, "height", "width", "pixels_sha256") == expected


def test_frame_header_scan_does_not_copy_file_per_step(spark):
    # Synthetic input: a small image with 20 MB of trailing padding. Copying it at every step would total about 500 GB.
    content = encode_image(spark, "jpg", PIXELS) + bytes(20_000_000)
    sizes_df = pictures.read_header_sizes(
        make_df(spark, FILE_SCHEMA, [("a", content)]).repartition(2)
    )
    start_time = time.monotonic()
    assert collect_tuples(sizes_df, "height", "width") == [(31, 43)]
    assert time.monotonic() - start_time < 30
