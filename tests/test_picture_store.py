"""Tests for ingesting images of any format from a directory, table or stream, and storing them to avoid shuffles."""

import hashlib
import shutil

import numpy as np
import pyarrow as pa
import pytest

from boxwright.imaging import png
from boxwright.jobs import ingestion
from boxwright.jobs import pictures as jobs
from boxwright.operators import pictures
from boxwright.sources.tables import CLASS_FILE, SCHEMAS
from tests import plain_readers
from tests.support import (
    NOON,
    assert_same_rows,
    encode_image,
    get_exchanged_columns,
    make_df,
    read_table_rows,
    collect_tuples,
    write_files,
    write_tables,
)

PIXELS = np.random.default_rng(0).integers(0, 256, (30, 40, 3), np.uint8)
FILE_SCHEMA = "path string, content binary"
LINES = {
    "train": [
        *["a.png,0,0,40,30,Cap"] * 2,
        "a.png,0,0,41,30,Cap",
        f"b c.jpg,{-(2**63)},0,5,5,Cap",
        "bad line",
    ],
    "val": [
        "a.png,1,1,9,9,Cap",
        "b c.jpg,1,1,9,9,Cap",
        "cut.jpg,1,1,9,9,Cap",
        "empty.png,1,1,9,9,Cap",
        "gone,,,,,",
    ],
}


@pytest.fixture(scope="module")
def jpeg(spark):
    return encode_image(spark, "jpg", PIXELS)


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with auto-broadcast joins and AQE disabled, and more shuffle partitions than buckets."""
    session = spark.newSession()
    for name, value in {
        "adaptive.enabled": False,
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 6,
    }.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_corrupt_files_do_not_fail_the_job(spark, jpeg):
    # Deliberately corrupted: truncated, scrambled, or with headers that declare billions of pixels.
    size_offset = jpeg.index(b"\xff\xc0") + 5
    bitmap = encode_image(spark, "bmp", PIXELS)
    contents = [
        None,
        b"",
        b"BM",
        b"GIF89a",
        b"\xff\xd8",
        jpeg[:-2],
        jpeg[:size_offset],
        jpeg[: size_offset + 4] + bytes(9) + jpeg[-2:],
    ]
    contents += [
        jpeg[:size_offset] + b"\xfd\xe8" * 2 + jpeg[size_offset + 4 :],
        bitmap[:18] + b"\0\0\0\x80" * 2 + bitmap[26:],
    ]
    images_df = pictures.read_images(
        make_df(spark, "path int, content binary", enumerate(contents))
    )
    assert collect_tuples(images_df, "readable", "pixels") == [(False, None)] * len(
        contents
    )


def test_arrow_batches_of_decoded_pixels_have_bounded_size(spark):
    large_jpeg = encode_image(spark, "jpg", np.zeros((1000, 1000, 3), np.uint8))
    decoded_df = pictures.prepare_pixel_input(
        make_df(spark, FILE_SCHEMA, [("a", large_jpeg)] * 50).coalesce(1)
    )
    sizes = decoded_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    sizes = [size for (size,) in collect_tuples(sizes)]
    assert sum(sizes) > 150e6 and max(sizes) < 75e6


def test_joining_small_metadata_to_unbucketed_scan_does_not_shuffle_content(
    spark, small, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    assert "content" not in get_exchanged_columns(jobs.warp_images(session, small))


def test_sample_dataset_ingestion_matches_python_reference(spark, small):
    [classes] = (
        row["content"]
        for row in read_table_rows(small, "meta_files")
        if row["path"] == CLASS_FILE
    )
    files = {
        row["path"]: row["content"] for row in read_table_rows(small, "image_files")
    }
    boxes_by_image = {}
    for line in plain_readers.parse_csv_dataset(
        read_table_rows(small, "csv_lines"), classes
    )[0]:
        boxes_by_image.setdefault((line["split"], line["path"]), []).extend(
            [line] if line["box_no"] else []
        )
    expected = []
    for (split, path), boxes in boxes_by_image.items():
        content = files.get(path, b"")
        [pixels], row = png.decode_all([content]), dict.fromkeys(
            ["width", "height", "n_valid", "pixels_sha256"]
        )
        row["status"] = "no_header" if path in files else "missing"
        if content.startswith(png.SIGNATURE) and len(content) >= 33:
            width, height = int.from_bytes(content[16:20]), int.from_bytes(
                content[20:24]
            )
            n_valid = sum(
                min(b["x1"], b["y1"]) >= 0 and b["x2"] <= width and b["y2"] <= height
                for b in boxes
            )
            row |= {
                "status": "unreadable",
                "width": width,
                "height": height,
                "n_valid": n_valid,
            }
        if pixels is not None:
            row |= {"status": "ok", "pixels_sha256": hashlib.sha256(pixels).hexdigest()}
        expected.append({"split": split, "path": path, "n_boxes": len(boxes), **row})
    assert_same_rows(ingestion.ingest_picture_dataset(spark, small), expected)


@pytest.fixture(scope="module")
def labelled(spark, jpeg, tmp_path_factory):
    """Write a synthetic CSV dataset as standard tables, with a copy of its images in a directory."""
    data_dir = tmp_path_factory.mktemp("labelled")
    files = {
        "a.png": png.encode(PIXELS),
        "b c.jpg": jpeg,
        "cut.jpg": jpeg[:-99],
        "empty.png": b"",
        "other.jpg": jpeg,
    }
    write_files(data_dir / "files/data", files)
    write_tables(
        data_dir,
        meta_files=[(CLASS_FILE, "Cap,3")],
        csv_lines=[
            (f"data/{split}.csv", n, split, line)
            for split in LINES
            for n, line in enumerate(LINES[split], 1)
        ],
        image_files=[
            (f"data/{name}", NOON, content) for name, content in files.items()
        ],
    )
    return data_dir


@pytest.mark.parametrize("origin", ["table", "folder", "stream"])
def test_ingestion_is_consistent_across_table_directory_and_stream_sources(
    spark, labelled, jpeg, tmp_path, origin
):
    for name in ("once", "again"):
        write_files(
            tmp_path / "inbox",
            {f"{name}.parquet": (labelled / "image_files.parquet").read_bytes()},
        )
    stream_df = spark.readStream.schema(SCHEMAS["image_files"]).parquet(
        str(tmp_path / "inbox")
    )
    source = {"table": None, "folder": str(labelled / "files"), "stream": stream_df}[
        origin
    ]
    result_df = ingestion.ingest_picture_dataset(
        spark, str(labelled), str(tmp_path / "out"), pictures=source
    )
    [(jpeg_digest,)] = collect_tuples(
        pictures.read_images(
            make_df(spark, FILE_SCHEMA, [("", jpeg)]), pictures.DIGEST
        ),
        "pixels_sha256",
    )
    assert collect_tuples(result_df) == [
        ("train", "data/a.png", "ok", 40, 30, 3, 2, hashlib.sha256(PIXELS).hexdigest()),
        ("train", "data/b c.jpg", "ok", 40, 30, 1, 0, jpeg_digest),
        ("val", "data/a.png", "ok", 40, 30, 1, 1, hashlib.sha256(PIXELS).hexdigest()),
        ("val", "data/b c.jpg", "ok", 40, 30, 1, 1, jpeg_digest),
        ("val", "data/cut.jpg", "unreadable", 40, 30, 1, 1, None),
        ("val", "data/empty.png", "no_header", None, None, 1, None, None),
        ("val", "data/gone", "missing", None, None, 0, None, None),
    ]
