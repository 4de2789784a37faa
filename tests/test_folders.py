"""Tests for listing, reading and writing directories on the executors."""

import json
import os

import numpy as np
import pytest
from pyspark.errors import PythonException

from boxwright.filesystem import Location
from boxwright.imaging import png
from boxwright.imaging.probing import READ_WINDOW_BYTES
from boxwright.jobs import evaluation
from boxwright.operators.pictures import read_header_sizes
from boxwright.sinks import coco_results
from boxwright.sinks.files import join_files, write_files
from boxwright.sources.files import read_files, read_headers
from tests import support
from tests.support import (
    encode_image,
    make_df,
    make_hadoop_only_uri,
    new_session_with_limits,
    collect_tuples,
)

FILE_TREE = {
    "top.txt": b"1",
    "a/labels/é +%20#?.txt": b"22",
    "a/labels/empty.txt": b"",
    "a/labels/deep/er/x.gz": b"not packed",
    "a/images/x.png": b"4444",
    "b/labels/y.txt": b"55555",
    "c/labels": b"a file",
}
FILE_SCHEMA = "path string, content binary"


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    folder = tmp_path_factory.mktemp("folders") / "my données"
    support.write_files(
        folder,
        FILE_TREE
        | {"a/labels/.hidden": b"", "a/_SUCCESS": b"", "_temporary/part": b""},
    )
    return folder


@pytest.mark.parametrize(
    ("pattern", "wanted"),
    [
        ("*", range(7)),
        ("*/labels", [1, 2, 3, 5, 6]),
        ("{a,b}/l[a-z]bel?/*.txt", [1, 2, 5]),
        ("top.txt", [0]),
    ],
)
def test_glob_matches_files_and_reads_directories_recursively(
    spark, tree, pattern, wanted
):
    files_df = read_files(spark, str(tree), pattern)
    assert collect_tuples(files_df, "path", "content") == sorted(
        [*FILE_TREE.items()][n] for n in wanted
    )


def test_listing_finds_all_files_when_tasks_hit_listing_limit(spark, tree):
    os.utime(tree / "top.txt", (1000, 1000))
    files_df = read_files(new_session_with_limits(spark, listed_files=1), str(tree))
    assert collect_tuples(files_df, "path", "content") == sorted(FILE_TREE.items())
    assert collect_tuples(
        files_df.filter("unix_seconds(modified_at) = 1000"), "path"
    ) == [("top.txt",)]
    assert "binaryFile" not in files_df._jdf.queryExecution().optimizedPlan().toString()


def test_hadoop_only_uri_returns_same_rows(spark, tree):
    assert collect_tuples(
        read_files(spark, make_hadoop_only_uri(spark, tree)), "path", "content"
    ) == sorted(FILE_TREE.items())


def test_unmatched_glob_raises_but_empty_directory_does_not(spark, tmp_path):
    (tmp_path / "labels").mkdir()
    assert (
        read_files(spark, str(tmp_path), "labels").isEmpty()
        and read_files(spark, f"{tmp_path}/labels").isEmpty()
    )
    with pytest.raises(FileNotFoundError, match="lables"):
        read_files(spark, str(tmp_path), "lables")


def test_image_sizes_are_read_from_headers_only(spark, tmp_path):
    noise = np.random.default_rng(0).integers(0, 256, (300, 400, 3), np.uint8)
    jpeg = encode_image(spark, "jpg", noise)
    # 2 MB of synthetic metadata, with a fake frame header in every segment.
    metadata = (
        b"\xff\xe1\xff\xff" + bytes.fromhex("ffc0 0011 08 0001 0001").ljust(65533)
    ) * 30
    files = {
        "a.png": png.encode(noise),
        "a.jpg": jpeg,
        "rich.jpg": jpeg[:2] + metadata + b"\xff" * 5 + jpeg[2:],
    }
    frame_offset = jpeg.index(b"\xff\xc0")
    files |= {
        f"cut {n}.jpg": jpeg[:n]
        for n in (0, 1, 3, 9, frame_offset + 8, frame_offset + 9)
    }
    files |= {
        "cut.png": files["a.png"][:32],
        "lost.jpg": files["rich.jpg"][:99_999],
        "page": b"<html>" * 9999,
    }
    headers_df = read_headers(spark, support.write_files(tmp_path, files))
    sizes = collect_tuples(read_header_sizes(headers_df))
    assert sizes == collect_tuples(
        read_header_sizes(make_df(spark, FILE_SCHEMA, files.items()))
    )
    assert [row[1:3] for row in sizes if row[1]] == [(400, 300)] * 4
    bytes_read = dict(collect_tuples(headers_df, "path", "bytes_read"))
    assert (
        bytes_read.pop("rich.jpg") <= 31 * READ_WINDOW_BYTES
        and max(bytes_read.values()) <= 2 * READ_WINDOW_BYTES
    )


def test_write_files_round_trips_and_rejects_overwrite_and_path_traversal(
    spark, tmp_path
):
    assert write_files(
        make_df(spark, FILE_SCHEMA, FILE_TREE.items()), str(tmp_path / "new")
    ) == len(FILE_TREE)
    assert collect_tuples(
        read_files(spark, str(tmp_path / "new")), "path", "content"
    ) == sorted(FILE_TREE.items())
    with pytest.raises(FileExistsError):
        write_files(make_df(spark, FILE_SCHEMA, []), str(tmp_path / "new"))
    with pytest.raises(PythonException, match="no plain path"):
        write_files(
            make_df(spark, FILE_SCHEMA, [("../outside", b"")]), str(tmp_path / "other")
        )


def test_uses_native_concat_when_filesystem_supports_it(spark, tmp_path):
    folder = support.write_files(tmp_path, {"0": "[1", "1": ",2", "2": "]"})
    target = Location(spark, f"{folder}/whole")
    target._files = target._files.getRawFileSystem()
    target.create_from([Location(spark, f"{folder}/{n}") for n in range(3)])
    assert not (tmp_path / "0").exists() and (tmp_path / "whole").read_text().endswith(
        ",2]"
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_json_array_is_written_in_parallel_and_concatenated_in_order(
    spark, small, tmp_path, monkeypatch, is_mounted
):
    session, part_counts = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 12)

    def join_files_spy(spark, parts_by_target):
        part_counts.extend(
            len(parts) for target, parts in parts_by_target.items() if spark is session
        )
        join_files(spark, parts_by_target)

    monkeypatch.setattr(coco_results, "join_files", join_files_spy)
    output_dir = str(tmp_path) if is_mounted else make_hadoop_only_uri(spark, tmp_path)
    row_counts = dict(
        collect_tuples(
            evaluation.export_coco_arrays(session, small, output_dir)
            .groupBy("epoch")
            .count()
        )
    )
    assert len(part_counts) == len(row_counts) and min(part_counts) >= 5
    for epoch, count in row_counts.items():
        [file] = tmp_path.glob(f"v00001/arrays/epoch={epoch}/*/[!.]*")
        sort_keys = [
            (record["image_id"], -record["score"])
            for record in json.loads(file.read_text())
        ]
        assert len(sort_keys) == count and sort_keys == sorted(sort_keys)
