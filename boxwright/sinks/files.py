"""Write plain files from the executors, for tools that read directories rather than tables."""

import os
import posixpath
import shutil
import uuid
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxwright.filesystem import Location
from boxwright.imaging.rows import Row
from boxwright.plans.shaping import repartition_for_compute, ensure_parallelism
from boxwright.plans.tasks import flat_map_rows
from boxwright.task_files import TaskFolder


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` under a new directory, and return the number of files.

    Each file is written atomically, so task retries are safe. A path that escapes the directory raises an error.
    """
    spark = files.sparkSession
    if Location(spark, folder).exists():
        raise FileExistsError(folder)
    target = TaskFolder.at(spark, folder)
    if not target:
        raise OSError(f"tasks cannot write to {folder}")
    Location(spark, folder).make_folder()

    def write_file(row: Row) -> Iterator[Row]:
        if {"", ".", ".."} & set(row["path"].split("/")):
            raise ValueError(f"{row['path']!r} is no plain path below the folder")
        parent = target.resolve(posixpath.dirname(row["path"]))
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
        target.files.create_dir(parent)
        with target.files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(row["content"] or b"")
        target.files.move(temp_path, target.resolve(row["path"]))
        yield {"is_written": True}

    input_df = ensure_parallelism(
        files.selectExpr("path", "binary(content) AS content")
    )
    return flat_map_rows(input_df, write_file, "is_written boolean").count()


def join_files(
    spark: SparkSession, chunks_by_target: Mapping[str, Sequence[str]]
) -> None:
    """Create each target file by concatenating its chunks in order. The chunk files may or may not be preserved.

    On a mounted file system, tasks copy the chunks to their offsets in parallel, and each copy is idempotent.
    Otherwise, concatenation is delegated to the file system; see ``Location.create_from``.
    """
    copies = []
    for target_path, chunk_paths in chunks_by_target.items():
        target, chunks = Location(spark, target_path), [
            Location(spark, path) for path in chunk_paths
        ]
        if not target.uri.startswith("file:"):
            target.create_from(chunks)
            continue
        if target.exists():
            raise FileExistsError(target_path)
        for chunk, offset in zip(
            chunks, accumulate((chunk.size for chunk in chunks), initial=0)
        ):
            copies.append(
                {
                    "target": target.absolute_path,
                    "piece": chunk.absolute_path,
                    "offset": offset,
                }
            )
    if copies:
        copies_df = repartition_for_compute(
            spark.createDataFrame(pa.Table.from_pylist(copies))
        )
        flat_map_rows(copies_df, _copy_in_place, "is_done boolean").count()


def _copy_in_place(copy: Row) -> Iterator[Row]:
    non_truncating_fd = os.open(copy["target"], os.O_WRONLY | os.O_CREAT, 0o666)
    with open(non_truncating_fd, "wb") as target, open(copy["piece"], "rb") as chunk:
        target.seek(copy["offset"])
        shutil.copyfileobj(chunk, target)
    yield {"is_done": True}
