"""Read raw files into DataFrames. Paths are relative to the input folder, as in the standard tables.

Executors list and open the files directly. Folders accessible only through Spark's connectors fall back to the
``binaryFile`` source, which lists files on the driver, reads them in full, and skips all names that start with an
underscore.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boxwright.filesystem import Location
from boxwright.functions.sql import exprs, literal, named
from boxwright.imaging.probing import READ_WINDOW_BYTES, read_compact_header
from boxwright.imaging.rows import Row
from boxwright.plans.lookups import materialize_small_side, materialize_lookup
from boxwright.plans.ordered import over
from boxwright.plans.shaping import task_count
from boxwright.plans.tasks import flat_map_rows
from boxwright.plans.workspace import materialize
from boxwright.sources.listing import IGNORED_PATH_PATTERN, list_files
from boxwright.task_files import TaskFolder

_SCHEME_AND_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"
_BYTES_PER_TASK = 2**27
# Estimates for partition sizing: the cost of opening a file, in bytes, and the file size to assume when it is unknown.
_FILE_OPEN_COST_BYTES = 2**15
_DEFAULT_FILE_SIZE_BYTES = 2**17


def _relative_path_expr(
    spark: SparkSession, folder: str, uri_expr: str = "_metadata.file_path"
) -> str:
    root = Location(spark, folder).absolute_path.rstrip("/")
    path_expr = f"url_decode(replace(regexp_replace({uri_expr}, {literal(_SCHEME_AND_HOST)}, ''), '+', '%2B'))"
    return f"substring({path_expr}, {len(root) + 2})"


def read_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read ``path``, ``modified_at`` and binary ``content`` of matching files, recursing into matching folders.

    Empty files are included. Raises an error if the pattern matches nothing.
    """
    if not (task_folder := TaskFolder.at(spark, folder)):
        return _read_files_with_spark(spark, folder, pattern)
    return _read_files_in_tasks(
        list_matching_files(spark, folder, pattern),
        task_folder,
        "size",
        _read_whole_file,
    ).drop("size")


def read_manifest_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Add the file ``content`` to each row of a batch or streaming manifest, whose ``path`` is relative to the folder.

    Opens only the referenced files, without listing the folder. Rows whose file does not exist are dropped.
    """
    spark = manifest.sparkSession
    if not (task_folder := TaskFolder.at(spark, folder)):
        files = _read_files_with_spark(spark, folder, "*").drop("modified_at")
        return files.join(
            manifest if manifest.isStreaming else materialize_small_side(manifest),
            "path",
        )
    return _read_files_in_tasks(
        manifest, task_folder, str(_DEFAULT_FILE_SIZE_BYTES), _read_whole_file
    )


def read_headers(
    spark: SparkSession, folder: str, files: str | DataFrame = "*"
) -> DataFrame:
    """Read only image headers, for a pattern (as in ``read_files``) or a manifest (as in ``read_manifest_files``).

    ``content`` contains only what ``read_header_sizes`` needs, and ``bytes_read`` is the number of bytes read to get it.
    """
    is_pattern = isinstance(files, str)
    if not (task_folder := TaskFolder.at(spark, folder)):
        full_files = (
            read_files(spark, folder, files)
            if is_pattern
            else read_manifest_files(files, folder)
        )
        return full_files.withColumns(exprs(bytes_read="bigint(length(content))"))
    manifest = (
        list_matching_files(spark, folder, files).drop("size") if is_pattern else files
    )
    return _read_files_in_tasks(
        manifest,
        task_folder,
        str(READ_WINDOW_BYTES),
        _read_header,
        "content binary, bytes_read bigint",
    )


def read_ranges(ranges: DataFrame, folder: TaskFolder, length: int) -> DataFrame:
    """Add a ``content`` column with up to ``length`` bytes read at offset ``start`` of each row's ``path``."""
    return _read_files_in_tasks(
        ranges,
        folder,
        str(length),
        lambda file, row: {"content": _read_range(file, row["start"], length)},
    )


def list_matching_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Run ``list_files`` on an executor-accessible folder. Raises ``FileNotFoundError`` if nothing matches."""
    files = list_files(spark, TaskFolder.at(spark, folder), pattern)
    root = Location(spark, folder)
    if files.isEmpty() and not (
        root.exists() if pattern == "*" else root.glob(pattern)
    ):
        raise FileNotFoundError(f"{folder} holds no {pattern}")
    return files


def _read_files_in_tasks(
    manifest: DataFrame,
    folder: TaskFolder,
    size_expr: str,
    read_fn: Callable[[pa.NativeFile, Row], Row],
    schema: str = "content binary",
) -> DataFrame:
    """Add the columns that ``read_fn`` returns for each ``path``, sizing partitions by the byte estimate ``size_expr``."""

    def read_file(row: Row) -> Iterator[Row]:
        path = folder.resolve(row["path"])
        try:
            file = folder.files.open_input_file(path)
        except (OSError, pa.ArrowInvalid):
            if folder.holds_file(path):
                raise
            return
        with file:
            yield read_fn(file, row)

    rows_with_path = manifest.filter("path IS NOT NULL")
    n_tasks = task_count(manifest)
    if not manifest.isStreaming:
        n_bytes = (
            rows_with_path.selectExpr(
                f"sum(bigint({size_expr}) + {_FILE_OPEN_COST_BYTES})"
            ).first()[0]
            or 0
        )
        n_tasks = max(
            min(n_tasks, n_bytes // _FILE_OPEN_COST_BYTES),
            math.ceil(n_bytes / _BYTES_PER_TASK),
            1,
        )
    return flat_map_rows(
        rows_with_path.repartition(n_tasks), read_file, schema, manifest.columns
    )


def _read_whole_file(file: pa.NativeFile, _: Row) -> Row:
    return {"content": file.read()}


def _read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    return file.read_at(length, offset) if offset < file.size() else b""


def _read_header(file: pa.NativeFile, _: Row) -> Row:
    read_sizes = []

    def read_window(offset: int, length: int) -> bytes:
        read_sizes.append(len(window := _read_range(file, offset, length)))
        return window

    return {"content": read_compact_header(read_window), "bytes_read": sum(read_sizes)}


def _read_files_with_spark(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    scan = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(f"{folder}/{pattern}")
    )
    non_empty_files = _select_file_columns(scan, folder)
    # The scan skips empty files, but an empty label file still represents an image.
    indexed_files = _get_file_index(scan).select(
        *named(path=_relative_path_expr(spark, folder, "value"), content="X''")
    )
    files = non_empty_files.unionByName(
        indexed_files.join(non_empty_files, "path", "left_anti"),
        allowMissingColumns=True,
    )
    return files.filter(f"path NOT RLIKE {literal(IGNORED_PATH_PATTERN)}")


def _get_file_index(scan: DataFrame) -> DataFrame:
    """Return Spark's file index for a scan as a DataFrame, without transferring the paths from the JVM to Python."""
    jvm = scan.sparkSession._jvm
    paths = jvm.scala.runtime.ScalaRunTime.genericWrapArray(scan._jdf.inputFiles())
    java_dataset = scan.sparkSession._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), scan.sparkSession)


def _select_file_columns(scan: DataFrame, folder: str) -> DataFrame:
    return scan.select(
        *named(
            path=_relative_path_expr(scan.sparkSession, folder),
            modified_at="modificationTime",
        ),
        "content",
    )


def stream_files(
    spark: SparkSession, folder: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Stream the non-empty files under a folder, regardless of file age, with the same schema as ``read_files``."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return _select_file_columns(
        spark.readStream.load(folder, "binaryFile", schema, **options), folder
    )


def read_documents(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read each UTF-8 file as a single row of ``path`` and ``content``."""
    return read_files(spark, folder, pattern).selectExpr(
        "path", "string(content) AS content"
    )


def split_into_lines(documents: DataFrame) -> DataFrame:
    """Explode ``content`` into ``line`` and a 1-based ``line_no``. A trailing newline does not add an empty line."""
    lines_expr = r"IF(content = '', array(), split(regexp_replace(content, r'\r?\n\z', ''), r'\r?\n'))"
    lines = documents.selectExpr(
        "*", f"posexplode({lines_expr}) AS (line_no, line)"
    ).drop("content")
    return lines.withColumns(exprs(line_no="line_no + 1L"))


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read text files of any size as rows of ``file``, ``line_no`` and ``line``.

    Large files are read in parallel blocks. Lines are numbered within their block, and then offset by the number
    of lines in the file's preceding blocks.
    """
    position_cols = named(
        file=_relative_path_expr(spark, folder),
        block="_metadata.file_block_start",
        row="monotonically_increasing_id()",
    )
    lines = materialize(
        spark.read.text(f"{folder}/{pattern}").select(
            *position_cols, col("value").alias("line")
        )
    )
    blocks = lines.groupBy("file", "block").agg(
        *named(first_row="min(row)", n="count(*)")
    )
    offsets = blocks.select(
        "file",
        "block",
        *named(shift=f"sum(n) {over(['file'], ['block'])} - n - first_row + 1"),
    )
    return lines.join(materialize_lookup(offsets), ["file", "block"]).selectExpr(
        "file", "row + shift AS line_no", "line"
    )


def read_pictures(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as an image table. The format is detected from magic bytes when decoding."""
    return read_files(spark, folder).drop("modified_at")
