"""Distributed recursive file listing on the executors.

Spark's file sources list files on the driver, keep every path in its memory, and skip empty files. Here, each task
walks the tree from a start folder until its entry budget is exhausted, then returns the unvisited folders. These are
repartitioned for the next round, so a small tree needs one task and a large one uses the whole cluster. Paths are
kept in materialized tables.
"""

import fnmatch
import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import reduce

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from boxwright.imaging.rows import Row
from boxwright.plans.limits import Limits
from boxwright.plans.shaping import repartition_for_compute
from boxwright.plans.tasks import flat_map_rows
from boxwright.plans.workspace import materialize
from boxwright.task_files import TaskFolder

_ENTRY_SCHEMA = "path string, size bigint, modified_at timestamp, is_folder boolean"
# Opening a folder takes about as long as reading this many of its entries.
_OPEN_COST_IN_ENTRIES = 100
# Hidden files, and the marker, metadata and temporary files created by Hadoop and Spark writers.
IGNORED_PATH_PATTERN = (
    r"(^|/)(\.[^/]*|_SUCCESS|_temporary|_spark_metadata|[^/]*\._COPYING_)(/|$)"
)


def list_files(
    spark: SparkSession, folder: TaskFolder, pattern: str = "*"
) -> DataFrame:
    """List ``path``, ``size`` and ``modified_at`` of matching files, recursing into matching folders.

    Each segment of the glob pattern may use ``*``, ``?``, ``[...]`` and ``{a,b}``. Listing a single folder cannot be
    split across tasks, so use a manifest if one folder directly contains many millions of files.
    """
    segments = [
        _expand_braces(segment)
        for segment in pattern.split("/")
        if segment not in ("", ".")
    ]
    unvisited = spark.sql("SELECT '' AS start")
    listings = []
    entry_budget = Limits.of(unvisited).listed_files
    while not listings or not unvisited.isEmpty():
        frontier = repartition_for_compute(unvisited) if listings else unvisited
        listings.append(
            materialize(
                flat_map_rows(
                    frontier,
                    lambda row: _walk(folder, row["start"], segments, entry_budget),
                    _ENTRY_SCHEMA,
                )
            )
        )
        unvisited = listings[-1].filter("is_folder").selectExpr("path AS start")
    return reduce(DataFrame.union, listings).filter("NOT is_folder").drop("is_folder")


def _walk(
    folder: TaskFolder,
    start_path: str,
    segments: Sequence[list[str]],
    entry_budget: int,
) -> Iterator[Row]:
    pending_folders = [start_path]
    while pending_folders and entry_budget > 0:
        parent = pending_folders.pop()
        depth = parent.count("/") + 1 if parent else 0
        entries = _find_matching_entries(
            folder, parent, segments[depth] if depth < len(segments) else ["*"]
        )
        entry_budget -= _OPEN_COST_IN_ENTRIES + len(entries)
        for entry in entries:
            path = posixpath.join(parent, entry.base_name)
            if entry.type == fs.FileType.Directory:
                pending_folders.append(path)
            elif entry.is_file and depth + 1 >= len(segments):
                yield {
                    "path": path,
                    "size": entry.size,
                    "modified_at": entry.mtime,
                    "is_folder": False,
                }
    yield from ({"path": path, "is_folder": True} for path in pending_folders)


def _find_matching_entries(
    folder: TaskFolder, parent: str, patterns: list[str]
) -> list[fs.FileInfo]:
    """Return a folder's matching entries. If no pattern has wildcards, look them up directly to avoid a listing."""
    if not re.search(r"[*?\[]", "".join(patterns)):
        return folder.files.get_file_info(
            [folder.resolve(posixpath.join(parent, name)) for name in patterns]
        )
    name_regex = re.compile("|".join(map(fnmatch.translate, patterns)))
    entries = folder.files.get_file_info(
        fs.FileSelector(folder.resolve(parent), allow_not_found=True)
    )
    return [
        entry
        for entry in entries
        if name_regex.match(entry.base_name)
        and not re.match(IGNORED_PATH_PATTERN, entry.base_name)
    ]


def _expand_braces(segment: str) -> list[str]:
    if not (brace_match := re.search(r"\{([^{}]*)}", segment)):
        return [segment]
    expansions = (
        segment[: brace_match.start()] + choice + segment[brace_match.end() :]
        for choice in brace_match[1].split(",")
    )
    return list(
        dict.fromkeys(
            pattern for expansion in expansions for pattern in _expand_braces(expansion)
        )
    )
