"""Direct folder access from tasks through Arrow file systems, so that file names never go through the driver."""

import errno
import logging
import posixpath
import re
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from boxwright.filesystem import Location


@dataclass(frozen=True)
class TaskFolder:
    """A folder on a mounted file system, HDFS or an object store. Each task opens its own connection."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TaskFolder | None":
        """Resolve a Spark path to a ``TaskFolder``, or return ``None`` if only Spark's connectors can open it."""
        uri = re.sub("^s3[an]:", "s3:", Location(spark, folder).uri)
        try:
            cls(uri).files.get_file_info(cls(uri).root)
        except (pa.ArrowException, OSError) as exc:
            logging.getLogger(__name__).warning(
                "tasks cannot open %s by themselves: %s", folder, exc
            )
            return None
        return cls(uri)

    @property
    def files(self) -> fs.FileSystem:
        return self._connection[0]

    @property
    def root(self) -> str:
        return self._connection[1]

    def resolve(self, path: str) -> str:
        """Resolve ``path`` against the folder's root. Absolute paths are returned unchanged."""
        return posixpath.join(self.root, path)

    def holds_file(self, resolved_path: str) -> bool:
        """Return whether the file exists. Paths that are invalid or too long for the file system count as missing."""
        try:
            return self.files.get_file_info(resolved_path).is_file
        except pa.ArrowInvalid:
            return False
        except OSError as exc:
            if exc.errno != errno.ENAMETOOLONG:
                raise
            return False

    @cached_property
    def _connection(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)
