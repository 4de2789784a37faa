"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that Spark can read."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop
        self._hadoop_path = self._hadoop.fs.Path
        unqualified_path = self._hadoop_path(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or host."""
        return self._path.toUri().getPath()

    @property
    def name(self) -> str:
        """The fully qualified path, as accepted by Spark readers and writers."""
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._path.toUri().toASCIIString()

    @property
    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match the glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(self._path, pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        with self._created() as stream:
            stream.write(content)

    def create_copy(self, *sources: "Location") -> None:
        """Create a file by concatenating the sources, streaming them through a small buffer in the JVM."""
        with self._created() as output_stream:
            for source in sources:
                with closing(source._files.open(source._path)) as input_stream:
                    self._hadoop.io.IOUtils.copyBytes(
                        input_stream, output_stream, 2**20
                    )

    def create_from(self, parts: Sequence["Location"]) -> None:
        """Create a file by concatenating part files from the same directory.

        HDFS relinks the blocks, which removes the part files. File systems without concat support fall back to copying.
        """
        first_part, *remaining_parts = parts
        if not (
            remaining_parts
            and self._files.hasPathCapability(
                first_part._path, "fs.capability.paths.concat"
            )
        ):
            self.create_copy(*parts)
            return
        paths = SparkContext._gateway.new_array(self._hadoop_path, len(remaining_parts))
        for index, part in enumerate(remaining_parts):
            paths[index] = part._path
        self._files.concat(first_part._path, paths)
        self._take_over(first_part._path)

    @contextmanager
    def _created(self) -> Iterator[JavaObject]:
        temp_path = self._path.suffix(".unfinished")
        with closing(self._files.create(temp_path, False)) as stream:
            yield stream
        self._take_over(temp_path)

    def _take_over(self, source_path: JavaObject) -> None:
        if self.exists():
            raise FileExistsError(self.name)
        if not self._files.rename(source_path, self._path):
            raise OSError(f"could not create {self.name}")

    def move_into(self, folder: "Location") -> None:
        """Atomically move this file or directory into ``folder``."""
        if not self._files.rename(
            self._path, self._hadoop_path(folder._path, self._path.getName())
        ):
            raise OSError(f"could not move {self._path.toString()}")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove_on_exit(self) -> Callable[[], None]:
        """Mark this newly created path for deletion on application exit, and return a callback to delete it early."""
        self._files.deleteOnExit(self._path)

        def remove_now() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return remove_now
