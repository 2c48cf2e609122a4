"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def url(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        return sorted(name for name, _ in self._entries())

    def first_child(self) -> str | None:
        """Return an arbitrary name from ``children``, if any, without fetching every name."""
        return next((name for name, _ in self._entries()), None)

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each non-hidden file."""
        for name, status in self._entries():
            if status.isDirectory():
                yield from (
                    (f"{name}/{subpath}", size)
                    for subpath, size in (self / name).files()
                )
            else:
                yield name, status.getLen()

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"could not create {target.path}; is a second writer running?"
            )

    def write_lines(self, lines: Iterable[str]) -> None:
        """Create a small text file."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write("\n".join(lines).encode())

    def read_lines(self) -> list[str]:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode().split("\n")

    def publish(
        self, rows: DataFrame, file_format: str = "parquet", **options: str
    ) -> None:
        """Atomically write ``rows`` to a new directory at this path.

        Rows are written to a hidden sibling staging directory, which is then renamed. A failed
        attempt leaves only the staging directory, so nothing needs to be overwritten or deleted.
        """
        parent = self.path.rpartition("/")[0]
        staging_dir = Location(self.spark, f"{parent}/_staged-{uuid.uuid4().hex}")
        rows.write.format(file_format).options(**options).save(staging_dir.path)
        staging_dir.move_to(self)

    def _entries(self) -> Iterator[tuple]:
        if not self.exists():
            return
        for status in self._files.listStatus(self._path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status


@contextmanager
def temporary_folder(parent: Location) -> Iterator[Location]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    temp_dir = parent / f"temporary-{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        temp_dir._files.delete(temp_dir._path, True)
