"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

# The fixed schema of Spark's binaryFile source, which opens a file only if the content column is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_names: set[str] = set()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def create_temporary(self) -> None:
        """Create the directory, which must not exist yet, and mark it for deletion when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._at(""))

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def note_as_own(self, names: Iterable[str]) -> None:
        """Register entries created by the caller as owned. Only owned entries can be deleted."""
        self._own_names.update(names)

    def discard_if_own(self, name: str) -> None:
        """Delete an entry if it is registered as owned by this instance; otherwise do nothing."""
        if name in self._own_names:
            self._own_names.remove(name)
            self._fs.delete(self._at(name), True)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in matches
        )

    def files(self, name: str = "") -> Iterator[str]:
        """Recursively yield the relative paths of all files under a directory."""
        for status in self._fs.listStatus(self._at(name)):
            entry = f"{name}/{status.getPath().getName()}".lstrip("/")
            yield from self.files(entry) if status.isDirectory() else [entry]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising an error if the destination exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            error_cls = FileExistsError if self.exists(new_name) else OSError
            raise error_cls(f"Cannot rename {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)
