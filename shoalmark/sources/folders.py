"""List directories and read or write small metadata files on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A path on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._open()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._open()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        """Read the small text file at this path into a string."""
        fs, path = self._open()
        if not fs.isFile(path):
            raise FileNotFoundError(f"There is no file {self.path}")
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def read_json(self, name: str) -> dict | None:
        """Parse a JSON file in this folder, or return None if it does not exist."""
        return json.loads((self / name).read_text()) if (self / name).exists() else None

    def write_json(self, name: str, content: dict) -> None:
        """Write a JSON file atomically, without overwriting an existing file."""
        fs, path = (self / name)._open()
        _, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._open()
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=2, default=str).encode()))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def make_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = folder._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return folder

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a new, uniquely named subfolder that is deleted when the context exits."""
        folder = self.make_temporary(prefix)
        fs, path = folder._open()
        try:
            yield folder
        finally:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def _open(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
