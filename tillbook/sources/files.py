"""Small-file I/O and directory listing on any file system that Spark is configured for."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system. `str()` returns its fully qualified URI."""

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._uri = self._path.toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def children(self) -> list["Location"]:
        listing = self._fs.listStatus(self._path) if self.exists() else []
        return [
            Location(self._spark, status.getPath().toString()) for status in listing
        ]

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Atomically create a JSON file in this directory without overwriting an existing file."""
        temp_file = self / f".{uuid.uuid4().hex}.draft"
        target = self / name
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value).encode() + b"\n")
        finally:
            stream.close()
        if target.exists() or not self._fs.rename(temp_file._path, target._path):
            self._fs.delete(temp_file._path, False)
            raise FileExistsError(str(target))


class ManagedFolder(Location):
    """A new, uniquely named directory. This is the only kind of directory that the library can delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_subfolder(self, name: str) -> None:
        self._fs.delete((self / name)._path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
