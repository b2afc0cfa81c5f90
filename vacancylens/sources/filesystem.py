"""File operations missing from the DataFrame API, built on the session's Hadoop file systems."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder path. ``location / "name"`` returns a child, and ``str(location)`` the full URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._uri = self._fs.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._uri

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self._uri}/{name}")

    def _at(self, uri: str) -> "Location":
        """Return a location for ``uri`` that reuses the already resolved file system."""
        location = Location.__new__(Location)
        location._new_path, location._fs, location._uri = self._new_path, self._fs, uri
        return location

    @property
    def _path(self):
        return self._new_path(self._uri)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return sorted child names, excluding those Spark treats as hidden. Empty if the folder is missing."""
        if not self._fs.isDirectory(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_child(self, pattern: str) -> "Location | None":
        """Return the last child, in name order, that matches a glob pattern. Cheap even for large folders."""
        matches = self._fs.globStatus((self / pattern)._path)
        return self / matches[-1].getPath().getName() if matches else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder. Fails if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        """Atomically create a small JSON file. Fails if the file already exists."""
        temp_file = self._at(
            f"{posixpath.dirname(self._uri)}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=2).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A uniquely named folder, created on initialization. No other type of location is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately instead of on application exit."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
