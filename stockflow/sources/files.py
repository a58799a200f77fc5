"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """File metadata used to detect changes without reading the contents."""

    path: str
    size: int
    modified: int


class Folder:
    """A folder that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._base = self._fs.makeQualified(hadoop_path)
        self.path: str = self._base.toString()

    def _resolve(self, name: str):
        return self._path_class(self._base, name)

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._resolve(name))

    def make(self, name: str = ".") -> None:
        self._fs.mkdirs(self._resolve(name))

    def names(self, name: str = ".") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._resolve(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def files(self, name: str = ".") -> list[FileInfo]:
        """Return metadata for the named file, or for the files directly in the named subfolder."""
        return sorted(
            FileInfo(
                entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
            )
            for entry in self._fs.listStatus(self._resolve(name))
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._fs.rename(self._resolve(name), self._resolve(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._resolve(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = unique_name(f"{name}.partial")
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted on application exit or by :meth:`remove`."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{unique_name(prefix)}")
        self._fs.mkdirs(self._base)
        self._fs.deleteOnExit(self._base)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._base)
        self._fs.delete(self._base, True)


def unique_name(prefix: str) -> str:
    """Return a file or folder name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"
