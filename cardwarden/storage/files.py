"""File utilities for the cluster's configured Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, rel_path: str) -> str:
        return f"{self.root}/{rel_path}"

    def uri(self, rel_path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._locate(rel_path)).toString()

    def exists(self, rel_path: str) -> bool:
        return self._fs.exists(self._locate(rel_path))

    def names_in(self, rel_path: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(rel_path):
            return []
        entries = self._fs.listStatus(self._locate(rel_path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, rel_path: str) -> str:
        stream = self._fs.open(self._locate(rel_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, rel_path: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._locate(f"{rel_path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(rel_path) or not self._fs.rename(
            temp_path, self._locate(rel_path)
        ):
            raise FileExistsError(f"{self.path(rel_path)} was written by another job")

    def _locate(self, rel_path: str):
        return self._path_class(self.path(rel_path))


class WorkFolder(Folder):
    """A unique temporary folder under ``parent``, owned by this run and thus safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._locate(source), self._locate(target)):
            raise OSError(f"could not rename {self.path(source)}")

    def remove(self) -> None:
        self._fs.delete(self._path_class(self.root), True)

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
