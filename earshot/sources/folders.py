"""File operations that Spark's readers and writers lack, for any Hadoop file system the session can access."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on shared storage, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute_path(self) -> str:
        """Return an absolute path that the catalog and file writers resolve to the same directory."""
        path = self._to_path(self.path)
        return (
            self.path
            if path.isAbsolute()
            else self._files.makeQualified(path).toString()
        )

    def path_from_root(self) -> str:
        """Return the absolute path without scheme and host."""
        return self._files.makeQualified(self._to_path(self.path)).toUri().getPath()

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(f"{self.path}/{name}"))

    def children(self) -> list[str]:
        """Return the sorted subdirectory names."""
        statuses = self._files.globStatus(self._to_path(f"{escape_glob(self.path)}/*"))
        return sorted(
            status.getPath().getName()
            for status in statuses or []
            if status.isDirectory()
        )

    def children_with(self, file_name: str) -> list[str]:
        """Return the sorted names of the subdirectories that contain ``file_name``."""
        statuses = self._files.globStatus(
            self._to_path(f"{escape_glob(self.path)}/*/{file_name}")
        )
        return sorted(
            status.getPath().getParent().getName() for status in statuses or []
        )

    def write_text(self, file_name: str, text: str = "") -> None:
        stream = self._files.create(self._to_path(f"{self.path}/{file_name}"))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, file_name: str) -> str:
        stream = self._files.open(self._to_path(f"{self.path}/{file_name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class WorkFolder(Folder):
    """A directory created and owned by this object. These are the only directories the library deletes."""

    def __init__(self, parent: Folder, name: str):
        super().__init__(parent._spark, f"{parent.path}/{name}")
        self._created = self._to_path(self.path)
        if self._files.exists(self._created):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._created)

    def remove(self) -> None:
        self._files.delete(self._created, True)
