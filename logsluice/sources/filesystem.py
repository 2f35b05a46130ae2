"""Folder operations on any Hadoop-compatible file system, selected by the path's URI scheme."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from logsluice.settings import SettingError

SUCCESS_MARKER = "_SUCCESS"

_GLOB_CHARACTERS = "*?[]{}\\"


def arrow_uri(hadoop_uri: str) -> str:
    """Convert a percent-encoded Hadoop URI to its Arrow equivalent."""
    return re.sub("^s3[an]:", "s3:", hadoop_uri)


class Folder:
    """A folder that may not exist yet. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        if set(_GLOB_CHARACTERS).intersection(str(path)):
            raise SettingError(
                f"Spark would read {path} back as a glob; use a path without any of {_GLOB_CHARACTERS}"
            )
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(jvm_path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> Folder:
        return Folder(self.spark, self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def holds_data(self) -> bool:
        """Return whether the folder contains a non-empty Spark part file."""
        return any(
            status.getLen() for status in self._fs.globStatus(self._at("part-*"))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subfolder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob."""
        matches = self._fs.globStatus(self._at(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def finished(self, pattern: str) -> list[str]:
        """Return the subfolders that match a glob and contain a success marker."""
        return [
            name.rpartition("/")[0] for name in self.glob(f"{pattern}/{SUCCESS_MARKER}")
        ]

    def mark_finished(self, name: str = "") -> None:
        """Write a success marker to a subfolder, creating the subfolder if needed."""
        self._fs.createNewFile(self._at(f"{name}/{SUCCESS_MARKER}"))

    def adopt(self, source_path: str, name: str) -> None:
        """Move ``source_path`` into this folder as ``name``. Raise ``FileExistsError`` if the target exists."""
        target_path = self._at(name)
        if self._fs.exists(target_path):
            raise FileExistsError(self / name)
        self._fs.mkdirs(target_path.getParent())
        if not self._fs.rename(self._hadoop_path(source_path), target_path):
            raise OSError(f"cannot move {source_path} to {self / name}")

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden subfolder for staging output, and delete it on exit."""
        staging_folder = ManagedFolder(self, "_staging")
        try:
            yield staging_folder
        finally:
            staging_folder.remove()

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class ManagedFolder(Folder):
    """A subfolder with a generated unique name. Only managed folders support deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(parent.spark, parent / self.name)

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)

    def remove_when_spark_ends(self) -> None:
        self._fs.deleteOnExit(self._at(""))
