"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path parts with forward slashes, which works for both local paths and URIs."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since all Spark and Hadoop readers treat paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopPath:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, join(str(self), name))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the entries in this folder that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries in this folder that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def make_temporary_folder(self, prefix: str) -> HadoopPath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        if not folder._fs.mkdirs(folder._path):
            raise OSError(f"Could not create {folder}")
        folder._fs.deleteOnExit(folder._path)
        return folder

    def move_to(self, target: HadoopPath) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        self._fs.mkdirs(target.parent._path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_json(self) -> Any:
        """Parse this file as JSON, raising ``ValueError`` if it is corrupt."""
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except Py4JJavaError as error:
            raise ValueError(f"Could not read {self}") from error
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create this JSON file atomically, so that readers never see a partial write."""
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(
                HadoopPath(self._spark, join(literal(str(self)), pattern))._path
            )
            or []
        )
