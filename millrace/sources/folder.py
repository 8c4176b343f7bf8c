"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from millrace.session import make_unique_name


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Paths may be absolute or relative to the folder.

    An instance can only delete under paths that it reserved, so a bad argument or stored path cannot
    cause it to delete pre-existing data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root)
        self._reserved: set[str] = set()
        self.path: str = self._root.toString()

    def _resolve(self, name: str) -> Any:
        return self._path_class(self._root, name)

    def has(self, name: str = ".") -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._resolve(name))

    def make(self) -> Folder:
        """Create the folder if it is missing."""
        self._fs.mkdirs(self._root)
        return self

    def find(self, pattern: str, *, folders_only: bool = False) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._resolve(pattern)) or ()
        return sorted(
            status.getPath().toString()
            for status in statuses
            if not folders_only or status.isDirectory()
        )

    def reserve(self, prefix: str) -> str:
        """Reserve and return a new path with a random suffix, which :meth:`discard` is allowed to delete."""
        path = f"{self.path}/{make_unique_name(prefix)}"
        self._reserved.add(path)
        return path

    def discard(self, path: str) -> bool:
        """Recursively delete a reserved path or a path under one. For any other path, do nothing and return False."""
        target = self._resolve(path)
        segments = target.toString().split("/")
        if self._reserved.isdisjoint(
            "/".join(segments[:depth]) for depth in range(1, len(segments) + 1)
        ):
            return False
        self._fs.delete(target, True)
        return True


def plain_path(uri: str) -> str:
    """Normalize a percent-encoded URI, as reported by file scans, to the path format used by :class:`Folder`."""
    return re.sub(r"^([^:/]+):///", r"\1:/", unquote(uri))
