"""File and metadata operations for any file system Spark can read. Never deletes files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components. Also supports URIs such as ``s3a://bucket/key``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return path.rstrip("/").rpartition("/")[2]


class FileInfo(NamedTuple):
    """A file's full path, size in bytes and modification time."""

    path: str
    size: int
    modified: int


class FileSystem:
    """Wrapper for the Hadoop FileSystem operations that PySpark does not expose."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def children(self, directory: str) -> Iterator[str]:
        """List a directory's entries in arbitrary order, skipping those Spark treats as hidden.

        A missing directory yields nothing, and a file yields only itself.
        """
        return (path for path, _ in self._entries(directory))

    def files(self, directory: str) -> list[FileInfo]:
        """Return the files among a directory's ``children``, sorted by name."""
        entries = (
            (path, status)
            for path, status in self._entries(directory)
            if status.isFile()
        )
        return sorted(
            FileInfo(path, status.getLen(), status.getModificationTime())
            for path, status in entries
        )

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a text file, reading only the start of the file."""
        stream = self._open(path)
        java_io = self._jvm.java.io
        with closing(
            java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        ) as reader:
            lines = (
                line.removeprefix("\ufeff") for line in iter(reader.readLine, None)
            )
            return next((line for line in lines if line.strip(" ")), None)

    def head(self, path: str, size: int) -> bytes:
        """Return the first ``size`` bytes of a file's content, decompressing it if needed."""
        with closing(self._open(path)) as stream:
            return bytes(stream.readNBytes(size))

    def require_replaceable(self, path: str) -> None:
        """Raise unless the path is new or contains only previous Spark output."""
        if not all(
            base_name(entry).startswith("part-") for entry in self.children(path)
        ):
            raise FileExistsError(f"{path} holds other files than an earlier result")

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories; raise if the file exists."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory; raise if the destination exists."""
        (fs, src_path), (_, dst_path) = self._locate(path), self._locate(new_path)
        fs.mkdirs(dst_path.getParent())
        if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
            raise OSError(f"Cannot rename {path} to {new_path}")

    @cached_property
    def _codecs(self):
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )

    def _open(self, path: str):
        fs, hadoop_path = self._locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        return (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )

    def _entries(self, directory: str):
        fs, hadoop_path = self._locate(directory)
        statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        entries = ((status.getPath().toString(), status) for status in statuses)
        return (
            entry for entry in entries if not base_name(entry[0]).startswith(("_", "."))
        )

    def _locate(self, path: str):
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path
