"""Small-file I/O and directory listing on any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class FileInfo(NamedTuple):
    """A file's full path, its size in bytes and its modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a local, HDFS or object store location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return a path's fully qualified URI, for libraries that do not use Spark's defaults."""
        return self._system.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def status(self, path: str) -> FileInfo:
        return _to_file_info(self._system.getFileStatus(self._path(path)))

    def matching(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a path or glob pattern."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [entry.getPath().toString() for entry in matches]

    def walk(self, path: str) -> Iterator[FileInfo]:
        """Recursively yield every file at or under a path, including hidden and empty files."""
        for entry in self._system.listStatus(self._path(path)):
            file_info = _to_file_info(entry)
            yield from self.walk(file_info.path) if entry.isDirectory() else [file_info]

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary folder under ``parent`` and delete only that folder on exit."""
        temp_folder = self._path(parent, f"closebook-{uuid4().hex}")
        self._system.mkdirs(temp_folder)
        try:
            yield temp_folder.toString()
        finally:
            self._system.delete(temp_folder, True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a file atomically by renaming a temp file. Return False if the path exists."""
        temp_path = self._path(self._path(path).getParent(), f"_{uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(path) and self._system.rename(
            temp_path, self._path(path)
        )


def input_fingerprint(*dfs: DataFrame) -> str:
    """Hash the path, size and modification time of the DataFrames' input files.

    If any DataFrame has no input files, the fingerprint differs on every call.
    """
    digest = sha256()
    for df in dfs:
        paths = sorted(map(unquote, df.inputFiles()))
        files = (
            map(HadoopFileSystem(df.sparkSession, paths[0]).status, paths)
            if paths
            else [uuid4()]
        )
        digest.update(repr(list(files)).encode())
    return digest.hexdigest()


def _to_file_info(entry) -> FileInfo:
    return FileInfo(
        entry.getPath().toString(), entry.getLen(), entry.getModificationTime()
    )
