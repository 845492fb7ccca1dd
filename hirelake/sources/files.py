"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def create_folder(self) -> str:
        """Create this directory and return its URI. Fails if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self._path} exists already")
        self._fs.mkdirs(self._path)
        return self.uri()

    def walk(self) -> Iterator[tuple[int, int]]:
        """Recursively yield each file's size in bytes and modification time in ms, including hidden files."""
        is_checksum_fs = is_instance_of(
            SparkContext._gateway, self._fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        fs = self._fs.getRawFileSystem() if is_checksum_fs else self._fs
        pending_dirs = [self._path]
        while pending_dirs:
            for status in fs.listStatus(pending_dirs.pop()):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    yield status.getLen(), status.getModificationTime()

    def remove(self) -> None:
        """Recursively delete this directory. Only use on directories the caller created in the current run."""
        self._fs.delete(self._path, True)

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._make_path(self._path, pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. Fails if it already exists."""
        temp_path = self._make_path(self._path.getParent(), f"_draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path} was written by another job")
