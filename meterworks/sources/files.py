"""File and directory utilities for any Hadoop-compatible file system."""

import json
import re
import uuid

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``path`` literally."""
    return re.sub(r"([*?\[\]{},\\])", r"\\\1", path)


class Files:
    """Hadoop FileSystem wrapper that resolves paths using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toUri().toASCIIString()

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``directory`` that match a glob pattern."""
        fs, hadoop_path = self._resolve(f"{literal_path(directory)}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def write_json(self, path: str, content: dict) -> None:
        """Write a small JSON file, creating parent directories. Fail if the file already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()

    def publish_json(self, path: str, content: dict) -> bool:
        """Atomically create a JSON file unless it already exists. Return whether it was created."""
        (fs, hadoop_path), temp_path = (
            self._resolve(path),
            f"{path}.{uuid.uuid4().hex}.draft",
        )
        self.write_json(temp_path, content)
        return not fs.exists(hadoop_path) and fs.rename(
            self._path(temp_path), hadoop_path
        )

    def read_json(self, path: str) -> dict:
        """Read and parse a small JSON file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def discard(self, path: str) -> None:
        """Recursively delete a temporary directory created by this run."""
        fs, hadoop_path = self._resolve(path)
        fs.delete(hadoop_path, True)

    def discard_on_exit(self, path: str) -> None:
        """Mark a temporary directory that this run has just created for deletion on exit."""
        fs, hadoop_path = self._resolve(path)
        fs.deleteOnExit(hadoop_path)
