"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# By default, a file stream ignores files over a week older than the latest file it has seen.
UNLIMITED_FILE_AGE = "365000d"


class Folder:
    """A folder on any Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_type(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(self._path_type(path))
        self.uri: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the file or subfolder ``name`` exists (by default, the folder itself)."""
        return self._files.exists(self._path_type(self._root, name))

    def create(self) -> Folder:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._root)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in ``subfolder``, or an empty list if it does not exist."""
        path = self._path_type(self._root, subfolder)
        if not self._files.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(path)
        )

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Fails if it already exists.

        Exactly one concurrent writer succeeds, because both a hard link and an HDFS rename fail if
        the target exists. Object stores that implement rename as a copy require a single writer.
        """
        target_path = self._path_type(self._root, name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if target_path.toUri().getScheme() == "file":
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            elif self._files.exists(target_path) or not self._files.rename(
                temp_path, target_path
            ):
                raise FileExistsError(f"{self.uri}/{name} was written by another job")
        finally:
            self._files.delete(temp_path, False)
