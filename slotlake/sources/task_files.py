"""PyArrow file system access for Python tasks, supporting mounted folders and remote storage."""

from __future__ import annotations

import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
