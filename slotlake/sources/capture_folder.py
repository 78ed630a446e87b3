"""Read a folder of JSON captures as rows of ``file_path``, ``modified_at`` and ``content``.

Every ``.json`` file is ingested, so producers should write to a different extension and rename the
file once it is complete.

Spark's file sources skip zero-byte files and names that start with ``.`` or ``_``. Batch reads
therefore also list the folder on the executors and read the skipped files directly. Streaming reads
use a custom source, :mod:`slotlake.sources.arrivals`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.operators.frames import get_shuffle_partitions
from slotlake.session import checkpoint, configure, get_size_setting_bytes
from slotlake.sources.arrivals import FileArrivalDataSource
from slotlake.sources.filesystem import Folder
from slotlake.sources.task_files import resolve_filesystem

_READ_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
_ENTRY_SCHEMA = "file_path string, modified_at timestamp, is_folder boolean"
_HIDDEN_PATH_PATTERN = r"(^|/)[._]"


def read_capture_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``.json`` files under ``path``, with file paths relative to it."""
    files = (
        configure(spark).read.format("binaryFile").options(**_READ_OPTIONS).load(path)
    )
    return _add_empty_and_hidden_files(_to_capture_rows(files, path), path)


def stream_capture_names(
    spark: SparkSession,
    path: str,
    listings_folder: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the path of each ``.json`` file exactly once, regardless of its age, size or name.

    Seen paths are tracked in ``listings_folder``, which must be kept with the stream's checkpoint.
    """
    configure(spark).dataSource.register(FileArrivalDataSource)
    return spark.readStream.format(FileArrivalDataSource.name()).load(
        folder=Folder(spark, path).uri.rstrip("/"),
        listings=Folder(spark, listings_folder).uri,
        tasks=spark.sparkContext.defaultParallelism,
        task_bytes=get_size_setting_bytes(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
        ),
        max_files=max_files_per_batch or 0,
    )


def _add_empty_and_hidden_files(captures: DataFrame, path: str) -> DataFrame:
    """Union ``captures`` with the empty and hidden files, listing subfolders on the executors."""
    spark = captures.sparkSession
    root_uri = Folder(spark, path).uri.rstrip("/")

    def list_skipped_entries(folder: str) -> Iterator[dict]:
        """Yield the files under ``folder`` that Spark skips.

        The root is listed non-recursively, and its subfolders are yielded as well.
        """
        filesystem, root_path = resolve_filesystem(root_uri)
        selector = fs.FileSelector(f"{root_path}/{folder}", recursive=folder != "")
        for entry in filesystem.get_file_info(selector):
            relative_path = entry.path[len(root_path) + 1 :]
            is_folder = entry.type == fs.FileType.Directory and folder == ""
            is_capture = entry.is_file and relative_path.endswith(".json")
            if is_folder or (
                is_capture
                and (not entry.size or re.search(_HIDDEN_PATH_PATTERN, relative_path))
            ):
                yield {
                    "file_path": relative_path,
                    "modified_at": entry.mtime,
                    "is_folder": is_folder,
                }

    def expand_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                entries = (
                    list(list_skipped_entries(row["file_path"]))
                    if row["is_folder"]
                    else [row]
                )
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    skipped_files = checkpoint(
        spark.sql(
            "SELECT '' AS file_path, timestamp(NULL) AS modified_at, true AS is_folder"
        )
        .mapInArrow(expand_folders, _ENTRY_SCHEMA)
        .repartition(get_shuffle_partitions(captures), "file_path")
        .mapInArrow(expand_folders, _ENTRY_SCHEMA)
    )
    if not skipped_files.count():
        return captures
    return captures.union(read_file_contents(skipped_files, root_uri))


def read_file_contents(files: DataFrame, path: str) -> DataFrame:
    """Read the listed files under ``path`` as captures, opening them only if ``content`` is used.

    A missing file fails the job unless ``spark.sql.files.ignoreMissingFiles`` is enabled, in which
    case its content is null and it is reported as invalid.
    """
    root_uri = Folder(files.sparkSession, path).uri.rstrip("/")
    ignore_missing_files = (
        files.sparkSession.conf.get("spark.sql.files.ignoreMissingFiles").lower()
        == "true"
    )

    def read_bytes(relative_paths: pa.Array) -> pa.Array:
        filesystem, root_path = resolve_filesystem(root_uri)
        contents = []
        for relative_path in relative_paths.to_pylist():
            try:
                with filesystem.open_input_file(f"{root_path}/{relative_path}") as file:
                    contents.append(file.read())
            except FileNotFoundError:
                if not ignore_missing_files:
                    raise
                contents.append(None)
        return pa.array(contents, pa.binary())

    content = F.arrow_udf(read_bytes, "binary")("file_path").cast("string")
    return files.select("file_path", "modified_at", content.alias("content"))


def _to_capture_rows(files: DataFrame, root: str) -> DataFrame:
    root_length = len(Folder(files.sparkSession, root).uri.rstrip("/") + "/")
    file_path = F.substr("path", F.lit(root_length + 1))
    return files.where(
        (F.col("length") > 0) & ~file_path.rlike(_HIDDEN_PATH_PATTERN)
    ).select(
        file_path.alias("file_path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("content"),
    )
