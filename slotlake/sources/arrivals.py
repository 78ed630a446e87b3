"""Streaming source that emits the path of each ``.json`` file under a folder exactly once.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``; this source
includes them. It lists the folder once per trigger and writes the new paths to a numbered listing
file, whose ID is the stream offset. Like Spark's sources it tracks the files it has seen, but uses
only a 16-byte digest per file. It never opens the files: downstream tasks read their contents.
"""

from __future__ import annotations

import hashlib
import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from slotlake.sources.task_files import resolve_filesystem

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)
_DIGEST_DTYPE = np.dtype("S16")
_LISTING_THREADS = 32
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 2**16


class FileArrivalDataSource(DataSource):
    """Data source that emits ``file_path``, ``modified_at`` and ``size`` for each new file.

    Options:
        folder: Folder to monitor.
        listings: Shared folder in which listing files are stored.
        tasks: Target number of tasks for a small batch.
        task_bytes: Target bytes per task for a large batch.
        max_files: Optional limit on files per trigger. When it is exceeded, the oldest files are
            emitted first, and the folder is not listed again until the backlog is drained.
    """

    @classmethod
    def name(cls) -> str:
        return "arriving_files"

    def schema(self) -> str:
        return "file_path string, modified_at timestamp, size bigint"

    def streamReader(self, schema: object) -> FileArrivalStreamReader:
        int_options = (
            int(self.options.get(name, 0))
            for name in ("tasks", "task_bytes", "max_files")
        )
        return FileArrivalStreamReader(
            self.options["folder"], self.options["listings"], *int_options
        )


@dataclass
class Share(InputPartition):
    """Input partition for one task's files, stored as one row group of a listing."""

    listing: int
    group: int


@dataclass
class FileArrivalStreamReader(DataSourceStreamReader):
    """Stream reader that persists listings before reporting offsets, so batches are replayable."""

    folder: str
    listings: str
    tasks: int
    task_bytes: int
    max_files: int = 0

    def __post_init__(self) -> None:
        self._newest = 0
        self._seen = np.empty(0, _DIGEST_DTYPE)
        self._backlog: pa.Table | None = None

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        while self._take_in(self._newest + 1):
            pass
        pending_files = self._backlog or pa.concat_tables(self._unseen()).sort_by(
            "modified_at"
        )
        if batch_files := pending_files[: self.max_files or None]:
            self._save(batch_files, self._newest + 1)
            self._take_in(self._newest + 1)
            self._backlog = pending_files[len(batch_files) :]
        return {"listing": self._newest}

    def partitions(self, start: dict, end: dict) -> list[Share]:
        return [
            Share(listing_id, row_group)
            for listing_id in range(start["listing"] + 1, end["listing"] + 1)
            for row_group in range(self._open(listing_id).num_row_groups)
        ]

    def read(self, partition: Share | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from self._open(partition.listing).read_row_group(
                partition.group
            ).to_batches()

    def _unseen(self) -> Iterator[pa.Table]:
        """Yield the new files in each folder, listing folders at the same depth in parallel."""
        filesystem, root_path = resolve_filesystem(self.folder)

        def list_folder(folder: str) -> tuple[pa.Table, list[str]]:
            entries = filesystem.get_file_info(
                fs.FileSelector(folder, allow_not_found=folder != root_path)
            )
            files = [
                entry
                for entry in entries
                if entry.is_file and entry.path.endswith(".json")
            ]
            relative_paths = [entry.path[len(root_path) + 1 :] for entry in files]
            columns = [
                relative_paths,
                [entry.mtime for entry in files],
                [entry.size for entry in files],
            ]
            digests = _digests(relative_paths)
            is_new = self._seen.searchsorted(digests) == self._seen.searchsorted(
                digests, "right"
            )
            subfolders = [
                entry.path for entry in entries if entry.type == fs.FileType.Directory
            ]
            return pa.table(columns, schema=_LISTING_SCHEMA).filter(is_new), subfolders

        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            pending_folders = [root_path]
            while pending_folders:
                results, pending_folders = pool.map(list_folder, pending_folders), []
                for new_files, subfolders in results:
                    pending_folders += subfolders
                    yield new_files

    def _save(self, files: pa.Table, listing_id: int) -> None:
        """Write a listing atomically, with one row group per task."""
        costs = files["size"].to_numpy() + _FILE_OPEN_COST_BYTES
        bytes_per_task = min(self.task_bytes, -(-costs.sum() // self.tasks))
        boundaries = np.flatnonzero(
            np.diff((np.cumsum(costs) - costs) // bytes_per_task, prepend=-1, append=-1)
        )
        filesystem, path = self._place(listing_id)
        filesystem.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with pq.ParquetWriter(
            temp_path, _LISTING_SCHEMA, filesystem=filesystem
        ) as writer:
            for start, end in zip(boundaries[:-1].tolist(), boundaries[1:].tolist()):
                writer.write_table(files[start:end])
        filesystem.move(temp_path, path)

    def _take_in(self, listing_id: int) -> bool:
        """Load a saved listing and mark its files as seen. Return False if it does not exist."""
        filesystem, path = self._place(listing_id)
        if not filesystem.get_file_info(path).is_file:
            return False
        digests = np.sort(
            _digests(self._open(listing_id).read(["file_path"])[0].to_pylist())
        )
        self._seen = np.insert(self._seen, self._seen.searchsorted(digests), digests)
        self._newest = listing_id
        return True

    def _open(self, listing_id: int) -> pq.ParquetFile:
        filesystem, path = self._place(listing_id)
        return pq.ParquetFile(path, filesystem=filesystem)

    def _place(self, listing_id: int) -> tuple[fs.FileSystem, str]:
        return resolve_filesystem(f"{self.listings}/{listing_id:010d}.parquet")


def _digests(paths: list[str]) -> np.ndarray:
    hashers = (
        hashlib.blake2b(path.encode(), digest_size=_DIGEST_DTYPE.itemsize)
        for path in paths
    )
    return np.array([hasher.digest() for hasher in hashers], _DIGEST_DTYPE)


# Pickle this module by value so that Spark workers do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
