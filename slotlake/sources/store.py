"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, but a refresh must update silver and its log atomically, and a
load must never commit snapshots without their runs. Data is therefore always written to new
folders, and a small numbered JSON manifest lists the folders that make up each table::

    <root>/_versions/0000000007.json
    <root>/schedule_snapshots/<write_id>/period=2025-06-30/part-....parquet
    <root>/silver_classes/<write_id>/period=2025-07-01/bucket_of_64=9/part-....parquet

Readers use the latest manifest. A job that fails before committing has no visible effect and is
safe to rerun. Nothing is deleted or overwritten. Jobs that write different tables can run
concurrently; if two write the same table, the second to commit fails with a write conflict.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotlake.functions.dates import week_start
from slotlake.session import configure, new_work_folder
from slotlake.sources.filesystem import UNLIMITED_FILE_AGE, Folder
from slotlake.sources.folder import TableFolder
from slotlake.tables import (
    CHANGED_WEEKS,
    SHARED_BUCKET,
    SILVER,
    Table,
    get_bucket_count,
)

_VERSIONS_DIR = "_versions"
_PERIOD_COLUMN = "period"
_PARTITION_PATTERN = f"/{_PERIOD_COLUMN}=([^/]*)(?:/bucket_of_[^/]*)?"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")


class WriteConflictError(RuntimeError):
    """Raised when a concurrent job has modified a table that this transaction writes to."""


class StoreVersion:
    """A point-in-time view of a store's tables.

    ``notes`` holds small metadata values committed with the data, such as a stream's last batch ID.
    """

    def __init__(self, spark: SparkSession, root: Folder) -> None:
        self.spark = spark
        self._root = root
        self.uri: str = root.uri
        self.number = _find_latest_version_number(root)
        manifest = (
            json.loads(root.read_text(_version_file_path(self.number)))
            if self.number
            else {}
        )
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.notes: dict[str, int | None] = manifest.get("notes", {})
        self._bucket_count = get_bucket_count(spark)
        # Folders written with a different bucket count are treated as unbucketed.
        self._bucket_column = f"bucket_of_{self._bucket_count}"

    def has(self, table: Table) -> bool:
        """Return whether the table has any files."""
        return bool(self.folders.get(table.name))

    def bucket(self, table: Table) -> Column:
        """Return the expression that assigns each row of ``table`` to a bucket."""
        return table.bucket(self._bucket_count)

    def read(
        self,
        table: Table,
        *,
        since: datetime | None = None,
        periods: Collection[str] | None = None,
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written.

        ``since`` selects rows at or after that time, and ``periods`` selects the given partitions.
        Other periods are pruned before file listing. ``buckets`` selects the given buckets plus
        the shared bucket, using a partition filter.
        """
        folders = self.folders.get(table.name, [])
        predicate = F.lit(True)
        if since is not None:
            min_period = _truncate_to_period(since, table.grain)
            folders = [
                folder
                for folder in folders
                if (parse_partition_period(folder) or min_period) >= min_period
            ]
            predicate &= F.col(table.time_column) >= since
        if periods is not None:
            folders = [
                folder
                for folder in folders
                if parse_partition_period(folder) in (None, *periods)
            ]
            predicate &= table.period().isin(*periods)
        if buckets is None:
            return self.scan(table, folders).where(predicate)
        return self._in_buckets(table, folders, [SHARED_BUCKET, *buckets]).where(
            predicate
        )

    def _in_buckets(
        self, table: Table, folders: list[str], buckets: list[int]
    ) -> DataFrame:
        unbucketed_folders = [
            folder for folder in folders if self._bucket_of(folder) is None
        ]
        df = self.scan(table, unbucketed_folders).where(
            self.bucket(table).isin(buckets)
        )
        if bucketed_folders := [
            folder for folder in folders if self._bucket_of(folder) is not None
        ]:
            # Partition discovery must ignore the write ID folder between the table and partitions.
            options = {
                "basePath": f"{self.uri}/{table.name}",
                "ignoreInvalidPartitionPaths": True,
            }
            schema = (
                f"{table.schema}, {_PERIOD_COLUMN} string, {self._bucket_column} int"
            )
            bucketed_df = self.spark.read.load(
                _resolve_paths(self.uri, bucketed_folders), "parquet", schema, **options
            )
            df = df.union(
                bucketed_df.where(bucketed_df[self._bucket_column].isin(buckets))[
                    table.columns
                ]
            )
        return df

    def _bucket_of(self, folder: str) -> int | None:
        column, _, value = folder.rpartition("/")[2].partition("=")
        return int(value) if column == self._bucket_column else None

    def split_periods(self, table: Table) -> list[str]:
        """Return the periods that have a partition fragmented across multiple writes."""
        folders = self.folders.get(table.name, [])
        write_counts = Counter(
            (parse_partition_period(folder), self._bucket_of(folder))
            for folder in folders
        )
        return sorted(
            {
                period
                for (period, _), count in write_counts.items()
                if period and count > 1
            }
        )

    def scan(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders, which may belong to this or an earlier version."""
        if not folders:
            null_exprs = (f"NULL AS {name}" for name in table.columns)
            return table.conform(self.spark.range(1).selectExpr(*null_exprs)).limit(0)
        return self.spark.read.schema(table.schema).parquet(
            *_resolve_paths(self.uri, folders)
        )


class Transaction(StoreVersion):
    """An uncommitted store version. Its writes are visible only to itself until it commits."""

    def __init__(self, spark: SparkSession, root: Folder) -> None:
        super().__init__(spark, root)
        self._folders_before = dict(self.folders)
        self._notes_before = dict(self.notes)
        self.started_at = datetime.now(UTC)
        # Folders containing newly added rows, as opposed to rewritten partitions.
        self.added: dict[str, list[str]] = {}

    def is_empty(self) -> bool:
        """Return whether the transaction has no data or metadata changes."""
        return (self.folders, self.notes) == (self._folders_before, self._notes_before)

    def applied_to(self, latest_version: StoreVersion) -> dict:
        """Build the next manifest by rebasing this transaction onto ``latest_version``."""
        return {
            "number": latest_version.number + 1,
            "folders": _rebase_changes(
                latest_version.folders, self._folders_before, self.folders
            ),
            "notes": _rebase_changes(
                latest_version.notes, self._notes_before, self.notes
            ),
            "added": self.added,
        }

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return a DataFrame backed by the written files."""
        new_folders = self._write(table, df)
        self.folders[table.name] = [*self.folders.get(table.name, []), *new_folders]
        self.added.setdefault(table.name, []).extend(new_folders)
        return self.scan(table, new_folders)

    def replace(
        self,
        table: Table,
        df: DataFrame,
        periods: Collection[str] | None = None,
        buckets: Collection[int] | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``, or only the rows :meth:`read` finds in ``periods``.

        ``buckets`` further restricts the overwrite within those periods. A folder that only
        partially overlaps the selection is rewritten in full.
        """
        retained_folders, overlapping_folders = [], []
        if periods is not None:
            overwrite_predicate = table.period().isin(*periods)
            if buckets is not None:
                buckets = [SHARED_BUCKET, *buckets]
                overwrite_predicate &= self.bucket(table).isin(buckets)
            for folder in self.folders.get(table.name, []):
                period = parse_partition_period(folder)
                bucket = self._bucket_of(folder)
                if period not in (None, *periods) or (
                    buckets and bucket not in (None, *buckets)
                ):
                    retained_folders.append(folder)
                elif period is None or (buckets and bucket is None):
                    overlapping_folders.append(folder)
            if overlapping_folders:
                retained_df = self.scan(table, overlapping_folders).where(
                    ~overwrite_predicate
                )
                df = df.select(*table.columns).union(retained_df)
                # Overlapping folders are usually ordered by time, but never by bucket.
                df = table.by_period(df) if table.bucket_key else df
        self.folders[table.name] = [*retained_folders, *self._write(table, df)]

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        partition_cols = {_PERIOD_COLUMN: table.period()} if table.grain else {}
        if table.bucket_key:
            partition_cols[self._bucket_column] = self.bucket(table)
        folders = [f"{table.name}/{uuid.uuid4().hex}"]
        writer = (
            table.conform(df)
            .withColumns(partition_cols)
            .write.partitionBy(list(partition_cols))
        )
        writer.parquet(f"{self._root.uri}/{folders[0]}")
        for column in partition_cols:
            entries = (
                (folder, name)
                for folder in folders
                for name in self._root.names(folder)
            )
            folders = [
                f"{folder}/{name}"
                for folder, name in entries
                if name.startswith(f"{column}=")
            ]
        return folders


class Store:
    """A set of versioned tables under one root folder, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self._root = Folder(spark, root)
        self.uri: str = self._root.uri

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared work folder."""
        return cls(spark, new_work_folder(spark, "store"))

    def link(self, source: TableFolder, *tables: Table) -> Store:
        """Initialize ``tables`` from the files in ``source`` without copying or modifying them."""
        with self.change() as txn:
            if SILVER in tables and SILVER.name in txn.folders:
                log_changed_weeks(txn, None)
            for table in tables:
                linked_folders = [Folder(self.spark, source.location(table)).uri]
                txn.folders[table.name] = txn.added[table.name] = linked_folders
        return self

    def additions(self, table: Table, max_versions_per_batch: int) -> DataFrame:
        """Return a stream with one ``folder`` row per committed folder of new ``table`` rows."""
        versions_folder = Folder(self.spark, f"{self.uri}/{_VERSIONS_DIR}").create()
        return (
            self.spark.readStream.schema("added map<string, array<string>>")
            .options(
                maxFilesPerTrigger=max_versions_per_batch, maxFileAge=UNLIMITED_FILE_AGE
            )
            .json(
                versions_folder.uri,
                multiLine=True,
                mode="FAILFAST",
                pathGlobFilter="*.json",
            )
            .select(F.explode(F.col("added")[table.name]).alias("folder"))
        )

    def unused_folders(self) -> list[str]:
        """List folders that the latest version does not reference: replaced or from failed jobs.

        They are safe to delete once all jobs and reports that started earlier have finished and
        all streams reading from the store have caught up.
        """
        write_uris = [
            f"{self.uri}/{table_name}/{write_id}"
            for table_name in self._root.names(".")
            if not table_name.startswith(("_", "."))
            for write_id in filter(
                _WRITE_ID_PATTERN.fullmatch, self._root.names(table_name)
            )
        ]
        if not write_uris:
            return []
        files_df = self.spark.read.format("binaryFile").load(
            write_uris, recursiveFileLookup=True
        )
        path_pattern = f"^((.*){_PARTITION_PATTERN})/[^/]*$"
        partitions_df = files_df.select(
            F.regexp_extract("path", path_pattern, 1).alias("partition"),
            F.regexp_extract("path", path_pattern, 2).alias("write"),
        )
        # Spark lists no files for an interrupted write, but its folder must still be included.
        folders_df = (
            self.spark.createDataFrame(zip(write_uris), "write string")
            .join(partitions_df.distinct(), "write", "left")
            .select(F.coalesce("partition", "write").alias("folder"))
        )
        active_folders = (
            folder
            for table_folders in self.current().folders.values()
            for folder in table_folders
        )
        active_df = self.spark.createDataFrame(
            zip(_resolve_paths(self.uri, active_folders)), "folder string"
        )
        return sorted(
            row.folder
            for row in folders_df.join(active_df, "folder", "left_anti").collect()
        )

    def current(self) -> StoreVersion:
        """Return the latest committed version, for consistent reads across tables."""
        return StoreVersion(self.spark, self._root)

    def read(self, table: Table) -> DataFrame:
        """Read the table's latest committed version. Later commits do not affect the DataFrame."""
        return self.current().read(table)

    def write(self, tables: Mapping[Table, DataFrame], mode: str) -> None:
        """Write multiple tables in one transaction, in ``append`` or ``overwrite`` mode."""
        with self.change() as txn:
            write_fn = {"append": txn.append, "overwrite": txn.replace}[mode]
            for table, df in tables.items():
                appended_df = write_fn(table, df)
                if table.name == SILVER.name:
                    log_changed_weeks(
                        txn, get_class_weeks(appended_df) if mode == "append" else None
                    )
                txn.added.setdefault(table.name, txn.folders[table.name])
                txn.notes[max_id_metadata_key(table)] = None

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction and commit it if the block exits without an error."""
        txn = Transaction(self.spark, self._root)
        yield txn
        if not txn.is_empty():
            self.publish(txn)

    def publish(self, txn: Transaction) -> None:
        """Commit ``txn`` atomically, making its writes visible to readers.

        If another job commits the next version first, rebase onto that version and retry.
        """
        while True:
            manifest = txn.applied_to(self.current())
            with suppress(FileExistsError):
                self._root.create_text(
                    _version_file_path(manifest["number"]), json.dumps(manifest)
                )
                return


def max_id_metadata_key(table: Table) -> str:
    """Return the metadata key that caches a table's maximum ID, so loads can avoid a scan."""
    return f"last id of {table.name}"


def log_changed_weeks(txn: Transaction, weeks: Collection[str] | None) -> None:
    """Record the class weeks that a silver transaction modifies; ``None`` means all weeks.

    Committed transactions on a table never overlap, so their base versions act as sequence numbers.
    """
    if weeks is None or weeks:
        week_col = F.lit(None) if weeks is None else F.explode(F.lit(sorted(weeks)))
        single_row_df = txn.spark.range(1, numPartitions=1)
        weeks_df = single_row_df.select(
            F.lit(txn.number).alias("change_no"), week_col.alias("week_start")
        )
        txn.append(CHANGED_WEEKS, weeks_df)


def get_class_weeks(classes_df: DataFrame) -> list[str]:
    """Return the distinct start dates of the weeks in which the classes begin."""
    return classes_df.agg(F.collect_set(week_start("start_ts").cast("string"))).first()[
        0
    ]


def get_partition_periods(df: DataFrame, table: Table) -> list[str]:
    """Return the distinct ``table`` partition periods (calendar weeks or months) in ``df``."""
    return df.agg(F.collect_set(table.period())).first()[0]


def _resolve_paths(root: str, folders: Iterable[str]) -> list[str]:
    return [folder if ":/" in folder else f"{root}/{folder}" for folder in folders]


def _version_file_path(version: int) -> str:
    return f"{_VERSIONS_DIR}/{version:010d}.json"


def _find_latest_version_number(root: Folder) -> int:
    """Find the latest version by exponential search, relying on contiguous version numbers."""
    upper_bound = 1
    while root.exists(_version_file_path(upper_bound)):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda n: not root.exists(_version_file_path(n)),
    )


def _rebase_changes(latest: dict, base: dict, updated: dict) -> dict:
    changes = {
        name: value for name, value in updated.items() if value != base.get(name)
    }
    if conflicts := [name for name in changes if latest.get(name) != base.get(name)]:
        raise WriteConflictError(
            f"Another job changed {conflicts} in the meantime; run this one again"
        )
    return latest | changes


def parse_partition_period(folder: str) -> str | None:
    """Return the period in a folder's path, or ``None`` if the folder is unpartitioned."""
    match = re.search(f"{_PARTITION_PATTERN}$", folder)
    return match and match[1]


def _truncate_to_period(timestamp: datetime, grain: str | None) -> str:
    day = timestamp.astimezone(UTC).date()
    return str(
        day - timedelta(days=day.weekday()) if grain == "week" else day.replace(day=1)
    )
