"""Lossless export of the silver table to dated, per-source CSV files for external tools.

::

    <target>/20250702/<export_id>/part-00007/card-a_processed_20250702.csv
    <target>/20250702/edition-0000000002.txt

Each export is written to a new folder. Once complete, it is committed by writing its ID to the
date's next numbered version file, which supersedes the previous export. Nothing is deleted, and
other dates are unaffected.

All strings are quoted per RFC 4180 and nulls are written as empty fields, so nulls and empty
strings remain distinguishable. Tasks read and write through PyArrow because Spark's CSV writer
cannot set file names, and its reader skips the files of a studio whose name starts with ``_``.
"""

from __future__ import annotations

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from datetime import date
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotlake.operators.groups import lookup_join
from slotlake.session import configure, write_with_metrics
from slotlake.sources.filesystem import Folder
from slotlake.sources.task_files import resolve_filesystem
from slotlake.tables import SILVER

ROWS_PER_FILE = 500_000

_EXPORT_VERSION_PATTERN = re.compile(r"edition-([0-9]{10})\.txt")
# Maximum CSV read block size, which also limits the length of a single row.
_BLOCK_BYTES = 2**26


def file_name(source: str, export_date: date) -> str:
    """Return the CSV file name for a source, percent-encoding bytes that are unsafe in paths."""
    encoded_source = re.sub(
        rb"[^A-Za-z0-9_-]", lambda match: b"%%%02X" % match[0][0], source.encode()
    )
    return f"{encoded_source.decode()}_processed_{export_date:%Y%m%d}.csv"


def export_classes(
    silver_df: DataFrame,
    target: str,
    export_date: date,
    rows_per_file: int = ROWS_PER_FILE,
) -> str:
    """Write ``silver_df`` as the export for ``export_date`` and return the output folder.

    A source with more than ``rows_per_file`` classes is split across multiple tasks and folders.
    """
    spark = configure(silver_df.sparkSession)
    columns = SILVER.columns
    export_id = uuid.uuid4().hex
    date_folder = Folder(spark, f"{target}/{export_date:%Y%m%d}")
    export_uri = f"{date_folder.uri}/{export_id}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_filesystem(export_uri)
        for (part, source), chunks in groupby(
            _split_batches_by_source(batches), key=lambda chunk: chunk[:2]
        ):
            path = f"{base_path}/part-{part:05d}/{file_name(source, export_date)}"
            _write_file(
                filesystem, path, (batch.select(columns) for *_, batch in chunks)
            )
        yield from ()

    partitioned_df = _repartition_for_export(SILVER.conform(silver_df), rows_per_file)
    sorted_df = partitioned_df.sortWithinPartitions("source", "start_ts", "class_id")
    sorted_df.mapInArrow(write_partition, "part int").write.format("noop").mode(
        "append"
    ).save()
    date_folder.create_text(
        f"edition-{_get_latest_export_version(date_folder) + 1:010d}.txt", export_id
    )
    return export_uri


def read_export(spark: SparkSession, target: str, export_date: date) -> DataFrame:
    """Read the latest complete export for ``export_date``, with a leading ``file_name`` column."""
    date_folder = Folder(configure(spark), f"{target}/{export_date:%Y%m%d}")
    if not (version := _get_latest_export_version(date_folder)):
        raise FileNotFoundError(f"{date_folder.uri} holds no complete export")
    export_id = date_folder.read_text(f"edition-{version:010d}.txt")
    part_uris = [
        f"{date_folder.uri}/{export_id}/{name}" for name in date_folder.names(export_id)
    ]
    schema = to_arrow_schema(StructType.fromDDL(SILVER.schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_index in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            filesystem, part_path = resolve_filesystem(part_uris[part_index])
            for file_info in filesystem.get_file_info(fs.FileSelector(part_path)):
                if file_info.extension == "csv":
                    yield from _read_file(filesystem, file_info, schema)

    part_indices_df = spark.range(len(part_uris), numPartitions=len(part_uris) or 1)
    return part_indices_df.mapInArrow(
        read_partition, f"file_name string, {SILVER.schema}"
    )


def _get_latest_export_version(date_folder: Folder) -> int:
    matches = filter(
        None, map(_EXPORT_VERSION_PATTERN.fullmatch, date_folder.names("."))
    )
    return max((int(match[1]) for match in matches), default=0)


def _repartition_for_export(classes_df: DataFrame, rows_per_file: int) -> DataFrame:
    """Add a ``part`` column and repartition so that each part is written by its own task."""
    counts_df, metrics = write_with_metrics(
        classes_df.groupBy("source").count(), rows=F.zeroifnull(F.sum("count"))
    )
    parallelism = classes_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(-(-metrics.rows // rows_per_file), parallelism)
    file_count = F.ceil(F.col("count") / rows_per_file).alias("files")
    large_sources_df = counts_df.select("source", file_count).where("files > 1")
    salt = F.zeroifnull(F.pmod(F.xxhash64("class_id"), "files"))
    partition_id = F.pmod(F.hash("source") + salt, F.lit(num_partitions)).cast("int")
    joined_df = lookup_join(
        classes_df, large_sources_df, ["source"], "left", spread_by=["class_id"]
    )
    return (
        joined_df.withColumn("part", partition_id)
        .drop("files")
        .repartitionById(num_partitions, "part")
    )


def _split_batches_by_source(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, str, pa.RecordBatch]]:
    """Split a partition's batches at source boundaries, yielding ``(part, source, batch)``."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["source"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            yield batch["part"][start].as_py(), batch["source"][start].as_py(), batch[
                start:end
            ]


def _write_file(
    filesystem: fs.FileSystem, path: str, batches: Iterator[pa.RecordBatch]
) -> None:
    """Write a CSV file atomically. Task retries write the same rows to the same path."""
    parent_dir = posixpath.dirname(path)
    first_batch = next(batches)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream, csv.CSVWriter(
        stream, first_batch.schema
    ) as writer:
        writer.write(first_batch)
        for batch in batches:
            writer.write(batch)
    filesystem.move(temp_path, path)


def _read_file(
    filesystem: fs.FileSystem, file_info: fs.FileInfo, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    options = (
        csv.ReadOptions(
            use_threads=False, block_size=min(file_info.size + 1, _BLOCK_BYTES)
        ),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            column_types=schema,
            include_columns=schema.names,
            null_values=[""],
            strings_can_be_null=True,
            quoted_strings_can_be_null=False,
        ),
    )
    with filesystem.open_input_stream(file_info.path) as stream:
        for batch in csv.open_csv(stream, *options):
            yield batch.add_column(
                0, "file_name", pa.repeat(file_info.base_name, len(batch))
            )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
