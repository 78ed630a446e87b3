"""Write pages to Zstandard-compressed WARC archives and read archives as a DataFrame of records.

Tasks stream files through PyArrow filesystems one record at a time, so an archive may be larger
than executor memory. Large archives are split across multiple tasks for decoding. The folder must
be on storage shared by all executors.
"""

from __future__ import annotations

import io
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotlake.llm.columns import get_columns, empty_if_null
from slotlake.llm.warc_format import (
    FormatError,
    Frame,
    RecordSummary,
    build_dictionary_frame,
    format_record,
    parse_record,
    read_frames,
    split_archive,
)
from slotlake.operators.frames import get_shuffle_partitions, unique_column_name
from slotlake.operators.groups import lookup_join, salted_join
from slotlake.session import checkpoint, get_size_setting_bytes
from slotlake.sources.filesystem import Folder
from slotlake.sources.task_files import resolve_filesystem

RECORD_SCHEMA = """archive string, offset long, length long, error string, record_id string,
    record_type string, date timestamp, url string, page_id long, refers_to_record string,
    payload_digest string, payload_bytes long"""
CONTENT_SCHEMA = "fields map<string, string>, http_header binary, payload binary"

# Table inside an output folder that lists its committed archives.
MANIFEST_FILENAME = "manifest.parquet"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"

# A dictionary is trained on an archive's first records, if there are enough to justify the cost.
_DICTIONARY_BYTES = 32 * 2**10
_TRAINING_BYTES = 2**20
_MIN_TRAINING_RECORDS = 16
_BATCH_BYTES = 4 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a ``response`` and the others become ``revisit`` records that refer to it. Duplicate
    rows produce identical records. A page with a null id is always a response. Null html is written
    as an empty payload and a null URL as ``about:blank``. Other columns are ignored.

    Returns a manifest with each archive's ``path``, ``records`` and ``bytes``, which is saved in
    the folder once all archives are complete. It excludes orphan files from failed task attempts.
    """
    spark = pages.sparkSession
    payload = empty_if_null("html").cast("binary")
    folder = Folder(spark, folder).uri
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .where("original < last")
        .drop("last")
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(date, **page)
            for batch in batches
            for page in batch.to_pylist()
        )
        while training_records := list(
            _take_until_bytes(records, min(_TRAINING_BYTES, archive_bytes))
        ):
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            yield pa.RecordBatch.from_pylist(
                [_write_archive(path, training_records, records, archive_bytes)]
            )

    joined_pages = lookup_join(
        hashed_pages, checkpoint(originals), ["digest"], "left", spread_by=["page_id"]
    )
    manifest = joined_pages.mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest.write.parquet(f"{folder}/{MANIFEST_FILENAME}")
    return spark.read.parquet(f"{folder}/{MANIFEST_FILENAME}")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the manifest, falling back to all ``*.warc.zst`` files."""
    if Folder(spark, f"{folder}/{MANIFEST_FILENAME}").exists():
        return spark.read.parquet(f"{folder}/{MANIFEST_FILENAME}").select("path")
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.warc.zst")
    return reader.format("binaryFile").load(folder).select("path")


def read_archives(
    archives: DataFrame, with_content: bool = True, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the archive at each ``path``, returning one row per record; see ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate the record's frame. ``payload_digest`` is the SHA-256 of the
    payload as read, or the declared digest for a revisit. If ``with_content`` is false, the
    ``CONTENT_SCHEMA`` columns are validated but not returned, and payloads may be any size:
    records larger than ``max_record_bytes`` are decoded and hashed in chunks.

    Nothing is dropped silently. A corrupt frame, an invalid record, or requested content larger
    than ``max_record_bytes`` produces a row with an ``error``. Empty archives and null paths
    produce no rows. As with Spark's built-in file sources, archives are split according to
    ``spark.sql.files.maxPartitionBytes``.
    """
    schema = StructType.fromDDL(
        RECORD_SCHEMA + (f", {CONTENT_SCHEMA}" if with_content else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, end in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            with _open(path) as file:
                rows, buffered_bytes = [], 0
                for frame in read_frames(
                    file, max_record_bytes, start, end, not with_content
                ):
                    location = {
                        "archive": path,
                        "offset": frame.offset,
                        "length": frame.length,
                    }
                    rows.append(location | _frame_to_row(frame))
                    buffered_bytes += len(frame.content or f"{path}{frame.summary}")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    splits = plan_archive_splits(archives)
    return splits.repartition(get_shuffle_partitions(splits)).mapInArrow(
        read_partition, schema
    )


def plan_archive_splits(archives: DataFrame) -> DataFrame:
    """Return the ``path``, ``start`` and ``end`` of each frame-aligned input split."""
    split_bytes = get_size_setting_bytes(
        archives.sparkSession, "spark.sql.files.maxPartitionBytes"
    )

    def compute_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open(path) as file:
                starts, ends = zip(*split_archive(file, split_bytes))
            yield pa.record_batch(
                {"path": [path] * len(starts), "start": starts, "end": ends}
            )

    paths = archives.select("path").where("path IS NOT NULL")
    repartitioned_paths = paths.repartition(
        archives.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_paths.mapInArrow(
        compute_splits, "path string, start long, end long"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload_bytes`` and ``refers_to`` (a page id) from its response.

    Both are null if the response is not in ``records``, which is scanned more than once. An
    existing ``refers_to`` column is replaced; all other columns are preserved regardless of name.
    """
    join_key = unique_column_name(records, "_response_id")
    response_col = unique_column_name(records, "_response")
    response_info = F.struct(
        F.min("page_id").alias("refers_to"), F.min("payload_bytes").alias("bytes")
    )
    responses = (
        records.where("record_type = 'response'")
        .groupBy("record_id")
        .agg(response_info)
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn(join_key, F.col("refers_to_record"))
    resolved = salted_join(
        revisits,
        responses.toDF(join_key, response_col),
        [join_key],
        "left",
        spread_by=["record_id"],
    ).withColumns(
        {
            "payload_bytes": F.col(response_col)["bytes"],
            "refers_to": F.col(response_col)["refers_to"],
        }
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("long")
    )
    return non_revisits.union(resolved.select(get_columns(non_revisits)))


def _open(path: str) -> BinaryIO:
    filesystem, fs_path = resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), 2**20)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _format_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original) and page_id != original
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARACTERS),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"{_HTTP_HEADER_TEMPLATE.format(len(payload))}\r\n\r\n".encode()
    return format_record(fields, http_header if is_revisit else http_header + payload)


def _take_until_bytes(chunks: Iterable[bytes], limit: int) -> Iterator[bytes]:
    """Yield ``chunks`` up to and including the one that brings the total to ``limit`` bytes."""
    for chunk in chunks:
        yield chunk
        if (limit := limit - len(chunk)) <= 0:
            return


def _write_archive(
    path: str,
    training_records: list[bytes],
    remaining_records: Iterator[bytes],
    target_bytes: int,
) -> dict:
    """Write all ``training_records``, then ``remaining_records`` until reaching ``target_bytes``."""
    dictionary = None
    if len(training_records) >= _MIN_TRAINING_RECORDS:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, training_records, k=256, d=8
        )
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)

    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(
        fs_path, compression=None, buffer_size=2**20
    ) as file:
        bytes_written = (
            file.write(build_dictionary_frame(dictionary)) if dictionary else 0
        )
        for record_count, record in enumerate(
            itertools.chain(training_records, remaining_records), 1
        ):
            bytes_written += file.write(encoder.compress(record))
            if bytes_written >= target_bytes and record_count >= len(training_records):
                break
    return {"path": path, "records": record_count, "bytes": bytes_written}


def _frame_to_row(frame: Frame) -> dict:
    if frame.error:
        return {"error": frame.error}
    if frame.summary:
        return _summary_to_row(frame.summary)
    try:
        record = parse_record(frame.content)
    except FormatError as error:
        return {"error": str(error)}
    content = {
        name: getattr(record, name) for name in ("fields", "http_header", "payload")
    }
    return _summary_to_row(record.summary()) | content


def _summary_to_row(summary: RecordSummary) -> dict:
    fields = summary.fields
    if fields["warc-type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    else:
        digest = summary.payload_digest
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "date": summary.date,
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get("page-id", "")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": summary.payload_bytes,
    }


def _parse_long(text: str) -> int | None:
    is_integer = len(text) <= 20 and text.removeprefix("-").isdecimal()
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None
