"""Parse and serialize WARC records (ISO 28500) in the IIPC's Zstandard framing.

An archive may begin with a skippable frame containing an optionally compressed dictionary.
Each record follows in its own frame. Any other skippable frames are extensions and are
ignored.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import BinaryIO

import zstandard

# Magic numbers for a frame, a dictionary, and the skippable frame that contains a dictionary.
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
DICTIONARY_MAGIC = struct.pack("<I", 0xEC30A437)
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)

_SKIPPABLE_MAGIC_PATTERN = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)", re.DOTALL)
_CONTENT_LENGTH_PATTERN = re.compile(r"0*([0-9]{1,20})")
_LINE_FOLDING_PATTERN = re.compile(r"\r\n[ \t]+")
_HEADER_TERMINATOR = b"\r\n\r\n"
_SEARCH_BYTES = 2**16
_STREAM_BYTES = 2**20
_MAX_FRAME_HEADER_BYTES = 18


class FormatError(ValueError):
    """Raised when a frame or record is malformed."""


_CORRUPTION_ERRORS = (FormatError, zstandard.ZstdError)


@dataclass(frozen=True)
class RecordSummary:
    """A record's metadata, with the payload size and SHA-256 instead of the content block."""

    fields: dict[str, str]
    date: datetime
    payload_bytes: int
    payload_digest: str


@dataclass(frozen=True)
class Frame:
    """The result of decoding ``length`` bytes at ``offset``: content, a summary or an error."""

    offset: int
    length: int
    content: bytes | None = None
    error: str | None = None
    summary: RecordSummary | None = None


@dataclass(frozen=True)
class Record:
    """A parsed record: fields keyed by lowercase name, date, optional HTTP header and payload."""

    fields: dict[str, str]
    date: datetime
    http_header: bytes | None
    payload: bytes

    def summary(self) -> RecordSummary:
        digest = hashlib.sha256(self.payload).hexdigest()
        return RecordSummary(self.fields, self.date, len(self.payload), digest)


def read_frames(
    file: BinaryIO,
    max_bytes: int,
    start: int = 0,
    end: int | None = None,
    summarize: bool = False,
) -> Iterator[Frame]:
    """Decode a seekable archive, or a split from :func:`split_archive`, one frame at a time.

    Corrupt data and frames whose content exceeds ``max_bytes`` yield a frame with an error. Reading
    resumes at the next frame, so every byte outside the skippable frames is accounted for.
    With ``summarize``, a frame that may exceed the limit is streamed and yields a record summary.
    """
    offset = start
    end = file.seek(0, 2) if end is None else end
    try:
        decoder = _create_archive_decoder(file, end, max_bytes)
    except _CORRUPTION_ERRORS as error:
        decoder = zstandard.ZstdDecompressor()
        # Every split reads the dictionary, but only the one that contains it reports corruption.
        if start == 0:
            offset = _find_next_frame(file, 1, end)
            yield Frame(0, offset, error=str(error))
    while offset < end:
        try:
            magic, next_offset = _scan_frame_headers(file, offset, end)
            if (
                magic == FRAME_MAGIC
                and summarize
                and not _can_decode_in_memory(file, offset, next_offset, max_bytes)
            ):
                yield _stream_frame(decoder, file, offset, next_offset, max_bytes)
            elif magic == FRAME_MAGIC:
                frame = _read_frame(file, offset, next_offset, max_bytes)
                yield Frame(offset, len(frame), _decompress(decoder, frame, max_bytes))
        except _CORRUPTION_ERRORS as error:
            next_offset = _find_next_frame(file, offset + 1, end)
            yield Frame(offset, next_offset - offset, error=str(error))
        offset = next_offset


def split_archive(file: BinaryIO, split_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned ``(start, end)`` splits of about ``split_bytes`` that cover an archive.

    Nothing is decompressed. Boundaries are found by walking the frame headers, because searching
    for the magic number would also match frames of an archive nested in a record's payload.
    """
    file_size, start, offset = file.seek(0, 2), 0, 0
    while offset < file_size and file_size - start > split_bytes:
        try:
            magic, next_offset = _scan_frame_headers(file, offset, file_size)
        except _CORRUPTION_ERRORS:
            magic, next_offset = None, _find_next_frame(file, offset + 1, file_size)
        if magic == FRAME_MAGIC and offset - start >= split_bytes:
            yield start, offset
            start = offset
        offset = next_offset
    yield start, file_size


def _scan_frame_headers(file: BinaryIO, offset: int, limit: int) -> tuple[bytes, int]:
    """Return the magic number and end offset of the frame at ``offset``, reading only headers."""

    def check_bounds(position: int) -> int:
        if position > limit:
            raise FormatError("the archive ends inside a frame")
        return position

    def read_at(position: int, count: int) -> bytes:
        check_bounds(position + count)
        file.seek(position)
        return file.read(count)

    magic = read_at(offset, 4)
    if _SKIPPABLE_MAGIC_PATTERN.match(magic):
        return magic, check_bounds(
            offset + 8 + int.from_bytes(read_at(offset + 4, 4), "little")
        )
    if magic != FRAME_MAGIC:
        raise FormatError("not a Zstandard frame")
    header = read_at(offset, 5)
    end = offset + zstandard.frame_header_size(header)
    is_last_block = False
    while not is_last_block:
        block_header = int.from_bytes(read_at(end, 3), "little")
        is_last_block = block_header & 1
        is_rle = (block_header >> 1) & 3 == 1
        block_size = block_header >> 3
        end += 3 + (1 if is_rle else block_size)
    has_checksum = header[4] & 4
    return magic, check_bounds(end + (4 if has_checksum else 0))


def _can_decode_in_memory(file: BinaryIO, start: int, end: int, max_bytes: int) -> bool:
    """Return whether a frame declares its content size and is small enough to decode in memory."""
    file.seek(start)
    content_size = zstandard.frame_content_size(file.read(_MAX_FRAME_HEADER_BYTES))
    return 0 <= content_size <= max_bytes and end - start <= 2 * max_bytes


class _BoundedReader:
    """Reads a file from ``start`` to ``end``, so that a decoder cannot read past one frame."""

    def __init__(self, file: BinaryIO, start: int, end: int) -> None:
        self._file, self._end = file, end
        file.seek(start)

    def read(self, count: int) -> bytes:
        return self._file.read(min(count, self._end - self._file.tell()))


def _stream_frame(
    decoder: zstandard.ZstdDecompressor,
    file: BinaryIO,
    start: int,
    end: int,
    max_bytes: int,
) -> Frame:
    with io.BufferedReader(
        decoder.stream_reader(_BoundedReader(file, start, end))
    ) as stream:
        try:
            return Frame(
                start, end - start, summary=summarize_record(stream, max_bytes)
            )
        except FormatError as error:
            # Drain the stream to distinguish an invalid record from a corrupt frame.
            while stream.read(_STREAM_BYTES):
                pass
            return Frame(start, end - start, error=str(error))


def _read_frame(file: BinaryIO, start: int, end: int, max_bytes: int) -> bytes:
    if end - start > 2 * max_bytes:
        raise FormatError(f"the frame holds more than {max_bytes} bytes")
    file.seek(start)
    return file.read(end - start)


def _decompress(
    decoder: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    if zstandard.frame_content_size(frame) > max_bytes:
        raise FormatError(f"the frame holds more than {max_bytes} bytes")
    return decoder.decompress(frame, max_output_size=max_bytes)


def _create_archive_decoder(
    file: BinaryIO, limit: int, max_bytes: int
) -> zstandard.ZstdDecompressor:
    """Create a decoder using the dictionary in the archive's first frame, if present."""
    file.seek(0)
    if file.read(4) != DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    dictionary = _read_frame(file, 8, _scan_frame_headers(file, 0, limit)[1], max_bytes)
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    if not dictionary.startswith(DICTIONARY_MAGIC) or len(dictionary) > max_bytes:
        raise FormatError("the dictionary frame holds no usable dictionary")
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _find_next_frame(file: BinaryIO, offset: int, limit: int) -> int:
    while offset < limit:
        file.seek(offset)
        if (
            match_index := file.read(_SEARCH_BYTES + len(FRAME_MAGIC)).find(FRAME_MAGIC)
        ) >= 0:
            return offset + match_index
        offset += _SEARCH_BYTES
    return limit


def parse_record(content: bytes) -> Record:
    """Parse a frame's single record, validating its version, fields, lengths and digests."""
    header, separator, rest = content.partition(_HEADER_TERMINATOR)
    fields = _parse_fields(header + separator)

    block = rest.removesuffix(_HEADER_TERMINATOR)
    if len(block) == len(rest):
        raise FormatError("the record does not end in two line breaks")
    if _parse_content_length(fields) != len(block):
        raise FormatError(f"content-length differs from the block's {len(block)} bytes")

    http_header, payload = None, block
    if block and _is_http(fields):
        http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    validator = _DigestValidator(fields)
    validator.update(block, payload)
    validator.check()
    return Record(fields, _parse_warc_date(fields["warc-date"]), http_header, payload)


def summarize_record(stream: BinaryIO, max_header_bytes: int) -> RecordSummary:
    """Validate a record like :func:`parse_record`, but in chunks, so its block may be any size."""
    fields = _parse_fields(b"".join(_read_header_lines(stream, max_header_bytes)))
    validator = _DigestValidator(fields)
    payload_bytes = _parse_content_length(fields)
    if _is_http(fields):
        for line in _read_header_lines(stream, payload_bytes):
            validator.update(line, b"")
            payload_bytes -= len(line)
    payload_hasher = hashlib.sha256()
    remaining_bytes = payload_bytes
    while chunk := stream.read(min(remaining_bytes, _STREAM_BYTES)):
        validator.update(chunk, chunk)
        payload_hasher.update(chunk)
        remaining_bytes -= len(chunk)
    if stream.read(len(_HEADER_TERMINATOR) + 1) != _HEADER_TERMINATOR:
        raise FormatError(
            "the record does not end in two line breaks after its content-length"
        )
    validator.check()
    return RecordSummary(
        fields,
        _parse_warc_date(fields["warc-date"]),
        payload_bytes,
        payload_hasher.hexdigest(),
    )


def _read_header_lines(stream: BinaryIO, limit: int) -> Iterator[bytes]:
    """Yield header lines through the terminating blank line, reading at most ``limit`` bytes."""
    tail = b""
    while tail != _HEADER_TERMINATOR and (
        line := stream.readline(min(limit, _STREAM_BYTES))
    ):
        tail = (tail + line)[-len(_HEADER_TERMINATOR) :]
        limit = limit - len(line)
        yield line


def _parse_fields(raw_header: bytes) -> dict[str, str]:
    header, separator, _ = raw_header.partition(_HEADER_TERMINATOR)
    version, *lines = _LINE_FOLDING_PATTERN.sub(
        " ", header.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1") or not separator:
        raise FormatError("no WARC 1.0 or 1.1 header")
    if not all(matches := [_FIELD_PATTERN.fullmatch(line) for line in lines]):
        raise FormatError("a header line is not a field")
    fields: dict[str, str] = {}
    for match in matches:
        name, value = match[1].lower(), match[2].strip(" \t")
        if name in fields and name in _MANDATORY_FIELDS:
            raise FormatError(f"{name} is repeated")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise FormatError(f"{missing[0]} is missing")
    return fields


def _parse_content_length(fields: dict[str, str]) -> int:
    if not (match := _CONTENT_LENGTH_PATTERN.fullmatch(fields["content-length"])):
        raise FormatError("content-length is not a size")
    return int(match[1])


def _is_http(fields: dict[str, str]) -> bool:
    return fields.get("content-type", "").lower().startswith("application/http")


def _parse_warc_date(text: str) -> datetime:
    try:
        date = datetime.fromisoformat(text)
    except ValueError:
        raise FormatError("warc-date is not a date") from None
    return date if date.tzinfo else date.replace(tzinfo=UTC)


class _DigestValidator:
    """Validates a record's hex or base32 digests, skipping any with an unknown algorithm."""

    def __init__(self, fields: dict[str, str]) -> None:
        digest_fields = ["warc-block-digest"]
        is_complete = not fields.keys() & {"warc-truncated", "warc-segment-number"}
        if is_complete and fields["warc-type"] != "revisit":
            digest_fields.append("warc-payload-digest")
        self._digests = []
        for name in digest_fields:
            algorithm, _, expected = fields.get(name, "").lower().partition(":")
            if algorithm in ("md5", "sha1", "sha256", "sha512"):
                self._digests.append(
                    (name, expected, hashlib.new(algorithm, usedforsecurity=False))
                )

    def update(self, block: bytes, payload: bytes) -> None:
        """Update the hashes with the next chunk of the block and that chunk's payload portion."""
        for name, _, hasher in self._digests:
            hasher.update(block if name == "warc-block-digest" else payload)

    def check(self) -> None:
        for name, expected, hasher in self._digests:
            if expected == hasher.hexdigest():
                continue
            if expected.rstrip("=") != base64.b32encode(
                hasher.digest()
            ).decode().lower().rstrip("="):
                raise FormatError(f"{name} does not match")


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null ``fields`` and adding ``Content-Length``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _HEADER_TERMINATOR, block, _HEADER_TERMINATOR])


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the leading frame for an archive whose records are compressed with ``dictionary``."""
    compressed = zstandard.compress(dictionary.as_bytes())
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed
