"""Read and write web archives (WARC 1.1). Each archive is represented as a row with its file name and bytes."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.batches import chunks
from millrace.llm.corpus import text_or_empty
from millrace.sources.folder import Folder

ARCHIVE_BYTES = 32 << 20
ARCHIVES = "archive string, content binary"
_GZIP = b"\x1f\x8b\x08"
_PLAIN = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 31
_INFLATED_STEP = 1 << 14
_RECORDS_PER_BATCH = 256
_CONTENT_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*([0-9]{1,18})", re.IGNORECASE)
_RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
    }
)


class Record(NamedTuple):
    """A byte range of an archive, with its raw header (``head``) and content ``block``. Both are None if it is corrupt."""

    offset: int
    length: int
    head: bytes | None = None
    block: bytes | None = None

    @property
    def headers(self) -> dict[str, str]:
        """The header fields, keyed by lowercase name."""
        fields = (
            line.partition(":")
            for line in (self.head or b"").decode(errors="replace").split("\r\n")[1:]
        )
        return {name.lower(): value.strip() for name, _, value in fields}


def build_archives(
    pages: DataFrame, captured_at: datetime, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Build archives of about ``archive_bytes``, with one gzip member per (page_id, url, html) row.

    Each task builds its own archives, so there is no shuffle, and retries produce identical output. Null html becomes
    an empty block, the header for a null id or url is omitted, and whitespace in URLs is percent-encoded.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def serialize_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        content = bytearray()
        for chunk in chunks(batches):
            for page in zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            ):
                content += zlib.compress(
                    _build_resource_record(*page, date), 1, _GZIP_FORMAT
                )
                if len(content) >= archive_bytes:
                    yield bytes(content)
                    content.clear()
        if content:
            yield bytes(content)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index, content in enumerate(serialize_archives(batches)):
            name = f"pages-{TaskContext.get().partitionId():06d}-{index:05d}.warc.gz"
            yield pa.record_batch({"archive": [name], "content": [content]})

    rows = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("text")
    )
    return rows.sortWithinPartitions("page_id", "url", "text").mapInArrow(
        build_partition, ARCHIVES
    )


def write_archives(archives: DataFrame, folder: str) -> None:
    """Write each archive atomically to a file in a shared folder, which must be accessible to PyArrow."""
    uri = quote(Folder(archives.sparkSession, folder).make().path, safe=":/@")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for name, content in iter_archives(batches):
            temp_path = f"{path}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content)
            fs.create_dir(f"{path}/{name}".rpartition("/")[0])
            fs.move(temp_path, f"{path}/{name}")
            yield pa.record_batch({"archive": [name]})

    archives.mapInArrow(write_partition, "archive string").write.format("noop").mode(
        "append"
    ).save()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, named by relative path. Each must be under 2 GB."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr("path", F.lit(len(Folder(spark, folder).path) + 2))
    return reader.load(folder).select(relative_path.alias("archive"), "content")


def read_records(archives: DataFrame) -> DataFrame:
    """Return each record's archive, offset, length, headers and block. Corrupt ranges become rows with a null block."""

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, content in iter_archives(batches):
            for records in batched(split_records(content), _RECORDS_PER_BATCH):
                rows = [
                    (name, record.offset, record.length, record.headers, record.block)
                    for record in records
                ]
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), schema=_RECORDS
                )

    return archives.mapInArrow(parse_partition, from_arrow_schema(_RECORDS))


def iter_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Yield the name and bytes of each archive. Null content is treated as empty."""
    for batch in batches:
        for name, content in zip(batch["archive"], batch["content"], strict=True):
            yield name.as_py(), content.as_py() or b""


def split_records(content: bytes) -> Iterator[Record]:
    """Yield records covering every byte of an uncompressed or per-record gzipped archive.

    After a corrupt range, parsing resumes at the next valid record.
    """
    magic_pattern = re.compile(re.escape(_GZIP) + b"|" + re.escape(_PLAIN))
    last_end = 0
    position = 0
    while match := magic_pattern.search(content, position):
        record = (
            _parse_compressed_record if match[0] == _GZIP else _parse_plain_record
        )(content, match.start())
        if record is None:
            position = match.end()
            continue
        if last_end < record.offset:
            yield Record(last_end, record.offset - last_end)
        yield record
        last_end = position = record.offset + record.length
    if last_end < len(content):
        yield Record(last_end, len(content) - last_end)


def _parse_plain_record(content: bytes, offset: int) -> Record | None:
    header_end = content.find(_BLANK_LINE, offset)
    length_match = (
        _CONTENT_LENGTH.search(content, offset, header_end)
        if content.startswith(_PLAIN, offset)
        else None
    )
    if length_match is None:
        return None
    start = header_end + len(_BLANK_LINE)
    end = start + int(length_match[1])
    if not content.startswith(_BLANK_LINE, end):
        return None
    return Record(
        offset,
        end + len(_BLANK_LINE) - offset,
        content[offset:header_end],
        content[start:end],
    )


def _parse_compressed_record(content: bytes, offset: int) -> Record | None:
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    position = offset
    try:
        while not decompressor.eof and position < len(content):
            chunk = content[position : position + _INFLATED_STEP]
            parts.append(decompressor.decompress(chunk))
            position += len(chunk)
    except zlib.error:
        return None
    decompressed = b"".join(parts)
    record = _parse_plain_record(decompressed, 0) if decompressor.eof else None
    if record is None or record.length < len(decompressed):
        return None
    return record._replace(
        offset=offset, length=position - len(decompressor.unused_data) - offset
    )


def _build_resource_record(
    page_id: int | None, url: str | None, block: bytes, date: str
) -> bytes:
    digest = hashlib.sha256(block).hexdigest()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {date} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\s]", lambda match: quote(match[0]), url),
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
