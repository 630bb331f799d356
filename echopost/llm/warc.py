"""Read and write WARC archives stored as a shared dictionary followed by one Zstandard frame per record."""

import io
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    regexp_extract,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from echopost.llm import warc_format
from echopost.llm.tasks import (
    SLICE_BYTES,
    Columns,
    cut,
    map_batches,
    staged_job,
    to_utf8_bytes,
)
from echopost.llm.warc_format import ArchiveError, Record
from echopost.operators.skew import skew_join
from echopost.sources.files import Location, write_new
from echopost.sources.scratch import materialize

SUFFIX = ".warc.zst"

RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
    "headers map<string,string>, payload binary, payload_bytes bigint, payload_digest string, error string"
)

_COLUMNS = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
_HEADER_BY_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="

# The dictionary only affects the compression ratio. It is trained on the leading bytes of this many pages.
_DICTIONARY_PAGES = 1000
_DICTIONARY_PAGE_BYTES = 8192
_DICTIONARY_BYTES = 110 * 1024


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    streamed: bool = False,
    max_record_bytes: int = 2**30,
) -> DataFrame:
    """Recursively read the ``.warc.zst`` files at ``path`` into one :data:`RECORD_SCHEMA` row per record.

    The dictionary may be uncompressed, compressed or absent. Other skippable frames are ignored. Each record's
    version, required headers, length and digests are validated. ``payload`` is the block without its HTTP
    headers, and ``payload_digest`` is its base32 SHA-1. A revisit record has no payload, but reports the length
    and digest of the original. An empty file or directory produces no rows.

    Args:
        strict: If true, a corrupt record fails the job. Otherwise it produces a row with only ``archive``,
            ``offset`` and ``error`` set.
        streamed: If true, tasks open the files with PyArrow and read one record at a time, which suits
            multi-gigabyte archives. Otherwise Spark loads each file whole, which works on any file system it supports.
        max_record_bytes: Maximum decompressed record size. Larger records are treated as corrupt.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = files.select("path", *([] if streamed else ["content"]))
    return map_batches(
        files, partial(_read_files, strict, max_record_bytes), RECORD_SCHEMA
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one WARC record per row to a new directory, with one archive per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a
    response record, and the others become revisit records that refer to it. Rows that tie for the smallest id or
    have a null id are always responses. A null page is written as empty and a null URL as ``about:blank``.
    Characters not allowed in a URI are percent-encoded. Other columns are ignored.
    Use :func:`extract_page_id` to recover the integer page id from a record id.

    Args:
        captured_at: Capture timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        col(id).alias("id"),
        to_utf8_bytes(url).alias("url"),
        to_utf8_bytes(html).alias("payload"),
    )
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    with staged_job(spark):
        groups = df.where(
            col("id").isNotNull() & (length("payload") >= min_revisit_bytes)
        ).groupBy("content")
        groups = groups.agg(
            F.min(struct("id", "url")).alias("original"), count("*").alias("copies")
        )
        originals = materialize(groups.where(col("copies") > 1).drop("copies"))
        original = when(col("id") != col("original.id"), col("original")).alias(
            "original"
        )
        records = skew_join(df, originals, ["content"], "id").select(
            "id", "url", "payload", original
        )
        frames = map_batches(
            records,
            partial(_compress, date, _train_dictionary(df, date)),
            "frames binary",
        )
        # The text writer passes bytes through unchanged and commits each task once, on any file system. The line
        # separator is an empty skippable frame, which readers ignore.
        options = {
            "lineSep": warc_format.EMPTY_FRAME.decode(),
            "compression": "none",
            "maxRecordsPerFile": 0,
        }
        write_new(frames.select(col("frames").cast("string")), path, "text", **options)
    output_dir = Location(spark, path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            (output_dir / name).move_to(
                output_dir / f"{name.removesuffix('.txt')}{SUFFIX}"
            )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`. Other record ids give null."""
    return regexp_extract(record_id, r"^<urn:x-page:(-?\d+):", 1).try_cast("bigint")


def _build_record(
    date: str, id: int | None, url: bytes, payload: bytes, original: dict | None = None
) -> bytes:
    def encode_uri(raw_url: bytes) -> str:
        return quote(raw_url, safe=_URI_SAFE_CHARS) or "about:blank"

    digest = warc_format.digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<urn:x-page:{'' if id is None else id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return warc_format.format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:x-page:{original['id']}:{digest}>",
        "WARC-Refers-To-Target-URI": encode_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.format_record(headers | revisit_headers, http_header)


def _train_dictionary(df: DataFrame, date: str) -> bytes | None:
    """Train a Zstandard dictionary. With too little data, return None so the archives are written without one."""
    truncated = df.select(
        "id",
        *(substring(name, 1, _DICTIONARY_PAGE_BYTES) for name in ("url", "payload")),
    )
    samples = [_build_record(date, *row) for row in truncated.take(_DICTIONARY_PAGES)]
    dict_size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    with suppress(zstandard.ZstdError):
        return zstandard.train_dictionary(dict_size, samples, k=1000, d=8).as_bytes()
    return None


def _compress(
    date: str, dictionary: bytes | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, write_checksum=True
    ).compress
    dict_frame = warc_format.build_dictionary_frame(dictionary) if dictionary else b""
    for batch in batches:
        for chunk in cut(batch["payload"]):
            yield {
                "frames": [
                    dict_frame
                    + b"".join(
                        compress(_build_record(date, **row))
                        for row in batch[chunk].to_pylist()
                    )
                ]
            }
            dict_frame = b""


def _read_files(
    strict: bool, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for path, archive in _open_files(batches):
        for offset, record in warc_format.read_records(archive, max_record_bytes):
            if strict and isinstance(record, ArchiveError):
                raise ArchiveError(f"{path}, at byte {offset}: {record}")
            rows.append({"archive": path, "offset": offset} | _record_to_row(record))
            if (
                buffered_bytes := buffered_bytes
                + len(rows[-1].get("payload") or b"")
                + len(path)
            ) >= SLICE_BYTES:
                yield {name: [row.get(name) for row in rows] for name in _COLUMNS}
                rows, buffered_bytes = [], 0
    yield {name: [row.get(name) for row in rows] for name in _COLUMNS}


def _open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for row_idx, path in enumerate(batch["path"].to_pylist()):
            if "content" in batch.column_names:
                yield path, pa.BufferReader(batch["content"][row_idx].as_buffer())
                continue
            filesystem, file_path = pyarrow.fs.FileSystem.from_uri(
                quote(path, safe=":/@")
            )
            with io.BufferedReader(
                filesystem.open_input_file(file_path), SLICE_BYTES
            ) as archive:
                yield path, archive


def _record_to_row(record: Record | ArchiveError) -> dict:
    if isinstance(record, ArchiveError):
        return {"error": str(record)}
    return record._asdict() | {
        column: record.headers.get(header)
        for column, header in _HEADER_BY_COLUMN.items()
    }
