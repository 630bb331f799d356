"""Parse and serialize WARC 1.1 records, with Zstandard framing as specified by the IIPC."""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for compressed frames, skippable frames, and the skippable frame that holds the dictionary.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")

EMPTY_FRAME = _SKIPPABLE_HEADER.pack(_SKIPPABLE_MAGIC_RANGE.start, 0)

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_TYPES_REQUIRING_TARGET_URI = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
_NUMBER = re.compile(r"[0-9]{1,18}")
_BLANK_LINE = b"\r\n\r\n"

_MAX_DICTIONARY_BYTES = 8 * 2**20
_READ_BYTES = 8192


class ArchiveError(ValueError):
    """An archive or one of its records is malformed."""


class Record(NamedTuple):
    """A validated WARC record with lowercase header names.

    A revisit record has no payload, but reports the length and digest of the original.
    """

    headers: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in base32, the conventional encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block digest and content length to its headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            _SUPPORTED_VERSIONS[-1],
            *(f"{name}: {value}" for name, value in fields.items()),
        ]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def read_records(
    archive: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, Record | ArchiveError]]:
    """Yield each frame's offset with its record or error. After a corrupt frame, resume at the next one."""
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(archive))
    except (ArchiveError, zstandard.ZstdError) as error:
        yield 0, ArchiveError(f"unreadable dictionary: {error}")
        return
    while True:
        offset = archive.tell()
        try:
            if _read_skippable(archive, max_record_bytes):
                continue
            content = _decompress_frame(archive, decompressor, max_record_bytes)
        except (ArchiveError, zstandard.ZstdError) as error:
            yield offset, ArchiveError(f"broken frame: {error}")
            _seek_frame(archive, offset + 1)
            continue
        if content is None:
            return
        try:
            yield offset, parse_record(content)
        except ArchiveError as error:
            yield offset, error


def parse_record(content: bytes) -> Record:
    """Parse a decompressed frame as exactly one record, validating its required headers, length and digests."""
    raw_headers, _, rest = content.partition(_BLANK_LINE)
    version, headers = _parse_headers(raw_headers)
    if version not in _SUPPORTED_VERSIONS:
        raise ArchiveError("no WARC version line")
    if "" in headers:
        raise ArchiveError("malformed header line")
    record_type = headers.get("warc-type")
    required = {
        "warc-target-uri": record_type in _TYPES_REQUIRING_TARGET_URI,
        "warc-profile": record_type == "revisit",
    }
    if missing := [
        name
        for name in (*_REQUIRED_HEADERS, *filter(required.get, required))
        if not headers.get(name)
    ]:
        raise ArchiveError(f"missing header {missing[0]}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise ArchiveError("malformed warc-date")
    block = rest.removesuffix(_BLANK_LINE)
    if not rest.endswith(_BLANK_LINE) or _content_length(headers) != len(block):
        raise ArchiveError("content-length does not match the block")
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(_BLANK_LINE)
        _, http_headers = _parse_headers(raw_http_headers)
    if record_type == "revisit":
        algorithm, _, declared_digest = (
            headers.get("warc-payload-digest", "").upper().partition(":")
        )
        return Record(
            headers,
            None,
            _content_length(http_headers),
            declared_digest if algorithm == "SHA1" else None,
        )
    _check_digest(headers, "warc-payload-digest", payload)
    return Record(headers, payload, len(payload), digest(payload))


def _parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and header fields. A line without a colon is recorded under the empty name."""
    start_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    fields = (line.partition(":") for line in lines)
    return start_line, {
        name.lower() if colon else "": value.strip() for name, colon, value in fields
    }


def _content_length(headers: Mapping[str, str]) -> int | None:
    value = headers.get("content-length", "")
    return int(value) if _NUMBER.fullmatch(value) else None


def _check_digest(headers: Mapping[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise ArchiveError(f"{header_name} does not match")


def _read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, content = _read_skippable(archive, _MAX_DICTIONARY_BYTES) or (None, b"")
    if magic != _DICTIONARY_FRAME_MAGIC:
        return None
    if content.startswith(_FRAME_MAGIC):
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(content)
            .read(_MAX_DICTIONARY_BYTES)
        )
    return zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_FULLDICT
    )


def _read_skippable(archive: BinaryIO, max_bytes: int) -> tuple[int, bytes] | None:
    """Read the next frame's magic number and content if it is skippable. Otherwise rewind and return None."""
    start = archive.tell()
    header = archive.read(_SKIPPABLE_HEADER.size)
    magic, length = (
        _SKIPPABLE_HEADER.unpack(header)
        if len(header) == _SKIPPABLE_HEADER.size
        else (0, 0)
    )
    if magic not in _SKIPPABLE_MAGIC_RANGE:
        archive.seek(start)
        return None
    if length > max_bytes or len(content := archive.read(length)) < length:
        raise ArchiveError("a skippable frame is too long or cut short")
    return magic, content


def _decompress_frame(
    archive: BinaryIO, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes | None:
    """Decompress the next frame, or return None at the end of the archive."""
    frame = decompressor.decompressobj()
    chunks = []
    size = 0
    while not frame.eof:
        if not (compressed := archive.read(_READ_BYTES)):
            if chunks:
                raise ArchiveError("the archive is cut short")
            return None
        chunks.append(frame.decompress(compressed))
        if (size := size + len(chunks[-1])) > max_bytes:
            raise ArchiveError(f"the record is longer than {max_bytes} bytes")
    archive.seek(archive.tell() - len(frame.unused_data))
    return b"".join(chunks)


def _seek_frame(archive: BinaryIO, start: int) -> None:
    while True:
        archive.seek(start)
        window = archive.read(_READ_BYTES + len(_FRAME_MAGIC))
        if (magic_offset := window.find(_FRAME_MAGIC)) >= 0 or len(
            window
        ) <= _READ_BYTES:
            archive.seek(start + (magic_offset if magic_offset >= 0 else len(window)))
            return
        start += _READ_BYTES
