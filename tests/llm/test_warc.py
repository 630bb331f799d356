import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.sql.functions import col, count

from echopost.llm import warc
from echopost.llm.queries import archived_pages, read_table
from echopost.llm.warc_format import (
    ArchiveError,
    format_record,
    parse_record,
    read_records,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import generate_sentence, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2024-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.org/",
}


def brute_force_deduplicate(pages, min_bytes=0):
    for id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = (
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        )
        canonical_id = min(matching_ids, default=id)
        is_revisit = id not in (None, canonical_id) and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield id, len(payload), digest, "revisit" if is_revisit else "response", (
            canonical_id if is_revisit else None
        )


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read_payloads_and_errors(archive, limit=2**20):
    records = (record for _, record in read_records(io.BytesIO(archive), limit))
    return [
        str(record) if isinstance(record, ArchiveError) else record.payload
        for record in records
    ]


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_plain_or_compressed_dictionary_and_skips_extension_frames(pack):
    payloads = [generate_sentence(seed, 100).encode() for seed in range(100)]
    records = [format_record(HEADERS, payload) for payload in payloads]
    dictionary = zstandard.train_dictionary(4096, records)
    compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
    frames = make_skippable_frame(0x184D2A53, b"extension").join(map(compress, records))
    assert (
        read_payloads_and_errors(
            make_skippable_frame(0x184D2A5D, pack(dictionary.as_bytes())) + frames
        )
        == payloads
    )
    assert all("broken frame" in error for error in read_payloads_and_errors(frames))


# The corrupt data in the next two tests is synthetic.
@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.1", b"WARC/9", "version"),
        (b"WARC-Date:", b"Other:", "missing header warc-date"),
        (b"WARC-Target-URI:", b"Other:", "missing header warc-target-uri"),
        (b"2024-01-02", b"yesterday", "warc-date"),
        (b"WARC-Type:", b"stray\r\nWARC-Type:", "header line"),
        (b"Length: 4", b"Length: 3", "content-length"),
        (b"Length: 4", b"Length: -4", "content-length"),
        (b"text\r\n\r\n", b"text", "content-length"),
        (b"text", b"test", "digest"),
    ],
)
def test_parse_record_validates_headers_length_and_digest(old, new, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(format_record(HEADERS, b"text").replace(old, new))


def test_reader_recovers_from_corruption_unless_strict(spark, tmp_path):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid, oversized = (
        compress(format_record(HEADERS, payload)) for payload in (b"text", bytes(5000))
    )
    archive = (
        valid
        + valid[:-1]
        + bytes([valid[-1] ^ 1])
        + valid
        + bytes(20_000)
        + valid
        + oversized
        + valid
        + valid[:30]
    )
    results = read_payloads_and_errors(archive, limit=1000)
    assert results[::2] == [b"text"] * 4 and all(
        "broken frame" in error for error in results[1::2]
    )
    assert "longer than" in results[5] and "cut short" in results[7]

    (tmp_path / "damaged.warc.zst").write_bytes(archive)
    (tmp_path / "empty.warc.zst").touch()
    assert warc.read_archives(spark, str(tmp_path), strict=False).agg(
        count("*"), count("error")
    ).first() == (8, 3)
    with pytest.raises(Exception, match=f"damaged.warc.zst, at byte {len(valid)}"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_archive_round_trip_with_edge_case_pages(spark, tmp_path, no_broadcast):
    pages = [
        (id, f"http://example.org/{id}", generate_sentence(id % 150, 80))
        for id in range(200)
    ]
    pages += [
        (-5, None, None),
        (301, "", ""),
        (302, "http://é/\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\x00😀"),
    ]
    pages += [
        (303, "long", generate_sentence(0, 500_000)),
        pages[3],
        pages[153],
        (None, None, pages[0][2]),
    ]
    path = str(tmp_path / "an archive")
    warc.write_archives(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA)),
        path,
        min_revisit_bytes=1,
    )
    assert all(
        file.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
        for file in tmp_path.glob("*/*.warc.zst")
    )
    payloads = {id: (html or "").encode() for id, _, html in pages}
    expected = [
        (*row, payloads[row[0]] if row[3] == "response" else None)
        for row in brute_force_deduplicate(pages, min_bytes=1)
    ]
    for streamed in (False, True):
        id, refers_to = (
            warc.extract_page_id(col(name)) for name in ("record_id", "refers_to")
        )
        records_df = warc.read_archives(spark, path, streamed=streamed)
        result_df = records_df.select(
            id, "payload_bytes", "payload_digest", "record_type", refers_to, "payload"
        )
        assert_same_rows(result_df, expected)


def test_empty_input_writes_archives_without_records(spark, tmp_path):
    warc.write_archives(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archives")
    )
    assert warc.read_archives(spark, str(tmp_path / "archives")).isEmpty()


def test_archive_round_trip_with_sample_pages(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    assert_same_rows(
        archived_pages(spark, data_dir),
        brute_force_deduplicate(read_table(spark, data_dir, "pages").collect()),
    )
