"""Test chunked WARC round trips and corruption detection."""

import gzip
import hashlib
import io
from pathlib import Path

import pytest

from tests.llm.corpus import prose, with_conflicting_columns
from tests.support.compare import assert_rows_equal
from tests.support.rows import NOW, table
from tillhouse.llm.warc import (
    chunk_pages,
    parse_warc,
    read_warc,
    summarize_records,
    scan_warc_files,
    write_warc,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"
AT_LIMIT = "é" * 500
BELOW_LIMIT = "e" * 999
LONG = prose(1, 20_000) + "汉"
# Synthetic pages, each with its expected revisit target. One URL and one body attempt header injection.
ROWS = [
    (1, "http://a.test/", AT_LIMIT, 3),
    (3, "http://c.test/", AT_LIMIT, None),
    (None, "http://n.test/", AT_LIMIT, 3),
    (4, "http://é.test/a b\r\nWARC-Type: x", BELOW_LIMIT, None),
    (5, None, BELOW_LIMIT, None),
    (6, "", None, None),
    (7, "http://g.test/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0", None),
    *[(8, "http://h.test/", LONG, 9)] * 2,
    *[(9, "http://i.test/", LONG, None)] * 2,
]


def sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("warc"))
    pages_df = table(spark, PAGES_SCHEMA, [row[:3] for row in ROWS])
    write_warc(
        chunk_pages(with_conflicting_columns(pages_df, "payload"), chunk_bytes=333),
        output_dir,
        NOW,
    )
    return output_dir


@pytest.fixture(scope="module")
def content(archived) -> bytes:
    return b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(Path(archived, "data").iterdir())
    )


def test_deduplicates_large_payloads(spark, archived):
    payloads = [(html or "").encode() for _, _, html, _ in ROWS]
    assert_rows_equal(
        summarize_records(read_warc(spark, archived)).drop("url"),
        [
            (
                page_id,
                len(payload),
                sha1(payload),
                "revisit" if original_id else "response",
                original_id,
            )
            for (page_id, _, _, original_id), payload in zip(ROWS, payloads)
        ],
    )


def test_chunks_have_bounded_size_and_running_digest(spark, archived):
    chunks = (
        read_warc(spark, archived, chunk_bytes=5000)
        .where("page_id = 9")
        .distinct()
        .orderBy("chunk_no")
        .collect()
    )
    assert b"".join(chunk.data for chunk in chunks) == LONG.encode()
    for index, chunk in enumerate(chunks):
        prefix = LONG.encode()[: 5000 * (index + 1)]
        assert (chunk.chunk_no, chunk.bytes_so_far, chunk.digest_so_far) == (
            index,
            len(prefix),
            sha1(prefix),
        )
        assert chunk.is_last == (index == len(chunks) - 1)


def test_output_conforms_to_warc_spec(content):
    assert content.startswith(b"WARC/1.1\r\n") and content.count(
        b"WARC-Date: 2026-02-01T06:30:00Z\r\n"
    ) == len(ROWS)
    assert (
        b"WARC-Target-URI: http://%C3%A9.test/a%20b%0D%0AWARC-Type:%20x\r\n" in content
    )
    assert (
        content.count(b"WARC-Refers-To: <urn:uuid:")
        == content.count(b"identical-payload-digest\r\n")
        == 4
    )


def test_parses_records_from_other_writers():
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    [chunk] = parse_warc(io.BytesIO(record))
    assert (
        chunk.items()
        >= {
            "record_type": "warcinfo",
            "record_id": "urn:x",
            "page_id": None,
            "data": b"a: b",
        }.items()
    )


def test_scans_plain_and_gzipped_archives_recursively(spark, tmp_path, content):
    (tmp_path / "deep").mkdir()
    for name, body in {
        "a.warc": content,
        "deep/b.warc.gz": gzip.compress(content),
        "c.warc": b"",
        "d": b"x",
    }.items():
        (tmp_path / name).write_bytes(body)
    assert scan_warc_files(spark, str(tmp_path)).where("is_last").count() == 2 * len(
        ROWS
    )


def test_detects_corruption(content):
    # Simulate truncation, a modified payload and an invalid header.
    corrupted_cases = {
        "cut off": content[:-9],
        "declared digest": content.replace(b"eeee", b"eeef"),
        "Expected": b"x" + content,
    }
    for message, corrupted in corrupted_cases.items():
        with pytest.raises(ValueError, match=message):
            list(parse_warc(io.BytesIO(corrupted)))


def test_write_rejects_record_with_missing_chunk(spark, target):
    chunks_df = chunk_pages(table(spark, PAGES_SCHEMA, [ROWS[0][:3]]), chunk_bytes=100)
    with pytest.raises(Exception, match="incomplete or out of order"):
        write_warc(chunks_df.where("chunk_no <> 3"), target, NOW)
    assert write_warc(chunks_df, target, NOW).first().records == 1


def test_empty_input_writes_no_records(spark, target):
    write_warc(chunk_pages(table(spark, PAGES_SCHEMA, [])), target, NOW)
    assert summarize_records(read_warc(spark, target)).collect() == []
