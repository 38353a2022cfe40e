"""Read and write WARC 1.1 archives as DataFrames of chunks, so that no task holds an entire large record in memory.

A record spans one or more rows, numbered from 0 by ``chunk_no``. Each row repeats the header fields and holds a
size-limited chunk of the payload in ``data``. Every record is a separate gzip member, as the standard recommends.
"""

import gzip
import hashlib
import io
import zlib
from base64 import b32decode, b32encode
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.file_sets import (
    FileSet,
    iter_record_batches,
    new_file_name,
    iter_rows,
)
from tillhouse.llm.tasks import split_binary, materialize, ship_library
from tillhouse.operators.joins import join_dimension
from tillhouse.runtime import repartition_small_input
from tillhouse.sources.folder_walk import walk_folder
from tillhouse.sources.folders import arrow_location
from tillhouse.sources.objects import filter_objects

CHUNK_BYTES = 2**16

_MANIFEST_SCHEMA = "file string, records bigint"
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to_record": pa.string(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int32(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "data": pa.binary(),
    }
)
# The standard profile URI for a revisit record whose payload is identical to that of the referenced record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters allowed in a URI.
_URI_SAFE_CHARS = "!#$%&'()*+,-./:;=?@[]_~"
_RECORD_END = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def chunk_pages(
    pages: DataFrame, min_revisit_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` to a chunked record with the UTF-8 HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a
    ``response`` and the rest become ``revisit`` records without data. Null ids sort lowest, and null HTML is treated
    as empty. Record ids are deterministic, so rows that match on all three columns produce identical records. Other
    columns are ignored, and empty input produces no chunks.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted.
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    ).withColumns(
        {
            "content": F.sha2("payload", 256),
            "payload_bytes": F.octet_length("payload").cast("bigint"),
        }
    )
    records = hashed_pages.withColumn(
        "record_id", _uuid_urn(F.to_json(F.struct("page_id", "url", "content")))
    )
    content_groups = records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(
        "content"
    )
    original_id = F.max(F.struct("page_id", "record_id"))["record_id"].alias("original")
    originals = materialize(
        content_groups.agg(original_id, F.count("*").alias("copies")).where(
            "copies > 1"
        ),
        "originals",
    )
    records = repartition_small_input(records, "record_id")
    if originals.isEmpty():
        records = records.withColumn("original", F.lit(None).cast("string"))
    else:
        records = join_dimension(records, originals.drop("copies"), "content", "left")

    refers_to = F.nullif(F.col("original"), F.col("record_id"))
    records_with_headers = records.withColumns(
        {"refers_to_record": refers_to, "declared_digest": F.sha1("payload")}
    )
    stored_payload = F.when(refers_to.isNull(), F.col("payload")).otherwise(F.lit(b""))
    header_columns = [
        "record_id",
        "page_id",
        "url",
        "refers_to_record",
        "declared_digest",
        "payload_bytes",
    ]
    chunks = records_with_headers.select(
        *header_columns,
        F.posexplode(split_binary(stored_payload, chunk_bytes)).alias(
            "chunk_no", "data"
        ),
    )
    is_last_chunk = (F.col("chunk_no").cast("bigint") + 1) * chunk_bytes >= F.col(
        "payload_bytes"
    )
    return chunks.withColumn(
        "is_last", F.col("refers_to_record").isNotNull() | is_last_chunk
    )


def write_warc(
    chunks: DataFrame, folder: str, captured_at: datetime, compression_level: int = 1
) -> DataFrame:
    """Stream the output of ``chunk_pages`` into one gzip-compressed archive per non-empty partition.

    A record's chunks must be contiguous and in order within a partition. Invalid URI characters are percent-encoded,
    a null or empty URL is written as ``about:blank``, and a naive datetime is treated as UTC. Returns the manifest:
    each ``file`` with its ``records`` count. Raises ``FileExistsError`` if the folder already contains a completed output.
    """
    file_set = FileSet(chunks.sparkSession, folder, _MANIFEST_SCHEMA)
    warc_date = f"{captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        if (first_row := next(rows, None)) is None:
            return
        file_name = new_file_name(".warc.gz")
        n_records = 0
        rows = chain([first_row], rows)
        with file_set.create(file_name) as archive:
            for n_records, first_chunk in enumerate(rows, 1):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                for part in chain(
                    [_build_headers(first_chunk, warc_date)],
                    _iter_payload(first_chunk, rows),
                    [_RECORD_END],
                ):
                    archive.write(compressor.compress(part))
                archive.write(compressor.flush())
        yield pa.record_batch({"file": [file_name], "records": [n_records]})

    return file_set.write(chunks, write_partition)


def read_warc(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records written by ``write_warc`` as chunks (see ``parse_warc``), using one task per file."""
    file_set = FileSet(spark, folder, _MANIFEST_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for manifest_row in iter_rows(batches):
            n_records = 0
            for chunk in _read_file(
                file_set.open(manifest_row["file"]), manifest_row["file"], chunk_bytes
            ):
                n_records += chunk["is_last"]
                yield chunk
            if n_records != manifest_row["records"]:
                raise ValueError(
                    f"{manifest_row['file']} holds {n_records} of {manifest_row['records']} records"
                )

    return _read_files_in_parallel(file_set.manifest(spark), read_files)


def scan_warc_files(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Recursively read externally written .warc and .warc.gz files. Like ``read_warc``, but needs no manifest."""
    ship_library(spark)
    location = arrow_location(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        filesystem, root = FileSystem.from_uri(location)
        for object_key in (row["object_key"] for row in iter_rows(batches)):
            yield from _read_file(
                filesystem.open_input_file(f"{root}/{object_key}"),
                object_key,
                chunk_bytes,
            )

    return _read_files_in_parallel(
        filter_objects(walk_folder(spark, folder), suffixes=(".warc", ".warc.gz")),
        read_files,
    )


def summarize_records(chunks: DataFrame) -> DataFrame:
    """Return one summary row per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.
    Size and SHA-1 are computed from the bytes actually read. A revisit takes both from the referenced record, with
    that record's page id as ``refers_to``; all three are null if the referenced record is missing.
    """
    last_chunks = materialize(chunks.where("is_last").drop("data"), "warc-records")
    revisits = last_chunks.where("record_type = 'revisit'")
    originals = last_chunks.where("record_type IS DISTINCT FROM 'revisit'").withColumn(
        "source", F.struct("bytes_so_far", "digest_so_far", "page_id")
    )
    source_lookup = originals.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.min("source").alias("source")
    )
    return originals.unionByName(
        join_dimension(revisits, source_lookup, "refers_to_record", "left")
    ).select(
        "page_id",
        F.col("source.bytes_so_far").alias("payload_bytes"),
        F.col("source.digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("source.page_id")).alias(
            "refers_to"
        ),
        "url",
    )


def parse_warc(archive: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Parse any uncompressed WARC stream into record chunks with at most ``chunk_bytes`` of payload each.

    Each chunk includes the cumulative payload size and hex SHA-1 digest as ``bytes_so_far`` and ``digest_so_far``.
    An empty payload yields one empty chunk. For HTTP messages, the payload is the body after the headers.
    Raises ``ValueError`` if a record is malformed or truncated, or if a response doesn't match its declared digest.
    """
    while version := archive.readline(len(b"WARC/1.1\r\n")):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version!r}")
        fields = _read_header_fields(archive)
        remaining = int(fields.get("content-length", ""))
        if fields.get("content-type", "").startswith("application/http"):
            while (line := archive.readline(remaining)).strip():
                remaining -= len(line)
            remaining -= len(line)

        record = _parse_record_metadata(fields)
        digest = hashlib.sha1()
        payload_bytes = remaining
        for chunk_no in count():
            data = archive.read(min(remaining, chunk_bytes))
            remaining -= len(data)
            digest.update(data)
            if not (
                data if remaining else archive.read(len(_RECORD_END)) == _RECORD_END
            ):
                raise ValueError(f"The record {record['record_id']} is cut off")
            cumulative = {
                "bytes_so_far": payload_bytes - remaining,
                "digest_so_far": digest.hexdigest(),
            }
            yield record | cumulative | {
                "chunk_no": chunk_no,
                "is_last": not remaining,
                "data": data,
            }
            if not remaining:
                break
        if record["record_type"] == "response" and record["declared_digest"] not in (
            None,
            digest.hexdigest(),
        ):
            raise ValueError(
                f"The payload of {record['record_id']} doesn't have its declared digest"
            )


def _read_files_in_parallel(
    listing: DataFrame, read_files: Callable[[Iterator], Iterator[dict]]
) -> DataFrame:
    return listing.repartition(max(listing.count(), 1)).mapInArrow(
        lambda batches: iter_record_batches(read_files(batches), _CHUNK_SCHEMA, "data"),
        from_arrow_schema(_CHUNK_SCHEMA),
    )


def _read_file(file: pa.NativeFile, file_name: str, chunk_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(file, 2**20) as reader:
        yield from parse_warc(
            gzip.open(reader) if file_name.endswith(".gz") else reader, chunk_bytes
        )


def _uuid_urn(name: Column) -> Column:
    """Build a name-based (version 3) UUID URN."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def _build_headers(chunk: dict, warc_date: str) -> bytes:
    """Build a record's WARC and HTTP headers from its first chunk."""
    original_id = chunk["refers_to_record"]
    payload_bytes = chunk["payload_bytes"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original_id else "response",
        "WARC-Record-ID": f"<{chunk['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(chunk["url"] or "about:blank", safe=_URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(chunk['declared_digest'])).decode()}",
        "WARC-Profile": original_id and _REVISIT_PROFILE,
        "WARC-Refers-To": original_id and f"<{original_id}>",
        "Page-ID": chunk["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + (0 if original_id else payload_bytes),
    }
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()


def _iter_payload(
    first_chunk: dict, remaining_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Yield one record's payload, consuming only that record's chunks from ``remaining_chunks``."""
    for chunk_no, chunk in enumerate(chain([first_chunk], remaining_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        yield chunk["data"]
        if chunk["is_last"]:
            return
    raise ValueError(
        f"The chunks of {first_chunk['record_id']} are incomplete or out of order"
    )


def _read_header_fields(archive: BinaryIO) -> dict[str, str]:
    """Read header fields, keyed by lowercase name. A line starting with whitespace continues the previous field."""
    fields, name = {}, ""
    while line := archive.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _parse_record_metadata(fields: dict[str, str]) -> dict:
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    declared_digest = None
    if algorithm.lower() == "sha1":
        declared_digest = (
            b32decode(digest, casefold=True).hex()
            if len(digest) == 32
            else digest.lower()
        )
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": fields.get("warc-type"),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "refers_to_record": fields.get("warc-refers-to", "").strip("<>") or None,
        "declared_digest": declared_digest,
    }
