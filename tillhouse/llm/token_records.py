"""Store token sequences in files of length-delimited, checksummed records, with an index for random access.

All numbers are little-endian. A ``.rec`` file is a series of records::

    uint64 length | uint32 masked CRC-32 of the length | payload | uint32 masked CRC-32 of the payload
    payload = bool has_id | int64 doc_id | uint8 bytes per token id (2 if all ids fit, else 4) | token ids

The ``.rec.idx`` sidecar has three int64 per record: byte offset, size, and the number of preceding tokens in the file.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.file_sets import (
    FileSet,
    iter_record_batches,
    new_file_name,
    iter_rows,
)
from tillhouse.llm.segments import SEGMENT_BATCH_BYTES
from tillhouse.llm.text import iter_text_batches
from tillhouse.llm.tokenization import TOKEN_DTYPE, build_text_encoder
from tillhouse.runtime import get_shuffle_partitions

_MANIFEST_SCHEMA = "file string, records bigint, tokens bigint"
_INDEX_SCHEMA = "file string, offset bigint, size bigint, start bigint"
_SEQUENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_LENGTH, _CHECKSUM, _HEADER = map(struct.Struct, ("<Q", "<I", "<?qB"))
_ENTRY_BYTES = 3 * 8
# Added to the rotated CRC, as in LevelDB's log format, so that embedded checksums don't weaken the outer checksum.
_MASK_DELTA = 0xA282EAD8


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Tokenize full texts and write one record per row, sorted by ``doc_id``, to one file per shuffle partition.

    Returns the manifest: each ``file`` with its ``records`` and ``tokens`` counts. Null texts are treated as empty.
    Rows with duplicate ids are all written, ordered by text hash, and null ids sort last. Empty input writes no record
    files. Raises ``FileExistsError`` if the folder already contains a completed output.
    """
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Shuffle before tokenizing: texts are smaller than their token ids, and range sampling won't repeat tokenization.
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    file_set = FileSet(docs.sparkSession, folder, _MANIFEST_SCHEMA)
    encode = build_text_encoder(docs.sparkSession, tokenizer_path, end_id)

    def tokenize_batch(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoded = (
            ids
            for part in iter_text_batches(batch["text"], SEGMENT_BATCH_BYTES)
            for ids in encode(part).to_pylist()
        )
        return zip(
            batch["doc_id"].to_pylist(),
            (np.frombuffer(ids, TOKEN_DTYPE) for ids in encoded),
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(tokenize_batch, batches))
        if (first_row := next(rows, None)) is None:
            return
        file_name = new_file_name(".rec")
        offset = 0
        n_records = 0
        n_tokens = 0
        with file_set.create(file_name) as data_file, file_set.create(
            f"{file_name}.idx"
        ) as index_file:
            for doc_id, ids in chain([first_row], rows):
                size = data_file.write(encode_record(doc_id, ids))
                index_file.write(struct.pack("<qqq", offset, size, n_tokens))
                offset, n_records, n_tokens = (
                    offset + size,
                    n_records + 1,
                    n_tokens + len(ids),
                )
        yield pa.record_batch(
            {"file": [file_name], "records": [n_records], "tokens": [n_tokens]}
        )

    return file_set.write(sorted_texts, write_partition)


def read_token_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the stored sequences as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    With ``shuffle_seed``, rows are returned in a reproducible random order. Only index entries are shuffled, and
    each record is then read by offset. A corrupt record or truncated index fails the job.
    """
    file_set = FileSet(spark, folder, _MANIFEST_SCHEMA)

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in iter_rows(batches):
            with file_set.open(f"{manifest_row['file']}.idx") as index_file:
                if index_file.size() != manifest_row["records"] * _ENTRY_BYTES:
                    raise ValueError(
                        f"The index of {manifest_row['file']} doesn't list all its records"
                    )
                while buffer := index_file.read(2**16 * _ENTRY_BYTES):
                    offsets, sizes, token_offsets = (
                        np.frombuffer(buffer, "<i8").reshape(-1, 3).T
                    )
                    file_names, starts = (
                        pa.repeat(manifest_row["file"], len(sizes)),
                        token_offsets + manifest_row["start"],
                    )
                    yield pa.record_batch(
                        {
                            "file": file_names,
                            "offset": offsets,
                            "size": sizes,
                            "start": starts,
                        }
                    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for file_name, entries in groupby(iter_rows(batches), itemgetter("file")):
            with file_set.open(file_name) as data_file:
                for entry in entries:
                    doc_id, ids = decode_record(
                        data_file.read_at(entry["size"], entry["offset"])
                    )
                    yield {
                        "doc_id": doc_id,
                        "start": entry["start"],
                        "n_tokens": len(ids),
                        "token_ids": ids.tobytes(),
                    }

    # The manifest has only one row per file, so an unpartitioned window is fine for the running total.
    manifest = file_set.manifest(spark).withColumn(
        "start", F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    )
    index_entries = manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_indexes, _INDEX_SCHEMA
    )
    if shuffle_seed is not None:
        index_entries = index_entries.orderBy(
            F.xxhash64("start", F.lit(shuffle_seed)), "file", "offset"
        )
    return index_entries.mapInArrow(
        lambda batches: iter_record_batches(
            read_records(batches), _SEQUENCE_SCHEMA, "token_ids"
        ),
        from_arrow_schema(_SEQUENCE_SCHEMA),
    )


def encode_record(doc_id: int | None, token_ids: np.ndarray) -> bytes:
    """Serialize one token sequence as a framed record."""
    compact_ids = token_ids.astype("<u2" if token_ids.max(initial=0) < 2**16 else "<u4")
    payload = (
        _HEADER.pack(doc_id is not None, doc_id or 0, compact_ids.itemsize)
        + compact_ids.tobytes()
    )
    return _frame_record(payload)


def decode_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Return a framed record's document id and token ids. Raises ``ValueError`` on a length or checksum mismatch."""
    payload = record[_LENGTH.size + _CHECKSUM.size : -_CHECKSUM.size]
    if _frame_record(payload) != record:
        raise ValueError("A token record is damaged")
    has_id, doc_id, width = _HEADER.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=_HEADER.size
    ).astype(TOKEN_DTYPE)


def _frame_record(payload: bytes) -> bytes:
    length = _LENGTH.pack(len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return _CHECKSUM.pack(((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32)
