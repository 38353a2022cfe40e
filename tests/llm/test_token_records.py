"""Test token record round trips, both ordered and shuffled, and corruption detection."""

import shutil
import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tillhouse.llm.token_records import (
    decode_record,
    encode_record,
    read_token_records,
    write_token_records,
)
from tillhouse.llm.tokenization import TOKEN_DTYPE, resolve_tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"
ROWS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            prose(0, 20_000),
            *(prose(seed, seed) for seed in range(60)),
        ],
        start=-5,
    ),
    *[(2**40, "twice")] * 2,
    (None, "no id"),
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("records") / "with space and 100%")
    write_token_records(
        with_conflicting_columns(make_documents_df(spark, ROWS[::-1])),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE),
        2,
    )
    return output_dir


def test_token_ids_round_trip_in_document_order(spark, stored):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in ROWS
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert read_token_records(spark, stored).orderBy("start").collect() == [
        (doc_id, start, len(token_ids), np.array(token_ids, TOKEN_DTYPE).tobytes())
        for (doc_id, _), start, token_ids in zip(ROWS, starts, encoded_docs)
    ]


def test_shuffle_order_is_deterministic_per_seed(spark, stored):
    shuffled, same_seed, other_seed = (
        read_token_records(spark, stored, seed).collect() for seed in (1, 1, 2)
    )
    ordered = read_token_records(spark, stored).orderBy("start").collect()
    assert (
        shuffled == same_seed != other_seed
        and ordered != shuffled
        and sorted(shuffled, key=lambda row: row.start) == ordered
    )


@pytest.mark.parametrize(
    ("ids", "width"), [([], 2), ([1, 65_535], 2), ([1, 65_536], 4)]
)
def test_record_framing_and_corruption_detection(ids, width):
    record = encode_record(-7, np.array(ids, TOKEN_DTYPE))
    assert (
        struct.unpack_from("<Q", record)[0] == len(record) - 16 == 10 + width * len(ids)
    )
    assert (decode_record(record)[0], decode_record(record)[1].tolist()) == (-7, ids)
    # Simulate corruption with single-bit flips and truncation.
    flipped = (
        record[:offset] + bytes([byte ^ 1]) + record[offset + 1 :]
        for offset, byte in enumerate(record)
    )
    for corrupted in [record[:-1], *flipped]:
        with pytest.raises(ValueError, match="damaged"):
            decode_record(corrupted)


def test_ignores_failed_attempt_files_and_rejects_truncated_index(
    spark, stored, target
):
    shutil.copytree(stored, target)
    index_path = min(Path(target, "data").glob("*.idx"))
    for name in ("part-0-lost.rec", "part-0-lost.rec.idx"):
        index_path.with_name(name).write_bytes(b"half a file")
    assert read_token_records(spark, target).count() == len(ROWS)
    index_path.write_bytes(index_path.read_bytes()[:-24])
    with pytest.raises(Exception, match="list all its records"):
        read_token_records(spark, target).collect()


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(spark, target):
    with pytest.raises(FileNotFoundError):
        read_token_records(spark, target)
    write_token_records(
        make_documents_df(spark, []), target, resolve_tokenizer_path(TOKENIZER_FILE)
    )
    assert read_token_records(spark, target).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(
            make_documents_df(spark, ROWS),
            target,
            resolve_tokenizer_path(TOKENIZER_FILE),
        )
