"""Test token IDs and counts against whole-text encoding by the tokenizer libraries."""

import json
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support.rows import values
from tillhouse.llm.token_counts import UnigramVocabulary, with_token_counts
from tillhouse.llm.tokenization import (
    TOKEN_DTYPE,
    supports_wordwise_encoding,
    resolve_tokenizer_path,
    with_token_ids,
)

FRAGMENTS = [
    *"aZé.,' \n\r\t1!Σß▁汉 \u0085 　́\x1c",
    "  ",
    "'s",
    "ll",
    " The",
    "ÿ",
    "İ",
    "<|endoftext|>",
]


def generate_random_texts(fragments: list[str], count: int = 3000) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def assert_same_ids(spark, path: str, texts: list) -> None:
    encoded = values(
        with_token_ids(make_documents_df(spark, enumerate(texts)), path, end_id=7),
        "token_ids",
    )
    expected = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for text, ids, encoding in zip(texts, encoded, expected, strict=True):
        assert np.frombuffer(ids, TOKEN_DTYPE).tolist() == [*encoding.ids, 7], text


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wordwise_encoding_matches_whole_text_encoding(spark, name):
    assert supports_wordwise_encoding(
        json.loads(Path(resolve_tokenizer_path(name)).read_text("utf-8"))
    )
    latin1_texts = [f" {chr(code)}a{chr(code)}" for code in range(256)]
    assert_same_ids(
        spark,
        resolve_tokenizer_path(name),
        [
            *EDGE_CASE_TEXTS,
            prose(1, 20_000),
            *latin1_texts,
            *generate_random_texts(FRAGMENTS),
        ],
    )


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert_same_ids(
        spark,
        str(tmp_path / "prefixed.json"),
        [*EDGE_CASE_TEXTS, *generate_random_texts(FRAGMENTS, 200)],
    )


def get_token_counts(spark, vocabulary: UnigramVocabulary, texts: list) -> list[int]:
    return values(
        with_token_counts(make_documents_df(spark, enumerate(texts)), vocabulary),
        "n_tokens",
    )


def reference_token_counts(vocabulary: UnigramVocabulary, texts: list) -> list[int]:
    fallback_tokens = ["<unk>", *(f"<0x{code:02X}>" for code in range(256))]
    model = models.Unigram(
        [(token, 0.0) for token in fallback_tokens] + list(vocabulary.pieces),
        0,
        vocabulary.byte_fallback,
    )
    return [
        len(model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0
        for text in texts
    ]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_counts_match_reference_for_ties_and_unknown_characters(spark, byte_fallback):
    # Scores proportional to piece length make nearly all segmentations tie.
    pieces = [
        "a",
        "b",
        "c",
        "▁",
        "ab",
        "bc",
        "ca",
        "abc",
        "cab",
        "bcab",
        "▁a",
        "c▁",
        "éa",
    ]
    vocabulary = UnigramVocabulary(
        tuple((piece, -float(len(piece))) for piece in pieces), byte_fallback
    )
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts([*"aabbcc é?", "abc"])]
    assert get_token_counts(spark, vocabulary, texts) == reference_token_counts(
        vocabulary, texts
    )


def test_counts_match_reference_for_real_vocabulary(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), *generate_random_texts(FRAGMENTS)]
    assert get_token_counts(spark, vocabulary, texts) == reference_token_counts(
        vocabulary, texts
    )


def test_counts_match_sentencepiece_for_unigram_model(spark, tmp_path):
    # The appended protobuf fields set the model type to unigram and enable remove_extra_whitespaces.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(resolve_tokenizer_path("piece_bpe_32k.model")).read_bytes()
        + b"\x12\x02\x18\x01\x1a\x02\x20\x01"
    )
    texts = ["", "  ", *(f"  {prose(seed, 30)}   é汉\n🙂 " for seed in range(50))]
    expected = map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    assert get_token_counts(
        spark, UnigramVocabulary.from_sentencepiece(str(path)), texts
    ) == list(expected)


def test_rows_and_other_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, "a a"), (1, "a"), (1, "a")]),
        "n_tokens",
        "token_ids",
    )
    vocabulary = UnigramVocabulary((("▁a", -1.0),))
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    rows = with_token_ids(with_token_counts(docs_df, vocabulary), path).collect()
    assert [(row.doc_id, row.n_tokens, len(row.token_ids)) for row in rows] == [
        (None, 2, 8),
        (1, 1, 4),
        (1, 1, 4),
    ]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"kept"}
    assert (
        with_token_ids(
            with_token_counts(make_documents_df(spark, []), vocabulary), path
        ).collect()
        == []
    )
