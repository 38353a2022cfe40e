"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.segments import SEGMENT_BATCH_BYTES, SegmentCache
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.text import to_binary_array, to_bytes_and_offsets

# Each sequence is packed into a single binary value of token ids with this dtype.
TOKEN_DTYPE = np.dtype("<u4")

# Normalizer and pre-tokenizer configs for byte-level BPE and lowercase word BPE, as serialized in tokenizer files. With
# these, no token crosses a boundary marked by _find_word_starts, and a word of Latin letters is a single pre-token.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDWISE_STEPS = [
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
]
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def with_token_ids(
    docs: DataFrame, tokenizer_path: str, end_id: int | None = None
) -> DataFrame:
    """Add ``token_ids``: each full text's ids, followed by ``end_id`` if given, packed as little-endian uint32.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding. Null texts
    are treated as empty. The tokenizer file is only needed on the driver.
    """
    encode = build_text_encoder(docs.sparkSession, tokenizer_path, end_id)
    return docs.withColumn(
        "token_ids",
        make_text_udf(docs.sparkSession, encode, "binary", SEGMENT_BATCH_BYTES)("text"),
    )


def build_text_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int | None = None
) -> Callable[[pa.Array], pa.Array]:
    """Build the encoder used by ``with_token_ids``, for tasks that consume token ids directly."""
    broadcast_definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def encode(texts: pa.Array) -> pa.Array:
        encoded, segment_offsets = _build_cached_encoder(
            broadcast_definition.value
        ).apply(texts)
        data, offsets = to_bytes_and_offsets(encoded)
        ids = data.view(TOKEN_DTYPE)
        offsets = offsets[segment_offsets] // TOKEN_DTYPE.itemsize
        if end_id is None:
            return to_binary_array(ids, offsets)
        return to_binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    return encode


@lru_cache(maxsize=1)
def _build_cached_encoder(definition: str) -> SegmentCache:
    """Build a cached encoder that works per word when that is known to give the same ids, and per text otherwise."""
    # Disable tokenizer parallelism by default because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> bytes:
        return array(
            "I", tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    if not supports_wordwise_encoding(json.loads(definition)):
        return SegmentCache(lambda data: np.zeros(len(data), bool), encode, pa.binary())

    def pre_tokenize(character: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(character)
            if tokenizer.normalizer
            else character
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    model = tokenizer.model
    translation_table = [pre_tokenize(chr(code)) for code in range(256)]

    def encode_word(word: str) -> bytes:
        if not _LATIN_WORD.fullmatch(word):
            return encode(word)
        return array(
            "I",
            [token.id for token in model.tokenize(word.translate(translation_table))],
        ).tobytes()

    return SegmentCache(_find_word_starts, encode_word, pa.binary())


def supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether per-word encoding is known to match full-text encoding for this tokenizer definition."""
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition[stage]
            else []
        )
    added_tokens_supported = all(
        re.fullmatch(r"<\|\w+\|>", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    return (
        steps in _WORDWISE_STEPS
        and added_tokens_supported
        and not definition["model"].get("dropout")
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark split points: a space before a word, a comma or period after a letter, and the byte after a lone newline."""
    is_visible_ascii = (data > ord(" ")) & (data < 0x7F)
    # In UTF-8, non-ASCII whitespace has the lead byte C2 or E1 to E3.
    is_non_space = is_visible_ascii | ((data > 0xC2) & ((data < 0xE1) | (data > 0xE3)))
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_start = np.zeros(len(data), bool)
    is_start[:-1] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_start[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_start[2:] |= is_visible_ascii[:-2] & (data[1:-1] == ord("\n")) & is_non_space[2:]
    return is_start
