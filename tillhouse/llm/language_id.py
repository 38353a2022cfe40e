"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their size and hash functions and are
interleaved, one bit per language, so a few probes return a bitmask of all languages that contain an n-gram.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import collection_literal
from tillhouse.llm.tasks import materialize, ship_library, make_text_udf
from tillhouse.llm.text import (
    sizes_to_offsets,
    splitmix64,
    segment_sums,
    iter_text_batches,
)

UNDETERMINED = "und"

_NGRAM_LENGTH = 4
# Right shifts applied to an n-gram's hash to derive its Bloom filter probes.
_PROBE_SHIFTS = (0, 32)
# A prime larger than the maximum Unicode code point.
_HASH_BASE = np.uint64(1_114_117)
_MOST_MODEL_BYTES = 2**28
_MIN_SLOT_BITS = 21
# With two probes, this keeps a filter's false positive rate to about 1.4% or less.
_SLOTS_PER_NGRAM = 16


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    The filter for ``languages[i]`` is bit ``i % 8`` of ``planes[i // 8]``, and its false positive rate is
    ``false_positives[i]``.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positives: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        ngrams, offsets = _hash_ngrams(texts)
        probes = [
            (ngrams >> shift).view(np.int64) & (self.planes.shape[1] - 1)
            for shift in _PROBE_SHIFTS
        ]
        # Column 0 represents UNDETERMINED and is selected only when no language is scored.
        scores = np.full((len(texts), 1 + len(self.languages)), -np.inf)
        has_letters = offsets[:-1] < offsets[1:]
        for index, fp_rate in enumerate(self.false_positives):
            if index % 8 == 0:
                masks = np.bitwise_and.reduce(
                    [self.planes[index // 8].take(probe) for probe in probes]
                )
            hit_rates = (
                segment_sums(masks >> index % 8 & 1, offsets)[has_letters]
                / np.diff(offsets)[has_letters]
            )
            scores[has_letters, 1 + index] = (
                (hit_rates - fp_rate) / (1 - fp_rate) if fp_rate < 1 else 0
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1).clip(0, 1))], ["lang_pred", "score"]
        )


@dataclass(frozen=True)
class LanguageTable:
    """Fallback for filters too large to broadcast. ``typical`` holds pairs of ``gram`` and language ``index``."""

    languages: tuple[str, ...]
    typical: DataFrame

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` by joining on n-grams. Equivalent to filters with no false positives."""
        digest = F.unhex(F.sha2("text", 256)).alias("digest")
        texts = docs.select("text").distinct().select(digest, "text")
        ngrams = texts.mapInArrow(
            _count_ngrams_per_text,
            "digest binary, letters bigint, gram bigint, uses bigint",
        )
        # Unmatched n-grams count as zero hits for the first language, making it the default when nothing matches.
        hits = F.sum(F.when(F.col("index").isNotNull(), F.col("uses")).otherwise(0))
        joined = ngrams.join(self.typical, "gram", "left")
        scores = joined.groupBy("digest", "index").agg(
            (hits / F.max("letters")).alias("score")
        )
        rank_key = F.struct("score", (-F.zeroifnull("index")).alias("precedence"))
        top_scores = scores.groupBy("digest").agg(F.max(rank_key).alias("best"))

        label = F.coalesce(
            collection_literal(list(self.languages), "array<string>")[
                -top_scores.best.precedence
            ],
            F.lit(UNDETERMINED),
        )
        row = (
            F.col("row")
            .withField("lang_pred", label)
            .withField("score", F.zeroifnull(top_scores.best.score))
        )
        scored_docs = docs.select(digest, F.struct("*").alias("row")).join(
            top_scores, "digest", "left"
        )
        return scored_docs.select(row.alias("row")).select("row.*")


def fit_language_filters(
    docs: DataFrame, slot_bits: int | None = None, min_ratio: float = 0.2
) -> LanguageFilters | LanguageTable:
    """Fit filters on rows with a non-null ``lang`` and at least one letter in ``text``. Duplicate rows all count.

    A language's filter includes every n-gram, however rare, whose relative frequency is at least ``min_ratio`` times
    that in any other language. This excludes other known languages' n-grams from quotations and mislabelled documents.

    Each filter has ``2 ** slot_bits`` bits, by default enough for the language with the most distinct n-grams. Only the
    filters are collected to the driver. If they would be too large to broadcast, a ``LanguageTable`` is returned.
    """
    ship_library(docs.sparkSession)
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
        "language-grams",
    )
    min_bits = _MIN_SLOT_BITS if slot_bits is None else slot_bits
    max_languages = _MOST_MODEL_BYTES * 8 >> min_bits
    language_counts = counts.groupBy("lang").agg(
        F.sum("uses").alias("uses"), F.count("*").alias("grams")
    )
    language_stats = language_counts.orderBy("lang").take(max_languages + 1)
    if len(language_stats) > max_languages:
        raise ValueError(
            f"Filters of 2**{min_bits} bits for over {max_languages} languages are too large"
        )

    totals = {row.lang: row.uses for row in language_stats}
    index = (
        F.array_position(
            collection_literal(list(totals), "array<string>"), F.col("lang")
        )
        - 1
    ).cast("int")
    rate = (
        F.col("uses")
        / collection_literal(list(totals.values()), "array<bigint>")[index]
    )
    ngram_rates = counts.select("gram", index.alias("index"), rate.alias("rate"))
    min_rate = F.max("rate").over(Window.partitionBy("gram")) * min_ratio
    typical_ngrams = (
        ngram_rates.withColumn("needed", min_rate)
        .where("rate >= needed")
        .select("gram", "index")
    )
    if slot_bits is None:
        slot_bits = max(
            [
                min_bits,
                *(
                    (row.grams * _SLOTS_PER_NGRAM - 1).bit_length()
                    for row in language_stats
                ),
            ]
        )
        if -(-len(totals) // 8) * 2**slot_bits > _MOST_MODEL_BYTES:
            return LanguageTable(
                tuple(totals), materialize(typical_ngrams, "typical-grams")
            )
    return _collect_filters(tuple(totals), typical_ngrams, slot_bits)


def with_languages(
    docs: DataFrame, filters: LanguageFilters | LanguageTable
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed independently for each row from its full text.

    The predicted language is the one whose filter matches the largest fraction of the text's n-grams, corrected for
    false positives. Ties go to the first language by name. The score is that fraction, from 0 to 1. Texts that are null
    or have no letters get ``und`` and 0, as do all texts if the model has no languages. Existing result columns are
    replaced; all rows and other columns are preserved. Empty input returns no rows.
    """
    if isinstance(filters, LanguageTable):
        return filters.judge(docs)
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    result_type = "lang_pred string, score double"
    predict = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_filters.value.predict(texts),
        result_type,
    )
    predictions = docs.withColumn("lang_pred", predict("text"))
    return predictions.withColumns(
        {name: predictions["lang_pred"][name] for name in ("lang_pred", "score")}
    )


def _collect_filters(
    languages: tuple[str, ...], typical_ngrams: DataFrame, slot_bits: int
) -> LanguageFilters:
    probes = F.array(
        *(
            F.shiftrightunsigned("gram", shift).bitwiseAND(2**slot_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    slots = typical_ngrams.select("index", F.explode(probes).alias("slot"))
    # Pack eight adjacent slots of a plane into one 64-bit word. Word indices are global across planes.
    words = slots.groupBy(
        F.expr(f"int((shiftleft(index DIV 8, {slot_bits}) + slot) DIV 8) AS word")
    ).agg(F.expr("bit_or(shiftleft(1L, int(slot % 8 * 8 + index % 8)))"))
    planes = np.zeros((-(-len(languages) // 8), 2**slot_bits), np.uint8)
    for batch in words.toArrow().to_batches():
        word_idx, bits = (column.to_numpy() for column in batch.columns)
        planes.view("<i8").put(word_idx, bits)
    fill_ratios = np.array(
        [
            (planes[index // 8] >> index % 8 & 1).mean()
            for index in range(len(languages))
        ]
    )
    return LanguageFilters(languages, planes, fill_ratios ** len(_PROBE_SHIFTS))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of n-grams whose second character is a letter, and each text's offsets into them.

    Texts are NFC-normalized and lowercased, and each run of non-letters is collapsed to one separator.
    """
    normalized = [
        unicodedata.normalize("NFC", text or "") + " " for text in texts.to_pylist()
    ]
    codes = _build_lowercase_table().take(
        np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
    )
    is_letter = codes != 0
    keep_mask = is_letter | np.roll(is_letter, 1)
    text_offsets = sizes_to_offsets(list(map(len, normalized)))
    # Pad each text with separators so that n-grams don't cross text boundaries.
    pad_positions = np.repeat(
        sizes_to_offsets(segment_sums(keep_mask, text_offsets)), _NGRAM_LENGTH
    )
    codes = np.insert(codes[keep_mask], pad_positions, 0)
    num_ngrams = len(codes) - _NGRAM_LENGTH + 1
    hashes = np.zeros(num_ngrams, np.uint64)
    for position in range(_NGRAM_LENGTH):
        hashes *= _HASH_BASE
        hashes += codes[position : position + num_ngrams]
    return splitmix64(hashes[codes[1 : 1 + num_ngrams] != 0]), sizes_to_offsets(
        segment_sums(is_letter, text_offsets)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            batch_counts = (
                np.unique(
                    _hash_ngrams(text_batch)[0].view(np.int64), return_counts=True
                )
                for text_batch in iter_text_batches(texts)
            )
            partial_counts = pa.concat_tables(
                pa.table({"gram": ngrams, "uses": counts})
                for ngrams, counts in batch_counts
            )
            totals = partial_counts.group_by("gram", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            columns = {
                "lang": pa.repeat(language, len(totals)),
                "gram": totals["gram"],
                "uses": totals["uses_sum"],
            }
            yield from pa.table(columns).to_batches()


def _count_ngrams_per_text(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for text_batch in iter_text_batches(batch["text"]):
            ngrams, offsets = _hash_ngrams(text_batch)
            letter_counts = np.diff(offsets)
            occurrences = pa.table(
                {
                    "text": np.repeat(np.arange(len(text_batch)), letter_counts),
                    "gram": ngrams.view(np.int64),
                }
            )
            counts = occurrences.group_by(
                ["text", "gram"], use_threads=False
            ).aggregate([([], "count_all")])
            text_idx = counts["text"].to_numpy()
            columns = {
                "digest": batch["digest"].take(row_offset + text_idx),
                "letters": letter_counts[text_idx],
            }
            yield from pa.table(
                columns | {"gram": counts["gram"], "uses": counts["count_all"]}
            ).to_batches()
            row_offset += len(text_batch)
