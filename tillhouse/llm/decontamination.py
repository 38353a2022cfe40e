"""Benchmark decontamination: find benchmark items in documents, allowing for word-level edits.

An item with a maximum edit distance of ``e`` words is split into ``e + 1`` segments, so any matching passage contains
at least one segment exactly. Segments are looked up by rolling hash, and the span around each hit is verified with
Myers, "A Fast Bit-Vector Algorithm for Approximate String Matching Based on Dynamic Programming" (1999).

Templated items share segments, so one common phrase in a text may hit thousands of them. Hits are therefore processed
in bounded batches, and are verified only if the surrounding span contains enough of the item's words.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import materialize, hash_partition_id, make_text_udf
from tillhouse.llm.text import (
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
    segment_sums,
    iter_text_batches,
    split_words,
    rolling_hashes,
)

_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))
_ASCII_SEPARATORS = np.array(
    [code < 128 and not chr(code).isalnum() for code in range(256)]
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_PREFILTER_SLOTS = 2**22
_SLOTS_PER_WORD = 8
# Number of hits, or words in candidate spans, held in memory at a time.
_BATCH_SIZE = 2**16


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` and ``distance`` of each ``benchmark`` item found anywhere in the text.

    An item of n words matches if its word-level edit distance (insertions, deletions and substitutions) to some
    passage is at most ``floor(n * error_rate)``; the minimum distance is reported. Words are case-insensitive runs of
    letters and digits, compared by 64-bit hash. Texts and items that are null or have no words never match. Rows are
    processed independently. Matches are deduplicated by item id, including a null id, and sorted by distance, then id.
    An existing ``leaks`` column is replaced and other columns are preserved. Empty input returns no rows, and an empty
    benchmark produces no matches.

    The benchmark's size is computed and it is broadcast in blocks of about ``block_bytes``, with one pass over the
    documents per block. The documents aren't shuffled.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("The error rate must be at least 0 and below 1")
    items = (
        benchmark.where(F.col("text") != "")
        .select(F.col("item_id").cast("bigint"), "text")
        .distinct()
    )
    items = materialize(items, "benchmark")
    num_blocks = (
        1
        + (items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0) // block_bytes
    )
    for block in range(num_blocks):
        matches = _build_matches_column(
            items.where(hash_partition_id(F.struct("*"), num_blocks) == block),
            error_rate,
        )
        docs = (
            _merge_matches(materialize(docs, "leaks"), matches)
            if block
            else docs.withColumn("leaks", matches)
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return the rows for which ``with_benchmark_matches`` finds no match, with their columns unchanged."""
    annotated = with_benchmark_matches(
        docs.select("text", F.struct("*").alias("row")), benchmark, error_rate
    )
    return annotated.where(F.size("leaks") == 0).select("row.*")


def min_substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_bit) - bool(h_neg & last_row_bit)
        min_distance = min(min_distance, distance)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diag_zero & full_mask
    return min_distance


def _build_matches_column(items: DataFrame, error_rate: float) -> Column:
    index = items.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), error_rate)
    )
    result_type = "array<struct<item_id: bigint, distance: int>>"
    return make_text_udf(
        items.sparkSession, lambda texts: index.value.search(texts), result_type
    )("text")


def _merge_matches(docs: DataFrame, matches: Column) -> DataFrame:
    """Merge one benchmark block's ``matches`` into ``leaks``, keeping the minimum distance per item id."""
    sort_expr = (
        "sort_array(transform(leaks, leak -> struct(leak.distance, leak AS leak))).leak"
    )
    dedup_expr = "filter(leaks, (leak, place) -> NOT exists(slice(leaks.item_id, 1, place), id -> id <=> leak.item_id))"
    combined = docs.withColumn("leaks", F.concat("leaks", matches))
    return combined.withColumn("leaks", F.expr(sort_expr)).withColumn(
        "leaks", F.expr(dedup_expr)
    )


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, ignoring case and punctuation, and the word count of each text."""
    normalized = pa.array(
        [(text or "").casefold() for text in texts.to_pylist()], pa.string()
    )
    if pc.any(
        pc.match_substring_regex(
            normalized, f"{_NON_ASCII_SEPARATORS}|{_UNSPACED_SCRIPTS}"
        )
    ).as_py():
        normalized = pc.replace_substring_regex(normalized, _NON_ASCII_SEPARATORS, " ")
        normalized = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    words = split_words(normalized, _ASCII_SEPARATORS)
    return words.hashes(), words.counts


def _split_into_batches(sizes: np.ndarray) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into consecutive batches with a total size of about ``_BATCH_SIZE`` each."""
    return np.split(
        np.arange(len(sizes)),
        np.flatnonzero(np.diff(np.cumsum(sizes) // _BATCH_SIZE)) + 1,
    )


def _merge_overlapping_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping spans and return them as (item, start, end) rows."""
    order = np.lexsort((starts, items))
    items = items[order]
    starts = starts[order]
    ends = ends[order]
    item_offsets = items * ends.max(initial=0)
    prev_max_end = np.maximum.accumulate(np.append(0, ends + item_offsets))[:-1]
    group_starts = np.flatnonzero(starts + item_offsets >= prev_max_end)
    return np.column_stack(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


class _BenchmarkIndex:
    """An index of benchmark item segments, sorted by hash, with a bitmap prefilter that rejects most lookups.

    There is one entry per segment and item. ``before`` and ``after`` bound how far a match can extend around a hit.
    """

    def __init__(self, items: pa.Table, error_rate: float):
        items = items.sort_by("item_id", null_placement="at_start")
        self.ids = items["item_id"].to_pylist()
        self.words, self.sizes = map(
            np.concatenate,
            zip(
                *map(
                    _hash_normalized_words,
                    iter_text_batches(items["text"].combine_chunks()),
                )
            ),
        )
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.budgets = np.floor(self.sizes * error_rate + 1e-9).astype(np.int64)

        counts = np.minimum(self.budgets + 1, self.sizes)
        item_idx = np.repeat(np.arange(len(counts)), counts)
        segment_idx = concat_ranges(np.zeros_like(counts), counts)
        starts, ends = (
            (segment_idx + offset) * self.sizes[item_idx] // counts[item_idx]
            for offset in (0, 1)
        )
        segments = {
            "hash": rolling_hashes(
                self.words, self.firsts[item_idx] + starts, ends - starts
            ),
            "owner": item_idx,
            "before": starts + self.budgets[item_idx],
            "after": (self.sizes + self.budgets)[item_idx] - starts,
        }
        entries = (
            pa.table(segments)
            .group_by(["hash", "owner"])
            .aggregate([("before", "max"), ("after", "max")])
        )
        entries = entries.sort_by("hash").select(
            ["hash", "owner", "before_max", "after_max"]
        )
        self.hashes, self.owners, self.before, self.after = (
            column.to_numpy() for column in entries.columns
        )
        self.widths = np.unique(ends - starts)
        self.sieve = np.zeros(_PREFILTER_SLOTS, bool)
        self.sieve[self.hashes % _PREFILTER_SLOTS] = True
        self.has_word = np.zeros(_SLOTS_PER_WORD * len(self.words) + 1, bool)
        self.has_word[
            self._word_slots(np.arange(len(counts)), self.sizes, self.words)
        ] = True

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the benchmark matches for each text."""
        words, word_counts = _hash_normalized_words(texts)
        text_offsets = sizes_to_offsets(word_counts)
        matches = set()
        for item, start, end in self._regions(words, text_offsets):
            pattern = self.words[self.firsts[item] :][: self.sizes[item]]
            distance = min_substring_edit_distance(
                pattern.tolist(), words[start:end].tolist()
            )
            if distance <= self.budgets[item]:
                matches.add(
                    (distance, item, np.searchsorted(text_offsets, start, "right") - 1)
                )
        matches_by_text = [{} for _ in word_counts]
        for distance, item, text_idx in sorted(matches):
            matches_by_text[text_idx].setdefault(self.ids[item], distance)
        return pa.array(
            [list(text_matches.items()) for text_matches in matches_by_text],
            _MATCHES_TYPE,
        )

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return segment hits as (word position, first index entry, entry count) rows, sorted by position."""
        hits = [np.zeros((0, 3), np.int64)]
        for width in self.widths:
            hashes = rolling_hashes(words, np.arange(len(words) - width + 1), width)
            positions = np.flatnonzero(self.sieve[hashes % _PREFILTER_SLOTS])
            low, high = (
                np.searchsorted(self.hashes, hashes[positions], side)
                for side in ("left", "right")
            )
            hits.append(np.column_stack([positions, low, high - low]))
        hits = np.concatenate(hits)
        return hits[np.argsort(hits[:, 0])]

    def _regions(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield (item, start, end) spans that pass the segment and word filters. Spans never cross text boundaries."""
        hits = self._hits(words)
        for batch in _split_into_batches(hits[:, 2]):
            positions, first_entries, counts = hits[batch].T
            entries = concat_ranges(first_entries, counts)
            positions = np.repeat(positions, counts)
            text_idx = np.searchsorted(text_offsets, positions, "right") - 1
            starts = np.maximum(
                positions - self.before[entries], text_offsets[text_idx]
            )
            ends = np.minimum(
                positions + self.after[entries], text_offsets[text_idx + 1]
            )
            spans = _merge_overlapping_spans(self.owners[entries], starts, ends)
            for span_batch in _split_into_batches(spans[:, 2] - spans[:, 1]):
                yield from self._with_enough_words(spans[span_batch], words).tolist()

    def _with_enough_words(self, spans: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Keep the spans that contain enough of their item's words to be a possible match.

        Each edit removes at most one of the item's words. Hash collisions can only cause false positives.
        """
        items, starts, ends = spans.T
        sizes = ends - starts
        in_item = self.has_word[
            self._word_slots(items, sizes, words[concat_ranges(starts, sizes)])
        ]
        return spans[
            segment_sums(in_item, sizes_to_offsets(sizes))
            >= self.sizes[items] - self.budgets[items]
        ]

    def _word_slots(
        self, items: np.ndarray, counts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return the ``has_word`` slot of each (item, word) pair. ``counts`` splits ``words`` into one run per item."""
        return (words + np.repeat(splitmix64(items.astype(np.uint64)), counts)) % len(
            self.has_word
        )
