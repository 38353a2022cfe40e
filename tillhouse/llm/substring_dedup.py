"""Remove passages duplicated from earlier documents, using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import quoted
from tillhouse.llm.corpus_totals import (
    CorpusAggregation,
    NgramOccurrences,
    ShardingConfig,
)
from tillhouse.llm.text import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    to_bytes_and_offsets,
    segment_sums,
    iter_text_batches,
    split_words,
    rolling_hashes,
)

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, end: int>>"
_NULL_DOC_ID = 2**63 - 1
# Base of a second polynomial hash that selects the bucket, so the effective hash width grows with the corpus.
_ROUTING_HASH_BASE = 0xC2B2AE3D27D4EB4F


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the original input.
    Every row is returned with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``: the maximal runs of removed words, as word positions from ``start`` (inclusive) to ``end``
    (exclusive). A span's trailing whitespace is removed with it; the rest of the text is unchanged.

    Null, empty and short texts have no windows and are unchanged. A passage repeated only within one document is
    kept, and rows with the same id aren't deduplicated against each other. Null ids sort last. Windows are compared
    by 64-bit hash within buckets of about a million, selected by a second hash, so the false positive rate is about
    one in 10**13 regardless of corpus size. Texts are never truncated. Other columns are preserved unless their name
    collides with an output column, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window holds at least one word")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    retained_cols = [
        name for name in docs.columns if name.lower() not in added_schema.names
    ]
    passthrough_struct = F.struct(
        *(quoted(name) for name in retained_cols if name != "text")
    ).alias("others")
    input_df = docs.select(F.col("doc_id").cast("bigint"), "text", passthrough_struct)
    # Materialized rows are read back with every field nullable, and a task's output must match the declared schema.
    input_df = input_df.withColumn(
        "others", F.col("others").cast(input_df.schema["others"].dataType.toNullable())
    )
    min_doc_id_agg = CorpusAggregation(
        partial(_extract_windows, window),
        _get_doc_ids,
        np.minimum,
        _NULL_DOC_ID,
        np.uint64,
    )
    schema = StructType(
        [input_df.schema["others"], input_df.schema["text"], *added_schema]
    )
    deduplicated_df = min_doc_id_agg.apply(
        input_df, partial(_deduplicate_shard, window), schema, sharding
    )
    return deduplicated_df.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in retained_cols
        ),
        *added_schema.names
    )


def _get_doc_ids(shard: pa.Table) -> np.ndarray:
    return shard["doc_id"].fill_null(_NULL_DOC_ID).to_numpy()


def _extract_windows(window: int, texts: pa.Array) -> NgramOccurrences:
    words = split_words(texts)
    windows_per_text = np.maximum(words.counts - window + 1, 0)
    hashes = words.hashes()
    starts = concat_ranges(words.bounds[:-1], windows_per_text)
    routing_hashes = rolling_hashes(hashes, starts, window, _ROUTING_HASH_BASE).astype(
        np.uint32
    )
    return NgramOccurrences(
        rolling_hashes(hashes, starts, window), routing_hashes, windows_per_text
    )


def _deduplicate_shard(
    window: int, shard: pa.Table, windows: NgramOccurrences, first_holders: np.ndarray
) -> pa.Table:
    is_duplicate = first_holders < np.repeat(_get_doc_ids(shard), windows.per_row)
    window_offsets = sizes_to_offsets(windows.per_row)
    batch_results = []
    row_offset = 0
    for texts in iter_text_batches(shard["text"].combine_chunks()):
        batch_results.append(
            _remove_repeated_spans(
                texts,
                is_duplicate[
                    window_offsets[row_offset] : window_offsets[row_offset + len(texts)]
                ],
                window,
            )
        )
        row_offset += len(texts)
    return pa.concat_tables(batch_results).add_column(0, "others", shard["others"])


def _remove_repeated_spans(
    texts: pa.Array, is_duplicate: np.ndarray, window: int
) -> pa.Table:
    """Merge the windows flagged by ``is_duplicate`` into spans, and remove those spans from the texts."""
    words = split_words(texts)
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - window + 1, 0)
    )[is_duplicate]
    text_indices = np.searchsorted(words.bounds, window_starts, "right") - 1
    is_span_start = (np.diff(text_indices, prepend=-1) != 0) | (
        np.diff(window_starts, prepend=0) > window
    )
    starts, ends, text_indices = (
        window_starts[is_span_start],
        window_starts[np.roll(is_span_start, -1)] + window,
        text_indices[is_span_start],
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    text_offsets = to_bytes_and_offsets(texts)[1]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    span_byte_lengths = (
        np.minimum(next_word_starts, text_offsets[text_indices + 1])
        - words.starts[starts]
    )
    output_offsets = text_offsets - sizes_to_offsets(span_byte_lengths)[span_offsets]
    output_texts = to_binary_array(
        np.delete(words.data, concat_ranges(words.starts[starts], span_byte_lengths)),
        output_offsets,
    ).cast(texts.type)

    positions = [
        (boundary - words.bounds[text_indices]).astype(np.int32)
        for boundary in (starts, ends)
    ]
    return pa.table(
        {
            "text": output_texts.take(
                pa.array(np.arange(len(texts)), mask=texts.is_null().to_numpy(False))
            ),
            "n_words": words.counts,
            "n_removed": segment_sums(ends - starts, span_offsets),
            "removed_spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32),
                pa.StructArray.from_arrays(positions, ["start", "end"]),
            ),
        }
    )
