"""Document quality scoring with gradient-boosted trees over text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import column
from tillhouse.llm.boosting import GradientBoosting, TreeEnsemble
from tillhouse.llm.tasks import materialize, make_text_udf
from tillhouse.llm.text import (
    WordSpans,
    to_bytes_and_offsets,
    segment_sums,
    split_words,
)

_SENTENCE_MARKS = b".,;:"
_EMPHASIS_MARKS = b"!?"
# Byte classes keyed by feature name. Each feature is the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_marks": _SENTENCE_MARKS,
    "alarm_marks": _EMPHASIS_MARKS,
    "symbols": string.punctuation.encode().translate(
        None, _SENTENCE_MARKS + _EMPHASIS_MARKS
    ),
    "beyond_ascii": bytes(range(128, 256)),
}
_LINE_BREAKS = np.isin(np.arange(256), list(b"\r\n"))
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute named features for each full text: size, character classes, word and line shape, and repetition.

    The features need no vocabulary, so they are language-independent. All are 0 for a null or empty text.
    """
    data, offsets = to_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    words = split_words(texts)
    lines = split_words(texts, _LINE_BREAKS)
    byte_counts = np.zeros((len(texts), 256), np.int64)
    for counts, text in zip(byte_counts, np.split(data, offsets[1:-1])):
        counts += np.bincount(text, minlength=256)
    ratios = {
        name: _ratio(byte_counts[:, list(byte_class)].sum(axis=1), sizes)
        for name, byte_class in _BYTE_CLASSES.items()
    }
    return {
        "bytes": sizes,
        **ratios,
        **_compute_unit_statistics("word", words),
        **_compute_unit_statistics("line", lines),
    }


def _compute_unit_statistics(unit: str, spans: WordSpans) -> dict[str, np.ndarray]:
    text_indices = np.repeat(
        np.arange(len(spans.counts), dtype=np.uint64), spans.counts
    )
    keys = text_indices << 40 | spans.hashes() >> 24
    lengths = spans.ends - spans.starts
    unique_keys, frequencies = np.unique(keys, return_counts=True)
    key_text_indices = (unique_keys >> 40).astype(np.int64)
    max_frequencies = np.zeros(len(spans.counts), np.int64)
    np.maximum.at(max_frequencies, key_text_indices, frequencies)
    last_bytes = spans.data[spans.ends - 1]
    totals = {
        "length": segment_sums(lengths, spans.bounds),
        "short": segment_sums(lengths <= 3, spans.bounds),
        "long": segment_sums(lengths > 20, spans.bounds),
        "starts_with_mark": segment_sums(
            _PUNCTUATION[spans.data[spans.starts]], spans.bounds
        ),
        "ends_with_mark": segment_sums(_PUNCTUATION[last_bytes], spans.bounds),
        "ends_sentence": segment_sums(last_bytes == ord("."), spans.bounds),
        "same_as_last": segment_sums(
            np.diff(keys, prepend=~keys[:1]) == 0, spans.bounds
        ),
        "repeated": spans.counts
        - np.bincount(key_text_indices, minlength=len(spans.counts)),
        "commonest": max_frequencies,
    }
    means = {
        f"{unit}_{name}": _ratio(total, spans.counts) for name, total in totals.items()
    }
    return {f"{unit}s": spans.counts, **means}


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 100_000,
    estimator: GradientBoosting = GradientBoosting(),
) -> TreeEnsemble:
    """Train a model to predict ``label_col`` from document text, joining ``labels`` to ``docs`` on ``doc_id``.

    At most ``max_rows`` labelled documents are sampled by a hash of their id, and only their features are collected.
    Labels other than 0 and 1, and labels with no matching document, are ignored. Duplicate ids count once, with their
    lowest label. With no labelled documents, the model scores every text 0.5.
    """
    valid_labels_df = labels.where(column(label_col).cast("double").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    unique_labels_df = materialize(
        valid_labels_df.groupBy("doc_id").agg(
            F.min(column(label_col).cast("int")).alias("label")
        ),
        "labels",
    )
    # The hash bucket approximates an id's rank, so pre-filtering on it keeps the single-task sort small.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(unique_labels_df.count(), 1)))
    sampled_labels_df = F.broadcast(
        unique_labels_df.where(hash_bucket < 2 * max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(max_rows)
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float32()))

    features = make_text_udf(docs.sparkSession, extract_features, "array<float>")(
        "text"
    ).alias("sample")
    features_df = (
        docs.select("doc_id", "text")
        .join(sampled_labels_df, "doc_id")
        .select("doc_id", "label", features)
    )
    training_table = (
        features_df.groupBy("doc_id", "label")
        .agg(F.min("sample").alias("sample"))
        .toArrow()
        .sort_by("doc_id")
    )
    samples = (
        training_table["sample"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _build_feature_matrix(pa.array([""])).shape[1])
    )
    return estimator.fit(samples, training_table["label"].to_numpy())


def with_quality_scores(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, which depends only on the document's full text.

    Null text is scored as empty text, and identical texts get the same score. All rows and other columns are
    preserved, including nulls, except that an existing ``score`` column is replaced. Empty input returns no rows.
    """
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.predict(_build_feature_matrix(texts))),
        "double",
    )
    return docs.withColumn("score", score_udf("text"))
