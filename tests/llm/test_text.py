"""Test vectorised word splitting, hashing and segmentation against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, split_on_whitespace
from tillhouse.llm import segments
from tillhouse.llm.text import iter_text_batches, split_words, rolling_hashes

TEXTS = st.lists(st.none() | st.text("ab\0é \t\n ", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_reference_and_hashes_match_only_for_equal_words(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in split_on_whitespace(text)]
    assert words.counts.tolist() == [len(split_on_whitespace(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(st.sampled_from("abc"), min_size=3, max_size=40))
def test_rolling_hashes_match_only_for_equal_windows(words):
    windows = list(zip(words, words[1:], words[2:]))
    hashes = rolling_hashes(
        split_words(pa.array([" ".join(words)])).hashes(), np.arange(len(windows)), 3
    ).tolist()
    assert len(set(zip(windows, hashes))) == len(set(windows)) == len(set(hashes))


def test_batching_does_not_split_texts():
    batches = [
        batch.to_pylist()
        for batch in iter_text_batches(pa.array(EDGE_CASE_TEXTS * 2), 16)
    ]
    assert len(batches) > 4 and sum(batches, []) == EDGE_CASE_TEXTS * 2


def test_segment_is_recomputed_only_after_cache_eviction(monkeypatch):
    computed = []

    def compute_length(segment: str) -> int:
        computed.append(segment)
        return len(segment)

    cache = segments.SegmentCache(
        lambda data: data == ord(" "), compute_length, pa.int64()
    )
    lengths, offsets = cache.apply(pa.array([" often rare often", None, " often"]))
    assert (lengths.to_pylist(), offsets.tolist()) == ([6, 5, 6, 6], [0, 3, 3, 4])
    cache.apply(pa.array([" often"]))
    monkeypatch.setattr(segments, "_MEMO_BYTES", 1)
    assert cache.apply(pa.array([" rare often"]))[0].to_pylist() == [5, 6]
    assert computed == [" often", " rare", " rare"]
