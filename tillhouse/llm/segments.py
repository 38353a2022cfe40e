"""Cache tokenization results so that repeated text segments aren't tokenized again."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.text import to_binary_array, to_bytes_and_offsets

# Larger than other text batches, because each batch is matched against the entire cache.
SEGMENT_BATCH_BYTES = 2**22
_MEMO_BYTES = 2**25


class SegmentCache:
    """Splits texts into segments and memoizes an expensive per-segment function.

    ``boundary_fn`` marks the bytes that may start a segment, and ``compute_fn`` returns a ``result_type`` value for
    a segment. When the cache is full, the least frequently used half is evicted.
    """

    def __init__(
        self,
        boundary_fn: Callable[[np.ndarray], np.ndarray],
        compute_fn: Callable[[str], object],
        result_type: pa.DataType,
    ):
        self._cut_points = boundary_fn
        self._compute = compute_fn
        self._segments = pa.array([], pa.binary())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0, np.int32)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for all segments in text order, and each text's offsets into those results."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.append(self._cut_points(data), True)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        return self._results_of(segments.dictionary).take(
            segments.indices
        ), np.searchsorted(segment_offsets, text_offsets)

    def _results_of(self, unique_segments: pa.Array) -> pa.Array:
        if self._segments.nbytes + self._results.nbytes > _MEMO_BYTES:
            retained_indices = np.argsort(self._uses, kind="stable")[
                (len(self._uses) + 1) // 2 :
            ]
            self._segments, self._results = self._segments.take(
                retained_indices
            ), self._results.take(retained_indices)
            self._uses = self._uses[retained_indices]
        input_indices = (
            pc.index_in(self._segments, unique_segments).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices

        cache_misses = unique_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(cache_misses)
        )
        new_results = pa.array(
            list(map(self._compute, cache_misses.cast(pa.string()).to_numpy(False))),
            self._results.type,
        )
        self._segments = pa.concat_arrays([self._segments, cache_misses])
        self._results = pa.concat_arrays([self._results, new_results])
        self._uses = np.concatenate([self._uses, np.zeros(len(cache_misses), np.int32)])
        self._uses[cache_indices] += 1
        return self._results.take(cache_indices)
