"""Vectorized word splitting and hashing over Arrow string arrays. Null texts are treated as empty."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Tab, line feed, vertical tab, form feed, carriage return and space.
WHITESPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
# Text is processed in batches of this size so that intermediate arrays stay in the CPU cache.
TEXT_BATCH_BYTES = 2**18

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Any odd number is invertible modulo 2**64; this one is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets that delimit each value."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element per segment of ``values``, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive batches of about ``batch_bytes`` bytes. A text is never split across batches."""
    batch_ids = to_bytes_and_offsets(texts)[1][:-1] // batch_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


class WordSpans(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, reading them in 8-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_offsets = sizes_to_offsets(block_counts)
        positions = np.repeat(
            self.starts - 8 * block_offsets[:-1], block_counts
        ) + np.arange(0, 8 * block_offsets[-1], 8)
        remaining = np.repeat(self.ends, block_counts) - positions
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = (
            np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))[positions]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            splitmix64(splitmix64(blocks) + remaining.view(np.uint64)),
            block_offsets[:-1],
        )


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE) -> WordSpans:
    """Split texts into maximal runs of non-separator bytes. ``separators`` is a boolean mask indexed by byte value."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = ~separators.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, offsets))


def rolling_hashes(
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int | np.ndarray,
    base: int = _HASH_BASE,
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of ``hashes[start:start + width]`` for each start.

    A window's polynomial is the difference of two prefix sums, multiplied by an inverse power of ``base`` (which
    must be odd), so the cost doesn't depend on the width.
    """
    powers, inverses = (
        np.cumprod(np.full(len(hashes), pow(base, sign, 2**64), np.uint64))
        for sign in (1, -1)
    )
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return splitmix64(
        (prefix_sums[starts + width] - prefix_sums[starts]) * inverses[starts]
    )
