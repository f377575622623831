"""NumPy helpers for vectorized batch processing within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np


class RaggedArray(NamedTuple):
    """Variable-length rows stored in a flat array. Row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:])[:-1]

    def sums(self) -> np.ndarray:
        """Sum each row independently, so floating-point rounding does not depend on other rows."""
        sums = np.zeros(len(self.offsets) - 1, self.values.dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        sums[nonempty_rows] = np.add.reduceat(self.values, self.offsets[nonempty_rows])
        return sums


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with total weight at most `limit`. A row over the limit gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def chunked_value_counts(
    arrays: Iterable[np.ndarray], limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct values and their counts for each chunk of about `limit` input values."""
    buffer, size = [], 0
    for array in arrays:
        buffer.append(array)
        if (size := size + len(array)) >= limit:
            yield np.unique(np.concatenate(buffer), return_counts=True)
            buffer, size = [], 0
    if size:
        yield np.unique(np.concatenate(buffer), return_counts=True)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each consecutive segment of unsigned `values`."""
    multipliers = splitmix64(np.arange(lengths.max(initial=0))) | np.uint64(1)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(multipliers[concat_ranges(0, lengths)] * values, out=prefix_sums[1:])
    return splitmix64(
        np.diff(prefix_sums[lengths_to_offsets(lengths)]) + lengths.astype(np.uint64)
    )


def hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `content`, using 8-byte blocks so most words need one read."""
    blocks = np.ndarray(len(content), "<u8", content + bytes(8), strides=1)

    def hash_blocks(offsets: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
        excess_bits = 8 * np.maximum(offsets + 8 - span_ends, 0)
        return splitmix64(blocks[offsets] << excess_bits.view(np.uint64))

    lengths = ends - starts
    hashes = hash_blocks(starts, ends) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    num_extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, num_extra_blocks)
    hashes[long_spans] += hash_segments(
        hash_blocks(
            starts[span_ids] + 8 * concat_ranges(1, num_extra_blocks), ends[span_ids]
        ),
        num_extra_blocks,
    )
    return splitmix64(hashes)
