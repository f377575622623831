"""Tokenization and token hashing. A word is a run of characters other than ASCII whitespace."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from counthouse.functions.columns import ColumnOrName
from counthouse.llm.arrays import (
    RaggedArray,
    hash_spans,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_by_weight,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BYTES_PER_BATCH = 1 << 18

SPACE, LETTER, MARK = range(3)
WORD_BYTE_CLASSES = bytes(
    SPACE if chr(byte) in string.whitespace else LETTER for byte in range(256)
)
WORD_PUNCTUATION_BYTE_CLASSES = bytes(
    MARK if chr(byte) in string.punctuation else byte_class
    for byte, byte_class in enumerate(WORD_BYTE_CLASSES)
)


def word_count(text: ColumnOrName) -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of `text` to bound the size of the arrays derived from each batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, BYTES_PER_BATCH):
            yield batch[row_slice]


def hash_tokens(
    texts: pa.Array, byte_classes: bytes = WORD_BYTE_CLASSES
) -> RaggedArray:
    """Return each text's token hashes. A token is a run of non-whitespace bytes of the same class."""
    data, offsets = _get_bytes_and_offsets(texts)
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    is_token_byte = classes != SPACE
    starts = np.flatnonzero(is_boundary[:-1] & is_token_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_token_byte) + 1
    return RaggedArray(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return each text's sorted, distinct shingle hashes. A non-blank text under `shingle_size` words has one."""
    words = hash_tokens(texts)
    # Zero-pad each text so shingles do not cross text boundaries.
    starts = lengths_to_offsets(words.lengths + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], words.lengths)] = words.values
    multipliers = splitmix64(np.arange(shingle_size)) | np.uint64(1)
    window_sums = sum(
        padded[i : i + starts[-1]] * multiplier
        for i, multiplier in enumerate(multipliers)
    )

    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    shingles = RaggedArray(
        splitmix64(window_sums[concat_ranges(starts[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return RaggedArray(
        shingles.values[is_first[:-1]], lengths_to_offsets(is_first)[shingles.offsets]
    )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )
