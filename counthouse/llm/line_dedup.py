"""Deduplicate runs of lines across a corpus using winnowing fingerprints.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting".
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from counthouse.llm.arrays import hash_segments, lengths_to_offsets, concat_ranges
from counthouse.llm.documents import (
    join_by_key,
    declared,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from counthouse.llm.text import split_batches_by_bytes, hash_tokens
from counthouse.operators.skew import join_lookup
from counthouse.workspace import materialize

MIN_RUN_LINES = 3
MIN_RUN_WORDS = 50

EXTENSIONS_SCHEMA = (
    "array<struct<first_line: int, last_line: int, before: bigint, after: bigint>>"
)


def delete_repeated_runs(
    documents: DataFrame,
    run_lines: int = MIN_RUN_LINES,
    run_words: int = MIN_RUN_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    deleted_column: str = "deleted_lines",
) -> DataFrame:
    """Return all rows with duplicate runs removed and their zero-based line numbers in `deleted_column`.

    A run of consecutive lines is deleted if it has at least `run_lines` lines or `run_words` words
    and an identical run starts earlier, either under a smaller id or in the same text. The first
    occurrence of a line is therefore always kept. Lines are compared by their words. Blank lines are
    neither compared nor counted, and are kept or deleted with the preceding line.

    Null and empty texts are unchanged, a text with all its lines deleted becomes blank, and texts of
    any length are processed in full. Null ids sort last. Rows with the same id and text count as one
    document and get the same result. Other columns pass through, and empty input produces empty output.
    """
    if run_lines < 1 or run_words < 1:
        raise ValueError("A run needs at least one line and one word")
    texts = select_keyed_texts(documents, id_column, text_column)
    fingerprints = texts.mapInArrow(
        partial(_winnow, run_lines=run_lines, run_words=run_words),
        f"{declared(texts, 'key')}, fingerprint bigint, extensions {EXTENSIONS_SCHEMA}",
    )
    deleted_lines = (
        _find_duplicate_windows(materialize(fingerprints))
        .select("key", explode(sequence("first_line", "last_line")).alias("line"))
        .groupBy("key")
        .agg(sort_array(collect_set("line")).alias(deleted_column))
    )
    annotated_docs = join_by_key(
        documents, document_key(id_column, text_column), deleted_lines
    )
    return _remove_lines(annotated_docs, text_column, deleted_column)


def _find_duplicate_windows(fingerprints: DataFrame) -> DataFrame:
    """Find windows that duplicate an earlier one. Longer runs are fully covered by overlapping windows.

    Positions that share a fingerprint are extended in both directions and grouped by content.
    Grouping avoids pairwise comparisons, however frequent the line, and finds matches with any
    earlier position, not just the fingerprint's first occurrence.
    """
    shared_fingerprints = (
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matches = join_lookup(fingerprints, shared_fingerprints, "fingerprint")
    windows = materialize(matches.select("key", "fingerprint", inline("extensions")))

    content_key = ["fingerprint", "before", "after"]
    position = struct("key", "first_line")
    occurrences = windows.groupBy(*content_key).agg(
        F.min(position).alias("earliest"), count("*").alias("count")
    )
    return join_lookup(windows, occurrences.where("count > 1"), content_key).where(
        position > col("earliest")
    )


def _remove_lines(df: DataFrame, text_column: str, deleted_column: str) -> DataFrame:
    lines_column = unique_column_name("lines", df)
    lines = col(lines_column)
    deleted_indices = col(deleted_column)
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), deleted_indices)
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: get(lines, index)), "\n"
    )
    return (
        df.withColumn(
            lines_column, when(deleted_indices.isNotNull(), split(text_column, "\n"))
        )
        .withColumn(text_column, coalesce(deduplicated_text, text_column))
        .withColumn(deleted_column, coalesce(deleted_indices, array()))
        .drop(lines_column)
    )


def _winnow(
    batches: Iterable[pa.RecordBatch], run_lines: int, run_words: int
) -> Iterator[pa.RecordBatch]:
    """Emit a fingerprint row for each line with a window's minimum hash, listing those windows in `extensions`."""
    for batch in split_batches_by_bytes(batches):
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        word_hashes = hash_tokens(lines.flatten())
        is_nonblank = word_hashes.lengths > 0
        line_hashes = hash_segments(
            word_hashes.values, word_hashes.lengths[is_nonblank]
        )
        line_counts = lines.value_lengths().to_numpy()
        doc_indices = np.repeat(np.arange(len(batch)), line_counts)[is_nonblank]
        line_numbers = concat_ranges(0, line_counts)[is_nonblank].astype(np.int32)
        nonblank_gaps = np.diff(np.flatnonzero(is_nonblank), append=len(is_nonblank))
        ends_with_blanks = (
            np.minimum(line_numbers + nonblank_gaps, line_counts[doc_indices]) - 1
        ).astype(np.int32)

        first, last = _find_window_bounds(
            doc_indices, word_hashes.lengths[is_nonblank], run_lines, run_words
        )
        min_indices = _find_rightmost_minima(line_hashes, first, last)
        prefix_hashes = hash_segments(
            line_hashes[concat_ranges(first, min_indices - first)], min_indices - first
        )
        suffix_hashes = hash_segments(
            line_hashes[concat_ranges(min_indices + 1, last - min_indices)],
            last - min_indices,
        )
        extensions = pa.StructArray.from_arrays(
            [
                line_numbers[first],
                ends_with_blanks[last],
                prefix_hashes.view(np.int64),
                suffix_hashes.view(np.int64),
            ],
            ["first_line", "last_line", "before", "after"],
        ).take(np.argsort(min_indices, kind="stable"))
        fingerprint_indices, window_counts = np.unique(min_indices, return_counts=True)
        yield pa.record_batch(
            {
                "key": batch["key"].take(doc_indices[fingerprint_indices]),
                "fingerprint": line_hashes[fingerprint_indices].view(np.int64),
                "extensions": pa.ListArray.from_arrays(
                    lengths_to_offsets(window_counts), extensions
                ),
            }
        )


def _find_window_bounds(
    doc_indices: np.ndarray, word_counts: np.ndarray, run_lines: int, run_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of the shortest runs meeting a length threshold that start or end at each line."""
    line_indices = np.arange(len(word_counts))
    word_offsets = lengths_to_offsets(word_counts)
    ends = (
        np.minimum(
            line_indices + run_lines,
            np.searchsorted(word_offsets, word_offsets[:-1] + run_words),
        )
        - 1
    )
    starts = np.maximum(
        line_indices - run_lines + 1,
        np.searchsorted(word_offsets, word_offsets[1:] - run_words, "right") - 1,
    )
    is_new = (starts >= 0) & (ends[starts.clip(0)] != line_indices)
    in_bounds = ends < len(line_indices)
    first = np.append(line_indices[in_bounds], starts[is_new])
    last = np.append(ends[in_bounds], line_indices[is_new])
    in_same_doc = doc_indices[first] == doc_indices[last]
    return first[in_same_doc], last[in_same_doc]


def _find_rightmost_minima(
    hashes: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the index of the rightmost minimum hash in each window.

    Identical windows select the same line, so duplicate runs are guaranteed to share a fingerprint.
    """
    min_indices = first
    for offset in range(1, (last - first).max(initial=0) + 1):
        line_indices = np.minimum(first + offset, last)
        min_indices = np.where(
            hashes[line_indices] <= hashes[min_indices], line_indices, min_indices
        )
    return min_indices
