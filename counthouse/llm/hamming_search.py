"""Exact nearest-neighbour search over binary codes using multi-index hashing.

Based on Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing".
"""

from itertools import count
from math import ceil, log2

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    get,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    size,
    transform,
    unhex,
    when,
)

from counthouse.llm.arrays import lengths_to_offsets, concat_ranges
from counthouse.llm.sharded_search import search_shards, filter_valid_vectors

DEFAULT_K = 20
ROWS_PER_SHARD = 1 << 18


class SegmentTable:
    """Lookup table that indexes codes by the value of one bit segment."""

    def __init__(self, bits: np.ndarray, columns: np.ndarray):
        self.columns = columns
        segment_values = self._value(bits)
        bucket_ids = np.arange(1 << len(columns))
        self.codes = segment_values.argsort(kind="stable")
        self.sizes = np.bincount(segment_values, minlength=len(bucket_ids))
        self.starts = lengths_to_offsets(self.sizes)
        self.flips = [
            bucket_ids[np.bitwise_count(bucket_ids) == radius]
            for radius in range(len(columns) + 1)
        ]

    def at_radius(self, query_bits: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of codes whose segment differs from the query's in exactly `radius` bits."""
        probes = self._value(query_bits) ^ self.flips[radius]
        return self.codes[concat_ranges(self.starts[probes], self.sizes[probes])]

    def _value(self, bits: np.ndarray) -> np.ndarray:
        return bits[..., self.columns] @ (1 << np.arange(len(self.columns)))


class MultiIndex:
    """Index with a lookup table for each of m disjoint segments, sized for about one code per bucket."""

    def __init__(self, codes: np.ndarray):
        bits = np.unpackbits(codes.astype(np.uint8), axis=1)
        num_segments = ceil(bits.shape[1] / ceil(log2(len(codes) + 1)))
        self.tables = [
            SegmentTable(bits, columns)
            for columns in np.array_split(np.arange(bits.shape[1]), num_segments)
        ]
        self.words = _to_uint64_words(codes)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and Hamming distances of all candidates checked.

        Each step increases one segment's search radius by one bit. A code that is still unseen after
        step t (zero-based) exceeds the radius in every segment, so its distance is greater than t.
        Once k candidates are within distance t, no unseen code can be closer or tied.
        """
        query_bits = np.unpackbits(query.astype(np.uint8))
        query_words = _to_uint64_words(query[None])
        is_seen = np.zeros(len(self.words), bool)
        distance_counts = np.zeros(len(query_bits) + 1, np.int64)
        candidates, distances = [], []
        for step in count():
            radius, segment = divmod(step, len(self.tables))
            new_candidates = self.tables[segment].at_radius(query_bits, radius)
            new_candidates = new_candidates[~is_seen[new_candidates]]
            is_seen[new_candidates] = True
            candidates.append(new_candidates)
            distances.append(
                np.bitwise_count(self.words[new_candidates] ^ query_words).sum(
                    axis=1, dtype=np.int64
                )
            )
            distance_counts += np.bincount(
                distances[-1], minlength=len(distance_counts)
            )
            if distance_counts[: step + 1].sum() >= k or distance_counts.sum() == len(
                self.words
            ):
                return np.concatenate(candidates), np.concatenate(distances)


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    id_column: str = "vec_id",
    code_column: str = "code",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the `rank`, id and Hamming `distance` of the exact k nearest codes for each `query_id`.

    Codes are binary values of any length, and only codes of equal length are compared. Ties are broken
    by the smaller id. A query never matches its own id, and returns all candidates if there are fewer than k.
    Null ids and null or empty codes are excluded. If an id has several codes, the smallest is used.
    Other columns are ignored, and empty input produces empty output.
    """
    columns = col(id_column).alias("id"), _to_byte_array(col(code_column)).alias(
        "value"
    )
    neighbours_df = search_shards(
        codes.select(*columns), queries.select(*columns), MultiIndex, k, rows_per_shard
    )
    distance = col("cost").cast("int").alias("distance")
    return neighbours_df.select(
        "query_id", "rank", col("id").alias(id_column), distance
    )


def compute_sign_codes(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the id and binary `code` of each valid vector, with one bit per component, set if positive."""

    def encode_hex_byte(start: Column) -> Column:
        byte = sum(
            when(get("value", start + bit) > 0, 128 >> bit).otherwise(0)
            for bit in range(8)
        )
        return lpad(F.hex(byte), 2, "0")

    code = unhex(
        array_join(
            transform(sequence(lit(0), size("value") - 1, lit(8)), encode_hex_byte), ""
        )
    )
    return filter_valid_vectors(vectors, id_column, vector_column).select(
        col("id").alias(id_column), code.alias("code")
    )


def _to_byte_array(code: Column) -> Column:
    hex_bytes = regexp_extract_all(F.hex(code), lit(".."), 0)
    return transform(
        hex_bytes, lambda hex_byte: conv(hex_byte, 16, 10).cast("smallint")
    )


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    """Pack each row of bytes into 64-bit words, zero-padding as needed."""
    return np.pad(codes.astype(np.uint8), [(0, 0), (0, -codes.shape[1] % 8)]).view(
        np.uint64
    )
