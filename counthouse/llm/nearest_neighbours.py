"""Approximate nearest neighbour search by inner product, using LSH collision counting.

Based on Huang et al., "Query-aware locality-sensitive hashing for approximate nearest neighbor search".
"""

from functools import cache, partial
from math import ceil, erf, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from counthouse.llm.probability import binomial_lower_bound
from counthouse.llm.sharded_search import (
    kth_smallest,
    search_shards,
    filter_valid_vectors,
)

DEFAULT_K = 20
NUM_PROJECTIONS = 128
MISS_PROBABILITY = 0.1
ROWS_PER_SHARD = 32_768

# Window half-width as a multiple of the radius. Values near this best discriminate between similar distances.
COLLISION_WINDOW = 1.2
MIN_RADIUS = 0.01
RADIUS_GROWTH = 2
NUM_PAGES = 64
NUM_PROBES = 16
ROWS_PER_CHUNK = 512


class CollisionIndex:
    """Query-aware LSH index with one sorted array per random projection of the vectors.

    A vector collides with a query in a projection if it falls within a window centred on the
    projected query. Widening the windows increases the search radius (virtual rehashing).

    Each array is split into pages, and each page stores a prefix bitmap of the preceding vectors.
    A window is then the difference of two bitmaps, and collisions are counted 64 vectors at a time.

    An extra dimension maps all vectors onto the unit sphere, so that a larger inner product with
    a query corresponds to a smaller Euclidean distance.
    """

    def __init__(
        self, vectors: np.ndarray, projections: int, miss_probability: float, seed: int
    ):
        self.vectors = vectors.astype(np.float64)
        self.threshold = binomial_lower_bound(
            projections, erf(COLLISION_WINDOW / sqrt(2)), miss_probability
        )
        norms = np.hypot.reduce(self.vectors, axis=1, initial=0)
        self.longest = norms.max()
        unit_vectors = np.column_stack(
            [self.vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )

        self.directions = np.random.default_rng(seed).standard_normal(
            (projections, unit_vectors.shape[1])
        )
        projected = self.directions @ unit_vectors.T
        self.page_starts = np.sort(projected, axis=1)[
            :, :: ceil(len(vectors) / NUM_PAGES)
        ].copy()
        self.before_page = np.stack(
            [
                _pack_bitmaps(values < np.append(starts, np.inf)[:, None])
                for values, starts in zip(projected, self.page_starts, strict=True)
            ]
        )
        self._first_radius = cache(self._usual_radius)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the verified candidates and their negated inner products.

        The radius grows until it contains k verified vectors. At that point, each vector within the
        radius has reached the collision threshold with probability at least 1 - `miss_probability`.
        """
        query = query.astype(np.float64)
        query_norm = np.hypot.reduce(query, initial=0)
        centres = self.directions[:, :-1] @ (query / query_norm)
        is_unverified = np.ones(len(self.vectors), bool)
        verified = np.empty(0, np.int64)
        costs = np.empty(0)
        radius = self._first_radius(k) / RADIUS_GROWTH
        kth_distance = np.inf
        while kth_distance > radius and len(verified) < len(self.vectors):
            radius = min(radius * RADIUS_GROWTH, kth_distance)
            candidates = np.flatnonzero(
                self._collides_often(centres, radius) & is_unverified
            )
            is_unverified[candidates] = False
            verified = np.append(verified, candidates)
            costs = np.append(costs, -self._verify(candidates, query))
            kth_distance = self._distance(-kth_smallest(costs, k) / query_norm)
        return verified, costs

    def _distance(self, product_with_unit_query: float) -> float:
        return sqrt(max(2 - 2 * product_with_unit_query / self.longest, 0))

    def _usual_radius(self, k: int) -> float:
        """Estimate the initial radius using sampled vectors as queries. Smaller radii would rarely find anything."""
        probes = self.vectors[:: ceil(len(self.vectors) / NUM_PROBES)]
        products = (
            probes
            / np.hypot.reduce(probes, axis=1, initial=0)[:, None]
            @ self.vectors.T
        )
        kth_products = [-kth_smallest(-row, min(k, len(row))) for row in products]
        return max(self._distance(np.median(kth_products)), MIN_RADIUS)

    def _verify(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute exact inner products in chunks small enough to fit in the CPU cache."""
        chunks = np.split(indices, range(ROWS_PER_CHUNK, len(indices), ROWS_PER_CHUNK))
        return np.concatenate(
            [
                inner_products(self.vectors.take(chunk, axis=0), query)
                for chunk in chunks
            ]
        )

    def _collides_often(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the vectors that reach the collision threshold. Windows expand to page boundaries."""
        lower_page, upper_page = (
            np.count_nonzero(
                self.page_starts
                <= (centres + sign * COLLISION_WINDOW * radius)[:, None],
                axis=1,
            )
            for sign in (-1, 1)
        )
        proj_ids = np.arange(len(centres))
        windows = (
            self.before_page[proj_ids, upper_page]
            ^ self.before_page[proj_ids, (lower_page - 1).clip(0)]
        )
        matches = ~np.zeros_like(windows[0])
        for bit, bit_slice in enumerate(_bit_sliced_counts(windows)):
            matches = (
                matches & bit_slice
                if self.threshold >> bit & 1
                else matches | bit_slice
            )
        return np.unpackbits(matches.view(np.uint8), count=len(self.vectors)).view(bool)


class BruteForceIndex:
    """Exact index that scores every vector, used as the ground truth for measuring recall."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(self.vectors)), -inner_products(
            self.vectors, query.astype(np.float64)
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    projections: int = NUM_PROJECTIONS,
    miss_probability: float = MISS_PROBABILITY,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return the `rank`, id and `score` of the approximate top k neighbours by inner product per `query_id`.

    Every vector is indexed, and scores are exact in double precision. A true neighbour is missed
    with probability at most `miss_probability`, and much less for closer neighbours. Ties are broken
    by the smaller id, and self-matches are excluded. A query with fewer than k candidates returns all of them.

    Rows with a null id are dropped, as are vectors that are null, zero or have a non-finite component.
    Only vectors of the same dimension are compared. Duplicate ids keep the smallest vector. Other
    columns are ignored, and empty input produces empty output.
    """
    if projections < 1 or projections.bit_count() > 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "The projections must be a power of two, and the miss probability between 0 and 1"
        )
    build_index = partial(
        CollisionIndex,
        projections=projections,
        miss_probability=miss_probability,
        seed=seed,
    )
    valid_vectors, valid_queries = (
        filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    neighbours = search_shards(
        valid_vectors, valid_queries, build_index, k, rows_per_shard
    )
    return neighbours.select(
        "query_id", "rank", col("id").alias(id_column), (-col("cost")).alias("score")
    )


def compute_recall(
    neighbours: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Compute recall@k of `neighbours` against the ground truth from a brute-force search."""
    valid_vectors, valid_queries = (
        filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    hits = neighbours.select(
        "query_id", col(id_column).alias("id"), lit(True).alias("hit")
    )
    ground_truth = search_shards(
        valid_vectors, valid_queries, BruteForceIndex, k, ROWS_PER_SHARD
    ).join(hits, ["query_id", "id"], "left")
    hit_count, true_count = ground_truth.agg(count("hit"), count("*")).first()
    return hit_count / true_count if true_count else 1.0


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products. Unlike matmul, this rounds every row the same way, so equal vectors tie exactly."""
    return np.einsum("ij,j->i", vectors, query)


def _pack_bitmaps(masks: np.ndarray) -> np.ndarray:
    packed = np.packbits(masks, axis=1)
    return np.pad(packed, [(0, 0), (0, -packed.shape[1] % 8)]).view(np.uint64)


def _bit_sliced_counts(bitmaps: np.ndarray) -> list[np.ndarray]:
    """Count the bitmaps that have each bit set, returning the counts as bit slices, least significant first."""
    bit_slices = [bitmaps]
    while half := len(bit_slices[0]) // 2:
        sums = [bit_slices[0][:half] ^ bit_slices[0][half:]]
        carry = bit_slices[0][:half] & bit_slices[0][half:]
        for bit_slice in bit_slices[1:]:
            partial_sum = bit_slice[:half] ^ bit_slice[half:]
            sums.append(partial_sum ^ carry)
            carry = bit_slice[:half] & bit_slice[half:] | partial_sum & carry
        bit_slices = [*sums, carry]
    return [bit_slice[0] for bit_slice in bit_slices]
