"""Jaccard similarity join on the word shingles of documents, with Bayesian pruning.

Based on Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search".

1. Texts with identical shingles are deduplicated to one set, so exact duplicates add no further work.
2. Sets that match in a band of their MinHash signatures share an LSH bucket. Large buckets are split
   into blocks, and each pair of blocks forms a tile of bounded size.
3. Within a tile, signatures are compared a few values at a time. A pair is pruned as soon as the
   posterior probability that it reaches the threshold falls below the tolerance.
4. Only sets that remain in a candidate pair are joined to their texts for exact verification.

Pairs never leave a task, which emits only a link count and one edge per set. When only cluster
membership is needed, many comparisons within a large cluster can be skipped.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)

from counthouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    slice_by_weight,
)
from counthouse.llm.documents import (
    join_by_key,
    declared,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from counthouse.llm.probability import binomial_lower_bound
from counthouse.llm.text import split_batches_by_bytes, build_shingle_sets
from counthouse.operators.graph import connected_components
from counthouse.operators.skew import broadcast_if_small, join_lookup
from counthouse.workspace import materialize

# Four 16-bit MinHash values pack into one 64-bit integer per band.
VALUES_PER_BAND = 4
BYTES_PER_BAND = 8
VALUES_PER_PRUNING_ROUND = 16

SETS_PER_BLOCK = 1000
SHINGLES_PER_BLOCK = 500_000
PAIRS_PER_CHUNK = 1 << 18
SHINGLES_PER_CHUNK = 2048

BUCKET_KEY = ["band", "bucket"]
TILE_KEY = (*BUCKET_KEY, "low_block", "high_block")
RING_OFFSETS = (-1, 0, 1)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two texts are linked as near duplicates.

    `tolerance` bounds the probability that LSH banding misses a link, and is also the posterior
    probability below which a pair is pruned. Every reported link is verified by exact similarity.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        band_miss_probability = max(1 - self.threshold**VALUES_PER_BAND, self.tolerance)
        return int(np.ceil(np.log(self.tolerance) / np.log(band_miss_probability)))

    def looks(self) -> list[tuple[slice, int]]:
        """Return the signature slice and minimum cumulative match count for each pruning round.

        Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above t equals the probability of at most m successes in n + 1 trials
        with success probability t.
        """
        num_hashes = self.bands * VALUES_PER_BAND
        spans = [
            slice(start, min(start + VALUES_PER_PRUNING_ROUND, num_hashes))
            for start in range(0, num_hashes, VALUES_PER_PRUNING_ROUND)
        ]
        return [
            (
                span,
                min(
                    binomial_lower_bound(span.stop + 1, self.threshold, self.tolerance),
                    span.stop,
                ),
            )
            for span in spans
        ]


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with its id, `class_id`, number of `links` and `class_size`.

    Two documents are linked if their similarity meets the threshold, including exact duplicates.
    A cluster is a connected component of these links, and its `class_id` is its smallest id.

    Words are compared exactly, and texts are never truncated. A text shorter than a shingle forms
    one shingle. Null and blank texts have no links. Rows with the same id and text count as one
    document, and a null id identifies a cluster only if it has no other id. Other columns are
    ignored, and empty input produces empty output.
    """
    clusters = _build_clusters(
        select_keyed_texts(documents, id_column, text_column),
        similarity,
        sets_per_block,
        _find_all_edges,
    )
    return clusters.select(
        col("key.id").alias(id_column),
        col("leader.id").alias("class_id"),
        "links",
        "class_size",
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Keep one full row per cluster, from the document with the smallest id.

    Clusters are the same as in `cluster_near_duplicates`. Links are not counted, so the work grows
    only linearly with the size of a group of near duplicates.
    """
    clusters = _build_clusters(
        select_keyed_texts(documents, id_column, text_column),
        similarity,
        sets_per_block,
        _find_spanning_edges,
    )
    key = document_key(id_column, text_column)
    row_number_column = unique_column_name("place", documents)
    # Most documents are unaffected. Broadcast the affected keys when there are few to avoid shuffling text.
    affected = materialize(
        clusters.where("key <> leader OR rows > 1").selectExpr(
            "key", "key = leader AS leads"
        )
    )
    unaffected = join_by_key(
        documents, key, broadcast_if_small(affected.select("key")), "anti"
    )
    if (duplicate_keys := affected.where("leads").select("key")).isEmpty():
        return unaffected
    dedup_window = Window.partitionBy(key).orderBy(
        to_json(struct(documents.drop(text_column)["*"]))
    )
    ranked = join_by_key(documents, key, duplicate_keys, "semi").withColumn(
        row_number_column, row_number().over(dedup_window)
    )
    return unaffected.union(
        ranked.where(col(row_number_column) == 1).drop(row_number_column)
    )


def _build_clusters(
    texts: DataFrame,
    similarity: SimilarityConfig,
    sets_per_block: int,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    """Return each document's `key`, `rows`, `links` found, `class_size` and `leader` (its cluster's smallest key)."""
    comparison = _Comparison(similarity)
    sketch_schema = (
        f"{declared(texts, 'key')}, digest binary, size int, signature binary"
    )
    sketches = materialize(
        texts.mapInArrow(comparison.sketch, sketch_schema)
        .groupBy("key", "digest", "size", "signature")
        .agg(count("*").alias("rows"))
    )
    sets = materialize(
        sketches.where("size > 0")
        .groupBy("digest", "size", "signature")
        .agg(F.min("key").alias("key"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    links = find_links(sets, texts, comparison, sets_per_block)
    clustered_sets = materialize(
        sets.join(_find_components(links), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "digest",
            "key",
            "copies",
            "coalesce(component, node) AS component",
            "coalesce(links, 0) + copies - 1 AS links",
        )
    )
    leaders = clustered_sets.groupBy("component").agg(
        F.min("key").alias("leader"), F.sum("copies").alias("class_size")
    )
    with_leaders = join_lookup(clustered_sets.drop("key"), leaders, "component")
    nonblank_docs = (
        sketches.where("size > 0")
        .join(with_leaders, "digest")
        .select("key", "rows", "leader", "links", "class_size")
    )
    blank_docs = sketches.where("size = 0").selectExpr(
        "key", "rows", "key AS leader", "0L AS links", "1L AS class_size"
    )
    return nonblank_docs.unionByName(blank_docs)


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.where("node <> target").selectExpr("node AS source", "target")
    )


def _find_all_edges(
    sets: DataFrame, texts: DataFrame, comparison: "_Comparison", sets_per_block: int
) -> DataFrame:
    """Find all links, using one tile for each pair of blocks in a bucket."""
    members = _assign_lsh_buckets(sets, comparison.similarity.bands, sets_per_block)
    tiled = _build_tiles(
        members, sets, _assign_block("blocks"), expr("sequence(0, blocks - 1)")
    )
    return _links(tiled, sets, texts, comparison)


def _find_spanning_edges(
    sets: DataFrame, texts: DataFrame, comparison: "_Comparison", sets_per_block: int
) -> DataFrame:
    """Find enough links to produce the same connected components as the full graph.

    The first pass compares each block with itself and its neighbours in a ring, which connects most
    of a cluster. In buckets where this skips tiles, a second pass compares the pairs that could
    still merge two clusters.
    """
    members = materialize(
        _assign_lsh_buckets(sets, comparison.similarity.bands, sets_per_block)
    )
    ring_blocks = array_distinct(
        array(*(pmod(col("block") + offset, "blocks") for offset in RING_OFFSETS))
    )
    links = _links(
        _build_tiles(members, sets, _assign_block("blocks"), ring_blocks),
        sets,
        texts,
        comparison,
    )
    if (
        large_bucket_members := members.where(col("blocks") > len(RING_OFFSETS))
    ).isEmpty():
        return links
    components = _find_components(links)
    with_components = large_bucket_members.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    extra_links = _links(
        _build_unresolved_tiles(materialize(with_components), sets, sets_per_block),
        sets,
        texts,
        comparison,
    )
    return extra_links.unionByName(
        components.selectExpr("node", "0L AS links", "component AS target")
    )


def _links(
    tiled: DataFrame, sets: DataFrame, texts: DataFrame, comparison: "_Comparison"
) -> DataFrame:
    """Return each linked `node` per tile, with its number of `links` and component root (`target`) in that tile."""
    candidates = materialize(
        tiled.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block")
        .mapInArrow(comparison.keep_promising, tiled.schema.toNullable())
    )
    candidate_keys = materialize(
        sets.join(candidates.select("node").distinct(), "node").select("key", "node")
    )
    candidate_texts = (
        texts.join(broadcast_if_small(candidate_keys), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return materialize(
        candidates.join(candidate_texts, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: comparison.verify(tile),
            "node bigint, links bigint, target bigint",
        )
    )


def _assign_lsh_buckets(
    sets: DataFrame, num_bands: int, sets_per_block: int
) -> DataFrame:
    """Return one row per set and non-singleton LSH bucket, with the bucket's number of `blocks`."""
    band_slices = (
        substring("signature", 1 + band * BYTES_PER_BAND, BYTES_PER_BAND)
        for band in range(num_bands)
    )
    entries = sets.select(
        "node",
        "size",
        posexplode(array(*map(xxhash64, band_slices))).alias(*BUCKET_KEY),
    )
    block_count = _block_count(col("size"), sets_per_block)
    buckets = entries.groupBy(*BUCKET_KEY).agg(
        count("*").alias("members"), block_count.alias("blocks")
    )
    return join_lookup(entries, buckets.where("members > 1"), BUCKET_KEY)


def _block_count(size: Column, sets_per_block: int) -> Column:
    """Return an aggregate for the number of blocks a group needs, ignoring sets with a null size."""
    return ceil(
        greatest(count(size) / sets_per_block, F.sum(size) / SHINGLES_PER_BLOCK)
    )


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("digest"), block_count_column)


def _build_tiles(
    members: DataFrame, sets: DataFrame, block: Column, other_blocks: Column
) -> DataFrame:
    """Replicate each member and its signature to the tiles that pair its `block` with `other_blocks`."""
    return (
        members.drop("size")
        .join(sets, "node")
        .withColumn("block", block)
        .withColumn("other_block", explode(other_blocks))
        .withColumn("low_block", least("block", "other_block"))
        .withColumn("high_block", greatest("block", "other_block"))
        .select(*TILE_KEY, "block", "node", "copies", "size", "signature")
    )


def _build_unresolved_tiles(
    members: DataFrame, sets: DataFrame, sets_per_block: int
) -> DataFrame:
    """Build tiles for all pairs in a bucket except those already connected in its largest `component`."""
    component_sizes = members.groupBy(*BUCKET_KEY, "component").count()
    largest = component_sizes.groupBy(*BUCKET_KEY).agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    flagged = materialize(
        join_lookup(members, largest, BUCKET_KEY).withColumn(
            "is_open", expr("component <> largest")
        )
    )
    is_unresolved = col("is_open")
    buckets = flagged.groupBy(*BUCKET_KEY).agg(
        _block_count(when(is_unresolved, col("size")), sets_per_block).alias(
            "open_blocks"
        ),
        _block_count(when(~is_unresolved, col("size")), sets_per_block).alias(
            "settled_blocks"
        ),
    )
    block = when(is_unresolved, _assign_block("open_blocks")).otherwise(
        col("open_blocks") + _assign_block("settled_blocks")
    )
    other_blocks = expr("sequence(0, open_blocks + if(is_open, settled_blocks, 0) - 1)")
    return _build_tiles(
        join_lookup(flagged, buckets.where("open_blocks > 0"), BUCKET_KEY),
        sets,
        block,
        other_blocks,
    )


class _Comparison:
    """Executor-side sketching, pruning and verification of Arrow batches and tiles."""

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self._looks = similarity.looks()
        self._permutations = (
            splitmix64(np.arange(similarity.bands * VALUES_PER_BAND)).astype(np.uint32)
            | 1
        )

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            sets = build_shingle_sets(batch["text"], self.similarity.shingle_words)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in sets.rows()
                    ],
                    "size": sets.lengths.astype(np.int32),
                    "signature": [
                        signature.tobytes() for signature in self._signatures(sets)
                    ],
                }
            )

    def keep_promising(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            is_candidate = np.zeros(len(tiles), bool)
            for left, right in self._promising_pairs(tiles):
                is_candidate[left] = is_candidate[right] = True
            yield tiles.filter(is_candidate)

    def verify(self, rows: pa.Table) -> pa.Table:
        (tile,) = rows.sort_by("block").combine_chunks().to_batches()
        chunks = [
            build_shingle_sets(batch["text"], self.similarity.shingle_words)
            for batch in split_batches_by_bytes([tile])
        ]
        sizes, copies, nodes = (
            tile[name].to_numpy() for name in ("size", "copies", "node")
        )
        intersection_sizes = _compute_intersection_sizes(
            RaggedArray(
                np.concatenate([chunk.values for chunk in chunks]),
                lengths_to_offsets(sizes),
            )
        )

        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right in self._promising_pairs(tile):
            intersection = intersection_sizes[left, right]
            is_link = (
                intersection / (sizes[left] + sizes[right] - intersection)
                >= self.similarity.threshold
            )
            left, right = left[is_link], right[is_link]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = _union_roots(roots, left, right)
        return pa.table(
            {"node": nodes, "links": link_counts, "target": nodes[roots]}
        ).filter(link_counts > 0)

    def _signatures(self, sets: RaggedArray) -> np.ndarray:
        shingles = sets.values.astype(np.uint32)
        nonempty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[nonempty]
        minhashes = np.zeros((len(sets.lengths), len(self._permutations)), np.uint32)
        minhashes[nonempty] = np.transpose(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in self._permutations
            ]
        )
        return splitmix64(minhashes).astype("<u2")

    def _promising_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index pairs that survive pruning, each only in its first matching band."""
        signatures = np.frombuffer(
            b"".join(tiles["signature"].to_pylist()), "<u2"
        ).reshape(len(tiles), -1)
        bands = signatures.view(np.uint64).T.copy()
        tile_band = tiles["band"].to_numpy()
        for pairs in _generate_candidate_pairs(tiles):
            left, right = _filter_first_band_matches(bands, tile_band, *pairs)
            matches = np.zeros(len(left), np.int64)
            for span, min_matches in self._looks:
                matches += (signatures[left, span] == signatures[right, span]).sum(
                    axis=1
                )
                keep_mask = matches >= min_matches
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
            yield left, right


def _find_group_boundaries(
    rows: pa.RecordBatch, key_columns: Iterable[str]
) -> np.ndarray:
    """Return the start offset of each run of rows with equal keys, followed by the final end offset."""
    key_changed = np.logical_or.reduce(
        [np.diff(rows[name].to_numpy()) != 0 for name in key_columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = _find_group_boundaries(rows, TILE_KEY)[-2]
        pending = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from pending


def _generate_candidate_pairs(
    tiles: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the later rows of its block or, in a two-block tile, with the other block."""
    tile_ends, block_ends = (
        np.repeat(boundaries[1:], np.diff(boundaries))
        for boundaries in (
            _find_group_boundaries(tiles, TILE_KEY),
            _find_group_boundaries(tiles, (*TILE_KEY, "block")),
        )
    )
    row_indices = np.arange(len(tiles))
    starts = np.where(
        tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy(),
        row_indices + 1,
        block_ends,
    )
    pair_counts = tile_ends - starts
    for chunk in slice_by_weight(pair_counts, PAIRS_PER_CHUNK):
        yield np.repeat(row_indices[chunk], pair_counts[chunk]), concat_ranges(
            starts[chunk], pair_counts[chunk]
        )


def _filter_first_band_matches(
    bands: np.ndarray, tile_band: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for band, values in enumerate(bands[: tile_band.max()]):
        keep_mask = (values[left] != values[right]) | (tile_band[left] <= band)
        left, right = left[keep_mask], right[keep_mask]
    return left, right


def _compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Count the shingles shared by each pair of sets by multiplying incidence matrices of bounded width."""
    _, shingle_ids, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[shingle_ids] > 1
    set_indices = sets.owners[is_shared]
    columns = lengths_to_offsets(frequencies > 1)[shingle_ids[is_shared]]
    num_sets = len(sets.lengths)
    width = np.count_nonzero(frequencies > 1)
    intersection_sizes = np.zeros((num_sets, num_sets), np.int32)
    for start in range(0, width, SHINGLES_PER_CHUNK):
        in_chunk = (start <= columns) & (columns < start + SHINGLES_PER_CHUNK)
        incidence = np.zeros(
            (num_sets, min(width - start, SHINGLES_PER_CHUNK)), np.float32
        )
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of the given pairs and return each row's root."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
