"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Based on Ding et al., "Fewer truncations improve language modeling": a document is split only if it
exceeds the sequence capacity, and pieces are assigned, longest first, to the fullest sequence they
fit in (best-fit decreasing). This implementation also tracks bitmaps of each sequence's sources and
duplicate clusters, and skips sequences that conflict with the piece.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, least, lit, pmod, xxhash64

from counthouse.functions.columns import ColumnOrName, as_column
from counthouse.llm.documents import declared
from counthouse.operators.ordered import OrderedGroups
from counthouse.workspace import materialize

PIECES_PER_BATCH = 20_000
SEQUENCE_NUMBERS_PER_BATCH = 1 << 32
LARGEST_CLUSTER_BIT = 1


@dataclass(frozen=True)
class PackingConstraints:
    """Per-sequence constraints, in addition to the limit of one piece per duplicate cluster.

    A sequence holds at most `capacity` units from at most `most_sources` sources. Each pair in
    `rival_sources` is mutually exclusive within a sequence.
    """

    capacity: int = 2048
    most_sources: int = 4
    rival_sources: Sequence[tuple[str, str]] = ()

    def __post_init__(self):
        if self.capacity < 1 or self.most_sources < 1:
            raise ValueError("A sequence needs room for one unit of one source")


DEFAULT_CONSTRAINTS = PackingConstraints()


class Piece(NamedTuple):
    """A document piece: its length and bitmasks for its source, conflicting sources and cluster."""

    length: int
    source: int
    rivals: int
    cluster: int


class Bin(NamedTuple):
    """A sequence being packed. Bins sort by remaining capacity."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0

    def admits(self, piece: Piece, max_sources: int) -> bool:
        conflicts = self.clusters & piece.cluster or self.sources & piece.rivals
        return (
            not conflicts and (self.sources | piece.source).bit_count() <= max_sources
        )

    def with_piece(self, piece: Piece) -> "Bin":
        return Bin(
            self.room - piece.length,
            self.number,
            self.sources | piece.source,
            self.clusters | piece.cluster,
        )


def pack_sequences(
    documents: DataFrame,
    size: ColumnOrName,
    cluster: ColumnOrName,
    constraints: PackingConstraints = DEFAULT_CONSTRAINTS,
    id_column: str = "doc_id",
    source_column: str = "source",
    pieces_per_batch: int = PIECES_PER_BATCH,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece.

    Each row places `length` units of a document, beginning at `start`, at `offset` in `sequence`.
    A document is identified by its id, `source`, `cluster` and `copy`, which numbers duplicate rows
    from 1; every copy is packed. Pieces are hash-partitioned into independently packed batches, which
    spreads a large source or cluster across all of them. Sequence numbers have gaps between batches.

    A document with a null or non-positive size produces one row with length 0 and a null sequence.
    A null cluster never conflicts; a null id or source is treated as a regular value. Ties between
    equally full sequences go to the oldest, so results are deterministic. Other columns are ignored,
    and empty input produces empty output.
    """
    document_sizes = materialize(
        documents.select(
            col(id_column).alias("id"),
            col(source_column).alias("source"),
            as_column(cluster).alias("cluster"),
            greatest(as_column(size).cast("bigint"), lit(0)).alias("size"),
        )
    )
    (num_pieces,) = (
        document_sizes.agg(F.sum(ceil(col("size") / constraints.capacity)))
        .fillna(0)
        .first()
    )
    num_batches = num_pieces // pieces_per_batch + 1
    copies = (
        OrderedGroups.of(document_sizes, ["id"], ["source", "cluster", "size"])
        .with_row_number("copy")
        .to_frame()
    )
    pieces = (
        copies.selectExpr(
            "*",
            f"explode(sequence(0, greatest(size - 1, 0), {constraints.capacity})) AS start",
        )
        .withColumn(
            "length", least(col("size") - col("start"), lit(constraints.capacity))
        )
        .drop("size")
    )
    output_schema = f"sequence bigint, offset bigint, {declared(pieces, '*')}"
    return (
        pieces.withColumn(
            "batch", pmod(xxhash64("id", "copy", "start"), lit(num_batches))
        )
        .groupBy("batch")
        .applyInArrow(lambda batch: _pack_batch(batch, constraints), output_schema)
        .withColumnRenamed("id", id_column)
    )


def pack_best_fit(
    pieces: Sequence[Piece], constraints: PackingConstraints
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin number and offset, choosing the fullest feasible bin or opening a new one."""
    bins: list[Bin] = []
    for piece, identical_pieces in groupby(pieces):
        # A bin that rejects a piece also rejects identical ones, so resume the search where it stopped.
        index = bisect_left(bins, (piece.length,))
        for _ in identical_pieces:
            while index < len(bins) and not bins[index].admits(
                piece, constraints.most_sources
            ):
                index += 1
            best_bin = (
                bins.pop(index)
                if index < len(bins)
                else Bin(constraints.capacity, len(bins))
            )
            yield best_bin.number, constraints.capacity - best_bin.room
            insort(bins, updated_bin := best_bin.with_piece(piece))
            if updated_bin.room >= piece.length and updated_bin.admits(
                piece, constraints.most_sources
            ):
                index = bisect_left(bins, updated_bin)
            else:
                index += 1


def _pack_batch(batch: pa.Table, constraints: PackingConstraints) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("cluster", "source", "id", "copy", "start")
    ]
    rows = batch.drop_columns("batch").sort_by(
        [("length", "descending"), *tie_breakers]
    )
    pieces = {
        index: piece
        for index, piece in enumerate(_encode_pieces(rows, constraints))
        if piece.length
    }
    # Each piece of the largest cluster needs a separate bin. Open those first so other pieces can fill them.
    order = sorted(
        pieces, key=lambda index: pieces[index].cluster != LARGEST_CLUSTER_BIT
    )
    placements = np.zeros((len(rows), 2), np.int64)
    placements[order] = np.fromiter(
        pack_best_fit([pieces[index] for index in order], constraints), (np.int64, 2)
    )

    placements[:, 0] += batch["batch"][0].as_py() * SEQUENCE_NUMBERS_PER_BATCH
    sequences, offsets = (
        pa.array(column, mask=rows["length"].to_numpy() == 0) for column in placements.T
    )
    return rows.add_column(0, "sequence", sequences).add_column(1, "offset", offsets)


def _encode_pieces(rows: pa.Table, constraints: PackingConstraints) -> Iterator[Piece]:
    """Encode rows as pieces with batch-local bitmasks. Only clusters with multiple pieces in the batch need a bit."""
    lengths, sources, clusters = (
        rows[name].to_pylist() for name in ("length", "source", "cluster")
    )
    source_bits = {
        source: 1 << bit for bit, source in enumerate(dict.fromkeys(sources))
    }
    conflict_masks = dict.fromkeys(source_bits, 0)
    for source_a, source_b in constraints.rival_sources:
        if source_a in source_bits and source_b in source_bits:
            conflict_masks[source_a] |= source_bits[source_b]
            conflict_masks[source_b] |= source_bits[source_a]
    repeated_clusters = [
        name
        for name, count in Counter(clusters).most_common()
        if count > 1 and name is not None
    ]
    cluster_bits = {
        name: LARGEST_CLUSTER_BIT << rank for rank, name in enumerate(repeated_clusters)
    }
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        yield Piece(
            length,
            source_bits[source],
            conflict_masks[source],
            cluster_bits.get(cluster, 0),
        )
