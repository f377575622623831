"""Mix sources to target weights on a golden-ratio schedule, using only DataFrame operations.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. The mix is a
sequence of slots holding one block each. Slot `i` maps to the point `i / phi` modulo 1 and is assigned
to the source whose cumulative weight interval contains that point. A source's n-th slot holds its
n-th block. The points form a low-discrepancy sequence, so any contiguous range of the mix
approximates the target weights.
"""

from dataclasses import dataclass
from math import gcd, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from counthouse.functions.columns import ColumnOrName, as_column
from counthouse.llm.documents import join_by_key, unique_column_name
from counthouse.operators.ordered import OrderedGroups
from counthouse.operators.skew import broadcast_if_small
from counthouse.workspace import materialize

BLOCK_SIZE = 2048
MAX_EPOCHS = 3

INVERSE_GOLDEN_RATIO = (sqrt(5) - 1) / 2
NUM_STRIDE_CANDIDATES = 128
MAX_POINTS_PER_CELL = 1 << 16


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Sizes, starts and lengths use the same unit as the input sizes.

    - `documents`: each document's `id`, `source` and `size`, plus its source's `source_size` and `target`.
    - `pieces`: one row per document segment. It places `length` units of document `id` from `source`,
      beginning at `start`, at `offset` within the block in `slot`. `epoch` is the pass over the source.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with the number of units sampled from each (`taken`), including repeats."""
        join_key = struct("source", "id").alias("document")
        sampled_sizes = self.pieces.groupBy(join_key).agg(
            F.sum("length").alias("taken")
        )
        return (
            self.documents.select("*", join_key)
            .join(sampled_sizes, "document", "left")
            .drop("document")
            .fillna(0, "taken")
        )

    def apply_to(
        self,
        df: DataFrame,
        id_column: ColumnOrName = "doc_id",
        source_column: ColumnOrName = "source",
    ) -> DataFrame:
        """Return each original row in full, once for every time the mix samples its document.

        A source's quota may end mid-document. That partial copy counts if at least half is sampled.
        """
        copies_column = unique_column_name("copies", df)
        copy_counts = self.taken().select(
            struct("source", "id").alias("key"),
            F.round(try_divide("taken", "size")).cast("int").alias(copies_column),
        )
        join_key = struct(
            as_column(source_column).alias("source"), as_column(id_column).alias("id")
        )
        sampled_df = join_by_key(
            df, join_key, copy_counts.where(col(copies_column) > 0), "inner"
        )
        return sampled_df.withColumn(
            copies_column, explode(sequence(lit(1), copies_column))
        ).drop(copies_column)


def compute_document_sizes(
    documents: DataFrame,
    size: ColumnOrName,
    id_column: ColumnOrName = "doc_id",
    source_column: ColumnOrName = "source",
) -> DataFrame:
    """Materialize each document's `id`, `source` and `size` so a mix can be planned without the texts.

    Null and negative sizes count as 0. Null ids and sources are treated as ordinary values. Rows with
    the same id and source count as one document, and their sizes are summed. Other columns are ignored.
    """
    key_columns = as_column(id_column).alias("id"), as_column(source_column).alias(
        "source"
    )
    sizes = documents.select(
        *key_columns, greatest(as_column(size).cast("bigint"), lit(0)).alias("size")
    )
    return materialize(sizes.groupBy("id", "source").agg(F.sum("size").alias("size")))


def assign_cyclic_weights(
    document_sizes: DataFrame, pattern: tuple[float, ...]
) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, in code point order with nulls last."""
    sources = OrderedGroups.of_few(
        document_sizes.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    pattern_index = ((col("place") - 1) % len(pattern)).cast("int")
    weight = get(array(*map(lit, pattern)), pattern_index)
    return (
        sources.with_row_number("place")
        .to_frame()
        .select("source", weight.alias("weight"))
    )


def mix_sources(
    document_sizes: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `size_ratio` times the total corpus size from the output of `compute_document_sizes`.

    That size is allocated to sources by `weight`. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed by weight to sources with spare capacity. Every
    source contributes exactly its target, rounded to a whole unit, so only its last block may be
    partial. A source is exhausted before any of its documents repeat, and is reshuffled each epoch.

    Sources without a positive weight contribute nothing, and duplicate weight rows are summed. Empty
    documents have no pieces, and long ones span several blocks. Empty input produces an empty mix. The
    plan is deterministic for the same rows and seed, regardless of row order or partitioning.
    """
    if size_ratio < 0 or max_epochs < 1 or block_size < 1:
        raise ValueError(
            "The share must not be negative, and epochs and block size must be positive"
        )
    sources = materialize(
        _compute_source_targets(
            document_sizes, weights, size_ratio, max_epochs, block_size
        )
    )
    source_targets = sources.select(
        "origin", "source_size", "target", "quota", "first_point"
    )
    documents = document_sizes.select("*", _source_join_key()).join(
        broadcast_if_small(source_targets), "origin"
    )
    pieces = _build_blocks(documents, block_size, seed).join(
        _build_schedule(sources), ["first_point", "block"]
    )
    return MixPlan(
        documents.select("id", "source", "size", "source_size", "target"),
        pieces.select("slot", "offset", "source", "id", "epoch", "start", "length"),
    )


def find_golden_ratio_stride(slot_count: int) -> int:
    """Find an integer stride near `slot_count / phi` that visits every point once, modulo `slot_count`.

    Among nearby integers coprime to `slot_count`, choose the one with the smallest sum of continued
    fraction terms, since that sum bounds the discrepancy.
    """
    ideal_stride = round(slot_count * INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal_stride - NUM_STRIDE_CANDIDATES // 2, 1),
        ideal_stride + NUM_STRIDE_CANDIDATES // 2,
    )
    coprime_strides = [stride for stride in candidates if gcd(stride, slot_count) == 1]
    return min(
        coprime_strides,
        key=lambda stride: (
            _continued_fraction_sum(slot_count, stride),
            abs(stride - ideal_stride),
        ),
    )


def _continued_fraction_sum(numerator: int, denominator: int) -> int:
    quotient, remainder = divmod(numerator, denominator)
    return quotient + (
        _continued_fraction_sum(denominator, remainder) if remainder else 0
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _compute_source_targets(
    document_sizes: DataFrame,
    weights: DataFrame,
    size_ratio: float,
    max_epochs: int,
    block_size: int,
) -> DataFrame:
    """Compute each source's `target`, integer `quota` and range of schedule points (one per block)."""
    positive_weights = weights.select("source", col("weight").cast("double")).where(
        "weight > 0"
    )
    sources = materialize(
        document_sizes.select("source", "size")
        .unionByName(positive_weights, allowMissingColumns=True)
        .groupBy(_source_join_key())
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0)
        .withColumn(
            "most",
            when(col("weight") > 0, col("source_size") * max_epochs).otherwise(0),
        )
    )
    total_size, total_capacity = (
        sources.agg(F.sum("source_size"), F.sum("most")).fillna(0).first()
    )

    # For each source, assume that it and those with more capacity per unit weight stay below their caps
    # while the rest are capped. A wrong cutoff underestimates the size per unit weight, so take the maximum.
    by_capacity = OrderedGroups.of_few(
        sources, [], [try_divide("most", "weight").desc(), "origin"]
    )
    running_totals = by_capacity.with_running_sums(
        {"open_most": "most", "open_weight": "weight"}
    ).to_frame()
    (size_per_weight,) = running_totals.agg(
        F.max(
            try_divide(
                col("open_most") - total_capacity + size_ratio * total_size,
                "open_weight",
            )
        )
    ).first()

    target = least(col("most").cast("double"), col("weight") * (size_per_weight or 0.0))
    quota = F.round(target).cast("bigint")
    block_count = ceil(quota / block_size)
    cumulative_blocks = by_capacity.with_running_sums(
        {"end_point": block_count}
    ).to_frame()
    return cumulative_blocks.withColumns(
        {
            "target": target,
            "quota": quota,
            "first_point": col("end_point") - block_count,
        }
    )


def _build_schedule(sources: DataFrame) -> DataFrame:
    """Assign each `slot` a source, identified by its `first_point`, and a `block` of that source."""
    active_sources = sources.where("quota > 0")
    slot_count, source_count = (
        active_sources.agg(F.max("end_point"), count("*")).fillna(0).first()
    )
    # Bin points into cells to turn the range lookup on cumulative weights into an equi-join.
    cell_size = min(slot_count // max(source_count, 1) + 1, MAX_POINTS_PER_CELL)
    source_ranges = active_sources.selectExpr(
        "first_point",
        "end_point",
        f"explode(sequence(first_point div {cell_size}, (end_point - 1) div {cell_size})) AS cell",
    )
    point_expr = f"CAST(CAST(id AS decimal(19)) * {find_golden_ratio_stride(slot_count)} % {max(slot_count, 1)} AS bigint)"
    slots = (
        sources.sparkSession.range(slot_count)
        .selectExpr("id AS slot", f"{point_expr} AS point")
        .withColumn("cell", expr(f"point div {cell_size}"))
        .join(source_ranges, "cell")
        .where("first_point <= point AND point < end_point")
        .select("slot", "first_point")
    )
    ranked = OrderedGroups.of_few(slots, ["first_point"], ["slot"]).with_row_number(
        "rank"
    )
    return ranked.to_frame().selectExpr("slot", "first_point", "rank - 1 AS block")


def _build_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Shuffle each source's documents and split them into segments that fill its blocks, up to its quota."""
    document_epochs = (
        documents.where("size > 0 AND quota > 0")
        .withColumn(
            "epoch",
            expr("explode(sequence(0, CAST((quota - 1) div source_size AS int)))"),
        )
        .withColumn("lot", xxhash64("id", "epoch", lit(seed)))
        .select("first_point", "epoch", "lot", "id", "source", "size", "quota")
    )
    shuffled = OrderedGroups.of_few(
        document_epochs, ["first_point"], ["epoch", "lot", "id"]
    )
    return (
        shuffled.with_running_sums({"through": "size"})
        .to_frame()
        .selectExpr("*", "through - size AS begins", "least(through, quota) AS ends")
        .where("begins < ends")
        .selectExpr(
            "*",
            f"explode(sequence(begins div {block_size}, (ends - 1) div {block_size})) AS block",
        )
        .selectExpr("*", f"greatest(begins, block * {block_size}) AS cut")
        .selectExpr(
            "*",
            f"cut - block * {block_size} AS offset",
            "cut - begins AS start",
            f"least(ends, (block + 1) * {block_size}) - cut AS length",
        )
    )
