"""Per-document token counts for flat token files that have no index.

Each block of a file is scanned for separators independently. A prefix scan over the per-block
summaries then gives each block the number of preceding documents and the offset of the previous
separator, so a document may span any number of blocks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, posexplode

from counthouse.llm.token_files import TokenFormat, resolve_filesystem
from counthouse.operators.ordered import OrderedGroups
from counthouse.workspace import materialize

BLOCK_TOKENS = 1 << 21
BYTES_PER_TASK = 128 << 20


def count_tokens(
    files: DataFrame, token_format: TokenFormat, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """Return one row per document in `files`, which lists each `file` and its size in `bytes`.

    Each row has the `file`, the document's zero-based `ordinal` and `first_token` offset, and its
    number of `tokens` excluding the separator. Consecutive separators delimit an empty document.
    Any data after a file's last separator is an unterminated document with `is_closed` set to
    false; a truncated token is not counted.

    Empty files and rows with a null file or size are skipped, and the file list is deduplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    if block_tokens < 1:
        raise ValueError("A block needs at least one token")
    spark = files.sparkSession
    block_bytes = block_tokens * token_format.width
    files = (
        files.where("file IS NOT NULL AND bytes > 0")
        .groupBy("file")
        .agg(F.max("bytes").alias("bytes"))
    )
    (total_bytes,) = files.agg(F.sum("bytes")).fillna(0).first()
    blocks = files.selectExpr(
        "file", f"explode(sequence(0, (bytes - 1) div {block_bytes})) AS block"
    )
    scanned = materialize(
        blocks.repartition(
            max(total_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
        ).mapInArrow(
            lambda batches: _scan(batches, token_format, block_tokens),
            "file string, block bigint, separators array<bigint>",
        )
    )

    summaries = scanned.selectExpr(
        "file", "block", "size(separators) AS found", "array_max(separators) AS last"
    )
    running_totals = materialize(
        OrderedGroups.of(summaries, ["file"], ["block"])
        .with_running_sums({"documents": "found"})
        .with_running_max("boundary", coalesce("last", lit(-1)))
        .to_frame()
        .selectExpr("file", "block + 1 AS block", "documents", "boundary")
    )
    terminated_docs = (
        scanned.join(running_totals, ["file", "block"], "left")
        .select("*", posexplode("separators").alias("place", "separator"))
        .withColumn(
            "first_token",
            expr("coalesce(get(separators, place - 1), boundary, -1) + 1"),
        )
        .selectExpr(
            "file",
            "coalesce(documents, 0) + place AS ordinal",
            "first_token",
            "separator - first_token AS tokens",
            "true AS is_closed",
        )
    )
    unterminated_docs = (
        running_totals.join(files, "file")
        .where(
            f"block * {block_bytes} >= bytes AND (boundary + 1) * {token_format.width} < bytes"
        )
        .selectExpr(
            "file",
            "documents AS ordinal",
            "boundary + 1 AS first_token",
            f"bytes div {token_format.width} - boundary - 1 AS tokens",
            "false AS is_closed",
        )
    )
    return terminated_docs.unionByName(unterminated_docs)


def _scan(
    batches: Iterable[pa.RecordBatch], token_format: TokenFormat, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block with its `separators`, as token offsets from the start of the file."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        filesystem, path = resolve_filesystem(block["file"])
        first_token = block["block"] * block_tokens
        with filesystem.open_input_file(path) as file:
            content = file.read_at(
                block_tokens * token_format.width, first_token * token_format.width
            )
        tokens = np.frombuffer(
            content, token_format.dtype, len(content) // token_format.width
        )
        separators = first_token + np.flatnonzero(tokens == token_format.separator)
        yield pa.RecordBatch.from_pylist([{**block, "separators": separators}])
