"""Flat token files: the concatenated token ids of many documents, each terminated by a separator id.

Spark has no data source for byte ranges of a binary file, so tasks open the files through Arrow. The folder
must be on an Arrow-supported filesystem that every executor can access: a shared mount, S3, GCS or HDFS.
"""

import base64
import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import tiktoken
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from counthouse.llm.documents import declared
from counthouse.llm.text import split_batches_by_bytes
from counthouse.sources.folder import Folder

SUFFIX = ".bin"
MANIFEST = "manifest"
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the NumPy dtype used to store token ids."""

    separator: int
    dtype: str = "<u2"

    @property
    def width(self) -> int:
        return np.dtype(self.dtype).itemsize


@dataclass(frozen=True)
class Vocabulary:
    """The merge ranks of a byte-level BPE tokenizer."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a `.tiktoken` file, defaulting to `VOCABULARY_FILE` in `$TOKENIZER_DIR`."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    @property
    def token_format(self) -> TokenFormat:
        """The storage format. Its separator is the first id past the vocabulary, so no text encodes to it."""
        separator = max(self.ranks.values()) + 1
        return TokenFormat(separator, "<u2" if separator < 1 << 16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents into one file per task and return a manifest of each id's `file` and `ordinal`.

    Null text is written as an empty document. Each task attempt writes its own file, and Spark
    commits the manifest to the same folder. Files missing from the manifest are orphans left by
    uncommitted task attempts.
    """
    spark, folder = (
        documents.sparkSession,
        Folder(documents.sparkSession, folder).address,
    )
    texts = documents.select(
        col(id_column).alias("id"), coalesce(text_column, lit("")).alias("text")
    )
    broadcast_ranks = spark.sparkContext.broadcast(vocabulary.ranks)
    manifest = texts.mapInArrow(
        lambda batches: _write_file(batches, folder, Vocabulary(broadcast_ranks.value)),
        f"{declared(texts, 'id')}, file string, ordinal bigint",
    ).withColumnRenamed("id", id_column)
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def list_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each token `file` and its size in `bytes`, without opening any files."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return files.selectExpr("path AS file", "length AS bytes")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not percent-encoded."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encoding = vocabulary.encoding()
    token_format = vocabulary.token_format
    separator = np.array(token_format.separator, token_format.dtype).tobytes()
    uri = f"{folder}/tokens-{uuid.uuid4().hex}{SUFFIX}"
    filesystem, path = resolve_filesystem(uri)
    docs_written = 0
    with filesystem.open_output_stream(f"{path}.draft") as stream:
        for batch in split_batches_by_bytes(batches):
            tokens = (
                encoding.encode_to_numpy(text).astype(token_format.dtype)
                for text in batch["text"].to_pylist()
            )
            stream.write(
                b"".join(document.tobytes() + separator for document in tokens)
            )
            ordinals = np.arange(
                docs_written, docs_written := docs_written + len(batch)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "file": pa.repeat(uri, len(batch)),
                    "ordinal": ordinals,
                }
            )
    filesystem.move(f"{path}.draft", path)
