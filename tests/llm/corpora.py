"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key",
    "_key",
    "id",
    "size",
    "lines",
    "count",
    "node",
    "leader",
    "place",
    "copies",
    "value",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, vocabulary: int = 100_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = words(text)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})
