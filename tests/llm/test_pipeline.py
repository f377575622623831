"""Tests comparing each stage's output with its input, on a synthetic corpus with junk, duplicates and edge cases."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from counthouse.llm import tables
from counthouse.workspace import materialize
from tests.builders import make_arrow_table, collect_sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    words,
)

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
CLEAN, JUNK = range(100), range(100, 120)
COPY, NEAR_COPY, QUOTING, REPEATED, LONG, NO_TEXT, BLANK = range(200, 207)


def write_corpus(corpus_dir, texts: list[tuple]) -> str:
    documents = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": ("a", "a", "a", "b", None)[index % 5],
            "n_chars": len(text or ""),
        }
        for index, (doc_id, text) in enumerate(texts)
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN)}
        for doc_id in (*CLEAN[::2], *JUNK[::2])
    ]
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, documents), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table({"doc_id": "bigint", "quality": "int"}, labels),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, DataFrame]:
    rng = random.Random(0)
    texts = {
        doc_id: generate_text(rng, 200, vocabulary=300)
        for doc_id in (*CLEAN, *JUNK, REPEATED, None)
    }
    texts |= {doc_id: texts[doc_id].replace(" ", " | ") for doc_id in JUNK}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: apply_random_edits(rng, texts[2], 2),
        QUOTING: f"{texts[3]}\nw1 w2 w3",
    }
    texts |= {
        LONG: generate_text(rng, 10_000, vocabulary=300),
        NO_TEXT: None,
        BLANK: "",
    }
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), [*texts.items(), (REPEATED, texts[REPEATED])]
    )

    documents_df = with_clashing_columns(
        tables.documents(spark, corpus_dir)
    ).selectExpr("*", "'mine' AS deleted_lines")
    stage_outputs = {"input": documents_df}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = stage_outputs[name] = materialize(
            stage(spark, documents_df, corpus_dir)
        )
    return stage_outputs


def count_doc_ids(df: DataFrame) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id"))


def test_all_stages_except_last_preserve_schema(results):
    assert all(
        df.dtypes == results["input"].dtypes for df in list(results.values())[:-1]
    )


def test_quality_classifier_drops_junk_and_empty_documents(results):
    assert count_doc_ids(results["input"]) - count_doc_ids(
        results["quality_classifier"]
    ) == Counter([*JUNK, NO_TEXT, BLANK])


def test_line_dedup_removes_repeated_passages_and_drops_emptied_documents(results):
    assert count_doc_ids(results["quality_classifier"]) - count_doc_ids(
        results["line_dedup"]
    ) == Counter([COPY])
    assert collect_sorted_rows(
        results["line_dedup"].where(f"doc_id = {QUOTING}"), "text", "n_chars"
    ) == [("w1 w2 w3", 8)]


def test_jaccard_join_drops_near_duplicates_and_duplicate_rows(results):
    assert count_doc_ids(results["line_dedup"]) - count_doc_ids(
        results["jaccard_join"]
    ) == Counter([NEAR_COPY, REPEATED])


def test_source_mix_downsamples_low_weight_and_upsamples_high_weight_sources(results):
    before, after = (
        Counter(collect_sorted_rows(results[name], "source"))
        for name in ("jaccard_join", "source_mix")
    )
    assert (
        after[("a",)] < before[("a",)] / 2
        and after[("b",)] > before[("b",)]
        and after[(None,)] > before[(None,)]
    )
    assert max(count_doc_ids(results["source_mix"]).values()) == 3


def test_packing_preserves_word_counts_and_puts_duplicates_in_separate_sequences(
    results,
):
    mixed_word_counts = Counter()
    packed_word_counts = Counter()
    for doc_id, text in collect_sorted_rows(results["source_mix"], "doc_id", "text"):
        mixed_word_counts[doc_id] += len(words(text))
    pieces = collect_sorted_rows(
        results["best_fit_packing"], "sequence", "doc_id", "length"
    )
    for _, doc_id, length in pieces:
        packed_word_counts[doc_id] += length
    assert packed_word_counts == mixed_word_counts and len(
        {piece[:2] for piece in pieces}
    ) == len(pieces)


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
