"""Tests that run the queries on the sample corpus with production settings."""

import pytest

from counthouse.llm import queries, tables
from counthouse.llm.nearest_neighbours import compute_recall
from counthouse.sql_definitions import get_sql_definition
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql
from tests.llm.corpora import words

LICENSE_NOTICES = {
    "All rights reserved.": "All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


@pytest.fixture(scope="module")
def texts(spark, sample_corpus) -> dict[int, str]:
    return dict(
        collect_sorted_rows(tables.documents(spark, sample_corpus), "doc_id", "text")
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.near_copy_classes,
        queries.sign_code_neighbours,
    ],
)
def test_exact_query_matches_sql_definition(spark, sample_corpus, query):
    assert (
        assert_matches_sql(
            query(spark, sample_corpus),
            get_sql_definition(query.__name__),
            sample_corpus,
        )
        > 0
    )


def test_source_mix_meets_target_for_every_source(spark, sample_corpus, texts):
    mixed_pdf = queries.source_mix(spark, sample_corpus).toPandas().set_index("doc_id")
    assert mixed_pdf["size"].to_dict() == {
        doc_id: len(words(text)) for doc_id, text in texts.items()
    }
    sources_pdf = mixed_pdf.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first")
    )
    weights = [index % 3 + 1 for index in range(len(sources_pdf))]
    assert sources_pdf.target.tolist() == pytest.approx(
        [mixed_pdf["size"].sum() * w / sum(weights) for w in weights]
    )
    assert (sources_pdf.taken - sources_pdf.target).abs().max() <= 0.5 and (
        mixed_pdf.taken <= 3 * mixed_pdf["size"]
    ).all()


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, sample_corpus):
    vectors_df = tables.embeddings(spark, sample_corpus)
    neighbours_df = queries.embedding_neighbours(spark, sample_corpus)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        compute_recall(
            neighbours_df, vectors_df, vectors_df.where(queries.QUERY_FILTER)
        )
        >= 0.9
    )


def test_detects_every_license_notice(spark, sample_corpus, texts):
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for notice, name in LICENSE_NOTICES.items()
        if notice in text
    }
    detected = set(
        collect_sorted_rows(
            queries.license_findings(spark, sample_corpus), "doc_id", "license"
        )
    )
    assert expected and expected <= detected and len(detected) <= 1.1 * len(expected)


def test_quality_sample_agrees_with_held_out_labels(spark, sample_corpus, monkeypatch):
    labels_df = tables.labels(spark, sample_corpus)

    def predict_held_out(input_labels_df):
        monkeypatch.setattr(
            tables, "labels", lambda *_: input_labels_df.where("doc_id % 2 = 0")
        )
        predictions_df = queries.quality_sample(spark, sample_corpus).join(
            labels_df.where("doc_id % 2 = 1"), "doc_id"
        )
        return predictions_df.orderBy("doc_id").toPandas()

    quality_only_pdf = predict_held_out(labels_df.drop("toxic"))
    with_toxicity_pdf = predict_held_out(labels_df)
    keep_rate = quality_only_pdf.groupby("quality").keep.mean()
    assert keep_rate[1] >= 0.99 and keep_rate[0] <= 0.05
    changed_pdf = with_toxicity_pdf[with_toxicity_pdf.keep != quality_only_pdf.keep]
    assert (
        len(changed_pdf) > 0 and changed_pdf.toxic.all() and not changed_pdf.keep.any()
    )
