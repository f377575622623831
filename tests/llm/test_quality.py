import random
from math import inf

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, log

from counthouse.llm.quality import gumbel_top_k, filter_resampled, resample
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    make_texts_df,
    with_clashing_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
TOXICITY_LABEL_SCHEMA = f"{LABEL_SCHEMA}, toxic int"
# Nonsense words used as placeholders for insults.
INSULTS = ("grobnik", "snarf", "blorp")
# Synthetic low-quality patterns: all caps, navigation menus, symbol spam and keyword stuffing.
TEXT_CORRUPTIONS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.replace(" ", "$$$ "),
    lambda text: " ".join(words(text)[:1] * 60),
)


def is_good(doc_id: int) -> bool:
    return doc_id % 5 > 0


def inject_insults(rng: random.Random, text: str, num_insults: int) -> str:
    tokens = words(text)
    for _ in range(num_insults):
        tokens.insert(rng.randrange(len(tokens) + 1), rng.choice(INSULTS))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    texts = (
        generate_text(rng, rng.choice([30, 100, 1000]), vocabulary=300)
        for _ in range(400)
    )
    return [
        (n, text if is_good(n) else rng.choice(TEXT_CORRUPTIONS)(text))
        for n, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def labels() -> list[tuple]:
    return [(doc_id, int(is_good(doc_id))) for doc_id in range(150)]


@pytest.mark.parametrize("most_labels", [60, 1000])
def test_classifies_unlabelled_documents_of_any_length(
    spark, corpus, labels, most_labels
):
    sampled_df = resample(
        make_texts_df(spark, corpus),
        make_df(spark, LABEL_SCHEMA, labels),
        most_labels=most_labels,
    )
    assert collect_sorted_rows(sampled_df, "doc_id", "keep") == [
        (doc_id, is_good(doc_id)) for doc_id, _ in corpus
    ]


def test_samples_exactly_k_regardless_of_partitioning(spark, corpus, labels):
    documents_df = make_texts_df(spark, corpus)
    labels_df = make_df(spark, LABEL_SCHEMA, labels)
    first, second = (
        collect_sorted_rows(resample(df, labels_df, k=25))
        for df in (documents_df, documents_df.repartition(5))
    )
    assert first == second
    assert sorted(draw for _, _, draw, keep in first if keep) == list(range(1, 26))


@pytest.mark.parametrize("k", [None, 1000])
def test_excludes_unlabelled_toxic_texts_but_tolerates_one_insult_in_long_text(
    spark, k
):
    rng = random.Random(2)
    cases = [
        (rng.choice([30, 100, 3000]), 0 if n % 5 else rng.choice([1, 2]))
        for n in range(600)
    ]
    texts = (
        inject_insults(rng, generate_text(rng, length, vocabulary=300), num_insults)
        for length, num_insults in cases
    )
    labels_df = make_df(
        spark, TOXICITY_LABEL_SCHEMA, [(n, 1, int(n % 5 == 0)) for n in range(400)]
    )
    sampled = collect_sorted_rows(
        resample(make_texts_df(spark, enumerate(texts)), labels_df, k=k),
        "doc_id",
        "log_weight",
        "keep",
    )
    expected_keep = [
        num_insults == 0 or (length, num_insults) == (3000, 1)
        for length, num_insults in cases
    ]
    assert (
        [keep for _, _, keep in sampled]
        == [weight > -inf for _, weight, _ in sampled]
        == expected_keep
    )


def test_toxic_near_duplicates_do_not_mark_benign_words_as_toxic(spark):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 100, vocabulary=300)) for n in range(300)]
    original = f"{generate_text(rng, 100, vocabulary=300)} rare {INSULTS[0]}"
    rows += [(n, apply_random_edits(rng, original, 1)) for n in range(300, 400)]
    rows += [(400, f"{rows[0][1]} rare"), (401, None), (402, "")]
    label_rows = [(n, 1, int(n >= 300)) for n in range(400)] + [
        (None, 1, 1),
        (0, 1, None),
        (401, None, 1),
        (402, 1, 0),
    ]
    filtered_df = filter_resampled(
        make_texts_df(spark, rows), make_df(spark, TOXICITY_LABEL_SCHEMA, label_rows)
    )
    assert {*range(300), 400} <= {
        doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")
    }


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    log_weight = log(lit(3.0)) * (col("id") % 2)
    weights_df = spark.range(100_000).select(
        col("id").alias("key"), log_weight.alias("log_weight")
    )
    sampled_keys = np.array(
        collect_sorted_rows(gumbel_top_k(weights_df, 2000, seed=1).where("keep"), "key")
    )
    assert len(sampled_keys) == 2000 and (sampled_keys % 2).mean() == pytest.approx(
        3 / 4, abs=0.03
    )


def test_handles_edge_case_rows(spark, corpus, labels):
    good_text = corpus[1][1]
    long_text = generate_text(random.Random(1), 200_000, vocabulary=300)
    edge_case_rows = [
        (1001, None),
        (1002, " "),
        (1003, good_text),
        (1003, good_text),
        (None, good_text),
        (1004, long_text),
    ]
    edge_case_labels = [(None, 1), (1003, None), (9999, 0), (1001, 1), (1, 1)]
    documents_df = with_clashing_columns(make_texts_df(spark, corpus + edge_case_rows))
    filtered_df = filter_resampled(
        documents_df, make_df(spark, LABEL_SCHEMA, labels + edge_case_labels)
    )
    assert filtered_df.columns == documents_df.columns
    expected = [None, *filter(is_good, range(400)), 1003, 1003, 1004]
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in expected
    ]


def test_keeps_all_non_null_texts_when_labels_are_empty(spark):
    sampled_df = resample(
        make_texts_df(spark, [(1, "a"), (2, "b $$$"), (3, None)]),
        make_df(spark, LABEL_SCHEMA, []),
    )
    assert collect_sorted_rows(sampled_df, "doc_id", "log_weight", "keep") == [
        (1, 0, True),
        (2, 0, True),
        (3, None, False),
    ]


def test_handles_empty_input(spark, labels):
    assert resample(
        make_texts_df(spark, []), make_df(spark, LABEL_SCHEMA, labels)
    ).isEmpty()
