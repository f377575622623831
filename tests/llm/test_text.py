from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from counthouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_weight,
    chunked_value_counts,
)
from counthouse.llm.probability import binomial_lower_bound
from counthouse.llm.text import (
    WORD_PUNCTUATION_BYTE_CLASSES,
    build_shingle_sets,
    hash_tokens,
    word_count,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import make_texts_df, words

TEXTS_STRATEGY = st.lists(st.none() | st.text("abé\x00  \t\n", max_size=30), max_size=6)


def assert_one_to_one(pairs: set[tuple]) -> None:
    assert (
        len(pairs)
        == len({left for left, _ in pairs})
        == len({right for _, right in pairs})
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_tokens(pa.array(["skipped", *texts], pa.string())[1:])
    assert hashes.lengths.tolist() == [len(words(text)) for text in texts]
    assert_one_to_one(
        set(
            zip(
                (word for text in texts for word in words(text)),
                hashes.values,
                strict=True,
            )
        )
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hash_sets = [
        set(row) for row in build_shingle_sets(pa.array(texts, pa.string()), 2).rows()
    ]
    tokenized = map(words, texts)
    shingle_sets = [
        {tuple(tokens[i : i + 2]) for i in range(max(len(tokens) - 1, bool(tokens)))}
        for tokens in tokenized
    ]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_hash_depends_on_every_token_byte_and_ignores_adjacent_bytes():
    tokens = [
        "".join(
            "b" if position in changed_positions else filler
            for position in range(length)
        )
        for filler in "a\x00"
        for length in range(1, 34)
        for changed_positions in combinations_with_replacement(range(length + 1), 2)
    ]
    forward_hashes, reversed_hashes = hash_tokens(
        pa.array([" ".join(tokens), "\n".join(reversed(tokens))])
    ).rows()
    assert (
        forward_hashes.tolist()
        == reversed_hashes[::-1].tolist()
        == hash_tokens(pa.array(tokens)).values.tolist()
    )
    assert_one_to_one(set(zip(tokens, forward_hashes, strict=True)))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-3, 3), max_size=5), max_size=8))
def test_row_sums_and_value_counts_include_all_values(rows):
    values = [value for row in rows for value in row]
    ragged = RaggedArray(
        np.array(values, np.int64), lengths_to_offsets([len(row) for row in rows])
    )
    value_counts = Counter()
    for distinct, counts in chunked_value_counts(ragged.rows(), limit=4):
        value_counts.update(dict(zip(distinct, counts, strict=True)))
    assert ragged.sums().tolist() == [
        sum(row) for row in rows
    ] and value_counts == Counter(values)


def test_runs_of_punctuation_can_be_tokens():
    unspaced, spaced = hash_tokens(
        pa.array(["wait...what?!", "wait ... what ?!"]), WORD_PUNCTUATION_BYTE_CLASSES
    ).rows()
    assert len(unspaced) == 4 and unspaced.tolist() == spaced.tolist()


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts_df = make_texts_df(spark, enumerate([None, "", " a\tb\x0bc\r\n", "a b"]))
    assert collect_sorted_rows(texts_df, "doc_id", word_count("text")) == [
        (0, 0),
        (1, 0),
        (2, 3),
        (3, 1),
    ]


def test_row_exceeding_weight_limit_gets_its_own_slice():
    assert list(slice_by_weight(np.array([2, 3, 9, 0, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_binomial_lower_bound_matches_hand_computed_values():
    # Four fair coins give at most 0, 1 or 2 heads with probability 1/16, 5/16 and 11/16.
    assert [
        binomial_lower_bound(4, 0.5, tolerance) for tolerance in (0.06, 0.07, 0.32, 0.7)
    ] == [0, 1, 2, 3]
