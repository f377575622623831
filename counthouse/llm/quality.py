"""Importance resampling to select documents that resemble a target set.

Based on Xie et al., "Data selection for language models via importance resampling". Two bag-of-n-grams
models over hashed unigrams and bigrams are fitted, one on the target documents and one on the whole
corpus. A document's weight is its likelihood ratio under the two models. Taking the top k log weights
after adding Gumbel noise gives a weighted sample without replacement.

A few toxic words barely affect the weight of an otherwise fluent text. The target model therefore assigns
zero probability to words associated with toxic labels, so texts that contain them are never sampled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import inf, log
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from counthouse.llm.arrays import RaggedArray, splitmix64, chunked_value_counts
from counthouse.llm.documents import (
    join_by_key,
    declared,
    document_key,
    select_keyed_texts,
)
from counthouse.llm.text import (
    WORD_PUNCTUATION_BYTE_CLASSES,
    split_batches_by_bytes,
    hash_tokens,
)
from counthouse.operators.ordered import OrderedGroups
from counthouse.operators.skew import broadcast_if_small
from counthouse.workspace import materialize

MAX_LABELS = 1_000_000

BUCKETS_PER_ORDER = 1 << 16
NUM_FOLDS = 2
NUM_FEATURES = NUM_FOLDS * 2 * BUCKETS_PER_ORDER
# Smoothing pseudocount that shrinks a rare bucket's ratio towards 1.
PRIOR_COUNT = 20
# Weights are normalised to this many n-grams; otherwise document length would dominate the sampling.
PASSAGE_NGRAMS = 256

# Toxic words are stored in an 8 MB bitmap, so hash collisions with non-toxic words are rare.
WORD_BUCKETS = 1 << 26
# Probability of flagging an ordinary word as toxic, and how many toxic occurrences one non-toxic occurrence offsets.
FALSE_POSITIVE_RATE = 1e-6
NON_TOXIC_OCCURRENCE_WEIGHT = 9
OCCURRENCES_PER_CHUNK = 1 << 21

TEXT_START = np.uint64(0)
REPEATED_TOKEN = np.uint64(1)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw n-gram probabilities, per fold and hash bucket.

    Texts are assigned to folds by hash and scored with out-of-fold counts. A labelled text therefore
    scores like an unlabelled one, and labels do not leak between exact duplicates.
    `toxic_words` is a bitmap of the words whose target probability is zero in every fold.
    """

    log_ratios: np.ndarray
    toxic_words: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame) -> Self:
        """Fit the raw model on every `text`, and the target model from `is_target` and `is_toxic` (null if unknown)."""
        partial_counts = texts.select("text", "is_target", _assign_fold()).mapInArrow(
            _count_features, "feature int, raw long, target long"
        )
        totals = partial_counts.groupBy("feature").agg(
            F.sum("raw").alias("raw"), F.sum("target").alias("target")
        )
        features, *observed_counts = (
            column.to_numpy() for column in totals.toArrow().columns
        )
        counts = np.zeros((2, NUM_FEATURES))
        counts[:, features] = observed_counts

        fold_counts = counts.reshape(2, NUM_FOLDS, -1)
        raw, target = fold_counts.sum(axis=1, keepdims=True) - fold_counts
        expected = (
            raw
            * target.sum(axis=1, keepdims=True)
            / raw.sum(axis=1, keepdims=True).clip(1)
        )
        return cls(
            np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT)).ravel(),
            _build_toxic_word_bitmap(texts),
        )

    def weigh(self, texts: DataFrame) -> DataFrame:
        """Return the `key` and `log_weight` of each `text`. The weight is null for texts with no tokens."""
        broadcast_tables = texts.sparkSession.sparkContext.broadcast(
            (self.log_ratios, self.toxic_words)
        )
        return texts.select("key", "text", _assign_fold()).mapInArrow(
            lambda batches: _compute_log_weights(batches, *broadcast_tables.value),
            f"{declared(texts, 'key')}, log_weight double",
        )


def resample(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    most_labels: int = MAX_LABELS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score and sample documents, returning each one's id, `log_weight`, 1-based `draw` rank and `keep` flag.

    `labels` contains the id and a `quality` of 1 for a target document or 0 for a negative example.
    If there are more than `most_labels` labels, they are downsampled to about that many by id hash.
    The raw model is always fitted on the full corpus. `k` defaults to the number of documents above
    the weight threshold that best separates the two classes; if either class is missing, no threshold applies.

    If `labels` also has a binary `toxic` column, texts containing words associated with toxic labels get
    a `log_weight` of -inf and are never kept, regardless of `k`. Texts over 128 tokens are allowed one
    such occurrence, since it may be a quotation. Drop the column to sample by quality alone.

    Null or blank texts have a null weight and are never kept. Null labels and labels for unknown ids
    are ignored, and conflicting labels for an id resolve to the worse one. Documents with a null id are
    scored normally. Rows are deduplicated by id and text, and the noise breaks ties between identical
    texts. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_keyed_texts(documents, id_column, text_column)
    scored = _score_and_sample(
        texts, _prepare_labels(labels, id_column, most_labels), k, seed
    )
    return scored.select(col("key.id").alias(id_column), "log_weight", "draw", "keep")


def filter_resampled(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    most_labels: int = MAX_LABELS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter `documents` to those selected by `resample`, preserving all columns."""
    texts = select_keyed_texts(documents, id_column, text_column)
    scored = _score_and_sample(
        texts, _prepare_labels(labels, id_column, most_labels), k, seed
    )
    rejected_keys = materialize(scored.where("NOT keep").select("key"))
    return join_by_key(
        documents,
        document_key(id_column, text_column),
        broadcast_if_small(rejected_keys),
        "anti",
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a `draw` rank by `log_weight` plus Gumbel noise, and a `keep` flag for the top k. Expects a unique `key`."""
    gumbel_noise = -F.log(-F.log(_hash_to_uniform("key", lit(seed))))
    perturbed = weights.withColumn("priority", col("log_weight") + gumbel_noise)
    ranked = OrderedGroups.of_few(
        perturbed, [], [desc_nulls_last("priority"), "key"]
    ).with_row_number("draw")
    return ranked.to_frame().withColumn(
        "keep", (col("draw") <= k) & _exceeds_log_weight(-inf)
    )


def _exceeds_log_weight(threshold: float) -> Column:
    return isnotnull("log_weight") & (col("log_weight") > threshold)


def _prepare_labels(labels: DataFrame, id_column: str, most_labels: int) -> DataFrame:
    is_toxic = (
        expr("toxic = 1") if "toxic" in labels.columns else lit(None).cast("boolean")
    )
    valid_labels = labels.select(
        col(id_column).alias("id"),
        expr("quality = 1").alias("is_target"),
        is_toxic.alias("is_toxic"),
    ).where("id IS NOT NULL AND coalesce(is_target, is_toxic) IS NOT NULL")
    sampled = valid_labels.where(
        _hash_to_uniform("id") < most_labels / max(valid_labels.count(), 1)
    )
    deduplicated = sampled.groupBy("id").agg(
        F.min("is_target").alias("is_target"), F.max("is_toxic").alias("is_toxic")
    )
    return broadcast_if_small(materialize(deduplicated), 2 * MAX_LABELS)


def _score_and_sample(
    texts: DataFrame, labels: DataFrame, k: int | None, seed: int
) -> DataFrame:
    join_condition = col("key.id") == col("id")
    model = ImportanceModel.fit(texts.join(labels, join_condition, "left"))
    weights = materialize(
        model.weigh(texts).groupBy("key").agg(F.min("log_weight").alias("log_weight"))
    )
    if k is None:
        k = weights.where(
            _exceeds_log_weight(
                _find_weight_threshold(weights.join(labels, join_condition))
            )
        ).count()
    return gumbel_top_k(weights, k, seed)


def _find_weight_threshold(labelled: DataFrame) -> float:
    """Return the midpoint between adjacent log weight bins that minimises misclassified labels."""
    # Length normalisation bounds the weights, and therefore the number of bins.
    bins = labelled.where(_exceeds_log_weight(-inf) & isnotnull("is_target")).groupBy(
        F.round("log_weight").alias("level")
    )
    histogram = (
        bins.agg(count_if("is_target"), count_if(~col("is_target")))
        .toArrow()
        .sort_by("level")
    )
    weights, positives, negatives = (column.to_numpy() for column in histogram.columns)
    # gains[i] is the reduction in errors from dropping the lowest i bins. The highest bin is always kept.
    gains = np.concatenate([[0], np.cumsum(negatives - positives)[:-1]])
    best_split = int(gains.argmax())
    return (
        float(weights[best_split - 1 : best_split + 1].mean()) if best_split else -inf
    )


def _build_toxic_word_bitmap(texts: DataFrame) -> np.ndarray:
    """Build a bitmap of words that are significantly overrepresented in toxic texts and rare elsewhere.

    Toxic occurrences are counted once per distinct preceding word, so duplicates and near-duplicates
    of a single text cannot cause its ordinary words to be flagged as toxic.
    """
    bitmap = np.zeros(WORD_BUCKETS // 64, np.int64)
    labelled = texts.where("is_toxic IS NOT NULL").select("text", "is_toxic")
    toxic_count, total_count = labelled.agg(count_if("is_toxic"), count("*")).first()
    if not 0 < toxic_count < total_count:
        return bitmap

    toxic_rate = toxic_count / total_count
    min_count = log(FALSE_POSITIVE_RATE) / log(toxic_rate)
    penalty = col("harmless") * NON_TOXIC_OCCURRENCE_WEIGHT / (1 - toxic_rate)
    bitmap_parts = (
        labelled.mapInArrow(
            _count_first_occurrences, "word int, after int, harmless long"
        )
        .groupBy("word")
        .agg(
            count_distinct("after").alias("toxic"), F.sum("harmless").alias("harmless")
        )
        .where(col("toxic") - penalty >= min_count)
        .groupBy(expr("word div 64").alias("part"))
        .agg(expr("bit_or(shiftleft(1L, word % 64))").alias("bits"))
        .toArrow()
    )
    bitmap[bitmap_parts["part"].to_numpy()] = bitmap_parts["bits"].to_numpy()
    return bitmap


def _hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / float(1 << 52)


def _assign_fold() -> Column:
    return pmod(xxhash64("text"), lit(NUM_FOLDS)).alias("fold")


def _tokenize(batch: pa.RecordBatch) -> RaggedArray:
    """Return each text's token hashes, treating runs of punctuation as tokens too."""
    return hash_tokens(batch["text"], WORD_PUNCTUATION_BYTE_CLASSES)


def _word_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int32)


def _extract_ngram_features(tokens: RaggedArray, folds: pa.Array) -> RaggedArray:
    """Return fold-specific feature indices for each token's unigram and the bigram ending at that token.

    Consecutive repeats of a token are replaced with a shared sentinel, so the models can detect
    keyword stuffing regardless of which word is repeated.
    """
    unigrams = np.where(
        tokens.values == _previous_tokens(tokens), REPEATED_TOKEN, tokens.values
    )
    bigrams = (
        splitmix64(_previous_tokens(RaggedArray(unigrams, tokens.offsets))) + unigrams
    )
    buckets = (
        np.column_stack([unigrams, bigrams]) & np.uint64(BUCKETS_PER_ORDER - 1)
    ).view(np.int64)
    table_indices = 2 * np.repeat(folds.to_numpy(), tokens.lengths)[
        :, None
    ] + np.arange(2)
    return RaggedArray(
        (table_indices * BUCKETS_PER_ORDER + buckets).ravel(), 2 * tokens.offsets
    )


def _previous_tokens(tokens: RaggedArray) -> np.ndarray:
    shifted = np.insert(tokens.values, 0, TEXT_START)
    shifted[tokens.offsets] = TEXT_START
    return shifted[:-1]


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, NUM_FEATURES), np.int64)
    for batch in split_batches_by_bytes(batches):
        features = _extract_ngram_features(_tokenize(batch), batch["fold"])
        is_target = batch["is_target"].fill_null(False).to_numpy(zero_copy_only=False)
        np.add.at(raw, features.values, 1)
        np.add.at(target, features.values[np.repeat(is_target, features.lengths)], 1)
    observed = np.flatnonzero(raw)
    yield pa.record_batch(
        {
            "feature": observed.astype(np.int32),
            "raw": raw[observed],
            "target": target[observed],
        }
    )


def _count_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the first occurrence of each word in each text.

    For toxic texts, `after` is the preceding word. For non-toxic texts, `after` is null and
    `harmless` counts the texts that contain the word.
    """
    for occurrences, counts in chunked_value_counts(
        map(_encode_word_occurrences, split_batches_by_bytes(batches)),
        OCCURRENCES_PER_CHUNK,
    ):
        previous_words, words = (
            part.astype(np.int32) for part in np.divmod(occurrences, WORD_BUCKETS)
        )
        is_non_toxic = previous_words < 0
        yield pa.record_batch(
            {
                "word": words,
                "after": pa.array(previous_words, mask=is_non_toxic),
                "harmless": counts * is_non_toxic,
            }
        )


def _encode_word_occurrences(batch: pa.RecordBatch) -> np.ndarray:
    """Encode each distinct word of a text and its preceding word (-1 in non-toxic texts) as one integer."""
    tokens = _tokenize(batch)
    words = _word_buckets(tokens.values)
    row_indices = tokens.owners
    _, first_indices = np.unique(row_indices * WORD_BUCKETS + words, return_index=True)
    is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[
        row_indices[first_indices]
    ]
    previous_words = np.where(
        is_toxic, _word_buckets(_previous_tokens(tokens)[first_indices]), -1
    )
    return previous_words.astype(np.int64) * WORD_BUCKETS + words[first_indices]


def _compute_log_weights(
    batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray, toxic_words: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        tokens = _tokenize(batch)
        features = _extract_ngram_features(tokens, batch["fold"])
        words = _word_buckets(tokens.values)
        log_ratio_sums = RaggedArray(
            log_ratios[features.values], features.offsets
        ).sums()
        log_weights = PASSAGE_NGRAMS * log_ratio_sums / features.lengths.clip(1)
        toxic_counts = RaggedArray(
            toxic_words[words >> 6] >> (words & 63) & 1, tokens.offsets
        ).sums()
        max_toxic_counts = np.where(features.lengths > PASSAGE_NGRAMS, 1, 0)
        log_weights[toxic_counts > max_toxic_counts] = -inf
        yield pa.record_batch(
            {
                "key": batch["key"],
                "log_weight": pa.array(log_weights, mask=tokens.lengths == 0),
            }
        )
