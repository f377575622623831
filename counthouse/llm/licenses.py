"""Detect license notices in documents with MinHash LSH, using only DataFrame operations.

Texts are scanned in overlapping windows, with one window size per template size. A template is a
candidate for a window if their MinHash signatures share a band. Candidates are verified by exact
containment: the fraction of the template's shingles present in the window. The number of bands is
derived from the minimum Jaccard similarity that a matching window can have.
"""

from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    get,
    lit,
    log2,
    lower,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from counthouse.llm.documents import select_keyed_texts
from counthouse.operators.skew import broadcast_if_small
from counthouse.workspace import materialize

SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
VALUES_PER_BAND = 2
MAX_BROADCAST_SHINGLES = 1_000_000

WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the best match for each document and `license` detected in it.

    `templates` has `license` and `text` columns and may have several rows per license. A match reports
    the `containment` of the template's shingles and its zero-based `first_word` and `last_word`.
    Words are case-insensitive runs of letters and digits. A notice no longer than its template always
    fits in one window, and LSH misses it with probability at most `miss_probability`.

    Texts are never truncated. Null texts, and texts or templates shorter than three words, never
    match. Ties go to the earliest match. Rows with the same id and text count as one document, null
    ids are preserved, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError("The containment and the probability must be shares above 0")
    prepared_templates = materialize(_prepare_templates(templates, min_containment))
    # Strides are powers of two, so there are few enough to collect to the driver.
    by_stride = prepared_templates.groupBy("stride").agg(
        *(F.min(name).alias(name) for name in ("needed", "similarity"))
    )
    stride_thresholds = by_stride.collect()
    num_bands = required_band_count(
        min((row.similarity for row in stride_thresholds), default=1), miss_probability
    )

    vocabulary = prepared_templates.select(
        explode("wanted").alias("shingle")
    ).distinct()
    windows = _build_sliding_windows(
        select_keyed_texts(documents, id_column, text_column),
        broadcast_if_small(vocabulary, MAX_BROADCAST_SHINGLES),
        {row.stride: row.needed for row in stride_thresholds},
    )
    lsh_index = broadcast_if_small(
        prepared_templates.select(
            "template", "stride", _explode_band_hashes("wanted", num_bands)
        ),
        MAX_BROADCAST_SHINGLES,
    )
    candidates = windows.select(
        "*", _explode_band_hashes("found.shingle", num_bands)
    ).join(lsh_index, ["stride", "band"])
    matches = (
        candidates.select("key", "template", "found")
        .distinct()
        .join(prepared_templates, "template")
        .withColumn(
            "found",
            F.filter("found", lambda hit: array_contains("wanted", hit.shingle)),
        )
        .withColumn(
            "containment", F.size(array_distinct("found.shingle")) / F.size("wanted")
        )
        .where(col("containment") >= min_containment)
    )
    sort_key = struct(
        (-col("containment")).alias("shortfall"),
        array_min("found.position").alias("first_word"),
        (array_max("found.position") + SHINGLE_WORDS - 1).alias("last_word"),
    )
    best_matches = matches.groupBy("key", "license").agg(F.min(sort_key).alias("best"))
    containment = (-col("best.shortfall")).alias("containment")
    return best_matches.select(
        col("key.id").alias(id_column),
        "license",
        containment,
        "best.first_word",
        "best.last_word",
    )


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the fewest bands that keep the false negative rate at `similarity` within `miss_probability`."""
    band_miss_probability = max(1 - similarity**VALUES_PER_BAND, miss_probability)
    return ceil(log(miss_probability) / log(band_miss_probability))


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Replace `text` with one row per `shingle`, including the `position` of its first word."""
    words = array_remove(split(lower("text"), WORD_SEPARATOR_PATTERN), "")
    next_words = (
        get("words", col("position") + offset) for offset in range(1, SHINGLE_WORDS)
    )
    return (
        df.withColumn("words", words)
        .select("*", posexplode_outer("words").alias("position", "word"))
        .where(coalesce(col("position") + SHINGLE_WORDS <= F.size("words"), lit(False)))
        .withColumn("shingle", xxhash64("word", *next_words))
        .drop("text", "words", "word")
    )


def _prepare_templates(templates: DataFrame, min_containment: float) -> DataFrame:
    """Compute each template's shingle set (`wanted`), `stride` (half the window size) and match thresholds."""
    keyed_templates = templates.select(
        xxhash64("license", "text").alias("template"), "license", "text"
    ).distinct()
    stride = F.pow(2, F.ceil(log2(F.count("*")))).cast("int")
    shingle_sets = (
        _explode_shingles(keyed_templates)
        .groupBy("template", "license")
        .agg(collect_set("shingle").alias("wanted"), stride.alias("stride"))
    )
    size = F.size("wanted")
    min_matches = array_min(
        F.filter(sequence(lit(1), size), lambda count: count / size >= min_containment)
    )
    # Worst case: the window has the minimum number of matches and is otherwise full of distinct non-matching shingles.
    min_similarity = col("needed") / (2 * col("stride") + size - col("needed"))
    return shingle_sets.withColumn("needed", min_matches).withColumn(
        "similarity", min_similarity
    )


def _build_sliding_windows(
    texts: DataFrame, vocabulary: DataFrame, min_matches_by_stride: dict[int, int]
) -> DataFrame:
    """Collect the shingles `found` in windows that span two strides and slide by one.

    Shingles outside the template vocabulary cannot contribute to containment. Dropping them can only
    raise a window's similarity to its templates, and leaves most windows too sparse to need a signature.
    """
    threshold_map = create_map(
        *(lit(value) for entry in min_matches_by_stride.items() for value in entry)
    )
    return (
        _explode_shingles(texts)
        .join(vocabulary, "shingle", "semi")
        .select(
            "*", explode(threshold_map.cast("map<int, int>")).alias("stride", "needed")
        )
        .selectExpr(
            "*",
            "explode(array(position div stride - 1, position div stride)) AS window",
        )
        .groupBy("key", "stride", "needed", "window")
        .agg(sort_array(collect_set(struct("position", "shingle"))).alias("found"))
        .where(F.size("found") >= col("needed"))
    )


def _explode_band_hashes(shingles_column: str, num_bands: int) -> Column:
    """Generate one row per `band`, holding a hash of the band number and its MinHash values."""

    def compute_minhash(band: Column, hash_index: int) -> Column:
        return array_min(
            transform(
                shingles_column,
                lambda shingle: xxhash64(shingle, band, lit(hash_index)),
            )
        )

    def hash_band(band: Column) -> Column:
        return xxhash64(
            band,
            *(
                compute_minhash(band, hash_index)
                for hash_index in range(VALUES_PER_BAND)
            ),
        )

    return explode(transform(sequence(lit(1), lit(num_bands)), hash_band)).alias("band")
