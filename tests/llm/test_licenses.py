import random
import re

import pytest

from counthouse.llm.license_templates import TEMPLATES, load_default_templates
from counthouse.llm.licenses import VALUES_PER_BAND, required_band_count, scan_licenses
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    apply_random_edits,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)


def shingles(text: str) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def brute_force_license_matches(texts: list[str]) -> list[tuple]:
    """Find license matches by comparing every template with every window of every document."""
    max_containment = {}
    for name, template in TEMPLATES:
        template_shingles = set(shingles(template))
        stride = 1 << (len(shingles(template)) - 1).bit_length()
        for doc_id, doc_shingles in enumerate(map(shingles, texts)):
            for start in range(0, len(doc_shingles), stride):
                containment = len(
                    template_shingles & set(doc_shingles[start : start + 2 * stride])
                ) / len(template_shingles)
                max_containment[doc_id, name] = max(
                    containment, max_containment.get((doc_id, name), 0)
                )
    return sorted(
        (*key, containment)
        for key, containment in max_containment.items()
        if containment >= 0.8
    )


def test_scan_matches_brute_force_for_edited_and_adjacent_notices(spark):
    rng = random.Random(0)
    notices = [
        apply_random_edits(rng, text, num_edits)
        for _, text in TEMPLATES
        for num_edits in (0, 0, 1, 2)
    ]
    texts = [
        " ".join([generate_text(rng, rng.randrange(70)), *rng.sample(notices, 3)])
        for _ in range(120)
    ]
    matches_df = scan_licenses(
        make_texts_df(spark, enumerate(texts)), load_default_templates(spark)
    )
    expected = brute_force_license_matches(texts)
    assert (
        collect_sorted_rows(matches_df, "doc_id", "license", "containment") == expected
    )
    assert min(containment for *_, containment in expected) < 1


def test_each_template_matches_only_its_own_license(spark):
    documents_df = make_texts_df(spark, enumerate(text for _, text in TEMPLATES))
    matches_df = scan_licenses(documents_df, load_default_templates(spark))
    assert collect_sorted_rows(matches_df, "doc_id", "license") == list(
        enumerate(name for name, _ in TEMPLATES)
    )


def test_scan_handles_edge_cases(spark):
    repeated_notice = "(c) ALL rights\nreserved! All rights reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, repeated_notice),
        (4, repeated_notice),
        (None, "all rights reserved"),
    ]
    rows += [
        (5, "word " * 200_000 + "Released under the MIT License."),
        (6, "all those rights are reserved"),
    ]
    matches_df = scan_licenses(
        with_clashing_columns(make_texts_df(spark, rows)), load_default_templates(spark)
    )
    assert collect_sorted_rows(matches_df) == [
        (None, "All-Rights-Reserved", 1, 0, 2),
        (4, "All-Rights-Reserved", 1, 1, 3),
        (5, "MIT", 1, 200_001, 200_004),
    ]


def test_empty_input_or_invalid_templates_return_no_matches(spark):
    assert scan_licenses(
        make_texts_df(spark, []), load_default_templates(spark)
    ).isEmpty()
    invalid_templates_df = make_df(
        spark, "license string, text string", [("short", "two words"), ("none", None)]
    )
    assert scan_licenses(
        make_texts_df(spark, [(1, "just two words")]), invalid_templates_df
    ).isEmpty()


@pytest.mark.parametrize("similarity", [0.19, 0.5, 0.9])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    num_bands = required_band_count(similarity, 1e-4)
    band_miss_probability = 1 - similarity**VALUES_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 1e-4
        < band_miss_probability ** (num_bands - 1)
    )
