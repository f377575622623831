import random

import numpy as np
import pytest

from counthouse.llm.token_counts import count_tokens
from counthouse.llm.token_files import (
    TokenFormat,
    Vocabulary,
    list_token_files,
    write_token_files,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import generate_text, make_texts_df, with_clashing_columns

END_TOKEN_ID = 256


def counted(files_df, token_format: TokenFormat, block_tokens: int) -> list[tuple]:
    return [
        (file.rpartition("/")[2], *rest)
        for file, *rest in collect_sorted_rows(
            count_tokens(files_df, token_format, block_tokens)
        )
    ]


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 10_000)]
)
def test_merges_document_spans_across_block_boundaries(
    spark, small_groups_are_hot, tmp_path, dtype, block_tokens
):
    rng, expected = random.Random(block_tokens), []
    for name in ("a.bin", "b 50%.bin"):
        tokens = []
        for ordinal, length in enumerate(rng.choices([0, 1, 6, 7, 40], k=15)):
            expected.append((name, ordinal, len(tokens), length, True))
            # A misaligned read at an odd byte offset would mistake token IDs 1, 1 for a separator.
            tokens += [*rng.choices([0, 1, 257, 65_535], k=length), END_TOKEN_ID]
        np.array(tokens, dtype).tofile(tmp_path / name)
    assert (
        counted(
            list_token_files(spark, str(tmp_path)),
            TokenFormat(END_TOKEN_ID, dtype),
            block_tokens,
        )
        == expected
    )


def test_handles_edge_case_files_and_rows(spark, tmp_path):
    # The truncated files are synthetic test data.
    contents = {
        "cut": b"\x00\x01\x07",
        "empty": b"",
        "open": b"\x01\x00\x00\x01" + b"\x01\x00" * 4,
    }
    rows = [(None, 4), (f"file:{tmp_path}/open", None)]
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        rows += [(f"file:{tmp_path}/{name}", len(content))] * 2
    files_df = with_clashing_columns(make_df(spark, "file string, bytes bigint", rows))
    assert counted(files_df, TokenFormat(END_TOKEN_ID), block_tokens=3) == [
        ("cut", 0, 0, 0, True),
        ("cut", 1, 1, 0, False),
        ("open", 0, 0, 1, True),
        ("open", 1, 2, 4, False),
    ]


def test_texts_round_trip_through_token_files_and_spans(spark, tmp_path):
    vocabulary = Vocabulary.load()
    output_dir = str(tmp_path / "new folder")
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "é 漢 <|endoftext|>\n"),
    ]
    rows.append((5, generate_text(random.Random(0), 100_000)))
    manifest_df = write_token_files(
        with_clashing_columns(make_texts_df(spark, rows)), output_dir, vocabulary
    )
    counts_df = count_tokens(
        list_token_files(spark, output_dir),
        vocabulary.token_format,
        block_tokens=50_000,
    )

    spans = collect_sorted_rows(
        counts_df.join(manifest_df, ["file", "ordinal"], "full"),
        "doc_id",
        "file",
        "first_token",
        "tokens",
    )
    decode = vocabulary.encoding().decode
    assert [
        (
            doc_id,
            decode(
                np.fromfile(file.removeprefix("file:"), "<u2")[
                    start : start + num_tokens
                ].tolist()
            ),
        )
        for doc_id, file, start, num_tokens in spans
    ] == [(doc_id, text or "") for doc_id, text in rows]


def test_handles_empty_input(spark, tmp_path):
    assert write_token_files(
        make_texts_df(spark, []), str(tmp_path), Vocabulary.load()
    ).isEmpty()
    assert count_tokens(
        list_token_files(spark, str(tmp_path)), TokenFormat(END_TOKEN_ID)
    ).isEmpty()
