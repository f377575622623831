import random

import pytest

from counthouse.llm.line_dedup import delete_repeated_runs
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    generate_text,
    make_texts_df,
    with_clashing_columns,
    words,
)


def brute_force_line_dedup(
    documents: list[tuple[int, str]], run_lines: int, run_words: int
) -> list[tuple]:
    """Deduplicate lines by checking every run of lines in every document against all earlier runs."""
    seen, result = set(), []
    for doc_id, text in sorted(documents):
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (line_no, tuple(words(line)))
            for line_no, line in enumerate(lines)
            if words(line)
        ]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                line_nos, run = zip(*non_blank[start:stop], strict=True)
                if run in seen and (
                    len(run) >= run_lines or sum(map(len, run)) >= run_words
                ):
                    deleted.update(
                        range(
                            line_nos[0],
                            non_blank[stop][0] if stop < len(non_blank) else len(lines),
                        )
                    )
                seen.add(run)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )
        result.append((doc_id, deduped_text, sorted(deleted)))
    return result


@pytest.mark.parametrize(("run_lines", "run_words"), [(1, 50), (3, 50), (5, 12)])
def test_line_dedup_matches_brute_force(spark, run_lines, run_words):
    rng = random.Random(run_lines)
    lines = [
        "",
        " \r",
        *(generate_text(rng, length) for length in (1, 1, 2, 5, 7, 11, 49, 50)),
    ]
    documents = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for n in range(60)
    ]
    result_df = delete_repeated_runs(
        make_texts_df(spark, documents), run_lines, run_words
    )
    assert collect_sorted_rows(result_df) == brute_force_line_dedup(
        documents, run_lines, run_words
    )


def test_removes_duplicate_runs_of_at_least_three_lines_or_fifty_words(spark):
    short = generate_text(random.Random(1), 49)
    long = generate_text(random.Random(2), 50)
    texts = [
        f"a\nb\nc\n{short}\nd\n{long}",
        f"a\nb\nx\n{short}",
        f"y\n a \n\nb\r\nc\nz\n{long}\nend",
    ]
    assert collect_sorted_rows(
        delete_repeated_runs(make_texts_df(spark, enumerate(texts)))
    ) == [
        (0, texts[0], []),
        (1, texts[1], []),
        (2, "y\nz\nend", [1, 2, 3, 4, 6]),
    ]


def test_detects_duplicate_run_whose_lines_first_occur_separately(spark):
    texts = ["c\n1\nb\n2\na", "a\nb\nc", "a\nb\nc\nd"]
    result_df = delete_repeated_runs(make_texts_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        (0, texts[0]),
        (1, texts[1]),
        (2, "d"),
    ]


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    rows = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (None, run),
        (4, "again\n" * 100_000 + "end"),
    ]
    documents_df = with_clashing_columns(make_texts_df(spark, rows))
    result_df = delete_repeated_runs(documents_df)
    assert result_df.columns == [*documents_df.columns, "deleted_lines"]
    passthrough_values = ("mine",) * len(CLASHING_NAMES)
    expected = [(None, ""), (1, None), (2, ""), (3, run), (3, run), (4, "again\nend")]
    assert collect_sorted_rows(result_df.drop("deleted_lines")) == [
        row + passthrough_values for row in expected
    ]


def test_handles_empty_input(spark):
    assert delete_repeated_runs(make_texts_df(spark, [])).isEmpty()
