from random import Random

import pytest

import corpus_pipeline
from oilwake.llm import queries
from oilwake.llm.line_dedup import remove_repeated_lines
from tests.llm.brute_force import long_or_common_lines, without_repeated_lines
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column_by_id,
    make_documents,
    sample,
)


def test_query_matches_brute_force(spark, data_dir):
    texts = sample(data_dir)
    cleaned = collect_column_by_id(queries.line_dedup(spark, data_dir), "text")
    assert (
        cleaned
        == without_repeated_lines(texts, 2, long_or_common_lines(texts, 20, 5))
        != texts
    )


def test_deduplicates_pairs_and_long_or_common_lines_but_keeps_incidental_repeats(
    spark, tmp_path
):
    long_line = "a line too long to repeat by chance"
    texts = [
        f"a\nb\n{long_line}\nYes.",
        "a\nb",
        long_line,
        f"Yes.\nown\n {long_line}\r",
    ]
    texts += [f"Menu\npage {n}" for n in range(5)]
    texts.append("\nNo.\n".join("1234567"))
    cleaned_df = corpus_pipeline.delete_repeated_lines(
        spark, make_documents(spark, texts), str(tmp_path)
    )
    expected = {0: texts[0], 3: "Yes.\nown", 4: texts[4], 9: texts[9]}
    assert collect_column_by_id(cleaned_df, "text") == expected | {
        4 + n: f"page {n}" for n in range(1, 5)
    }


def test_removes_entire_duplicate_run_but_keeps_runs_below_min_lines(spark):
    texts = [
        "a\nb\nc\nd",
        "top\n a\r\n\nb\nc\nd\nend",
        "a\nb\nx\nc\nd",
        "a\nb\nc\nd",
        None,
    ]
    cleaned = collect_by_id(remove_repeated_lines(make_documents(spark, texts)))
    assert [(cleaned[n]["text"], cleaned[n]["n_removed_lines"]) for n in range(5)] == [
        (texts[0], 0),
        ("top\nend", 5),
        (texts[2], 0),
        ("", 4),
        (None, 0),
    ]


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (6, 2)])
def test_winnowing_finds_all_duplicate_runs_with_few_distinct_lines(
    spark, min_lines, gram_lines
):
    rng = Random(min_lines)
    texts = ["\n".join(rng.choices("abcd ", k=rng.randint(0, 40))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "same\n" * 50]
    cleaned_df = remove_repeated_lines(
        make_documents(spark, texts), min_lines, gram_lines
    )
    assert collect_column_by_id(cleaned_df, "text") == without_repeated_lines(
        dict(enumerate(texts)), min_lines
    )


def test_removes_many_separate_duplicates_from_very_long_text(spark):
    lines = [f"line {number}" for number in range(30_000)]
    texts = ["a\nb\nc", "\na\nb\nc\n".join(lines)]
    assert collect_column_by_id(
        remove_repeated_lines(make_documents(spark, texts)), "text"
    )[1] == "\n".join(lines)
