from random import Random

import pytest

from oilwake.llm import decontamination, queries, sql
from oilwake.llm.decontamination import drop_contaminated, find_contamination
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
    words,
)


def assert_matches_brute_force(spark, texts, items, **options) -> None:
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    report = collect_by_id(
        find_contamination(make_documents(spark, texts), benchmark_df, **options)
    )
    assert len(report) == len(texts)
    for doc_id, row in report.items():
        n_words, hits, item_ids = brute_force.benchmark_hits(texts[doc_id], items)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hits),
            sorted(item_ids),
        )
        assert {
            n for span in row["spans"] for n in range(span["start"], span["end"])
        } == hits


def test_query_matches_reference_sql(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(sql.BENCHMARK_OVERLAP).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_decontamination(spark, data_dir), expected)


def test_handles_edge_cases_and_very_long_documents(spark):
    item_words = words(14, 1)
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:11])),
        (9, "One!"),
        (9, "One!"),
    ]
    items += [
        (None, "12, 34"),
        (3, None),
        (4, "?!"),
        (5, "İß 日本語"),
        (6, "iß 日本語"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(item_words[:9]),
        ", ".join(item_words[3:]).upper(),
        " ".join([*item_words[:5], "other", *item_words[6:]]),
        f"{generate_text(100_000, 2)} {'_'.join(item_words)}",
    ]
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize(("shingle_words", "block_size"), [(2, 1000), (5, 10)])
def test_matches_brute_force_when_every_shingle_is_a_candidate(
    spark, monkeypatch, shingle_words, block_size
):
    monkeypatch.setattr(decontamination, "_SHINGLES_PER_PASS", block_size)
    rng = Random(3)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    items = [(n, " ".join(rng.choices("ab", k=n))) for n in (4, 7, 9, 10, 11, 25)]
    assert_matches_brute_force(spark, texts, items, shingle_words=shingle_words)


def test_empty_benchmark_drops_no_documents(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(
        make_documents(spark, EDGE_CASE_TEXTS), benchmark_df
    ).count() == len(EDGE_CASE_TEXTS)
