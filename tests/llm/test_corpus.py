from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oilwake.llm.components import connected_components, local_components
from oilwake.llm.corpus import (
    bounded_sample,
    deduplicate_by_id,
    merge_spans,
    staged,
    tidy,
)
from oilwake.llm.words import hash_words, shingle_sets
from tests.llm import brute_force
from tests.llm.builders import collect_column_by_id, make_documents

TEXTS = st.lists(
    st.text("aAbé\0 \n\x0b\x1c\xa0", max_size=60) | st.text("ab", max_size=30)
)


@given(TEXTS)
@settings(deadline=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashed = hash_words(pa.array(texts, pa.string()))
    words = [brute_force.split(text) for text in texts]
    assert np.diff(hashed.bounds).tolist() == list(map(len, words))
    all_words = sum(words, [])
    hashes = hashed.hashes.tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@given(TEXTS)
@settings(deadline=None)
def test_shingle_set_sizes_match_brute_force(texts):
    actual = shingle_sets(pa.array(texts, pa.string()), 5)
    expected = [brute_force.shingles(text) for text in texts]
    assert np.diff(actual.bounds).tolist() == list(map(len, expected))
    assert len(set(actual.hashes)) == len(set().union(*expected))


def test_deduplicate_keeps_one_row_per_id_and_drops_null_ids(spark):
    df = make_documents(
        spark, ["a", "b", None, "c", "c", "d"], [1, 1, 1, 2, 2, None], rank=range(6)
    )
    deduped_df = deduplicate_by_id(df.withColumn("row", F.create_map("rank", "text")))
    assert collect_column_by_id(deduped_df, "text") == {1: "b", 2: "c"}
    assert deduped_df.columns == ["doc_id", "text", "rank", "row"]


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    files = staged(spark.range(5), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_tidy_removes_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("*-*/"))
    result_df = tidy(lambda df: staged(staged(df, "first"), "second"))(spark.range(5))
    assert result_df.count() == 5
    assert [
        path.name.split("-")[0] for path in set(checkpoint_dir.glob("*-*/")) - before
    ] == ["result"]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), F.col("id"), 50).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_merges_adjacent_and_nested_spans(spark):
    rows = [(1, 0, 9), (1, 2, 3), (1, 5, 6), (1, 9, 11), (1, 12, 14), (1, 12, 14)]
    merged_df = merge_spans(
        spark.createDataFrame(rows, "doc_id long, start int, end int")
    )
    assert [tuple(span) for span in merged_df.first().spans] == [(0, 11), (12, 14)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 400)),
        (999, 999),
    ]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_column_by_id(result_df, "component_id") == {
        n: root for n, root in expected.items() if n != root
    }
    roots = local_components(1060, *(np.array(edges).T + 60))
    assert all(roots[node + 60] == root + 60 for node, root in expected.items())
