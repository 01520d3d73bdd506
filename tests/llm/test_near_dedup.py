from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oilwake.llm import near_dedup, queries
from oilwake.llm.minhash import MinHash
from oilwake.llm.near_dedup import find_near_duplicates
from tests.llm.brute_force import near_duplicate_groups, shingles
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column_by_id,
    make_documents,
    replace_words,
    generate_text,
    sample,
    words,
)


def assert_matches_brute_force(result_df, texts: dict, percent: int) -> None:
    assert collect_by_id(result_df) == {
        n: {
            "doc_id": n,
            "n_shingles": len(shingles(texts[n])),
            "component_id": c,
            "kept": n == c,
        }
        for n, c in near_duplicate_groups(texts, percent).items()
    }


def test_query_matches_brute_force(spark, data_dir):
    assert_matches_brute_force(
        queries.minhash_near_dedup(spark, data_dir), sample(data_dir), 85
    )


def test_handles_edge_case_texts_and_pairs_at_similarity_threshold(spark):
    words_a = words(104, 1)
    words_b = words(104, 2)
    long_text = generate_text(150_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, (words_a, words_a[:89], words_b, words_b[:88])),
    ]
    texts += [long_text, replace_words(long_text, 100, 4), "a b " * 20, "A\nB " * 9]
    result_df = find_near_duplicates(make_documents(spark, texts), MinHash(percent=85))
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 85)


def test_finds_edges_across_blocks_of_loosely_connected_cluster(spark):
    rng, texts = Random(5), [generate_text(200, 5)]
    for seed in range(1, 260):
        texts.append(replace_words(rng.choice(texts[:40]), rng.randint(1, 7), seed))
    rng.shuffle(texts)
    result_df = find_near_duplicates(make_documents(spark, texts), block_size=6)
    assert_matches_brute_force(result_df, dict(enumerate(texts)), 80)


def test_clusters_near_identical_texts_without_comparing_blocks(spark, monkeypatch):
    monkeypatch.delattr(near_dedup, "_block_pairs")
    texts = [replace_words(generate_text(300, 6), 1, seed) for seed in range(600)]
    result_df = find_near_duplicates(make_documents(spark, texts), block_size=16)
    assert set(collect_column_by_id(result_df, "component_id").values()) == {0}


def test_blocks_of_one_neighbourhood_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    columns = dict.fromkeys(
        ["blocks", "pivot", "bands", "signature", "text"], F.lit(40)
    )
    members_df = spark.range(4000).selectExpr(
        "id AS doc_id", "id DIV 4000 AS neighbourhood"
    )
    blocks_df = near_dedup._build_single_block_tiles(
        members_df.withColumns(columns).repartition("neighbourhood")
    )
    assert blocks_df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 200, 320])
def test_jaccard_estimate_corrects_for_random_collisions(bits, shared):
    minhash = MinHash(bits=bits)
    indices = np.arange(60)
    texts = [words(404, seed) for seed in indices.tolist()]
    full_signatures, prefix_signatures = (
        minhash.sketch(pa.array([" ".join(text[: count + 4]) for text in texts]))[
            "signature"
        ]
        for count in (400, shared)
    )
    assert len(full_signatures[0].as_py()) == minhash.hashes * bits // 8
    estimates = minhash.estimate(full_signatures, prefix_signatures, indices, indices)
    assert estimates.mean() == pytest.approx(shared / 400, abs=0.025)
