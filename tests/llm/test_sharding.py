import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oilwake.llm import queries
from oilwake.llm.sharding import assign_shards, permute, write_shards
from tests.llm.builders import collect_by_id, make_documents, sample


def assert_shards_balanced_and_contiguous(rows: list[dict], num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("count", [1, 2, 5, 100, 101, 5000])
def test_permutation_is_bijective(spark, count):
    positions = (
        spark.range(count).select(permute(F.col("id"), count)).toArrow()[0].to_numpy()
    )
    assert sorted(positions) == list(range(count))
    assert count < 5000 or abs(np.corrcoef(positions, range(count))[0, 1]) < 0.05


def test_permutation_supports_a_trillion_rows(spark):
    count = 10**12 + 1
    positions = (
        spark.range(count - 500, count).select(permute(F.col("id"), count)).toArrow()[0]
    )
    assert len(set(positions.to_pylist())) == 500 and max(positions.to_pylist()) < count


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    df = make_documents(
        spark, ["same"] * 300, range(-(10**15), 10**15, 10**15 // 150 + 1)
    )
    assignments = collect_by_id(assign_shards(df, 7))
    assert assignments == collect_by_id(assign_shards(df.repartition(11), 7))
    assert assignments != collect_by_id(assign_shards(df, 7, seed=1))


def test_null_and_duplicate_ids_get_distinct_slots(spark):
    df = make_documents(
        spark, ["a", "a", "b", None, "", "c", "c"], [1, 1, 1, 2, None, None, None]
    )
    assignments = assign_shards(df, 3).toArrow().to_pylist()
    assert len(assignments) == 7
    assert_shards_balanced_and_contiguous(assignments, 3)


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    write_shards(
        make_documents(spark, [str(n) for n in range(90)]), str(tmp_path / "out"), 4
    )
    texts = []
    for shard in range(4):
        table = pq.read_table(
            sorted((tmp_path / f"out/shard={shard}").glob("*.parquet"))
        )
        assert table["slot"].to_pylist() == list(range(len(table)))
        texts += table["text"].to_pylist()
    assert sorted(map(int, texts)) == list(range(90))


def test_query_returns_shard_size_and_checksum_for_every_document(spark, data_dir):
    assignments = collect_by_id(queries.sharding(spark, data_dir))
    assert_shards_balanced_and_contiguous(list(assignments.values()), 40)
    assert {n: (row["size"], row["text_crc32"]) for n, row in assignments.items()} == {
        n: (len(t.encode()) + 16, zlib.crc32(t.encode()))
        for n, t in sample(data_dir).items()
    }
