import numpy as np
import pyarrow as pa
import pytest

from oilwake.llm import occurrences
from oilwake.llm.corpus import staged
from oilwake.llm.occurrences import (
    COUNT_FIELDS,
    build_records,
    join_with_earliest,
    match_repeats,
    find_repeated_keys,
)


@pytest.mark.parametrize("across_texts", [False, True])
def test_joins_duplicates_to_earliest_occurrence_and_splits_hot_keys(
    spark, monkeypatch, across_texts
):
    monkeypatch.setattr(occurrences, "_RECORDS_PER_BUCKET", 1000)
    dtype = np.dtype([("key", "i8"), ("doc_id", "i8"), *COUNT_FIELDS])

    def extract(batches):
        for batch in batches:
            yield build_records(
                dtype, key=batch["key"], doc_id=batch["doc_id"], holders=1
            )

    def emit(records, key_stats):
        columns = (
            records["key"],
            records["doc_id"],
            key_stats["doc_id"],
            key_stats["holders"],
        )
        names = ["key", "doc_id", "first", "holders", "together"]
        return pa.record_batch(
            [*map(pa.array, columns), np.full(len(records), len(records))], names
        )

    hot_pairs = [(-7, doc_id) for doc_id in range(-5, 20_000)]
    unique_pairs = [(key, key) for key in range(10, 500)]
    pairs = [(1, 9), (2, 3), *hot_pairs, *unique_pairs, (1, 4), (2, 3)]
    source = spark.createDataFrame(pairs, "key long, doc_id long"), extract, dtype, 4
    schema = "key long, doc_id long, first long, holders long, together long"
    matches = join_with_earliest(
        *source, find_repeated_keys(*source, across_texts), emit, schema
    ).collect()

    expected = [
        *((*pair, -5, len(hot_pairs)) for pair in hot_pairs),
        (1, 4, 4, 2),
        (1, 9, 4, 2),
    ]
    assert sorted(row[:4] for row in matches) == expected + [(2, 3, 3, 2)] * (
        0 if across_texts else 2
    )
    assert max(row.together for row in matches) < len(hot_pairs) / 2


@pytest.mark.parametrize("across_texts", [False, True])
def test_matches_all_repeated_keys_in_one_pass_and_splits_hot_keys(spark, across_texts):
    dtype = np.dtype([("key", "i8"), ("doc_id", "i8"), *COUNT_FIELDS])
    extracted_count = spark.sparkContext.accumulator(0)

    def extract(batches):
        for batch in batches:
            extracted_count.add(len(batch))
            yield build_records(
                dtype, key=batch["key"], doc_id=batch["doc_id"], holders=1
            )

    def emit(records, key_stats):
        columns = (
            records["key"],
            records["doc_id"],
            key_stats["doc_id"],
            key_stats["holders"],
        )
        names = ["key", "doc_id", "first", "holders", "together"]
        return pa.record_batch(
            [*map(pa.array, columns), np.full(len(records), len(records))], names
        )

    hot_pairs = [(-7, doc_id) for doc_id in range(80_000)]
    unique_pairs = [(key, key) for key in range(10, 500)]
    same_doc_pairs = [(2, 3)] * 2 + [(3, 3)] * 20
    # Key 4 is hot only in the first partition, and its earliest document is in the last.
    local_hot_pairs = [(4, doc_id) for doc_id in range(10, 30)]
    pairs = [
        (1, 9),
        *same_doc_pairs,
        *local_hot_pairs,
        *hot_pairs,
        *unique_pairs,
        (1, 4),
        (4, -5),
    ]
    source = spark.createDataFrame(pairs, "key long, doc_id long"), extract, dtype, 4
    schema = "key long, doc_id long, first long, holders long, together long"
    matches = match_repeats(
        *source, emit, schema, lambda df: staged(df, "met"), across_texts
    )
    matches = matches.collect()

    expected = [
        *((*pair, 0, len(hot_pairs)) for pair in hot_pairs),
        (1, 4, 4, 2),
        (1, 9, 4, 2),
    ]
    expected += [(*pair, -5, 21) for pair in [*local_hot_pairs, (4, -5)]]
    expected += (
        []
        if across_texts
        else [(*pair, 3, same_doc_pairs.count(pair)) for pair in same_doc_pairs]
    )
    assert sorted(row[:4] for row in matches) == sorted(expected)
    assert max(row.together for row in matches) < len(hot_pairs) / 2
    assert extracted_count.value == len(pairs)
