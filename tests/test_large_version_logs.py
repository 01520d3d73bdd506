"""Test that deduplicating large inputs by version shuffles once, unless a hot key causes skew."""

import re

import pytest
from pyspark.sql import DataFrame

from oilwake.operators.ranking import deduplicate_by_version
from tests.builders import values


def get_shuffle_exchanges(df: DataFrame, capsys) -> list[str]:
    df.explain()
    return re.findall(r"\bExchange (.*)", capsys.readouterr().out)


@pytest.mark.parametrize("newest", [True, False])
def test_evenly_distributed_versions_are_shuffled_once(spark, capsys, newest):
    versions = spark.range(400_000).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS version"
    )
    deduplicated_df = deduplicate_by_version(
        versions, ["key"], ["version"], newest, tasks=4
    )
    assert len(get_shuffle_exchanges(deduplicated_df, capsys)) == 1
    assert values(deduplicated_df) == [
        (key or None, 2 * key + newest) for key in range(200_000)
    ]


@pytest.mark.parametrize("hot_key", [-1, None])
def test_hot_key_is_deduplicated_with_salting(spark, capsys, hot_key):
    key_expr = f"if(id < 8000, id div 2, {hot_key or 'NULL'}) AS key"
    versions = spark.range(10_000).selectExpr(key_expr, "nullif(id, 9999) AS version")
    deduplicated_df = deduplicate_by_version(
        versions.union(versions), ["key"], ["version"], tasks=4
    )
    assert any(
        "_heat" in shuffle for shuffle in get_shuffle_exchanges(deduplicated_df, capsys)
    )
    assert values(deduplicated_df) == [
        (hot_key, 9998),
        *((n, 2 * n + 1) for n in range(4000)),
    ]


def test_empty_input_returns_no_rows(spark):
    versions = spark.range(0).selectExpr("id AS key", "id AS version")
    assert deduplicate_by_version(versions, ["key"], ["version"], tasks=4).isEmpty()
