"""Tests for cluster execution: query plans, data skew, task retries and the checkpoint directory."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from oilwake.operators.news import deduplicate_headlines
from oilwake.operators.ranking import with_rank
from oilwake.queries.catalogue import all_queries
from oilwake.schemas import HEADLINES, PRICE_BARS, TableSpec
from oilwake.sources.price_bars import ingest_prices
from oilwake.workspace import CHECKPOINT_SETTING, new_scratch_path, get_checkpoint_dir
from tests.builders import at, make_price_bar, make_headline, table, values


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_partial_deduplication_runs_before_shuffle(spark, plan_of):
    downloads = table(spark, PRICE_BARS, [make_price_bar("AAA", 1, 1.0)] * 2)
    headlines = table(spark, HEADLINES, [make_headline(1, "story", "oil", at(1))] * 2)
    for deduplicated in (ingest_prices(downloads), deduplicate_headlines(headlines)):
        before_shuffle = plan_of(deduplicated).partition("Exchange ")[2]
        assert re.search("WindowGroupLimit .* Partial", before_shuffle)


def test_universe_filter_applies_to_both_layouts_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(all_queries()["prices_for_universe"](spark, data_dir))
    after_shuffle, before_shuffle = re.split(r"\bExchange ", plan)
    assert (
        "Join" not in after_shuffle
        and len(re.findall("BroadcastHashJoin .* LeftSemi", before_shuffle)) == 2
    )


def test_skewed_ticker_deduplication_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [make_price_bar("HOT", n % 800, 1.0, fetch_id=n) for n in range(8_000)]
    bars = ingest_prices(table(spark, PRICE_BARS, rows))
    partition_sizes = values(bars.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 200


def test_task_retries_do_not_lose_or_duplicate_rows(spark, store):
    if "," not in spark.sparkContext.master:
        pytest.skip("a session that does not retry tasks was already running")

    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Simulated loss of an executor")

    def inject_task_failure(df):
        return df.mapInArrow(fail_on_first_attempt, df.schema)

    ranks = store.table(
        TableSpec("ranks", {"rank": "int", "id": "bigint"}, key=("rank",))
    )
    input_df = spark.range(50_000, numPartitions=3).withColumn("market", F.lit("US"))

    ranks.upsert(
        inject_task_failure(
            with_rank(inject_task_failure(input_df), ["market"], ["id"])
        )
    )

    assert values(ranks.read()) == [(i + 1, i) for i in range(50_000)]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
