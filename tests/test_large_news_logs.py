"""Test that news scoring adds tasks as the feed log grows, keeping partition sizes bounded."""

from pyspark.sql import functions as F

from oilwake.operators.news import deduplicate_headlines
from oilwake.operators.sentiment import news_events
from oilwake.schemas import LEXICON
from tests.builders import make_df_from_padded_files, table, values


def test_headline_deduplication_and_scoring_keep_partition_sizes_bounded(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "1"})
    # Skewed synthetic data: half of the rows share one story ID, and all other IDs appear twice.
    story_id_expr = "if(id < 20000, string(id div 2), 'rolling') AS id"
    entry_exprs = "id AS entry_id", "timestamp_seconds(50000 - id) AS fetched_at"
    headlines = make_df_from_padded_files(
        spark, tmp_path, 40_000, *entry_exprs, "'Oil up' AS title", story_id_expr
    )
    lexicon = F.broadcast(table(spark, LEXICON, [{"token": "up", "valence": 1.0}]))
    events = news_events(deduplicate_headlines(headlines), lexicon)
    earliest_entry_ids = {str(n): 2 * n + 1 for n in range(10_000)} | {
        "rolling": 39_999
    }
    assert values(events, "id", "entry_id") == sorted(earliest_entry_ids.items())
    assert max(values(events.groupBy(F.spark_partition_id()).count(), "count")) < 2500
