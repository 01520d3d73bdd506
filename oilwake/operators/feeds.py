"""News feed health metrics: polling gaps and ingestion latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.functions.dates import utc_day
from oilwake.operators.columns import union_relaxed
from oilwake.operators.ranking import exact_median, with_rank
from oilwake.sources.rss import first_seen

_FEED_DAY_KEY = ["source", "date"]


def feed_health(
    polls: DataFrame, items: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute health metrics per ``source`` and UTC day from ``polls`` and their parsed ``items``.

    Consecutive polls normally overlap. A poll that shares no items with the feed's previous
    non-empty poll counts as a gap, since stories may have been missed. A new item's delay is the
    number of seconds from publication to first fetch.
    """
    fetch_date = utc_day("fetched_at").alias("date")
    non_empty_polls = items.select("source", "fetched_at", "payload_id").distinct()
    ranked_polls = with_rank(non_empty_polls, ["source"], ["fetched_at", "payload_id"])
    poll_items = (
        items.select("payload_id", "id").distinct().join(ranked_polls, "payload_id")
    )
    previous_items = poll_items.select(
        "source", (F.col("rank") + 1).alias("rank"), "id"
    )
    overlapping = poll_items.join(
        previous_items, previous_items.columns, "left_semi"
    ).select("payload_id")
    gaps = ranked_polls.filter(F.col("rank") > 1).join(
        overlapping.distinct(), "payload_id", "left_anti"
    )

    delay = (F.unix_micros("fetched_at") - F.unix_micros("published")) / 1e6
    new_items = first_seen(items).select("source", fetch_date, delay.alias("delay"))
    polls_by_metric = {"poll": polls, "filled": ranked_polls, "gap": gaps}
    facts = [
        df.select("source", fetch_date, F.lit(1).alias(name))
        for name, df in polls_by_metric.items()
    ]
    facts += [
        new_items.withColumn("new", F.lit(1)),
        exact_median(new_items, _FEED_DAY_KEY, "delay", "median"),
    ]
    return (
        union_relaxed(facts)
        .groupBy(*_FEED_DAY_KEY)
        .agg(
            F.count("poll").alias("polls"),
            (F.count("poll") - F.count("filled")).alias("empty_polls"),
            F.count("gap").alias("gaps"),
            F.count("new").alias("new_items"),
            F.max("median").alias("median_delay"),
            F.count_if(F.col("delay") >= late_after.total_seconds()).alias(
                "late_items"
            ),
        )
    )
