"""Headline deduplication, keyword matching and term frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.dates import utc_day
from oilwake.functions.text import string_array_literal, words
from oilwake.markets import WATCHED_KEYWORDS
from oilwake.operators.ranking import deduplicate_by_version

# Sorting ascending by these columns puts a story's first-seen record first.
FIRST_SEEN_ORDER = ("fetched_at", "entry_id")


def deduplicate_headlines(headlines: DataFrame) -> DataFrame:
    """Keep the first-seen record for each story, ignoring later edits."""
    return deduplicate_by_version(headlines, ["id"], FIRST_SEEN_ORDER, newest=False)


def matched_keywords(keywords: Sequence[str] = WATCHED_KEYWORDS) -> Column:
    """Return case-insensitive, whole-word keyword matches in ``title``, lower-cased and sorted."""
    return F.sort_array(
        F.array_intersect(
            words("title"), string_array_literal(map(str.lower, keywords))
        )
    )


def filter_by_keywords(
    stories: DataFrame, keywords: Sequence[str] = WATCHED_KEYWORDS
) -> DataFrame:
    """Keep stories that mention a keyword and add the matches as ``keywords``."""
    return stories.withColumn("keywords", matched_keywords(keywords)).filter(
        F.size("keywords") > 0
    )


def with_publication_day(stories: DataFrame) -> DataFrame:
    """Add the UTC publication day as ``date``, dropping stories with no publication time."""
    return stories.filter(F.col("published").isNotNull()).withColumn(
        "date", utc_day("published")
    )


def keyword_bursts(
    matches: DataFrame, baseline_days: int = 28, factor: int = 3, min_stories: int = 5
) -> DataFrame:
    """Count stories per keyword and day, flagging at least ``factor`` times the trailing daily mean."""
    baseline_window = (
        Window.partitionBy("keyword")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    story_count = F.col("stories")
    trailing_count = F.col("recent")
    is_burst = (story_count >= min_stories) & (
        story_count * baseline_days >= trailing_count * factor
    )
    return (
        with_publication_day(matches)
        .select(F.explode("keywords").alias("keyword"), "date")
        .groupBy("keyword", "date")
        .agg(F.count("*").alias("stories"))
        .withColumn(
            "recent", F.coalesce(F.sum(story_count).over(baseline_window), F.lit(0))
        )
        .withColumns({"baseline": trailing_count / baseline_days, "is_burst": is_burst})
        .drop("recent")
    )


def frequent_words(
    matches: DataFrame,
    lexicon: DataFrame,
    min_share: float = 0.005,
    keywords: Sequence[str] = WATCHED_KEYWORDS,
) -> DataFrame:
    """Return title words with a relative frequency of at least ``min_share``.

    Keywords and lexicon words are excluded before counting. Partial aggregation keeps the shuffle
    small enough to use exact counts instead of an approximate sketch.
    """
    counts = (
        matches.select(F.explode(words("title")).alias("word"))
        .filter(~F.col("word").isin(*map(str.lower, keywords)))
        .join(lexicon.select(F.col("token").alias("word")), "word", "left_anti")
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
    total = counts.select(F.sum("occurrences")).scalar()
    return counts.filter(F.col("occurrences") / total >= min_share)
