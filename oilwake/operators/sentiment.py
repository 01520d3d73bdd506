"""Lexicon-based headline sentiment with negation, following Hutto and Gilbert (ICWSM 2014)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_finite
from oilwake.functions.text import words
from oilwake.markets import WATCHED_KEYWORDS
from oilwake.operators.news import filter_by_keywords, with_publication_day

# Constants from the published model: the valence multiplier for a negator within three words, the
# constant that normalises a sum to [-1, 1], and the threshold for a positive or negative score.
NEGATORS = ("not", "no", "never")
NEGATION_REACH = 3
NEGATION_FACTOR = -0.74
NORMALISATION = 15
NEUTRAL_BAND = 0.05

# Takes stories and a lexicon, and adds ``sentiment``.
Scorer = Callable[[DataFrame, DataFrame], DataFrame]


def normalise_valence(valence_sum: Column) -> Column:
    """Normalise a sum of valences to [-1, 1]."""
    return valence_sum / F.sqrt(valence_sum * valence_sum + NORMALISATION)


def with_sentiment(
    stories: DataFrame, lexicon: DataFrame, key: Sequence[str] = ("id",)
) -> DataFrame:
    """Add ``hits``, the number of lexicon matches in ``title``, and ``sentiment`` in [-1, 1].

    ``key`` identifies a story. Words are joined to the lexicon and aggregated by that key, which
    needs no shuffle when the stories were just deduplicated by it.
    """
    passthrough_columns = [name for name in stories.columns if name not in key]
    index = F.col("_index")
    preceding_words = (
        F.get("_words", index - distance) for distance in range(1, NEGATION_REACH + 1)
    )
    is_negated = F.greatest(*(word.isin(*NEGATORS) for word in preceding_words))
    # Keep non-key columns only on the first word's row, so a long title is not copied per word.
    is_first_word = F.coalesce(index, F.lit(0)) == 0
    valences = lexicon.filter(is_finite("valence")).select(
        F.col("token").alias("_word"), F.col("valence").alias("_valence")
    )
    valence_sum = F.coalesce(F.sum(F.col("_valence") * F.col("_factor")), F.lit(0.0))
    return (
        stories.withColumn("_words", words("title"))
        .select("*", F.posexplode_outer("_words").alias("_index", "_word"))
        .select(
            *key,
            *(
                F.when(is_first_word, F.col(name)).alias(name)
                for name in passthrough_columns
            ),
            "_word",
            F.when(is_negated, NEGATION_FACTOR).otherwise(1.0).alias("_factor"),
        )
        .join(valences, "_word", "left")
        .groupBy(*key)
        .agg(
            *(
                F.first(name, ignorenulls=True).alias(name)
                for name in passthrough_columns
            ),
            F.count("_valence").cast("int").alias("hits"),
            normalise_valence(valence_sum).alias("sentiment"),
        )
    )


def news_events(
    stories: DataFrame,
    lexicon: DataFrame,
    keywords: Sequence[str] = WATCHED_KEYWORDS,
    scorer: Scorer = with_sentiment,
) -> DataFrame:
    """Return the stories that mention a keyword, with their ``keywords`` and ``sentiment``."""
    return scorer(filter_by_keywords(stories, keywords), lexicon)


def sentiment_as_decimal() -> Column:
    """Cast ``sentiment`` to decimal so that sums are order-independent and exactly reproducible."""
    return F.col("sentiment").try_cast("decimal(18, 17)")


def daily_sentiment(events: DataFrame) -> DataFrame:
    """Compute mean sentiment and total, positive and negative counts per UTC publication day."""
    sentiment = F.col("sentiment")
    mean_sentiment = F.avg(sentiment_as_decimal()).cast("double")
    return (
        with_publication_day(events)
        .groupBy("date")
        .agg(
            F.count("*").alias("stories"),
            mean_sentiment.alias("mean_sentiment"),
            F.count_if(sentiment >= NEUTRAL_BAND).alias("positive"),
            F.count_if(sentiment <= -NEUTRAL_BAND).alias("negative"),
        )
    )
