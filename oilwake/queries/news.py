"""Keyword and sentiment queries over the feed reader's log."""

from pyspark.sql import DataFrame, SparkSession

from oilwake.operators import feeds, news
from oilwake.operators.sentiment import with_sentiment
from oilwake.operators.sentiment_rules import score_with_rules
from oilwake.queries.inputs import Inputs
from oilwake.schemas import LEXICON, PAYLOADS, SENTIMENT_MODIFIERS
from oilwake.sources.responses import filter_by_kind
from oilwake.sources.rss import parse_rss


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stories that mention a tracked keyword, along with the matched keywords."""
    matches = news.filter_by_keywords(Inputs(spark, data_dir).stories())
    return matches.select("id", "published", "source", "title", "keywords")


def headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each story's sentiment from -1 to 1 using the lexicon and negation handling."""
    inputs = Inputs(spark, data_dir)
    return with_sentiment(inputs.stories(), inputs.read(LEXICON)).select(
        "id", "hits", "sentiment"
    )


def headline_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score story sentiment with phrase, capitalisation, degree, contrast and punctuation rules."""
    inputs = Inputs(spark, data_dir)
    modifiers = inputs.read_or_empty(SENTIMENT_MODIFIERS)
    return score_with_rules(inputs.stories(), inputs.read(LEXICON), modifiers)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily market-wide sentiment from stories that mention a tracked keyword."""
    return Inputs(spark, data_dir).daily_sentiment()


def keyword_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stories per keyword and day, flagging counts of at least 3x the four-week mean."""
    return news.keyword_bursts(keyword_filter(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that co-occur most with the keywords, as keyword or lexicon candidates."""
    inputs = Inputs(spark, data_dir)
    return news.frequent_words(
        news.filter_by_keywords(inputs.stories()), inputs.read(LEXICON)
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unsuccessful polls, possible coverage gaps and latency per feed and day."""
    payloads = Inputs(spark, data_dir).read(PAYLOADS)
    return feeds.feed_health(
        filter_by_kind(payloads, "rss"), parse_rss(payloads).reported_rows()
    )
