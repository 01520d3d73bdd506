"""Tests for keyword matching and sentiment scoring, using synthetic headlines and lexicon data."""

import math

import pytest

from oilwake.operators import news
from oilwake.operators.sentiment import daily_sentiment, news_events, with_sentiment
from oilwake.operators.sentiment_rules import score_with_rules
from oilwake.schemas import HEADLINES, LEXICON, SENTIMENT_MODIFIERS
from tests.builders import NAN, at, day, make_headline, table, values

VALENCES = {"good": 2.0, "crisis": -3.0, "no": -1.0, "broken": NAN, "sell": -0.5}
SPECIAL_VALENCES = {"Rally": 1.0, "sell-off": -2.0, ":-)": 1.5, "急落": -2.5}


@pytest.fixture
def lexicon(spark):
    return table(spark, LEXICON, list((VALENCES | SPECIAL_VALENCES).items()))


def story_id(title: str | None) -> str:
    return str(title)[:40]


def stories(spark, titles):
    rows = [
        make_headline(i, story_id(title), title, at(1))
        for i, title in enumerate(titles)
    ]
    return table(spark, HEADLINES, rows)


def approx_normalised_scores(valence_sums: dict) -> dict:
    return pytest.approx(
        {
            story_id(title): s / math.sqrt(s * s + 15)
            for title, s in valence_sums.items()
        }
    )


def test_keywords_match_whole_words_case_insensitively(spark):
    titles = [
        "OPEC+ and oil-linked Oil",
        "Iranian turmoil",
        "ＯＩＬ",
        "原油oil",
        "",
        None,
    ]
    assert values(news.filter_by_keywords(stories(spark, titles)), "keywords") == [
        ["oil", "opec"]
    ]
    assert news.filter_by_keywords(stories(spark, titles), ["Turmoil"]).count() == 1


def test_basic_sentiment_sums_valences_with_three_word_negation_window(spark, lexicon):
    expected_sums = {
        "GOOD, good crisis": 1,
        "not... all that good": -1.48,
        "not at all that good": 2,
        "never not good": -1.48,
        "no crisis": -1 + 2.22,
        "broken Rally": 0,
        "filler " * 50_000 + "good": 2,
        None: 0,
    }
    scored = with_sentiment(stories(spark, expected_sums), lexicon)
    assert dict(values(scored, "id", "sentiment")) == approx_normalised_scores(
        expected_sums
    )
    assert values(scored, "hits") == [0, 0, 1, 1, 1, 1, 2, 3]


def test_rule_based_sentiment_applies_each_published_rule(spark, lexicon):
    expected_sums = {
        "a good day": 2,
        "a GOOD day": 2 + 0.733,
        "A GOOD DAY": 2,
        "very good": 2 + 0.293,
        "a VERY good day": 2 + 0.293 + 0.733,
        "slightly deeper crisis": -3 + 0.293 * 0.95,
        "isn’t good": 2 * -0.74,
        "never so good": (2 + 0.293) * 1.25,
        "without doubt good": 2,
        "least good": 2 * -0.74,
        "at least good": 2,
        "no crisis": -3 * -0.74,
        "good but crisis": 2 * 0.5 - 3 * 1.5,
        "crisis!!!!!!": -3 - 4 * 0.292,
        "good??": 2 + 2 * 0.18,
        "calm!": 0,
        "rally :-)": 1 + 1.5,
        "a sell-off, then sell": -2 - 0.5,
        "原油が急落した": -2.5,
        None: 0,
    }
    scored = score_with_rules(stories(spark, expected_sums), lexicon)
    proportions = {
        row[0]: row[1:]
        for row in values(scored, "id", "positive", "negative", "neutral")
    }
    assert dict(values(scored, "id", "sentiment")) == approx_normalised_scores(
        expected_sums
    )
    assert proportions["a good day"] == pytest.approx((0.6, 0, 0.4))
    assert proportions["None"] == (0, 0, 1)


def test_longest_custom_modifier_overrides_shorter_matches_and_defaults(spark, lexicon):
    modifier_rows = [
        ("a little", -0.5, 1.0),
        ("a little too", 0.5, 1.0),
        ("too", 9.0, 1.0),
    ]
    modifier_rows += [
        ("by no means", 0.0, -1.0),
        ("not only", 0.0, 1.0),
        ("very", 1.0, 1.0),
    ]
    expected_sums = {
        "a little good": 1.5,
        "a little too good": 2.5,
        "not only good": 2,
        "not good": 2 * -0.74,
        "very good": 3,
        "by no means good": -2,
    }
    modifiers = table(spark, SENTIMENT_MODIFIERS, modifier_rows)
    scored = score_with_rules(stories(spark, expected_sums), lexicon, modifiers)
    assert dict(values(scored, "id", "sentiment")) == approx_normalised_scores(
        expected_sums
    )


def test_daily_sentiment_aggregates_first_seen_headlines_by_utc_date(spark, lexicon):
    rows = [
        make_headline(1, "late", "oil good", at(1, hour=0), fetched=at(30)),
        make_headline(3, "edited", "oil flat", at(1, hour=23.9)),
        make_headline(2, "edited", "oil crisis", at(1, hour=23.9), fetched=at(2)),
        make_headline(4, "off topic", "tin crisis", at(1)),
        make_headline(5, "undated", "oil crisis", None, fetched=at(1)),
    ]
    events = news_events(
        news.deduplicate_headlines(table(spark, HEADLINES, rows * 2)), lexicon
    )
    assert values(daily_sentiment(events)) == [
        (day(1), 2, pytest.approx(1 / math.sqrt(19)), 1, 0)
    ]


def test_daily_mean_sentiment_is_independent_of_row_order(spark):
    rows = [(at(1), math.sin(i)) for i in range(500)]
    events = table(spark, "published timestamp, sentiment double", rows)
    assert values(daily_sentiment(events.repartition(7))) == values(
        daily_sentiment(events)
    )


def test_keyword_burst_baseline_uses_preceding_calendar_days(spark):
    daily_counts = {1: 5, 2: 4, 3: 13, 5: 20}
    rows = [
        make_headline(0, "", "oil", at(n))
        for n, count in daily_counts.items()
        for _ in range(count)
    ]
    matches = news.filter_by_keywords(table(spark, HEADLINES, rows))
    bursts = news.keyword_bursts(matches, baseline_days=2)
    assert values(bursts, "date", "baseline", "is_burst") == [
        (day(1), 0.0, True),
        (day(2), 2.5, False),
        (day(3), 4.5, False),
        (day(5), 6.5, True),
    ]


def test_frequent_words_exclude_keywords_and_lexicon_terms(spark, lexicon):
    titles = ["Oil good for Tankers", "oil tankers idle"]
    result = news.frequent_words(stories(spark, titles), lexicon, min_share=0.5)
    assert values(result) == [("tankers", 2)]
