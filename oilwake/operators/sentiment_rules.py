"""Headline sentiment with the full rule set of Hutto and Gilbert, "VADER" (ICWSM 2014).

Extends lexicon and negation scoring with capitalisation, degree modifiers, contrastive "but" and
punctuation. Lexicon entries are case-insensitive and may be emoticons, phrases or Japanese words,
so this scorer supports entries such as ``sell-off`` and ``:-)`` that the basic one cannot match.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_finite
from oilwake.functions.text import null_to_empty
from oilwake.operators.columns import empty_table
from oilwake.operators.partitions import partition_by_size
from oilwake.operators.sentiment import NEGATION_FACTOR, Scorer, normalise_valence
from oilwake.schemas import SENTIMENT_MODIFIERS

# The model's empirical constants.
DEGREE_STEP = 0.293
DEGREE_BY_DISTANCE = (1.0, 0.95, 0.9)
CAPITALS_STEP = 0.733
NEVER_SO_FACTOR = 1.25
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EXCLAMATION_STEP, MAX_EXCLAMATIONS = 0.292, 4
QUESTION_STEP, MANY_QUESTIONS = 0.18, 0.96

# Words that strengthen, weaken or negate what follows. Contractions ending in n't also negate.
BOOSTERS = """
    absolutely amazingly completely considerably decidedly deeply enormously entirely especially
    exceptionally extremely fully greatly highly hugely incredibly intensely more most particularly
    quite really remarkably sharply so substantially thoroughly totally tremendously unusually
    utterly very
""".split()
DAMPENERS = """
    almost barely hardly less little marginally mildly modestly occasionally partly scarcely
    slightly somewhat
""".split()
NEGATORS = """
    cannot despite neither never no none nor not nothing nowhere rarely seldom without
""".split()

# Every token is sorted twice with its context, which takes hundreds of times its on-disk size.
STORY_BYTES_PER_TASK = 1 << 20

# An emoticon, a pictograph, one Japanese character (the script has no spaces), or a word.
_JAPANESE = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_TOKEN = (
    r"[:;=]-?[()DP](?![\p{L}\p{N}])"
    rf"|[\p{{So}}{_JAPANESE}]"
    rf"|[\p{{L}}\p{{N}}&&[^{_JAPANESE}]]+(?:(?<=[nN])'[tT])?"
)


def make_rule_scorer(modifiers: DataFrame | None = None) -> Scorer:
    """Wrap ``score_with_rules`` as a scorer for news ingestion, preserving the story columns."""

    def score_stories(stories: DataFrame, lexicon: DataFrame) -> DataFrame:
        return stories.join(score_with_rules(stories, lexicon, modifiers), "id")

    return score_stories


def score_with_rules(
    stories: DataFrame, lexicon: DataFrame, modifiers: DataFrame | None = None
) -> DataFrame:
    """Return ``hits``, ``sentiment`` in [-1, 1] and polarity proportions for each story ``id``.

    ``positive``, ``negative`` and ``neutral`` are proportions of the title and sum to 1. A title
    without words is fully neutral. ``modifiers`` lists words and phrases, as ``token``, with the
    ``boost`` they add to what follows and the ``factor`` they scale it by. The longest match is
    used, and these custom modifiers take precedence over the built-in lists.
    """
    if modifiers is None:
        modifiers = empty_table(stories.sparkSession, SENTIMENT_MODIFIERS)
    lexicon_entries = _tokenise_lexicon(lexicon)
    titles = partition_by_size(
        stories.select("id", "title"), "id", STORY_BYTES_PER_TASK
    )
    tokens = _with_lookahead_tokens(_tokens_in_context(titles), lexicon_entries)
    token_score = F.col("worth")
    emphasis = F.col("emphasis")
    valence_sum = F.col("total")
    weights = {
        "positive": F.col("for") + F.when(valence_sum > 0, emphasis).otherwise(0),
        "negative": F.col("against") + F.when(valence_sum < 0, emphasis).otherwise(0),
        "neutral": F.col("plain"),
    }
    total_weight = sum(weights.values())
    return (
        _longest_matches(_with_listed_modifiers(tokens, modifiers), lexicon_entries)
        .withColumn("worth", _adjusted_valence())
        .groupBy("id", "emphasis")
        .agg(
            F.count(token_score).cast("int").alias("hits"),
            F.round(F.coalesce(F.sum(token_score), F.lit(0.0)), 12).alias("total"),
            F.sum(F.when(token_score > 0, token_score + 1).otherwise(0.0)).alias("for"),
            F.sum(F.when(token_score < 0, 1 - token_score).otherwise(0.0)).alias(
                "against"
            ),
            F.count_if(F.coalesce(token_score, F.lit(0)) == 0).alias("plain"),
        )
        .select(
            "id",
            "hits",
            normalise_valence(valence_sum + F.signum(valence_sum) * emphasis).alias(
                "sentiment"
            ),
            *((weight / total_weight).alias(name) for name, weight in weights.items()),
        )
    )


def _tokenise(text_column: str) -> Column:
    return F.regexp_extract_all(
        F.translate(null_to_empty(text_column), "’", "'"), F.lit(_TOKEN), 0
    )


def _lowercase_tokens(tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.lower(token))


def _tokenise_lexicon(lexicon: DataFrame) -> DataFrame:
    """Tokenise lexicon entries, average duplicates and add ``first_token`` as the join key."""
    return (
        lexicon.filter(is_finite("valence"))
        .groupBy(_lowercase_tokens(_tokenise("token")).alias("phrase"))
        .agg(F.avg("valence").alias("valence"))
        .withColumn("first_token", F.get("phrase", 0))
    )


def _tokens_in_context(stories: DataFrame) -> DataFrame:
    """Explode titles into one row per token, with title-level features and preceding tokens."""
    index = F.col("index")
    title = null_to_empty("title")
    distances = range(len(DEGREE_BY_DISTANCE) + 1)
    # All-caps tokens add emphasis only in a mixed-case title.
    all_caps_flags = (
        F.get("tokens", index - d).rlike(r"\A\P{Ll}*\p{Lu}\z") for d in distances
    )
    exclamation_count = F.least(
        F.regexp_count(title, F.lit("!")), F.lit(MAX_EXCLAMATIONS)
    )
    question_count = F.regexp_count(title, F.lit(r"\?"))
    question_boost = F.when(question_count > 3, MANY_QUESTIONS).when(
        question_count > 1, question_count * QUESTION_STEP
    )
    return (
        stories.select(
            "id",
            _tokenise("title").alias("tokens"),
            title.rlike(r"\p{Ll}").alias("mixed_case"),
            (
                exclamation_count * EXCLAMATION_STEP + question_boost.otherwise(0.0)
            ).alias("emphasis"),
        )
        .withColumn("words", _lowercase_tokens(F.col("tokens")))
        .withColumn("but_index", F.array_position("words", "but") - 1)
        .select("*", F.posexplode_outer("words").alias("index", "word"))
        .select(
            "id",
            "index",
            "emphasis",
            "but_index",
            "words",
            *(F.get("words", index - d).alias(f"word{d}") for d in distances),
            *(
                (F.col("mixed_case") & is_all_caps).alias(f"shouted{d}")
                for d, is_all_caps in enumerate(all_caps_flags)
            ),
        )
    )


def _with_listed_modifiers(tokens: DataFrame, modifiers: DataFrame) -> DataFrame:
    """Add ``listed<N>`` columns with the effect of the custom modifier N tokens back, if any.

    A phrase takes effect at its last token, and its other tokens have no effect. All of them are
    flagged ``in_phrase``, since they have no valence of their own within the phrase.
    """
    boost = F.avg("boost").alias("boost")
    factor = F.avg("factor").alias("factor")
    modifier_entries = (
        modifiers.filter(is_finite("boost") & is_finite("factor"))
        .groupBy(_lowercase_tokens(_tokenise("token")).alias("wording"))
        .agg(F.struct(boost, factor).alias("effect"))
        .withColumn("last_token", F.try_element_at("wording", F.lit(-1)))
    )
    max_length = F.coalesce(
        modifier_entries.select(F.max(F.size("wording"))).scalar(), F.lit(1)
    )
    index = F.col("index")
    length = F.array_size("wording")
    lookbehind_length = F.least(max_length, index + 1)
    lookbehind_tokens = F.reverse(
        F.slice("words", index + 2 - lookbehind_length, lookbehind_length)
    )
    is_match_end = (F.col("word0") == F.col("last_token")) & (
        F.slice("behind", 1, length) == F.reverse("wording")
    )
    reverse_window = Window.partitionBy("id").orderBy(index.desc(), length.desc())
    later_tokens_window = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    is_inside_phrase = F.min(index - length).over(later_tokens_window) < index
    no_effect = F.struct(F.lit(0.0).alias("boost"), F.lit(1.0).alias("factor"))
    distances = range(1, len(DEGREE_BY_DISTANCE) + 1)
    return (
        tokens.withColumn("behind", lookbehind_tokens)
        .drop("words")
        .join(modifier_entries, is_match_end, "left")
        .withColumn(
            "is_longest", ~F.lag(index, 1, -1).over(reverse_window).eqNullSafe(index)
        )
        .filter("is_longest")
        .withColumn(
            "in_phrase", F.coalesce(is_inside_phrase | (length > 1), F.lit(False))
        )
        .withColumn(
            "effect", F.when(is_inside_phrase, no_effect).otherwise(F.col("effect"))
        )
        .withColumns(
            {f"listed{d}": F.lead("effect", d).over(reverse_window) for d in distances}
        )
    )


def _with_lookahead_tokens(tokens: DataFrame, lexicon_entries: DataFrame) -> DataFrame:
    max_length = F.coalesce(
        lexicon_entries.select(F.max(F.size("phrase"))).scalar(), F.lit(1)
    )
    return tokens.withColumn("ahead", F.slice("words", F.col("index") + 1, max_length))


def _longest_matches(tokens: DataFrame, lexicon_entries: DataFrame) -> DataFrame:
    """Assign each token the ``valence`` of the longest lexicon entry that starts at it, if any.

    Tokens inside an earlier match are dropped. A "no" right before a match acts only as a negator.
    """
    length = F.array_size("phrase")
    is_match_start = (F.col("word0") == F.col("first_token")) & (
        F.slice("ahead", 1, length) == F.col("phrase")
    )
    title_window = Window.partitionBy("id").orderBy("index", length.desc())
    preceding_window = title_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_match_end = F.max(F.col("index") + length).over(preceding_window)
    is_negator_only = (F.col("word0") == "no") & F.lead("valence").over(
        title_window
    ).isNotNull()
    return (
        tokens.join(lexicon_entries, is_match_start & ~F.col("in_phrase"), "left")
        .withColumn("reached", previous_match_end)
        .filter(F.col("reached").isNull() | (F.col("index") >= F.col("reached")))
        .withColumn("valence", F.when(~is_negator_only, F.col("valence")))
    )


def _adjusted_valence() -> Column:
    """Adjust a match's valence for capitalisation, degree modifiers, negation and contrast."""
    valence = F.col("valence")
    index = F.col("index")
    but_index = F.col("but_index")
    distances = range(1, len(DEGREE_BY_DISTANCE) + 1)
    degree_boost = sum(
        _degree_boost(d) * weight for d, weight in zip(distances, DEGREE_BY_DISTANCE)
    )
    magnitude = F.greatest(
        F.abs(valence) + _capitals_boost(0) + degree_boost, F.lit(0.0)
    )
    negation = functools.reduce(operator.mul, map(_negation_factor, distances))
    contrast = (
        F.when(but_index < 0, 1.0)
        .when(index < but_index, BEFORE_BUT)
        .otherwise(AFTER_BUT)
    )
    return F.signum(valence) * magnitude * negation * contrast


def _capitals_boost(distance: int) -> Column:
    return F.when(F.col(f"shouted{distance}"), CAPITALS_STEP).otherwise(0.0)


def _degree_boost(distance: int) -> Column:
    word = F.col(f"word{distance}")
    default_boost = F.when(word.isin(BOOSTERS), DEGREE_STEP).when(
        word.isin(DAMPENERS), -DEGREE_STEP
    )
    boost = F.coalesce(f"listed{distance}.boost", default_boost, F.lit(0.0))
    return boost + F.signum(boost) * _capitals_boost(distance)


def _negation_factor(distance: int) -> Column:
    """Return the negation factor of the word ``distance`` tokens back; some idioms are exempt."""
    word = F.col(f"word{distance}")
    next_word = F.col(f"word{distance - 1}")
    is_negator = word.isin(NEGATORS) | word.endswith("n't")
    if distance == 1:
        is_negator |= (word == "least") & ~null_to_empty("word2").isin("at", "very")
    default_factor = (
        F.when((word == "never") & next_word.isin("so", "this"), NEVER_SO_FACTOR)
        .when((word == "without") & (next_word == "doubt"), 1.0)
        .when(is_negator, NEGATION_FACTOR)
    )
    return F.coalesce(f"listed{distance}.factor", default_factor, F.lit(1.0))
