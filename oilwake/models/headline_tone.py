"""Headline tone classifier, trained on manual labels to cover wording missing from lexicons."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.functions.text import words
from oilwake.operators.broadcasts import broadcast_if_small
from oilwake.operators.sentiment import NEGATION_REACH, NEGATORS
from oilwake.workspace import materialise

# Listed in tie-breaking order.
TONES = {"neutral": 0, "positive": 1, "negative": -1}


def predict_tone(
    stories: DataFrame, cutoff: datetime, smoothing: float = 1.0
) -> DataFrame:
    """Return the ``predicted`` tone (-1, 0 or 1) of each story published at or after ``cutoff``.

    A naive Bayes model is trained on the titles of earlier stories with a ``label``. Training is
    one aggregation and prediction is one join, so the model scales to any vocabulary size.
    """
    label = F.col("label")
    labelled = stories.filter(
        (F.col("published") < cutoff) & label.isin(*TONES.values())
    )
    count_exprs = (
        F.count_if(label == tone).alias(name) for name, tone in TONES.items()
    )
    term_counts = materialise(
        _extract_ngrams(labelled).groupBy("term").agg(*count_exprs)
    )
    vocab_size, *totals = term_counts.agg(F.count("*"), *map(F.sum, TONES)).first()
    log_likelihoods = term_counts.select(
        "term",
        *(
            F.log(
                (F.col(name) + smoothing) / ((total or 0) + smoothing * vocab_size)
            ).alias(name)
            for name, total in zip(TONES, totals)
        ),
    )
    scores = F.array(
        *(F.round(F.coalesce(F.sum(name), F.lit(0.0)), 9) for name in TONES)
    )
    best_index = F.array_position(scores, F.array_max(scores)).cast("int")
    stories_to_score = stories.filter(F.col("published") >= cutoff)
    return (
        _extract_ngrams(stories_to_score)
        .join(broadcast_if_small(log_likelihoods, vocab_size), "term")
        # Keep stories that have no in-vocabulary terms.
        .unionByName(stories_to_score.select("id", "label"), allowMissingColumns=True)
        .groupBy("id", "label")
        .agg(F.element_at(F.lit(list(TONES.values())), best_index).alias("predicted"))
    )


def _extract_ngrams(stories: DataFrame) -> DataFrame:
    """Return one row per title unigram and bigram, prefixed with ``!`` if negated."""
    index, word = F.col("index"), F.col("word")
    preceding = [
        F.get("words", index - offset) for offset in range(1, NEGATION_REACH + 1)
    ]
    prefix = F.when(F.greatest(*(w.isin(*NEGATORS) for w in preceding)), "!").otherwise(
        ""
    )
    terms = F.array(
        F.concat(prefix, word), F.concat(prefix, preceding[0], F.lit(" "), word)
    )
    return (
        stories.select("id", "label", words("title").alias("words"))
        .select("*", F.posexplode("words").alias("index", "word"))
        .select("id", "label", F.explode(F.array_compact(terms)).alias("term"))
    )
