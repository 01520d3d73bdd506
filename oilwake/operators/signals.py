"""Trading signals and composite scores.

Each signal votes 1 (bullish), -1 (bearish) or 0 (neutral). A null input gives a vote of 0.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_above, is_below
from oilwake.operators.date_joins import join_daily
from oilwake.operators.indicators import latest_indicators, with_indicators
from oilwake.operators.series import lag_bars, latest_bars, past_return, with_streak

SIGNALS = ("momentum", "cross", "volume", "rsi", "band")
VOTES = tuple(f"{signal}_vote" for signal in SIGNALS)
EQUAL_WEIGHTS = dict.fromkeys(SIGNALS, 1.0)

MOMENTUM_BARS = 20


def momentum_vote(lookback: int = MOMENTUM_BARS) -> Column:
    """Vote with the sign of the return over the last ``lookback`` bars."""
    return F.coalesce(F.signum(past_return(lookback)).cast("int"), F.lit(0))


def crosses_above(fast: int = 50, slow: int = 200) -> Column:
    """Check whether the fast moving average crossed above the slow one on this bar."""
    fast_above_slow = is_above(f"ma{fast}", f"ma{slow}")
    return fast_above_slow & ~lag_bars(fast_above_slow)


def is_volume_spike(threshold: float = 2.0) -> Column:
    return F.col("volume_ratio") >= threshold


def rsi_vote(oversold: float = 30, overbought: float = 70) -> Column:
    return _vote(is_below("rsi14", oversold), is_above("rsi14", overbought))


def band_vote() -> Column:
    """Vote for mean reversion when the close is outside the Bollinger bands."""
    return _vote(is_below("close", "bb_lower"), is_above("close", "bb_upper"))


def with_technical_score(
    bars: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Add the indicators, the five votes and their weighted mean, which ranges from -1 to 1."""
    return _with_votes(with_indicators(bars), weights)


def latest_technical_score(
    bars: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS, tasks: int = 1
) -> DataFrame:
    """Compute ``with_technical_score`` for each ticker's latest bar without scoring all history."""
    return latest_bars(
        _with_votes(latest_indicators(bars, MOMENTUM_BARS + 1, tasks), weights)
    )


def previous_day_sentiment(daily_sentiment: DataFrame) -> DataFrame:
    """Shift daily news sentiment to the next date to avoid look-ahead bias."""
    return daily_sentiment.select(
        F.date_add("date", 1).alias("date"),
        F.col("mean_sentiment").alias("sentiment_score"),
    )


def with_final_score(
    scored: DataFrame,
    daily_sentiment: DataFrame,
    weight: float = 0.5,
    threshold: float = 0.3,
) -> DataFrame:
    """Scale ``technical_score`` by the previous day's sentiment and derive a trading signal.

    Adds ``sentiment_score`` (0 if there was no news), ``final_score`` and ``signal``: BUY at or
    above ``threshold``, SELL at or below ``-threshold``, otherwise HOLD.
    """
    final_score = F.col("technical_score") * (1 + weight * F.col("sentiment_score"))
    signal = (
        F.when(~is_below("final_score", threshold), "BUY")
        .when(~is_above("final_score", -threshold), "SELL")
        .otherwise("HOLD")
    )
    return (
        join_daily(scored, previous_day_sentiment(daily_sentiment), how="left")
        .fillna(0.0, "sentiment_score")
        .withColumn("final_score", final_score)
        .withColumn("signal", signal)
    )


def signal_changes(scores: DataFrame) -> DataFrame:
    """Return each ticker's signal transitions, with the previous signal's duration in bars."""
    return (
        with_streak(scores, "signal", "streak")
        .select(
            "ticker",
            "date",
            lag_bars("signal").alias("old_signal"),
            F.col("signal").alias("new_signal"),
            "final_score",
            lag_bars("streak").alias("bars_held"),
        )
        .filter(F.col("old_signal") != F.col("new_signal"))
    )


def _with_votes(indicators: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    if set(weights) - set(SIGNALS) or not any(weights.values()):
        raise ValueError(
            f"Give a non-zero weight to some of {SIGNALS}, not {dict(weights)}"
        )
    votes = {
        "momentum_vote": momentum_vote(),
        "cross_vote": _vote(crosses_above()),
        "volume_vote": _vote(is_volume_spike()),
        "rsi_vote": rsi_vote(),
        "band_vote": band_vote(),
    }
    weighted_sum = sum(
        F.col(f"{signal}_vote") * weight for signal, weight in weights.items()
    )
    score = weighted_sum / sum(map(abs, weights.values()))
    return indicators.withColumns(votes).withColumn("technical_score", score)


def _vote(bullish: Column, bearish: Column | None = None) -> Column:
    vote = F.when(bullish, 1)
    return (vote if bearish is None else vote.when(bearish, -1)).otherwise(0)
