"""Forecast stock price direction from technical indicators, oil prices and news sentiment."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import finite_or_null, simple_return
from oilwake.operators.date_joins import join_as_of, join_daily
from oilwake.operators.indicators import AVERAGE_PERIODS, with_indicators
from oilwake.operators.series import lag_bars, lead_bars, past_return
from oilwake.operators.signals import MOMENTUM_BARS, previous_day_sentiment
from oilwake.workspace import materialise

# Returns saturate beyond roughly this size, so a 10x bad print counts like an ordinary large move.
_LARGE_RETURN = 0.2
# Round results to this precision to hide floating-point differences due to summation order.
_DECIMALS = 6


def forecast_direction(
    bars: DataFrame,
    oil: DataFrame,
    daily_sentiment: DataFrame,
    cutoff: date,
    horizon: int = 5,
) -> DataFrame:
    """Predict ``probability_up`` for each bar on or after ``cutoff`` using logistic regression.

    The model is trained only on outcomes known before ``cutoff``. Each bar's features use stock and
    oil prices up to its own date and the previous day's news sentiment.
    """
    with_oil = join_as_of(bars, oil, ["wti"])
    inputs = join_daily(with_oil, previous_day_sentiment(daily_sentiment), how="left")
    features = _build_features(horizon)
    is_up = (lead_bars("close", horizon) > F.col("close")).cast("double")
    examples = materialise(
        with_indicators(inputs).select(
            "ticker",
            "date",
            *(
                F.coalesce(finite_or_null(features[name]), F.lit(0.0)).alias(name)
                for name in features
            ),
            F.when(lead_bars("date", horizon) < cutoff, is_up).alias("label"),
        )
    )
    log_odds = _fit_log_odds(
        examples.filter(F.col("label").isNotNull()), list(features)
    )
    probability = F.round(1 / (1 + F.exp(-log_odds)), _DECIMALS).alias("probability_up")
    return examples.filter(F.col("date") >= cutoff).select(
        "ticker", "date", probability
    )


def _build_features(horizon: int) -> dict[str, Column]:
    """Build features scaled to [-1, 1]. Zero is neutral and is also used to impute missing values."""
    returns = {
        f"above_ma{n}": simple_return("close", f"ma{n}") for n in AVERAGE_PERIODS
    } | {
        "momentum": past_return(MOMENTUM_BARS),
        "macd_lead": F.try_divide(F.col("macd") - F.col("macd_signal"), F.abs("close")),
        "oil_move": simple_return("wti", lag_bars("wti", horizon)),
    }
    return {name: F.tanh(value / _LARGE_RETURN) for name, value in returns.items()} | {
        "strength": F.col("rsi14") / 50 - 1,
        "activity": F.tanh(F.col("volume_ratio") - 1),
        "news": F.col("sentiment_score"),
    }


def _fit_log_odds(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Return the fitted log odds expression, or the smoothed prior log odds if a class is missing."""
    positives, negatives = train_df.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    if not positives or not negatives:
        return F.lit(math.log((positives + 1) / (negatives + 1)))
    vectors = train_df.select(
        "label", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-5).fit(vectors)
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (F.col(name) * weight for name, weight in zip(feature_cols, weights))
    return sum(terms, F.lit(round(model.intercept, _DECIMALS)))
