"""Model queries. Predictive models train on data before a cutoff and predict from it onwards."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from oilwake.models import (
    direction,
    headline_tone,
    robust_beta,
    sector_clusters,
    signal_weights,
)
from oilwake.queries.inputs import Inputs
from oilwake.schemas import EVENT_WINDOWS, RAW_OIL_PRICES

PRICE_CUTOFF = date(2025, 7, 1)
NEWS_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)


def robust_oil_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's oil beta with a fit that is robust to bad prints and outliers."""
    return robust_beta.robust_oil_beta(Inputs(spark, data_dir).sector_pairs())


def cluster_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sectors into four groups by their response to oil shocks."""
    inputs = Inputs(spark, data_dir)
    return sector_clusters.cluster_sectors(
        inputs.sector_sensitivity(), inputs.read(EVENT_WINDOWS)
    )


def learn_signal_weights(
    spark: SparkSession, data_dir: str, cutoff: date = PRICE_CUTOFF
) -> DataFrame:
    """Fit a weight for each technical signal from historical data."""
    return signal_weights.learn_signal_weights(Inputs(spark, data_dir).bars(), cutoff)


def learn_direction_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = PRICE_CUTOFF
) -> DataFrame:
    """Predict the probability that each stock is higher in five bars, on out-of-sample dates."""
    inputs = Inputs(spark, data_dir)
    oil = inputs.read(RAW_OIL_PRICES)
    return direction.forecast_direction(
        inputs.bars(), oil, inputs.daily_sentiment(), cutoff
    )


def learn_headline_tone(
    spark: SparkSession, data_dir: str, cutoff: datetime = NEWS_CUTOFF
) -> DataFrame:
    """Predict the tone of recent stories with a model trained on earlier, hand-labelled ones."""
    return headline_tone.predict_tone(Inputs(spark, data_dir).stories(), cutoff)
