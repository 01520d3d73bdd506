"""Queries on the oil price sensitivity of sectors and stocks."""

from pyspark.sql import DataFrame, SparkSession

from oilwake.operators import oil_events, oil_sensitivity
from oilwake.operators.news import keyword_bursts, filter_by_keywords
from oilwake.plans import analytics
from oilwake.queries.inputs import Inputs
from oilwake.schemas import (
    EVENT_WINDOWS,
    RAW_OIL_PRICES,
    SECTOR_INDICES,
    SECTOR_SENSITIVITY,
)


def align_oil_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sector index to WTI on date and compute returns over matching intervals."""
    return Inputs(spark, data_dir).aligned_sectors()


def sector_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensitivity table of oil correlation and beta per sector and shock.

    It shows which sectors rise or fall when oil surges and drives the screener's stock selection.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.working_store()
    analytics.build_sector_sensitivity(
        store,
        inputs.read(SECTOR_INDICES),
        inputs.read(RAW_OIL_PRICES),
        inputs.read(EVENT_WINDOWS),
    )
    return store.read(SECTOR_SENSITIVITY)


def sensitive_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stocks whose sector had an absolute oil correlation of at least 0.3 in any shock."""
    return Inputs(spark, data_dir).sensitive_stocks()


def stock_oil_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute oil correlation and beta per stock and shock."""
    inputs = Inputs(spark, data_dir)
    oil = inputs.read(RAW_OIL_PRICES)
    events = inputs.read(EVENT_WINDOWS)
    return oil_sensitivity.stock_sensitivity(inputs.bars(), oil, events)


def sensitivity_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well sector oil betas in earlier shocks predict those in each later shock."""
    inputs = Inputs(spark, data_dir)
    sensitivity = inputs.sector_sensitivity()
    return oil_sensitivity.sensitivity_persistence(
        sensitivity, inputs.read(EVENT_WINDOWS)
    )


def event_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector and oil price series within each shock window, both rebased to 100."""
    inputs = Inputs(spark, data_dir)
    return oil_events.event_paths(inputs.aligned_sectors(), inputs.read(EVENT_WINDOWS))


def event_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total return, maximum drawdown and rank per sector and shock."""
    inputs = Inputs(spark, data_dir)
    return oil_events.event_performance(
        inputs.aligned_sectors(), inputs.read(EVENT_WINDOWS)
    )


def rolling_oil_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's oil correlation and beta over a rolling window of 60 returns."""
    return oil_sensitivity.rolling_oil_beta(Inputs(spark, data_dir).sector_pairs())


def oil_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each sector's lead-lag relationship with oil at offsets of up to five periods."""
    return oil_sensitivity.oil_lead_lag(Inputs(spark, data_dir).sector_pairs())


def oil_surge_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each sector does when oil surges or slumps by 3%, and when it is calm."""
    return oil_sensitivity.oil_surge_response(Inputs(spark, data_dir).sector_pairs())


def oil_beta_net_of_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's oil beta, controlling for the market return.

    A shock moves the whole market, so a single-factor beta makes every sector look oil-sensitive.
    """
    return oil_sensitivity.oil_beta_net_of_market(
        Inputs(spark, data_dir).sector_pairs()
    )


def sentiment_sector_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sector and oil returns with the previous day's news sentiment."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.sector_pairs()
    return oil_sensitivity.sentiment_sector_correlation(pairs, inputs.daily_sentiment())


def keyword_burst_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sector and oil returns on the day after a keyword burst."""
    inputs = Inputs(spark, data_dir)
    bursts = keyword_bursts(filter_by_keywords(inputs.stories()))
    return oil_sensitivity.keyword_burst_response(inputs.sector_pairs(), bursts)
