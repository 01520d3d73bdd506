"""Queries on the stock universe and how it changes between crawls of the constituent lists."""

from pyspark.sql import DataFrame, SparkSession

from oilwake.operators import universe
from oilwake.plans.loads import member_prices
from oilwake.queries.inputs import Inputs
from oilwake.schemas import PAYLOADS, PRICE_BARS, PRICE_FRAMES, WORKBOOKS
from oilwake.sources.constituents import recent_constituents


def universe_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the three landed constituent lists to one row per ticker, by list priority."""
    return universe.build_universe(Inputs(spark, data_dir).constituents().rows)


def prices_for_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price load's input: long- and wide-format bars for the latest crawl's members."""
    inputs = Inputs(spark, data_dir)
    constituents = recent_constituents(inputs.read(PAYLOADS), inputs.read(WORKBOOKS))
    members = universe.current_tickers(constituents)
    return member_prices(members, inputs.read(PRICE_BARS), inputs.read(PRICE_FRAMES))


def universe_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the universe size per crawl date and market, and the overlap between lists."""
    return universe.universe_market_counts(Inputs(spark, data_dir).constituents().rows)


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's membership periods per list, for analysis without survivorship bias."""
    return universe.membership_history(
        Inputs(spark, data_dir).constituents().reported_rows()
    )


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the bias in each list's historical daily returns from using only current members."""
    periods = membership_history(spark, data_dir)
    return universe.survivorship_bias(Inputs(spark, data_dir).bars(), periods)
