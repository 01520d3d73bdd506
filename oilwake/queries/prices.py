"""Price history queries: data quality checks, gap detection and derived datasets."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from oilwake.operators import adjustments, price_audit, price_history, sectors, sketches
from oilwake.queries.inputs import Inputs
from oilwake.schemas import PRICE_BARS, RAW_OIL_PRICES, RAW_PRICES, UNIVERSE
from oilwake.sources.price_bars import bar_dates, bar_versions, drop_missing_close

AS_OF_TIME = datetime(2025, 10, 1, tzinfo=UTC)


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price downloads, rows and tickers per fetch date."""
    return price_audit.load_summary(Inputs(spark, data_dir).read(PRICE_BARS))


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the landed rows by ticker and issue type."""
    return price_audit.price_quality_audit(Inputs(spark, data_dir).read(PRICE_BARS))


def bad_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose close is non-positive or jumps fivefold for a single day."""
    return price_audit.bad_prints(Inputs(spark, data_dir).bars())


def sector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker count, bar count and date range for each sector in the universe."""
    inputs = Inputs(spark, data_dir)
    return price_audit.sector_coverage(
        bar_dates(inputs.read(PRICE_BARS)), inputs.read(UNIVERSE)
    )


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each market's trading sessions and count the tickers with a bar in each."""
    return price_audit.trading_calendar(
        bar_dates(Inputs(spark, data_dir).read(PRICE_BARS))
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges where a ticker has no bars although its market was open.

    These ranges need a backfill. Holidays do not count as gaps, since no ticker has a bar on
    those dates.
    """
    return price_audit.trading_gaps(bar_dates(Inputs(spark, data_dir).read(PRICE_BARS)))


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find universe members whose latest stored or landed price is missing or over a week old."""
    inputs = Inputs(spark, data_dir)
    landed_keys = bar_versions(inputs.read(PRICE_BARS)).select(*RAW_PRICES.key)
    stored_keys = drop_missing_close(inputs.read(RAW_PRICES)).select(*RAW_PRICES.key)
    return price_audit.stale_tickers(
        landed_keys.unionByName(stored_keys), inputs.read(UNIVERSE)
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closes restated by a later download, with the ratio between old and new values."""
    return price_history.price_revisions(
        bar_versions(Inputs(spark, data_dir).read(PRICE_BARS))
    )


def price_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits, dividends and their adjustment factors from restated closes."""
    return adjustments.price_adjustments(
        bar_versions(Inputs(spark, data_dir).read(PRICE_BARS))
    )


def prices_as_known(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Return point-in-time bars as of ``moment``, alongside their latest restated closes.

    Backtests must use these to avoid look-ahead bias from later adjustments.
    """
    versions = bar_versions(Inputs(spark, data_dir).read(PRICE_BARS))
    return price_history.prices_as_of(versions, moment)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly, matching the frequency of the older sector histories."""
    return price_history.weekly_bars(Inputs(spark, data_dir).bars())


def series_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bar-to-bar returns for each stock."""
    return price_history.series_returns(Inputs(spark, data_dir).bars())


def prices_with_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each close to the latest WTI and Brent prices as of its date."""
    inputs = Inputs(spark, data_dir)
    return price_history.prices_with_oil(inputs.bars(), inputs.read(RAW_OIL_PRICES))


def sector_index_from_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build equal-weight indices from constituents, for sectors without a published index."""
    inputs = Inputs(spark, data_dir)
    return sectors.sector_index_from_members(inputs.bars(), inputs.read(UNIVERSE))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of daily turnover per market and month.

    These show what fraction of bars would pass a given liquidity threshold.
    """
    return sketches.turnover_quantiles(Inputs(spark, data_dir).bars())


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bars in the downloads per market and year, with totals."""
    return sketches.active_tickers(Inputs(spark, data_dir).read(PRICE_BARS))
