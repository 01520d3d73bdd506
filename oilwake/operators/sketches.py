"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.functions.tickers import market_from_ticker
from oilwake.operators.indicators import TURNOVER
from oilwake.sources.price_bars import drop_missing_close, with_trade_date

# Quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8% above that.
_LOG_SKETCH_SIZE = 14


def turnover_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate turnover percentiles per market and month, for setting liquidity thresholds."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(F.expr(TURNOVER), fractions, _QUANTILE_ACCURACY)
    turnover_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        bars.filter(F.col("volume").isNotNull())
        .groupBy("market", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("bars"), estimates.alias("estimates"))
        .select("*", F.explode(turnover_by_percentile).alias("percent", "turnover"))
        .select("market", "month", "percent", "bars", "turnover")
    )


def active_tickers(downloads: DataFrame) -> DataFrame:
    """Count landed rows and estimate distinct tickers and bars per market and year.

    The ``ALL`` totals merge the per-group sketches, so the input is scanned once. A merged theta
    sketch depends only on the set of values, so row order and duplicate downloads do not affect it.
    """
    hashes = {
        "tickers": F.xxhash64("ticker"),
        "ticker_days": F.xxhash64("ticker", "date"),
    }
    sketches = (
        F.theta_sketch_agg(v, _LOG_SKETCH_SIZE).alias(name)
        for name, v in hashes.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _LOG_SKETCH_SIZE)).alias(name)
        for name in hashes
    )
    year = F.year("date").cast("string")
    return (
        drop_missing_close(with_trade_date(downloads))
        .groupBy(market_from_ticker().alias("market"), year.alias("period"))
        .agg(F.count("*").alias("landed_rows"), *sketches)
        .cube("market", "period")
        .agg(F.sum("landed_rows").alias("landed_rows"), *estimates)
        .fillna("ALL", ["market", "period"])
    )
