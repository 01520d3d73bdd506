"""Long-format price downloads: one row per download, ticker and bar. Downloads may overlap."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.dates import utc_day
from oilwake.functions.numeric import finite_or_null, is_finite, truncate_to_long
from oilwake.functions.tickers import market_from_ticker
from oilwake.markets import STOCK_HISTORY_START
from oilwake.operators.ranking import deduplicate_by_version
from oilwake.schemas import PRICE_FIELDS, RAW_PRICES

# Ordering columns for deduplication: the version of a bar that sorts highest is the latest.
VERSION_COLUMNS = ("fetched_at", "fetch_id", "bar_time")


def in_date_range(
    start: date, end: date | None = None, include_fetch_day: bool = False
) -> Column:
    """Return whether ``date`` is in ``[start, end)`` and before the UTC fetch date.

    The fetch date is excluded because its bar may be incomplete. Set ``include_fetch_day`` for
    daily observations that are final once published.
    """
    row_date = F.col("date")
    fetch_date = utc_day("fetched_at")
    in_range = (row_date >= start) & (
        row_date <= fetch_date if include_fetch_day else row_date < fetch_date
    )
    return in_range if end is None else in_range & (row_date < end)


def with_trade_date(downloads: DataFrame) -> DataFrame:
    """Add ``date``, the exchange-local calendar date of ``bar_time``."""
    return downloads.withColumn("date", F.col("bar_time").cast("date"))


def drop_missing_close(df: DataFrame) -> DataFrame:
    return df.filter(is_finite("close"))


def bar_versions(
    downloads: DataFrame, start: date = STOCK_HISTORY_START, end: date | None = None
) -> DataFrame:
    """Return all bar versions that are complete, within the date range and have a finite close."""
    return drop_missing_close(with_trade_date(downloads)).filter(
        in_date_range(start, end)
    )


def bar_dates(downloads: DataFrame) -> DataFrame:
    """Return the distinct (ticker, date) keys; cheaper than selecting the latest versions."""
    return bar_versions(downloads).select(*RAW_PRICES.key).distinct()


def conform_ohlcv(df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select ``passthrough_columns``, then the price table's columns.

    Non-finite prices become null and volumes are truncated to integers.
    """
    return df.select(
        *passthrough_columns,
        "ticker",
        market_from_ticker().alias("market"),
        "date",
        *(finite_or_null(field).alias(field) for field in PRICE_FIELDS),
        truncate_to_long("volume").alias("volume"),
    )


def ingest_prices(
    downloads: DataFrame, start: date = STOCK_HISTORY_START, end: date | None = None
) -> DataFrame:
    """Return one cleaned bar per ticker and date, using the latest version that has a close.

    Deduplication partitions by ticker and date rather than by ticker alone. This avoids skew from
    frequently downloaded tickers and removes their duplicates before any downstream window runs.
    """
    versions = bar_versions(downloads, start, end)
    return conform_ohlcv(
        deduplicate_by_version(versions, RAW_PRICES.key, VERSION_COLUMNS)
    )
