"""Deduplicate overlapping parsed responses into write-ready batches with one row per key."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.markets import OIL_SERIES, SERIES_HISTORY_START
from oilwake.operators.ranking import (
    descending,
    first_per_key,
    deduplicate_by_version,
    with_version,
)
from oilwake.schemas import BAR_FIELDS, RAW_PRICES, SECTOR_INDICES
from oilwake.sources.price_bars import conform_ohlcv, in_date_range

_PRICE_ORDER = ("fetched_at", "is_frame", "download_id", "bar_time", "earliness")


def deduplicate_by_latest_response(
    df: DataFrame, key: Sequence[str], id_column: str
) -> DataFrame:
    """Keep the first row from the most recently fetched response for each key."""
    return first_per_key(df, key, [*descending("fetched_at", id_column), "position"])


def with_response_version(
    df: DataFrame, id_column: str, precedence: int = 0
) -> DataFrame:
    """Add a ``version`` that ranks by ``precedence``, then latest response, then earliest position."""
    return with_version(
        df, F.lit(precedence), "fetched_at", id_column, -F.col("position")
    )


def build_sector_index_batch(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate parsed index closes or sector weights by market, sector and date."""
    return deduplicate_by_latest_response(df, SECTOR_INDICES.key, id_column).select(
        *SECTOR_INDICES.columns
    )


def filter_oil_observations(
    observations: DataFrame,
    series: Mapping[str, str] = OIL_SERIES,
    start: date = SERIES_HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Filter observations to the given ``series`` from ``start`` (inclusive) to ``end`` (exclusive)."""
    in_period = in_date_range(start, end, include_fetch_day=True)
    return observations.filter(F.col("series_id").isin(*series.values()) & in_period)


def build_oil_batch(
    observations: DataFrame,
    series: Mapping[str, str] = OIL_SERIES,
    start: date = SERIES_HISTORY_START,
    end: date | None = None,
) -> DataFrame:
    """Pivot observations to one row per date, with a column for each of the ``series``.

    Equivalent to a full outer join, but done in one aggregation. Missing dates and empty series
    yield nulls, and gaps are not filled. The latest revision is used even if its value is null.
    """
    series_id = F.col("series_id")
    filtered = filter_oil_observations(observations, series, start, end)
    columns = (
        F.max(F.when(series_id == code, F.col("value"))).alias(name)
        for name, code in series.items()
    )
    deduplicated = deduplicate_by_latest_response(
        filtered, ["series_id", "date"], "payload_id"
    )
    return deduplicated.groupBy("date").agg(*columns)


def build_price_batch(long_versions: DataFrame, frame_records: DataFrame) -> DataFrame:
    """Merge long and wide downloads into one clean bar per ticker and date, in a single shuffle.

    Keeps the latest fetch. Ties are broken by format (wide frames over long downloads), then by
    highest id, then within a download by latest bar time or first record.
    """
    versions = _union_price_sources(long_versions, frame_records)
    return conform_ohlcv(deduplicate_by_version(versions, RAW_PRICES.key, _PRICE_ORDER))


def price_versions(long_versions: DataFrame, frame_records: DataFrame) -> DataFrame:
    """Union long and wide downloads and add a ``version``; the highest takes precedence."""
    combined = _union_price_sources(long_versions, frame_records)
    return with_version(combined, *_PRICE_ORDER).drop(*_PRICE_ORDER)


def _union_price_sources(
    long_versions: DataFrame, frame_records: DataFrame
) -> DataFrame:
    common_cols = [*RAW_PRICES.key, *BAR_FIELDS, "fetched_at"]
    long_bars = long_versions.select(
        *common_cols,
        F.lit(False).alias("is_frame"),
        F.col("fetch_id").alias("download_id"),
        F.col("bar_time"),
    )
    frame_bars = frame_records.select(
        *common_cols,
        F.lit(True).alias("is_frame"),
        F.col("frame_id").alias("download_id"),
        (-F.col("position")).alias("earliness"),
    )
    return long_bars.unionByName(frame_bars, allowMissingColumns=True)
