"""Align price series with oil on common dates, as the input to all sensitivity measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_positive
from oilwake.markets import SECTOR_WEIGHTS_SOURCE
from oilwake.operators.date_joins import join_daily, join_date_ranges
from oilwake.operators.partitions import (
    BAR_BYTES_PER_TASK,
    partition_into,
    tasks_for_files,
)
from oilwake.operators.series import date_window

SECTOR_KEY = ("market", "sector")

# Allows for the weekly observations of the 1970s without computing returns across data gaps.
MAX_RETURN_DAYS = 10


def align_with_oil(
    levels: DataFrame,
    series_key: Sequence[str],
    value_col: str,
    return_col: str,
    oil: DataFrame,
    oil_col: str = "wti",
) -> DataFrame:
    """Join to oil on dates where ``value_col`` and ``oil_col`` are both positive, and add returns.

    Returns are computed after the join, so ``return_col`` and ``oil_return`` always span the same
    interval. Both are null if ``previous_date`` is more than ``MAX_RETURN_DAYS`` days earlier.
    """
    oil_prices = oil.select("date", oil_col).filter(is_positive(oil_col))
    window = date_window(*series_key)
    previous_date = F.lag("date").over(window)
    within_max_gap = F.datediff("date", previous_date) <= MAX_RETURN_DAYS
    returns = (
        F.when(
            within_max_gap, F.col(level_col) / F.lag(level_col).over(window) - 1
        ).alias(name)
        for level_col, name in ((value_col, return_col), (oil_col, "oil_return"))
    )
    joined = join_daily(levels.filter(is_positive(value_col)), oil_prices)
    return partition_into(
        joined, tasks_for_files(levels, BAR_BYTES_PER_TASK), *series_key
    ).select(
        *series_key,
        "date",
        value_col,
        oil_col,
        previous_date.alias("previous_date"),
        *returns
    )


def filter_oil_to_event_windows(oil: DataFrame, events: DataFrame) -> DataFrame:
    """Filter oil prices to the event windows plus the lookback needed to compute returns.

    Aligning with the result drops the decades between events before the shuffle.
    """
    padded_events = events.withColumn(
        "start_date", F.date_sub("start_date", MAX_RETURN_DAYS)
    )
    return join_date_ranges(oil, padded_events).select(*oil.columns).distinct()


def align_oil_sector(
    indices: DataFrame, oil: DataFrame, oil_col: str = "wti"
) -> DataFrame:
    """Align sector index levels with oil, excluding the weight snapshots stored in the same table."""
    levels = indices.filter(~F.col("source").eqNullSafe(SECTOR_WEIGHTS_SOURCE))
    return align_with_oil(
        levels, SECTOR_KEY, "index_value", "sector_return", oil, oil_col
    )


def sector_pairs(indices: DataFrame, oil: DataFrame, oil_col: str = "wti") -> DataFrame:
    """Return aligned sector rows with non-null ``sector_return`` and ``oil_return``."""
    return align_oil_sector(indices, oil, oil_col).filter(
        F.col("oil_return").isNotNull()
    )


def stock_oil_return_pairs(
    bars: DataFrame, oil: DataFrame, oil_col: str = "wti"
) -> DataFrame:
    """Return aligned bars with non-null ``stock_return`` and ``oil_return``."""
    aligned = align_with_oil(bars, ["ticker"], "close", "stock_return", oil, oil_col)
    return aligned.filter(F.col("oil_return").isNotNull())
