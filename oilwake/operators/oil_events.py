"""Sector index performance during oil shocks. ``aligned`` is the output of ``align_oil_sector``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import fast_round
from oilwake.operators.date_joins import join_date_ranges
from oilwake.operators.oil_alignment import SECTOR_KEY
from oilwake.operators.ranking import with_rank
from oilwake.operators.sectors import BASE_LEVEL
from oilwake.operators.series import cumulative_window

_EVENT_SECTOR_KEY = ("event", *SECTOR_KEY)


def event_paths(aligned: DataFrame, events: DataFrame) -> DataFrame:
    """Return sector and oil levels rebased to 100 on the sector's first date in each event window."""

    def rebase(level_col: str) -> Column:
        return (
            BASE_LEVEL
            * F.col(level_col)
            / F.first(level_col).over(cumulative_window(*_EVENT_SECTOR_KEY))
        )

    return join_date_ranges(aligned, events).select(
        *_EVENT_SECTOR_KEY,
        "date",
        F.datediff("date", "start_date").alias("event_day"),
        rebase("index_value").alias("sector_level"),
        rebase("wti").alias("oil_level"),
    )


def event_performance(aligned: DataFrame, events: DataFrame) -> DataFrame:
    """Compute total return and max drawdown per event and sector, ranked by return within market."""

    def total_return(level_col: str) -> Column:
        return F.max_by(level_col, "date") / F.min_by(level_col, "date") - 1

    performance = (
        join_date_ranges(aligned, events)
        .withColumn(
            "peak", F.max("index_value").over(cumulative_window(*_EVENT_SECTOR_KEY))
        )
        .groupBy(*_EVENT_SECTOR_KEY)
        .agg(
            F.count("*").cast("int").alias("observations"),
            total_return("index_value").alias("sector_return"),
            total_return("wti").alias("oil_return"),
            F.max(1 - F.col("index_value") / F.col("peak")).alias("max_drawdown"),
        )
        .filter(F.col("observations") >= 2)
    )
    rank_order = [fast_round("sector_return", 9).desc(), "sector"]
    return with_rank(performance, ["event", "market"], rank_order)
