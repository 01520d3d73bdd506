"""Sector metrics from member stocks. Large sectors are partially aggregated before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_above
from oilwake.functions.statistics import fraction_where
from oilwake.operators.series import lag_bars, past_return, cumulative_window
from oilwake.operators.universe import sector_members

BASE_LEVEL = 100


def sector_index_from_members(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Build an equal-weight index per market and sector by compounding mean daily returns."""
    members = sector_members(universe).filter(
        (F.col("market") != "") & (F.col("sector") != "")
    )
    cumulative_growth = F.product(1 + F.col("mean_return")).over(
        cumulative_window("market", "sector")
    )
    return (
        bars.select("ticker", "date", past_return().alias("change"))
        .filter(F.col("change").isNotNull())
        .join(members, "ticker")
        .groupBy("market", "sector", "date")
        .agg(
            F.count("*").cast("int").alias("members"),
            F.avg("change").alias("mean_return"),
        )
        .withColumn("index_value", BASE_LEVEL * cumulative_growth)
    )


def sector_breadth(scored_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Compute advance/decline counts, share above ``ma200`` and mean score per date and sector."""
    return (
        scored_bars.select(
            "ticker",
            "date",
            "technical_score",
            (F.col("close") - lag_bars("close")).alias("move"),
            is_above("close", "ma200").alias("above_trend"),
        )
        .join(sector_members(universe), "ticker")
        .groupBy("date", "market", "sector")
        .agg(
            F.count("*").cast("int").alias("stocks"),
            F.count_if(F.col("move") > 0).cast("int").alias("advancing"),
            F.count_if(F.col("move") < 0).cast("int").alias("declining"),
            fraction_where(F.col("above_trend")).alias("share_above_ma200"),
            F.avg("technical_score").alias("mean_score"),
        )
    )
