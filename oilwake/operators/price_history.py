"""Price history views: restatements, point-in-time prices, weekly bars, returns and oil prices."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.numeric import truncate_to_long
from oilwake.operators.date_joins import join_as_of
from oilwake.operators.series import lag_bars, past_return
from oilwake.sources.price_bars import VERSION_COLUMNS


def price_revisions(versions: DataFrame) -> DataFrame:
    """Return one row per bar version whose close differs from the previous version.

    A bar may have been downloaded any number of times, so it is deduplicated in stages. Exact
    duplicates are dropped first, then versions that repeat the previous close within each fetch
    hour. Only the remaining rows (the changes plus one per hour) are sorted in a per-bar window.
    """
    bar_key = ["ticker", "date"]
    hour_window = Window.partitionBy(
        *bar_key, F.floor(F.unix_seconds("fetched_at") / 3600)
    )
    bar_window = Window.partitionBy(*bar_key).orderBy(*VERSION_COLUMNS)
    close = F.col("close")
    old_close = F.col("old_close")
    return (
        versions.select(*bar_key, *VERSION_COLUMNS, "close")
        .distinct()
        .withColumn(
            "old_close", F.lag(close).over(hour_window.orderBy(*VERSION_COLUMNS))
        )
        .filter(~close.eqNullSafe(old_close))
        .withColumn("old_close", F.lag(close).over(bar_window))
        .filter(close != old_close)
        .select(
            *bar_key,
            F.row_number().over(bar_window).alias("revision"),
            "fetch_id",
            "fetched_at",
            old_close,
            close.alias("new_close"),
            F.try_divide(close, old_close).alias("factor"),
        )
    )


def prices_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each bar's last version fetched before ``as_of``, along with its latest close."""
    version = F.struct(*VERSION_COLUMNS)
    known_version = F.when(F.col("fetched_at") < as_of, version)
    return (
        versions.groupBy("ticker", "date")
        .agg(
            F.max_by(F.struct("close", "volume", "fetched_at"), known_version).alias(
                "known"
            ),
            F.max_by("close", version).alias("latest_close"),
        )
        .filter(F.col("known").isNotNull())
        .select(
            "ticker",
            "date",
            F.col("known.close").alias("known_close"),
            truncate_to_long("known.volume").alias("known_volume"),
            F.col("known.fetched_at").alias("known_at"),
            "latest_close",
            (F.col("known.close") != F.col("latest_close")).alias("restated"),
        )
    )


def weekly_bars(bars: DataFrame) -> DataFrame:
    """Resample to one bar per ticker and Monday-to-Sunday week, ignoring null values."""
    week_start = F.date_sub("date", F.weekday("date"))
    return bars.groupBy("ticker", week_start.alias("week_start")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias(
            "open"
        ),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.try_sum("volume").alias("volume"),
        F.count("*").cast("int").alias("bars"),
    )


def series_returns(bars: DataFrame) -> DataFrame:
    """Compute each bar's return since the ticker's previous bar, regardless of the date gap."""
    return bars.select(
        "ticker",
        "date",
        "close",
        lag_bars("date").alias("previous_date"),
        past_return().alias("daily_return"),
    )


def prices_with_oil(bars: DataFrame, oil: DataFrame) -> DataFrame:
    """As-of join each close to the latest WTI and Brent prices, and add their spread."""
    joined = join_as_of(bars.select("ticker", "date", "close"), oil, ["wti", "brent"])
    return joined.withColumn("spread", F.col("brent") - F.col("wti"))
