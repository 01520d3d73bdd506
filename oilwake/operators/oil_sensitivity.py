"""Strength, lead-lag timing and stability of sector and stock sensitivity to oil.

``pairs`` are returns over matching intervals, from ``oil_alignment``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.numeric import fast_round
from oilwake.functions.statistics import (
    MIN_PAIRS,
    correlation,
    fraction_where,
    slope,
    is_non_constant,
)
from oilwake.operators.broadcasts import broadcast_if_small
from oilwake.operators.date_joins import join_daily, join_date_ranges
from oilwake.operators.oil_alignment import (
    MAX_RETURN_DAYS,
    SECTOR_KEY,
    filter_oil_to_event_windows,
    sector_pairs,
    stock_oil_return_pairs,
)
from oilwake.operators.ranking import exact_median
from oilwake.operators.rolling import Rolling
from oilwake.operators.series import date_window
from oilwake.operators.signals import previous_day_sentiment
from oilwake.workspace import materialise

MIN_REGRESSION_PAIRS = 30

# Two regressors are treated as collinear if their squared correlation exceeds this value.
_COLLINEARITY_THRESHOLD = 0.999999


def sector_sensitivity(
    indices: DataFrame, oil: DataFrame, events: DataFrame, crude: str = "wti"
) -> DataFrame:
    """Compute each sector's correlation and beta against oil within each event window."""
    pairs = sector_pairs(indices, filter_oil_to_event_windows(oil, events), crude)
    return (
        join_date_ranges(pairs, events)
        .groupBy(*SECTOR_KEY, "event")
        .agg(*_correlation_and_beta("sector_return"))
    )


def stock_sensitivity(
    bars: DataFrame, oil: DataFrame, events: DataFrame, crude: str = "wti"
) -> DataFrame:
    """Compute each stock's correlation and beta against oil within each event window."""
    event_pairs = join_date_ranges(
        stock_oil_return_pairs(bars, filter_oil_to_event_windows(oil, events), crude),
        events,
    )
    return event_pairs.groupBy("ticker", "event").agg(
        _row_count("pairs"), *_correlation_and_beta("stock_return")
    )


def sensitivity_persistence(sensitivity: DataFrame, events: DataFrame) -> DataFrame:
    """Measure how well sector betas agree with those of earlier events, per market and event.

    This tests the screener's assumption that past shocks predict a sector's response to the next
    one. A sector's expected beta is its mean over the events that ended before this one began.
    """
    # Emit each fit twice: as an observation on its event's end date, and as an as-of lookup row on
    # the day before its start date.
    sector_window = Window.partitionBy(*SECTOR_KEY).orderBy("day")
    as_of_dates = F.create_map(
        F.lit(True), F.col("end_date"), F.lit(False), F.date_sub("start_date", 1)
    )
    beta, expected = F.col("beta"), F.col("expected")
    return (
        sensitivity.filter(beta.isNotNull())
        .join(events, "event")
        .select("*", F.explode(as_of_dates).alias("is_result", "day"))
        .withColumn(
            "expected", F.avg(F.when(F.col("is_result"), beta)).over(sector_window)
        )
        .filter(~F.col("is_result") & expected.isNotNull())
        .groupBy("market", "event")
        .agg(
            _row_count("sectors"),
            correlation("beta", "expected").alias("correlation"),
            fraction_where(F.signum(beta) == F.signum(expected)).alias(
                "share_same_sign"
            ),
            F.avg(F.abs(beta - expected)).alias("mean_abs_error"),
        )
    )


def with_index_sectors(universe: DataFrame, sector_map: DataFrame) -> DataFrame:
    """Return one row per stock and ``index_sector``, the index series representing its sector.

    Stock listings and indices use different sector names. ``sector_map`` maps between them, and an
    unmapped sector falls back to its own name.
    """
    mapped = universe.join(sector_map.distinct(), list(SECTOR_KEY), "left")
    return mapped.withColumn("index_sector", F.coalesce("index_sector", "sector"))


def sensitive_stocks(
    universe: DataFrame,
    sensitivity: DataFrame,
    sector_map: DataFrame,
    min_abs_correlation: float = 0.3,
) -> DataFrame:
    """Return stocks whose sector's absolute oil correlation meets the threshold in any event."""
    max_abs_correlation = F.max(F.abs("correlation")).alias("max_abs_correlation")
    by_index_sector = sensitivity.groupBy(
        "market", F.col("sector").alias("index_sector")
    )
    return (
        with_index_sectors(universe, sector_map)
        .join(by_index_sector.agg(max_abs_correlation), ["market", "index_sector"])
        .groupBy("ticker", "market", "name", "sector")
        .agg(F.max("max_abs_correlation").alias("max_abs_correlation"))
        .filter(F.col("max_abs_correlation") >= min_abs_correlation)
    )


def rolling_oil_beta(pairs: DataFrame, span: int = 60) -> DataFrame:
    """Compute each sector's rolling correlation and beta over full windows of ``span`` pairs.

    Both are null while oil is constant. A constant sector has beta 0 and a null correlation.
    """
    rolling = Rolling(*SECTOR_KEY)
    covariance = rolling.covariance("sector_return", "oil_return", span)
    var_oil, var_sector = (
        rolling.variance(name, span) for name in ("oil_return", "sector_return")
    )
    fit_columns = {
        "is_full": covariance.isNotNull(),
        "correlation": F.try_divide(covariance, F.sqrt(var_oil) * F.sqrt(var_sector)),
        "beta": F.try_divide(covariance, var_oil),
    }
    return (
        rolling.add(pairs, fit_columns)
        .filter("is_full")
        .select(*SECTOR_KEY, "date", "correlation", "beta")
    )


def oil_lead_lag(pairs: DataFrame, max_shift: int = 5) -> DataFrame:
    """Correlate each sector with oil lagged by ``shift`` pairs; a positive shift means oil led."""
    sector_window = date_window(*SECTOR_KEY)
    shifted = (
        F.lag("oil_return", n).over(sector_window)
        for n in range(-max_shift, max_shift + 1)
    )
    return (
        pairs.withColumn("shifted", F.array(*shifted))
        .select(
            *SECTOR_KEY,
            "sector_return",
            F.posexplode("shifted").alias("index", "oil_return")
        )
        .filter(F.col("oil_return").isNotNull())
        .groupBy(*SECTOR_KEY, (F.col("index") - max_shift).alias("shift"))
        .agg(
            _row_count("matches"),
            correlation("sector_return", "oil_return").alias("correlation"),
        )
        .filter(F.col("matches") >= MIN_PAIRS)
    )


def oil_surge_response(pairs: DataFrame, threshold: float = 0.03) -> DataFrame:
    """Summarise sector returns by oil regime: surge or slump of at least ``threshold``, or calm."""
    oil_return = fast_round("oil_return", 9)
    regime = (
        F.when(oil_return >= threshold, "surge")
        .when(oil_return <= -threshold, "slump")
        .otherwise("calm")
    )
    return pairs.groupBy(*SECTOR_KEY, regime.alias("regime")).agg(
        _row_count("pairs"),
        F.avg("oil_return").alias("mean_oil_return"),
        F.avg("sector_return").alias("mean_sector_return"),
        F.median("sector_return").alias("median_sector_return"),
        fraction_where(F.col("sector_return") > 0).alias("share_up"),
    )


def oil_beta_net_of_market(
    pairs: DataFrame, min_pairs: int = MIN_REGRESSION_PAIRS
) -> DataFrame:
    """Regress each sector jointly on oil and its market to isolate its own oil exposure.

    The market's return is the median of its sectors over the same interval. The coefficients are
    null if a regressor is constant or the two are collinear.
    """
    interval_key = ["market", "date", "previous_date"]
    market_returns = materialise(
        exact_median(pairs, interval_key, "sector_return", "market_return")
    )
    sector = "sector_return"
    oil = "oil_return"
    market = "market_return"
    var_oil = F.var_pop(oil)
    var_market = F.var_pop(market)
    cov_oil_market = F.covar_pop(oil, market)
    cov_sector_oil = F.covar_pop(sector, oil)
    cov_sector_market = F.covar_pop(sector, market)
    is_non_collinear = (
        cov_oil_market * cov_oil_market
        <= _COLLINEARITY_THRESHOLD * var_oil * var_market
    )
    determinant = F.when(
        is_non_constant(oil) & is_non_constant(market) & is_non_collinear,
        var_oil * var_market - cov_oil_market * cov_oil_market,
    )
    oil_beta = F.try_divide(
        cov_sector_oil * var_market - cov_sector_market * cov_oil_market, determinant
    )
    market_beta = F.try_divide(
        cov_sector_market * var_oil - cov_sector_oil * cov_oil_market, determinant
    )
    alpha = F.avg(sector) - oil_beta * F.avg(oil) - market_beta * F.avg(market)
    return (
        pairs.join(
            broadcast_if_small(market_returns, market_returns.count()), interval_key
        )
        .groupBy(*SECTOR_KEY)
        .agg(
            _row_count("pairs"),
            alpha.alias("alpha"),
            oil_beta.alias("oil_beta"),
            market_beta.alias("market_beta"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )


def sentiment_sector_correlation(
    pairs: DataFrame, daily_sentiment: DataFrame
) -> DataFrame:
    """Correlate the previous day's news sentiment with sector and oil returns, per sector."""
    return (
        join_daily(pairs, previous_day_sentiment(daily_sentiment))
        .groupBy(*SECTOR_KEY)
        .agg(
            _row_count("matches"),
            correlation("sector_return", "sentiment_score").alias("sector_correlation"),
            correlation("oil_return", "sentiment_score").alias("oil_correlation"),
        )
        .filter(F.col("matches") >= MIN_PAIRS)
    )


def keyword_burst_response(pairs: DataFrame, bursts: DataFrame) -> DataFrame:
    """Summarise the first sector and oil returns after a news burst, per keyword and sector.

    The return interval starts on or before the burst date and ends after it, so weekend bursts
    count once, on Monday. A burst within a gap in a sector's series has no matching return.
    """
    candidate_dates = F.sequence(
        F.date_add("day", 1), F.date_add("day", MAX_RETURN_DAYS)
    )
    recent_bursts = (
        bursts.filter("is_burst")
        .withColumnRenamed("date", "day")
        .withColumn("date", F.explode(candidate_dates))
        .groupBy("date")
        .agg(F.collect_list(F.struct("day", "keyword")).alias("bursts"))
    )
    bursts_in_interval = F.filter(
        "bursts", lambda burst: burst["day"] >= F.col("previous_date")
    )
    return (
        join_daily(pairs, recent_bursts)
        .withColumn(
            "keyword", F.explode(F.array_distinct(bursts_in_interval["keyword"]))
        )
        .groupBy("keyword", *SECTOR_KEY)
        .agg(
            _row_count("days"),
            F.avg("sector_return").alias("mean_sector_return"),
            F.avg("oil_return").alias("mean_oil_return"),
            fraction_where(F.col("sector_return") > 0).alias("share_up"),
        )
    )


def _correlation_and_beta(response_column: str) -> list[Column]:
    return [
        correlation(response_column, "oil_return").alias("correlation"),
        slope(response_column, "oil_return").alias("beta"),
    ]


def _row_count(alias: str) -> Column:
    return F.count("*").cast("int").alias(alias)
