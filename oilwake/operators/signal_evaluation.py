"""Evaluate signals against forward returns. These operators intentionally use look-ahead data."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.numeric import fast_round
from oilwake.functions.statistics import MIN_PAIRS, fraction_where
from oilwake.operators.date_joins import join_daily
from oilwake.operators.indicators import AVERAGE_PERIODS, with_moving_averages
from oilwake.operators.partitions import partition_into, tasks_for_files
from oilwake.operators.price_audit import with_print_defects
from oilwake.operators.ranking import rank_spans
from oilwake.operators.screening import rank_stocks
from oilwake.operators.sectors import BASE_LEVEL
from oilwake.operators.series import forward_return, cumulative_window
from oilwake.operators.signals import SIGNALS, VOTES, crosses_above
from oilwake.workspace import materialise


def signal_forward_returns(
    scored: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Compute the mean forward return and positive share per market, signal, vote and horizon.

    Bars are pre-aggregated by vote combination, which has low cardinality, so only those partial
    aggregates are exploded per signal.
    """
    horizon_returns = F.array(
        *(_struct(horizon=F.lit(n), change=forward_return(n)) for n in horizons)
    )
    votes = F.array(
        *(_struct(signal=F.lit(s), vote=F.col(f"{s}_vote")) for s in SIGNALS)
    )
    fwd_return = F.col("change")
    return (
        scored.withColumn("outcomes", horizon_returns)
        .select("market", *VOTES, F.inline("outcomes"))
        .filter(fwd_return.isNotNull())
        .groupBy("market", *VOTES, "horizon")
        .agg(
            F.count("*").alias("bars"),
            F.sum(fwd_return).alias("total"),
            F.count_if(fwd_return > 0).alias("rises"),
        )
        .select("*", F.inline(votes))
        .groupBy("market", "signal", "vote", "horizon")
        .agg(
            F.sum("bars").alias("bars"),
            (F.sum("total") / F.sum("bars")).alias("mean_return"),
            (F.sum("rises") / F.sum("bars")).alias("share_up"),
        )
    )


def crossover_period_sweep(
    bars: DataFrame, periods: Sequence[int] = AVERAGE_PERIODS, horizon: int = 20
) -> DataFrame:
    """Summarise bullish crossovers and their forward returns per market and moving average pair."""
    crossovers = (
        F.when(crosses_above(fast, slow), _struct(fast=F.lit(fast), slow=F.lit(slow)))
        for fast, slow in combinations(sorted(periods), 2)
    )
    return (
        with_moving_averages(bars, periods)
        .withColumns(
            {"crossed": F.array(*crossovers), "change": forward_return(horizon)}
        )
        .select("market", "change", F.inline(F.array_compact("crossed")))
        .groupBy("market", "fast", "slow")
        .agg(
            F.count("*").alias("crosses"),
            F.count("change").alias("evaluated"),
            F.avg("change").alias("mean_return"),
            fraction_where(F.col("change") > 0).alias("share_up"),
        )
    )


def score_rank_correlation(scored: DataFrame, horizon: int = 5) -> DataFrame:
    """Compute the Spearman correlation between score and forward return per date and market.

    Returns use a distributed ranking, with ties assigned their average rank. Scores have low
    cardinality, so their ranks are derived from counts per score. The correlation is null if
    either variable is constant.
    """
    day_keys = ["date", "market"]
    num_partitions = tasks_for_files(scored)
    group_keys = [*day_keys, "change", "technical_score"]
    stock_counts = (
        scored.withColumn("change", fast_round(forward_return(horizon), 12))
        .filter(F.col("change").isNotNull())
        .transform(partition_into, num_partitions, *group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("stocks"))
    )
    # Both ranks are mean-centred, so the correlation reduces to sums of products.
    stocks = F.col("stocks")
    mean_rank = (F.col("group_size") + 1) / 2
    return_rank = (F.col("first_rank") + F.col("last_rank")) / 2 - mean_rank
    running_count = F.sum(stocks).over(
        Window.partitionBy(*day_keys).orderBy("technical_score")
    )
    score_rank = F.col("score_rank")
    denominator = F.sqrt(
        F.sum(stocks * score_rank * score_rank) * F.sum("squared_ranks")
    )
    return (
        rank_spans(
            stock_counts, day_keys, ["change"], weight="stocks", tasks=num_partitions
        )
        .filter(F.col("group_size") >= MIN_PAIRS)
        .groupBy(*day_keys, "group_size", "technical_score")
        .agg(
            F.sum(stocks * return_rank).alias("ranks"),
            F.sum(stocks * return_rank * return_rank).alias("squared_ranks"),
            F.sum(stocks).alias("stocks"),
        )
        .withColumn("score_rank", running_count - (stocks - 1) / 2 - mean_rank)
        .groupBy(*day_keys)
        .agg(
            F.sum(stocks).cast("int").alias("stocks"),
            F.try_divide(F.sum(score_rank * F.col("ranks")), denominator).alias(
                "rank_correlation"
            ),
        )
    )


def top_stock_backtest(
    scored: DataFrame, by: str = "technical_score", top: int = 10
) -> DataFrame:
    """Backtest holding each day's ``top`` stocks for one bar, per market and date.

    Assumes equal weights and no transaction costs. The benchmark is the mean return of all stocks
    in the market, and both levels start at 100. Bars flagged by ``bad_prints`` are excluded and
    counted; other returns are not clipped. A day with no holdings has a return of 0.
    """
    day_keys = ["market", "date"]
    history_window = cumulative_window("market")
    valid_close = F.when(F.col("defect").isNull(), F.col("close"))
    date_desc_window = Window.partitionBy("ticker").orderBy(F.desc("date"))
    next_close = F.last(valid_close, ignorenulls=True).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    change = (next_close / valid_close - 1).alias("change")
    bars = materialise(
        with_print_defects(scored).select(*day_keys, "ticker", by, "defect", change)
    )
    daily_holdings = rank_stocks(
        bars.filter(F.col("defect").isNull()), by, top
    ).groupBy(*day_keys)
    portfolio = daily_holdings.agg(
        F.count("change").cast("int").alias("holdings"),
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("portfolio_return"),
    )
    benchmark = bars.groupBy(*day_keys).agg(
        F.avg("change").alias("market_return"),
        F.count("defect").cast("int").alias("bad_prints"),
    )
    levels = {
        f"{name}_level": BASE_LEVEL
        * F.product(1 + F.col(f"{name}_return")).over(history_window)
        for name in ("portfolio", "market")
    }
    peak = F.greatest(F.max("portfolio_level").over(history_window), F.lit(BASE_LEVEL))
    return (
        join_daily(portfolio, benchmark.dropna(subset="market_return"), day_keys)
        .withColumns(levels)
        .withColumn("drawdown", 1 - F.col("portfolio_level") / peak)
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
