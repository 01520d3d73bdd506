"""Queries for signals, scores, screens, rankings and signal performance."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.operators import indicators, screening, sectors, signal_evaluation, signals
from oilwake.operators.series import past_return, with_streak
from oilwake.operators.smoothing import with_smoothed_indicators
from oilwake.operators.trades import trades_from_signals
from oilwake.operators.universe import make_member_filter
from oilwake.plans import analytics
from oilwake.queries.inputs import Inputs
from oilwake.schemas import PRICE_BARS, SCORES, UNIVERSE
from oilwake.sinks.html_report import HtmlReport, report_pages
from oilwake.sinks.report import CsvReport
from oilwake.sources.price_bars import bar_versions, ingest_prices
from oilwake.workspace import materialise, new_scratch_path

SCREEN_DATE = date(2025, 12, 15)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 20-bar return and momentum vote for each bar."""
    return_20 = past_return(signals.MOMENTUM_BARS).alias("return_20")
    bars = Inputs(spark, data_dir).bars()
    return bars.select(
        "ticker", "date", return_20, signals.momentum_vote().alias("vote")
    )


def golden_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars where the 50-bar moving average crosses above the 200-bar moving average."""
    return (
        indicators.with_moving_averages(Inputs(spark, data_dir).bars(), [50, 200])
        .withColumn("crossed", signals.crosses_above(50, 200))
        .filter("crossed")
        .select("ticker", "date", "close", "ma50", "ma200")
    )


def volume_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with at least twice their usual volume, along with their daily return."""
    return (
        indicators.with_volume_measures(Inputs(spark, data_dir).bars())
        .select(
            "ticker",
            "date",
            "volume",
            "volume_ratio",
            past_return().alias("daily_return"),
        )
        .filter(signals.is_volume_spike())
    )


def rsi_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return oversold and overbought bars, with the number of consecutive bars in that state."""
    smoothed = with_smoothed_indicators(Inputs(spark, data_dir).bars())
    rsi_votes = smoothed.select(
        "ticker", "date", "rsi14", signals.rsi_vote().alias("vote")
    )
    return with_streak(rsi_votes, "vote", "streak").filter(F.col("vote") != 0)


def bollinger_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that close outside their Bollinger bands."""
    return (
        indicators.with_bollinger_bands(Inputs(spark, data_dir).bars())
        .withColumn("vote", signals.band_vote())
        .filter(F.col("vote") != 0)
        .select("ticker", "date", "close", "bb_upper", "bb_lower", "vote")
    )


def technical_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five signal votes and their mean for each bar.

    Momentum, golden cross, volume spike, RSI and Bollinger bands each vote 1, -1 or 0.
    """
    scored = Inputs(spark, data_dir).technical_scores()
    return scored.select("ticker", "date", *signals.VOTES, "technical_score")


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scores table of sentiment-weighted technical scores and their signals.

    Each bar uses only news published the previous day, to avoid look-ahead bias in backtests.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.working_store()
    analytics.build_scores(store, inputs.bars(), inputs.daily_sentiment())
    return store.read(SCORES)


def signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a stock's BUY, SELL or HOLD signal changes."""
    return signals.signal_changes(Inputs(spark, data_dir).final_scores())


def liquidity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose 20-bar mean turnover meets their market's liquidity threshold."""
    liquid_bars = screening.liquidity_filter(Inputs(spark, data_dir).bars())
    return liquid_bars.select(
        "ticker", "market", "date", "close", "volume", "mean_turnover"
    )


def screen_stocks(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SCREEN_DATE,
    condition: Column | str | None = None,
) -> DataFrame:
    """Find stocks whose latest bar as of a date meets ``condition`` (default: healthy uptrend)."""
    condition = screening.in_healthy_uptrend() if condition is None else condition
    return screening.screen_stocks(
        Inputs(spark, data_dir).bars(), as_of, condition
    ).select(
        "ticker", "market", "date", "close", "ma50", "ma200", "rsi14", "volume_ratio"
    )


def rank_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stocks by technical score per market and date."""
    ranked = screening.rank_stocks(Inputs(spark, data_dir).technical_scores())
    return ranked.select("date", "market", "rank", "ticker", "technical_score")


def technical_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank liquid stocks in oil-sensitive sectors by their latest technical score.

    These are the trade candidates when oil moves. Stocks with no price within a week are excluded.
    """
    inputs = Inputs(spark, data_dir)
    downloads = inputs.read(PRICE_BARS)
    candidates = materialise(inputs.sensitive_stocks())
    bars = ingest_prices(downloads.transform(make_member_filter(candidates)))
    latest_date = bar_versions(downloads).select(F.max("date")).scalar()
    return screening.technical_screener(
        signals.latest_technical_score(bars), candidates, latest_date
    )


def report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV report of each day's top stocks and read it back."""
    inputs = Inputs(spark, data_dir)
    top_stocks = screening.top_stocks_report(
        inputs.final_scores(), inputs.read(UNIVERSE)
    )
    report = CsvReport(spark, new_scratch_path(spark, "report"))
    report.write(top_stocks.sortWithinPartitions("date", "market", "rank"))
    return report.read()


def report_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each day's top stocks as a self-contained HTML page."""
    inputs = Inputs(spark, data_dir)
    return report_pages(inputs.final_scores(), inputs.read(UNIVERSE))


def publish_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the HTML pages of each day's top stocks and read them back via the index page."""
    inputs = Inputs(spark, data_dir)
    report = HtmlReport(spark, new_scratch_path(spark, "pages"))
    report.write(inputs.final_scores(), inputs.read(UNIVERSE))
    return report.read()


def signal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate trades from BUY and SELL signals, with a 10% stop loss and 20-bar holding limit."""
    return trades_from_signals(Inputs(spark, data_dir).final_scores())


def sector_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sector breadth: advancers, decliners and stocks above their 200-bar average."""
    inputs = Inputs(spark, data_dir)
    return sectors.sector_breadth(inputs.technical_scores(), inputs.read(UNIVERSE))


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns by signal and vote.

    Vote 0 is included as the baseline for comparison.
    """
    return signal_evaluation.signal_forward_returns(
        Inputs(spark, data_dir).technical_scores()
    )


def score_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between technical scores and 5-bar forward returns."""
    return signal_evaluation.score_rank_correlation(
        Inputs(spark, data_dir).technical_scores()
    )


def crossover_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each pair of the four moving averages as a crossover signal."""
    return signal_evaluation.crossover_period_sweep(Inputs(spark, data_dir).bars())


def top_stock_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each day's ten highest-scoring stocks, benchmarked against their market."""
    return signal_evaluation.top_stock_backtest(
        Inputs(spark, data_dir).technical_scores()
    )
