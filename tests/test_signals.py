"""Tests for signals, scores, backtests and trade exits, including threshold cases."""

import pytest
from pyspark.sql import functions as F

from oilwake.operators import signal_evaluation, signals
from oilwake.operators.indicators import with_moving_averages
from oilwake.operators.trades import trades_from_signals
from tests.builders import (
    day,
    make_price_history,
    collect_columns_by_date,
    table,
    values,
)

SCORES_SCHEMA = "ticker string, market string, date date, technical_score double"


def test_crossover_requires_both_moving_averages_on_previous_bar(spark):
    bars = with_moving_averages(
        make_price_history(spark, {"AAA": [1, 2, 3, 3, 4, 5, 1, 1 + 1e-8]}), [1, 2]
    )
    crossovers = bars.withColumn("crossed", signals.crosses_above(1, 2)).filter(
        "crossed"
    )
    assert values(crossovers, "date") == [day(5)]


def test_final_score_uses_sentiment_from_previous_day_only(spark):
    technical_scores = [0.2, 0.2, 0.4, -0.4, -0.4]
    scored = table(
        spark,
        SCORES_SCHEMA,
        [("AAA", "US", day(n), s) for n, s in enumerate(technical_scores, 1)],
    )
    sentiment_rows = [(day(1), 1.0), (day(3), -0.5), (day(4), -0.6)]
    sentiment = table(spark, "date date, mean_sentiment double", sentiment_rows)
    final_scores = signals.with_final_score(scored, sentiment)

    result = collect_columns_by_date(final_scores)

    assert result["final_score"] == pytest.approx([0.2, 0.3, 0.4, -0.3, -0.28])
    assert result["signal"] == ["HOLD", "BUY", "BUY", "SELL", "HOLD"]
    assert values(
        signals.signal_changes(final_scores).drop("ticker", "final_score")
    ) == [
        (day(2), "HOLD", "BUY", 1),
        (day(4), "BUY", "SELL", 2),
        (day(5), "SELL", "HOLD", 1),
    ]


def test_backtest_uses_forward_return_of_daily_top_ranked_stock(spark):
    series_by_ticker = {
        "AAA": [(1.0, 100.0), (0.0, 110.0), (1.0, 110.0), (0.0, 1100.0)],
        "BBB": [(0.0, 100.0), (1.0, 100.0), (0.0, 80.0), (0.0, 88.0)],
    }
    rows = [
        (t, "US", day(n), *bar)
        for t, series in series_by_ticker.items()
        for n, bar in enumerate(series, 1)
    ]
    scored = table(spark, f"{SCORES_SCHEMA}, close double", rows)

    result = collect_columns_by_date(
        signal_evaluation.top_stock_backtest(scored, top=1)
    )

    assert result["holdings"] == [1, 1, 1]
    assert result["portfolio_level"] == pytest.approx([110, 88, 880])
    assert result["market_return"] == pytest.approx([0.05, -0.1, 4.55])
    assert result["drawdown"] == pytest.approx([0, 0.2, 0])


def test_backtest_includes_full_crash_loss_and_skips_only_bad_prints(spark):
    bars = make_price_history(
        spark, {"CRASH": [100, 100, 10, 10], "TYPO": [50, 500, 55, 55]}
    )
    scored = bars.withColumn("technical_score", F.lit(0.0))

    result = collect_columns_by_date(
        signal_evaluation.top_stock_backtest(scored, top=1)
    )

    assert result["portfolio_level"] == pytest.approx([100, 10, 10])
    assert result["drawdown"] == pytest.approx([0, 0.9, 0.9])
    assert result["market_return"] == pytest.approx([0.05, -0.9, 0])
    assert result["bad_prints"] == [0, 1, 0]


def test_trades_stay_open_until_sell_signal_stop_loss_or_holding_limit(spark):
    closes = [9, 10, 0, 10, 12, 10, 9, 8, 8, 8, 8, 8, 8, 4, 5]
    daily_signals = (
        "BUY BUY SELL SELL BUY HOLD HOLD HOLD BUY HOLD HOLD HOLD BUY HOLD SELL".split()
    )
    rows = [
        ("AAA", day(n), float(c), s)
        for n, (c, s) in enumerate(zip(closes, daily_signals), 1)
    ]
    rows.append(("too late", day(1), 1.0, "BUY"))
    scores = table(spark, "ticker string, date date, close double, signal string", rows)
    trades = trades_from_signals(scores, max_bars=3)
    assert values(trades.drop("ticker", "entry_close", "exit_close")) == [
        (day(2), day(5), "sell", 2, pytest.approx(0.2)),
        (day(6), day(8), "stop", 2, pytest.approx(-0.2)),
        (day(10), day(13), "time", 3, 0),
        (day(14), day(15), "open", 1, 0.25),
    ]
