"""Test the indicators bar by bar against known values and reference implementations."""

import itertools
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oilwake.operators import indicators
from oilwake.operators.rolling import Rolling
from oilwake.operators.series import latest_bars
from oilwake.operators.signals import latest_technical_score, with_technical_score
from oilwake.operators.smoothing import with_smoothed_indicators
from tests.builders import day, make_price_history, collect_columns_by_date, values
from tests.compare import assert_same_rows


def random_walk(num_bars: int, seed: int = 0) -> list[float]:
    return (
        5000 * np.exp(np.random.default_rng(seed).normal(0, 0.02, num_bars).cumsum())
    ).tolist()


def ema(series: list[float], period: int) -> list[float]:
    return list(
        itertools.accumulate(series, lambda acc, x: acc + (x - acc) * 2 / (period + 1))
    )


def wilder_rsi(closes: list[float], period: int) -> list[float | None]:
    rsi, gain, loss = [None], 0.0, 0.0
    for count, change in enumerate(np.diff(closes).tolist(), start=1):
        prev_weight = period if count <= period else period - 1
        gain = (prev_weight * gain + max(change, 0)) / period
        loss = (prev_weight * loss + max(-change, 0)) / period
        rsi.append(
            None
            if count < period
            else 100 * gain / (gain + loss) if gain + loss else 50
        )
    return rsi


def rolling_statistic(series: list, period: int, statistic) -> list:
    ends = range(1, len(series) + 1)
    return [
        statistic(series[end - period : end]) if end >= period else None for end in ends
    ]


def approx_list(expected: list) -> list:
    return [
        None if value is None else pytest.approx(value, 1e-9, 1e-9)
        for value in expected
    ]


def test_rsi_is_unchanged_by_a_long_trading_halt_and_stays_in_range(spark):
    pre_halt_closes = random_walk(30)
    closes = {
        "halted": pre_halt_closes + pre_halt_closes[-1:] * 9_000,
        "flat": [7] * 15,
        "rising": range(40),
        "falling": range(40, 0, -1),
        "short": range(14),
    }
    latest_df = latest_bars(with_smoothed_indicators(make_price_history(spark, closes)))
    assert dict(values(latest_df, "ticker", "rsi14")) == {
        "halted": pytest.approx(wilder_rsi(pre_halt_closes, 14)[-1]),
        "flat": 50,
        "rising": 100,
        "falling": 0,
        "short": None,
    }


@settings(max_examples=12, deadline=None, derandomize=True)
@given(st.integers(1, 64), st.integers(0, 99), st.sampled_from([0.0, -3.0, 1e12]))
def test_rolling_statistics_stay_accurate_after_an_outlier(
    spark, period, outlier_index, outlier
):
    closes = random_walk(100) + [0.1] * 70
    closes[outlier_index] = outlier
    rolling = Rolling()
    columns = {
        "mean": rolling.mean("close", period),
        "spread": rolling.variance("close", period),
    }

    actual = collect_columns_by_date(
        rolling.add(make_price_history(spark, {"AAA": closes}), columns)
    )

    assert actual["mean"] == approx_list(
        rolling_statistic(closes, period, statistics.fmean)
    )
    assert actual["spread"] == approx_list(
        rolling_statistic(closes, period, statistics.pvariance)
    )
    assert actual["spread"][-1] == 0


def test_invalid_periods_are_rejected(spark):
    bars = make_price_history(spark, {"AAA": [1]})
    with pytest.raises(ValueError, match="at least 1"):
        indicators.with_moving_averages(bars, [0])
    with pytest.raises(ValueError, match="at least 2"):
        with_smoothed_indicators(bars, rsi_period=1)


def test_scores_are_independent_of_future_bars_and_other_tickers(spark):
    baseline_df = make_price_history(spark, {"AAA": random_walk(260)[:230]})
    extended_df = make_price_history(
        spark, {"AAA": random_walk(260), "BBB": random_walk(260, seed=1)}
    )
    in_baseline = (F.col("ticker") == "AAA") & (F.col("date") <= day(230))
    actual_df = with_technical_score(extended_df).filter(in_baseline)
    assert values(actual_df) == values(with_technical_score(baseline_df))


def test_latest_score_matches_full_history_scoring(spark):
    closes = {
        f"T{bars}": random_walk(bars, seed=bars) for bars in (1, 20, 21, 200, 201, 500)
    }
    bars = make_price_history(spark, closes | {"crossing": [5] * 300 + [6]})
    latest_df = latest_technical_score(bars)
    assert_same_rows(latest_df, latest_bars(with_technical_score(bars)))
    assert "crossing" in values(latest_df.filter("cross_vote = 1"), "ticker")
