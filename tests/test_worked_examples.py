"""Tests for the analysis operators using small inputs with hand-calculated results."""

from pyspark.sql import functions as F
from pytest import approx

from oilwake.operators import oil_sensitivity, sectors, signal_evaluation
from oilwake.operators.price_history import series_returns
from oilwake.operators.signals import VOTES
from oilwake.schemas import EVENT_WINDOWS, RAW_OIL_PRICES, UNIVERSE
from tests.builders import at, day, make_price_history, table, values


def pairs(spark, *rows: tuple):
    """Build one sector's returns from (previous day, day, sector return, oil return) tuples."""
    schema = "previous_date date, date date, sector_return double, oil_return double"
    df = table(
        spark,
        schema,
        [(day(start), day(end), *returns) for start, end, *returns in rows],
    )
    return df.withColumns({"market": F.lit("US"), "sector": F.lit("rail")})


def test_daily_return_requires_consecutive_positive_closes(spark):
    returns = series_returns(make_price_history(spark, {"AAA": [4, 5, 0, 2, 1]}))
    daily_returns = [
        daily_return for _, daily_return in values(returns, "date", "daily_return")
    ]
    assert daily_returns == [None, 0.25, None, None, -0.5]


def test_oil_surge_and_slump_thresholds_are_inclusive_at_three_percent(spark):
    rows = [(1, 2, 0.1, 0.03), (2, 3, -0.4, 0.05), (3, 4, 0.9, 0.1), (4, 5, 0.0, 0.029)]
    result = oil_sensitivity.oil_surge_response(pairs(spark, *rows, (5, 6, 0.2, -0.03)))
    assert values(result.drop("market", "sector")) == [
        ("calm", 1, 0.029, 0, 0, 0),
        ("slump", 1, -0.03, 0.2, 0.2, 1),
        ("surge", 3, approx(0.06), approx(0.2), 0.1, approx(2 / 3)),
    ]


def test_beta_is_minus_two_when_stock_returns_are_minus_twice_oil_returns(spark):
    oil_rows = [
        (day(n), wti) for n, wti in enumerate([100.0, 110.0, 99.0, 99.0, 500.0], 1)
    ]
    result = oil_sensitivity.stock_sensitivity(
        make_price_history(spark, {"AAA": [100, 80, 96, 96, 96]}),
        table(spark, RAW_OIL_PRICES, oil_rows),
        table(spark, EVENT_WINDOWS, [("shock", day(2), day(4))]),
    )
    assert values(result) == [("AAA", "shock", 3, approx(-1), approx(-2))]


def test_sentiment_is_correlated_with_next_day_returns(spark):
    returns = pairs(
        spark, (0, 1, 9.0, 9.0), (1, 2, 0.1, 0.3), (2, 3, 0.3, 0.2), (3, 4, 0.2, 0.1)
    )
    sentiment = table(
        spark, "date date, mean_sentiment double", [(day(n), n / 4) for n in (1, 2, 3)]
    )
    result = oil_sensitivity.sentiment_sector_correlation(returns, sentiment)
    assert values(result) == [("US", "rail", 3, approx(0.5), approx(-1))]


def test_weekend_keyword_bursts_count_once_on_monday(spark):
    thursday, friday, saturday, monday = 4, 5, 6, 8
    returns = pairs(spark, (thursday, friday, -0.5, 0.0), (friday, monday, 0.1, 0.2))
    keyword_days = [
        ("oil", friday, True),
        ("oil", saturday, True),
        ("oil", thursday, False),
    ]
    keyword_days += [
        ("iran", saturday, True),
        ("iran", thursday, True),
        ("opec", monday, True),
    ]
    rows = [(keyword, day(n), is_burst) for keyword, n, is_burst in keyword_days]
    bursts = table(spark, "keyword string, date date, is_burst boolean", rows)
    result = oil_sensitivity.keyword_burst_response(returns, bursts).drop(
        "market", "sector"
    )
    assert values(result) == [("iran", 2, -0.2, 0.1, 0.5), ("oil", 1, 0.1, 0.2, 1)]


def test_forward_returns_are_averaged_by_vote(spark):
    bars = make_price_history(spark, {"AAA": [4, 8, 4, 5]}).withColumns(
        dict.fromkeys(VOTES, F.lit(0))
    )
    scored = bars.withColumn("rsi_vote", (F.col("close") == 4).cast("int"))
    result = signal_evaluation.signal_forward_returns(scored, [1, 2]).filter(
        "signal = 'rsi'"
    )
    assert values(result, "vote", "horizon", "bars", "mean_return", "share_up") == [
        (0, 1, 1, -0.5, 0),
        (0, 2, 1, -0.375, 0),
        (1, 1, 2, 0.625, 1),
        (1, 2, 1, 0, 0),
    ]


def test_rank_correlation_uses_average_rank_for_ties(spark):
    bars = make_price_history(spark, {"A": [10, 11], "B": [10, 12], "C": [10, 50]})
    scored = bars.withColumn("technical_score", (F.col("ticker") == "C").cast("double"))
    result = signal_evaluation.score_rank_correlation(scored, horizon=1)
    assert values(result) == [(day(1), "US", 3, approx(3**0.5 / 2))]


def test_crossovers_are_counted_per_moving_average_pair(spark):
    bars = make_price_history(spark, {"AAA": [9, 5, 1, 2, 6, 1, 8]})
    result = signal_evaluation.crossover_period_sweep(
        bars, periods=[1, 2, 3], horizon=1
    )
    assert values(result, "fast", "slow", "crosses", "evaluated", "mean_return") == [
        (1, 2, 2, 1, 2),
        (1, 3, 2, 1, approx(-5 / 6)),
        (2, 3, 1, 1, approx(-5 / 6)),
    ]


def test_breadth_counts_only_universe_tickers_and_non_null_moving_averages(spark):
    bars = make_price_history(
        spark, {"UP": [2, 3], "DOWN": [2, 1], "FLAT": [2, 2], "OUTSIDER": [2, 9]}
    )
    ma200 = F.when(F.col("ticker") != "FLAT", 2.0)
    scored = bars.withColumns({"ma200": ma200, "technical_score": F.col("close") / 4})
    universe = table(
        spark, UNIVERSE, [(t, "US", "", "rail") for t in ("UP", "DOWN", "FLAT")]
    )
    assert values(sectors.sector_breadth(scored, universe)) == [
        (day(1), "US", "rail", 3, 0, 0, 0, 0.5),
        (day(2), "US", "rail", 3, 1, 1, 0.5, 0.5),
    ]
