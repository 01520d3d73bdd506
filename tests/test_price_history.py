"""Tests for price revisions, adjustments and aggregations, using synthetic rows."""

import pytest

from oilwake.operators import price_history, sectors
from oilwake.operators.adjustments import price_adjustments
from oilwake.schemas import PRICE_BARS, RAW_PRICES, UNIVERSE
from oilwake.sources.price_bars import bar_versions
from tests.builders import at, day, make_price_bar, make_price_history, table, values


def make_ticker_dates(spark, days_by_ticker: dict[str, list[int]]):
    rows = [(ticker, day(n)) for ticker, days in days_by_ticker.items() for n in days]
    return table(spark, "ticker string, date date", rows)


def test_revisions_detect_close_changes_within_and_across_hours(spark):
    closes = {1.0: 10.0, 1.2: 10.0, 1.4: 0.0, 2.1: 0.0, 2.3: 10.0, 30.0: 5.0}
    rows = [
        make_price_bar("AAA", 1, close, fetch_id=fetch_id, fetched_at=at(5, hour))
        for fetch_id, (hour, close) in enumerate(closes.items())
    ]
    versions = bar_versions(table(spark, PRICE_BARS, rows * 2))

    revisions = price_history.price_revisions(versions)
    snapshot = price_history.prices_as_of(versions, at(5, hour=30))

    assert values(revisions, "revision", "fetch_id", "factor") == [
        (1, 2, 0.0),
        (2, 4, None),
        (3, 5, 0.5),
    ]
    assert values(snapshot) == [("AAA", day(1), 10.0, 100, at(5, hour=2.3), 5.0, True)]
    assert price_history.prices_as_of(versions, at(5, hour=1)).isEmpty()


def collect_adjustment_events(spark, **downloads: dict[int, list]) -> list:
    """Collect adjustment events from each ticker's closes by fetch day. None marks an unfetched bar."""
    rows = [
        make_price_bar(ticker, bar_day, float(close), fetch_day)
        for ticker, fetches in downloads.items()
        for fetch_day, closes in fetches.items()
        for bar_day, close in enumerate(closes, 1)
        if close is not None
    ]
    events = price_adjustments(bar_versions(table(spark, PRICE_BARS, rows)))
    return values(events, "ticker", "fetch_id", "kind", "factor")


def test_adjustment_requires_all_earlier_closes_restated_by_same_factor(spark):
    restated = {
        "split": [5, 5, 10],
        "short": [40, 40],
        "dividend": [9.9] * 3,
        "one_fix": [9, 10, 10],
        "unlike": [1, 5, 100],
        "not_the_oldest": [10, 10, 5, 5],
        "raised": [10.1] * 3,
    }
    downloads = {
        ticker: {8: [10] * len(closes), 9: closes}
        for ticker, closes in restated.items()
    }
    assert collect_adjustment_events(spark, **downloads) == [
        ("dividend", 9, "dividend", 0.99),
        ("short", 9, "split", 4),
        ("split", 9, "split", 0.5),
    ]


def test_adjustment_events_are_deduplicated_across_downloads(spark):
    last_two_closes = [None] * 4 + [98] * 2
    last_four_closes = [None] * 2 + [98] * 4
    result = collect_adjustment_events(
        spark,
        once={10: [100] * 6, 11: last_two_closes, 12: last_four_closes, 13: [98] * 6},
        then_split={10: [100] * 6, 11: last_two_closes, 12: [49] * 4},
        twice={10: [100] * 2, 11: [98] * 2, 12: [96.04] * 2},
    )
    assert result == [
        ("once", 11, "dividend", 0.98),
        ("then_split", 11, "dividend", 0.98),
        ("then_split", 12, "split", 0.5),
        ("twice", 11, "dividend", 0.98),
        ("twice", 12, "dividend", pytest.approx(0.98)),
    ]


def test_weekly_bars_aggregate_monday_to_sunday_and_ignore_nulls(spark):
    rows = [
        ("AAA", "US", day(1), None, 9.0, None, 1.0, None),
        ("AAA", "US", day(3), 2.0, None, 0.5, 2.0, 10),
        ("AAA", "US", day(7), 3.0, 4.0, 1.0, 3.0, 5),
        ("AAA", "US", day(8), None, None, None, 4.0, None),
    ]
    assert values(price_history.weekly_bars(table(spark, RAW_PRICES, rows))) == [
        ("AAA", day(1), 2.0, 9.0, 0.5, 3.0, 15, 3),
        ("AAA", day(8), None, None, None, 4.0, None, 1),
    ]


def test_sector_index_compounds_mean_member_return(spark):
    bars = make_price_history(
        spark, {"AAA": [10, 12, 6], "BBB": [10, 10, 0], "no sector": [1, 9, 9]}
    )
    members = [
        ("AAA", "US", "", "Rail"),
        ("BBB", "US", "", "Rail"),
        ("no sector", "US"),
    ]
    index = sectors.sector_index_from_members(bars, table(spark, UNIVERSE, members))
    assert values(index, "date", "members", "index_value") == [
        (day(2), 2, pytest.approx(110)),
        (day(3), 1, pytest.approx(55)),
    ]
