"""Tests for oil sensitivity metrics, using synthetic series with known betas."""

import numpy as np
import pytest

from oilwake.operators import oil_events, oil_sensitivity
from oilwake.operators.oil_alignment import align_oil_sector, sector_pairs
from oilwake.schemas import (
    EVENT_WINDOWS,
    RAW_OIL_PRICES,
    SECTOR_INDICES,
    SECTOR_MAP,
    SECTOR_SENSITIVITY,
    UNIVERSE,
)
from tests.builders import NAN, day, table, values

OIL_RETURNS, MARKET_RETURNS = np.random.default_rng(5).normal(0, 0.02, (2, 80))


def returns_to_levels(returns: np.ndarray) -> list[tuple]:
    return [
        (day(n), level) for n, level in enumerate(np.cumprod(1 + returns).tolist(), 1)
    ]


def indices(spark, **returns: np.ndarray):
    rows = [
        (d, "US", sector, level)
        for sector, r in returns.items()
        for d, level in returns_to_levels(r)
    ]
    return table(spark, SECTOR_INDICES, rows)


@pytest.fixture
def oil(spark):
    return table(spark, RAW_OIL_PRICES, returns_to_levels(OIL_RETURNS))


def test_returns_align_on_common_valid_dates_and_are_null_across_long_gaps(spark):
    index_levels = {1: 100.0, 2: 1.0, 3: NAN, 11: 110.0, 22: 120.0}
    rows = [(day(n), "US", "rail", level, None) for n, level in index_levels.items()]
    rows += [(day(4), "US", "rail", 3.0, "JPX")]
    wti = {1: 50.0, 2: -37.0, 3: 1.0, 4: 1.0, 11: 75.0, 22: 80.0}
    oil = table(spark, RAW_OIL_PRICES, [(day(n), price) for n, price in wti.items()])
    aligned = align_oil_sector(table(spark, SECTOR_INDICES, rows), oil)
    assert values(aligned, "date", "previous_date", "sector_return", "oil_return") == [
        (day(1), None, None, None),
        (day(11), day(1), pytest.approx(0.1), 0.5),
        (day(22), day(11), None, None),
    ]


def test_sector_sensitivity_recovers_known_betas_per_event(spark, oil):
    sectors = indices(spark, airlines=-0.5 * OIL_RETURNS, frozen=0 * OIL_RETURNS)
    events = [
        ("shock", day(30), day(32)),
        ("blip", day(60), day(61)),
        ("past", day(-9), day(1)),
    ]
    result = oil_sensitivity.sector_sensitivity(
        sectors, oil, table(spark, EVENT_WINDOWS, events)
    )
    assert values(result.drop("market")) == [
        ("airlines", "blip", None, None),
        ("airlines", "shock", pytest.approx(-1), pytest.approx(-0.5)),
        ("frozen", "blip", None, None),
        ("frozen", "shock", None, 0.0),
    ]


def test_rolling_beta_tracks_regime_change_and_is_null_for_constant_oil_price(spark):
    oil_returns = np.where(np.arange(80) < 70, OIL_RETURNS, 0.0)
    sectors = indices(
        spark, drifting=np.repeat([2, -1], 40) * oil_returns, frozen=0 * oil_returns
    )
    pairs = sector_pairs(
        sectors, table(spark, RAW_OIL_PRICES, returns_to_levels(oil_returns))
    )
    result = {
        row[1:3]: row[3:]
        for row in values(oil_sensitivity.rolling_oil_beta(pairs, span=10))
    }
    assert min(result) == ("drifting", day(11))
    assert result["drifting", day(40)] == pytest.approx((1, 2))
    assert result["drifting", day(50)] == pytest.approx((-1, -1))
    assert result["drifting", day(80)] == (None, None)
    assert result["frozen", day(50)] == (None, 0.0)


def test_correlation_peaks_at_positive_shift_when_sector_lags_oil(spark, oil):
    pairs = sector_pairs(indices(spark, slow=np.roll(OIL_RETURNS, 2)), oil)
    peak = values(
        oil_sensitivity.oil_lead_lag(pairs), "correlation", "shift", "matches"
    )[-1]
    assert peak == (pytest.approx(1), 2, 77)


def test_oil_beta_controls_for_market_returns(spark, oil):
    market_returns = MARKET_RETURNS + 0.3 * OIL_RETURNS
    sectors = indices(
        spark,
        a=market_returns - OIL_RETURNS,
        b=market_returns,
        c=market_returns + 0.5 * OIL_RETURNS,
    )
    result = oil_sensitivity.oil_beta_net_of_market(sector_pairs(sectors, oil))
    assert values(result, "oil_beta") == pytest.approx([-1, 0, 0.5], abs=1e-9)
    assert values(result, "market_beta") == pytest.approx([1, 1, 1])
    collinear = sector_pairs(indices(spark, only=2 * OIL_RETURNS), oil)
    assert values(
        oil_sensitivity.oil_beta_net_of_market(collinear), "pairs", "oil_beta"
    ) == [(79, None)]


def test_event_performance_ranks_by_return_and_computes_max_drawdown(spark, oil):
    returns = {"bumpy": [0, 1, -0.75, 2], "steady": [0, 0, 0, 0.6], "brief": [0]}
    sectors = indices(
        spark, **{sector: np.array(series, float) for sector, series in returns.items()}
    )
    events = table(spark, EVENT_WINDOWS, [("shock", day(0), day(9))])
    result = oil_events.event_performance(align_oil_sector(sectors, oil), events)
    assert values(result, "rank", "sector", "sector_return", "max_drawdown") == [
        (1, "steady", pytest.approx(0.6), 0.0),
        (2, "bumpy", 0.5, 0.75),
    ]


def test_stocks_join_to_index_sectors_by_mapping_with_name_fallback(spark):
    sensitivities = [
        ("US", "air", "a", -0.6),
        ("US", "air", "b", 0.1),
        ("US", "rail", "a", 0.3),
    ]
    sectors = {
        "mapped": "Transport",
        "by name": "rail",
        "mapped away": "air",
        "unknown": None,
    }
    mapping = [("US", "Transport", name) for name in ("air", "air", "rail")] + [
        ("US", "air", "x")
    ]
    result = oil_sensitivity.sensitive_stocks(
        table(
            spark,
            UNIVERSE,
            [(ticker, "US", "", sector) for ticker, sector in sectors.items()],
        ),
        table(spark, SECTOR_SENSITIVITY, sensitivities),
        table(spark, SECTOR_MAP, mapping),
    )
    assert values(result, "ticker", "max_abs_correlation") == [
        ("by name", 0.3),
        ("mapped", 0.6),
    ]


def test_persistence_compares_only_with_previously_completed_events(spark):
    events = [
        ("first", day(1), day(9)),
        ("overlaps", day(9), day(30)),
        ("next", day(10), day(20)),
    ]
    betas = {"first": 1.0, "overlaps": -9.0, "next": 1.5}
    result = oil_sensitivity.sensitivity_persistence(
        table(
            spark,
            SECTOR_SENSITIVITY,
            [("US", "air", e, 0.5, b) for e, b in betas.items()],
        ),
        table(spark, EVENT_WINDOWS, events),
    )
    assert values(result) == [("US", "next", 1, None, 1.0, 0.5)]
