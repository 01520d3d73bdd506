"""Tests for distributed ranks and medians, as-of joins and date range joins."""

import numpy as np
import pandas as pd
import pytest

from oilwake.operators.date_joins import join_as_of, join_date_ranges
from oilwake.operators.ranking import exact_median, rank_spans
from oilwake.schemas import EVENT_WINDOWS, RAW_OIL_PRICES
from tests.builders import NAN, day, table, values


@pytest.fixture
def lopsided(configure) -> pd.DataFrame:
    """Disable AQE partition coalescing and return skewed groups with many tied scores."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups = ["huge"] * 3000 + ["odd"] * 7 + ["pair"] * 2 + ["single"]
    scores = np.random.default_rng(3).integers(0, 400, len(groups)).astype(float)
    return pd.DataFrame({"team": groups, "score": scores})


def test_distributed_ranks_match_pandas_for_skewed_groups(spark, lopsided):
    result = rank_spans(spark.createDataFrame(lopsided), ["team"], ["score"]).toPandas()
    by_team = result.groupby("team").score
    assert len(result) == len(lopsided)
    assert (result.first_rank == by_team.rank(method="min")).all()
    assert (result.last_rank == by_team.rank(method="max")).all()
    assert (result.group_size == by_team.transform("size")).all()


def test_distributed_median_is_exact(spark, lopsided):
    result = exact_median(spark.createDataFrame(lopsided), ["team"], "score", "median")
    assert dict(values(result)) == lopsided.groupby("team").score.median().to_dict()


def test_as_of_join_uses_latest_finite_value_per_column(spark):
    dates = table(spark, "date date", [(day(n),) for n in (1, 2, 4, 5, 400)])
    oil = [(day(2), -37.0, None), (day(3), NAN, 80.0), (day(5), 71.0, None)]
    assert values(
        join_as_of(dates, table(spark, RAW_OIL_PRICES, oil), ["wti", "brent"])
    ) == [
        (day(1), None, None, None, None),
        (day(2), -37.0, day(2), None, None),
        (day(4), -37.0, day(2), 80.0, day(3)),
        (day(5), 71.0, day(5), 80.0, day(3)),
        (day(400), 71.0, day(5), 80.0, day(3)),
    ]
    assert (
        values(join_as_of(dates, table(spark, RAW_OIL_PRICES, []), ["wti"]), "wti")
        == [None] * 5
    )


def test_range_join_has_inclusive_bounds_and_matches_all_overlapping_ranges(spark):
    dates = table(spark, "date date", [(day(n),) for n in (-41, -40, 45, 46)])
    events = [
        ("long", day(-40), day(45)),
        ("day", day(45), day(45)),
        ("reversed", day(99), day(1)),
    ]
    assert values(
        join_date_ranges(dates, table(spark, EVENT_WINDOWS, events)), "date", "event"
    ) == [
        (day(-40), "long"),
        (day(45), "day"),
        (day(45), "long"),
    ]
