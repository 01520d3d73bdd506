"""Test fitted models and sketches for optimality conditions, error bounds and held-out accuracy."""

from datetime import UTC, datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oilwake.models import robust_beta, sector_clusters, signal_weights
from oilwake.models.direction import forecast_direction
from oilwake.models.headline_tone import predict_tone
from oilwake.models.robust_beta import fit_huber_regression, robust_oil_beta
from oilwake.models.sector_clusters import cluster_sectors
from oilwake.models.signal_weights import learn_signal_weights
from oilwake.operators.sketches import active_tickers
from oilwake.queries import models, prices, sql
from oilwake.queries.inputs import Inputs
from oilwake.schemas import (
    EVENT_WINDOWS,
    HEADLINES,
    PRICE_BARS,
    RAW_OIL_PRICES,
    SECTOR_SENSITIVITY,
)
from tests.builders import at, day, make_price_history, make_headline, table, values
from tests.compare import assert_same_rows, connect_duckdb

NEXT_WEEK_SQL = """
    -- uses: bars, technical_score
    SELECT *, lead(close, 5) OVER w AS later_close, lead(date, 5) OVER w AS later_date
    FROM bars JOIN technical_score USING (ticker, date)
    WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""
SECTOR_KEYS = ["market", "sector"]


@pytest.fixture(scope="module")
def ask(data_dir):
    return (
        lambda query: connect_duckdb(data_dir).sql(sql.inline_dependencies(query)).df()
    )


def huber_gradient(x, y, alpha, beta, threshold=0.01) -> np.ndarray:
    clipped_residuals = np.clip(y - alpha - beta * x, -threshold, threshold)
    return np.array(
        [clipped_residuals.mean(), (clipped_residuals * x).mean() / np.std(x)]
    )


def test_robust_betas_minimise_huber_loss(spark, data_dir, ask):
    fits = models.robust_oil_beta(spark, data_dir).toPandas().set_index(SECTOR_KEYS)
    series = ask("-- uses: sector_pairs\nFROM sector_pairs").groupby(SECTOR_KEYS)
    eligible_series = {key: pairs for key, pairs in series if len(pairs) >= 30}
    assert set(fits.index) == set(eligible_series)
    for key, pairs in eligible_series.items():
        fit = fits.loc[key]
        assert fit.pairs == len(pairs)
        assert (
            np.abs(huber_gradient(pairs.x, pairs.y, fit.alpha, fit.beta)).max() < 1e-11
        )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(30, 200),
    st.sampled_from([0, 1e-3, 0.02, 0.5, 20]),
)
def test_huber_fit_converges_with_heavy_tailed_noise(seed, num_samples, noise_scale):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.02, num_samples)
    y = 0.001 + 0.7 * x + noise_scale * rng.standard_cauchy(num_samples)
    assert np.abs(huber_gradient(x, y, *fit_huber_regression(x, y, 0.01))).max() < 1e-10


def test_robust_beta_tolerates_an_outlier_and_skips_short_or_constant_series(spark):
    oil_returns = np.random.default_rng(1).normal(0, 0.02, 60).tolist()
    rows = [
        ("US", "spiked", day(n), x, 9.0 if n == 7 else 0.5 * x)
        for n, x in enumerate(oil_returns)
    ]
    rows += [("US", "short", day(n), x, x) for n, x in enumerate(oil_returns[:29])]
    rows += [("US", "flat oil", day(n), 0.01, x) for n, x in enumerate(oil_returns)]
    schema = "market string, sector string, date date, oil_return double, sector_return double"
    fits = values(
        robust_oil_beta(table(spark, schema, rows)), "sector", "pairs", "beta"
    )
    assert fits == [("spiked", 60, pytest.approx(0.5, abs=0.02))]


def test_clusters_converge_and_are_numbered_by_mean_correlation(spark, data_dir, ask):
    actual = models.cluster_sectors(spark, data_dir).toPandas().set_index(SECTOR_KEYS)
    sensitivity = ask("-- uses: sector_sensitivity\nFROM sector_sensitivity").dropna(
        subset="correlation"
    )
    events = ask("FROM event_windows").event
    profiles = sensitivity.pivot(
        index=SECTOR_KEYS, columns="event", values="correlation"
    )
    assert set(profiles.index) == set(actual.index)
    profiles = profiles.reindex(index=actual.index, columns=events).fillna(0.0)
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)

    assert list(centroids.index) == [1, 2, 3, 4]
    assert centroids.mean(axis=1).is_monotonic_increasing
    assert np.allclose(actual.mean_correlation, profiles.mean(axis=1), atol=1e-9)
    assert np.allclose(
        actual.distance, distances[range(len(actual)), actual.cluster - 1], atol=1e-9
    )
    assert (actual.distance <= distances.min(axis=1) + 1e-4).all()


def test_clusters_are_independent_of_partitioning_and_row_order(spark, data_dir):
    inputs = Inputs(spark, data_dir)
    sensitivity = inputs.sector_sensitivity()
    events = inputs.read(EVENT_WINDOWS)
    shuffled_df = sensitivity.repartition(5).sortWithinPartitions("beta")
    assert_same_rows(
        cluster_sectors(shuffled_df, events), cluster_sectors(sensitivity, events)
    )


@pytest.mark.parametrize(
    "correlations, clusters",
    [
        ([None], []),
        ([0.4, 0.4, None], [1, 1]),
        ([0.9, -0.5, 0.9], [2, 1, 2]),
        ([0.0] * 6 + [1e-6, 2e-6, 0.9], [1] * 6 + [2, 3, 4]),
    ],
)
def test_few_distinct_profiles_each_get_a_cluster(spark, correlations, clusters):
    rows = [
        ("US", f"s{n}", "shock", value, 1.0) for n, value in enumerate(correlations)
    ]
    events = table(
        spark, EVENT_WINDOWS, [("shock", day(1), day(2)), ("quiet", day(3), day(4))]
    )
    actual_df = cluster_sectors(table(spark, SECTOR_SENSITIVITY, rows), events)
    assert [
        cluster for _, cluster in values(actual_df, "sector", "cluster")
    ] == clusters


def test_signal_weights_minimise_regularised_log_loss(spark, data_dir, ask):
    fit = models.learn_signal_weights(spark, data_dir).toPandas().set_index("term")
    bars = ask(NEXT_WEEK_SQL).query(
        "later_date < '2025-07-01' and close > 0 and later_close > 0"
    )
    weights = fit.weight.drop("intercept")
    votes = bars[[f"{term}_vote" for term in weights.index]].to_numpy(float)
    probabilities = 1 / (1 + np.exp(-fit.weight["intercept"] - votes @ weights.values))
    residuals = probabilities - (bars.later_close > bars.close).to_numpy()

    assert len(fit) == 6 and set(fit.examples) == {len(bars)}
    assert abs(residuals.mean()) < 1e-10
    assert np.abs(residuals @ votes / len(bars) + 0.001 * weights.values).max() < 1e-10


@pytest.mark.parametrize("closes", [[], [5] * 3, range(1, 40)])
def test_signal_weights_are_empty_unless_both_classes_are_present(spark, closes):
    assert (
        learn_signal_weights(
            make_price_history(spark, {"AAA": closes}), day(100)
        ).count()
        == 0
    )


def test_direction_forecast_beats_random_baseline_on_holdout_dates(
    spark, data_dir, ask
):
    forecast = models.learn_direction_forecast(spark, data_dir).toPandas()
    holdout = ask(NEXT_WEEK_SQL).query("date >= '2025-07-01'")
    joined = holdout.merge(
        forecast.assign(date=pd.to_datetime(forecast.date)), validate="1:1"
    )
    labelled = joined.dropna(subset="later_close")
    is_up = labelled.later_close > labelled.close
    auc = (labelled.probability_up.rank()[is_up].mean() - (is_up.sum() + 1) / 2) / (
        ~is_up
    ).sum()

    assert len(forecast) == len(holdout) == len(joined)
    assert forecast.probability_up.between(0, 1).all()
    assert auc > 0.56


def test_direction_forecast_has_no_lookahead_bias(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    as_of_date = F.lit("2025-09-15").cast("date")
    bars = inputs.bars()
    oil = inputs.read(RAW_OIL_PRICES)
    news = inputs.daily_sentiment()
    date_filter = F.col("date") <= as_of_date
    truncated_inputs = (
        bars.where(date_filter),
        oil.where(date_filter),
        news.where(F.col("date") < as_of_date),
    )
    assert_same_rows(
        forecast_direction(*truncated_inputs, models.PRICE_CUTOFF),
        forecast_direction(bars, oil, news, models.PRICE_CUTOFF).where(date_filter),
    )


def test_direction_forecast_is_neutral_without_history_oil_or_news(spark):
    bars = make_price_history(spark, {"AAA": [1, 0, -1]})
    empty_inputs = table(spark, RAW_OIL_PRICES, []), table(
        spark, "date date, mean_sentiment double", []
    )
    assert (
        values(forecast_direction(bars, *empty_inputs, day(1)), "probability_up")
        == [0.5] * 3
    )


def test_tone_beats_majority_class_baseline_on_holdout_stories(spark, data_dir, ask):
    predictions = (
        models.learn_headline_tone(spark, data_dir)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    stories = ask(
        "-- uses: stories\nSELECT id, label, published FROM stories"
    ).set_index("id")
    holdout = stories[
        stories.published >= datetime(2025, 10, 1, tzinfo=UTC)
    ].sort_index()
    labelled = predictions.dropna(subset="label")
    accuracy = (labelled.predicted == labelled.label).mean()

    assert predictions.label.equals(holdout.label.astype(float))
    assert predictions.predicted.isin([-1, 0, 1]).all()
    assert accuracy > labelled.label.value_counts(normalize=True).max() + 0.25


def test_tone_learns_new_words_and_negation_without_label_leakage(spark):
    train_set = [
        ("Tin zooms", 1),
        ("Tin wilts", -1),
        ("Tin idles", 0),
        ("Tin never zooms", -1),
    ]
    holdout_set = [
        ("ZINC ZOOMS", -1),
        ("zinc wilts", 7),
        ("Zinc never zooms", None),
        (None, 1),
    ]
    rows = [
        make_headline(n, f"a{n}", t, at(1), label=label)
        for n, (t, label) in enumerate(train_set)
    ]
    rows += [
        make_headline(n, f"b{n}", t, at(9), label=label)
        for n, (t, label) in enumerate(holdout_set)
    ]
    stories = table(
        spark, HEADLINES, [*rows, make_headline(9, "undated", "Tin zooms", None, at(9))]
    )
    assert values(predict_tone(stories, at(5))) == [
        ("b0", -1, 1),
        ("b1", 7, -1),
        ("b2", None, -1),
        ("b3", 1, 0),
    ]
    assert set(values(predict_tone(stories, at(0)), "predicted")) == {0}


def test_turnover_quantile_rank_error_is_within_half_a_percent(spark, data_dir, ask):
    quantiles = prices.approx_turnover_quantiles(spark, data_dir).toPandas()
    groups = ask("""
        -- uses: bars
        SELECT market, date_trunc('month', date) AS month, list_sort(list(close * volume)) AS sorted
        FROM bars WHERE volume IS NOT NULL GROUP BY ALL
    """)
    joined = groups.merge(quantiles.assign(month=pd.to_datetime(quantiles.month)))
    assert len(joined) == len(quantiles) == 4 * len(groups)
    for row in joined.itertuples():
        count = len(row.sorted)
        min_rank = max(int(np.floor((row.percent / 100 - 0.005) * count)), 1)
        max_rank = min(int(np.ceil((row.percent / 100 + 0.005) * count)) + 1, count)
        assert row.bars == count
        assert row.sorted[min_rank - 1] <= row.turnover <= row.sorted[max_rank - 1]


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir, ask):
    key_columns = ["market", "period"]
    estimates = (
        prices.approx_active_tickers(spark, data_dir)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    exact = ask("""
        -- uses: landed_bars
        SELECT market, year(date)::VARCHAR AS period, count(*) AS landed_rows,
               count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS ticker_days
        FROM landed_bars WHERE isfinite(close) GROUP BY CUBE (1, 2)
    """)
    exact = exact.fillna("ALL").set_index(key_columns).sort_index()
    assert estimates.landed_rows.equals(exact.landed_rows)
    assert ((estimates - exact).abs() <= 0.05 * exact).all(axis=None)


def test_duplicate_downloads_do_not_change_approx_distinct_counts(spark, data_dir):
    downloads = Inputs(spark, data_dir).read(PRICE_BARS)
    duplicated_df = downloads.union(downloads).repartition(7)
    assert_same_rows(
        *(active_tickers(df).drop("landed_rows") for df in (duplicated_df, downloads))
    )


def test_fit_raises_when_it_does_not_converge(spark, data_root, monkeypatch):
    for module in (robust_beta, sector_clusters, signal_weights):
        monkeypatch.setattr(module, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_huber_regression(np.arange(5.0), np.arange(5.0) ** 3, 0.01)
    for query in (models.learn_signal_weights, models.cluster_sectors):
        with pytest.raises(ArithmeticError, match="did not settle"):
            query(spark, str(data_root / "sf0.001"))
