"""Load and query the keyed tables. Each load runs on a copy and returns the updated copy."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.markets import JP, NIKKEI_225, SECTOR_WEIGHTS_SOURCE, WATCHED_KEYWORDS
from oilwake.operators.columns import union_relaxed
from oilwake.operators.sentiment import daily_sentiment
from oilwake.operators.sentiment_rules import make_rule_scorer
from oilwake.plans import analytics, daily, foundation, loads, validation
from oilwake.queries.inputs import Inputs
from oilwake.schemas import (
    NEWS_EVENTS,
    RAW_OIL_PRICES,
    RAW_PRICES,
    SECTOR_INDICES,
    SECTOR_MAP,
    SENTIMENT_MODIFIERS,
    UNIVERSE,
)
from oilwake.sinks.report import CsvReport
from oilwake.sinks.store import Store
from oilwake.workspace import new_scratch_path

EXTENDED_KEYWORDS = (*WATCHED_KEYWORDS, "copper", "grain", "turmoil")

MONTHLY_SECTOR_TRADING = """
    WITH trading AS (
        SELECT coalesce(p.market, '') AS market,
               coalesce(u.sector, '') AS sector,
               trunc(p.date, 'month') AS month,
               count(*) AS bars,
               count(DISTINCT p.ticker) AS tickers,
               sum(p.close * p.volume) AS turnover
        FROM raw_prices p LEFT JOIN universe u ON u.ticker = p.ticker
        WHERE abs(p.close) < double('infinity')
        GROUP BY ALL
    ), oil AS (
        SELECT trunc(date, 'month') AS month, avg(wti) AS mean_wti
        FROM raw_oil_prices
        WHERE abs(wti) < double('infinity')
        GROUP BY ALL
    )
    SELECT trading.*, oil.mean_wti
    FROM trading LEFT JOIN oil ON oil.month = trading.month
"""


def load_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three constituent lists and return the universe table.

    A stock in several lists is assigned by priority: Nikkei225, then TOPIX500, then SP500. Former
    members are retained so that their stored prices still map to a name and sector.
    """
    return _build_loaded_store(spark, data_dir, "universe").read(UNIVERSE)


def load_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the WTI and Brent responses and return the oil table ordered by date.

    The latest response per series and date is kept, because providers revise their initial values.
    """
    return (
        _build_loaded_store(spark, data_dir, "oil").read(RAW_OIL_PRICES).orderBy("date")
    )


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert long- and wide-format downloads for current members and return the price table.

    Members are the tickers in the latest crawl. Their historical rows are also replaced, since
    splits and dividends restate them. Rows for other tickers are unchanged.
    """
    return _build_loaded_store(spark, data_dir, "prices").read(RAW_PRICES)


def load_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the downloaded Nikkei 225 closes and return the stored series."""
    return _filter_headline_index(
        _build_loaded_store(spark, data_dir, "index").read(SECTOR_INDICES)
    )


def load_sector_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed workbooks and return the stored sector weights.

    The exchange publishes only current weights, so each fetch date adds one dated snapshot.
    """
    indices = _build_loaded_store(spark, data_dir, "sector_snapshot").read(
        SECTOR_INDICES
    )
    return indices.filter(F.col("source") == SECTOR_WEIGHTS_SOURCE)


def load_sector_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV histories and return the sector index table."""
    return _build_loaded_store(spark, data_dir, "sector_history").read(SECTOR_INDICES)


def load_news_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store feed items that match a watched keyword, and return the news table."""
    return _build_loaded_store(spark, data_dir, "news").read(NEWS_EVENTS)


def run_data_foundation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five base loads and report the eight tables' sizes and date ranges before and after.

    Missing tables are created, and the price load depends on the universe. An interrupted run is
    safe to retry.
    """
    inputs = Inputs(spark, data_dir)
    return foundation.run_data_foundation(inputs.working_store(), inputs)


def run_daily_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate every table, write the report and return the day's ranked signals.

    The result is the ``technical_screener`` output for the loaded tables, with each row's BUY, SELL
    or HOLD signal. An interrupted run is safe to retry.
    """
    inputs = Inputs(spark, data_dir)
    report = CsvReport(spark, new_scratch_path(spark, "report"))
    return daily.run_daily_signals(inputs.working_store(), inputs, report)


def run_backfill(
    spark: SparkSession,
    data_dir: str,
    index_sector: str = "fuel_extraction",
    start: date = date(2025, 3, 3),
    end: date = date(2025, 12, 23),
) -> DataFrame:
    """Backfill one sector and date range, and return the price, oil and Nikkei 225 values.

    Each value is labelled as inserted, replaced or kept. Out-of-scope rows are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    sectors = inputs.read(SECTOR_MAP).filter(F.col("index_sector") == index_sector)
    tickers = inputs.read(UNIVERSE).join(sectors, ["market", "sector"], "left_semi")
    store = inputs.working_store()
    options = loads.LoadOptions(tickers, start, end)
    writes = foundation.run_loads(store, inputs, foundation.BACKFILL_LOADS, options)
    prices, oil, index = (
        writes[name]
        .with_actions()
        .withColumn("table_name", F.lit(writes[name].spec.name))
        for name in foundation.BACKFILL_LOADS
    )
    series_dfs = [
        prices.withColumnsRenamed({"ticker": "series", "close": "value"}),
        oil.unpivot(
            ["table_name", "date", "action"], ["wti", "brent"], "series", "value"
        ),
        _filter_headline_index(index).withColumnsRenamed(
            {"sector": "series", "index_value": "value"}
        ),
    ]
    return union_relaxed(series_dfs).select(
        "table_name", "series", "date", "value", "action"
    )


def rescore_news_and_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore with extended keywords and the full rules; return scores with their old signals."""
    inputs = Inputs(spark, data_dir)
    store = inputs.working_store()
    foundation.run_loads(store, inputs, ["news"])
    analytics.build_scores(
        store, inputs.bars(), daily_sentiment(store.read(NEWS_EVENTS))
    )
    scorer = make_rule_scorer(inputs.read_or_empty(SENTIMENT_MODIFIERS))
    options = loads.LoadOptions(keywords=EXTENDED_KEYWORDS, scorer=scorer)
    return daily.rescore_news(store, inputs, options)


def validate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows that violate each of ten rules, and write out their keys for inspection."""
    inputs = Inputs(spark, data_dir)
    failures_path = new_scratch_path(spark, "failures")
    return validation.validate_store(
        inputs.working_store(), inputs.read(SECTOR_MAP), failures_path
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all downloaded bars and return the price table with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    return inputs.working_store().table(RAW_PRICES).upsert(inputs.bars()).with_actions()


def append_new_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each ticker's new dates and return the price table. Existing rows are unchanged.

    This incremental load rewrites no files, so it is cheap to run daily when restatements can wait.
    """
    inputs = Inputs(spark, data_dir)
    store = inputs.working_store()
    loads.append_new_prices(store, inputs.bars())
    return store.read(RAW_PRICES)


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the store with SQL for monthly trading activity per sector and the mean oil price."""
    return Inputs(spark, data_dir).working_store().sql(MONTHLY_SECTOR_TRADING)


def _filter_headline_index(indices: DataFrame) -> DataFrame:
    return indices.filter((F.col("market") == JP) & (F.col("sector") == NIKKEI_225))


def _build_loaded_store(spark: SparkSession, data_dir: str, load: str) -> Store:
    inputs = Inputs(spark, data_dir)
    store = inputs.working_store()
    foundation.run_loads(store, inputs, [load])
    return store
