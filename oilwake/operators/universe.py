"""Build the stock universe from repeated crawls of the index constituent lists."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions.dates import utc_day
from oilwake.functions.text import null_to_empty, string_array_literal
from oilwake.markets import JP, LIST_PRIORITY, US
from oilwake.operators.broadcasts import with_lookup_join_hint
from oilwake.operators.ranking import descending, first_per_key, with_version
from oilwake.operators.series import past_return
from oilwake.schemas import UNIVERSE
from oilwake.workspace import materialise


def build_universe(constituents: DataFrame) -> DataFrame:
    """Deduplicate to one row per ticker ever listed, taken whole from its latest crawl date.

    Ties are broken by list priority, then by the latest response. This is a single-pass equivalent
    of loading the crawls sequentially.
    """
    latest = first_per_key(
        with_listing_version(constituents), UNIVERSE.key, descending("version")
    )
    return latest.select(*UNIVERSE.columns)


def with_listing_version(constituents: DataFrame) -> DataFrame:
    """Add ``version`` for deduplication; the universe keeps each ticker's highest version."""
    return with_version(
        constituents, _crawl_date(), -_list_priority(), "fetched_at", "source_id"
    )


def current_tickers(constituents: DataFrame) -> DataFrame:
    """Return the distinct tickers listed on the latest crawl date."""
    latest_date = constituents.select(F.max(_crawl_date())).scalar()
    return constituents.filter(_crawl_date() == latest_date).select("ticker").distinct()


def make_member_filter(members: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to the tickers in ``members``.

    The tickers are counted once to choose the join hint. If they are small enough to broadcast,
    downloads are filtered before any shuffle.
    """
    tickers = materialise(members.select("ticker").distinct())
    ticker_lookup = with_lookup_join_hint(tickers, tickers.count())
    return lambda df: df.join(ticker_lookup, "ticker", "left_semi")


def sector_members(universe: DataFrame) -> DataFrame:
    """Return each ticker's market and sector, with nulls as empty strings for use as keys."""
    return universe.select(
        "ticker", *(null_to_empty(name).alias(name) for name in ("market", "sector"))
    )


def universe_market_counts(constituents: DataFrame) -> DataFrame:
    """Count tickers per crawl date: in total, by market, and in more than one list."""
    return (
        constituents.groupBy(_crawl_date().alias("crawl_date"), "ticker")
        .agg(
            F.min_by("market", _list_priority()).alias("market"),
            (F.max(_list_priority()) > F.min(_list_priority())).alias("shared"),
        )
        .groupBy("crawl_date")
        .agg(*market_counts(), F.count_if("shared").alias("in_several_lists"))
    )


def market_counts() -> list[Column]:
    """Return total and per-market ticker count aggregates. Assumes one row per ticker."""
    return [
        F.count("*").alias("tickers"),
        F.count_if(F.col("market") == JP).alias("jp_tickers"),
        F.count_if(F.col("market") == US).alias("us_tickers"),
    ]


def membership_history(constituents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per index, ticker and run of consecutive crawls.

    ``valid_to`` is the date of the first crawl without the ticker, or null for current members.
    Dates with no rows for an index do not count as crawls, so an outage does not end a membership.
    """
    snapshots = constituents.select(
        "index_name", "ticker", _crawl_date().alias("day")
    ).distinct()
    index_window = Window.partitionBy("index_name").orderBy("day")
    crawls = (
        snapshots.select("index_name", "day")
        .distinct()
        .withColumn("crawl", F.row_number().over(index_window))
        .withColumn("next_day", F.lead("day").over(index_window))
    )
    times_listed = F.row_number().over(
        Window.partitionBy("index_name", "ticker").orderBy("day")
    )
    return (
        snapshots.join(crawls, ["index_name", "day"])
        .withColumn("crawls_missed", F.col("crawl") - times_listed)
        .groupBy("index_name", "ticker", "crawls_missed")
        .agg(
            F.min("day").alias("valid_from"),
            F.max_by("next_day", "day").alias("valid_to"),
            F.count("*").cast("int").alias("crawls"),
        )
        .drop("crawls_missed")
    )


def survivorship_bias(bars: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compare the mean returns of point-in-time and current members per index and date.

    ``memberships`` is the output of ``membership_history``. The difference, ``bias``, is how much
    using the current constituents for a past date overstates that date's return.
    """
    day = F.col("date")
    is_current = F.col("valid_to").isNull()
    was_member = (day >= F.col("valid_from")) & (is_current | (day < F.col("valid_to")))
    member_return, survivor_return = (
        F.when(c, F.col("change")) for c in (was_member, is_current)
    )
    return (
        bars.select("ticker", "date", past_return().alias("change"))
        .join(memberships, "ticker")
        .groupBy("index_name", "date")
        .agg(
            F.count(member_return).cast("int").alias("members"),
            F.avg(member_return).alias("member_return"),
            F.avg(survivor_return).alias("survivor_return"),
        )
        .filter(F.col("members") > 0)
        .withColumn("bias", F.col("survivor_return") - F.col("member_return"))
    )


def _crawl_date() -> Column:
    return utc_day("fetched_at")


def _list_priority() -> Column:
    return F.array_position(string_array_literal(LIST_PRIORITY), F.col("index_name"))
