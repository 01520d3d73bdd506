"""Queries that parse landed downloads without writing any tables."""

from pyspark.sql import DataFrame, SparkSession

from oilwake.operators.batches import build_oil_batch, build_sector_index_batch
from oilwake.queries.inputs import Inputs
from oilwake.schemas import PAYLOADS, PRICE_FRAMES, WORKBOOKS
from oilwake.sources import constituents, html_pages, price_frames
from oilwake.sources.index_csv import parse_index_csv
from oilwake.sources.outcomes import response_outcomes
from oilwake.sources.rss import first_seen, parse_rss
from oilwake.sources.sector_weights import parse_sector_weights
from oilwake.sources.series_json import parse_series_json
from oilwake.sources.workbooks import parse_workbooks


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate overlapping downloads into one daily bar per ticker and date.

    Keeps the latest download that has a close, since later downloads include split and dividend
    adjustments. Bars for the fetch date are incomplete and are excluded.
    """
    return Inputs(spark, data_dir).bars()


def prices_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format downloads into one bar per frame, ticker and date."""
    return price_frames.prices_wide_to_long(Inputs(spark, data_dir).read(PRICE_FRAMES))


def ingest_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dated observations from every JSON time-series response."""
    parsed = parse_series_json(Inputs(spark, data_dir).read(PAYLOADS))
    return parsed.reported_rows().drop("fetched_at")


def oil_full_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine landed WTI and Brent prices in date order, with null where either is missing."""
    parsed = parse_series_json(Inputs(spark, data_dir).read(PAYLOADS))
    return build_oil_batch(parsed.rows).orderBy("date")


def ingest_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping wide-format downloads into one headline index close per date."""
    parsed = price_frames.parse_index_frames(Inputs(spark, data_dir).read(PRICE_FRAMES))
    return build_sector_index_batch(parsed.rows, parsed.id_column)


def ingest_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping CSV histories into one level per sector index and date."""
    parsed = parse_index_csv(Inputs(spark, data_dir).read(PAYLOADS))
    return build_sector_index_batch(parsed.rows, parsed.id_column)


def ingest_sector_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exchange's workbooks into one weight per sector and fetch date."""
    parsed = parse_sector_weights(Inputs(spark, data_dir).read(WORKBOOKS))
    return build_sector_index_batch(parsed.rows, parsed.id_column)


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headings and table rows from every landed page, in document order."""
    return html_pages.html_table_rows(Inputs(spark, data_dir).read(PAYLOADS))


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows from the first sheet of every landed workbook."""
    parsed = parse_workbooks(Inputs(spark, data_dir).read(WORKBOOKS))
    return parsed.reported_rows().drop("fetched_at")


def constituents_sectioned_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Nikkei225 constituents from each landed page, taking sectors from section headings."""
    return constituents.parse_sectioned_pages(
        Inputs(spark, data_dir).read(PAYLOADS)
    ).rows


def constituents_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse TOPIX500 constituents from each landed exchange listing."""
    return constituents.parse_listings(
        Inputs(spark, data_dir).read(WORKBOOKS)
    ).reported_rows()


def constituents_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse SP500 constituents from each landed page."""
    return constituents.parse_member_tables(Inputs(spark, data_dir).read(PAYLOADS)).rows


def ingest_rss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate feed items, keeping the version from the earliest poll."""
    items = first_seen(
        parse_rss(Inputs(spark, data_dir).read(PAYLOADS)).reported_rows()
    )
    items = items.withColumnRenamed("fetched_at", "first_seen")
    return items.select("id", "published", "source", "title", "first_seen")


def source_fault_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed response's parsed row count, or the reason it produced no rows.

    Loads skip failed and malformed responses, so use this query to see what was skipped.
    """
    inputs = Inputs(spark, data_dir)
    return response_outcomes(inputs.read(PAYLOADS), inputs.read(WORKBOOKS))
