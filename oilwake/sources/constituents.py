"""Parse the three constituent lists into one row per response and ticker.

Every window here is partitioned by page or workbook, so each list needs a single shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from oilwake.functions.csv import csv_fields, csv_lines, unquote
from oilwake.functions.dates import utc_day
from oilwake.functions.numeric import parse_decimal
from oilwake.functions.text import (
    MISSING_MARKERS,
    normalize_missing_text,
    clean_heading,
    collapse_spaces,
    normalise_header,
    null_to_empty,
    strip_text,
)
from oilwake.functions.tickers import jp_ticker, us_ticker
from oilwake.markets import JP, NIKKEI_225, SP_500, TOPIX_500, US
from oilwake.operators.columns import union_relaxed
from oilwake.operators.partitions import partition_responses
from oilwake.operators.ranking import first_per_key
from oilwake.sources.html_pages import page_nodes
from oilwake.sources.responses import ParseResult, fetch_failed, filter_by_kind
from oilwake.sources.workbooks import parse_workbooks

# The exchange listing's column headers, and its size tiers Core30, Large70 and Mid400.
LISTING_HEADERS = {
    "code": "コード",
    "name": "銘柄名",
    "sector": "33業種区分",
    "tier": "規模コード",
}
LISTED_TIERS = (1, 2, 4)

# The HTML class and id of the constituent tables on the two page types, and the US table's headers.
SECTOR_TABLE_CLASS = "wikitable"
MEMBER_TABLE_ID = "constituents"
MEMBER_TABLE_HEADERS = {"symbol": "symbol", "name": "security", "sector": "gics_sector"}


def parse_sectioned_pages(payloads: DataFrame) -> ParseResult:
    """Parse Nikkei225 members from pages with a code and name table under each sector heading."""
    is_member_row = (
        F.array_contains("table_classes", SECTOR_TABLE_CLASS)
        & F.col("in_first_body")
        & (F.array_size("cells") >= 2)
    )
    nodes = partition_responses(
        page_nodes(filter_by_kind(payloads, "sectioned_html")), "payload_id"
    )
    candidates = with_nearest_heading(
        nodes.withColumn("text", clean_heading("text"))
    ).withColumns(
        {
            "ticker": F.when(is_member_row, jp_ticker(F.get("cells", 0))),
            "name": F.get("cells", 1),
            "sector": F.col("heading"),
        }
    )
    return _deduplicate_members(candidates, "payload_id", "position", JP, NIKKEI_225)


def parse_listings(workbooks: DataFrame) -> ParseResult:
    """Parse TOPIX500 members: the securities in the exchange listing's three largest size tiers."""
    return _parse_listing_rows(
        parse_workbooks(filter_by_kind(workbooks, "listing")).records, "workbook_id"
    )


def parse_listing_files(spark: SparkSession, folder: str) -> ParseResult:
    """Parse TOPIX500 members from a folder of UTF-8 CSV listings, identified by ``file_name``.

    Each file has its own header, and its modification time is used as ``fetched_at``.
    """
    lines = csv_lines(F.make_valid_utf8(F.col("content").cast("string")))
    files = spark.read.format("binaryFile").load(folder)
    records = files.select(
        "_metadata.file_name",
        F.col("modificationTime").alias("fetched_at"),
        F.lit(None).cast("string").alias("problem"),
        F.posexplode_outer(lines).alias("sheet_row", "line"),
    )
    cells = F.transform(csv_fields("line"), unquote)
    return _parse_listing_rows(records.withColumn("cells", cells), "file_name")


def _parse_listing_rows(df: DataFrame, id_column: str) -> ParseResult:
    df = partition_responses(df, id_column)
    sheet_window = Window.partitionBy(id_column).orderBy("sheet_row")
    in_listed_tier = parse_decimal("tier").isin(*LISTED_TIERS)
    missing_tier_error = F.when(F.col("tier_at") == 0, "no size tier column")
    candidates = fields_by_header(
        df, sheet_window, F.col("cells"), LISTING_HEADERS
    ).withColumns(
        {
            "ticker": F.when(in_listed_tier, jp_ticker(strip_text("code"))),
            "name": normalize_missing_text(strip_text("name")),
            "sector": normalize_missing_text(
                strip_text("sector"), (*MISSING_MARKERS, "-")
            ),
            "problem": F.coalesce("problem", missing_tier_error),
        }
    )
    return _deduplicate_members(candidates, id_column, "sheet_row", JP, TOPIX_500)


def parse_member_tables(payloads: DataFrame) -> ParseResult:
    """Parse SP500 members from the first constituents table of each page."""
    page_window = Window.partitionBy("payload_id")
    candidate_table = F.when(
        F.col("table_id") == MEMBER_TABLE_ID, F.col("table_number")
    )
    in_member_table = F.col("table_number") == F.min(candidate_table).over(page_window)
    nodes = page_nodes(filter_by_kind(payloads, "table_html"), strip_fragments=False)
    df = partition_responses(nodes, "payload_id").withColumn(
        "cells", F.when(in_member_table, F.transform("cells", collapse_spaces))
    )
    header_names = F.transform("cells", normalise_header)
    fields = fields_by_header(
        df, page_window.orderBy("position"), header_names, MEMBER_TABLE_HEADERS
    )
    candidates = fields.withColumn("ticker", us_ticker("symbol"))
    return _deduplicate_members(candidates, "payload_id", "position", US, SP_500)


def parse_constituents(payloads: DataFrame, workbooks: DataFrame) -> ParseResult:
    """Parse and union all three lists, with the page or workbook id as ``source_id``."""
    results = (
        parse_sectioned_pages(payloads),
        parse_listings(workbooks),
        parse_member_tables(payloads),
    )
    records = [
        result.records.withColumnRenamed(result.id_column, "source_id")
        for result in results
    ]
    return ParseResult("constituent lists", "source_id", union_relaxed(records))


def recent_constituents(payloads: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return constituent rows, including every row of the latest crawl that produced any.

    Earlier crawls are parsed only if the latest day's responses contain no valid rows.
    """
    responses = filter_by_kind(
        payloads, "sectioned_html", "table_html"
    ), filter_by_kind(workbooks, "listing")
    day = utc_day("fetched_at").alias("day")
    successful_days = union_relaxed(
        [df.filter(~fetch_failed()).select(day) for df in responses]
    )
    (last_day,) = successful_days.agg(F.max("day")).first()
    latest = parse_constituents(
        *(df.filter(day >= last_day) for df in responses)
    ).reported_rows()
    return (
        parse_constituents(*responses).reported_rows() if latest.isEmpty() else latest
    )


def with_nearest_heading(nodes: DataFrame) -> DataFrame:
    """Add ``heading``: the last section heading before the node's table, or an empty string."""
    document_order = (
        F.coalesce("table_start", "position"),
        F.col("table_number").asc_nulls_first(),
    )
    window = Window.partitionBy("payload_id").orderBy(*document_order)
    return nodes.withColumn(
        "heading", null_to_empty(F.last("text", ignorenulls=True).over(window))
    )


def fields_by_header(
    df: DataFrame, window: WindowSpec, header_names: Column, headers: dict[str, str]
) -> DataFrame:
    """Extract columns from ``cells``, using each table's first row with cells as its header.

    ``header_names`` converts a row's cells to header names, and ``headers`` maps each output column
    to its header name. ``<column>_at`` is that header's 1-based position, or 0 if it is missing.
    Missing columns and cells, and the header row itself, yield empty strings.
    """
    is_header = F.col("_row") == 1
    data_cells = F.when(~is_header, F.col("cells"))
    positions = {
        f"{column}_at": F.max(
            F.when(is_header, F.array_position(header_names, name))
        ).over(window)
        for column, name in headers.items()
    }
    fields = {
        column: null_to_empty(F.get(data_cells, F.col(f"{column}_at").cast("int") - 1))
        for column in headers
    }
    numbered = df.withColumn("_row", F.count("cells").over(window))
    return numbered.withColumns(positions).withColumns(fields).drop("_row")


def _deduplicate_members(
    candidates: DataFrame,
    id_column: str,
    order_column: str,
    market: str,
    index_name: str,
) -> ParseResult:
    """Keep the first row per response and ticker; a response with no tickers yields one reject."""
    ticker_is_null = F.col("ticker").isNull()
    records = (
        first_per_key(candidates, [id_column, "ticker"], [order_column])
        .withColumn("members", F.count("ticker").over(Window.partitionBy(id_column)))
        .filter(~ticker_is_null | (F.col("members") == 0))
        .select(
            id_column,
            "fetched_at",
            "ticker",
            F.lit(market).alias("market"),
            "name",
            "sector",
            F.lit(index_name).alias("index_name"),
            F.when(
                ticker_is_null, F.coalesce("problem", F.lit("no constituents"))
            ).alias("problem"),
        )
    )
    return ParseResult(f"{index_name} list", id_column, records)
