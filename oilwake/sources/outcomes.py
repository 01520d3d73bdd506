"""Report the outcome of every landed response: its row count, or why it produced no rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.operators.columns import union_relaxed
from oilwake.sources.constituents import (
    parse_listings,
    parse_member_tables,
    parse_sectioned_pages,
)
from oilwake.sources.index_csv import parse_index_csv
from oilwake.sources.responses import ParseResult, fetch_failed, fetch_problem
from oilwake.sources.rss import parse_rss
from oilwake.sources.sector_weights import parse_sector_weights
from oilwake.sources.series_json import parse_series_json

_PAYLOAD_PARSERS = (
    parse_series_json,
    parse_index_csv,
    parse_sectioned_pages,
    parse_member_tables,
    parse_rss,
)
_WORKBOOK_PARSERS = (parse_listings, parse_sector_weights)


def response_outcomes(payloads: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Return each response's outcome (``ok``, ``no_rows`` or ``failed``), row count and reason."""
    return _summarise_outcomes(
        payloads, "payloads", "payload_id", _PAYLOAD_PARSERS
    ).unionByName(
        _summarise_outcomes(workbooks, "workbooks", "workbook_id", _WORKBOOK_PARSERS)
    )


def _summarise_outcomes(
    responses: DataFrame,
    origin: str,
    id_column: str,
    parsers: Sequence[Callable[[DataFrame], ParseResult]],
) -> DataFrame:
    successful = responses.filter(~fetch_failed())
    records = [
        parse(successful).records.select(id_column, "problem") for parse in parsers
    ]
    parse_stats = (
        union_relaxed(records)
        .groupBy(id_column)
        .agg(
            F.count_if(F.col("problem").isNull()).alias("rows"),
            F.min("problem").alias("problem"),
        )
    )
    row_count = F.coalesce("rows", F.lit(0))
    outcome = (
        F.when(fetch_failed(), "failed").when(row_count == 0, "no_rows").otherwise("ok")
    )
    reason = F.coalesce(fetch_problem(), "problem", F.lit("unknown kind"))
    return responses.join(parse_stats, id_column, "left").select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("source_id"),
        "kind",
        outcome.alias("outcome"),
        row_count.alias("row_count"),
        F.when(row_count == 0, reason).alias("reason"),
    )
