"""Render daily rankings as HTML, with one self-contained page per date."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.filesystem import Folder
from oilwake.operators.screening import top_stocks_report
from oilwake.sinks.editions import new_edition, write_named_files

# Maps each report column to its heading and data type.
_REPORT_COLUMNS = {
    "market": ("Market", "string"),
    "rank": ("Rank", "int"),
    "ticker": ("Ticker", "string"),
    "name": ("Name", "string"),
    "sector": ("Sector", "string"),
    "final_score": ("Score", "double"),
    "signal": ("Signal", "string"),
}
_HEAD = '<!DOCTYPE html><html><head><meta charset="utf-8">'
_PAGE_TEMPLATE = (
    f"{_HEAD}<title>Top stocks of %1$s</title><style>"
    "td, th { padding: 0.2em 0.8em; text-align: left; white-space: pre-wrap } "
    ".BUY, .SELL { font-weight: bold }"
    "</style></head><body><h2>Top stocks of %1$s</h2><table><thead><tr>"
    + "".join(f"<th>{heading}</th>" for heading, _ in _REPORT_COLUMNS.values())
    + "</tr></thead><tbody>%2$s</tbody></table></body></html>"
)
_ROW_TEMPLATE = '<tr class="%s">' + "<td>%s</td>" * len(_REPORT_COLUMNS) + "</tr>"
_INDEX_NAME = "index.html"
_INDEX_TEMPLATE = (
    _HEAD + "<title>Top stocks</title></head><body><ul>\n{}</ul></body></html>\n"
)
_LINK_TEMPLATE = '<li><a href="{0}.html">{0}</a></li>\n'
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "\r": "&#13;"}


def report_pages(
    scores: DataFrame, universe: DataFrame, top_n: int = 10, decimals: int = 3
) -> DataFrame:
    """Render one HTML ``page`` per ``date`` with the ``top_n`` final scores in each market.

    Rows are limited to ``top_n`` per market before they are aggregated by date.
    """
    score = F.format_string(f"%.{decimals}f", F.round("final_score", decimals) + 0.0)
    escaped = (
        _replace_all(F.col(name), _ENTITIES.items())
        for name in ("ticker", "name", "sector")
    )
    markup = F.format_string(
        _ROW_TEMPLATE, "signal", "market", "rank", *escaped, score, "signal"
    )
    row = F.struct("market", "rank", markup.alias("markup"))
    body = F.array_join(F.sort_array(F.collect_list(row))["markup"], "")
    page = F.format_string(_PAGE_TEMPLATE, F.col("date").cast("string"), body)
    return (
        top_stocks_report(scores, universe, top_n)
        .groupBy("date")
        .agg(page.alias("page"))
    )


class HtmlReport:
    """A directory with one ``yyyy-MM-dd.html`` page per date and an index sorted newest first."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def write(self, scores: DataFrame, universe: DataFrame, top_n: int = 10) -> None:
        """Replace all pages and archive the previous ones. A failed write replaces nothing."""
        pages = report_pages(scores, universe, top_n, decimals=10)
        file_name = F.concat(F.col("date").cast("string"), F.lit(".html")).alias("name")
        with new_edition(self._folder, r"(index|\d{4}-\d\d-\d\d)\.html") as staging:
            write_named_files(
                pages.select(file_name, F.col("page").alias("content")), staging
            )
            dates = (name.removesuffix(".html") for name in reversed(staging.names()))
            staging.write_text(
                _INDEX_NAME,
                _INDEX_TEMPLATE.format("".join(map(_LINK_TEMPLATE.format, dates))),
            )

    def read(self) -> DataFrame:
        """Parse table rows from pages linked in the index, with 1-based page and row positions."""
        files = self._spark.read.text(
            self._folder.path, wholetext=True, pathGlobFilter="*.html"
        )
        index = self._spark.read.text(self._folder.join(_INDEX_NAME), wholetext=True)
        links = index.select(_explode_matches('<a href="(.*?)">').alias("link", "page"))
        rows = files.select(
            F.col("_metadata.file_name").alias("page"),
            _explode_matches("<tr (.*?)</tr>").alias("row", "markup"),
        ).withColumn(
            "cells", F.regexp_extract_all("markup", F.lit("(?s)<td>(.*?)</td>"))
        )
        unescape_pairs = [
            (entity, character) for character, entity in reversed(_ENTITIES.items())
        ]
        return rows.join(links, "page").select(
            "page",
            (F.col("link") + 1).alias("page_position"),
            (F.col("row") + 1).alias("row_position"),
            *(
                _replace_all(F.col("cells")[cell_index], unescape_pairs)
                .cast(data_type)
                .alias(name)
                for cell_index, (name, (_, data_type)) in enumerate(
                    _REPORT_COLUMNS.items()
                )
            ),
        )


def _explode_matches(pattern: str) -> Column:
    return F.posexplode(F.regexp_extract_all("value", F.lit(f"(?s){pattern}")))


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
