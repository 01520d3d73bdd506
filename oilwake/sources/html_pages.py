"""Flatten HTML pages into a DataFrame of headings, tables and table rows.

Spark's XML functions reject real-world HTML, so the standard library's lenient tokenizer runs on
the executors. It only flattens a page; ``constituents`` interprets the rows.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.sources.responses import filter_by_kind, parse_bodies, validate_bodies

_NODE_FIELDS = (
    "position int, node string, text string, table_number int, table_id string, "
    "table_classes array<string>, table_start int, in_first_body boolean, cells array<string>"
)
_SECTION_HEADINGS = {"h2", "h3", "h4"}
_HEADINGS = {"h1", *_SECTION_HEADINGS, "h5", "h6"}
_CELLS = {"td", "th"}
_ROW_GROUPS = {"thead", "tbody", "tfoot"}


def page_nodes(pages: DataFrame, strip_fragments: bool = True) -> DataFrame:
    """Return one row per ``heading``, ``table`` and ``row`` node, or one with the page's ``problem``.

    ``position`` numbers headings and rows in document order, and ``table_start`` is the last
    position before a table opens. Text fragments are stripped before they are joined, which suits
    Japanese; without ``strip_fragments`` the whitespace between them is preserved.
    """
    flatten = functools.partial(_parse_page_nodes, strip_fragments=strip_fragments)
    bodies = validate_bodies(pages, "payload_id")
    return parse_bodies(bodies, flatten, _NODE_FIELDS, "no headings or tables")


def html_table_rows(payloads: DataFrame) -> DataFrame:
    """Return the section headings and table rows of all landed pages, numbered in document order."""
    return (
        page_nodes(filter_by_kind(payloads, "sectioned_html", "table_html"))
        .filter(F.col("node").isin("heading", "row"))
        .drop("fetched_at", "table_start", "in_first_body", "problem")
    )


@dataclass
class _Table:
    number: int
    start: int
    attributes: dict[str, str | None]
    rows: list[tuple[int, int, list[list[str]]]] = field(default_factory=list)
    bodies: int = 0
    open_body: int = 0
    open_row: list[list[str]] | None = None
    open_cell: list[str] | None = None


class _OutlineParser(HTMLParser):
    """Collects text fragments by heading and by cell. A cell or row ends when the next begins."""

    def __init__(self):
        super().__init__()
        self.headings: list[tuple[int, list[str]]] = []
        self.tables: list[_Table] = []
        self._position = 0
        self._open_tables: list[_Table] = []
        self._open_heading: list[str] | None = None
        self._in_code = False
        self._text: list[str] = []

    def handle_starttag(self, tag, attrs):
        self._close(tag)
        self._in_code = tag in ("script", "style")
        if tag in _SECTION_HEADINGS:
            self._position += 1
            self._open_heading = []
            self.headings.append((self._position, self._open_heading))
        elif tag == "table":
            self.tables.append(
                _Table(len(self.tables) + 1, self._position, dict(reversed(attrs)))
            )
            self._open_tables.append(self.tables[-1])
        elif self._open_tables:
            self._open_in(self._open_tables[-1], tag)

    def handle_endtag(self, tag):
        self._close(tag)
        self._in_code = False
        if tag == "table" and self._open_tables:
            self._open_tables.pop()

    def handle_data(self, data):
        if not self._in_code:
            self._text.append(data)

    def handle_comment(self, data):
        self._end_fragment()

    def close(self):
        # If the page is truncated inside a tag or comment, do not flush the remainder as text.
        if not self.rawdata.startswith("<"):
            super().close()
        self._end_fragment()

    def _open_in(self, table: _Table, tag: str) -> None:
        if tag == "tbody":
            table.bodies += 1
            table.open_body = table.bodies
        elif tag == "tr":
            self._position += 1
            table.open_row = []
            table.rows.append((self._position, table.open_body, table.open_row))
        elif tag in _CELLS and table.open_row is not None:
            table.open_cell = []
            table.open_row.append(table.open_cell)

    def _close(self, tag: str) -> None:
        """Close any open elements that a start or end tag of this name terminates."""
        self._end_fragment()
        table = self._open_tables[-1] if self._open_tables else None
        if tag in _HEADINGS:
            self._open_heading = None
        elif table and tag in _CELLS:
            table.open_cell = None
        elif table and tag == "tr":
            table.open_cell = table.open_row = None
        elif table and tag in _ROW_GROUPS:
            table.open_cell = table.open_row = None
            table.open_body = 0

    def _end_fragment(self) -> None:
        if not self._text:
            return
        fragment, self._text = "".join(self._text), []
        cell = self._open_tables[-1].open_cell if self._open_tables else None
        for element in (self._open_heading, cell):
            if element is not None:
                element.append(fragment)


def _parse_page_nodes(page: str, strip_fragments: bool) -> Iterator[dict]:
    def join_fragments(fragments: list[str]) -> str:
        return "".join(map(str.strip, fragments) if strip_fragments else fragments)

    parser = _OutlineParser()
    parser.feed(page)
    parser.close()
    for position, fragments in parser.headings:
        yield {
            "position": position,
            "node": "heading",
            "text": join_fragments(fragments),
        }
    for table in parser.tables:
        table_metadata = {
            "table_number": table.number,
            "table_id": table.attributes.get("id"),
            "table_classes": (table.attributes.get("class") or "").split(),
            "table_start": table.start,
        }
        yield {**table_metadata, "position": table.start, "node": "table"}
        for position, body_number, cells in table.rows:
            yield {
                **table_metadata,
                "position": position,
                "node": "row",
                "in_first_body": table.bodies == 0 or body_number == 1,
                "cells": [join_fragments(cell) for cell in cells],
            }
