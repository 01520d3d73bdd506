"""Spreadsheet files (.xlsx) as a table of the cell rows of their first sheet."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import pairwise
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.sources.responses import (
    ParseResult,
    UnreadableBody,
    parse_bodies,
    validate_bodies,
)

_CELL_ADDRESS = re.compile(r"([A-Z]{1,3})\d+")
_MAX_INT32 = 2**31 - 1


def parse_workbooks(workbooks: DataFrame) -> ParseResult:
    """One row per sheet row with a value: its number, and its cells as text from column A on.

    Numbers keep their stored spelling and formulas give their stored result. Absent, empty and
    error cells are null.
    """
    bodies = validate_bodies(workbooks, "workbook_id")
    fields = "sheet_row int, cells array<struct<skipped: int, value: string>>"
    records = parse_bodies(bodies, _read_first_sheet, fields, "empty sheet")
    # Holes are filled in row by row here, so a far-flung sheet costs a worker only its values.
    dense = F.flatten(F.transform("cells", _pad_skipped_cells))
    return ParseResult("workbooks", "workbook_id", records.withColumn("cells", dense))


def _pad_skipped_cells(cell: Column) -> Column:
    holes = F.array_repeat(F.lit(None).cast("string"), cell["skipped"])
    return F.concat(holes, F.array(cell["value"]))


def _read_first_sheet(body: bytes) -> Iterator[dict]:
    if not zipfile.is_zipfile(io.BytesIO(body)):
        raise UnreadableBody("not an .xlsx file")
    with zipfile.ZipFile(io.BytesIO(body)) as package:
        sheet_part, strings_part = _locate_parts(package)
        shared = [_text(item) for item in _elements(package, strings_part, "si")]
        number = 0
        for row in _elements(package, sheet_part, "row"):
            number = int(row.get("r", number + 1))
            if not 0 < number <= _MAX_INT32:
                raise UnreadableBody("row number out of range")
            if cells := _parse_row_cells(row, shared):
                yield {"sheet_row": number, "cells": cells}


def _locate_parts(package: zipfile.ZipFile) -> tuple[str, str | None]:
    """Where the first sheet and the shared strings lie. File names say nothing about order."""
    parts = {}
    for link in _elements(package, "xl/_rels/workbook.xml.rels", "Relationship"):
        path = posixpath.normpath(posixpath.join("/xl", link.get("Target"))).lstrip("/")
        parts[link.get("Id")] = parts[posixpath.basename(link.get("Type", ""))] = path
    sheet = ElementTree.fromstring(package.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    (link_id,) = (value for name, value in sheet.items() if name.endswith("}id"))
    return parts[link_id], parts.get("sharedStrings")


def _elements(
    package: zipfile.ZipFile, part: str | None, name: str
) -> Iterator[Element]:
    """Stream a part's elements of one name, so that a large sheet is never held as a tree."""
    if part is None:
        return
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == name:
                yield element
                element.clear()


def _parse_row_cells(row: Element, shared: list[str]) -> list[tuple[int, str]]:
    """The row's values from left to right, each with the number of holes before it."""
    # Looking children up by their full name is many times faster than with a wildcard.
    namespace = row.tag.removesuffix("row")
    values, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        address = cell.get("r")
        column = (
            _parse_column_number(_CELL_ADDRESS.fullmatch(address)[1])
            if address
            else column + 1
        )
        if value := _resolve_cell_value(cell, cell.findtext(f"{namespace}v"), shared):
            values[column] = value
    return [
        (column - last - 1, values[column])
        for last, column in pairwise([0, *sorted(values)])
    ]


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _resolve_cell_value(
    cell: Element, stored: str | None, shared: list[str]
) -> str | None:
    kind = cell.get("t")
    if kind == "inlineStr":
        return "".join(map(_text, cell.iterfind("{*}is")))
    if kind == "e" or not stored:
        return None
    return shared[int(stored)] if kind == "s" else stored


def _text(item: Element) -> str:
    """Plain text and formatted runs. Phonetic readings lie under another element and stay out."""
    pieces = [*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t")]
    return "".join(piece.text or "" for piece in pieces)
