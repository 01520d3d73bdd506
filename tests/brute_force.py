"""Row-by-row Python reference implementations of the parsers and loads.

These deliberately favour simplicity over speed and use different parsing tools from the library.
The HTML regexes handle truncated pages but not nested tables.
"""

import csv
import email.utils
import hashlib
import html
import io
import json
import math
import re
import zipfile
from datetime import date
from functools import cached_property
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq

KEYWORDS = {"iran", "hormuz", "sanctions", "oil", "opec", "trump"}
LISTS = ["Nikkei225", "TOPIX500", "SP500"]


def number(text) -> float | None:
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def parse_iso_date(text) -> date | None:
    try:
        return date.fromisoformat(text) if len(text) == 10 else None
    except (TypeError, ValueError):
        return None


def words(title: str | None) -> list[str]:
    return [word.lower() for word in re.findall(r"[^\W_]+", title or "")]


def score_sentiment(title: str | None, lexicon: dict[str, float]) -> float:
    tokens, total = words(title), 0.0
    for index, token in enumerate(tokens):
        negated = {"not", "no", "never"} & set(tokens[max(index - 3, 0) : index])
        total += lexicon.get(token, 0.0) * (-0.74 if negated else 1)
    return total / math.sqrt(total * total + 15)


def deduplicate(rows, *key_columns: str) -> list[dict]:
    rows_by_key = {}
    for row in rows:
        rows_by_key.setdefault(tuple(row[name] for name in key_columns), row)
    return list(rows_by_key.values())


def upsert(existing, updates, *key_columns: str) -> list[dict]:
    return deduplicate([*updates, *existing], *key_columns)


def sort_newest_first(rows, id_column: str) -> list[dict]:
    return sorted(
        rows, key=lambda row: (row["fetched_at"], row[id_column]), reverse=True
    )


def _strip_hidden_markup(page: str) -> str:
    page = re.sub(r"(?is)<script.*?(</script>|\Z)|<!--.*?(-->|\Z)", "<gap>", page)
    return re.sub(r"<(/?[A-Za-z]|!)[^>]*\Z", "", page)


def _extract_stripped_text(markup: str) -> str:
    return "".join(
        html.unescape(fragment).strip() for fragment in re.split(r"<[^>]*>", markup)
    )


def _extract_normalised_text(markup: str) -> str:
    return " ".join(html.unescape(re.sub(r"<[^>]*>", "", markup)).split())


def _elements(tag: str, markup: str) -> list[re.Match]:
    return list(re.finditer(rf"(?is)<{tag}\b([^>]*)>(.*?)(?:</{tag}>|\Z)", markup))


def _get_attribute(element: re.Match, name: str) -> str | None:
    match = re.search(rf'(?i)\b{name}="([^"]*)"', element[1])
    return match and match[1]


def _extract_cells(row: re.Match, text=_extract_stripped_text) -> list[str]:
    return [text(cell[2]) for cell in _elements("t[dh]", row[2])]


def _extract_dom_text(node) -> str:
    return "".join(
        getattr(child, "data", None) or _extract_dom_text(child)
        for child in node.childNodes
    )


def _read_sheet_rows(body: bytes) -> list[tuple[int, list]]:
    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(package.read(f"xl/{part}")).getElementsByTagName(tag)

    def extract_rich_text(node) -> str:
        text_nodes = node.getElementsByTagName("t")
        return "".join(
            _extract_dom_text(t) for t in text_nodes if t.parentNode.tagName != "rPh"
        )

    package = zipfile.ZipFile(io.BytesIO(body))
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        extract_rich_text(item) for item in find_elements("sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements(
        targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")], "row"
    ):
        cells = [None] * 26
        for cell in row.getElementsByTagName("c"):
            cell_type = cell.getAttribute("t")
            column = ord(cell.getAttribute("r")[0]) - ord("A")
            raw_value = "".join(map(_extract_dom_text, cell.getElementsByTagName("v")))
            value = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else extract_rich_text(cell) or raw_value
            )
            cells[column] = value if value and cell_type != "e" else None
        while cells and cells[-1] is None:
            cells.pop()
        if cells:
            rows.append((int(row.getAttribute("r")), cells))
    return rows


class ExpectedResults:
    """Expected parser and load outputs for the tables in a directory, as lists of rows."""

    def __init__(self, data_dir: str):
        self._folder = Path(data_dir)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(self._folder / f"{name}.parquet").to_pylist()

    def answered(self, table_name: str, *kinds: str) -> list[dict]:
        rows = (
            row
            for row in self.table(table_name)
            if row["status"] is not None and row["body"]
        )
        return [row for row in rows if row["status"] < 400 and row["kind"] in kinds]

    @cached_property
    def html_table_rows(self) -> list[dict]:
        defaults = dict.fromkeys(
            ["text", "table_number", "table_id", "table_classes", "cells"]
        )
        rows = []
        for payload in self.answered("payloads", "sectioned_html", "table_html"):
            page = _strip_hidden_markup(payload["body"])
            headings = _elements("h[234]", page)
            nodes = {
                h.start(): {"node": "heading", "text": _extract_stripped_text(h[2])}
                for h in headings
            }
            for table_number, table in enumerate(_elements("table", page), start=1):
                for row in _elements("tr", table[2]):
                    nodes[table.start(2) + row.start()] = {
                        "node": "row",
                        "table_number": table_number,
                        "table_id": _get_attribute(table, "id"),
                        "table_classes": (_get_attribute(table, "class") or "").split(),
                        "cells": _extract_cells(row),
                    }
            for position, offset in enumerate(sorted(nodes), start=1):
                rows.append(payload | defaults | nodes[offset] | {"position": position})
        return rows

    @cached_property
    def constituents_sectioned_html(self) -> list[dict]:
        rows = []
        for payload in self.answered("payloads", "sectioned_html"):
            page = _strip_hidden_markup(payload["body"])
            for table in _elements("table", page):
                if "wikitable" not in (_get_attribute(table, "class") or "").split():
                    continue
                headings = [""] + [
                    _extract_stripped_text(h[2])
                    for h in _elements("h[234]", page[: table.start()])
                ]
                sector = re.split(r"[\[（(]", headings[-1])[0].strip()
                body = (_elements("tbody", table[2]) or [table])[0]
                for cells in map(_extract_cells, _elements("tr", body[2])):
                    if len(cells) > 1 and len(cells[0]) == 4 and cells[0].isdecimal():
                        ticker = f"{cells[0]}.T"
                        rows.append(
                            _make_constituent_row(
                                payload, ticker, cells[1], sector, "Nikkei225"
                            )
                        )
        return deduplicate(rows, "payload_id", "ticker")

    @cached_property
    def constituents_html_table(self) -> list[dict]:
        rows = []
        for payload in self.answered("payloads", "table_html"):
            tables = _elements("table", _strip_hidden_markup(payload["body"]))
            for table in [
                t for t in tables if _get_attribute(t, "id") == "constituents"
            ][:1]:
                table_rows = [
                    _extract_cells(row, _extract_normalised_text)
                    for row in _elements("tr", table[2])
                ]
                for cells in table_rows[1:]:
                    get_cell = dict(
                        reversed(list(zip(map(str.lower, table_rows[0]), cells)))
                    ).get
                    if symbol := get_cell("symbol"):
                        name_and_sector = get_cell("security", ""), get_cell(
                            "gics sector", ""
                        )
                        rows.append(
                            _make_constituent_row(
                                payload,
                                symbol.replace(".", "-"),
                                *name_and_sector,
                                "SP500",
                            )
                        )
        return deduplicate(rows, "payload_id", "ticker")

    @cached_property
    def workbook_rows(self) -> list[dict]:
        return [
            workbook | {"sheet_row": sheet_row, "cells": cells}
            for workbook in self.answered("workbooks", "listing", "sector_weights")
            if zipfile.is_zipfile(io.BytesIO(workbook["body"]))
            for sheet_row, cells in _read_sheet_rows(workbook["body"])
        ]

    @cached_property
    def constituents_listing(self) -> list[dict]:
        headers, rows = {}, []
        for row in (row for row in self.workbook_rows if row["kind"] == "listing"):
            header = headers.setdefault(row["workbook_id"], row["cells"])
            cells_by_header = dict(reversed(list(zip(header, row["cells"]))))
            code, name, sector, size_code = (
                (cells_by_header.get(column) or "").strip()
                for column in ("コード", "銘柄名", "33業種区分", "規模コード")
            )
            if number(size_code) in (1, 2, 4) and len(code) == 4 and code.isdecimal():
                name = re.sub(r"\A(nan|None|NaN)\Z", "", name)
                sector = re.sub(r"\A(nan|None|NaN|-)\Z", "", sector)
                rows.append(
                    _make_constituent_row(row, f"{code}.T", name, sector, "TOPIX500")
                )
        return deduplicate(rows, "workbook_id", "ticker")

    @cached_property
    def listed(self) -> list[dict]:
        """All constituent rows, ordered by latest day, then list priority, then latest fetch."""
        rows = self.constituents_sectioned_html + self.constituents_listing
        rows = sort_newest_first(rows + self.constituents_html_table, "source_id")
        return sorted(
            rows, key=lambda r: (-r["day"].toordinal(), LISTS.index(r["index_name"]))
        )

    @property
    def universe_dedup(self) -> list[dict]:
        return deduplicate(self.listed, "ticker")

    @property
    def load_universe(self) -> list[dict]:
        table = self.table("universe")
        for day in sorted({row["day"] for row in self.listed}):
            table = upsert(
                table, [row for row in self.listed if row["day"] == day], "ticker"
            )
        return table

    @property
    def universe_market_counts(self) -> list[dict]:
        counts = []
        for day in {row["day"] for row in self.listed}:
            crawl_rows = (row for row in self.listed if row["day"] == day)
            rows = deduplicate(crawl_rows, "ticker", "index_name")
            tickers = [row["ticker"] for row in rows]
            markets = [row["market"] for row in deduplicate(rows, "ticker")]
            counts.append(
                {
                    "crawl_date": day,
                    "tickers": len(markets),
                    "jp_tickers": markets.count("JP"),
                    "us_tickers": markets.count("US"),
                    "in_several_lists": sum(
                        tickers.count(ticker) > 1 for ticker in set(tickers)
                    ),
                }
            )
        return counts

    @property
    def membership_history(self) -> list[dict]:
        periods = []
        for index_name in LISTS:
            rows, open_periods = [
                row for row in self.listed if row["index_name"] == index_name
            ], {}
            for day in sorted({row["day"] for row in rows}):
                members = {row["ticker"] for row in rows if row["day"] == day}
                for ticker in set(open_periods) - members:
                    periods.append(open_periods.pop(ticker) | {"valid_to": day})
                for ticker in members:
                    new_period = {
                        "index_name": index_name,
                        "ticker": ticker,
                        "valid_from": day,
                    }
                    open_periods.setdefault(
                        ticker, new_period | {"valid_to": None, "crawls": 0}
                    )
                    open_periods[ticker]["crawls"] += 1
            periods += open_periods.values()
        return periods

    @cached_property
    def sector_weights(self) -> list[dict]:
        rows = []
        for row in (
            row for row in self.workbook_rows if row["kind"] == "sector_weights"
        ):
            label = (row["cells"][0] or "").strip()
            weights = [
                value for value in map(number, row["cells"][1:]) if value and value > 0
            ]
            if weights and not re.fullmatch(r"|nan|None|[\d.]*\d[\d.]*", label):
                record = {"market": "JP", "sector": label, "index_value": weights[0]}
                rows.append(
                    row | record | {"date": row["fetched_at"].date(), "source": "JPX"}
                )
        return rows

    @property
    def ingest_sector_snapshot(self) -> list[dict]:
        return deduplicate(
            sort_newest_first(self.sector_weights, "workbook_id"), "date", "sector"
        )

    @property
    def load_sector_snapshot(self) -> list[dict]:
        key_columns = "market", "sector", "date"
        table = upsert(
            self.table("sector_indices"), self.ingest_sector_snapshot, *key_columns
        )
        return [row for row in table if row["source"] == "JPX"]

    @cached_property
    def ingest_series_json(self) -> list[dict]:
        rows = []
        for payload in self.answered("payloads", "series_json"):
            try:
                observations = json.loads(payload["body"]).get("observations", [])
            except ValueError:
                continue
            for position, entry in enumerate(observations, start=1):
                if day := parse_iso_date(entry.get("date")):
                    record = {
                        "position": position,
                        "date": day,
                        "value": number(entry.get("value")),
                    }
                    rows.append(payload | record | {"series_id": payload["source"]})
        return rows

    @cached_property
    def index_lines(self) -> list[dict]:
        rows = []
        for payload in self.answered("payloads", "index_csv"):
            if payload["market"] is None or payload["sector"] is None:
                continue
            for line in csv.DictReader(
                io.StringIO(payload["body"].lstrip("\N{BOM}").lower())
            ):
                day = parse_iso_date((line.get("date") or "").strip())
                close = number(line.get("close"))
                if day and day.year >= 1970 and close is not None:
                    rows.append(payload | {"date": day, "index_value": close})
        return rows

    @cached_property
    def feed_items(self) -> list[dict]:
        rows = []
        for payload in self.answered("payloads", "rss"):
            try:
                items = minidom.parseString(payload["body"]).getElementsByTagName(
                    "item"
                )
            except ExpatError:
                continue
            for item in items:
                guid, title, pub_date = (
                    "".join(
                        map(_extract_dom_text, item.getElementsByTagName(name)[:1])
                    ).strip()
                    for name in ("guid", "title", "pubDate")
                )
                digest = hashlib.sha256(
                    f"{payload['source']}|{title}|{pub_date}".encode()
                ).hexdigest()
                parsed_date = email.utils.parsedate_tz(pub_date)
                published = (
                    email.utils.parsedate_to_datetime(pub_date) if parsed_date else None
                )
                record = {
                    "id": guid or digest,
                    "title": title or None,
                    "published": published,
                }
                rows.append(payload | record | {"first_seen": payload["fetched_at"]})
        return rows

    @property
    def ingest_rss(self) -> list[dict]:
        oldest_first = sorted(
            self.feed_items, key=lambda r: (r["fetched_at"], r["payload_id"])
        )
        return deduplicate(oldest_first, "id")

    @property
    def load_news_events(self) -> list[dict]:
        lexicon = {
            row["token"]: number(row["valence"]) or 0 for row in self.table("lexicon")
        }
        return [
            row
            | {
                "keywords": keywords,
                "sentiment": score_sentiment(row["title"], lexicon),
            }
            for row in self.ingest_rss
            if (keywords := sorted(KEYWORDS & set(words(row["title"]))))
        ]

    news_stream = load_news_events


def _make_constituent_row(
    response: dict, ticker: str, name: str, sector: str, index_name: str
) -> dict:
    return response | {
        "source_id": response.get("payload_id", response.get("workbook_id")),
        "day": response["fetched_at"].date(),
        "ticker": ticker,
        "market": "US" if index_name == "SP500" else "JP",
        "name": name,
        "sector": sector,
        "index_name": index_name,
    }
