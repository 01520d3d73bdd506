"""Tests for JSON, CSV, RSS and workbook parsing, using synthetic valid and corrupt responses."""

import hashlib
import json

import pytest
from oilwake.operators.feeds import feed_health
from oilwake.schemas import PAYLOADS, WORKBOOKS
from oilwake.sources.constituents import parse_listing_files
from oilwake.sources.outcomes import response_outcomes
from oilwake.sources.rss import first_seen, parse_rss
from oilwake.sources.workbooks import parse_workbooks
from tests.builders import (
    at,
    day,
    feed,
    make_response,
    make_series_response,
    table,
    values,
    make_workbook,
    make_workbook_from_xml,
)


def test_rss_deduplication_keeps_title_from_earliest_poll(spark):
    polls = [
        make_response(1, "rss", feed(("a", "Edited")), fetched=3),
        make_response(
            2, "rss", feed(("a", " R&amp;D <b> "), ("a", "Repeated")), fetched=2
        ),
        make_response(3, "rss", feed(("a", "Cut off"))[:-8], fetched=1),
        make_response(4, "rss", "<html><channel><item/></channel></html>", fetched=1),
    ]
    parsed = parse_rss(table(spark, PAYLOADS, polls))
    assert values(
        first_seen(parsed.rows), "id", "title", "published", "fetched_at"
    ) == [("a", "R&amp;D <b>", at(1, hour=9), at(2))]
    assert parsed.report() == {"malformed XML": 1, "not an RSS document": 1}


def test_rss_item_without_guid_uses_content_hash_as_id(spark):
    items = "<item><title><![CDATA[原油 <up>]]></title><pubDate>soon</pubDate></item><item/>"
    poll = make_response(1, "rss", f"<rss><channel>{items}</channel></rss>")
    rows = parse_rss(table(spark, PAYLOADS, [poll])).rows
    assert values(rows, "title", "published", "id") == [
        (None, None, hashlib.sha256(b"wire||").hexdigest()),
        ("原油 <up>", None, hashlib.sha256("wire|原油 <up>|soon".encode()).hexdigest()),
    ]


def test_workbook_parser_handles_large_row_and_column_indices(spark):
    row_numbers = [*range(1, 2001), 1_048_577]
    sheet_xml = "".join(
        f'<row r="{n}"><c r="XFD{n}"><v>{n}</v></c></row>' for n in row_numbers
    )
    workbooks = table(
        spark, WORKBOOKS, [make_response(1, "any", make_workbook_from_xml(sheet_xml))]
    )
    rows = parse_workbooks(workbooks).rows.selectExpr(
        "sheet_row", "size(cells)", "cells[16383]"
    )
    assert values(rows) == [(n, 16_384, str(n)) for n in row_numbers]


def test_listing_files_are_parsed_using_per_file_headers(spark, tmp_path):
    files = {
        "a.csv": '\N{BOM}規模コード,コード,銘柄名\r\n1,1301,"Two\r\n""lines"""\r\n7,1302\r\n2,1301\r\n',
        "b.csv": "コード,33業種区分,規模コード\n\n1303,食料品,4",
        "c.csv": "コード\n1304\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    parsed = parse_listing_files(spark, str(tmp_path))
    assert values(parsed.rows, "file_name", "ticker", "name", "sector") == [
        ("a.csv", "1301.T", 'Two\r\n"lines"', ""),
        ("b.csv", "1303.T", "", "食料品"),
    ]
    assert values(parsed.rejects) == [("c.csv", "no size tier column")]


def test_feed_health_reports_failed_polls_gaps_and_latency(spark):
    polls = [
        make_response(1, "rss", feed(("a", "A"), ("b", "B")), fetched=1),
        make_response(2, "rss", "<rss>", fetched=1),
        make_response(3, "rss", feed(("b", "B"), ("c", "C")), fetched=2),
        make_response(4, "rss", feed(("a", "A")), fetched=2),
        make_response(5, "rss", None, fetched=2, source="dead", status=None),
    ]
    payloads = table(spark, PAYLOADS, polls)
    assert values(feed_health(payloads, parse_rss(payloads).reported_rows())) == [
        ("dead", day(2), 1, 1, 0, 0, None, 0),
        ("wire", day(1), 2, 1, 0, 2, 3 * 3600, 0),
        ("wire", day(2), 2, 0, 1, 1, 27 * 3600, 1),
    ]


def test_workbook_cells_are_read_as_stored(spark):
    shared_strings = (
        "<si><r><t>食</t></r><r><t>品 </t></r><rPh><t>ショクヒン</t></rPh></si>"
    )
    sheet_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><f>1+1</f><v>2.50</v></c>'
        '<c r="E2"/></row>'
        '<row r="3"><c r="A3" t="e"><v>#N/A</v></c></row>'
        '<row r="7"><c r="AA7" t="b"><v>1</v></c></row>'
    )
    workbooks = table(
        spark,
        WORKBOOKS,
        [make_response(1, "any", make_workbook_from_xml(sheet_xml, shared_strings))],
    )
    assert values(parse_workbooks(workbooks).rows, "sheet_row", "cells") == [
        (2, ["食品 ", None, "2.50"]),
        (7, [None] * 26 + ["1"]),
    ]


def test_corrupt_workbooks_are_rejected_without_affecting_valid_ones(spark):
    valid_body = make_workbook(["a"])
    bodies = [
        valid_body,
        valid_body[:-30],
        b"<html>",
        make_workbook_from_xml("<row><c><v>1</v></c></row><row>"),
    ]
    rows = [make_response(n, "any", body) for n, body in enumerate(bodies)]
    parsed = parse_workbooks(table(spark, WORKBOOKS, rows).coalesce(1))
    assert values(parsed.rows, "workbook_id", "cells") == [(0, ["a"])]
    assert values(parsed.rejects, "workbook_id") == [1, 2, 3]


def test_large_sheet_is_not_truncated(spark):
    large_workbook = make_workbook(*([i] for i in range(25_000)))
    rows = [
        make_response(1, "any", large_workbook),
        make_response(2, "any", make_workbook(["last"])),
    ]
    parsed = parse_workbooks(table(spark, WORKBOOKS, rows).coalesce(1))
    assert values(parsed.rows.groupBy("workbook_id").count()) == [(1, 25_000), (2, 1)]


def test_outcome_and_reason_are_reported_per_response(spark):
    payloads = [
        make_response(1, "rss", feed(("a", "One"), ("a", "Again"))),
        make_response(2, "rss", feed(("a", "One")), status=500),
        make_response(3, "table_html", "<p>Moved</p>"),
        make_response(4, "podcast", "..."),
    ]
    workbooks = table(
        spark,
        WORKBOOKS,
        [make_response(1, "listing", make_workbook(["コード"], [1000]))],
    )
    outcomes = response_outcomes(table(spark, PAYLOADS, payloads), workbooks)
    assert values(outcomes.drop("kind")) == [
        ("payloads", 1, "ok", 2, None),
        ("payloads", 2, "failed", 0, "HTTP status 500"),
        ("payloads", 3, "no_rows", 0, "no headings or tables"),
        ("payloads", 4, "no_rows", 0, "unknown kind"),
        ("workbooks", 1, "no_rows", 0, "no size tier column"),
    ]
