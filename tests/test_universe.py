"""Tests for constituent parsing and universe construction, using synthetic pages and companies."""

import pytest

from oilwake.operators import universe
from oilwake.schemas import PAYLOADS, WORKBOOKS
from oilwake.sources.constituents import (
    parse_listings,
    parse_member_tables,
    parse_sectioned_pages,
    recent_constituents,
)
from oilwake.sources.html_pages import html_table_rows
from tests.builders import (
    at,
    day,
    make_price_history,
    make_html_table,
    make_response,
    table,
    values,
    make_workbook,
)

LISTINGS_SCHEMA = (
    "source_id bigint, fetched_at timestamp, ticker string, market string, name string, "
    "sector string, index_name string"
)


def make_page_payload(spark, kind: str, *fragments: str):
    return table(spark, PAYLOADS, [make_response(1, kind, "".join(fragments))])


def make_sector_table(*rows: list[str]) -> str:
    return make_html_table('class="sortable wikitable"', *rows)


def make_us_constituents_table(symbol: str) -> str:
    return make_html_table('id="constituents"', ["Symbol"], [symbol])


def listed(
    crawl_day: int, index_name: str, ticker: str, name: str = "", hour: int = 12
) -> tuple:
    market = "US" if index_name == "SP500" else "JP"
    return 1, at(crawl_day, hour), ticker, market, name, "", index_name


def test_html_parser_handles_comments_scripts_and_unclosed_tags(spark):
    markup = (
        "<!-- <h2>Hidden</h2> --><script>write('<table><tr><td>no')</script>",
        "<table></table><H2> A <i>&amp;</i> B </H2><h5>Minor</h5>",
        "<TABLE ID=main Class='x  y'><tr><th>a<td>b<br>c<tr><tr><td>cut o",
    )
    assert values(
        html_table_rows(make_page_payload(spark, "table_html", *markup)).drop(
            "payload_id"
        )
    ) == [
        (1, "heading", "A&B", None, None, None, None),
        (2, "row", None, 2, "main", ["x", "y"], ["a", "bc"]),
        (3, "row", None, 2, "main", ["x", "y"], []),
        (4, "row", None, 2, "main", ["x", "y"], ["cut o"]),
    ]


@pytest.mark.parametrize(
    "ending", ["", "<td cla", "</t", "<!-- <b></b><td>b", "<script>b"]
)
def test_html_parser_handles_truncated_pages(spark, ending):
    rows = html_table_rows(
        make_page_payload(spark, "table_html", "<table><tr><td>A&T", ending)
    )
    assert values(rows, "cells") == [["A&T"]]


def test_member_sector_is_parsed_from_last_heading_before_table(spark):
    markup = (
        make_sector_table(["1001", "Before any heading"]),
        "<h3>食品（2銘柄）<span>[編集]</span></h3>",
        make_sector_table(
            ["コード", "銘柄"], ["1002", "First"], ["100A", "Lettered"], ["1009"]
        ),
        "<h5>Too minor</h5>",
        make_sector_table(
            ["１００３", "<h4>Inside</h4>"], ["1004", "Below an inner heading"]
        ),
        "<h2>鉱業</h2>",
        make_sector_table(["1002", "Repeated"]),
        make_html_table('class="wikitable-like"', ["1008", "Decoy"]),
        "<table class=wikitable><thead><tr><td>1007<td>Head</thead>"
        "<tbody><tr><td>1005<td>Body</tbody><tbody><tr><td>1006<td>Second body</tbody></table>",
    )
    members = parse_sectioned_pages(
        make_page_payload(spark, "sectioned_html", *markup)
    ).rows
    assert values(members, "ticker", "name", "sector") == [
        ("1001.T", "Before any heading", ""),
        ("1002.T", "First", "食品"),
        ("1004.T", "Below an inner heading", "食品"),
        ("1005.T", "Body", "鉱業"),
        ("１００３.T", "Inside", "食品"),
    ]


def test_us_members_are_parsed_by_header_name_from_first_constituents_table(spark):
    markup = (
        make_html_table('id="changes"', ["Symbol"], ["OLD"]),
        make_html_table(
            'id="constituents"',
            ["GICS\n Sector", "SYMBOL", "Symbol"],
            ["Oil <b>&amp;</b>&nbsp; Gas", " AAA.B ", "second"],
            ["Repeated", "AAA-B"],
            ["Blank symbol", " "],
            ["Short row"],
        ),
        make_html_table('id="constituents"', ["Symbol"], ["LATE"]),
    )
    members = parse_member_tables(make_page_payload(spark, "table_html", *markup)).rows
    assert values(members.drop("payload_id", "fetched_at")) == [
        ("AAA-B", "US", "", "Oil & Gas", "SP500")
    ]


def test_listing_parser_keeps_valid_codes_in_top_three_size_tiers(spark):
    body = make_workbook(
        [],
        ["規模コード", "銘柄名", "コード", "33業種区分"],
        [6, "Small first", 1001, "銀行業"],
        [1, " Large ", 1001, "銀行業"],
        [1, "Repeated", 1001, "銀行業"],
        ["2", "-", " 1002 ", "-"],
        ["4.0", "nan", 1003],
        ["-", "Fund", 1004],
        [1, "Float code", "1005.0"],
    )
    members = parse_listings(
        table(spark, WORKBOOKS, [make_response(1, "listing", body)])
    ).rows
    assert values(members, "ticker", "name", "sector", "index_name") == [
        ("1001.T", "Large", "銀行業", "TOPIX500"),
        ("1002.T", "-", "", "TOPIX500"),
        ("1003.T", "", "", "TOPIX500"),
    ]


@pytest.mark.parametrize(
    "last_page, status, members",
    [
        (make_us_constituents_table("NEW"), 200, ["NEW"]),
        (make_us_constituents_table("NEW"), 503, ["OLD"]),
        ("<p>Wait</p>", 200, ["OLD"]),
    ],
)
def test_current_tickers_ignore_failed_and_empty_crawls(
    spark, last_page, status, members
):
    crawls = [
        make_response(1, "table_html", make_us_constituents_table("GONE"), fetched=1),
        make_response(2, "table_html", make_us_constituents_table("OLD"), fetched=2),
        make_response(3, "table_html", last_page, fetched=3, status=status),
    ]
    constituents = recent_constituents(
        table(spark, PAYLOADS, crawls), table(spark, WORKBOOKS, [])
    )
    assert values(universe.current_tickers(constituents)) == members


def test_universe_deduplicates_by_latest_crawl_then_index_priority_then_latest_page(
    spark,
):
    rows = [
        listed(1, "Nikkei225", "both", "early page", hour=1),
        listed(1, "Nikkei225", "both", "late page", hour=2),
        listed(1, "TOPIX500", "both", "other list", hour=3),
        listed(1, "Nikkei225", "moved", "old"),
        listed(2, "TOPIX500", "moved", "new"),
        listed(2, "SP500", "AAA", "joined"),
    ]
    crawls = table(spark, LISTINGS_SCHEMA, rows)
    assert values(universe.build_universe(crawls), "ticker", "name", "index_name") == [
        ("AAA", "joined", "SP500"),
        ("both", "late page", "Nikkei225"),
        ("moved", "new", "TOPIX500"),
    ]
    assert values(universe.universe_market_counts(crawls)) == [
        (day(1), 2, 2, 0, 1),
        (day(2), 2, 1, 1, 0),
    ]
    bars = make_price_history(spark, {"AAA": [1, 2], "aaa": [1], "both": [1]})
    member_bars = bars.transform(
        universe.make_member_filter(universe.current_tickers(crawls))
    )
    assert values(member_bars, "ticker") == ["AAA", "AAA"]


def test_membership_ends_when_crawl_of_same_index_omits_ticker(spark):
    rows = [listed(crawl_day, "SP500", "stays") for crawl_day in (1, 1, 2, 4, 5)]
    rows += [listed(crawl_day, "SP500", "returns") for crawl_day in (1, 4, 5)]
    rows += [listed(3, "TOPIX500", "stays")]
    assert values(universe.membership_history(table(spark, LISTINGS_SCHEMA, rows))) == [
        ("SP500", "returns", day(1), day(2), 1),
        ("SP500", "returns", day(4), None, 2),
        ("SP500", "stays", day(1), None, 4),
        ("TOPIX500", "stays", day(3), None, 1),
    ]


def test_survivorship_bias_is_positive_before_underperformer_is_replaced(spark):
    crawls = {2: ["stays", "sinks"], 3: ["stays", "soars"]}
    rows = [
        listed(crawl_day, "SP500", ticker)
        for crawl_day, tickers in crawls.items()
        for ticker in tickers
    ]
    bars = make_price_history(
        spark, {"stays": [4, 4, 4], "sinks": [4, 2, 1], "soars": [4, 8, 12]}
    )
    periods = universe.membership_history(table(spark, LISTINGS_SCHEMA, rows))
    assert values(universe.survivorship_bias(bars, periods)) == [
        ("SP500", day(2), 2, -0.25, 0.5, 0.75),
        ("SP500", day(3), 2, 0.25, 0.25, 0.0),
    ]
