"""Parse RSS 2.0 polls into news items."""

from collections.abc import Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.functions.dates import parse_rfc822
from oilwake.functions.text import null_to_empty, strip_text
from oilwake.operators.ranking import first_per_key
from oilwake.sources.responses import (
    ParseResult,
    UnreadableBody,
    filter_by_kind,
    parse_bodies,
    validate_bodies,
)

# Ordering columns for deduplication: the version of an item that sorts lowest was seen first.
FIRST_SEEN_ORDER = ("fetched_at", "payload_id", "position")

_ITEM_ELEMENTS = ("guid", "title", "pubDate")


def parse_rss(payloads: DataFrame) -> ParseResult:
    """Parse each well-formed poll into one row per item, keeping duplicates across polls.

    An item without a guid is identified by a hash of its feed, title and raw date string.
    """
    polls = validate_bodies(filter_by_kind(payloads, "rss"), "payload_id", "source")
    record_ddl = "position int, guid string, title string, pubDate string"
    content_hash = F.sha2(F.concat_ws("|", "source", "title", "pubDate"), 256)
    records = (
        parse_bodies(polls, _parse_items, record_ddl, "no items")
        .withColumns({name: null_to_empty(strip_text(name)) for name in _ITEM_ELEMENTS})
        .select(
            *FIRST_SEEN_ORDER,
            F.when(F.col("guid") == "", content_hash)
            .otherwise(F.col("guid"))
            .alias("id"),
            parse_rfc822("pubDate").alias("published"),
            "source",
            F.nullif("title", F.lit("")).alias("title"),
            "problem",
        )
    )
    return ParseResult("news polls", "payload_id", records)


def first_seen(items: DataFrame) -> DataFrame:
    """Keep the first-seen version of each item. Later edits are ignored to keep history stable."""
    return first_per_key(items, ["id"], FIRST_SEEN_ORDER)


def _parse_items(poll: str) -> Iterator[dict]:
    # from_xml validates neither the root element nor the whole document, so it would accept items
    # from a poll that is not well-formed.
    try:
        root = ElementTree.fromstring(poll)
    except ElementTree.ParseError as error:
        raise UnreadableBody("malformed XML") from error
    if root.tag != "rss":
        raise UnreadableBody("not an RSS document")
    for position, item in enumerate(root.iterfind("channel/item"), start=1):
        elements = ((name, item.find(name)) for name in _ITEM_ELEMENTS)
        fields = {
            name: "".join(element.itertext())
            for name, element in elements
            if element is not None
        }
        yield {"position": position, **fields}
