"""Explicit schemas for all input and output tables. The library never infers a schema."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered column types and optional primary key.

    ``clustered_by`` is the key column used for partitioning: by month for a date column, otherwise
    into ``buckets`` hash buckets. A write to a few months, series or IDs then skips all other
    partitions. Daily jobs touch only recent months, so dates before the year ``monthly_from`` are
    partitioned by decade. Compact the table after changing either setting.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    clustered_by: str | None = None
    buckets: int = 16
    monthly_from: int = 2024

    @property
    def id_column(self) -> str:
        """The first column, which identifies a row of a landed response table."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def doubles(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def strings(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


PRICE_FIELDS = ("open", "high", "low", "close")
BAR_FIELDS = (*PRICE_FIELDS, "volume")

# Landing tables, written by the downloaders and the feed reader.

PRICE_BARS = TableSpec(
    "price_bars",
    {
        "fetch_id": "bigint",
        "fetched_at": "timestamp",
        "ticker": "string",
        "bar_time": "timestamp_ntz",
        **doubles(*BAR_FIELDS),
    },
)
PRICE_FRAMES = TableSpec(
    "price_frames",
    {
        "frame_id": "bigint",
        "fetched_at": "timestamp",
        "tickers": "array<string>",
        "header": "array<struct<level0: string, level1: string>>",
        "records": "array<struct<stamp: string, cells: array<double>>>",
    },
)
PAYLOADS = TableSpec(
    "payloads",
    {
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        **strings("kind", "source", "market", "sector"),
        "status": "int",
        "body": "string",
    },
)
WORKBOOKS = TableSpec(
    "workbooks",
    {
        "workbook_id": "bigint",
        "fetched_at": "timestamp",
        "kind": "string",
        "status": "int",
        "body": "binary",
    },
)
HEADLINES = TableSpec(
    "headlines",
    {
        "entry_id": "bigint",
        "fetched_at": "timestamp",
        "id": "string",
        "published": "timestamp",
        **strings("source", "title"),
        "label": "int",
    },
)

# Manually maintained configuration tables.

EVENT_WINDOWS = TableSpec(
    "event_windows", {"event": "string", "start_date": "date", "end_date": "date"}
)
SECTOR_MAP = TableSpec("sector_map", strings("market", "sector", "index_sector"))
LEXICON = TableSpec("lexicon", {"token": "string", "valence": "double"})
SENTIMENT_MODIFIERS = TableSpec(
    "sentiment_modifiers", {"token": "string", **doubles("boost", "factor")}
)

# Store tables, each with a primary key.

UNIVERSE = TableSpec(
    "universe",
    strings("ticker", "market", "name", "sector", "index_name"),
    key=("ticker",),
)
RAW_PRICES = TableSpec(
    "raw_prices",
    {
        **strings("ticker", "market"),
        "date": "date",
        **doubles(*PRICE_FIELDS),
        "volume": "bigint",
    },
    key=("ticker", "date"),
    clustered_by="date",
)
RAW_OIL_PRICES = TableSpec(
    "raw_oil_prices", {"date": "date", **doubles("wti", "brent")}, key=("date",)
)
SECTOR_INDICES = TableSpec(
    "sector_indices",
    {
        "date": "date",
        **strings("market", "sector"),
        "index_value": "double",
        "source": "string",
    },
    key=("market", "sector", "date"),
    clustered_by="sector",
)
INDICATORS = TableSpec(
    "indicators",
    {
        "ticker": "string",
        "date": "date",
        **doubles("ma5", "ma20", "ma50", "ma200", "rsi14", "macd", "macd_signal"),
        **doubles("bb_upper", "bb_lower", "volume_ratio"),
    },
    key=("ticker", "date"),
    clustered_by="date",
)
SECTOR_SENSITIVITY = TableSpec(
    "sector_sensitivity",
    {**strings("market", "sector", "event"), **doubles("correlation", "beta")},
    key=("market", "sector", "event"),
)
SCORES = TableSpec(
    "scores",
    {
        "ticker": "string",
        "date": "date",
        **doubles("technical_score", "sentiment_score", "final_score"),
        "signal": "string",
    },
    key=("ticker", "date"),
    clustered_by="date",
)
NEWS_EVENTS = TableSpec(
    "news_events",
    {
        "id": "string",
        "published": "timestamp",
        **strings("source", "title"),
        "sentiment": "double",
        "keywords": "array<string>",
    },
    key=("id",),
    clustered_by="id",
)

STORE_TABLES = (
    UNIVERSE,
    RAW_PRICES,
    RAW_OIL_PRICES,
    SECTOR_INDICES,
    INDICATORS,
    SECTOR_SENSITIVITY,
    SCORES,
    NEWS_EVENTS,
)
