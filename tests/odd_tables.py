"""Write copies of the sample tables that are empty or corrupted with synthetic edge-case values."""

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import INF, NAN

_NUMBERS = [None, NAN, INF, -INF, 0.0, -5.0]
_TEXTS = [
    None,
    "",
    " padded ",
    'a,"b"\nc',
    "back\\slash",
    "日本語😀",
    "null",
    "oil " * 2000,
]
_TIMESTAMPS = [
    None,
    *(datetime(year, 12, 31, 23, 59, tzinfo=UTC) for year in (1800, 1969, 2300)),
]
_TICKERS = ["", 'A,"B"', " padded .T", "😀.T"]

# For each table, the fraction of cells to corrupt and the candidate values for each column.
_CORRUPTIONS = {
    "price_bars": (
        0.005,
        {"high": _NUMBERS, "close": _NUMBERS, "volume": [*_NUMBERS, 2.0**63]},
    ),
    "price_frames": (
        0.1,
        {"tickers": [[], [None]], "header": [None, []], "records": [[None]]},
    ),
    "payloads": (
        0.05,
        {"status": [None, 0, 399, 400], "market": [None], "body": [None, "{}"]},
    ),
    "workbooks": (0.1, {"status": [None], "body": [None, b"PK"]}),
    "headlines": (
        0.05,
        {"title": _TEXTS, "published": _TIMESTAMPS, "id": [""], "label": [None, 7]},
    ),
    "universe": (0.2, {"market": [None, ""], "name": _TEXTS, "sector": _TEXTS}),
    "raw_prices": (
        0.02,
        {"market": [None, "jp"], "close": _NUMBERS, "volume": [None, -1]},
    ),
    "sector_indices": (0.01, {"index_value": _NUMBERS, "source": [None, "jpx", "JPX"]}),
    "raw_oil_prices": (0.01, {"wti": _NUMBERS, "brent": _NUMBERS}),
    "event_windows": (0.3, {"end_date": [date(1900, 1, 1), date(2999, 12, 31)]}),
    "sector_map": (0.1, {"index_sector": [""]}),
    "lexicon": (0.1, {"valence": [NAN, INF, 0.0]}),
    "sentiment_modifiers": (0.1, {"token": [""], "boost": [NAN], "factor": [INF]}),
}
# Key columns of the tables that allow duplicates. Rows that share a key must be identical.
_DUPLICATE_KEYS = {
    "price_bars": ("fetch_id", "ticker", "bar_time"),
    "headlines": ("entry_id",),
}


def write_empty_tables(source_dir: Path, target_dir: Path) -> Path:
    for name in _CORRUPTIONS:
        schema = pq.read_schema(source_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return target_dir


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> Path:
    rng = random.Random(1)
    for name, (fraction, edge_values) in _CORRUPTIONS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in _DUPLICATE_KEYS:
            rows = list(
                {
                    tuple(map(row.get, _DUPLICATE_KEYS[name])): row for row in rows
                }.values()
            )
        for row in rows:
            row |= {
                c: rng.choice(choices)
                for c, choices in edge_values.items()
                if rng.random() < fraction
            }
        if name == "price_bars":
            ticker_map = dict(zip(sorted({row["ticker"] for row in rows}), _TICKERS))
            rows = [
                row | {"ticker": ticker_map.get(row["ticker"], row["ticker"])}
                for row in rows
            ]
        if name in _DUPLICATE_KEYS:
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir
