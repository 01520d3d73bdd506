"""Test data builders. All tickers, names, pages and headlines in the tests are synthetic."""

import io
import json
import zipfile
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oilwake.schemas import RAW_PRICES, TableSpec

NAN, INF = float("nan"), float("inf")
WTI, BRENT = "DCOILWTICO", "DCOILBRENTEU"


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday 1 January 2024."""
    return date(2023, 12, 31) + timedelta(days=day_number)


def at(day_number: int, hour: float = 12) -> datetime:
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day_number, hours=hour)


def make_arrow_table(schema: TableSpec | str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def table(
    spark: SparkSession, schema: TableSpec | str, rows: list[dict | tuple]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema if isinstance(schema, str) else schema.ddl)
    return spark.createDataFrame(make_arrow_table(schema, rows), spark_schema)


def make_df_from_padded_files(
    spark: SparkSession, folder: Path, num_rows: int, *exprs: str
) -> DataFrame:
    """Build a DataFrame of SQL ``exprs`` over a sequential ``id``, from files padded to 1 KB/row."""
    path = str(folder / "padded")
    padding_expr = "transform(sequence(1, 128), n -> xxhash64(id, n)) AS filler"
    spark.range(num_rows).selectExpr(padding_expr, *exprs).write.parquet(path)
    return spark.read.parquet(path).drop("filler")


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort first."""
    records = (df.select(*columns) if columns else df).toArrow().to_pylist()
    sorted_rows = sorted(
        (tuple(row.values()) for row in records),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] if len(row) == 1 else row for row in sorted_rows]


def collect_columns_by_date(df: DataFrame) -> dict[str, list]:
    """Collect each column of a single time series as a list ordered by date."""
    return df.toArrow().sort_by("date").to_pydict()


def write_landing_file(
    folder: Path, spec: TableSpec, rows: list[dict | tuple] | pa.Table
) -> None:
    """Append a Parquet file to a table in the landing directory."""
    table_dir = folder / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(spec, rows)
    pq.write_table(
        arrow_table, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )


def make_price_bar(
    ticker: str, day_number: int, close, fetched: int = 900, **overrides
) -> dict:
    """Build a landed price row, fetched at noon on day ``fetched``."""
    bar_time = at(day_number, overrides.pop("hour", 0)).replace(tzinfo=None)
    defaults = {"fetch_id": fetched, "fetched_at": at(fetched), "volume": 100.0}
    return (
        defaults | {"ticker": ticker, "bar_time": bar_time, "close": close} | overrides
    )


def make_price_frame(
    frame_id: int, tickers: list, header: list[tuple], records: list[tuple]
) -> dict:
    """Build a landed wide-format download, fetched on day 900."""
    content = {"tickers": tickers, "header": header, "records": records}
    return {"frame_id": frame_id, "fetched_at": at(900)} | content


def make_price_history(
    spark: SparkSession, closes: dict[str, list], volumes: list | None = None
) -> DataFrame:
    """Build cleaned bars on consecutive days from each ticker's closing prices."""
    rows = [
        {
            "ticker": ticker,
            "market": "JP" if ticker.endswith(".T") else "US",
            "date": day(index + 1),
            "close": float(close),
            "volume": volumes[index] if volumes else 100,
        }
        for ticker, series in closes.items()
        for index, close in enumerate(series)
    ]
    return table(spark, RAW_PRICES, rows)


def make_response(
    response_id: int, kind: str, body, fetched: int = 900, **overrides
) -> dict:
    """Build a landed payload or workbook row."""
    metadata = {
        "payload_id": response_id,
        "workbook_id": response_id,
        "fetched_at": at(fetched),
    }
    return (
        metadata
        | {"kind": kind, "source": "wire", "status": 200, "body": body}
        | overrides
    )


def make_series_response(
    response_id: int, series_id: str, values_by_day: dict[int, str], fetched: int = 900
) -> dict:
    """Build a landed JSON response with one observation per day number."""
    observations = [
        {"date": str(day(n)), "value": value} for n, value in values_by_day.items()
    ]
    body = json.dumps({"observations": observations})
    return make_response(response_id, "series_json", body, fetched, source=series_id)


def make_headline(
    entry_id: int, story_id: str, title, published, fetched=None, **overrides
) -> dict:
    timestamps = {"published": published, "fetched_at": fetched or published}
    return (
        {"entry_id": entry_id, "id": story_id, "source": "wire", "title": title}
        | timestamps
        | overrides
    )


def feed(
    *items: tuple[str, str], published: str = "Mon, 01 Jan 2024 09:00:00 GMT"
) -> str:
    """Build an RSS document from (guid, title) pairs."""
    entries = "".join(
        f"<item><guid>{guid}</guid><title>{escape(title)}</title>"
        f"<pubDate>{published}</pubDate></item>"
        for guid, title in items
    )
    return f"<rss><channel><title>feed</title>{entries}</channel></rss>"


def make_html_table(attributes: str, *rows: list[str]) -> str:
    html_rows = (
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table {attributes}>{''.join(html_rows)}</table>"


def make_workbook(*rows: list) -> bytes:
    """Build an .xlsx file from rows of string, numeric and empty (None) cells."""

    def render_cell(value) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return make_workbook_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def make_workbook_from_xml(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an .xlsx file whose first sheet is sheet2.xml; sheet1.xml holds dummy data."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet_template = f"<worksheet {main_xmlns}><sheetData>{{}}</sheetData></worksheet>"
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>'
        '<sheet name="data" r:id="b"/><sheet name="decoy" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        f'<Relationship Id="a" Type="{rels_uri}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{rels_uri}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
        f'<Relationship Id="c" Type="{rels_uri}/sharedStrings" Target="strings.xml"/>'
        "</Relationships>",
        "xl/worksheets/sheet1.xml": sheet_template.format(
            "<row><c><v>999</v></c></row>"
        ),
        "xl/worksheets/sheet2.xml": sheet_template.format(sheet_data),
        "xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, content in parts.items():
            package.writestr(name, content)
    return buffer.getvalue()
