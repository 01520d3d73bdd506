"""Ingest downloaded files as rows of the landing response tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.schemas import PAYLOADS, WORKBOOKS
from oilwake.sources.landing import Landing

# The landing table for each kind of response.
RESPONSE_TABLES = {
    "series_json": PAYLOADS,
    "index_csv": PAYLOADS,
    "sectioned_html": PAYLOADS,
    "table_html": PAYLOADS,
    "rss": PAYLOADS,
    "listing": WORKBOOKS,
    "sector_weights": WORKBOOKS,
}


def read_response_files(
    spark: SparkSession,
    path: str,
    kind: str,
    source: str = "",
    market: str | None = None,
    sector: str | None = None,
) -> DataFrame:
    """Read each file as a successful ``kind`` response, with its modification time as ``fetched_at``.

    ``source`` names the series, provider or feed; ``market`` and ``sector`` identify the series of
    an ``index_csv``. Text is read as UTF-8. The id is stable until the file is modified.
    """
    if kind not in RESPONSE_TABLES:
        raise ValueError(f"Unknown kind {kind!r}; choose from {tuple(RESPONSE_TABLES)}")
    spec = RESPONSE_TABLES[kind]
    content = F.col("content")
    tags = {"kind": kind, "source": source, "market": market, "sector": sector}
    columns = {
        spec.id_column: F.xxhash64("path", "modificationTime"),
        "fetched_at": F.col("modificationTime"),
        **{name: F.lit(tag).cast("string") for name, tag in tags.items()},
        "status": F.lit(200),
        "body": (
            content if spec is WORKBOOKS else F.make_valid_utf8(content.cast("string"))
        ),
    }
    return (
        spark.read.format("binaryFile")
        .load(path)
        .withColumns(columns)
        .select(*spec.columns)
    )


def land_response_files(
    landing: Landing, path: str, kind: str, **tags: str | None
) -> None:
    """Append the files at ``path`` to the landing table, skipping those already ingested."""
    responses = read_response_files(landing.spark, path, kind, **tags)
    spec = RESPONSE_TABLES[kind]
    if landing.has(spec):
        responses = responses.join(landing.read(spec), spec.id_column, "left_anti")
    responses.write.parquet(landing.path(spec), mode="append")
