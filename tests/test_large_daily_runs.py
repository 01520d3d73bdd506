"""Test that the daily run's steps add tasks as input grows, keeping partition sizes bounded.

All pages, feeds and prices are synthetic test data.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.operators import partitions
from oilwake.operators.oil_alignment import align_oil_sector
from oilwake.schemas import LEXICON, PAYLOADS, SECTOR_INDICES
from oilwake.sources.constituents import (
    parse_listing_files,
    parse_member_tables,
    parse_sectioned_pages,
)
from tests.builders import make_df_from_padded_files, table, values

RESPONSE_COLUMNS = (
    "id AS payload_id",
    "timestamp'2025-07-01' AS fetched_at",
    "200 AS status",
)
LIST_PAGES = {
    "sectioned_html": (
        parse_sectioned_pages,
        '<h3>Oil</h3><table class="wikitable"><tbody>'
        "<tr><td>%d</td><td>Name</td></tr></tbody></table>",
    ),
    "table_html": (
        parse_member_tables,
        '<table id="constituents"><tr><th>Symbol</th></tr><tr><td>A%d</td></tr></table>',
    ),
}


@pytest.fixture(autouse=True)
def one_shuffle_partition(configure):
    configure({"spark.sql.shuffle.partitions": "1"})


def assert_balanced_partitions(df: DataFrame, expected_count: int) -> None:
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) < 0.6 * expected_count
    )


@pytest.mark.parametrize("kind", LIST_PAGES)
def test_constituent_page_parsing_keeps_partition_sizes_bounded(spark, tmp_path, kind):
    parse, page_template = LIST_PAGES[kind]
    body_expr = f"format_string('{page_template}', 1000 + id % 9000) AS body"
    columns = *RESPONSE_COLUMNS, f"'{kind}' AS kind", "'list' AS source", body_expr
    assert_balanced_partitions(
        parse(make_df_from_padded_files(spark, tmp_path, 12_000, *columns)).rows, 12_000
    )


def test_listing_file_parsing_keeps_partition_sizes_bounded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitions, "file_bytes", lambda _, files: len(files) << 20)
    for code in range(1000, 1030):
        (tmp_path / f"list {code}.csv").write_text(
            f"コード,規模コード\n{code},1\n", "utf-8"
        )
    assert_balanced_partitions(parse_listing_files(spark, str(tmp_path)).rows, 30)


def test_sector_alignment_keeps_partition_sizes_bounded(spark, tmp_path):
    date_expr = "date_from_unix_date(int(id % 20)) AS date"
    columns = (
        "'US' AS market",
        "string(id div 20) AS sector",
        "2D AS index_value",
        "'a' AS source",
    )
    indices = make_df_from_padded_files(spark, tmp_path, 20_000, date_expr, *columns)
    aligned_df = align_oil_sector(
        indices, spark.range(20).selectExpr(date_expr, "50D AS wti")
    )
    assert_balanced_partitions(
        aligned_df.filter("sector_return = 0 AND oil_return = 0"), 19_000
    )
