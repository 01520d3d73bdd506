"""Run every query and pipeline stage on empty tables and tables of edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oilwake.llm import queries
from tests.llm.builders import EDGE_CASE_TEXTS, make_documents, generate_text

# Input column names that collide with columns created by the operators.
CONFLICTING_COLUMNS = """row rest count rank spans score lang_pred held_out secrets shard slot number mark draw
    start end offset length size words n_removed_lines kept label item_id salt""".split()
TEXTS = [*EDGE_CASE_TEXTS, generate_text(80, 1), generate_text(80, 1), "other", "no id"]
IDS = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 50, None]
PER_ROW_QUERIES = [
    queries.sharding,
    queries.secret_scan,
    queries.language_id,
    queries.html_extraction,
]
PER_ID_QUERIES = [
    queries.substring_dedup,
    queries.benchmark_decontamination,
    queries.best_fit_packing,
    queries.line_dedup,
    queries.minhash_near_dedup,
    queries.exact_dedup,
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory) -> tuple[str, bool]:
    input_dir = tmp_path_factory.mktemp(request.param)
    is_empty = request.param == "empty"
    df = make_documents(spark, TEXTS, IDS).withColumns(
        {
            # Deliberately corrupt one text with invalid UTF-8 bytes.
            "text": F.expr("if(doc_id = 4, string(X'6F6BFF'), text)"),
            "lang": F.when(F.col("doc_id") > 2, "en"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.lit(None).cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")),
        }
    )
    df = df.limit(0) if is_empty else df
    pages_df = df.selectExpr("*", "doc_id AS page_id", "source AS url", "text AS html")
    benchmark_df = df.withColumn("item_id", F.col("doc_id")).filter(
        "doc_id < 4 OR doc_id IS NULL"
    )
    for name, table_df in {
        "documents": df,
        "pages": pages_df,
        "benchmark": benchmark_df,
    }.items():
        table_df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir), is_empty


@pytest.fixture(scope="module")
def results(spark, tables):
    """Submit all queries up front to run concurrently, since one query leaves most cores idle."""

    def run_query(query):
        return query(spark, tables[0]).collect()

    with ThreadPoolExecutor(5) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in PER_ID_QUERIES + PER_ROW_QUERIES
        }


@pytest.mark.parametrize("query", PER_ROW_QUERIES + PER_ID_QUERIES)
def test_query_returns_one_result_per_row_or_id(tables, results, query):
    _, is_empty = tables
    expected = (
        [] if is_empty else IDS if query in PER_ROW_QUERIES else set(IDS) - {None}
    )
    result = results[query].result()
    assert sorted((row[0] for row in result), key=str) == sorted(expected, key=str)
    assert "clash" not in str(result)


def test_each_stage_passes_other_columns_through(spark, tables):
    input_dir, is_empty = tables
    df = queries.read_table(spark, input_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, df, input_dir)
        assert result_df.dtypes == df.dtypes
        values = {
            value
            for row in result_df.select(CONFLICTING_COLUMNS).collect()
            for value in row
        }
        assert values == (set() if is_empty else {"clash"})
