"""Test that ranking all bars adds tasks as input grows, keeping partition sizes bounded."""

import pytest
from pyspark.sql import functions as F

from oilwake.operators import ranking, signal_evaluation
from tests.builders import make_df_from_padded_files, values


def test_return_ranking_keeps_partition_sizes_bounded(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    partition_sizes = []

    def rank_and_record_sizes(*args, **kwargs):
        ranked_df = ranking.rank_spans(*args, **kwargs)
        partition_counts = ranked_df.groupBy(F.spark_partition_id()).agg(
            F.count("last_rank").alias("rows")
        )
        partition_sizes.extend(values(partition_counts, "rows"))
        return ranked_df

    monkeypatch.setattr(signal_evaluation, "rank_spans", rank_and_record_sizes)
    key_exprs = (
        "string(id div 2) AS ticker",
        "date_from_unix_date(int(id % 2)) AS date",
        "'US' AS market",
    )
    value_exprs = (
        "1.0D + id % 2 * id AS close",
        "double(id div 9000 + id % 7) AS technical_score",
    )
    scored_df = make_df_from_padded_files(
        spark, tmp_path, 40_000, *key_exprs, *value_exprs
    )
    (row,) = signal_evaluation.score_rank_correlation(scored_df, horizon=1).collect()

    ranks = spark.range(0, 40_000, 2).selectExpr("id", value_exprs[1]).toPandas().rank()
    assert row.rank_correlation == pytest.approx(
        ranks["id"].corr(ranks["technical_score"])
    )
    assert (
        row.stocks == sum(partition_sizes) == 20_000 and max(partition_sizes) <= 10_000
    )
