"""Helpers for handling schema drift across tables."""

import functools
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.schemas import TableSpec


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in spec.columns.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def union_relaxed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, allowing their schemas to differ.

    Missing columns are null and numeric types are widened. A column that is a string in any input
    is cast to string in all of them; otherwise Spark would cast the strings to numbers and fail.
    """
    column_types = defaultdict(set)
    for df in dfs:
        for name, dtype in df.dtypes:
            column_types[name].add(dtype)
    if mixed_cols := {
        name
        for name, dtypes in column_types.items()
        if "string" in dtypes and len(dtypes) > 1
    }:
        dfs = [
            df.withColumns(
                {n: _quoted_col(n).cast("string") for n in mixed_cols & set(df.columns)}
            )
            for df in dfs
        ]
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def _quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so names with dots such as ``7203.T`` resolve."""
    return F.col("`" + name.replace("`", "``") + "`")
