"""Data quality checks on the stored tables: value constraints and referential integrity."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions.numeric import is_finite, is_positive
from oilwake.functions.tickers import market_from_ticker
from oilwake.markets import JP, LIST_PRIORITY, SECTOR_WEIGHTS_SOURCE, US
from oilwake.operators.columns import union_relaxed
from oilwake.operators.date_joins import join_daily
from oilwake.operators.oil_sensitivity import with_index_sectors
from oilwake.schemas import (
    RAW_OIL_PRICES,
    RAW_PRICES,
    SECTOR_INDICES,
    UNIVERSE,
    TableSpec,
)
from oilwake.sinks.store import Store

_RULE_KEY = ["table_name", "rule"]


def validate_store(
    store: Store, sector_map: DataFrame, failures_path: str
) -> DataFrame:
    """Report ``checked`` and ``failed`` row counts and the failure date range per table and rule.

    Writes the key, table and rule of every failing row to a new Parquet directory. A rule that
    evaluates to null counts as failed. The store is not modified.
    """
    tables = store.snapshot()
    failure_dfs = []
    count_dfs = []
    for spec, df, rules in _build_checks(lambda spec: tables[spec.name], sector_map):
        table_name = F.lit(spec.name).alias("table_name")
        results = F.array(
            *(F.when(check, None).otherwise(rule) for rule, check in rules.items())
        )
        failed_rules = F.explode(F.array_compact(results)).alias("rule")
        failure_dfs.append(df.select(table_name, failed_rules, *spec.key))
        count_df = tables[spec.name].agg(table_name, F.count("*").alias("checked"))
        count_dfs.append(count_df.withColumn("rule", F.explode(F.lit(list(rules)))))
    failures = union_relaxed(failure_dfs)
    failures.write.parquet(failures_path)
    saved_failures = store.spark.read.schema(failures.schema).parquet(failures_path)
    return (
        union_relaxed([saved_failures, *count_dfs])
        .groupBy(*_RULE_KEY)
        .agg(
            F.max("checked").alias("checked"),
            F.count_if(F.col("checked").isNull()).alias("failed"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def _build_checks(
    read_table: Callable[[TableSpec], DataFrame], sector_map: DataFrame
) -> Iterator[tuple[TableSpec, DataFrame, dict[str, Column]]]:
    """Yield each table's spec, rows and rules. ``found`` flags a match in the referenced table."""
    universe, indices, oil = map(read_table, (UNIVERSE, SECTOR_INDICES, RAW_OIL_PRICES))
    match_flag = F.lit(True).alias("found")
    has_match = F.col("found")
    market_matches_ticker = F.col("market") == market_from_ticker()

    levels = indices.filter(~F.col("source").eqNullSafe(SECTOR_WEIGHTS_SOURCE))
    series_keys = levels.select(
        "market", F.col("sector").alias("index_sector")
    ).distinct()
    with_history = with_index_sectors(universe, sector_map).join(
        series_keys, series_keys.columns
    )
    is_known_index = F.col("index_name").isin(*LIST_PRIORITY)
    yield (
        UNIVERSE,
        universe.join(
            with_history.select("ticker", match_flag).distinct(), "ticker", "left"
        ),
        {
            "market": market_matches_ticker,
            "index_name": is_known_index,
            "has_history": has_match,
        },
    )
    yield (
        RAW_PRICES,
        read_table(RAW_PRICES).join(
            universe.select("ticker", match_flag), "ticker", "left"
        ),
        {
            "market": market_matches_ticker,
            "in_universe": has_match,
            "close": is_positive("close"),
        },
    )
    is_known_market = F.col("market").isin(JP, US)
    yield (
        SECTOR_INDICES,
        join_daily(
            indices,
            oil.filter(is_positive("wti")).select("date", match_flag),
            how="left",
        ),
        {
            "market": is_known_market,
            "index_value": is_positive("index_value"),
            "has_oil": has_match,
        },
    )
    yield RAW_OIL_PRICES, oil, {"has_price": is_finite("wti") | is_finite("brent")}
