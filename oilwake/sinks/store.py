"""The keyed tables under one root folder."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.filesystem import Folder
from oilwake.operators.columns import union_relaxed
from oilwake.schemas import STORE_TABLES, TableSpec
from oilwake.sinks.keyed_table import KeyedTable
from oilwake.sinks.versions import latest_version
from oilwake.sources.landing import Landing


class Store:
    """A catalog of the tables under ``root``, with one subfolder per table.

    A table that has never been written starts as a copy of the table of the same name in ``seed``,
    if there is one. This imports existing Parquet exports without modifying them.
    """

    def __init__(self, spark: SparkSession, root: str, seed: Landing | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._seed = seed

    def table(self, spec: TableSpec) -> KeyedTable:
        seed = self._seed.read(spec) if self._seed and self._seed.has(spec) else None
        return KeyedTable(self.spark, f"{self.root}/{spec.name}", spec, seed)

    def written_tables(self) -> dict[str, KeyedTable]:
        """Return every written table by name, including those maintained by streaming queries."""
        folders = Folder(self.spark, self.root).names()
        versions = (
            latest_version(Folder(self.spark, f"{self.root}/{name}"))
            for name in folders
        )
        specs = (
            TableSpec(**version.layout)
            for version in versions
            if "key" in version.layout
        )
        return {spec.name: self.table(spec) for spec in specs}

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def create_tables(self, copy_seeds: bool = False) -> None:
        """Create any missing ``STORE_TABLES``, leaving existing tables unchanged."""
        for spec in STORE_TABLES:
            self.table(spec).create(copy_seeds)

    def snapshot(self) -> dict[str, DataFrame]:
        """Return the current snapshot of each table in ``STORE_TABLES``, keyed by name."""
        return {spec.name: self.read(spec) for spec in STORE_TABLES}

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL with every table registered as a temporary view under its name."""
        tables = {
            spec.name: self.table(spec) for spec in STORE_TABLES
        } | self.written_tables()
        for name, table in tables.items():
            table.read().createOrReplaceTempView(name)
        return self.spark.sql(query)

    def growth_since(self, baseline: Mapping[str, DataFrame]) -> DataFrame:
        """Return each table's ``baseline`` snapshot row count, and current count and date range."""
        names = F.explode(F.lit([spec.name for spec in STORE_TABLES])).alias(
            "table_name"
        )
        dfs = [self.spark.range(0, 1, 1, 1).select(names)]
        for name, df in self.snapshot().items():
            day = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
            table_name = F.lit(name).alias("table_name")
            dfs.append(baseline[name].select(table_name, F.lit(1).alias("before")))
            dfs.append(
                df.select(table_name, F.lit(1).alias("after"), day.alias("date"))
            )
        return (
            union_relaxed(dfs)
            .groupBy("table_name")
            .agg(
                F.count("before").alias("rows_before"),
                F.count("after").alias("rows_after"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )
