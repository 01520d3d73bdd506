"""The landing folder for raw downloads and settings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from oilwake.filesystem import Folder
from oilwake.operators.columns import empty_table
from oilwake.schemas import TableSpec

log = logging.getLogger(__name__)

FILE_LISTING = TableSpec(
    "files", {"path": "string", "length": "bigint", "modificationTime": "timestamp"}
)


class Landing:
    """A folder with one ``<table>.parquet`` file or subfolder per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no landing folder at {root}")

    def path(self, spec: TableSpec) -> str:
        return self._folder.join(f"{spec.name}.parquet")

    def has(self, spec: TableSpec) -> bool:
        return self._folder.exists(f"{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def read_or_empty(self, spec: TableSpec) -> DataFrame:
        """Read the table, or return an empty DataFrame so loads can continue if nothing landed."""
        if self.has(spec):
            return self.read(spec)
        log.warning("%s: nothing has landed in %s", spec.name, self._folder.path)
        return empty_table(self.spark, spec)

    def files(self, spec: TableSpec) -> DataFrame:
        """List the ``path``, ``length`` and ``modificationTime`` of the table's files, if any."""
        if not self.has(spec):
            return empty_table(self.spark, FILE_LISTING)
        return (
            self.spark.read.format("binaryFile").load(self.path(spec)).drop("content")
        )

    def read_files(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        """Read the given files of the table, including the partition columns in their paths."""
        if not paths:
            return empty_table(self.spark, spec)
        reader = self.spark.read.schema(spec.ddl).option("basePath", self._folder.path)
        return reader.parquet(*paths)

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, oldest first."""
        reader = self.spark.readStream.schema(spec.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a folder; the braces make it a glob pattern, which may match a file.
        return reader.parquet(self._folder.join(f"{{{spec.name}.parquet}}"))


def repartition_for_parsing(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition before expensive parsing if there are too few input files to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < len(df.inputFiles()) < parallelism:
        return df
    return df.repartition(parallelism, partition_column)
