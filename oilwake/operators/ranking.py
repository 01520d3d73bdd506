"""Top-N selection, deduplication, ranks and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oilwake.functions import ColumnOrName, as_column
from oilwake.operators.partitions import (
    at_least_default_parallelism,
    partition_into,
    tasks_for_files,
)
from oilwake.workspace import materialise

Order = Sequence[ColumnOrName]

# A partition is skewed if its row count exceeds this multiple of the mean.
_SKEW_THRESHOLD = 1.1


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits at most
    ``limit`` rows per group, so a heavily skewed group does not overload any task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def first_per_key(rows: DataFrame, key: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by``. Drops duplicates before the shuffle."""
    return top_per_group(rows, key, order_by, 1).drop("rank")


def deduplicate_by_version(
    rows: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
    newest: bool = True,
    tasks: int = 1,
) -> DataFrame:
    """Keep the newest (or oldest) row per key by ``version_columns``, in bounded-size partitions.

    For large inputs, rows are eagerly counted per partition, which reads only the key columns. Rows
    that hash to a skewed partition are first salted by version and deduplicated per salted key.
    This spreads a hot key across all tasks, while the other rows are shuffled only once. Pass
    ``tasks`` as a minimum for large inputs that are not backed by files.
    """
    order_by = descending(*version_columns) if newest else version_columns
    tasks = max(tasks, tasks_for_files(rows))
    if tasks > 1 and (is_skewed := _in_skewed_partition(rows, key, tasks)) is not None:
        salted_key = [*key, "_heat"]
        salted = rows.filter(is_skewed).withColumn(
            "_heat", F.pmod(F.xxhash64(*version_columns), F.lit(tasks))
        )
        candidates = first_per_key(
            partition_into(salted, tasks, *salted_key), salted_key, order_by
        ).drop("_heat")
        rows = rows.filter(~is_skewed).unionByName(candidates)
    return first_per_key(partition_into(rows, tasks, *key), key, order_by)


def _in_skewed_partition(
    rows: DataFrame, key: Sequence[str], tasks: int
) -> Column | None:
    """Return a predicate for rows whose ``key`` hashes to a skewed partition; None if no skew."""
    tasks = at_least_default_parallelism(rows, tasks)
    partition_id = F.pmod(F.hash(*key), F.lit(tasks))
    partition_sizes = dict(rows.groupBy(partition_id).count().collect())
    size_limit = _SKEW_THRESHOLD * sum(partition_sizes.values()) / tasks
    skewed_ids = [index for index, size in partition_sizes.items() if size > size_limit]
    return partition_id.isin(skewed_ids) if skewed_ids else None


def descending(*names: str) -> list[ColumnOrName]:
    return [F.desc(name) for name in names]


def with_version(rows: DataFrame, *order_by: ColumnOrName) -> DataFrame:
    """Add ``version``, a storable struct that sorts the same way as the ``order_by`` columns."""
    fields = (
        as_column(column).alias(f"by{index}") for index, column in enumerate(order_by)
    )
    return rows.withColumn("version", F.struct(*fields))


def rank_spans(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    weight: str | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Add ``first_rank`` and ``last_rank``, the rank range of tied rows, and ``group_size``.

    A window over the group would sort all of it in one task. Instead, rows are range-partitioned,
    ranked within each partition, and offset by the group's size in the preceding partitions. Each
    row counts as ``weight`` rows, so callers can pre-aggregate frequent ties. The group columns
    must not be null. Pass ``tasks`` as a minimum for large inputs.
    """
    row_count = F.sum(F.col(weight) if weight else F.lit(1))
    partition_key = [*group_by, "_slice"]
    partition_args = [at_least_default_parallelism(rows, tasks)] if tasks > 1 else []
    # Range boundaries are sampled, so materialise to give both branches the same partitioning.
    partitioned = materialise(
        rows.repartitionByRange(*partition_args, *group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*group_by).orderBy("_slice")
    group_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*partition_key)
        .agg(row_count.alias("_size"))
        .select(
            *partition_key,
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset"),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    partition_window = Window.partitionBy(*partition_key).orderBy(*order_by)
    last_rank = F.col("_offset") + row_count.over(partition_window)
    tie_count = row_count.over(
        partition_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        partition_into(partitioned, tasks, *partition_key)
        .join(partition_into(offsets, tasks, *partition_key), partition_key)
        .withColumns({"first_rank": last_rank - tie_count + 1, "last_rank": last_rank})
        .drop("_slice", "_offset")
    )


def with_rank(rows: DataFrame, group_by: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Rows tied on ``order_by`` get the minimum rank."""
    rank = F.col("first_rank").cast("int").alias("rank")
    return rank_spans(rows, group_by, order_by).select(*rows.columns, rank)


def exact_median(
    rows: DataFrame, group_by: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute the exact median per group, averaging the middle two values for an even count.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory.
    """
    value_counts = (
        rows.filter(F.col(value_column).isNotNull())
        .groupBy(*group_by, value_column)
        .count()
    )
    midpoint = F.col("group_size") / 2
    return (
        rank_spans(value_counts, group_by, [value_column], weight="count")
        .filter(
            (F.col("first_rank") <= midpoint + 1) & (F.col("last_rank") >= midpoint)
        )
        .groupBy(*group_by)
        .agg(F.avg(value_column).alias(output_column))
    )
