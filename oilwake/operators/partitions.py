"""Partition sizing for stages whose memory use is many times their input size."""

import re

from pyspark.sql import DataFrame

from oilwake.filesystem import file_bytes

# A bar takes about 10 bytes compressed, but up to 1 KB in memory across its window sorts.
BAR_BYTES_PER_TASK = 4 << 20
BARS_PER_TASK = BAR_BYTES_PER_TASK // 10
# Compressed pages and workbooks expand into wide rows, which are then sorted two or three times.
RESPONSE_BYTES_PER_TASK = 2 << 20
# For stages that sort or hash narrow rows once, at 100-200 bytes per row.
SORTED_BYTES_PER_TASK = 8 << 20
SORTED_ROWS_PER_TASK = 750_000


def tasks_for_files(
    rows: DataFrame, bytes_per_task: int = SORTED_BYTES_PER_TASK
) -> int:
    """Return the task count for the input files of ``rows``, at ``bytes_per_task`` each."""
    return -(-file_bytes(rows.sparkSession, rows.inputFiles()) // bytes_per_task)


def tasks_for_rows(row_count: int) -> int:
    return -(-row_count // SORTED_ROWS_PER_TASK)


def tasks_for_bars(bar_count: int) -> int:
    return -(-bar_count // BARS_PER_TASK)


def at_least_default_parallelism(rows: DataFrame, tasks: int) -> int:
    return max(tasks, rows.sparkSession.sparkContext.defaultParallelism)


def needs_shuffle(rows: DataFrame) -> bool:
    """Return whether every action on ``rows`` triggers a shuffle."""
    return bool(
        re.search(r"\bExchange ", rows._jdf.queryExecution().executedPlan().toString())
    )


def partition_into(rows: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Repartition by ``key`` into at least ``tasks`` partitions; a no-op if one task is enough."""
    return (
        rows
        if tasks <= 1
        else rows.repartition(at_least_default_parallelism(rows, tasks), *key)
    )


def partition_by_size(
    rows: DataFrame, key: str, bytes_per_task: int, tasks: int = 1
) -> DataFrame:
    """Repartition by ``key`` into one partition per ``bytes_per_task`` of input file size.

    Spark caps the partition count at the session's shuffle partitions and coalesces by compressed
    size, so its tasks would otherwise grow with the input. Partitioning is left to Spark if the
    input files are small or absent. Pass ``tasks`` as a minimum when file size underestimates the
    data volume.
    """
    return partition_into(rows, max(tasks, tasks_for_files(rows, bytes_per_task)), key)


def partition_bars(bars: DataFrame, tasks: int = 1) -> DataFrame:
    """Repartition by ticker into bounded-size partitions that later per-ticker windows reuse."""
    return partition_by_size(bars, "ticker", BAR_BYTES_PER_TASK, tasks)


def partition_responses(rows: DataFrame, id_column: str) -> DataFrame:
    """Repartition parsed rows by response ID into bounded-size partitions.

    The partition count is not raised to the default parallelism, because Spark runs the inputs of
    a union in the same tasks if they are all co-partitioned.
    """
    tasks = tasks_for_files(rows, RESPONSE_BYTES_PER_TASK)
    return rows if tasks <= 1 else rows.repartition(tasks, id_column)
