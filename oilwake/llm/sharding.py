"""Deterministically shuffle rows into shards using a Feistel permutation of the row numbers.

Implemented entirely with DataFrame expressions. A row's position depends only on its row number,
the row count and the seed, which avoids sorting on a random key.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions import bind_once
from oilwake.llm.corpus import content_hash, staged

_FEISTEL_STEPS = 8
# monotonically_increasing_id() stores the partition ID above this many bits of row position.
_POSITION_BITS = 33


def assign_shards(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``shard`` ID and ``slot``, a contiguous zero-based index within the shard.

    Shard sizes differ by at most one row. Rows are numbered in ``doc_id`` order, so the result does
    not depend on the input partitioning. Every row gets a unique position regardless of its text:
    null IDs sort first, and duplicate IDs are ordered by content hash. Existing ``shard`` or
    ``slot`` columns are replaced, and empty input produces empty output. All columns are carried
    through the sort, so select only the ones you need.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    numbered, row_count = _add_row_numbers(documents.drop("shard", "slot"))
    shuffled = numbered.select(
        "row", permute(F.col("number"), row_count, seed).alias("place")
    )
    return shuffled.select(
        "row.*",
        (F.col("place") % num_shards).cast("int").alias("shard"),
        _integer_divide(F.col("place"), num_shards).alias("slot"),
    )


def write_shards(
    documents: DataFrame, path: str, num_shards: int, seed: int = 0
) -> None:
    """Write the documents as Parquet, with one ``shard=N`` partition directory per shard.

    Reading a shard's files in filename order yields its rows in ``slot`` order. The number of tasks
    writing a shard scales with its size. Fails if ``path`` already exists.
    """
    sharded = assign_shards(documents, num_shards, seed)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def permute(index: Column, count: int, seed: int = 0) -> Column:
    """Map ``index`` through a pseudo-random permutation of the integers from 0 to ``count - 1``.

    The Feistel network's domain size is ``count`` rounded up to a perfect square (Black and
    Rogaway, 2002). Cycle walking reapplies the network until the result is in range. A walk never
    revisits an out-of-range value, which bounds its length. Only about ``2 * sqrt(count)`` inputs
    need cycle walking.
    """
    radix = math.isqrt(max(count - 1, 0)) + 1
    num_out_of_range = radix * radix - count

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = _integer_divide(value, radix)
        right = value % radix
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(radix))
        return right * radix + (left + round_hash) % radix

    def feistel_network(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_STEPS)), value, feistel_round
        )

    def cycle_walk(value: Column) -> Column:
        steps = F.array_repeat(
            F.lit(0), F.when(value < count, 0).otherwise(num_out_of_range)
        )
        return F.aggregate(
            steps,
            value,
            lambda n, _: F.when(n < count, n).otherwise(feistel_network(n)),
        )

    return bind_once(feistel_network(index.cast("long")), cycle_walk)


def _add_row_numbers(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` structs with a zero-based ``number``, and the total row count.

    Rows are range-partitioned by ID and sorted in parallel; only one count per partition is
    collected to the driver.
    """
    nested = df.select("doc_id", F.struct("*").alias("row"))
    sort_keys = "doc_id", content_hash("row")
    ordered = nested.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    # Range boundaries are sampled, so materialize to disk before counting to keep partitions stable.
    with_ids = staged(
        ordered.select("row", F.monotonically_increasing_id().alias("mark")), "rows"
    )
    partition_id = F.shiftright("mark", _POSITION_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    row_number = F.lit(list(offsets))[partition_id] + F.col("mark") % (
        1 << _POSITION_BITS
    )
    return with_ids.select("row", row_number.alias("number")), sum(sizes.values())


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
