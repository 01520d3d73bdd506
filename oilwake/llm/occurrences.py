"""Find duplicate hash keys and their earliest occurrences at scale.

Each occurrence is only a few bytes, so per-row overhead would dominate. Instead, tasks pack their
occurrences into binary blobs by bucket, Spark shuffles and groups the packed rows, and each bucket
is processed as an array.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.llm.arrays import (
    BATCH_BYTES,
    sizes_to_bounds,
    splitmix64,
    segment_ids,
    segment_positions,
    slice_by_size,
)

# Occurrences are NumPy records with a hash ``key``, a ``doc_id`` and any other integer fields,
# followed by ``holders`` (the occurrence count) and ``several`` (whether they span documents).
COUNT_FIELDS = [("holders", "i8"), ("several", "?")]
PACKED_SCHEMA = "bucket long, records binary"

ExtractFn = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]
EmitFn = Callable[[np.ndarray, np.ndarray], pa.RecordBatch | pa.Table]

_RECORDS_PER_PACK = 256
_RECORDS_PER_BUCKET = 1 << 18
# A key is frequent if it occurs more than this many times in one batch of a task's records.
_FREQUENT_KEY_THRESHOLD = 8
# Frequent keys have few aggregates to replicate to each split, so their splits can be small.
_FREQUENT_RECORDS_PER_SPLIT = 1 << 14


def bucket_count(spark: SparkSession, occurrences: int) -> int:
    """Return the bucket count for an estimated number of occurrences, at least several per core."""
    return max(
        occurrences // _RECORDS_PER_BUCKET, 8 * spark.sparkContext.defaultParallelism
    )


def match_repeats(
    rows: DataFrame,
    extract: ExtractFn,
    kind: np.dtype,
    num_buckets: int,
    emit: EmitFn,
    schema: str,
    materialize: Callable[[DataFrame], DataFrame],
    across_texts: bool = False,
) -> DataFrame:
    """Combine ``find_repeated_keys`` and ``join_with_earliest`` in a single pass over ``rows``.

    Most occurrences are matched in their key's bucket. To avoid skew, tasks send only partial
    counts there for frequent keys, whose occurrences are joined with the totals afterwards.
    ``materialize`` persists a DataFrame that is read more than once.
    """
    internal_schema = "_bucket long, _load long, _tallies binary, _waiting binary"

    def to_internal_table(
        packed: pa.RecordBatch | pa.Table, column: str, load: int = 0
    ) -> pa.Table:
        loads = (
            packed["load"]
            if "load" in packed.schema.names
            else pa.repeat(load, len(packed))
        )
        return pa.table(
            {"_bucket": packed["bucket"], "_load": loads, column: packed["records"]}
        )

    def bucket_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(extract(batches)):
            is_frequent = _is_frequent(records["key"])
            deferred = records.compress(is_frequent)
            yield from union_tables(
                to_internal_table(_pack_key_counts(deferred, num_buckets), "_tallies"),
                to_internal_table(
                    pack_records(deferred, "doc_id", num_buckets), "_waiting"
                ),
                to_internal_table(
                    pack_records(records.compress(~is_frequent), "key", num_buckets),
                    "records",
                ),
            ).to_batches()

    def match_bucket(packed: pa.Table) -> pa.Table:
        records = unpack_records(packed, kind, ["_tallies", "records"])
        num_partial_counts = len(unpack_records(packed, kind, ["_tallies"]))
        key_ids = numbered(records["key"])
        aggregates = _aggregate_by_key(records, key_ids)
        repeated_idx = np.flatnonzero(_is_repeated(aggregates, across_texts)[key_ids])
        frequent_idx, regular_idx = np.split(
            repeated_idx, [repeated_idx.searchsorted(num_partial_counts)]
        )
        totals = pack_records(
            aggregates.take(np.unique(key_ids[frequent_idx])), "key", num_buckets
        )
        return union_tables(
            to_internal_table(totals, "_tallies", pc.sum(packed["_load"]).as_py()),
            packed.select(["_bucket", "_load", "_waiting"]).drop_null(),
            emit(records.take(regular_idx), aggregates.take(key_ids[regular_idx])),
        )

    bucketed_df = rows.mapInArrow(bucket_records, f"{internal_schema}, records binary")
    staged_df = materialize(
        bucketed_df.groupBy("_bucket").applyInArrow(
            match_bucket, f"{internal_schema}, {schema}"
        )
    )
    matched_df = staged_df.filter(F.col("_load").isNull()).drop(
        "_bucket", "_load", "_tallies", "_waiting"
    )
    totals_df = (
        staged_df.select("_bucket", "_tallies", "_load")
        .dropna()
        .toDF("bucket", "records", "load")
    )
    if totals_df.isEmpty():
        return matched_df
    deferred_args = *read_packed_occurrences(staged_df, "_waiting", kind), num_buckets
    frequent_df = join_with_earliest(
        *deferred_args, totals_df, emit, schema, _FREQUENT_RECORDS_PER_SPLIT
    )
    return matched_df.unionByName(materialize(frequent_df))


def find_repeated_keys(
    rows: DataFrame,
    extract: ExtractFn,
    kind: np.dtype,
    num_buckets: int,
    across_texts: bool = False,
) -> DataFrame:
    """Return the earliest occurrence and total count of each repeated key, as packed rows.

    Each task pre-aggregates its occurrences so that frequent keys do not skew their buckets.
    ``load`` is the total number of occurrences in a bucket.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_key_counts(records, num_buckets)
            for records in _rebatch_records(extract(batches))
        )

    def aggregate_bucket(packed: pa.Table) -> pa.Table:
        records = unpack_records(packed, kind)
        aggregates = _aggregate_by_key(records, numbered(records["key"]))
        repeated = pa.table(
            pack_records(
                aggregates.compress(_is_repeated(aggregates, across_texts)),
                "key",
                num_buckets,
            )
        )
        return repeated.append_column(
            "load", pa.repeat(pc.sum(packed["load"]), len(repeated))
        )

    partial_counts_df = rows.mapInArrow(pre_aggregate, f"{PACKED_SCHEMA}, load long")
    return partial_counts_df.groupBy("bucket").applyInArrow(
        aggregate_bucket, partial_counts_df.schema
    )


def join_with_earliest(
    rows: DataFrame,
    extract: ExtractFn,
    kind: np.dtype,
    num_buckets: int,
    repeated_df: DataFrame,
    emit: EmitFn,
    schema: str,
    records_per_split: int | None = None,
) -> DataFrame:
    """Join occurrences with their key's aggregate in ``repeated_df`` and apply ``emit``.

    Skewed buckets are split by salting, with the bucket's aggregates replicated to every split.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_records(records, "key", num_buckets)
            for records in _rebatch_records(extract(batches))
        )

    def join_split(left: pa.Table, right: pa.Table) -> pa.Table:
        records = unpack_records(left, kind)
        aggregates = unpack_records(right, kind)
        matches = pc.index_in(pa.array(records["key"]), pa.array(aggregates["key"]))
        indices = matches.fill_null(-1).to_numpy()
        return pa.table(
            emit(records.compress(indices >= 0), aggregates.take(indices[indices >= 0]))
        )

    num_splits = F.ceil(F.col("load") / (records_per_split or 2 * _RECORDS_PER_BUCKET))
    skewed_df = (
        repeated_df.select("bucket", num_splits.alias("shares"))
        .filter("shares > 1")
        .distinct()
    )
    salt = F.coalesce(F.pmod(F.xxhash64("records"), "shares"), F.lit(0)).alias("share")
    salted_df = (
        rows.mapInArrow(pack_batches, PACKED_SCHEMA)
        .join(F.broadcast(skewed_df), "bucket", "left")
        .select("bucket", salt, "records")
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1)).alias("share")
    replicated_df = repeated_df.select("bucket", all_salts, "records")
    join_keys = "bucket", "share"
    return (
        salted_df.groupBy(*join_keys)
        .cogroup(replicated_df.groupBy(*join_keys))
        .applyInArrow(join_split, schema)
    )


def build_records(kind: np.dtype, **fields) -> np.ndarray:
    """Build a structured array with one record per ``key`` value. Omitted fields default to 0."""
    records = np.zeros(len(fields["key"]), kind)
    for name, values in fields.items():
        records[name] = values
    return records


def pack_records(
    records: np.ndarray, bucket_by: str, num_buckets: int
) -> pa.RecordBatch:
    """Hash-partition records on ``bucket_by`` and serialise them as ``PACKED_SCHEMA`` rows."""
    bucket_ids = _hash_to_bucket(records[bucket_by], num_buckets)
    sorted_records = records.take(np.argsort(bucket_ids, kind="stable"))
    sizes = np.bincount(bucket_ids)
    pack_bounds = sizes_to_bounds(-(-sizes // _RECORDS_PER_PACK))
    starts = (
        sizes_to_bounds(sizes)[segment_ids(pack_bounds)]
        + segment_positions(pack_bounds) * _RECORDS_PER_PACK
    )
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sorted_records.view(np.uint8))]
    blobs = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )
    return pa.record_batch([segment_ids(pack_bounds), blobs], ["bucket", "records"])


def unpack_records(
    packed: pa.RecordBatch | pa.Table,
    kind: np.dtype,
    columns: Iterable[str] = ("records",),
) -> np.ndarray:
    blobs = (blob for name in columns for blob in packed[name].to_pylist() if blob)
    return np.frombuffer(b"".join(blobs), kind)


def read_packed_occurrences(
    packed_df: DataFrame, column: str, kind: np.dtype
) -> tuple[DataFrame, ExtractFn, np.dtype]:
    """Return the ``(rows, extract, kind)`` arguments for the occurrences packed in ``column``."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch[column]), BATCH_BYTES
            ):
                yield unpack_records(batch[row_slice], kind, [column])

    return packed_df.select(column).dropna(), extract, kind


def union_tables(*parts: pa.RecordBatch | pa.Table) -> pa.Table:
    """Union tables by column name, filling missing columns with null."""
    return pa.concat_tables(map(pa.table, parts), promote_options="default")


def numbered(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based ids, in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _hash_to_bucket(values: np.ndarray, num_buckets: int) -> np.ndarray:
    return (splitmix64(values.astype(np.uint64)) % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )


def _rebatch_records(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine record arrays into batches of roughly ``_RECORDS_PER_BUCKET`` records."""
    buffer = bytearray()
    for records in parts:
        buffer += records.view(np.uint8).data
        if len(buffer) >= _RECORDS_PER_BUCKET * records.itemsize:
            yield np.frombuffer(buffer, records.dtype)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, records.dtype)


def _is_frequent(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    frequent = sorted_keys[_FREQUENT_KEY_THRESHOLD:][
        sorted_keys[_FREQUENT_KEY_THRESHOLD:] == sorted_keys[:-_FREQUENT_KEY_THRESHOLD]
    ]
    return pc.is_in(pa.array(keys), pa.array(frequent)).to_numpy(zero_copy_only=False)


def _is_repeated(aggregates: np.ndarray, across_texts: bool) -> np.ndarray:
    return aggregates["several"] if across_texts else aggregates["holders"] > 1


def _pack_key_counts(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack per-key counts. Each bucket's first row carries its input record count as ``load``."""
    packed = pack_records(
        _aggregate_by_key(records, numbered(records["key"])), "key", num_buckets
    )
    bucket_ids = packed["bucket"].to_numpy()
    loads = np.bincount(_hash_to_bucket(records["key"], num_buckets))[bucket_ids]
    return packed.append_column(
        "load", pa.array(loads * (np.diff(bucket_ids, prepend=-1) > 0))
    )


def _aggregate_by_key(records: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Return the lexicographically smallest record per ``numbered`` key, with merged counts."""
    sizes = np.bincount(key)
    earliest_idx = np.empty(len(sizes), np.int64)
    earliest_idx[key] = np.arange(len(key))
    duplicate_idx = tied_idx = np.flatnonzero(sizes[key] > 1)
    for name in records.dtype.names[1 : -len(COUNT_FIELDS)]:
        values = records[name][tied_idx].astype(np.int64)
        min_values = np.full(len(sizes), np.iinfo(np.int64).max)
        np.minimum.at(min_values, key[tied_idx], values)
        tied_idx = tied_idx[values == min_values[key[tied_idx]]]
    earliest_idx[key[tied_idx]] = tied_idx
    aggregates = records.take(earliest_idx)
    aggregates["holders"] = np.bincount(key, records["holders"])
    in_other_doc = (
        records["doc_id"][duplicate_idx] != aggregates["doc_id"][key[duplicate_idx]]
    )
    aggregates["several"][
        key[duplicate_idx[in_other_doc | records["several"][duplicate_idx]]]
    ] = True
    return aggregates
