"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Pieces are hashed into partitions of bounded size, and each is packed by best-fit decreasing. A
partition that meets its lower bound is provably optimal and final. The others release the pieces
of their least-filled sequences to a pool shared with adjacent partitions. Pools are repacked and
checked in the same way, until the optimality gap closes or only one pool remains.
"""

import functools
import math
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.llm.bins import best_fit_decreasing, lower_bound
from oilwake.llm.corpus import staged

_PIECE_KEYS = ["doc_id", "piece"]
_PACKED_SCHEMA = (
    "doc_id long, piece int, length long, sequence_id long, offset long, "
    "partition long, sequences long, lower_bound long, offered boolean"
)
# A sequence id stores the bin index in this many low bits and the partition id in the high bits.
_BIN_BITS = 24


@dataclass(frozen=True)
class PackingResult:
    """Piece placements and per-partition optimality certificates.

    ``placements``: the pieces with their ``sequence_id`` and ``offset``. Pieces are contiguous
    within a sequence, starting at offset 0.

    ``certificates``: the number of ``sequences`` used and its ``lower_bound``, per ``exchange``
    (the packing round, starting at 0) and ``partition``.
    """

    placements: DataFrame
    certificates: DataFrame


def pack_pieces(
    pieces_df: DataFrame,
    capacity: int = 2048,
    partition_size: int = 16384,
    fan_in: int = 8,
) -> PackingResult:
    """Assign each piece, keyed by ``doc_id`` and ``piece``, to a sequence based on its ``length``.

    ``fan_in`` partitions share a pool and each releases at most ``partition_size // fan_in``
    pieces, so a pool is no larger than a partition. All other pieces keep their placement, and a
    repacking is accepted only if it reduces the number of sequences.

    Ties in length are broken by key, so the result does not depend on the input's partitioning.
    Other columns pass through, except that ``sequence_id`` and ``offset`` are overwritten. Empty
    input produces no sequences, and a piece longer than ``capacity`` raises an error.
    """
    if not 2 <= fan_in <= partition_size < 1 << _BIN_BITS - 1:
        raise ValueError("Need 2 <= pool_width <= partition_size < 2**23")
    pieces_df = staged(pieces_df.drop("sequence_id", "offset"), "pieces")
    first_id = 0
    num_partitions = max(math.ceil(pieces_df.count() / partition_size), 1)
    partition_id = F.pmod(F.xxhash64(*_PIECE_KEYS), F.lit(num_partitions))
    pending_df = pieces_df.select(
        *_PIECE_KEYS, "length", partition_id.alias("partition")
    )

    rounds = []
    while not rounds or not pending_df.isEmpty():
        repack_limit = partition_size // fan_in if num_partitions > 1 else 0
        packed_df = staged(
            _pack_partitions(pending_df, capacity, repack_limit), "packed"
        )
        rounds.append(packed_df.withColumn("exchange", F.lit(len(rounds))))
        pool_id = (
            F.floor((F.col("partition") - first_id) / fan_in)
            + first_id
            + num_partitions
        )
        pending_df = packed_df.where("offered").withColumn("partition", pool_id)
        first_id = first_id + num_partitions
        num_partitions = math.ceil(num_partitions / fan_in)

    history_df = functools.reduce(DataFrame.union, rounds)
    placements_df = history_df.where(~F.col("offered")).select(
        *_PIECE_KEYS, "sequence_id", "offset"
    )
    certificates_df = history_df.select(
        "exchange", "partition", "sequences", "lower_bound"
    ).distinct()
    return PackingResult(pieces_df.join(placements_df, _PIECE_KEYS), certificates_df)


def assemble_sequences(placements_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        placements_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _pack_partitions(
    pieces_df: DataFrame, capacity: int, repack_limit: int
) -> DataFrame:
    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(_PIECE_KEYS)
        lengths = pdf["length"].to_numpy()
        if not (0 < lengths.min() and lengths.max() <= capacity):
            raise ValueError(f"A piece must hold from 1 to {capacity} tokens")
        bins, offsets = best_fit_decreasing(lengths, capacity)
        if "sequence_id" not in pdf or bins.max() + 1 < pdf["sequence_id"].nunique():
            sequence_ids = pdf["partition"].to_numpy() << _BIN_BITS | bins
            pdf = pdf.assign(sequence_id=sequence_ids, offset=offsets)
        num_sequences = pdf["sequence_id"].nunique()
        bound = lower_bound(lengths, capacity)
        repack_mask = _emptiest_sequences_mask(
            pdf, capacity, repack_limit if num_sequences > bound else 0
        )
        return pdf.assign(
            sequences=num_sequences, lower_bound=bound, offered=repack_mask
        )

    return pieces_df.groupBy("partition").applyInPandas(pack_partition, _PACKED_SCHEMA)


def _emptiest_sequences_mask(pdf: pd.DataFrame, capacity: int, limit: int) -> pd.Series:
    """Return a mask of up to ``limit`` pieces from the emptiest sequences, excluding full ones."""
    fill_stats = pdf.groupby("sequence_id")["length"].agg(["sum", "size"])
    fill_stats = fill_stats.sort_values("sum", kind="stable")
    emptiest_ids = fill_stats.index[
        (fill_stats["sum"] < capacity) & (fill_stats["size"].cumsum() <= limit)
    ]
    return pdf["sequence_id"].isin(emptiest_ids)
