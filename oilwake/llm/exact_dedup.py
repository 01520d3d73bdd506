"""Exact deduplication using polynomial fingerprints computed in chunks.

The fingerprint of the bytes ``b`` is ``sum(b[i] * HASH_BASE**i)`` modulo a prime, so that
``f(x + y) = f(x) + HASH_BASE**len(x) * f(y)``. Each chunk of a large document can therefore be
hashed independently, shifted by its byte offset, and summed by Spark in any order.
"""

import functools
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oilwake.llm.corpus import deduplicate_by_id, join_by_id, staged, select_texts, tidy

MERSENNE_61 = (1 << 61) - 1
HASH_BASE = 0x1B873593CC9E2D51
CHUNK_BYTES = 1 << 16
# Up to this size, the dot product of bytes and 31-bit halves of the powers fits in 64 bits.
_MAX_CHUNK_BYTES = 1 << 24
_GROUP_KEYS = ["fingerprint", "size"]


@tidy
def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MERSENNE_61
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each document.

    Among byte-identical texts, the largest id is kept. Each document is compared chunk by chunk
    with the canonical document (largest id) for its fingerprint. Mismatches are regrouped and
    compared again, so a hash collision adds a pass but never drops a document. Groups are never
    collected: the canonical id comes from a partial aggregate, and the comparison is an equi-join
    that Spark splits when skewed.

    Null and empty texts are equal. Null and duplicate ids are handled by ``deduplicate_by_id``,
    other columns are ignored, and empty input gives an empty result.
    """
    texts = select_texts(deduplicate_by_id(documents))
    unresolved = staged(
        compute_fingerprints(texts, chunk_bytes, modulus), "fingerprints"
    )
    duplicate_keys = staged(
        unresolved.groupBy(_GROUP_KEYS).count().filter(F.col("count") > 1), "shared"
    )
    candidate_ids = staged(
        unresolved.join(duplicate_keys, _GROUP_KEYS, "left_semi").select("doc_id"),
        "contested",
    )
    chunks = staged(
        _split_into_chunks(join_by_id(texts, candidate_ids, "left_semi"), chunk_bytes),
        "chunks",
    )

    comparisons = []
    while not comparisons or not unresolved.isEmpty():
        comparisons.append(
            staged(_compare_with_canonical(unresolved, chunks), "comparisons")
        )
        unresolved = comparisons[-1].filter("differs").select("doc_id", *_GROUP_KEYS)

    resolved = functools.reduce(DataFrame.union, comparisons).filter(~F.col("differs"))
    group_sizes = staged(
        resolved.groupBy("keep_id").agg(F.count("*").alias("group_size")), "sizes"
    )
    is_canonical = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return resolved.join(group_sizes, "keep_id").select(
        "doc_id", "keep_id", "group_size", is_canonical
    )


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MERSENNE_61
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``size`` in bytes, all independent of chunk size."""
    if not (0 < chunk_bytes <= _MAX_CHUNK_BYTES and 1 < modulus <= MERSENNE_61):
        raise ValueError(
            "chunk_bytes must be from 1 to 2**24, and modulus from 2 to 2**61 - 1"
        )
    is_long = F.octet_length("text") > chunk_bytes
    # Repartition only the chunks of long texts; short texts are hashed without a shuffle.
    long_chunks = _split_into_chunks(texts.filter(is_long), chunk_bytes).repartition(
        "doc_id", "offset"
    )
    terms = (
        _split_into_chunks(texts.filter(~is_long), chunk_bytes)
        .union(long_chunks)
        .mapInArrow(
            functools.partial(_hash_chunks, chunk_bytes=chunk_bytes, modulus=modulus),
            "doc_id long, term decimal(19, 0), size long",
        )
    )
    return terms.groupBy("doc_id").agg(
        (F.sum("term") % modulus).cast("long").alias("fingerprint"),
        F.sum("size").alias("size"),
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split texts into ``doc_id``, ``offset`` and ``chunk`` rows; empty text gives one empty chunk."""
    last_offset = F.greatest(F.length("body") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_offset, F.lit(chunk_bytes)),
        lambda offset: F.struct(
            offset.alias("offset"),
            F.substring("body", offset + 1, chunk_bytes).alias("chunk"),
        ),
    )
    binary_texts = texts.select("doc_id", F.col("text").cast("binary").alias("body"))
    return binary_texts.select("doc_id", F.inline(chunks))


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int, modulus: int
) -> Iterator[pa.RecordBatch]:
    power_iter = accumulate(
        repeat(HASH_BASE), lambda power, base: power * base % modulus, initial=1
    )
    powers = np.fromiter(power_iter, np.uint64, chunk_bytes)
    power_halves = np.stack(np.divmod(powers, 1 << 31))
    for batch in batches:
        terms, sizes = [], []
        for offset, chunk in zip(batch["offset"].to_pylist(), batch["chunk"]):
            data = np.frombuffer(chunk.as_py(), np.uint8)
            high, low = (power_halves[:, : len(data)] @ data).tolist()
            terms.append(
                Decimal(
                    ((high << 31) + low) * pow(HASH_BASE, offset, modulus) % modulus
                )
            )
            sizes.append(len(data))
        columns = (
            batch["doc_id"],
            pa.array(terms, pa.decimal128(19)),
            pa.array(sizes, pa.int64()),
        )
        yield pa.record_batch(list(columns), ["doc_id", "term", "size"])


def _compare_with_canonical(unresolved: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add ``keep_id`` (largest id per fingerprint and size) and ``differs`` (any chunk mismatch)."""
    canonical_ids = unresolved.groupBy(_GROUP_KEYS).agg(
        F.max("doc_id").alias("keep_id")
    )
    candidate_pairs = staged(
        unresolved.join(staged(canonical_ids, "keepers"), _GROUP_KEYS), "claims"
    )
    mismatches = (
        candidate_pairs.filter(F.col("doc_id") != F.col("keep_id"))
        .join(chunks, "doc_id")
        .join(chunks.toDF("keep_id", "offset", "kept_chunk"), ["keep_id", "offset"])
        .filter(F.col("chunk") != F.col("kept_chunk"))
        .select("doc_id", F.lit(True).alias("differs"))
        .distinct()
    )
    return candidate_pairs.join(mismatches, "doc_id", "left").fillna({"differs": False})
