"""Near-duplicate document detection using b-bit MinHash.

Documents that share an LSH band are candidates. Their similarity is estimated from packed
signatures and verified on the full shingle sets. To avoid materializing candidate pairs as rows:

1. Documents with identical shingle sets are collapsed to one representative.
2. Overlapping band buckets are merged into neighbourhoods, so each text is shuffled about once
   rather than once per band.
3. Each neighbourhood is split into blocks of bounded size. Members of a block are compared with
   each other and with the pivot, the neighbourhood's most central member. This is sufficient for
   any number of highly similar documents.
4. Members not connected to the pivot are compared with the other blocks in their neighbourhood, one
   pair of blocks at a time, so no candidate is missed.

Each tile (a single block or a pair of blocks) returns only a spanning forest of its links.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.llm.arrays import rebatch_by_text_size
from oilwake.llm.components import connected_components, local_components
from oilwake.llm.corpus import (
    deduplicate_by_id,
    join_by_id,
    release_shuffles,
    staged,
    select_texts,
    tidy,
)
from oilwake.llm.minhash import MinHash

# Number of shingles per block slot. Larger documents occupy multiple slots.
_SHINGLES_PER_SLOT = 8192
# Target number of blocks per join key on each side of the block-pair join.
_BLOCKS_PER_STRIPE = 12


@tidy
def find_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_size: int = 128
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in a connected component of near duplicates, and that
    document is kept. Text is tokenized on ASCII whitespace, with A-Z lower-cased. ``block_size``
    sets how many documents a task compares at once and does not affect the result.

    A text shorter than a shingle counts as one shingle; null or blank texts never match. Null and
    duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored. Empty input
    gives an empty result.
    """
    texts = select_texts(deduplicate_by_id(documents))
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary"
    sketches = staged(
        texts.mapInArrow(functools.partial(_sketch_batches, minhash), schema),
        "sketches",
    )
    digest_groups = staged(
        sketches.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first_id")),
        "shingle-sets",
    )
    representative_ids = digest_groups.select(F.col("first_id").alias("doc_id"))
    neighbourhoods = _assign_neighbourhoods(
        join_by_id(sketches, representative_ids, "left_semi")
    )
    release_shuffles(documents.sparkSession)
    member_sketches = join_by_id(sketches.drop("digest"), neighbourhoods, "inner")
    members = staged(join_by_id(texts, member_sketches, "inner"), "neighbours")
    components = connected_components(
        _find_duplicate_links(members, minhash, block_size)
    )
    release_shuffles(documents.sparkSession)

    component_id = F.coalesce("root", "first_id", "doc_id")
    return (
        sketches.join(digest_groups, "digest", "left")
        .join(components.toDF("first_id", "root"), "first_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the documents kept by ``find_near_duplicates``, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(documents, **options)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return join_by_id(
        deduplicate_by_id(documents), staged(duplicate_ids, "near-copies"), "left_anti"
    )


def _sketch_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **minhash.sketch(batch["text"])}
        )


def _assign_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Group overlapping LSH buckets, returning ``neighbourhood``, ``doc_id`` and ``centrality``.

    ``centrality`` is the total size of the document's buckets in that neighbourhood. Each bucket is
    assigned as a whole to the smallest id in any bucket it overlaps. Every candidate pair therefore
    shares a neighbourhood, without chains of buckets merging transitively into one.
    """
    entries = sketches.select("doc_id", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(
        F.min("doc_id").alias("low"), F.count("*").alias("size")
    )
    candidates = staged(
        entries.join(staged(buckets.filter("size > 1"), "buckets"), "band"), "entries"
    )
    min_ids = candidates.groupBy("doc_id").agg(F.min("low").alias("lowest"))
    neighbourhood_id = F.min("lowest").alias("neighbourhood")
    assignments = staged(
        candidates.join(min_ids, "doc_id").groupBy("band").agg(neighbourhood_id),
        "pooled-buckets",
    )
    members = candidates.join(assignments, "band").groupBy("neighbourhood", "doc_id")
    return staged(members.agg(F.sum("size").alias("centrality")), "neighbourhoods")


def _find_duplicate_links(
    members: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return id pairs with the same connected components as the full set of verified pairs."""
    n_slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
    n_blocks = F.least(F.ceil(n_slots / block_size), F.count("*"))
    pivot = F.max(F.struct("centrality", "doc_id"))["doc_id"]
    layout = staged(
        members.groupBy("neighbourhood").agg(
            n_blocks.alias("blocks"), pivot.alias("pivot")
        ),
        "layout",
    )

    def compute_links(tiles: DataFrame) -> DataFrame:
        forests = tiles.select("neighbourhood", "pivot", "left", "right").mapInArrow(
            functools.partial(_link_tiles, minhash),
            "neighbourhood long, doc_id long, root long",
        )
        return staged(forests, "links")

    intra_block_links = compute_links(
        _build_single_block_tiles(members.join(layout, "neighbourhood"))
    )
    labelled = staged(
        members.join(layout.filter("blocks > 1").drop("blocks"), "neighbourhood")
        .join(intra_block_links, ["neighbourhood", "doc_id"], "left")
        .withColumn("label", F.coalesce("root", "doc_id"))
        .withColumn("settled", F.col("label") == F.col("pivot")),
        "crowds",
    )
    if labelled.filter(~F.col("settled")).isEmpty():
        return intra_block_links.select("doc_id", "root")
    return intra_block_links.union(
        compute_links(_block_pairs(labelled, n_blocks))
    ).select("doc_id", "root")


def _collect_members() -> Column:
    return F.collect_list(F.struct("label", "bands", "signature", "text"))


def _block_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "blocks")


def _build_single_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the neighbourhood's pivot into each."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    block_ids = F.when(F.col("doc_id") == F.col("pivot"), all_blocks).otherwise(
        F.array(_block_id())
    )
    return (
        members.select(
            "*", F.col("doc_id").alias("label"), F.explode(block_ids).alias("block")
        )
        # Without this, Spark reuses the join's partitioning: a whole neighbourhood in one task.
        .repartition("neighbourhood", "block")
        .groupBy("neighbourhood", "pivot", "block")
        .agg(_collect_members().alias("left"))
        .withColumn("right", F.slice("left", 1, 0))
    )


def _block_pairs(labelled: DataFrame, n_blocks: Column) -> DataFrame:
    """Pair each unsettled block with itself, all later unsettled blocks and all settled blocks.

    A member is ``settled`` if it is already connected to the pivot. The join key is salted with
    grid coordinates to spread a large neighbourhood across many tasks.
    """
    block_counts = labelled.groupBy("neighbourhood", "settled").agg(
        n_blocks.alias("blocks")
    )
    n_stripes = F.ceil(F.sum("blocks") / _BLOCKS_PER_STRIPE).alias("stripes")
    grid_sizes = block_counts.groupBy("neighbourhood").agg(n_stripes)
    layout = staged(block_counts.join(grid_sizes, "neighbourhood"), "grids")
    salted_blocks = (
        labelled.join(layout, ["neighbourhood", "settled"])
        .withColumn("block", _block_id())
        .repartition("neighbourhood", "settled", "block")
        .groupBy("neighbourhood", "pivot", "stripes", "settled", "block")
        .agg(_collect_members().alias("members"))
        .select(
            "neighbourhood",
            "pivot",
            (F.col("block") % F.col("stripes")).alias("own_stripe"),
            F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)).alias("other_stripe"),
            F.struct("settled", "block").alias("rank"),
            "members",
        )
    )
    left = salted_blocks.toDF(
        "neighbourhood", "pivot", "row", "column", "left_rank", "left"
    )
    right = salted_blocks.toDF(
        "neighbourhood", "pivot", "column", "row", "right_rank", "right"
    )
    return (
        left.filter(~F.col("left_rank.settled"))
        .join(right, ["neighbourhood", "pivot", "row", "column"])
        .filter(F.col("left_rank") <= F.col("right_rank"))
    )


def _link_tiles(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each linked label in a tile to its component's ``root``, using the pivot if connected."""
    for batch in batches:
        forests = [np.empty((3, 0), np.int64)]
        for neighbourhood, pivot, left, right in zip(*batch.columns):
            pairs = _find_label_links(minhash, left.values, right.values)
            labels, endpoints = np.unique_inverse(pairs)
            roots = labels[local_components(len(labels), *endpoints.reshape(2, -1))]
            roots[np.isin(roots, roots[labels == pivot.as_py()])] = pivot.as_py()
            forest = np.stack(
                [np.full_like(labels, neighbourhood.as_py()), labels, roots]
            )
            forests.append(forest[:, labels != roots])
        yield pa.record_batch(
            list(np.hstack(forests)), ["neighbourhood", "doc_id", "root"]
        )


def _find_label_links(
    minhash: MinHash, left: pa.StructArray, right: pa.StructArray
) -> np.ndarray:
    """Return linked label pairs as a (2, n) array. If ``right`` is empty, self-join ``left``."""
    label_filter, right = (np.not_equal, right) if len(right) else (np.less, left)

    def get_field_pair(field: str) -> tuple[pa.Array, pa.Array]:
        return left.field(field), right.field(field)

    left_labels, right_labels = (side.to_numpy() for side in get_field_pair("label"))
    left_bands, right_bands = (
        s.flatten().to_numpy().reshape(len(s), -1) for s in get_field_pair("bands")
    )
    shares_band = (left_bands[:, None] == right_bands).any(axis=2)
    pairs = np.stack(
        np.nonzero(shares_band & label_filter(left_labels[:, None], right_labels))
    )
    pairs = pairs[
        :,
        minhash.estimate(*get_field_pair("signature"), *pairs)
        >= minhash.lowest_estimate,
    ]
    if pairs.size:
        pairs = pairs[:, minhash.confirm(*get_field_pair("text"), *pairs)]
    return np.stack([left_labels[pairs[0]], right_labels[pairs[1]]])
