"""Deduplicate exact and near-duplicate passages across documents using compact windows.

1. Extract each document's compact windows under several hash functions.
2. Pair each window with the earliest window in the corpus that has the same min-hash, so the
   number of pairs is linear, not quadratic, in the number of documents sharing a passage. In a
   large corpus the earliest window often contains the shingle by chance, so also pair each window
   with the earliest ones that additionally share a flank (the shingle just before or just after
   the minimum).
3. Use an interval join to find the ranges where enough of these pairs overlap, and verify their
   tokens against those of the earlier document.
4. Earlier partial quotations can still mask the true source of a passage, so run an exact match on
   the remaining passages whose min-hashes all occur elsewhere.
5. A remaining passage can only be a near duplicate if earlier documents contain nearly all its
   tokens. Verify it against the earlier documents containing its rarest tokens until it is removed
   or no candidates remain. This ensures that no source with enough matching min-hashes is masked
   by other documents. A candidate is pruned if a sketch of the token's context proves that too
   many tokens are missing.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.llm.arrays import (
    BATCH_BYTES,
    sizes_to_bounds,
    splitmix64,
    odd_multipliers,
    segment_ids,
    segment_positions,
    slice_by_size,
    rebatch_by_text_size,
)
from oilwake.llm.compact_windows import (
    FLANK_MASKS,
    SKETCH_PARTS,
    PassageRule,
    find_similar_spans_batch,
    find_gap_closing_spans,
    compact_windows,
    covered_ranges,
    compute_flank_hashes,
    find_open_gaps,
    sketch,
    compute_sketches,
    subtract_ranges,
)
from oilwake.llm.corpus import (
    total_span_length,
    deduplicate_by_id,
    join_by_id,
    merge_spans,
    release_shuffles,
    staged,
    select_texts,
    tidy,
)
from oilwake.llm.occurrences import (
    PACKED_SCHEMA,
    COUNT_FIELDS,
    ExtractFn,
    build_records,
    join_with_earliest,
    bucket_count,
    match_repeats,
    numbered,
    pack_records,
    find_repeated_keys,
    union_tables,
    read_packed_occurrences,
    unpack_records,
)
from oilwake.llm.words import HashSequences, hash_shingles, word_spans
from oilwake.operators.broadcasts import broadcast_if_small

Batches = Iterator[pa.RecordBatch]

_CLAIMS_PER_BUNDLE = 256
_LOOKUPS_PER_BATCH = 10_000
_PLACES_PER_CLAIM = 512
# Growth factor for the number of candidate sources checked per token in each successive pass.
_POSITIONS_PER_CLAIM = 64
_ALIGNMENT_KEYS = ["doc_id", "source_id", "shift"]
_SKETCH_COLUMNS = [f"sketch{part}" for part in range(SKETCH_PARTS)]
# Number of adjacent passages, or adjacent source positions, that share one sketch.
_SKETCH_STEP = 16
_LOOKUP_SCHEMA = "token long, holders long, places array<int>, " + ", ".join(
    f"{n} long" for n in _SKETCH_COLUMNS
)
_POSITION_FIELDS = [
    ("doc_id", "i8"),
    *((name, "i4") for name in ("center", "start", "end", "flanks")),
]
_WINDOW_DTYPE = np.dtype([("key", "i8"), *_POSITION_FIELDS, *COUNT_FIELDS])
# A window keyed by its min-hash and one flank that differs from that of the min-hash's source.
_FLANK_MISMATCH_DTYPE = np.dtype(
    [("key", "i8"), *_POSITION_FIELDS, ("minhash", "i8"), *COUNT_FIELDS]
)
# Start positions in [``first``, ``stop``) are shared with the source window, at offset ``shift``.
_START_FIELDS = [(name, "i4") for name in ("shift", "start", "end", "first", "stop")]
_MATCH_DTYPE = np.dtype([("doc_id", "i8"), ("source_id", "i8"), *_START_FIELDS])
_FLANK_MATCH_DTYPE = np.dtype([*_MATCH_DTYPE.descr, ("minhash", "i8")])
_TOKEN_DTYPE = np.dtype([("key", "i8"), ("doc_id", "i8"), ("at", "i4"), *COUNT_FIELDS])
_COMMON_TOKEN_DTYPE = np.dtype([*_TOKEN_DTYPE.descr[:-1], ("earlier", "?")])


def remove_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_removed_words`` and ``spans`` per document.

    ``spans`` holds the removed ranges of word positions. The document with the smallest id keeps a
    passage, and at most one document keeps a copy of any run of ``min_words`` words. Words are
    split on ASCII whitespace, with A-Z lowercased. Repeats within a single document are kept.

    Null text stays null, and fully duplicated text becomes empty. Null and duplicate ids are
    handled by ``deduplicate_by_id``, other columns are ignored, and empty input gives empty output.
    """
    documents = deduplicate_by_id(documents)
    passages = _find_repeated_passages(select_texts(documents), rule)
    repeats = staged(merge_spans(passages), "repeated-passages")
    release_shuffles(documents.sparkSession)
    spans = F.coalesce("spans", F.array())
    with_spans = join_by_id(documents.select("doc_id", "text"), repeats, "left").select(
        "doc_id",
        "text",
        total_span_length(spans).alias("n_removed_words"),
        spans.alias("spans"),
    )
    return with_spans.mapInArrow(_remove_word_spans, with_spans.schema)


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and the earlier ``source_id`` per repeated passage.

    Ranges are half-open, measured in word positions, and may overlap.
    """
    return _find_repeated_passages(select_texts(deduplicate_by_id(documents)), rule)


@tidy
def _find_repeated_passages(texts: DataFrame, rule: PassageRule) -> DataFrame:
    findings = _run_first_pass(texts, rule)
    _release_all_shuffles(texts.sparkSession)
    known_repeats = staged(
        _filter_verified(findings).unionByName(_find_exact_repeats(findings, rule)),
        "found",
    )
    remaining_repeats = _find_remaining_repeats(texts, findings, known_repeats, rule)
    return functools.reduce(DataFrame.unionByName, remaining_repeats, known_repeats)


@tidy
def _run_first_pass(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Match windows to their earliest occurrences and return the output of ``_verify_batches``."""
    # Assume about six bytes per word, and two windows per passage length for each hash function.
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = bucket_count(
        texts.sparkSession, total_bytes * rule.hashes // (3 * rule.tokens)
    )
    window_args = (
        texts,
        functools.partial(_extract_windows, rule),
        _WINDOW_DTYPE,
        buckets,
    )
    emit = functools.partial(_pack_matches, buckets)
    stage = functools.partial(_stage, "matches")
    matches = match_repeats(
        *window_args, emit, f"{PACKED_SCHEMA}, strays binary", stage
    )
    overlaps = (
        matches.drop("strays")
        .dropna()
        .unionByName(_match_by_flank(matches, buckets), allowMissingColumns=True)
        .groupBy("bucket")
        .applyInArrow(
            lambda packs: _find_candidates_and_suspects(packs, rule),
            "doc_id long, source_id long, shift int, depth int, start int, end int",
        )
    )
    overlaps = _stage("overlaps", overlaps)
    candidates = overlaps.filter(F.col("source_id").isNotNull()).drop("depth")
    suspects = overlaps.filter(F.col("source_id").isNull()).drop("source_id", "shift")
    claims = _stage("excerpts", _build_claims(texts, candidates, rule)).unionByName(
        suspects, allowMissingColumns=True
    )
    _release_all_shuffles(texts.sparkSession)
    return _verify_claims(texts, claims, rule)


def _stage(purpose: str, rows: DataFrame) -> DataFrame:
    _release_all_shuffles(rows.sparkSession)
    return staged(rows, purpose)


def _release_all_shuffles(spark: SparkSession) -> None:
    """Release shuffles, including the last query's, whose plan Spark retains until another runs."""
    spark.range(1, numPartitions=1).collect()
    release_shuffles(spark)


def _build_claims(
    texts: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    bundles = staged(_bundle_claims(candidates, "source_id"), "bundles")
    passthrough_ddl = (
        candidates.drop("source_id", "start", "end", "shift")
        .schema.toNullable()
        .toDDL()
    )
    return bundles.join(texts.toDF("source_id", "text"), "source_id").mapInArrow(
        functools.partial(_extract_source_excerpts, rule),
        f"{passthrough_ddl}, source_id long, start int, end int, excerpt binary",
    )


def _verify_claims(texts: DataFrame, claims: DataFrame, rule: PassageRule) -> DataFrame:
    claim = F.struct(*claims.drop("doc_id").columns)
    claims_by_document = claims.groupBy("doc_id").agg(
        F.collect_list(claim).alias("claims")
    )
    return texts.join(claims_by_document, "doc_id").mapInArrow(
        functools.partial(_verify_batches, rule),
        "doc_id long, start long, end long, source_id long, uncut binary, tokens binary, size long",
    )


def _filter_verified(findings: DataFrame) -> DataFrame:
    return findings.filter(F.col("source_id").isNotNull()).drop(
        "uncut", "tokens", "size"
    )


def _extract_windows(rule: PassageRule, batches: Batches) -> Iterator[np.ndarray]:
    """Yield compact windows keyed by min-hash.

    A window's minimum-length passages start at positions in [``start``, ``end``).
    """
    for batch in rebatch_by_text_size(batches):
        tokens = hash_shingles(batch["text"], rule.shingle_words)
        for multiplier in odd_multipliers(rule.hashes, rule.seed):
            hashes = tokens.hashes * multiplier
            text_idx, left, center, right = compact_windows(
                hashes, tokens.bounds, rule.tokens
            )
            yield build_records(
                _WINDOW_DTYPE,
                key=hashes[tokens.bounds[text_idx] + center].view(np.int64),
                doc_id=batch["doc_id"].to_numpy()[text_idx],
                center=center,
                start=np.maximum(left, center - rule.tokens + 1),
                end=np.minimum(center, right - rule.tokens + 1) + 1,
                flanks=compute_flank_hashes(
                    tokens, text_idx, center, rule.shingle_words
                ),
                holders=1,
            )


def _pack_matches(buckets: int, windows: np.ndarray, sources: np.ndarray) -> pa.Table:
    """Pack window-to-source matches, with flank mismatches in the ``strays`` column."""
    mismatch_packs = []
    for side, mask in enumerate(FLANK_MASKS):
        mismatched = windows.compress(
            (windows["flanks"] ^ sources["flanks"]) & mask != 0
        )
        flank = (mismatched["flanks"] & mask).astype(np.int64) * len(FLANK_MASKS) + side
        key = mismatched["key"] ^ splitmix64(flank.view(np.uint64)).view(np.int64)
        position_fields = {name: mismatched[name] for name, _ in _POSITION_FIELDS}
        records = build_records(
            _FLANK_MISMATCH_DTYPE,
            key=key,
            **position_fields,
            minhash=mismatched["key"],
            holders=1,
        )
        mismatch_packs.append(
            pack_records(records, "key", 1).rename_columns(["bucket", "strays"])
        )
    return union_tables(
        pack_records(
            _intersect_start_ranges(windows, sources, _MATCH_DTYPE), "doc_id", buckets
        ),
        *mismatch_packs,
    )


def _match_by_flank(matches: DataFrame, buckets: int) -> DataFrame:
    """Find additional sources for windows whose flank differs from that of their min-hash source.

    Every other window with that flank also differs from the source, so only the mismatched windows
    need to be searched.
    """

    def pack_by_document(windows: np.ndarray, sources: np.ndarray) -> pa.RecordBatch:
        flank_matches = _intersect_start_ranges(windows, sources, _FLANK_MATCH_DTYPE)
        flank_matches["minhash"] = windows["minhash"]
        return pack_records(_filter_earlier_sources(flank_matches), "doc_id", buckets)

    mismatch_args = (
        *read_packed_occurrences(matches, "strays", _FLANK_MISMATCH_DTYPE),
        buckets,
    )
    sources = _stage("sources", find_repeated_keys(*mismatch_args))
    return join_with_earliest(
        *mismatch_args, sources, pack_by_document, PACKED_SCHEMA
    ).toDF("bucket", "by_flank")


def _intersect_start_ranges(
    windows: np.ndarray, sources: np.ndarray, kind: np.dtype
) -> np.ndarray:
    """Intersect each window's start range with its source's, which is offset by ``shift``."""
    matches = np.zeros(len(windows), kind)
    shift = sources["center"] - windows["center"]
    for name in ("doc_id", "start", "end"):
        matches[name] = windows[name]
    matches["source_id"], matches["shift"] = sources["doc_id"], shift
    matches["first"] = np.maximum(windows["start"], sources["start"] - shift)
    matches["stop"] = np.minimum(windows["end"], sources["end"] - shift)
    return matches


def _filter_earlier_sources(matches: np.ndarray) -> np.ndarray:
    has_earlier_source = matches["source_id"] < matches["doc_id"]
    return matches.compress(has_earlier_source & (matches["first"] < matches["stop"]))


def _find_candidates_and_suspects(packs: pa.Table, rule: PassageRule) -> pa.Table:
    """Find the ranges with enough matching min-hashes.

    Candidates match a single source. Suspects match any windows and have a null ``source_id``.
    """
    matches = unpack_records(packs, _MATCH_DTYPE)
    # Deduplicate so that a source matched on both flanks counts once.
    flank_matches = np.unique(
        unpack_records(
            packs, np.dtype((np.void, _FLANK_MATCH_DTYPE.itemsize)), ["by_flank"]
        )
    )
    match_arrays = _filter_earlier_sources(matches), flank_matches.view(
        _FLANK_MATCH_DTYPE
    )
    pairs = {
        name: np.concatenate([records[name] for records in match_arrays])
        for name in _MATCH_DTYPE.names
    }
    alignment_key = {name: pairs[name] for name in _ALIGNMENT_KEYS}
    document_key = {"doc_id": matches["doc_id"]}
    return union_tables(
        _find_overlaps(alignment_key, pairs["first"], pairs["stop"], rule.min_agreeing),
        _find_overlaps(
            document_key,
            matches["start"],
            matches["end"],
            rule.min_agreeing,
            rule.hashes,
        ),
    )


def _find_overlaps(
    key: dict[str, np.ndarray], starts: np.ndarray, ends: np.ndarray, *depths: int
) -> pa.Table:
    """Return the maximal ranges covered by at least ``depth`` intervals, per key and depth."""
    group_ids, *other_codes = map(numbered, key.values())
    for codes in other_codes:
        group_ids = numbered(group_ids * len(group_ids) + codes)
    range_groups, *ranges = covered_ranges(group_ids, starts, ends, depths).astype(
        np.int32
    )
    row_by_group = np.empty_like(group_ids)
    row_by_group[group_ids] = np.arange(len(group_ids))
    key_columns = (values[row_by_group[range_groups]] for values in key.values())
    return pa.table([*key_columns, *ranges], [*key, "depth", "start", "end"])


def _bundle_claims(claims: DataFrame, id_column: str) -> DataFrame:
    """Group ``claims`` by ``id_column`` into small bundles, so a text is read once per bundle."""
    bundle_count = F.ceil(F.count("*") / _CLAIMS_PER_BUNDLE).alias("bundles")
    claim = F.struct(*claims.drop(id_column).columns)
    skewed_keys = staged(
        claims.groupBy(id_column).agg(bundle_count).filter("bundles > 1"), "loads"
    )
    return (
        claims.join(skewed_keys, id_column, "left")
        .withColumn(
            "bundle", F.pmod(F.xxhash64(claim), F.coalesce("bundles", F.lit(1)))
        )
        .repartition(id_column, "bundle")
        .groupBy(id_column, "bundle")
        .agg(F.collect_list(claim).alias("claims"))
    )


def _extract_source_excerpts(rule: PassageRule, batches: Batches) -> Batches:
    """Yield one row per claim, with 32-bit hashes of only the source tokens it covers."""
    for batch in rebatch_by_text_size(batches):
        tokens = hash_shingles(batch["text"], rule.shingle_words)
        hashes = tokens.hashes.astype(np.uint32)
        source_idx = segment_ids(sizes_to_bounds(batch["claims"].value_lengths()))
        claims = pa.RecordBatch.from_struct_array(batch["claims"].flatten())
        starts, ends, shifts = (
            claims[name].to_numpy() for name in ("start", "end", "shift")
        )
        passage_counts = (
            np.diff(tokens.bounds)[source_idx].astype(np.int32) - rule.tokens + 1
        )
        starts = np.maximum(starts, -shifts)
        ends = np.minimum(ends, passage_counts - shifts)
        in_bounds = starts < ends
        offsets = (tokens.bounds[source_idx] + starts + shifts)[in_bounds]
        sizes = (ends - starts + rule.tokens - 1)[in_bounds]
        passthrough = claims.drop_columns(["start", "end", "shift"])
        claims = pa.record_batch(
            [*passthrough.columns, batch["source_id"].take(source_idx), starts, ends],
            [*passthrough.schema.names, "source_id", "start", "end"],
        ).filter(in_bounds)
        for rows in slice_by_size(sizes * hashes.itemsize, BATCH_BYTES):
            excerpts = [
                hashes[offset : offset + n].tobytes()
                for offset, n in zip(offsets[rows], sizes[rows])
            ]
            yield claims[rows].append_column("excerpt", pa.array(excerpts, pa.binary()))


def _verify_batches(rule: PassageRule, batches: Batches) -> Batches:
    """Yield verified passages with ``source_id``, and suspects' ``uncut`` runs and ``tokens``.

    Runs and tokens are encoded as ``size`` 64-bit hashes, one per position beginning at ``start``.
    """
    for batch in rebatch_by_text_size(batches):
        yield from _verify_batch(batch, rule).combine_chunks().to_batches()


def _verify_batch(batch: pa.RecordBatch, rule: PassageRule) -> pa.Table:
    doc_ids = batch["doc_id"].to_numpy()
    tokens = hash_shingles(batch["text"], rule.shingle_words)
    text_idx = segment_ids(sizes_to_bounds(batch["claims"].value_lengths()))
    claims = pa.RecordBatch.from_struct_array(batch["claims"].flatten())
    (claim_idx, starts, ends), verbatim_ranges = _compare_excerpts(
        tokens, text_idx, claims, rule
    )
    source_ids = claims["source_id"].take(claim_idx)
    verified = {
        "doc_id": doc_ids[text_idx[claim_idx]],
        "start": starts,
        "end": ends,
        "source_id": source_ids,
    }
    removed_ranges = (
        np.stack([starts, ends - rule.min_words + 1])
        + tokens.bounds[text_idx[claim_idx]]
    )
    claim_ranges = np.stack([claims["start"], claims["end"]]) + tokens.bounds[text_idx]
    depth = claims["depth"].fill_null(0).to_numpy()

    def hash_remaining_ranges(
        column: str, ranges: np.ndarray, excluded: np.ndarray, hash_fn: Callable
    ) -> pa.Table:
        remaining = subtract_ranges(ranges, excluded, len(tokens.hashes))
        range_hashes = [
            hash_fn(tokens.hashes[start : end + rule.tokens - 1])
            for start, end in remaining.tolist()
        ]
        doc_idx = tokens.bounds.searchsorted(remaining[:, 0], "right") - 1
        return pa.table(
            {
                "doc_id": doc_ids[doc_idx],
                "start": remaining[:, 0] - tokens.bounds[doc_idx],
                column: pa.array(
                    [values.tobytes() for values in range_hashes], pa.binary()
                ),
                "size": pa.array([len(values) for values in range_hashes], pa.int64()),
            }
        )

    rolling_hash = functools.partial(np.convolve, v=_run_weights(rule), mode="valid")
    return union_tables(
        pa.table(verified),
        hash_remaining_ranges(
            "uncut", claim_ranges[:, depth == rule.hashes], removed_ranges, rolling_hash
        ),
        hash_remaining_ranges(
            "tokens", claim_ranges[:, depth > 0], verbatim_ranges, np.asarray
        ),
    ).select([*verified, "uncut", "tokens", "size"])


def _compare_excerpts(
    tokens: HashSequences, text: np.ndarray, claims: pa.RecordBatch, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each claim's excerpt, if any, with the tokens of the document indexed by ``text``.

    Returns two arrays. The first has rows of claim index, start and end for the repeats. The second
    has rows of start and end, as offsets across all texts, for passages in the interior of a
    verbatim copy. Those have nothing left to remove, and the source can be matched in their place.
    """
    claim_starts = claims["start"].to_numpy()
    text_lengths = np.diff(tokens.bounds)[text]
    excerpt_lengths = (
        pc.binary_length(claims["excerpt"]).fill_null(0).to_numpy()
        // np.uint32().itemsize
    )
    sizes = np.minimum(excerpt_lengths, text_lengths - claim_starts)
    valid_idx = np.flatnonzero(sizes >= rule.tokens)
    margin = rule.tokens + 2 * rule.slack
    repeats = [np.empty((3, 0), np.int64)]
    verbatim_ranges = [np.empty((2, 0), np.int64)]
    for rows in slice_by_size(
        excerpt_lengths[valid_idx], BATCH_BYTES // tokens.hashes.itemsize
    ):
        chunk = valid_idx[rows]
        bounds = sizes_to_bounds(sizes[chunk])
        segment_idx = segment_ids(bounds)
        positions = segment_positions(bounds)
        doc_hashes = tokens.hashes[
            (tokens.bounds[text[chunk]] + claim_starts[chunk])[segment_idx] + positions
        ]
        source_hashes = unpack_records(
            claims.take(chunk), np.dtype(np.uint32), ["excerpt"]
        )
        doc_hashes = doc_hashes.astype(np.uint32)
        source_hashes = source_hashes[
            sizes_to_bounds(excerpt_lengths[chunk])[segment_idx] + positions
        ]
        matched_idx, *spans = find_similar_spans_batch(
            doc_hashes, source_hashes, bounds, rule
        )
        repeats.append(
            np.vstack([chunk[matched_idx], spans + claim_starts[chunk[matched_idx]]])
        )

        mismatches = np.flatnonzero(doc_hashes != source_hashes)
        runs = np.sort(
            [np.append(bounds[:-1], mismatches + 1), np.append(bounds[1:], mismatches)]
        )
        runs = runs[:, runs[1] - runs[0] >= rule.tokens]
        claim_idx = chunk[segment_idx[runs[0]]]
        start, end = runs - bounds[segment_idx[runs[0]]] + claim_starts[claim_idx]
        start = start + margin * (start > 0)
        end = end - margin * (end < text_lengths[claim_idx])
        verbatim_ranges.append(
            np.stack([start, end - rule.tokens + 1]) + tokens.bounds[text[claim_idx]]
        )
    return np.hstack(repeats), np.hstack(verbatim_ranges)


def _iter_claims_by_document(batch: pa.RecordBatch) -> Iterator[tuple[int, list[dict]]]:
    """Iterate over ``(doc_id, claims)`` pairs, converting by column because it is much faster."""
    claims = pa.RecordBatch.from_struct_array(batch["claims"].flatten())
    names = claims.schema.names
    columns = [column.to_pylist() for column in claims.columns]
    rows = (dict(zip(names, values)) for values in zip(*columns))
    counts = batch["claims"].value_lengths().to_pylist()
    return zip(
        batch["doc_id"].to_pylist(), (list(islice(rows, count)) for count in counts)
    )


@functools.cache
def _run_weights(rule: PassageRule) -> np.ndarray:
    return odd_multipliers(rule.tokens, rule.seed)


@tidy
def _find_exact_repeats(findings: DataFrame, rule: PassageRule) -> DataFrame:
    def build_repeat_spans(occurrences: np.ndarray, earliest: np.ndarray) -> pa.Table:
        start = occurrences["at"].astype(np.int64)
        columns = [
            occurrences["doc_id"],
            start,
            start + rule.min_words,
            earliest["doc_id"],
        ]
        has_earlier_source = earliest["doc_id"] < occurrences["doc_id"]
        return pa.table(
            [column[has_earlier_source] for column in columns],
            ["doc_id", "start", "end", "source_id"],
        )

    run_args = _prepare_occurrences(findings, "uncut")
    stage = functools.partial(_stage, "exact-runs")
    schema = "doc_id long, start long, end long, source_id long"
    return match_repeats(
        *run_args, build_repeat_spans, schema, stage, across_texts=True
    )


def _find_remaining_repeats(
    texts: DataFrame, findings: DataFrame, known_repeats: DataFrame, rule: PassageRule
) -> Iterator[DataFrame]:
    """Yield repeats missing from ``known_repeats``, checking more sources per token on each pass.

    A gap is dropped from the search once a repeat covers it, which avoids an all-pairs comparison
    between the copies of a common passage.
    """
    common = _find_common_tokens(findings, rule)
    _release_all_shuffles(texts.sparkSession)
    probes = join_by_id(common, merge_spans(known_repeats), "left").mapInArrow(
        functools.partial(_build_probes, rule),
        f"{_LOOKUP_SCHEMA}, doc_id long, start long, end long, slack long",
    )
    probes = staged(probes, "probes")
    if probes.isEmpty():
        return
    sources = _find_sources(common, probes, rule)
    doc_ids = (
        sources.select("source_id")
        .union(probes.select("doc_id"))
        .toDF("doc_id")
        .distinct()
    )
    texts = staged(join_by_id(texts, doc_ids, "left_semi"), "texts")
    sample_bucket = F.pmod(F.xxhash64("source_id"), "holders")
    lower_bound, upper_bound = 0, _POSITIONS_PER_CLAIM
    while not probes.isEmpty():
        release_shuffles(texts.sparkSession)
        repeats = _verify_probes(
            texts,
            probes,
            sources.filter(
                (sample_bucket >= lower_bound) & (sample_bucket < upper_bound)
            ),
            rule,
        )
        yield repeats
        is_covered = F.exists(
            "spans", lambda s: (s.start <= F.col("start")) & (s.end >= F.col("end"))
        )
        pending_probes = (
            probes.filter(F.col("holders") > upper_bound)
            .join(merge_spans(repeats), "doc_id", "left")
            .filter(F.col("spans").isNull() | ~is_covered)
        )
        probes = staged(pending_probes.drop("spans"), "probes")
        lower_bound = upper_bound
        upper_bound = upper_bound * _POSITIONS_PER_CLAIM


@tidy
def _find_common_tokens(findings: DataFrame, rule: PassageRule) -> DataFrame:
    """Collect the tokens in each document's suspect ranges that it shares with other documents.

    Each record in ``common`` has the token's position, its frequency (``holders``) and whether an
    ``earlier`` document contains it. Documents with too few shared tokens are dropped.
    """
    *token_args, buckets = _prepare_occurrences(findings, "tokens")

    def pack_by_document(
        occurrences: np.ndarray, earliest: np.ndarray
    ) -> pa.RecordBatch:
        common = occurrences.view(_COMMON_TOKEN_DTYPE)
        common["holders"] = earliest["holders"]
        common["earlier"] = earliest["doc_id"] < occurrences["doc_id"]
        return pack_records(common, "doc_id", buckets)

    stage = functools.partial(_stage, "common")
    common = match_repeats(
        *token_args, buckets, pack_by_document, PACKED_SCHEMA, stage, across_texts=True
    )
    _release_all_shuffles(findings.sparkSession)
    return (
        common.groupBy("bucket")
        .applyInArrow(_group_tokens_by_document, "doc_id long, common binary")
        .filter(F.length("common") >= rule.min_shared * _COMMON_TOKEN_DTYPE.itemsize)
    )


def _prepare_occurrences(
    findings: DataFrame, column: str
) -> tuple[DataFrame, ExtractFn, np.dtype, int]:
    """Return the rows, extract function, dtype and bucket count for matching a column's hashes."""
    segments = findings.filter(F.col(column).isNotNull())
    buckets = bucket_count(
        findings.sparkSession, segments.agg(F.sum("size")).first()[0] or 0
    )
    hashes = segments.select("doc_id", "start", "size", F.col(column).alias("records"))
    return hashes, _extract_token_records, _TOKEN_DTYPE, buckets


def _extract_token_records(batches: Batches) -> Iterator[np.ndarray]:
    """Yield a record per token occurrence, counting a token once per segment in ``holders``."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for rows in slice_by_size(sizes, BATCH_BYTES // _TOKEN_DTYPE.itemsize):
            segments = batch[rows]
            bounds = sizes_to_bounds(sizes[rows])
            tokens = unpack_records(segments, _TOKEN_DTYPE["key"])
            segment_idx = segment_ids(bounds)
            token_codes = numbered(
                tokens.view(np.uint64) ^ splitmix64(segment_idx.view(np.uint64))
            )
            yield build_records(
                _TOKEN_DTYPE,
                key=tokens,
                doc_id=segments["doc_id"].to_numpy()[segment_idx],
                at=(segments["start"].to_numpy() - bounds[:-1])[segment_idx]
                + np.arange(len(tokens)),
                holders=np.diff(np.maximum.accumulate(token_codes), prepend=-1),
            )


def _group_tokens_by_document(packs: pa.Table) -> pa.Table:
    common = unpack_records(packs, _COMMON_TOKEN_DTYPE)
    common = common.take(np.argsort(common["doc_id"], kind="stable"))
    doc_ids, offsets = np.unique(common["doc_id"], return_index=True)
    packed_tokens = [records.tobytes() for records in np.split(common, offsets[1:])]
    return pa.table({"doc_id": doc_ids, "common": pa.array(packed_tokens, pa.binary())})


def _distinct_tokens(batches: Batches) -> Batches:
    for batch in batches:
        sorted_keys = (
            np.sort(np.frombuffer(packed.as_buffer(), _COMMON_TOKEN_DTYPE)["key"])
            for packed in batch["common"]
        )
        tokens = [
            np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
            for keys in sorted_keys
        ]
        token_lists = pa.array(tokens, pa.list_(pa.int64()))
        yield pa.record_batch([batch["doc_id"], token_lists], ["doc_id", "tokens"])


@tidy
def _find_sources(common: DataFrame, probes: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each probed token's positions and context sketch in every document containing it."""
    tokens = staged(probes.select("token").distinct(), "probed")
    probed = (
        common.mapInArrow(_distinct_tokens, "doc_id long, tokens array<long>")
        .select("doc_id", F.explode("tokens").alias("token"))
        .join(broadcast_if_small(tokens, tokens.count()), "token")
        .groupBy("doc_id")
        .agg(F.collect_list("token").alias("probed"))
    )
    probed = staged(probed, "probed")
    release_shuffles(common.sparkSession)
    return common.join(probed.hint("merge"), "doc_id").mapInArrow(
        functools.partial(_sketch_token_contexts, rule),
        f"{_LOOKUP_SCHEMA}, source_id long",
    )


@tidy
def _verify_probes(
    texts: DataFrame, probes: DataFrame, sources: DataFrame, rule: PassageRule
) -> DataFrame:
    """Verify the passages around ``probes`` against the ``sources`` that pass the sketch filter.

    Each pair of gap and source segment produces one claim, regardless of the number of alignments.
    """
    missing_bits = sum(
        F.expr(f"bit_count(probe.{part} & ~source.{part})") for part in _SKETCH_COLUMNS
    )
    position_bins = (
        F.expr(f"{side}.places[0] div {_PLACES_PER_CLAIM}")
        for side in ("probe", "source")
    )
    min_pos = F.min(F.array_min("source.places"))
    max_pos = F.max(F.array_max("source.places"))
    candidates = (
        probes.alias("probe")
        .join(sources.alias("source").hint("merge"), "token")
        .filter(
            (F.col("source_id") < F.col("doc_id")) & (missing_bits <= F.col("slack"))
        )
        .groupBy(
            "doc_id", "source_id", F.array("start", "end").alias("gap"), *position_bins
        )
        .agg(
            F.array_distinct(F.flatten(F.collect_set("probe.places"))).alias("anchors"),
            F.greatest(min_pos - 2 * rule.tokens, F.lit(0)).alias("start"),
            (max_pos + rule.tokens + 1).alias("end"),
        )
        .select(
            "doc_id",
            "source_id",
            "gap",
            "anchors",
            "start",
            "end",
            F.lit(0).alias("shift"),
        )
    )
    claims = staged(
        _build_claims(texts, staged(candidates, "candidates"), rule), "excerpts"
    )
    release_shuffles(texts.sparkSession)
    return texts.join(_bundle_claims(claims, "doc_id"), "doc_id").mapInArrow(
        functools.partial(_close_gaps, rule),
        "doc_id long, start long, end long, source_id long",
    )


def _close_gaps(rule: PassageRule, batches: Batches) -> Batches:
    """Yield verified passages covering at least one word of a claim's ``gap``, with source ids."""
    for batch in rebatch_by_text_size(batches):
        tokens = hash_shingles(batch["text"], rule.shingle_words)
        repeats = [
            (doc_id, *repeat)
            for row, (doc_id, claims) in enumerate(_iter_claims_by_document(batch))
            for repeat in _close_document_gaps(tokens.of(row), claims, rule)
        ]
        columns = np.array(repeats, np.int64).reshape(-1, 4).T
        yield pa.record_batch(list(columns), ["doc_id", "start", "end", "source_id"])


def _close_document_gaps(
    tokens: np.ndarray, claims: list[dict], rule: PassageRule
) -> Iterator[tuple[int, int, int]]:
    is_retained = np.ones(len(tokens) + rule.shingle_words, bool)
    for claim in sorted(claims, key=itemgetter("source_id", "start", "gap")):
        anchors, (gap_start, gap_end) = np.array(claim["anchors"]), claim["gap"]
        offset = max(anchors.min() - 2 * rule.tokens, 0)
        doc_hashes = tokens[offset : anchors.max() + 2 * rule.tokens].astype(np.uint32)
        positions = np.arange(offset, offset + len(doc_hashes) + rule.shingle_words)
        gap_mask = (
            is_retained[positions] & (positions >= gap_start) & (positions < gap_end)
        )
        if not gap_mask.any():
            continue
        source_hashes = np.frombuffer(claim["excerpt"], np.uint32)
        for start, end in find_gap_closing_spans(
            doc_hashes, source_hashes, anchors - offset, gap_mask, rule
        ):
            is_retained[offset + start : offset + end] = False
            yield offset + start, offset + end, claim["source_id"]


def _index_tokens_by_position(
    batches: Batches, rule: PassageRule
) -> Iterator[tuple[dict, np.ndarray]]:
    """Yield each document's other columns and its ``common`` token fields indexed by position.

    Positions without a common token are filled with zeros.
    """
    for batch in batches:
        for document, packed in zip(
            batch.drop_columns("common").to_struct_array(), batch["common"]
        ):
            common = np.frombuffer(packed.as_buffer(), _COMMON_TOKEN_DTYPE)
            by_position = np.zeros((3, common["at"].max() + rule.tokens), np.int64)
            positions = common["at"].astype(np.int64)
            for row, name in zip(by_position, ("key", "holders", "earlier")):
                row[positions] = common[name]
            yield document.as_py(), by_position


def _build_probes(rule: PassageRule, batches: Batches) -> Batches:
    """Build rows with a ``token`` to look up, its positions and the gap it may close.

    To match a passage at these positions, a source may be missing at most ``slack`` sketch bits.
    """
    rows = (
        row
        for indexed_doc in _index_tokens_by_position(batches, rule)
        for row in _build_document_probes(*indexed_doc, rule)
    )
    return _to_lookup_batches(rows, "doc_id", "start", "end", "slack")


def _build_document_probes(
    document: dict, by_position: np.ndarray, rule: PassageRule
) -> Iterator[tuple]:
    tokens = by_position[0]
    frequencies = by_position[1] * by_position[2]
    seen_earlier = by_position[2] > 0
    is_removed = np.zeros(len(frequencies) + rule.shingle_words, bool)
    for span in document["spans"] or ():
        is_removed[span["start"] : span["end"]] = True
    if is_removed[: len(frequencies) - rule.tokens + rule.shingle_words].all():
        return
    prefix_sums = sizes_to_bounds(seen_earlier)
    is_eligible = (
        prefix_sums[rule.tokens :] - prefix_sums[: -rule.tokens] >= rule.min_shared
    )

    @functools.cache
    def build_sketch_filter(block: int) -> tuple[range, tuple]:
        """Return the span of a block's eligible passages, and their overlap's slack and sketch."""
        block_start = block * _SKETCH_STEP
        starts = (
            np.flatnonzero(is_eligible[block_start : block_start + _SKETCH_STEP])
            + block_start
        )
        if not len(starts):
            return range(0), ()
        overlap = slice(starts[-1], starts[0] + rule.tokens)
        slack = rule.slack - np.count_nonzero(~seen_earlier[overlap])
        bits = sketch(tokens[overlap][seen_earlier[overlap]])
        return range(starts[0], starts[-1] + rule.tokens), (slack, *bits)

    for start, end, anchors in find_open_gaps(frequencies, is_removed, rule):
        positions_by_key = defaultdict(list)
        for pos, token, count in np.stack(
            [anchors, tokens[anchors], frequencies[anchors]], 1
        ).tolist():
            for block in range(
                max(pos - rule.tokens + 1, 0) // _SKETCH_STEP, pos // _SKETCH_STEP + 1
            ):
                passage_range, sketch_filter = build_sketch_filter(block)
                if pos in passage_range:
                    positions_by_key[
                        pos // _PLACES_PER_CLAIM, token, count, *sketch_filter
                    ].append(pos)
        for (_, token, count, slack, *bits), positions in positions_by_key.items():
            yield token, count, positions, *bits, document["doc_id"], start, end, slack


def _sketch_token_contexts(rule: PassageRule, batches: Batches) -> Batches:
    def iter_rows() -> Iterator[tuple]:
        for document, (tokens, frequencies, _) in _index_tokens_by_position(
            batches, rule
        ):
            probed_tokens = np.sort(document["probed"])
            common_idx = np.flatnonzero(frequencies)
            probed_idx = np.flatnonzero(
                probed_tokens.take(probed_tokens.searchsorted(tokens), mode="clip")
                == tokens
            )
            matches = np.stack(
                [probed_idx, tokens[probed_idx], frequencies[probed_idx]], 1
            ).tolist()
            blocks = [
                list(block)
                for _, block in groupby(matches, lambda row: row[0] // _SKETCH_STEP)
            ]
            context_ranges = [
                (block[0][0] - rule.tokens + 1, block[-1][0] + rule.tokens)
                for block in blocks
            ]
            for block, bits in zip(
                blocks,
                compute_sketches(
                    tokens[common_idx], *common_idx.searchsorted(context_ranges).T
                ),
            ):
                positions_by_key = defaultdict(list)
                for pos, token, count in block:
                    positions_by_key[token, count].append(pos)
                for (token, count), positions in positions_by_key.items():
                    yield token, count, positions, *bits, document["doc_id"]

    return _to_lookup_batches(iter_rows(), "source_id")


def _to_lookup_batches(rows: Iterator[tuple], *extra_columns: str) -> Batches:
    """Convert rows to Arrow batches with the ``_LOOKUP_SCHEMA`` columns plus ``extra_columns``."""
    fields = dict.fromkeys(
        ["token", "holders", "places", *_SKETCH_COLUMNS, *extra_columns], pa.int64()
    )
    struct_type = pa.struct(fields | {"places": pa.list_(pa.int32())})
    for chunk in batched(rows, _LOOKUPS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))


def _remove_word_spans(batches: Batches) -> Batches:
    """Remove the words in each text's spans, along with their trailing whitespace."""
    for batch in rebatch_by_text_size(batches):
        bodies, spans = (
            batch["text"].cast(pa.large_binary()).to_pylist(),
            batch["spans"],
        )
        for row in np.flatnonzero(spans.value_lengths()):
            body = bodies[row]
            starts = np.append(word_spans(body)[0], len(body))
            span_offsets = [
                starts[span[field]]
                for span in spans[row].as_py()
                for field in ("start", "end")
            ]
            bounds = [0, *span_offsets, len(body)]
            bodies[row] = b"".join(
                body[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
        texts = pa.array(bodies, pa.large_binary()).cast(batch["text"].type, safe=False)
        yield batch.set_column(1, "text", texts)
