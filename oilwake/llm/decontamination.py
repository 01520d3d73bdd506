"""Benchmark contamination detection using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, and a document that contains the window
contains all of them. With shingles ordered by ascending corpus frequency, the join therefore only
needs to probe a prefix of one shingle, the rarest. The implementation uses only DataFrame
expressions.
"""

import functools
import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.llm.corpus import (
    total_span_length,
    deduplicate_by_id,
    join_by_id,
    merge_spans,
    staged,
    select_texts,
    tidy,
)

# Applied after lower-casing. Matches ASCII letters, digits and all non-ASCII characters.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
# Limits each broadcast of 64-bit shingle hashes to tens of megabytes.
_SHINGLES_PER_PASS = 2_000_000


@tidy
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has columns ``item_id`` and ``text``. Each item is split into sliding windows of
    ``window_words`` words; a shorter item forms one window. A word inside any occurrence of a
    window is a hit. ``spans`` holds the word ranges of the hits and ``item_ids`` the sorted ids of
    matched items. ASCII case and punctuation are ignored. Results are exact for any
    ``shingle_words``.

    Null and empty texts have no words. Duplicate items count once, and items with a null id produce
    hits but are not listed. Null and duplicate document ids are handled by ``deduplicate_by_id``,
    and other columns are ignored. An empty corpus gives no rows, and an empty benchmark no hits.
    """
    texts = select_texts(deduplicate_by_id(documents))
    windows = staged(_build_benchmark_windows(benchmark, window_words), "windows")
    width = F.least(F.size("window"), F.lit(shingle_words)).alias("width")
    window_shingles = (
        windows.select("window", width)
        .distinct()
        .select("*", F.posexplode(_hash_shingles("window")).alias("offset", "shingle"))
    )
    postings = staged(_build_postings(texts, window_shingles, window_words), "postings")
    candidates = _find_candidate_windows(postings.filter("wanted"), window_shingles)
    hits = staged(candidates.join(windows, "window", "left_semi"), "hits")

    matched_items = (
        hits.select("doc_id", "window")
        .distinct()
        .join(windows, "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        postings.filter(F.col("position") == 0)
        .groupBy("doc_id")
        .agg(F.max("n_words").cast("long").alias("n_words"))
        .join(merge_spans(hits), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            total_span_length(F.col("spans")).alias("n_hit"),
            *(
                F.coalesce(name, F.array()).alias(name)
                for name in ("spans", "item_ids")
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **kwargs
) -> DataFrame:
    """Return the documents with no ``find_contamination`` hits, preserving all columns."""
    report = find_contamination(documents, benchmark, **kwargs)
    contaminated_ids = staged(
        report.filter(F.col("n_hit") > 0).select("doc_id"), "contaminated"
    )
    return join_by_id(deduplicate_by_id(documents), contaminated_ids, "left_anti")


def _words(text: str) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _ngram_starts(words: str, width: Column | int) -> Column:
    """Return 1-based n-gram start positions. Fewer than ``width`` words give one short n-gram."""
    return F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))


def _hash_shingles(words: str) -> Column:
    starts = _ngram_starts(words, F.col("width"))
    return F.transform(
        starts, lambda start: F.xxhash64("width", F.slice(words, start, "width"))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = _ngram_starts("words", window_words)
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_postings(
    texts: DataFrame, window_shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return each ``position`` of a benchmark shingle in the corpus, with its surrounding words.

    Benchmark shingles are broadcast in buckets of bounded size to avoid shuffling the texts.
    Position 0 of each document is kept, even if not ``wanted``, to provide ``n_words``.
    """
    benchmark_shingles = staged(
        window_shingles.select("width", "shingle").distinct(), "shingles"
    )
    counts_by_width = dict(benchmark_shingles.groupBy("width").count().collect()) or {
        1: 1
    }
    corpus_shingles = (
        texts.select("doc_id", _words("text").alias("words"))
        .select("*", F.explode(F.lit(sorted(counts_by_width))).alias("width"))
        .select("*", _hash_shingles("words").alias("shingles"))
        .select("*", F.posexplode_outer("shingles").alias("position", "shingle"))
    )
    position = F.col("position")
    context_start = F.greatest(position + F.col("width") - window_words, F.lit(0))
    context_words = F.slice(
        "words", context_start + 1, position + window_words - context_start
    )
    n_buckets = math.ceil(sum(counts_by_width.values()) / _SHINGLES_PER_PASS)

    def match_bucket(bucket: int) -> DataFrame:
        bucket_shingles = benchmark_shingles.filter(
            F.pmod("shingle", F.lit(n_buckets)) == bucket
        )
        lookup = F.broadcast(
            bucket_shingles.select("shingle", F.lit(True).alias("wanted"))
        )
        return (
            corpus_shingles.join(lookup, "shingle", "left")
            .filter(F.col("wanted") | (position == 0))
            .select(
                "doc_id",
                "shingle",
                "wanted",
                position,
                F.size("words").alias("n_words"),
                context_start.alias("first"),
                F.when(F.col("wanted"), context_words).alias("around"),
            )
        )

    return functools.reduce(DataFrame.union, map(match_bucket, range(n_buckets)))


def _find_candidate_windows(
    postings: DataFrame, window_shingles: DataFrame
) -> DataFrame:
    """Extract a candidate ``window`` wherever a window's rarest shingle occurs, if it is in bounds."""
    frequency = F.coalesce("count", F.lit(0)).alias("frequency")
    prefixes = (
        window_shingles.join(postings.groupBy("shingle").count(), "shingle", "left")
        .groupBy("window")
        .agg(F.min(F.struct(frequency, "shingle", "offset")).alias("rarest"))
        .select("rarest.shingle", "rarest.offset", F.size("window").alias("length"))
        .distinct()
    )
    start = F.col("position") - F.col("offset")
    end = start + F.col("length")
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    # Guard the slice, because Spark may evaluate a downstream join key before the filter.
    window = F.when(in_bounds, F.slice("around", start - F.col("first") + 1, "length"))
    return (
        postings.join(staged(prefixes, "prefixes"), "shingle")
        .filter(in_bounds)
        .select(
            "doc_id", start.alias("start"), end.alias("end"), window.alias("window")
        )
    )
