"""Line-level deduplication using winnowing (Schleimer, Wilkerson and Aiken, 2003).

Winnowing hashes every ``gram_lines`` consecutive lines and keeps each window's minimum hash as a
fingerprint. Identical runs of ``min_lines`` lines select the same fingerprint, so comparing only
the context around repeated fingerprints finds every such run. Individual duplicate lines are found
by counting their hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oilwake.functions import bind_once
from oilwake.llm.corpus import (
    total_span_length,
    deduplicate_by_id,
    join_by_id,
    merge_spans,
    staged,
    select_texts,
    tidy,
)

_PADDING = " \t\r"


@dataclass(frozen=True)
class SingleLineRule:
    """Thresholds that rule out coincidental repeats. A duplicate line must meet at least one."""

    min_characters: int = 20
    min_documents: int = 5


def deduplicate_lines(
    documents: DataFrame, rule: SingleLineRule = SingleLineRule()
) -> DataFrame:
    """Remove duplicates with ``remove_repeated_lines``, except for short, rare, isolated lines."""
    return remove_repeated_lines(
        documents, min_lines=2, gram_lines=1, single_lines=rule
    )


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = 3,
    gram_lines: int = 2,
    single_lines: SingleLineRule | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add ``n_removed_lines``.

    A line is removed if it is in a run of at least ``min_lines`` lines that also starts earlier,
    either in a document with a smaller id or in the same document. Lines are trimmed before
    comparison. Blank lines neither count towards nor interrupt a run, and are removed only inside
    one. Later occurrences of a line that meets ``single_lines`` are removed regardless of context.

    Null or empty text is unchanged, and fully duplicated text becomes empty. Null and duplicate ids
    are handled by ``deduplicate_by_id``. An existing ``n_removed_lines`` column is overwritten and
    other columns pass through. Empty input gives an empty result.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    documents = deduplicate_by_id(documents)
    duplicates = _find_repeated_runs(
        select_texts(documents), min_lines, gram_lines, single_lines
    )
    spans = F.col("spans")
    cleaned_text = F.when(spans.isNull(), F.col("row.text")).otherwise(
        _remove_line_spans("row.text", spans)
    )
    updated_row = (
        F.col("row")
        .withField("text", cleaned_text)
        .withField("n_removed_lines", total_span_length(spans))
    )
    row_structs = documents.select("doc_id", F.struct("*").alias("row"))
    return join_by_id(row_structs, duplicates, "left").select(
        F.inline(F.array(updated_row))
    )


@tidy
def _find_repeated_runs(
    texts: DataFrame,
    min_lines: int,
    gram_lines: int,
    single_lines: SingleLineRule | None,
) -> DataFrame:
    """Return the line-number ``spans`` to remove for each document that has duplicates."""
    lines = staged(_hash_lines(texts), "line-hashes")
    fingerprints = _winnow(lines, min_lines, gram_lines)
    repeated = fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    matches = fingerprints.join(
        staged(repeated, "fingerprints"), "fingerprint", "left_semi"
    )
    duplicates = _drop_first_occurrences(
        staged(_extend_matches(matches, min_lines), "runs")
    )
    if single_lines:
        duplicates = duplicates.unionByName(
            _find_repeated_single_lines(lines, single_lines)
        )
    return merge_spans(duplicates)


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return the ``hashes``, line ``numbers`` and ``sizes`` of each document's non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_PADDING))
        size = F.length(trimmed).alias("size")
        return F.struct(
            line_number.alias("number"), F.xxhash64(trimmed).alias("hash"), size
        )

    blank_hash = F.xxhash64(F.lit(""))
    lines = F.filter(
        F.transform(F.split("text", "\n"), hash_line),
        lambda line: line.hash != blank_hash,
    )
    return texts.select("doc_id", lines.alias("lines")).select(
        "doc_id",
        F.col("lines.hash").alias("hashes"),
        F.col("lines.number").alias("numbers"),
        F.col("lines.size").alias("sizes"),
    )


def _winnow(lines: DataFrame, min_lines: int, gram_lines: int) -> DataFrame:
    """Return each selected ``fingerprint`` with the lines of all ``min_lines`` runs covering it."""
    window_size = min_lines - gram_lines + 1

    def start_positions(length: int) -> Column:
        return F.sequence(F.lit(1), F.size("hashes") - length + 1)

    def hash_gram(start: Column) -> Column:
        return F.xxhash64(F.slice("hashes", start, gram_lines))

    def find_min_position(start: Column) -> Column:
        grams = F.slice("grams", start, window_size)
        return start + F.array_position(grams, F.array_min(grams)).cast("int") - 1

    def with_context(pos: Column) -> Column:
        start = F.greatest(pos - window_size + 1, F.lit(1))
        context = (
            F.slice(c, start, pos + min_lines - start).alias(c)
            for c in ("hashes", "numbers")
        )
        return F.struct(F.element_at("grams", pos).alias("fingerprint"), *context)

    grams = F.transform(start_positions(gram_lines), hash_gram)
    min_positions = F.array_distinct(
        F.transform(start_positions(min_lines), find_min_position)
    )
    return (
        lines.filter(F.size("hashes") >= min_lines)
        .withColumn("grams", grams)
        .select("doc_id", F.inline(F.transform(min_positions, with_context)))
    )


def _extend_matches(matches: DataFrame, min_lines: int) -> DataFrame:
    """Expand each match into every run of ``min_lines`` lines that contains it.

    Identical runs share a ``run`` key, so they can be grouped instead of compared pairwise. A
    longer duplicate appears as a sequence of overlapping runs.
    """

    def build_run(pos: Column) -> Column:
        return F.struct(
            F.slice("hashes", pos, min_lines).alias("run"),
            F.element_at("numbers", pos).alias("start"),
            (F.element_at("numbers", pos + min_lines - 1) + 1).alias("end"),
        )

    starts = F.sequence(F.lit(1), F.size("hashes") - min_lines + 1)
    return matches.select("doc_id", F.inline(F.transform(starts, build_run)))


def _drop_first_occurrences(runs: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each run."""
    position = F.struct("doc_id", "start")
    first_seen = staged(
        runs.groupBy("run").agg(F.min(position).alias("first")), "first-runs"
    )
    return (
        runs.join(first_seen, "run")
        .filter(position > F.col("first"))
        .select("doc_id", "start", "end")
    )


def _find_repeated_single_lines(lines: DataFrame, rule: SingleLineRule) -> DataFrame:
    """Return all but the first occurrence of each line that meets ``rule``."""
    exploded = F.inline(F.arrays_zip("hashes", "numbers", "sizes")).alias(
        "hash", "start", "size"
    )
    occurrences = lines.select("doc_id", exploded)
    position = F.struct("doc_id", "start")
    is_long = F.max("size") >= rule.min_characters
    is_frequent = F.count_distinct("doc_id") >= rule.min_documents
    first_seen = (
        occurrences.groupBy("hash")
        .agg(
            F.min(position).alias("first"),
            ((F.count("*") > 1) & (is_long | is_frequent)).alias("goes"),
        )
        .filter("goes")
    )
    return (
        occurrences.join(staged(first_seen, "first-lines"), "hash")
        .filter(position > F.col("first"))
        .select("doc_id", "start", (F.col("start") + 1).alias("end"))
    )


def _remove_line_spans(text_col: str, spans: Column) -> Column:
    """Remove the lines covered by ``spans``, which must be sorted and disjoint."""

    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        stops = F.array_append(spans["start"], F.size(lines))
        segments = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(segments), "\n")

    return bind_once(F.split(text_col, "\n"), join_remaining_lines)
