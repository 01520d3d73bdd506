"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns. From the second stage on, rows with a null
``doc_id`` are dropped and the rest are deduplicated by ``doc_id``. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.llm.corpus import release_shuffles, staged
from oilwake.llm.decontamination import drop_contaminated
from oilwake.llm.language_id import (
    fit_language_model,
    fit_score_floors,
    keep_known_languages,
)
from oilwake.llm.line_dedup import deduplicate_lines
from oilwake.llm.minhash import MinHash
from oilwake.llm.near_dedup import drop_near_duplicates
from oilwake.llm.queries import build_packing_manifest, read_table


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    model = fit_language_model(docs, per_language=None)
    return keep_known_languages(docs, model, fit_score_floors(docs, model))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, except short incidental repeats, and drop documents left empty.

    The first occurrence is kept. ``n_chars`` is recomputed for documents that had lines removed.
    """
    nested_df = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    is_unchanged = F.col("n_removed_lines") == 0
    updated_columns = {
        "text": F.col("text"),
        "n_chars": F.when(is_unchanged, F.col("rest.n_chars")).otherwise(
            F.length("text")
        ),
    }
    return (
        deduplicate_lines(nested_df)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(
            *(
                updated_columns.get(name, F.col("rest")[name]).alias(name)
                for name in docs.columns
            )
        )
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (5-word shingles, 0.8 similarity)."""
    return drop_near_duplicates(docs, minhash=MinHash(percent=80, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
        release_shuffles(spark)
    return docs
