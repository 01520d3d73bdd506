"""Queries that run each corpus operator with its production parameters on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oilwake.llm.block_labeller import fit_block_labeller
from oilwake.llm.corpus import deduplicate_by_id
from oilwake.llm.decontamination import find_contamination
from oilwake.llm.exact_dedup import find_exact_duplicates
from oilwake.llm.html_extraction import bootstrap_pages, extract_main_text
from oilwake.llm.language_id import fit_language_model, identify_languages
from oilwake.llm.line_dedup import deduplicate_lines
from oilwake.llm.minhash import MinHash
from oilwake.llm.near_dedup import find_near_duplicates
from oilwake.llm.packing import pack_pieces
from oilwake.llm.secret_network import fit_secret_model
from oilwake.llm.secret_rules import LEARNED_KIND, RULE_KINDS
from oilwake.llm.secret_scan import bootstrap_findings, scan_secrets
from oilwake.llm.sharding import assign_shards
from oilwake.llm.substring_dedup import remove_repeated_passages
from oilwake.llm.tokens import tokenize_pieces, resolve_tokenizer_path

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    deduped_df = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return deduped_df.withColumn("has_duplicate", F.col("n_removed_words") > 0)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    report_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return report_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def sharding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot by deterministic shuffle, with equal rows per shard."""
    text_bytes = _text().cast("binary")
    manifest_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(manifest_df, SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan documents for secrets, returning counts and a digest of rule matches, plus all spans."""
    documents_df = read_table(spark, sf_dir, "documents")
    scanned_df = scan_secrets(
        documents_df, fit_secret_model(bootstrap_findings(documents_df))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_match_span(secret: Column) -> Column:
        kind_order = F.array_position(
            F.lit([*RULE_KINDS, LEARNED_KIND]), secret["kind"]
        ).alias("order")
        other_fields = (secret[name].alias(name) for name in ("kind", "end"))
        return F.struct(secret["match_start"].alias("start"), kind_order, *other_fields)

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match_span))
        return F.transform(
            matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
        )

    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        _digest(format_spans(filter_by_kind(*RULE_KINDS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their placements."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(documents_df: DataFrame) -> DataFrame:
    """Return the placement of each document piece, with a checksum in place of its token ids."""
    pieces_df = tokenize_pieces(
        documents_df, resolve_tokenizer_path(VOCABULARY), SEQUENCE_TOKENS
    )
    checksums_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS).placements


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents_df = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    model = fit_language_model(documents_df.filter(~F.col("held_out")))
    return identify_languages(documents_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines from each document, except for short coincidental repeats."""
    deduped_df = deduplicate_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("*", _n_chars())


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a similarity threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(percent=85)
    )


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_table(spark, sf_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, fit_block_labeller(bootstrap_pages(pages_df))
    )
    return extracted_df.select("page_id", "url", "text", _n_chars())


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id as the one to keep."""
    documents_df = read_table(spark, sf_dir, "documents")
    digests_df = deduplicate_by_id(documents_df).select(
        "doc_id", F.sha2(_text(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(documents_df).join(digests_df, "doc_id")


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _n_chars() -> Column:
    return F.length("text").cast("long").alias("n_chars")


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
