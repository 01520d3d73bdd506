"""DataFrame utilities shared by the corpus operators."""

import functools
import uuid
from collections.abc import Callable
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oilwake.filesystem import Folder
from oilwake.operators.ranking import first_per_key
from oilwake.workspace import get_checkpoint_dir

_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch", default=None)


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one
    whose text sorts last is kept. Only the ids are shuffled unless there are duplicates.
    """
    valid_docs = documents.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        return valid_docs
    struct_df = valid_docs.select("doc_id", F.struct("*").alias("row"))
    order_by = [F.desc("row.text"), content_hash("row")]
    return first_per_key(struct_df, ["doc_id"], order_by).select("row.*")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def content_hash(struct_col: str) -> Column:
    """Hash a struct for tie-breaking. JSON supports any field type; Spark's hashes reject maps."""
    return F.xxhash64(F.to_json(struct_col))


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet to the shared directory and read them back.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also provides
    compression and column pruning. Stage an aggregate before joining it back on its grouping key,
    since Spark splits a skewed join key only if both sides come directly from a shuffle.
    """
    spark = rows.sparkSession
    path = f"{_SCRATCH_DIR.get() or get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to stage its narrow result and delete its intermediate staged data."""

    @functools.wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        checkpoint_dir = Folder(
            rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
        )
        scratch_name = f"scratch-{uuid.uuid4().hex}"
        context = copy_context()
        context.run(_SCRATCH_DIR.set, checkpoint_dir.join(scratch_name))
        try:
            return staged(context.run(operator, rows, *args, **kwargs), "result")
        finally:
            checkpoint_dir.remove(scratch_name)
            release_shuffles(rows.sparkSession)

    return wrapper


def join_by_id(documents: DataFrame, narrow_df: DataFrame, how: str) -> DataFrame:
    """Join documents on ``doc_id`` to a narrow table with at most a few rows per document.

    The narrow table is never broadcast, because it grows with the corpus and its compressed size
    understates its size in memory. A shuffle hash join avoids sorting the texts.
    """
    return documents.join(narrow_df.hint("shuffle_hash"), "doc_id", how)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection to free the shuffle files left over from staged tables.

    Spark deletes shuffle files once their plan is garbage collected, but by default it triggers a
    collection only every 30 minutes.
    """
    spark._jvm.System.gc()


def bounded_sample(rows: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key``, independently of partitioning."""
    hashed = rows.select(F.xxhash64(key).alias("draw"), F.struct("*").alias("row"))
    # Pre-filter so that each task does not emit a full ``limit`` rows.
    prefiltered = hashed.filter(F.pmod("draw", F.lit(max(rows.count(), 1))) < 2 * limit)
    return prefiltered.orderBy("draw", content_hash("row")).limit(limit).select("row.*")


def merge_spans(spans: DataFrame) -> DataFrame:
    """Collect the half-open ``start``-``end`` ranges per ``doc_id`` into a sorted ``spans`` array.

    Overlapping and adjacent ranges are merged, so the array is never longer than the document.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("island", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of an array of merged spans, or 0 if it is null."""
    zero = F.lit(0).cast("long")
    total = F.aggregate(
        spans, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return F.coalesce(total, zero)
