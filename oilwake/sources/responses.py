"""Shared helpers for parsing landed responses. Bad responses become rejects, not job failures."""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructField, StructType

from oilwake.sources.landing import repartition_for_parsing
from oilwake.workspace import materialise

log = logging.getLogger(__name__)

_FIRST_ERROR_STATUS = 400
_ROWS_PER_BATCH = 20_000


class UnreadableBody(ValueError):
    """Raised by a parser, with a short reason, when a body is not in the expected format."""


@dataclass(frozen=True)
class ParseResult:
    """Parser output in a single DataFrame: valid rows, and rejects with a reason in ``problem``.

    A reject represents a whole response or one invalid line; ``id_column`` identifies the response.
    """

    name: str
    id_column: str
    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.records.where(F.col("problem").isNull()).drop("problem")

    @property
    def rejects(self) -> DataFrame:
        return self.records.where(F.col("problem").isNotNull()).select(
            self.id_column, "problem"
        )

    def report(self) -> dict[str, int]:
        """Log and return reject counts by ``problem``, a low-cardinality column."""
        summary = self.rejects.groupBy("problem").agg(
            F.count("*"), F.min(self.id_column)
        )
        counts = {}
        for problem, count, first_id in sorted(summary.collect()):
            example = f"{self.id_column} {first_id}"
            log.warning("%s: %d x %s (first %s)", self.name, count, problem, example)
            counts[problem] = count
        return counts

    def reported_rows(self) -> DataFrame:
        """Materialise the records to avoid reparsing, log the rejects and return the valid rows."""
        parsed = replace(self, records=materialise(self.records))
        parsed.report()
        return parsed.rows


def fetch_failed() -> Column:
    """Return whether a request got no response or an error status, regardless of its body."""
    return F.col("status").isNull() | (F.col("status") >= _FIRST_ERROR_STATUS)


def fetch_problem() -> Column:
    """Return the failure reason for a request, or null if it succeeded."""
    status_message = F.concat(F.lit("HTTP status "), F.col("status").cast("string"))
    return F.when(fetch_failed(), F.coalesce(status_message, F.lit("no answer")))


def filter_by_kind(responses: DataFrame, *kinds: str) -> DataFrame:
    return responses.where(F.col("kind").isin(*kinds))


def validate_bodies(
    responses: DataFrame, id_column: str, *passthrough_columns: str
) -> DataFrame:
    """Return each response with a ``body`` to parse, or a ``problem`` if it failed or is empty."""
    problem = F.coalesce(
        fetch_problem(),
        F.when(F.coalesce(F.octet_length("body"), F.lit(0)) == 0, "empty body"),
    )
    body = F.when(problem.isNull(), F.col("body"))
    validated = responses.select(
        id_column,
        "fetched_at",
        *passthrough_columns,
        body.alias("body"),
        problem.alias("problem"),
    )
    return repartition_for_parsing(validated, id_column)


def parse_bodies(
    bodies: DataFrame,
    parser: Callable[..., Iterable[dict]],
    record_ddl: str,
    empty_reason: str,
) -> DataFrame:
    """Expand each row from ``validate_bodies`` into the records that ``parser`` extracts from it.

    Use this for formats that Spark cannot read natively. ``record_ddl`` is the record schema. A
    body that fails to parse or has no records yields one row with a ``problem`` and a null record.
    """
    passthrough_schema = bodies.drop("body", "problem").schema
    record_type = StructType.fromDDL(record_ddl)
    arrow_type = to_arrow_type(record_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, records, problems = [], [], []
            for row_index, (body, problem) in enumerate(
                zip(batch["body"], batch["problem"])
            ):
                body_records, problem = _try_parse(
                    parser, body.as_py(), problem.as_py(), empty_reason
                )
                row_indices += [row_index] * len(body_records)
                records += body_records
                problems += [problem] * len(body_records)
                if len(records) >= _ROWS_PER_BATCH or row_index == len(batch) - 1:
                    yield (
                        batch.select(passthrough_schema.names)
                        .take(row_indices)
                        .append_column("record", pa.array(records, arrow_type))
                        .append_column("problem", pa.array(problems, pa.string()))
                    )
                    row_indices, records, problems = [], [], []

    result_fields = [
        StructField("record", record_type),
        StructField("problem", StringType()),
    ]
    parsed = bodies.mapInArrow(
        parse_batches, StructType(passthrough_schema.fields + result_fields)
    )
    return parsed.select(*passthrough_schema.names, "record.*", "problem")


def _try_parse(
    parser: Callable, body: str | bytes | None, problem: str | None, empty_reason: str
) -> tuple[list, str | None]:
    if problem is not None:
        return [None], problem
    try:
        records = list(parser(body))
    except UnreadableBody as error:
        return [None], str(error)
    except MemoryError:
        raise
    except Exception as error:
        # Standard library parsers can raise almost any exception on corrupt archives or markup.
        return [None], f"unreadable body ({type(error).__name__})"
    return (records, None) if records else ([None], empty_reason)
