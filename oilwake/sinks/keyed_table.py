"""Upsert and append on a Parquet table with a primary key.

Writes follow the write-audit-publish pattern. The batch is written, after a row count if it may be
large. Its keys are checked for nulls, duplicates and matches in the table. Then it is published.
Only the month or bucket partitions that the batch touches are read, and only folders that contain
a replaced key are rewritten, so adding new days rewrites nothing. One writer per table is assumed.

The shuffle that writes a large batch co-locates equal keys, so the existing keys are included in
it and the audit runs there. The result is stored in two marker columns that table readers skip.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oilwake.filesystem import Folder
from oilwake.functions.dates import utc_day
from oilwake.operators.broadcasts import broadcast_if_small, is_broadcastable
from oilwake.operators.columns import empty_table
from oilwake.operators.partitions import (
    at_least_default_parallelism,
    needs_shuffle,
    partition_into,
    tasks_for_files,
    tasks_for_rows,
)
from oilwake.schemas import TableSpec
from oilwake.sinks import versions
from oilwake.sinks.versions import Draft, Version, latest_version
from oilwake.workspace import temporarily_staged

log = logging.getLogger(__name__)

_CLUSTER, _TASK = "cluster", "_task"
# Whether a row's key is non-null and unique, and the part that held it. Null if not audited.
_MARKER_COLUMNS = {"_sound": "boolean", "_replaces": "string"}
# Above this ratio, existing keys would occupy most write tasks and split the batch into small files.
_MAX_STORED_PER_NEW_ROW = 2


class KeyViolation(ValueError):
    """A batch would violate the primary key constraint. The table is unchanged."""


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. The DataFrames read written files and stay valid until a vacuum.

    ``batch`` is the incoming data, ``rows`` its row count, and ``replaced`` the number of rows that
    matched an existing key. ``before`` is the table before the write, and ``kept`` the rows retained
    from it.
    """

    spec: TableSpec
    rows: int
    replaced: int
    batch: DataFrame
    # Loaded lazily, because opening a table triggers a file listing.
    _kept: Callable[[], DataFrame] = field(repr=False)
    _before: Callable[[], DataFrame] = field(repr=False)
    # The batch with its marker columns, if it was audited during the write.
    _marked: DataFrame | None = field(default=None, repr=False)

    @property
    def kept(self) -> DataFrame:
        return self._kept()

    @property
    def before(self) -> DataFrame:
        return self._before()

    @property
    def after(self) -> DataFrame:
        return self.kept.unionByName(self.batch)

    def with_actions(self) -> DataFrame:
        """Return the updated table with an ``action`` of ``inserted``, ``replaced`` or ``kept``."""
        if self._marked is None:
            key_columns = list(self.spec.key)
            existing = self.before.select(
                *key_columns, F.lit("replaced").alias("action")
            )
            incoming = self.batch.join(
                broadcast_if_small(existing, existing.count()), key_columns, "left"
            )
        else:
            action = F.when(F.col("_replaces").isNotNull(), "replaced")
            incoming = self._marked.withColumn("action", action).drop(*_MARKER_COLUMNS)
        retained = self.kept.withColumn("action", F.lit("kept"))
        return retained.unionByName(incoming.fillna("inserted", "action"))


class KeyedTable:
    """A versioned Parquet table with a primary key.

    ``seed`` holds the table's initial rows. They are read in place until the first write copies
    them in, which avoids writing them twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed: DataFrame | None = None,
    ):
        self.spec = spec
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = list(spec.key)
        self._seed = seed

    def create(self, copy_seed: bool = False) -> None:
        """Create the table if it does not exist.

        With ``copy_seed``, the seed is copied now and rejected if it violates the primary key.
        Otherwise it is copied on the first write, without validation.
        """
        with Draft(self._folder, asdict(self.spec)) as draft:
            if draft.base.number == 0 and self._seed is None:
                draft.publish([])
            elif draft.base.number == 0 and copy_seed:
                self._audit(self._seed, self._seed.count(), self._no_rows())
                draft.publish(self._save_clustered(draft, self._seed))

    def read(self) -> DataFrame:
        """Return the current snapshot; later writes do not change the returned DataFrame."""
        return self._rows(latest_version(self._folder))

    def read_near(self, batch: DataFrame) -> DataFrame:
        """Read the month or bucket partitions that ``batch`` has rows in."""
        return self._rows_by_part(latest_version(self._folder), near=batch).drop(
            "_part"
        )

    def cluster(self) -> Column:
        """Return the expression for a row's partition value: its month, decade or bucket."""
        column = self.spec.clustered_by
        if column is None:
            return F.lit("all")
        dtype = self.spec.columns[column]
        value = F.col(column).cast(dtype)
        if dtype not in ("date", "timestamp"):
            return F.pmod(F.xxhash64(value), F.lit(self.spec.buckets)).cast("string")
        day = value if dtype == "date" else utc_day(value)
        decade = F.concat(F.floor(F.year(day) / 10), F.lit("0s"))
        month = F.concat(F.year(day), F.lit("-"), F.lpad(F.month(day), 2, "0"))
        return F.when(F.year(day) < self.spec.monthly_from, decade).otherwise(month)

    def upsert(self, batch: DataFrame) -> WriteResult:
        """Insert new rows and fully replace rows with a matching key, including with nulls."""
        return self.write(batch, "upsert")

    def append(self, batch: DataFrame) -> WriteResult:
        """Insert the rows, rejecting the whole batch if any key already exists."""
        return self.write(batch, "append")

    def write(self, batch: DataFrame, mode: str = "upsert") -> WriteResult:
        """Upsert or append, matching columns by name.

        A null or duplicate key raises ``KeyViolation``. An empty, rejected or failed batch leaves
        the table unchanged.
        """
        if mode not in ("upsert", "append"):
            raise ValueError(f"Unknown write mode {mode!r}; use 'upsert' or 'append'")
        with Draft(self._folder, asdict(self.spec)) as draft:
            read_before = partial(self._rows, draft.base)
            new_parts = self._save_clustered(draft, batch, mark=True)
            incoming = self._scan(new_parts)
            if not new_parts:
                log.info("%s: empty batch, nothing written", self.spec.name)
                return WriteResult(self.spec, 0, 0, incoming, read_before, read_before)
            marked = self._scan(new_parts, **_MARKER_COLUMNS)
            marker_counts = marked.groupBy(*_MARKER_COLUMNS).count().collect()
            row_count = sum(count for _, _, count in marker_counts)
            if all(is_valid for is_valid, _, _ in marker_counts):
                match_counts = {
                    part: count for _, part, count in marker_counts if part is not None
                }
                keys, key_count = marked.dropna(subset="_replaces"), sum(
                    match_counts.values()
                )
            else:
                pruned = _prune_to_clusters(
                    draft.base, set(map(_parse_cluster_value, new_parts))
                )
                match_counts = self._audit(
                    incoming, row_count, self._rows_by_part(pruned)
                )
                keys, key_count, marked = incoming, row_count, None
            replaced_count = sum(match_counts.values())
            if replaced_count and mode == "append":
                raise KeyViolation(
                    f"{self.spec.name}: {replaced_count} keys are already stored"
                )
            retained_parts = self._parts_without(draft, keys, key_count, match_counts)
            draft.publish(retained_parts + new_parts)
        log.info(
            "%s: wrote %d rows, replacing %d", self.spec.name, row_count, replaced_count
        )
        read_retained = partial(self._scan, retained_parts)
        return WriteResult(
            self.spec,
            row_count,
            replaced_count,
            incoming,
            read_retained,
            read_before,
            marked,
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows matching these distinct keys; unmatched keys are ignored."""
        if not (count := keys.count()):
            return
        with Draft(self._folder, asdict(self.spec)) as draft:
            if match_counts := self._audit(
                keys, count, self._rows_by_part(draft.base, near=keys)
            ):
                draft.publish(self._parts_without(draft, keys, count, match_counts))

    def compact(self) -> None:
        """Rewrite the table into one folder per month or bucket. Use after many small writes."""
        with Draft(self._folder, asdict(self.spec)) as draft:
            draft.publish(self._save_clustered(draft, self._rows(draft.base)))

    def vacuum(self) -> None:
        """Remove the superseded folders that this process wrote. Call once no reader needs them.

        Folders written by earlier runs are never removed; ``superseded_folders`` lists them.
        """
        for part in filter(
            versions.written_by_this_run, versions.superseded_parts(self._folder)
        ):
            self._folder.remove(part)

    def superseded_folders(self) -> list[str]:
        """List the paths that the table no longer references, for a retention job to delete."""
        return [
            self._folder.join(part) for part in versions.superseded_parts(self._folder)
        ]

    def _audit(
        self, batch: DataFrame, rows: int, existing: DataFrame
    ) -> dict[str, int]:
        """Reject null and duplicate keys, and count the matching keys in each existing part.

        Only the counts are collected to the driver. For a small batch the table is scanned, not
        shuffled.
        """
        null_key = _any_null(self._key)
        violation = (
            F.when(null_key, "null").when(F.count("*") > 1, "repeated").alias("_defect")
        )
        if is_broadcastable(rows):
            existing = existing.join(F.broadcast(batch), self._key, "left_semi")
        else:
            batch, existing = self._partitioned_alike(batch, rows, existing)
        audit_counts = (
            batch.groupBy(*self._key)
            .agg(violation)
            .join(existing.hint("merge"), self._key, "left")
            .groupBy("_defect", "_part")
            .count()
            .collect()
        )
        for violation_type, _, count in audit_counts:
            if violation_type is not None:
                raise KeyViolation(
                    f"{self.spec.name}: the batch has {count} {violation_type} keys"
                )
        return {part: count for _, part, count in audit_counts if part is not None}

    def _parts_without(
        self, draft: Draft, batch: DataFrame, rows: int, match_counts: Mapping[str, int]
    ) -> list[str]:
        """Rewrite the parts in ``match_counts`` without the batch's keys; return all retained parts."""
        unchanged_parts = [
            part for part in draft.base.parts if part not in match_counts
        ]
        if self._reads_seed(draft.base):
            retained = self._seed
        elif match_counts and is_broadcastable(rows):
            retained = self._scan(list(match_counts))
        elif match_counts and (parts := self._partly_hit(draft.base, match_counts)):
            retained = self._scan(parts)
            batch = batch.filter(self.cluster().isin(*map(_parse_cluster_value, parts)))
        else:
            return unchanged_parts
        if match_counts:
            if not is_broadcastable(rows):
                batch, retained = self._partitioned_alike(batch, rows, retained)
            retained = retained.join(
                broadcast_if_small(batch, rows), self._key, "left_anti"
            )
        return unchanged_parts + self._save_clustered(draft, retained)

    def _partly_hit(self, base: Version, match_counts: Mapping[str, int]) -> list[str]:
        """Return the partially matched parts. Fully matched ones retain no rows and need no join."""
        existing = self._rows_by_part(replace(base, parts=tuple(match_counts)))
        sizes = existing.groupBy("_part").count().collect()
        return [part for part, size in sizes if size > match_counts[part]]

    def _partitioned_alike(
        self, batch: DataFrame, rows: int, existing: DataFrame
    ) -> list[DataFrame]:
        """Co-partition both sides on the join key so each task sorts a bounded number of rows."""
        num_tasks = tasks_for_rows(rows + existing.count())
        return [partition_into(df, num_tasks, *self._key) for df in (batch, existing)]

    def _save_clustered(
        self, draft: Draft, rows: DataFrame, mark: bool = False
    ) -> list[str]:
        """Write ``rows`` as new parts. With ``mark``, a large batch is audited during the write."""
        with _stage_and_count(
            self._conformed(rows).withColumn(_CLUSTER, self.cluster())
        ) as (rows, sizes):
            if mark and tasks_for_rows(sizes.total()) > 1:
                rows = self._dealt_and_marked(rows, sizes, draft.base)
            else:
                rows = self._dealt_out(rows, sizes)
            return draft.save(
                rows.drop(_TASK).write.partitionBy(_CLUSTER).format("parquet")
            )

    def _dealt_and_marked(
        self, batch: DataFrame, sizes: Counter[str], base: Version
    ) -> DataFrame:
        """Repartition a large batch with the existing keys of its clusters and add marker columns.

        The window reuses that partitioning, and the writer reuses the window's sort.
        """
        existing = (
            self._rows_by_part(_prune_to_clusters(base, set(sizes)))
            .select(*self._key, "_part", self.cluster().alias(_CLUSTER))
            .filter(F.col(_CLUSTER).isin(*sizes))
        )
        existing_sizes = _cluster_sizes(existing)
        if existing_sizes.total() > _MAX_STORED_PER_NEW_ROW * sizes.total():
            return self._dealt_out(batch, sizes)
        combined = batch.unionByName(existing, allowMissingColumns=True)
        key_window = Window.partitionBy(_CLUSTER, _TASK, *self._key)
        existing_count = F.count("_part").over(key_window)
        incoming_count = F.count("*").over(key_window) - existing_count
        is_valid = ~_any_null(self._key) & (incoming_count == 1) & (existing_count <= 1)
        return (
            self._dealt_out(combined, sizes + existing_sizes)
            .withColumns(
                {"_sound": is_valid, "_replaces": F.max("_part").over(key_window)}
            )
            .filter(F.col("_part").isNull())
            .drop("_part")
        )

    def _dealt_out(self, rows: DataFrame, sizes: Counter[str]) -> DataFrame:
        """Repartition to split skewed clusters across tasks and coalesce small ones.

        Spark rebalances by compressed size, a small fraction of what the writer then sorts. So rows
        from large files are counted per cluster, and each task gets an equal range of them. Rows
        are assigned by key hash rather than round-robin, so task retries are deterministic.
        """
        total = sizes.total()
        if tasks_for_rows(total) <= 1:
            return rows.hint(
                "rebalance", *[_CLUSTER] if self.spec.clustered_by else self._key
            )

        def lookup_by_cluster(values: list[int]) -> Column:
            cluster_map = F.map_from_arrays(F.lit(list(sizes)), F.lit(values))
            return F.try_element_at(cluster_map, F.col(_CLUSTER))

        num_tasks = at_least_default_parallelism(rows, tasks_for_rows(total))
        counts = list(sizes.values())
        offset = lookup_by_cluster(list(accumulate(counts[:-1], initial=0)))
        position = offset + F.pmod(F.xxhash64(*self._key), lookup_by_cluster(counts))
        partition_id = F.coalesce(position / total * num_tasks, F.lit(0)).cast("int")
        return rows.withColumn(_TASK, partition_id).repartitionById(
            num_tasks, F.col(_TASK)
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        columns = self.spec.columns.items()
        return rows.selectExpr(
            *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns)
        )

    def _reads_seed(self, version: Version) -> bool:
        return version.number == 0 and self._seed is not None

    def _rows(self, version: Version) -> DataFrame:
        return self._rows_by_part(version).drop("_part")

    def _rows_by_part(
        self, version: Version, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the rows with their ``_part``, pruned to the clusters in ``near`` if given."""
        if self._reads_seed(version):
            return self._seed.withColumn("_part", F.lit("seed"))
        if version.parts and near is not None and self.spec.clustered_by:
            clusters = near.select(self.cluster()).distinct().collect()
            version = _prune_to_clusters(version, {name for (name,) in clusters})
        if not version.parts:
            return self._no_rows()
        part = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -4), "/", 3
        )
        return self._scan(version.parts).withColumn("_part", part)

    def _no_rows(self) -> DataFrame:
        return self._scan([]).withColumn("_part", F.lit(""))

    def _scan(self, parts: Sequence[str], **extra_columns: str) -> DataFrame:
        spec = replace(self.spec, columns=self.spec.columns | extra_columns)
        if not parts:
            return empty_table(self._spark, spec)
        # Recursive lookup disables partition discovery, so folder names do not become a column.
        reader = self._spark.read.schema(spec.ddl).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder.join, parts))


@contextmanager
def _stage_and_count(rows: DataFrame) -> Iterator[tuple[DataFrame, Counter[str]]]:
    """Yield ``rows`` and, if they come from large files, the row count per cluster.

    Input that requires a shuffle is staged, so that counting and writing do not each run it.
    """
    if tasks_for_files(rows) <= 1:
        yield rows, Counter()
    elif needs_shuffle(rows):
        with temporarily_staged(rows) as staged:
            yield staged, _cluster_sizes(staged)
    else:
        yield rows, _cluster_sizes(rows)


def _cluster_sizes(rows: DataFrame) -> Counter[str]:
    return Counter(dict(sorted(rows.groupBy(_CLUSTER).count().dropna().collect())))


def _any_null(columns: Sequence[str]) -> Column:
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def _parse_cluster_value(part: str) -> str:
    return part.rpartition("=")[2]


def _prune_to_clusters(version: Version, clusters: set[str]) -> Version:
    return replace(
        version,
        parts=tuple(p for p in version.parts if _parse_cluster_value(p) in clusters),
    )
