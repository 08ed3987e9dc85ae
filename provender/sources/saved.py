"""Versioned Parquet tables that jobs update incrementally.

Plain Parquet has no transactions, so each change is written to a new directory and becomes visible
only once an empty commit marker references it. A failed write leaves the table unchanged, and files
are never overwritten or deleted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import operator
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from provender.sources.schemas import (
    BIGINT,
    BOOLEAN,
    LINE_BITMAP_SCHEMA,
    empty_table,
    table_schema,
)
from provender.toolkit.combine import broadcast_or_salted_join
from provender.toolkit.filesystem import FileSystem, base_name, join

DEFAULT_COMPACT_AFTER = 8

_RANGES_PER_LOOKUP = 32


@dataclass(frozen=True)
class Commit:
    """A completed commit and the path to its data directory."""

    number: int
    kind: str
    path: str


class CommitLog:
    """A log of numbered directories under ``data/``, each committed by a marker in ``commits/``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark)
        self._folder = folder

    def commits(self, before: int | None = None) -> list[Commit]:
        """Return completed commits, oldest first, optionally only those below ``before``."""
        completed = []
        for name in sorted(
            map(base_name, self._files.children(join(self._folder, "commits")))
        ):
            number, kind, _ = name.split("-")
            completed.append(
                Commit(int(number), kind, join(self._folder, "data", name))
            )
        return [
            commit for commit in completed if before is None or commit.number < before
        ]

    @contextmanager
    def commit(self, number: int, kind: str) -> Iterator[str]:
        """Yield a new output path, then write its commit marker unless the block raises."""
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex}"
        yield join(self._folder, "data", name)
        self._files.touch(join(self._folder, "commits", name))

    def note(self, number: int, kind: str) -> None:
        """Record an event as an empty commit."""
        with self.commit(number, kind):
            pass


class VersionedTable:
    """Base class for versioned Parquet tables.

    A write may include a streaming ``batch_id``; batches that are already committed are skipped. It
    may also include a bitmap of the landed ``lines`` it came from, stored in the same commit.

    Versions are numbered from 1 and compaction is tiered: a version divisible by ``compact_after``
    merges all versions since the previous multiple, and likewise for each higher power. A snapshot
    therefore spans only a few directories, write amplification stays low, and the directories can
    be derived from the version number without listing all commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        compact_after: int = DEFAULT_COMPACT_AFTER,
        sorted_by: str | None = None,
    ):
        if compact_after < 2:
            raise ValueError("Compacting takes at least two versions")
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._compact_after = compact_after
        self._sorted_by = sorted_by
        self._files = FileSystem(spark)
        self._markers: dict[int, str] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed version."""
        return self._version() > 0

    def taken_lines(self) -> DataFrame:
        """Return the bitmap of all landed lines ingested into the table."""
        return self._lines_of(self._parts(self._version()))

    def _marker(self, version: int) -> str | None:
        """Return a version's directory name, ``<batch_id>_<uuid>``, or None if uncommitted."""
        if version not in self._markers:
            for marker in self._files.children(
                join(self._folder, "commits", str(version))
            ):
                self._markers[version] = base_name(marker)
        return self._markers.get(version)

    def _batch(self, version: int) -> int:
        return int(self._marker(version).partition("_")[0]) if version else -1

    def _version(self, before: int | None = None) -> int:
        """Return the latest version, optionally prior to batch ``before``, or 0 if none exists."""
        lower_bound = max(self._markers, default=0)
        step = 1
        while self._marker(lower_bound + step):
            lower_bound, step = lower_bound + step, 2 * step
        candidates = range(lower_bound + 1, lower_bound + step)
        version = lower_bound + bisect_left(
            candidates, True, key=lambda v: not self._marker(v)
        )
        while before is not None and self._batch(version) >= before:
            version -= 1
        return version

    def _span(self, version: int) -> int:
        """Return the number of versions covered by a version's directory, including itself."""
        span = 1
        while version % (span * self._compact_after) == 0:
            span *= self._compact_after
        return span

    def _parts(self, version: int, after: int = 0) -> list[str]:
        """Return the directories covering the versions in the range ``(after, version]``."""
        version_dirs = []
        while version > after:
            version_dirs.append(self._path(version))
            version -= self._span(version)
        return version_dirs

    def _path(self, version: int) -> str:
        return join(self._folder, "data", self._marker(version))

    def _has_batch(self, batch_id: int | None) -> bool:
        return batch_id is not None and batch_id <= self._batch(self._version())

    def _declared(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self._schema]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _rows_of(self, version_dirs: Sequence[str], schema: StructType) -> DataFrame:
        return self._scan(
            [join(version_dir, "rows") for version_dir in version_dirs], schema
        )

    def _lines_of(self, version_dirs: Sequence[str]) -> DataFrame:
        bitmap_paths = (join(version_dir, "lines") for version_dir in version_dirs)
        return self._scan(
            list(filter(self._files.exists, bitmap_paths)), LINE_BITMAP_SCHEMA
        )

    def _near(self, lookup_df: DataFrame) -> Column:
        """Build a data-skipping predicate from sort column ranges that cover all lookup values."""
        if not self._sorted_by or self._version() < self._compact_after:
            return F.lit(True)
        sort_col = F.col(self._sorted_by)
        ranges_df = (
            lookup_df.select(sort_col)
            .distinct()
            .repartitionByRange(_RANGES_PER_LOOKUP, sort_col)
            .groupBy(F.spark_partition_id())
            .agg(F.min(sort_col), F.max(sort_col))
        )
        predicates = (
            sort_col.between(low, high) for _, low, high in ranges_df.collect()
        )
        return reduce(operator.or_, predicates, F.lit(False))

    def _sorted(self, df: DataFrame) -> DataFrame:
        if not self._sorted_by:
            return df
        repartitioned_df = df.repartitionByRange(
            self._sorted_by, F.xxhash64(*df.columns)
        )
        return repartitioned_df.sortWithinPartitions(self._sorted_by)

    @contextmanager
    def _commit(
        self, batch_id: int | None, lines: DataFrame | None = None
    ) -> Iterator[tuple[str, list[str]]]:
        """Yield a new version's data path and the directories to compact into it, then commit."""
        version = self._version() + 1
        name = f"{self._batch(version - 1) if batch_id is None else batch_id}_{uuid.uuid4().hex}"
        version_dir = join(self._folder, "data", name)
        dirs_to_compact = self._parts(version - 1, after=version - self._span(version))
        yield join(version_dir, "rows"), dirs_to_compact
        if lines is not None or any(
            self._files.exists(join(path, "lines")) for path in dirs_to_compact
        ):
            ingested_df = self._lines_of(dirs_to_compact)
            (ingested_df if lines is None else ingested_df.union(lines)).write.parquet(
                join(version_dir, "lines")
            )
        self._files.touch(join(self._folder, "commits", str(version), name))


class AppendTable(VersionedTable):
    """An append-only table."""

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return all rows, or a superset of those whose sort column value appears in ``near``."""
        df = self._rows_of(self._parts(self._version()), self._schema)
        return df if near is None else df.filter(self._near(near))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, unless the batch is already committed."""
        if self._has_batch(batch_id):
            return
        df = df.select(*self._declared())
        with self._commit(batch_id) as (path, dirs_to_compact):
            if dirs_to_compact:
                df = self._sorted(
                    df.union(self._rows_of(dirs_to_compact, self._schema))
                )
            df.write.parquet(path)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per primary key. Key columns must not be null.

    Upserts write only the changed rows, and reads return the latest row for each key. Compacted
    data is sorted by the last key column, so lookups skip most of it if that column grows over time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = DEFAULT_COMPACT_AFTER,
    ):
        super().__init__(spark, folder, schema, compact_after, sorted_by=keys[-1])
        self._keys = list(keys)
        self._stored = StructType(
            [*schema, *table_schema(_commit=BIGINT, _removed=BOOLEAN)]
        )

    def read(
        self,
        before: int | None = None,
        keys_of: DataFrame | None = None,
        on: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot prior to batch ``before``.

        If ``keys_of`` is given, return only the rows that match it on the join keys. These default
        to all key columns; ``on`` can specify a trailing subset instead.
        """
        version_dirs = self._parts(self._version(before))
        changes_df = self._rows_of(version_dirs, self._stored)
        if keys_of is not None and version_dirs:
            keys_df = keys_of.select(*on or self._keys).distinct()
            pruned_df = changes_df.filter(self._near(keys_df))
            changes_df = broadcast_or_salted_join(
                pruned_df, keys_df, keys_df.columns, self._keys, how="left_semi"
            )
        latest_df = self._latest(changes_df) if len(version_dirs) > 1 else changes_df
        return latest_df.filter(~F.col("_removed")).select(*self._schema.names)

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        remove: Column | None = None,
        lines: DataFrame | None = None,
    ) -> None:
        """Upsert rows, which must be unique by key, and delete keys where ``remove`` is true."""
        if self._has_batch(batch_id):
            return
        version = self._version() + 1
        df = df.select(
            *self._declared(),
            F.lit(version).cast(BIGINT).alias("_commit"),
            (F.lit(False) if remove is None else remove.eqNullSafe(True)).alias(
                "_removed"
            ),
        )
        with self._commit(batch_id, lines) as (path, dirs_to_compact):
            if dirs_to_compact:
                df = self._sorted(
                    self._latest(df.union(self._rows_of(dirs_to_compact, self._stored)))
                )
            # Tombstones are needed only while an older directory may still contain the key.
            is_full_snapshot = self._span(version) == version
            (df.filter(~F.col("_removed")) if is_full_snapshot else df).write.parquet(
                path
            )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_first_window = Window.partitionBy(*self._keys).orderBy(F.desc("_commit"))
        ranked_df = changes_df.withColumn(
            "_age", F.row_number().over(latest_first_window)
        )
        return ranked_df.filter(F.col("_age") == 1).drop("_age")


class PartitionedTable(VersionedTable):
    """A table partitioned by one column and updated by dynamic partition overwrite.

    Data is never compacted. Each version stores a manifest of where each partition's data lives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, partition_by: str
    ):
        super().__init__(spark, folder, schema)
        self._partition_by = partition_by

    def partitions(self) -> dict[str, str]:
        """Return the current directory for each partition value."""
        return {
            value: join(self._path(version), "rows", f"partition={value}")
            for value, version in self._holders().items()
        }

    def read(self, values: Sequence[str] | None = None) -> DataFrame:
        """Read all partitions, or only those with the given partition values."""
        partition_paths = self.partitions()
        selected_paths = [
            path
            for value, path in partition_paths.items()
            if values is None or value in values
        ]
        return self._scan(selected_paths, self._schema)

    def replace_partitions(self, df: DataFrame, lines: DataFrame | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        manifest = self._holders()
        version = self._version() + 1
        # Spark omits the partition column from the data files, so partition by a copy of it.
        output_df = df.select(
            *self._declared(), F.col(self._partition_by).alias("partition")
        )
        with self._commit(None, lines) as (path, _):
            output_df.write.parquet(path, partitionBy="partition")
            written_values = (
                base_name(child).partition("=")[2]
                for child in self._files.children(path)
            )
            for value, data_version in (
                manifest | dict.fromkeys(written_values, version)
            ).items():
                self._files.touch(join(path, "_holders", f"{data_version}={value}"))

    def _holders(self) -> dict[str, int]:
        if not (version := self._version()):
            return {}
        entries = map(
            base_name,
            self._files.children(join(self._path(version), "rows", "_holders")),
        )
        return {
            value: int(data_version)
            for data_version, _, value in (entry.partition("=") for entry in entries)
        }
