"""A versioned, keyed Parquet table with crash-safe upserts and overwrites."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rosterlens.operators.repeats import get_latest_per_key
from rosterlens.runtime.filesystem import Location, ManagedDirectory, join_path
from rosterlens.runtime.summaries import create_local_table
from rosterlens.sources.tables import write_table

_VERSION_FOLDER = re.compile(r"(\d+)\.(snapshot|changes)")


class _Version(NamedTuple):
    number: int
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A directory of numbered Parquet versions, each a full snapshot or a delta of changed rows.

    A version is committed once Spark writes its ``_SUCCESS`` marker, after which rewriting it is a
    no-op. Retrying a step after a failure therefore neither loses nor duplicates rows. Concurrent
    writers are not supported.

    Versions older than the latest ``snapshots_kept`` snapshots are deleted if this instance wrote
    them; 0 retains all. Versions from earlier runs are never deleted here; ``superseded`` lists
    the obsolete ones.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType | str | None = None
    changes_per_snapshot: int = 16
    snapshots_kept: int = 0
    _written: list[ManagedDirectory] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``among`` restricts the result to the keys it contains. The filter is applied before
        versions are merged, so looking up a few keys scans the table without shuffling it.
        """
        versions = self._live_versions(before)
        if not versions:
            if self.schema is None:
                raise FileNotFoundError(f"No table is stored at {self.path}")
            return create_local_table(self.spark, [], self.schema)
        snapshot_df, *deltas = [self._load(version) for version in versions]
        snapshot_df = self._picked(snapshot_df, among)
        if not deltas:
            return snapshot_df
        versioned_deltas = [
            rows.withColumn("_version", lit(index)) for index, rows in enumerate(deltas)
        ]
        changes_df = self._picked(
            reduce(DataFrame.unionByName, versioned_deltas), among
        )
        latest_df = (
            changes_df
            if len(deltas) == 1
            else get_latest_per_key(changes_df, self.key, "_version")
        )
        return latest_df.drop("_version").unionByName(
            self._without(snapshot_df, changes_df)
        )

    def snapshot_size(self) -> int:
        """Return the latest snapshot's row count, which Spark reads from the Parquet footers."""
        return sum(self._load(version).count() for version in self._live_versions()[:1])

    def next_version(self) -> int:
        """Return the next version number, or 0 if no version has been committed."""
        versions = self._live_versions()
        return versions[-1].number + 1 if versions else 0

    def replace(self, rows: DataFrame, version: int) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        if version >= self.next_version():
            self._write(rows, f"{version:010d}.snapshot")

    def upsert(self, rows: DataFrame, version: int) -> None:
        """Upsert ``rows``, which must contain one row per key.

        Usually only a delta is written. Accumulated deltas are periodically compacted into a new
        snapshot to keep reads cheap.
        """
        versions = self._live_versions()
        if not versions:
            self.replace(rows, version)
        elif len(versions) > self.changes_per_snapshot:
            self.replace(rows.unionByName(self._without(self.read(), rows)), version)
        elif version > versions[-1].number:
            self._write(rows, f"{version:010d}.changes")

    def superseded(self) -> list[str]:
        """List version directories older than the latest snapshot, for a retention job to delete."""
        live = self._live_versions()
        return [
            version.path
            for version in self._versions()
            if live and version.number < live[0].number
        ]

    def _write(self, rows: DataFrame, name: str) -> None:
        path = join_path(self.path, name)
        should_track = self.snapshots_kept and not Location(self.spark, path).exists()
        managed_dirs = (
            [ManagedDirectory(self.spark, path, lasting=True)] if should_track else []
        )
        write_table(rows, path)
        self._written.extend(managed_dirs)

        snapshot_indices = [
            i
            for i, directory in enumerate(self._written)
            if directory.path.endswith(".snapshot")
        ]
        if 0 < self.snapshots_kept <= len(snapshot_indices):
            for _ in range(snapshot_indices[-self.snapshots_kept]):
                self._written.pop(0).remove()

    def _versions(self) -> list[_Version]:
        matches = map(
            _VERSION_FOLDER.fullmatch, Location(self.spark, self.path).names()
        )
        return sorted(
            _Version(int(m[1]), join_path(self.path, m[0])) for m in matches if m
        )

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """Return the latest committed snapshot and subsequent committed deltas, oldest first."""
        live: list[_Version] = []
        for version in reversed(self._versions()):
            if before is not None and version.number >= before:
                continue
            if Location(self.spark, join_path(version.path, "_SUCCESS")).exists():
                live.insert(0, version)
                if version.path.endswith(".snapshot"):
                    break
        return live

    def _load(self, version: _Version) -> DataFrame:
        return self.spark.read.load(version.path, "parquet", self.schema)

    def _picked(self, rows: DataFrame, among: DataFrame | None) -> DataFrame:
        join_keys = list(self.key)
        return (
            rows
            if among is None
            else rows.join(among.select(join_keys).distinct(), join_keys, "semi")
        )

    def _without(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = expr(
            " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
        )
        return existing_df.alias("old").join(
            changes_df.alias("new"), join_condition, "anti"
        )
