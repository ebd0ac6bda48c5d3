"""A Parquet table with one row per key that supports upserts in numbered batches.

Each batch writes only its changed rows to its own folder, which is committed by a marker file.
A crash therefore never corrupts the table, and a replayed batch just overwrites its own folder.
To keep reads fast, a batch periodically compacts the most recent folders of similar size.
The full table is only rewritten, as a snapshot, once the changes are comparable to it in size.
Every file is sorted by key, so lookups of a few keys can skip most of the data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from cartlake.errors import StaleBatchError
from cartlake.operators.dedup import deduplicate
from cartlake.operators.frames import union_by_name
from cartlake.operators.joins import KeyFilter, join_null_safe, build_key_filter
from cartlake.session import create_small_df
from cartlake.sources import files
from cartlake.sources.scratch import materialize

_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(snapshot|changes)(?:-since-(\d+))?")
_COMMIT_MARKER = "_COMMITTED"
_TOMBSTONE_COLUMN = "_removed"


class _Version(NamedTuple):
    batch: int
    first_batch: int
    is_snapshot: bool
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer upsert table. Null is treated as a regular key value."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_folders: int = 16
    _written: files.TempFolderRegistry = field(
        default_factory=files.TempFolderRegistry, init=False, compare=False
    )

    def read(
        self, before: int | None = None, only: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Read the current table, or its state just before batch `before`.

        `only` is a key column filter from `build_key_filter`, applied to each folder before merging.
        """
        if not (versions := self._versions(before)):
            return create_small_df(self.spark, [], self.schema)
        snapshot_df, *change_dfs = (only(self._stored(version)) for version in versions)
        return (
            self._apply(snapshot_df, self._latest(change_dfs))
            if change_dfs
            else snapshot_df
        )

    def read_matching(self, df: DataFrame, before: int) -> DataFrame:
        """Read the rows matching the keys in `df`, as of just before batch `before`."""
        existing_df = self.read(before, only=build_key_filter(df, self.keys[0]))
        if len(self.keys) == 1:
            return existing_df
        return join_null_safe(
            existing_df, df.select(*self.keys), self.keys, "left_semi"
        )

    def last_batch(self) -> int | None:
        """Return the last committed batch number, or None if there is none."""
        versions = self._versions()
        return versions[-1].batch if versions else None

    def upsert(self, df: DataFrame, batch: int, remove: Column | None = None) -> None:
        """Upsert `df`, which must have one row per key. Rows matching `remove` are deleted instead.

        A stream may replay the last batch, which overwrites the previous attempt.
        """
        if (last_batch := self.last_batch()) is not None and batch < last_batch:
            raise StaleBatchError(
                f"{self.path} is at batch {last_batch} and cannot take batch {batch}"
            )
        is_deleted = lit(False) if remove is None else coalesce(remove, lit(False))
        changes_df = df.select(
            *self.schema.names, is_deleted.alias(_TOMBSTONE_COLUMN)
        ).to(self._change_schema())

        if not (prior_versions := self._versions(before=batch)):
            self._commit(
                batch,
                "snapshot",
                changes_df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN),
            )
        elif not (versions_to_compact := self._to_absorb(prior_versions)):
            self._commit(batch, "changes", changes_df)
        elif versions_to_compact[0].is_snapshot:
            self._commit(
                batch,
                "snapshot",
                self._apply(self.read(batch), materialize(changes_df)),
            )
        else:
            merged_df = self._latest(
                [*map(self._stored, versions_to_compact), changes_df]
            )
            self._commit(
                batch, f"changes-since-{versions_to_compact[0].first_batch}", merged_df
            )

    def superseded(self) -> list[str]:
        """Return the folders no longer needed for reads or for replaying the last batch."""
        retained = self._versions(before=self.last_batch())
        candidates = (
            version
            for version in self._folders()
            if retained and version.batch < retained[-1].batch
        )
        return [version.path for version in candidates if version not in retained]

    def expire(self) -> None:
        """Delete the `superseded` folders this instance wrote. Those from earlier runs are kept."""
        self._written.remove(self.spark, self.superseded())

    def _to_absorb(self, versions: Sequence[_Version]) -> Sequence[_Version]:
        """Select the versions to compact once `max_folders` is reached.

        Start with the last two, then add each preceding version as long as it is at most twice
        the combined size of those already selected.
        """
        if len(versions) < self.max_folders:
            return []
        sizes = [files.size(self.spark, version.path) for version in versions]
        start = max(len(versions) - 2, 0)
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return versions[start:]

    def _commit(self, batch: int, kind: str, df: DataFrame) -> None:
        folder = f"{self.path}/{batch:010d}-{kind}"
        self._written.make(self.spark, folder)
        df.sortWithinPartitions(*self.keys).write.parquet(folder, mode="overwrite")
        files.touch(self.spark, f"{folder}/{_COMMIT_MARKER}")

    def _folders(self) -> list[_Version]:
        matches = filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch, files.children(self.spark, self.path)
            ),
        )
        return sorted(
            _Version(
                int(batch),
                int(first_batch or batch),
                kind == "snapshot",
                f"{self.path}/{name}",
            )
            for name, batch, kind, first_batch in (
                match.group(0, 1, 2, 3) for match in matches
            )
        )

    def _versions(self, before: int | None = None) -> list[_Version]:
        """Return the latest committed snapshot and the committed changes after it, oldest first."""
        versions = []
        for version in reversed(self._folders()):
            is_before_cutoff = before is None or version.batch < before
            if is_before_cutoff and files.exists(
                self.spark, f"{version.path}/{_COMMIT_MARKER}"
            ):
                versions.insert(0, version)
                before = version.first_batch
                if version.is_snapshot:
                    break
        return versions

    def _change_schema(self) -> StructType:
        return StructType([*self.schema, StructField(_TOMBSTONE_COLUMN, BooleanType())])

    def _stored(self, version: _Version) -> DataFrame:
        schema = self.schema if version.is_snapshot else self._change_schema()
        return self.spark.read.schema(schema).parquet(version.path)

    def _latest(self, change_dfs: Sequence[DataFrame]) -> DataFrame:
        if len(change_dfs) == 1:
            return change_dfs[0]
        dfs_with_age = (
            df.withColumn("_age", lit(age))
            for age, df in enumerate(reversed(change_dfs))
        )
        return deduplicate(union_by_name(dfs_with_age), self.keys, ["_age"]).drop(
            "_age"
        )

    def _apply(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = join_null_safe(
            existing_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(
            changes_df.filter(~col(_TOMBSTONE_COLUMN)).select(*self.schema.names)
        )
