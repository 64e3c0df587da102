"""Incremental Parquet tables. Writes are idempotent per change ID, so retries are safe.

Each change writes only its own rows, as a new version of a ``VersionedOutput``, and reads only the affected key
ranges. Its cost therefore scales with the size of the change rather than the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by, shiftright, struct
from pyspark.sql.types import IntegralType, StructType

from vitalgrid.sources import files
from vitalgrid.sources.outputs import VersionedOutput, Version
from vitalgrid.sources.scratch import materialize
from vitalgrid.sources.small_tables import create_small_table

MIN_VERSIONS_PER_COMPACTION = 5
_RANGE_BITS = 6
_CHANGE, _FOLDED = "change-", "folded-from-"
_VERSION_COLUMN = "table_version"


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a predicate of at most 65 tight ranges covering the integer keys in ``df``.

    Predicate pushdown lets the scan skip Parquet pages outside these ranges.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return lit(False)
    shift = max(0, (max_key - min_key).bit_length() - _RANGE_BITS)
    ranges = (
        df.groupBy(shiftright(key, shift))
        .agg(F.min(key), F.max(key))
        .dropna()
        .collect()
    )
    return expr(
        " OR ".join(f"{key} BETWEEN {low} AND {high}" for _, low, high in ranges)
    )


class _IncrementalTable:
    """Base class for incremental tables. An instance sees a snapshot taken when it was opened, plus its own writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        rows_per_group: int | None = None,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(ddl)
        self.columns = self.schema.names
        self._stored_ddl = f"{ddl}, {_VERSION_COLUMN} int"
        self._write_options = (
            {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
        )
        self._output = VersionedOutput(spark, path)
        self._changes: dict[str, Version] = {}
        # Versions in the current snapshot, oldest first.
        self._live: list[Version] = []
        for version in sorted(self._output.finished()):
            self._note(version)

    def change_ids(self) -> list[str]:
        """Return the IDs of the applied changes, oldest first."""
        return list(self._changes)

    def has_change(self, change_id: str) -> bool:
        return change_id in self._changes

    def rows_of_change(self, *change_ids: str) -> DataFrame:
        """Return the rows written by the given changes, which must already be applied."""
        return self._scan([self._changes[change_id] for change_id in change_ids]).drop(
            _VERSION_COLUMN
        )

    def _note(self, version: Version) -> None:
        if version.label.startswith(_CHANGE):
            self._changes[version.label.removeprefix(_CHANGE)] = version
        else:
            first_compacted = (
                int(version.label.removeprefix(_FOLDED))
                if version.label.startswith(_FOLDED)
                else 0
            )
            self._live = [
                live_version
                for live_version in self._live
                if live_version.number < first_compacted
            ]
        self._live.append(version)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return create_small_table(self.spark, [], self._stored_ddl)
        return self.spark.read.schema(self._stored_ddl).parquet(
            *[version.path for version in versions]
        )

    def _write(self, df: DataFrame, label: str) -> None:
        with self._output.new_version(label) as version:
            versioned_df = df.select(
                *self.columns, lit(version.number).alias(_VERSION_COLUMN)
            )
            versioned_df.write.options(**self._write_options).parquet(version.path)
        self._note(version)

    def _apply(self, df: DataFrame, change_id: str) -> None:
        if not self.has_change(change_id):
            self._write(df, _CHANGE + change_id)


class AppendTable(_IncrementalTable):
    """An append-only table. Existing rows are never rewritten."""

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._scan(self._live).drop(_VERSION_COLUMN)

    def append(self, df: DataFrame, change_id: str) -> None:
        self._apply(df, change_id)

    def append_unseen(self, df: DataFrame, key: str, change_id: str) -> DataFrame:
        """Deduplicate ``df``, then append and return the rows whose ``key`` is not already in the table.

        Rows with the same key are assumed to be exact duplicates.
        """
        if not self.has_change(change_id):
            deduped_df = df.select(self.columns).distinct()
            self.append(
                (
                    self._without_stored(deduped_df, key) if self._live else deduped_df
                ).sortWithinPartitions(key),
                change_id,
            )
        return self.rows_of_change(change_id)

    def _without_stored(self, df: DataFrame, key: str) -> DataFrame:
        df = materialize(df)
        # Semi-join the stored keys against the new rows first, so a small change does not shuffle the stored keys.
        stored_keys_df = self.read().select(key).where(_build_key_range_filter(df, key))
        return df.join(stored_keys_df.join(df, key, "left_semi"), key, "left_anti")


class KeyedTable(_IncrementalTable):
    """A last-write-wins table with one row per key. Key columns must be non-null, and at least one must be an integer.

    To keep reads fast, a version is compacted with all later versions once their total size reaches half of its own.
    Small changes are therefore compacted together, and each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        rows_per_group: int | None = None,
    ):
        super().__init__(spark, path, ddl, rows_per_group)
        self.keys = list(keys)
        self._range_key = next(
            key for key in keys if isinstance(self.schema[key].dataType, IntegralType)
        )

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally semi-joined with ``touching``, a DataFrame of key columns."""
        return self._newest(self._live, touching)

    def _newest(
        self, versions: Sequence[Version], touching: DataFrame | None = None
    ) -> DataFrame:
        base_df, changes_df = self._scan(versions[:1]), self._scan(versions[1:])
        if touching is not None:
            range_filter = _build_key_range_filter(touching, self._range_key)
            base_df, changes_df = (
                df.where(range_filter).join(touching, touching.columns, "left_semi")
                for df in (base_df, changes_df)
            )
        if len(versions) <= 1:
            return base_df.select(self.columns)
        unchanged_df = base_df.join(changes_df, self.keys, "left_anti")
        if len(versions) > 2:
            latest_row = max_by(struct(*self.columns), _VERSION_COLUMN)
            changes_df = (
                changes_df.groupBy(self.keys)
                .agg(latest_row.alias("newest"))
                .select("newest.*")
            )
        return unchanged_df.select(self.columns).union(changes_df.select(self.columns))

    def upsert(self, df: DataFrame, change_id: str) -> None:
        """Insert or replace rows by key, then compact versions if needed. ``df`` must have one row per key."""
        self._apply(df, change_id)
        if len(self._live) < MIN_VERSIONS_PER_COMPACTION:
            return
        sizes = [
            files.get_size_bytes(self.spark, version.path) for version in self._live
        ]
        for start in range(len(sizes) - MIN_VERSIONS_PER_COMPACTION + 1):
            if sizes[start] <= 2 * sum(sizes[start + 1 :]):
                compacted_df = self._newest(self._live[start:]).orderBy(self._range_key)
                self._write(compacted_df, f"{_FOLDED}{self._live[start].number}")
                return

    def merge(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame], change_id: str
    ) -> None:
        """Merge ``df``, which must have one row per key, into the table.

        ``combine`` reduces the incoming rows and matching stored rows to one row per key. The result is
        range-partitioned by key, so later changes can find matching rows without a full table scan.
        """
        if self.has_change(change_id):
            return
        if self._live:
            incoming_df = materialize(df.select(self.columns))
            df = combine(
                incoming_df.unionByName(
                    self.read(touching=incoming_df.select(self.keys))
                )
            )
        self.upsert(df.orderBy(self._range_key), change_id)
