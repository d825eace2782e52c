"""Upserts, deletes and appends on plain Parquet."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from reportdock.operators.joins import absent_from, present_in
from reportdock.schemas import Schema, to_ddl
from reportdock.sources.editions import Edition, CommitLog

# Number of delta commits at the same compaction level that are merged into one at the next level.
MERGE_AFTER = 16

_SNAPSHOT_LABEL = "snapshot"
# A compacted commit's label holds this prefix, its level and the first commit number it covers.
_COMPACTED_LABEL = "merged"
_METADATA_SCHEMA: Schema = {"edition": "int", "deleted": "boolean"}


class SchemaMismatchError(ValueError):
    """Raised when a batch's columns or types do not match the target table's schema."""


class StoredTable:
    """A merge-on-read table made of a base snapshot and subsequent delta commits.

    Each change is atomic, and its cost depends on the batch size rather than the table size. Reads
    apply the deltas with an anti join, keeping the latest commit for each key. The read-only `seed`
    serves as the base until `replace` or `compact` writes a new snapshot.

    A batch must have all of `columns` and may have any of `optional`. Without `keys`, no row
    replaces another, so the table is append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Schema,
        keys: Sequence[str] = (),
        optional: Schema | None = None,
        seed: Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.editions = CommitLog(spark, folder)
        self.required = columns
        self.schema = columns | (optional or {})
        self.keys = list(keys)
        self.seed = seed or self._nothing

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredTable":
        """Open a table without a seed, inferring its schema and keys from the latest commit."""
        latest_df = spark.read.parquet(CommitLog(spark, folder).latest().path).drop(
            *_METADATA_SCHEMA
        )
        keys = [column.name for column in latest_df.schema if column.metadata["key"]]
        return cls(spark, folder, dict(latest_df.dtypes), keys)

    def read(self) -> DataFrame:
        """Return the current rows and their commit number (`edition`), isolated from later writes."""
        snapshot, deltas = self._current()
        base_df = (
            self._scan([snapshot])
            if snapshot
            else self._widen(self.seed(), "0 AS edition")
        )
        base_df = base_df.drop("deleted")
        if not deltas:
            return base_df
        if self.keys:
            base_df = absent_from(base_df, self._scan(deltas), self.keys)
        return base_df.unionByName(
            self._last_changes(deltas).filter("NOT deleted").drop("deleted")
        )

    def written_by(self, *commits: Edition) -> DataFrame:
        """Return the rows written by these commits, including any that were later superseded."""
        return self._scan(commits).filter("NOT deleted").drop("deleted")

    def upsert(
        self, rows: DataFrame, label: str = "", clear: DataFrame | None = None
    ) -> Edition:
        """Upsert `rows`, replacing all existing rows for matching keys and inserting new keys.

        Existing rows for the keys in `clear` are deleted in the same commit.
        """
        delta_df = self._checked(rows)
        if clear is not None:
            delta_df = delta_df.unionByName(self._removals(clear))
        return self._write(delta_df, label)

    def delete(self, keys: DataFrame, label: str = "") -> Edition:
        """Delete all rows with these keys. A null key matches nothing."""
        return self._write(self._removals(keys), label)

    def replace(self, rows: DataFrame) -> Edition:
        """Replace the table's contents by writing `rows` as a new snapshot."""
        self.check_fit(rows)
        snapshot_df = self._in_ranges(self._widen(rows, "false AS deleted"))
        return self._write(snapshot_df, f"{_SNAPSHOT_LABEL}-{uuid.uuid4().hex}")

    def compact(self, after: int = 1) -> None:
        """Compact the table into a new snapshot if it has at least `after` delta commits."""
        if len(self._current()[1]) >= after:
            self.replace(self.read().drop("edition"))

    def merge_changes(self) -> None:
        """Compact the latest `MERGE_AFTER` deltas while they share a level, leaving the base as is.

        When called after each write, this keeps read amplification (folders scanned) and write
        amplification (rewrites per row) logarithmic in the number of writes.
        """
        while len(recent_deltas := self._current()[1][-MERGE_AFTER:]) == MERGE_AFTER:
            level, *other_levels = set(map(_get_compaction_level, recent_deltas))
            if other_levels:
                return
            writer = self._writer(self._in_ranges(self._last_changes(recent_deltas)))
            self.editions.publish(
                writer,
                f"{_COMPACTED_LABEL}-{level + 1}-{_get_first_commit_number(recent_deltas[0])}",
            )

    def superseded(self) -> list[Edition]:
        """Return the obsolete commits that the operator's retention policy can expire.

        The latest commit for each label prefix is excluded because jobs use it to track progress.
        """
        snapshot, deltas = self._current()
        commits = self.editions.complete()
        latest_by_prefix = {
            commit.label.partition("-")[0]: commit for commit in commits if commit.label
        }
        retained_commits = [snapshot, *deltas, *latest_by_prefix.values()]
        return [commit for commit in commits if commit not in retained_commits]

    def check_fit(self, rows: DataFrame) -> None:
        """Raise `SchemaMismatchError` for missing columns, unknown columns or mismatched types."""
        actual_types = dict(rows.dtypes)
        errors = [
            f"{name} is absent" for name in self.required if name not in actual_types
        ]
        for name, data_type in actual_types.items():
            if name not in self.schema:
                errors.append(f"{name} is unknown")
            elif data_type != self.schema[name]:
                errors.append(f"{name} is {data_type}, not {self.schema[name]}")
        if errors:
            raise SchemaMismatchError(
                f"unfit for {self.editions.folder}: {'; '.join(errors)}"
            )

    def _current(self) -> tuple[Edition | None, list[Edition]]:
        snapshot, deltas = None, []
        for commit in self.editions.complete():
            if commit.label.startswith(_SNAPSHOT_LABEL):
                snapshot, deltas = commit, []
            else:
                first_number = _get_first_commit_number(commit)
                deltas = [
                    *(delta for delta in deltas if delta.number < first_number),
                    commit,
                ]
        return snapshot, deltas

    def _last_changes(self, deltas: Sequence[Edition]) -> DataFrame:
        """Return each key's rows or tombstone from the latest delta that contains the key."""
        deltas_df = self._scan(deltas)
        if not self.keys or len(deltas) == 1:
            return deltas_df
        latest_commits_df = deltas_df.groupBy(*self.keys).agg(
            F.max("edition").alias("edition")
        )
        return present_in(deltas_df, latest_commits_df, [*self.keys, "edition"])

    def _in_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort rows by the first non-string key to enable data skipping.

        A hash of the non-binary columns spreads skewed keys across partitions.
        """
        columns = self.keys or list(self.schema)
        range_column = next(
            (name for name in columns if self.schema[name] != "string"), columns[0]
        )
        hash_columns = [
            name for name, data_type in self.schema.items() if data_type != "binary"
        ]
        return rows.repartitionByRange(
            range_column, F.xxhash64(*hash_columns)
        ).sortWithinPartitions(range_column)

    def _checked(self, rows: DataFrame) -> DataFrame:
        self.check_fit(rows)
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys) or "false"
        null_check = f"IF({has_null_key}, raise_error('a row of the batch has a null key'), false)"
        return self._widen(rows, f"{null_check} AS deleted")

    def _removals(self, keys: DataFrame) -> DataFrame:
        return self._widen(
            keys.select(*self.keys).dropna().distinct(), "true AS deleted"
        )

    def _widen(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select all table columns, filling missing ones with nulls, followed by `extra_exprs`."""
        input_columns = set(rows.columns)
        columns = [
            name if name in input_columns else f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.schema.items()
        ]
        return rows.selectExpr(*columns, *extra_exprs)

    def _write(self, rows: DataFrame, label: str) -> Edition:
        return self.editions.publish_numbered(
            lambda number: self._writer(rows.withColumn("edition", F.lit(number))),
            label,
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        column_metadata = {name: {"key": name in self.keys} for name in rows.columns}
        columns = (
            F.col(name).alias(name, metadata=metadata)
            for name, metadata in column_metadata.items()
        )
        return rows.select(*columns).write.format("parquet")

    def _scan(self, commits: Sequence[Edition]) -> DataFrame:
        if not commits:
            return self._widen(self._nothing(), "0 AS edition", "false AS deleted")
        reader = self.spark.read.schema(to_ddl(self.schema | _METADATA_SCHEMA))
        return reader.parquet(*(commit.path for commit in commits))

    def _nothing(self) -> DataFrame:
        return self.spark.range(0).select().limit(0)


def _get_compaction_level(edition: Edition) -> int:
    """Return how many times a delta commit's rows have been compacted."""
    prefix, *numbers = edition.label.split("-")
    return int(numbers[0]) if prefix == _COMPACTED_LABEL else 0


def _get_first_commit_number(edition: Edition) -> int:
    """Return the number of the oldest commit that a delta covers."""
    return (
        int(edition.label.rpartition("-")[2])
        if _get_compaction_level(edition)
        else edition.number
    )
