"""Parquet tables that are written incrementally, one batch at a time.

Each batch has its own folder and is committed only once Spark writes its ``_SUCCESS`` marker. An
interrupted job therefore never exposes a partial batch, and rewriting a batch is idempotent.
A table supports only one writer at a time.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StructField, StructType

from quayside.scaling.joins import bloom_filter_join
from quayside.scaling.ranking import filter_by_rank_range
from quayside.sources import files

# Batch ID of a table's initial snapshot; regular batch IDs start at 0.
INITIAL_BATCH = -1

# Maximum size of an IN list; larger key sets fall back to a min/max range filter.
_MAX_IN_LIST_KEYS = 1000

_COMMITTED_BATCH_PATTERN = re.compile(r"batch=(-?\d+)/_SUCCESS$")


def _append_field(schema: StructType, name: str, data_type: DataType) -> StructType:
    return StructType([*schema.fields, StructField(name, data_type)])


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.where("_present").drop("_present", "batch")


def _exclude_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    join_condition = [
        F.col(f"kept.{name}").eqNullSafe(F.col(f"gone.{name}")) for name in keys.columns
    ]
    return rows.alias("kept").join(keys.alias("gone"), join_condition, "left_anti")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer prunes from any plan."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).where(F.lit(False))


def data_skipping_filter(rows: DataFrame, key: str) -> Column:
    """Build a predicate covering all non-null keys in ``rows``, for data skipping on sorted files."""
    keys = rows.select(key).dropna()
    key_values = [value for (value,) in keys.distinct().take(_MAX_IN_LIST_KEYS + 1)]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.col(key).isin(key_values)
    return F.col(key).between(*keys.agg(F.min(key), F.max(key)).first())


class BatchTable:
    """An append-only table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self.path = path
        self._schema = schema
        self._finished: set[int] | None = None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, limited to those below ``before`` if set.

        The folder listing is cached after the first call; the single writer then tracks its own commits.
        """
        if self._finished is None:
            markers = files.glob_paths(self._spark, f"{self.path}/batch=*/_SUCCESS")
            self._finished = {
                int(_COMMITTED_BATCH_PATTERN.search(marker)[1]) for marker in markers
            }
        return sorted(
            batch_id
            for batch_id in self._finished
            if before is None or batch_id < before
        )

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        (
            rows.select(self._schema.names)
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(self._folder(batch_id), mode="overwrite")
        )
        if self._finished is not None:
            self._finished.add(batch_id)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all committed), with the batch ID in the ``batch`` column."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        schema = _append_field(self._schema, "batch", LongType())
        if not batch_ids:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


class SortedLog:
    """An append-only log of a stream's batches 0, 1, 2, ..., stored as a few runs sorted by key.

    Runs use tiered compaction: with a ``fan_in`` of 8, every 8th batch is merged with the previous 7,
    and every 64th with the previous 63. Write and read amplification are therefore logarithmic, and a
    filter on the key skips most of each run. Runs that have been merged into a later one can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        fan_in: int = 8,
    ) -> None:
        self._runs = BatchTable(spark, path, schema)
        self._key = list(key)
        self._fan_in = fan_in

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, overwriting any previous attempt. Batch IDs must be consecutive."""
        runs_to_merge = set(self._live_runs(batch_id)) - set(
            self._live_runs(batch_id + 1)
        )
        if runs_to_merge:
            existing_rows = self._runs.read(sorted(runs_to_merge)).drop("batch")
            rows = existing_rows.union(
                rows.select(existing_rows.columns)
            ).repartitionByRange(*self._key)
        self._runs.write(batch_id, rows.sortWithinPartitions(*self._key))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID below ``before``."""
        before = max(self._runs.batches(), default=-1) + 1 if before is None else before
        return self._runs.read(self._live_runs(before)).drop("batch")

    def _live_runs(self, n_batches: int) -> list[int]:
        """Return the runs covering the first ``n_batches`` batches, each identified by its last batch ID."""
        runs, run_length = [], 1
        while n_batches:
            while n_batches % (run_length * self._fan_in) == 0:
                run_length *= self._fan_in
            runs.append(n_batches - 1)
            n_batches -= run_length
        return runs


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus per-batch changes.

    An upsert writes only the changed rows, regardless of table size. After ``compact_every`` batches
    the changes are compacted into a new snapshot; older folders are no longer read and can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self._key = list(key)
        self._compact_every = compact_every
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._changes = BatchTable(
            spark, f"{path}/changes", _append_field(schema, "_present", BooleanType())
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been written."""
        return max(self._snapshots.batches() + self._changes.batches(), default=None)

    def start_with(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless the table already exists."""
        if self.last_batch() is None:
            self._snapshots.write(INITIAL_BATCH, rows)

    def upsert(
        self, batch_id: int, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete any keys that are in ``instead_of`` but not in ``rows``."""
        _, change_batch_ids = self._parts(before=batch_id)
        if len(change_batch_ids) >= self._compact_every:
            self._snapshots.write(change_batch_ids[-1], self.read(before=batch_id))
        changes = rows.withColumn("_present", F.lit(True))
        if instead_of is not None:
            changes = changes.join(instead_of.select(self._key), self._key, "full")
        self._changes.write(batch_id, changes)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state prior to batch ``before``."""
        snapshot_ids, change_batch_ids = self._parts(before)
        snapshot = self._snapshots.read(snapshot_ids).drop("batch")
        if not change_batch_ids:
            return snapshot
        changes = latest_changes = self._changes.read(change_batch_ids)
        if len(change_batch_ids) > 1:
            latest_changes = filter_by_rank_range(changes, self._key, [F.desc("batch")])
        unchanged_rows = bloom_filter_join(
            snapshot, changes.select(self._key), self._key, _exclude_keys
        )
        return unchanged_rows.unionByName(_drop_tombstones(latest_changes))

    def versions(self) -> DataFrame:
        """Scan the current rows and any superseded versions not yet compacted, without merging by key."""
        snapshot_ids, change_batch_ids = self._parts(before=None)
        changes = _drop_tombstones(self._changes.read(change_batch_ids))
        return self._snapshots.read(snapshot_ids).drop("batch").unionByName(changes)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot, if any, and of the change batches after it."""
        snapshot_ids = self._snapshots.batches(before)[-1:]
        batch_ids = self._changes.batches(before)
        return snapshot_ids, [
            batch_id
            for batch_id in batch_ids
            if not snapshot_ids or batch_id > snapshot_ids[0]
        ]
