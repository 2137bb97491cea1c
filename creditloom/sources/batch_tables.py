"""Parquet tables that are updated incrementally in batches.

Each batch is written to its own directory and becomes visible only once Spark marks it complete. An
interrupted job therefore leaves the previous state readable and can safely retry the batch.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from creditloom.operators.joins import MAX_BROADCAST_KEYS, split_possible_duplicates
from creditloom.operators.updates import BatchMetadataByMonth
from creditloom.sources import filesystem
from creditloom.sources.outputs import OutputFolder

BATCH_PREFIX = "batch="
BATCH_METADATA_FILE = "_receipts.json"
COMPACTION_RATIO = 0.1


@dataclass(frozen=True)
class BatchLog:
    """A log of rows appended in numbered batches."""

    folder: OutputFolder
    schema: StructType

    def _newest_first(self, after: int, up_to: float) -> Iterator[int]:
        names = filesystem.list_names(self.folder.spark, self.folder.root)
        batch_ids = (
            int(name.partition("=")[2])
            for name in names
            if name.startswith(BATCH_PREFIX)
        )
        for batch_id in sorted(batch_ids, reverse=True):
            if after < batch_id <= up_to and self.folder.has(_batch_dir_name(batch_id)):
                yield batch_id

    def numbers(self, after: int = -1, up_to: float = math.inf) -> list[int]:
        """Return the IDs of completed batches in the range ``(after, up_to]``, in order."""
        return sorted(self._newest_first(after, up_to))

    def latest(self, up_to: float = math.inf) -> list[int]:
        """Return the latest completed batch ID in a list, which is empty if there is none."""
        return list(islice(self._newest_first(-1, up_to), 1))

    def size_in_bytes(self, batch_ids: Sequence[int]) -> int:
        """Return the total storage size of the given batches."""
        spark = self.folder.spark
        return sum(
            filesystem.size_in_bytes(spark, path) for path in self._paths(batch_ids)
        )

    def _paths(self, batch_ids: Sequence[int]) -> list[str]:
        return [self.folder.path(_batch_dir_name(batch_id)) for batch_id in batch_ids]

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch, overwriting any existing batch with the same ID."""
        self.folder.publish(_batch_dir_name(batch_id), df.to(self.schema))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        paths = self._paths(self.numbers() if batch_ids is None else batch_ids)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


def _batch_dir_name(batch_id: int) -> str:
    return f"{BATCH_PREFIX}{batch_id}"


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


@dataclass(frozen=True)
class RunningTotals:
    """A small table of running sums grouped by ``keys``, rewritten in full for each batch."""

    log: BatchLog
    keys: Sequence[str]

    def read(self, up_to: float = math.inf) -> DataFrame:
        """Read the totals as of batch ``up_to``, or the latest totals by default."""
        return self.log.read(self.log.latest(up_to))

    def add(self, batch_id: int, increments: DataFrame) -> None:
        """Add ``increments`` to the previous batch's totals, so replaying a batch is idempotent."""
        self.log.write(
            batch_id,
            sum_by_keys(self.read(batch_id - 1).unionByName(increments), self.keys),
        )


class UpsertTable:
    """A merge-on-read table with one row per ``key``; ``combine`` reduces each key's rows to one.

    An upsert writes only a delta with the batch's rows, so its cost is independent of table size.
    Reads merge the deltas with the matching rows of the latest snapshot. Every ``compact_after``
    batches, the deltas are compacted into a new snapshot if their size justifies the rewrite.
    """

    def __init__(
        self,
        folder: OutputFolder,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        key: str = "borrower_id",
    ):
        self._folder = folder
        self._copies = BatchLog(folder.subfolder("full"), schema)
        self._changes = BatchLog(folder.subfolder("changes"), schema)
        self._combine = combine
        self._compact_after = compact_after
        self._key = key

    def receipts(self) -> BatchMetadataByMonth:
        """Return metadata for the merged feed batches. If it is lost, they are merged again."""
        return filesystem.read_json_state(
            self._folder.spark, self._folder.path(BATCH_METADATA_FILE)
        )

    def add_receipts(self, batch_metadata: BatchMetadataByMonth) -> None:
        """Record the given monthly feed batches as merged."""
        path = self._folder.path(BATCH_METADATA_FILE)
        filesystem.write_json_state(
            self._folder.spark, path, self.receipts() | batch_metadata
        )

    def version(self) -> int | None:
        """Return the latest batch ID, or ``None`` if nothing has been written."""
        return max(self._copies.latest() + self._changes.latest(), default=None)

    def start_with(self, df: DataFrame) -> None:
        """Write the initial snapshot, one row per key, as batch 0 unless the table exists."""
        if self.version() is None:
            self._copies.write(0, df)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch, assigning the next batch ID if none is given."""
        batch_id = (self.version() or 0) + 1 if batch_id is None else batch_id
        self._changes.write(batch_id, self._combine(df))
        if len(self._parts()[1]) % self._compact_after == 0:
            self.compact_if_worthwhile()

    def compact_if_worthwhile(self) -> None:
        """Write a new snapshot if the deltas reach ``COMPACTION_RATIO`` of the last one's size."""
        snapshot_ids, delta_ids = self._parts()
        threshold = COMPACTION_RATIO * self._copies.size_in_bytes(snapshot_ids)
        if delta_ids and self._changes.size_in_bytes(delta_ids) >= threshold:
            self._copies.write(delta_ids[-1], self.read())

    def read(self, max_broadcast_keys: int = MAX_BROADCAST_KEYS) -> DataFrame:
        """Return the current rows by merging the deltas into the latest snapshot.

        If the deltas have at most ``max_broadcast_keys`` rows, their keys are broadcast and
        unchanged rows are neither shuffled nor sorted. Otherwise, a bounded-size bitmap is used in
        place of the keys, and its false positives cause some unchanged rows to be shuffled too.
        """
        snapshot_ids, delta_ids = self._parts()
        snapshot_df = self._copies.read(snapshot_ids)
        if not delta_ids:
            return snapshot_df
        delta_df = self._changes.read(delta_ids)
        if delta_df.count() > max_broadcast_keys:
            unique_df, possible_duplicates_df = split_possible_duplicates(
                snapshot_df.unionByName(delta_df), self._key
            )
            return unique_df.unionByName(self._combine(possible_duplicates_df))
        delta_keys = broadcast(delta_df.select(self._key))
        affected_df = snapshot_df.join(delta_keys, self._key, "semi").unionByName(
            delta_df
        )
        return snapshot_df.join(delta_keys, self._key, "anti").unionByName(
            self._combine(affected_df)
        )

    def look_up(self, keys: DataFrame, up_to: float = math.inf) -> DataFrame:
        """Return the rows for ``keys`` as of batch ``up_to``, or the latest rows by default."""
        snapshot_ids, delta_ids = self._parts(up_to)
        df = self._copies.read(snapshot_ids).unionByName(self._changes.read(delta_ids))
        return self._combine(df.join(keys, self._key, "semi"))

    def _parts(self, up_to: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the deltas after it."""
        snapshot_ids = self._copies.latest(up_to)
        return snapshot_ids, self._changes.numbers(max(snapshot_ids, default=-1), up_to)
