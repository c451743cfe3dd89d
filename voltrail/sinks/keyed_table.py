"""Upserts from ``foreachBatch`` into plain Parquet."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from voltrail.operators.ranking import last_per_key
from voltrail.sinks.parts import complete_parts, delete_part_attempt, write_part
from voltrail.storage import empty_table

KeyFilter = Callable[[DataFrame], DataFrame]

INITIAL_BATCH = -1

# Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on.
_COMPACTION_FACTOR = 8

# Retain superseded parts for this many batches after compaction, since readers may still be scanning them.
_GRACE_BATCHES = 16


class _Part(NamedTuple):
    first_batch: int
    last_batch: int
    folder: str


class KeyedTable:
    """A table that keeps the latest row per key, ranked by the ``order`` columns, if any, and then by batch ID.

    Each batch writes only its own rows and reads the snapshot preceding it, so replaying a batch after a
    restart is idempotent. Supports a single writer and concurrent readers. Compacted parts are sorted by key,
    so a time column should come first in ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._order = list(order)
        self._listed: list[_Part] = []
        self._written: list[_Part] = []

    def read(
        self, before: float = math.inf, narrow: KeyFilter | None = None
    ) -> DataFrame:
        """Read the snapshot preceding batch ``before``, or the current snapshot by default.

        ``narrow`` filters keys before the deduplication shuffle. It must reference key columns only.
        """
        parts = self._parts(before)
        if not parts:
            return empty_table(self._spark, self._schema)
        df = self._scan(parts)
        if narrow:
            df = narrow(df).select(df.columns)
        if len(parts) > 1:
            df = last_per_key(df, self._keys, [*self._order, "_batch"])
        return df.filter("NOT _removed").drop("_batch", "_removed")

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if nothing has been written."""
        return max((part.last_batch for part in self._parts(math.inf)), default=None)

    def initialize(self, df: DataFrame) -> None:
        """Seed a new table with initial rows. Does nothing if the table has already been written to."""
        if self.last_batch() is None:
            self.upsert(df, INITIAL_BATCH)

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key. Keys in ``replacing`` but not in ``df`` are deleted."""
        changes = df.select(
            *StructType.fromDDL(self._schema).names, lit(False).alias("_removed")
        )
        if replacing is not None:
            tombstones = replacing.select(
                *self._keys, *self._order, lit(True).alias("_removed")
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_batch", lit(batch_id).cast("long"))

        previous_parts = self._parts(batch_id)
        parts_to_compact = [
            part
            for part in previous_parts
            if part.first_batch > batch_id - _compaction_span(batch_id)
        ]
        if parts_to_compact:
            changes = changes.unionByName(self._scan(parts_to_compact))
        if parts_to_compact or replacing is not None:
            candidates = changes.withColumn("_kept", ~col("_removed"))
            latest = last_per_key(
                candidates, self._keys, [*self._order, "_batch", "_kept"]
            )
            changes = latest.drop("_kept").sortWithinPartitions(self._keys)
        if parts_to_compact == previous_parts:
            # Tombstones can be dropped because no older part remains that could contain a deleted key.
            changes = changes.filter("NOT _removed")

        first_batch = min(
            (part.first_batch for part in parts_to_compact), default=batch_id
        )
        if folder := write_part(
            changes, self._path, f"batches={first_batch}_{batch_id}"
        ):
            self._written.append(_Part(first_batch, batch_id, folder))
            self._listed = [*self._listed, self._written[-1]]
        for part in self._merged(self._written, batch_id):
            delete_part_attempt(self._spark, part.folder)
            self._written.remove(part)
            self._listed = [
                other for other in self._listed if other.last_batch != part.last_batch
            ]

    def obsolete_parts(self) -> list[str]:
        """Return the directories of parts superseded by compaction whose grace period has expired.

        A job deletes only parts written during its current run. Cleaning up older ones is left to their owner.
        """
        last_batch = self.last_batch()
        return (
            []
            if last_batch is None
            else [part.folder for part in self._merged(self._listed, last_batch)]
        )

    def _parts(self, before: float) -> list[_Part]:
        """Return the minimal set of parts covering all batches preceding ``before``, newest first."""
        # Committed batches are immutable, so a job lists the directory at startup and then tracks its own writes.
        if not any(part.last_batch >= before - 1 for part in self._listed):
            self._listed = [
                _Part(*map(int, name.removeprefix("batches=").split("_")), folder)
                for name, folder in complete_parts(self._spark, self._path).items()
            ]
        covering_parts = []
        for part in sorted(self._listed, key=lambda part: -part.last_batch):
            if part.last_batch < before:
                covering_parts.append(part)
                before = part.first_batch
        return covering_parts

    def _scan(self, parts: Sequence[_Part]) -> DataFrame:
        reader = self._spark.read.schema(
            f"{self._schema}, _removed boolean, _batch bigint"
        )
        return reader.parquet(*(part.folder for part in parts))

    def _merged(self, parts: Sequence[_Part], batch_id: int) -> list[_Part]:
        """Return the parts superseded by compaction more than a grace period before ``batch_id``."""
        candidates = [
            part for part in parts if part.last_batch < batch_id - _GRACE_BATCHES
        ]
        covering_parts = self._parts(batch_id - _GRACE_BATCHES) if candidates else []
        return [
            part
            for part in candidates
            if any(
                other.first_batch <= part.last_batch < other.last_batch
                for other in covering_parts
            )
        ]


def _compaction_span(batch_id: int) -> int:
    span = 1
    while batch_id > 0 and (batch_id + 1) % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    return span
