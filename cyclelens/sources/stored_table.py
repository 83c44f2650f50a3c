"""A change log stored as plain Parquet, partitioned by batch and day. Reads return the latest row for each key."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cyclelens.sources.storage import (
    list_committed_numbers,
    is_committed,
    mark_finished,
)
from cyclelens.sources.tables import literal_table


@dataclass(frozen=True)
class StoredTable:
    """A table stored under ``path/batch_no=N/stored_day=D``, upserted by ``keys`` or append-only if there are none.

    Each batch writes only its changed rows, followed by a commit marker, so partial writes are never read and replays
    are idempotent. If ``time_column`` is set, a row is written to that day's partition and to every later one through
    the day of ``until_column``. A new version of a row must cover all day partitions of the previous version.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...] = ()
    time_column: str | None = None
    until_column: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the table's columns."""
        return StructType.fromDDL(self.schema).names

    def batches(self) -> range:
        """Return the committed batch numbers."""
        return range(
            max(list_committed_numbers(self.spark, self.path, "batch_no="), default=-1)
            + 1
        )

    def write(
        self, batch_no: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and write tombstones for ``removed`` as one batch, unless it is already committed."""
        if is_committed(self.spark, batch_path := f"{self.path}/batch_no={batch_no}"):
            return
        changes = rows.select(*self.columns, F.lit(False).alias("is_removed"))
        if removed is not None:
            changes = changes.union(removed.select(*self.columns, F.lit(True)))
        if self.time_column:
            days = F.sequence(
                F.to_date(self.time_column),
                F.to_date(self.until_column or self.time_column),
            )
            changes = changes.withColumn("stored_day", F.explode_outer(days))
            changes = changes.sortWithinPartitions("stored_day", self.time_column)
        changes.write.parquet(
            batch_path, "overwrite", ["stored_day"] if self.time_column else []
        )
        mark_finished(self.spark, batch_path)

    def batch(self, batch_no: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return (
            self._changes(batch_no + 1)
            .filter(f"batch_no = {batch_no} and not is_removed")
            .select(*self.columns)
        )

    def read(
        self,
        before: int | None = None,
        where: Column | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding batch ``before``, pruning partitions to ``days`` if given.

        ``where`` is pushed down to the Parquet scan. If it matches one version of a row, it must match all later ones.
        """
        changes = self._changes(before, days)
        return self._newest(changes if where is None else changes.filter(where))

    def matching(
        self,
        lookup: DataFrame,
        on: Sequence[str],
        before: int | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Return rows matching ``lookup`` on the ``on`` columns, scanning ``days`` (default: the lookup's days)."""
        if days is None and self.time_column and before != 0:
            days = lookup.agg(F.collect_set(F.to_date(self.time_column))).first()[0]
        return self._newest(
            self._changes(before, days).join(
                lookup.select(*on).distinct(), list(on), "left_semi"
            )
        )

    def _changes(
        self, before: int | None, days: Collection[date] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, is_removed boolean, batch_no bigint, stored_day date"
        if not (num_batches := len(self.batches()) if before is None else before):
            return literal_table(self.spark, [], schema)
        changes = (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .filter(F.col("batch_no") < num_batches)
        )
        return (
            changes
            if days is None
            else changes.filter(F.col("stored_day").isin(list(days)))
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        if self.keys:
            value_cols = [
                name for name in (*self.columns, "is_removed") if name not in self.keys
            ]
            changes = changes.groupBy(*self.keys).agg(
                *(F.max_by(name, "batch_no").alias(name) for name in value_cols)
            )
        return changes.filter("not is_removed").select(*self.columns)
