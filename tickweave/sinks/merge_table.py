"""Exactly-once upserts into a plain partitioned Parquet table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tickweave.caching import cached
from tickweave.folders import Location
from tickweave.sinks.partitions import cluster_by_partition, replace_partitions

CombineFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeTable:
    """A single-writer table that supports idempotent batch merges.

    A merge reads and rewrites only the affected partitions. New partitions are staged before they are
    committed, so the next merge can recover from a failure at any point. Batches that have already been
    applied are skipped. Any Parquet reader can read the table.

    ``partition_value`` is computed from the columns of ``schema`` and must be a plain, non-null string.
    """

    location: Location
    schema: str
    partition_name: str
    partition_value: Column

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        folders = (
            None
            if partitions is None
            else [self._folder(value) for value in partitions]
        )
        return self.location.read(self.schema, folders)

    def partitions(self) -> set[str]:
        return self._partitions_in(self.location)

    def partitions_of(self, df: DataFrame) -> set[str]:
        return {
            value for (value,) in df.select(self.partition_value).distinct().collect()
        }

    def has_applied(self, batch_id: int | str) -> bool:
        return (self._applied / str(batch_id)).exists()

    def applied_batches(self) -> list[str]:
        return self._applied.names()

    def merge(
        self,
        batch_id: int | str,
        changes: DataFrame,
        combine: CombineFn,
        get_affected_partitions: Callable[[DataFrame], set[str]] | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their rows and ``changes``.

        By default only the partitions present in ``changes`` are affected; ``get_affected_partitions`` may return
        more. Columns that exist only in ``changes`` are null in the stored rows passed to ``combine``.
        """
        self.recover()
        if not self._applied.exists():
            self.add(batch_id, combine(changes))
        elif not self.has_applied(batch_id):
            with cached(changes):
                partitions = (get_affected_partitions or self.partitions_of)(changes)
                merged = combine(
                    changes.unionByName(self.read(partitions), allowMissingColumns=True)
                )
                self.replace(batch_id, merged, partitions)

    def add(self, batch_id: int | str, df: DataFrame) -> None:
        """Write ``df`` directly, without staging. Its partitions must not contain rows from any other batch."""
        if not self.has_applied(batch_id):
            replace_partitions(self._clustered(df), self.location, self.partition_name)
            (self._applied / str(batch_id)).touch()

    def replace(self, batch_id: int | str, df: DataFrame, partitions: set[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which may be derived from them. Call ``recover`` before reading."""
        if self.has_applied(batch_id):
            return
        self._clustered(df).write.mode("overwrite").partitionBy(
            self.partition_name
        ).parquet(self._pending.uri)
        for value in partitions - self._partitions_in(self._pending):
            if (self.location / self._folder(value)).exists():
                (self._pending / "_emptied" / value).touch()
        (self._pending / "_batch" / str(batch_id)).touch()
        self.recover()

    def recover(self) -> None:
        """Commit any staged batch that has not been applied yet, such as one left by an interrupted write."""
        for batch_id in (self._pending / "_batch").names():
            if self.has_applied(batch_id):
                continue
            staged_df = self._pending.read(self.schema)
            replace_partitions(
                self._with_partition(staged_df), self.location, self.partition_name
            )
            for value in (self._pending / "_emptied").names():
                staged_df.limit(0).write.mode("overwrite").parquet(
                    (self.location / self._folder(value)).uri
                )
            (self._applied / batch_id).touch()

    @property
    def _applied(self) -> Location:
        return self.location / "_merges" / "applied"

    @property
    def _pending(self) -> Location:
        return self.location / "_merges" / "pending"

    def _folder(self, value: str) -> str:
        return f"{self.partition_name}={value}"

    def _partitions_in(self, location: Location) -> set[str]:
        prefix = self._folder("")
        return {
            name.removeprefix(prefix)
            for name in location.names()
            if name.startswith(prefix)
        }

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition_name, self.partition_value)

    def _clustered(self, df: DataFrame) -> DataFrame:
        return cluster_by_partition(self._with_partition(df), self.partition_name)
