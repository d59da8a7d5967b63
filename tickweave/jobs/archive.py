"""A trade archive that compacts the small files of streaming batches into a few large files per day."""

import logging
import math
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, create_map, lit, pmod, xxhash64

from tickweave import schemas
from tickweave.folders import Location, OwnedFolderTracker
from tickweave.functions.clock import HOUR, date_of, period_label
from tickweave.sinks.partitions import (
    append_partitioned,
    cluster_by_partition,
    count_rows_per_partition,
    overwrite_serving_table,
    replace_partitions,
)

log = logging.getLogger(__name__)

_HOUR_SEPARATOR = "--"

# A date partition is not rewritten if its files exceed the target size by less than this factor.
_SIZE_TOLERANCE = 1.1


@dataclass(frozen=True)
class StorageStats:
    files: int
    bytes: int
    rows: int


@dataclass(frozen=True)
class TradeArchive:
    """Trades stored in ``batches``, partitioned by write hour, and in ``archive``, partitioned by trade date.

    Compaction first stages the new contents of the affected dates. Once staging completes, ``read`` uses the staged
    partitions and skips their source batches. An interruption at any point therefore leaves each trade visible exactly
    once, and the next compaction finishes the work. New date partitions overwrite nothing, so they can be written in
    place; they also become visible when staging completes.

    Compacted batches are deleted only if this instance wrote them. Others are logged, excluded from reads and left
    for their owner to delete.
    """

    folder: Location
    target_bytes: int = 128 * 2**20
    _own: OwnedFolderTracker = field(
        default_factory=OwnedFolderTracker, init=False, repr=False
    )

    def land(self, trades: DataFrame) -> None:
        """Append the trades whose ids are not already stored, as one new batch per ``written_at`` hour."""
        date_paths, batch_paths = self._current()
        if date_paths or batch_paths:
            row_counts = count_rows_per_partition(
                trades.withColumn("trade_date", date_of("ts")), "trade_date"
            )
            existing_df = self._rows(
                [
                    *(date_paths[name] for name in row_counts if name in date_paths),
                    *batch_paths.values(),
                ]
            )
            trades = trades.join(existing_df, "uuid", "left_anti")
        batch_suffix = f"{_HOUR_SEPARATOR}{uuid.uuid4().hex}"
        batch = concat(period_label("written_at", HOUR), lit(batch_suffix))
        with self._own.making_in(self.folder / "batches", ending=batch_suffix):
            replace_partitions(
                cluster_by_partition(trades.withColumn("batch", batch), "batch"),
                self.folder / "batches",
                "batch",
            )

    def compact(self) -> tuple[StorageStats, StorageStats]:
        """Compact all batches except the latest hour's into the archive. Return storage stats before and after."""
        before = self.holdings()
        self._publish_staged()
        date_paths, batch_paths = self._current()
        open_hour = max(batch_paths, default="").partition(_HOUR_SEPARATOR)[0]
        if closed_batches := {
            name: path
            for name, path in batch_paths.items()
            if not name.startswith(open_hour)
        }:
            self._stage(closed_batches, date_paths)
            self._publish_staged()
        for name in set(self._partitions("batches")) - self._current()[1].keys():
            if not self._own.remove(self.folder / "batches" / name):
                log.warning(
                    "Batch %s is archived, but an earlier run made it. It is safe to delete.",
                    name,
                )
        after = self.holdings()
        self._report(before=before, after=after)
        return before, after

    def read(self) -> DataFrame:
        """Return each trade exactly once, with its ``trade_date`` and ``tier`` (``archive`` or ``open``)."""
        archived_df, open_df = (
            self._rows(list(paths.values())).withColumns(
                {"trade_date": date_of("ts"), "tier": lit(tier)}
            )
            for tier, paths in zip(("archive", "open"), self._current())
        )
        return archived_df.union(open_df)

    def holdings(self) -> StorageStats:
        """Return the file, byte and row counts of the data visible to ``read``."""
        paths = [path for tier in self._current() for path in tier.values()]
        folders = [self.folder / path for path in paths]
        file_count = sum(folder.file_count() for folder in folders)
        row_count = self.folder.by_footers().read(schemas.TRADES, paths).count()
        return StorageStats(
            file_count, sum(folder.size_bytes() for folder in folders), row_count
        )

    def _report(self, **stats_by_phase: StorageStats) -> None:
        metrics = {
            f"{name}_{phase}": value
            for phase, stats in stats_by_phase.items()
            for name, value in asdict(stats).items()
        }
        log.info("Compacted the trades: %s", metrics)
        columns = (
            lit(value).cast("long").alias(name) for name, value in metrics.items()
        )
        overwrite_serving_table(
            self.folder.spark.range(1).select(*columns), self.folder / "report"
        )

    def _stage(
        self, closed_batches: dict[str, str], date_paths: dict[str, str]
    ) -> None:
        new_df = self._rows(list(closed_batches.values())).withColumn(
            "trade_date", date_of("ts")
        )
        row_counts = count_rows_per_partition(new_df, "trade_date")
        bytes_per_row = sum(
            (self.folder / path).size_bytes() for path in closed_batches.values()
        ) / (sum(row_counts.values()) or 1)
        compaction = self.folder / "compactions" / uuid.uuid4().hex
        for name in closed_batches:
            (compaction / "batches" / name).touch()
        added_dates = self._add_dates(
            new_df,
            {name: count * bytes_per_row for name, count in row_counts.items()},
            compaction,
        )
        if dates_to_stage := row_counts.keys() - added_dates:
            existing_df = self._rows(
                [date_paths[name] for name in dates_to_stage if name in date_paths]
            )
            merged_df = new_df.filter(~_in_date_partitions(added_dates)).union(
                existing_df.withColumn("trade_date", date_of("ts"))
            )
            with self._own.making_in(compaction):
                # Use the archive's sort order so that the staged size approximates the final size.
                append_partitioned(merged_df, compaction / "rows", "trade_date", "ts")
        (compaction / "staged").touch()

    def _add_dates(
        self,
        trades: DataFrame,
        estimated_sizes: Mapping[str, float],
        compaction: Location,
    ) -> set[str]:
        """Write new date partitions directly to the archive, with file counts based on ``estimated_sizes``.

        Return the partitions whose files are close enough to the target size. All others still need staging.
        """
        archive = self.folder / "archive"
        existing_partitions = self._partitions("archive")
        new_partitions = {
            name: size
            for name, size in estimated_sizes.items()
            if name not in existing_partitions
        }
        # Filtering for the new dates costs a scan of all batches, which is not worth it for a small share of the data.
        if 2 * sum(new_partitions.values()) <= sum(estimated_sizes.values()):
            return set()
        for name in new_partitions:
            (compaction / "added" / name).touch()
        repartitioned_df = _repartition_by_output_file(
            trades.filter(_in_date_partitions(new_partitions)),
            self._file_counts(new_partitions),
        )
        append_partitioned(repartitioned_df, archive, "trade_date", "ts", cluster=False)
        return {
            name
            for name in archive.names()
            if name in new_partitions and self._suits_target(archive / name)
        }

    def _file_counts(self, sizes: Mapping[str, float]) -> dict[str, int]:
        return {
            name.partition("=")[2]: math.ceil(size / self.target_bytes)
            for name, size in sizes.items()
        }

    def _suits_target(self, partition: Location) -> bool:
        ideal_file_count = partition.size_bytes() / self.target_bytes
        return (
            ideal_file_count / _SIZE_TOLERANCE
            <= partition.file_count()
            <= 1 + 2 * ideal_file_count
        )

    def _publish_staged(self) -> None:
        """Copy staged date partitions into the archive, with file counts based on their size on disk."""
        for path in self._compactions("staged") - self._compactions("published"):
            staging_folder = self.folder / path / "rows"
            if sizes := {
                name: (staging_folder / name).size_bytes()
                for name in self._partitions(f"{path}/rows")
            }:
                staged_df = staging_folder.read(f"{schemas.TRADES}, trade_date date")
                sorted_df = _repartition_by_output_file(
                    staged_df, self._file_counts(sizes)
                ).sortWithinPartitions("trade_date", "ts")
                replace_partitions(sorted_df, self.folder / "archive", "trade_date")
            (self.folder / path / "published").touch()
            self._own.remove(staging_folder)

    def _current(self) -> tuple[dict[str, str], dict[str, str]]:
        """Return the paths of the visible date partitions and uncompacted batches, each keyed by folder name."""
        date_paths = self._partitions("archive")
        batch_paths = self._partitions("batches")
        published = self._compactions("published")
        staged = self._compactions("staged")
        for path in staged:
            for name in (self.folder / path / "batches").names():
                batch_paths.pop(name, None)
            if path not in published:
                date_paths |= self._partitions(f"{path}/rows")
        for path in self._compactions("added") - staged:
            # Hide partitions added by an incomplete compaction. The next compaction of its batches overwrites them.
            if batch_paths.keys() & self._partitions(f"{path}/batches"):
                for name in self._partitions(f"{path}/added"):
                    date_paths.pop(name, None)
        return date_paths, batch_paths

    def _compactions(self, marker: str) -> set[str]:
        paths = (
            f"compactions/{name}" for name in (self.folder / "compactions").names()
        )
        return {path for path in paths if (self.folder / path / marker).exists()}

    def _partitions(self, path: str) -> dict[str, str]:
        return {
            name: f"{path}/{name}"
            for name in (self.folder / path).names()
            if "=" in name
        }

    def _rows(self, paths: list[str]) -> DataFrame:
        return self.folder.read(schemas.TRADES, paths)


def _in_date_partitions(partition_names: Iterable[str]) -> Column:
    """Check whether a trade belongs to one of the given date partitions. Never returns null."""
    dates = [lit(name.partition("=")[2]).try_cast("date") for name in partition_names]
    return coalesce(col("trade_date").isin(dates), lit(False))


def _repartition_by_output_file(
    trades: DataFrame, file_counts: dict[str, int]
) -> DataFrame:
    """Distribute each date's trades evenly across its output files, with one Spark partition per file.

    Partition ids are assigned explicitly, since both hash and range partitioning would put several files in one task.
    """
    offset, file_count = (
        create_map(*map(lit, chain(*zip(file_counts, values))))[
            col("trade_date").cast("string")
        ]
        for values in (
            accumulate(file_counts.values(), initial=0),
            file_counts.values(),
        )
    )
    return trades.repartitionById(
        sum(file_counts.values()),
        (offset + pmod(xxhash64("uuid"), file_count)).cast("int"),
    )
