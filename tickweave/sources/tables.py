"""Batch and streaming readers for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickweave import schemas
from tickweave.folders import Location
from tickweave.limits import BATCH_BYTES_PER_TASK
from tickweave.session import get_shuffle_partitions
from tickweave.settings import SourceSettings
from tickweave.sources.streams import stream_files

# Below this size per task, a Parquet table may have too few row groups for full parallelism.
_SMALL_BYTES_PER_TASK = 8 * 2**20


def repartition_if_small(df: DataFrame, source_files: Location) -> DataFrame:
    """Repartition ``df`` to the default parallelism if its ``source_files`` are too small to use all tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if source_files.size_bytes() < parallelism * _SMALL_BYTES_PER_TASK
        else df
    )


@dataclass(frozen=True)
class Tables:
    """Reader for the tables in ``schemas.TABLES``, each stored in ``folder`` as a ``NAME.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(schemas.TABLES[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self._location(name).uri)
            .select(schema.names)
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning it if small to parallelize expensive per-row work such as parsing."""
        return repartition_if_small(self[name], self._location(name))

    def source(self, name: str) -> SourceSettings:
        """Return settings for streaming a table in micro-batches sized for the cluster."""
        batch_bytes = BATCH_BYTES_PER_TASK.of(self.spark) * get_shuffle_partitions(
            self.spark
        )
        return SourceSettings(
            path=self._location(name).uri, max_bytes_per_batch=batch_bytes
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, with no ordering guarantee."""
        return stream_files(self.spark, self.source(name), schemas.TABLES[name])

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"
